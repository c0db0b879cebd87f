"""Starting stream queries and writing their micro-batches idempotently."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import duration_us

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB (on local disk, checkpointed), needed by stateful processors."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def batch_writer(out_dir: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch N to ``out_dir/batch_id=N``, replacing any earlier attempt."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(fmt).save(os.path.join(out_dir, f"batch_id={batch_id}"))

    return write


def split_batch_writer(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several outputs from one batch, each batch folder replaced.

    ``outputs`` maps a name to ``(folder, select)``; the batch is cached once and
    every ``select(batch)`` is written to ``folder/batch_id=N``.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for folder, select in outputs.values():
                select(df).write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
        finally:
            df.unpersist()

    return write


def start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with a ``foreachBatch`` sink.

    ``available_now`` processes what is present and stops (for scheduled runs
    and tests); otherwise it runs every ``processing_time``.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "5 seconds")
    return w.start()


def run_to_end(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything available, then return (raises if the query failed)."""
    q = start(df, checkpoint, sink, output_mode)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_batch(spark: SparkSession, out_dir: str, batch_id: int, schema: str) -> DataFrame:
    """What one micro-batch has written; an error if it has written nothing."""
    return spark.read.schema(schema).parquet(os.path.join(out_dir, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All written micro-batches of an output folder, with their ``batch_id``."""
    return spark.read.schema(schema + ", batch_id bigint").parquet(out_dir)


class BatchState:
    """A table handed from one micro-batch to the next.

    Batch N reads what batch N-1 has left and leaves its own, so a repeated
    batch starts from the same rows.  Tables written by this object are removed two batches later.
    """

    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema
        self._written: set[int] = set()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before has left: no rows at the first one."""
        return read_batch(spark, self.folder, batch_id - 1, self.schema) if batch_id else spark.createDataFrame([], self.schema)

    def leave(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's rows and read them back."""
        spark = df.sparkSession
        batch_writer(self.folder)(df, batch_id)
        self._written.add(batch_id)
        if batch_id - 2 in self._written:
            self._written.remove(batch_id - 2)
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, f"batch_id={batch_id - 2}"))
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return read_batch(spark, self.folder, batch_id, self.schema)


class EventClock:
    """The watermark of a stream that is handled batch by batch: the largest time of earlier batches, less ``delay``."""

    def __init__(self, folder: str, delay):
        self.delay_us = duration_us(delay)
        self.marks = BatchState(folder, "largest_us bigint, watermark_us bigint")

    def tick(self, batch: DataFrame, batch_id: int, time: Column) -> tuple[int | None, int | None]:
        """The watermarks of the batch before and of this one; the times of this batch count from the next one on."""
        return self._move(batch, batch_id, time)[:2]

    def advance(self, batch: DataFrame, batch_id: int, time: Column) -> tuple[int | None, int | None]:
        """The watermarks before and after this batch: rows behind the first are late, those behind the second are complete."""
        return self._move(batch, batch_id, time)[1:]

    def _move(self, batch: DataFrame, batch_id: int, time: Column) -> tuple[int | None, int | None, int | None]:
        spark = batch.sparkSession
        before, previous = self.marks.before(spark, batch_id).first() or (None, None)
        newest = batch.agg(F.max(F.unix_micros(time))).first()[0]
        largest = max((t for t in (before, newest) if t is not None), default=None)
        now, after = (None if t is None else t - self.delay_us for t in (before, largest))
        self.marks.leave(spark.range(1).select(F.lit(largest).cast("bigint").alias("largest_us"), F.lit(now).cast("bigint").alias("watermark_us")),
                         batch_id)
        return previous, now, after
