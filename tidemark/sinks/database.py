"""Database and queue sinks.

``write_jdbc`` replaces the target table's rows, so a retried or repeated run
leaves exactly one copy.  ``jdbc_batch_writer`` does the same per micro-batch
of a stream: each batch deletes what an earlier attempt of the same batch
wrote (rows carry the batch id) before appending, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite",
               truncate: bool = True) -> None:
    """Write rows to a database table; ``overwrite`` with ``truncate`` keeps the table definition."""
    (df.write.mode(mode).option("truncate", str(truncate).lower())
     .jdbc(url, table, properties=dict(properties or {})))


def jdbc_batch_writer(url: str, table: str, properties: dict | None = None,
                      delete_batch: Callable[[int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch with its ``batch_id``.

    ``delete_batch(batch_id)`` removes rows of an earlier attempt of the same
    batch (for example ``DELETE FROM table WHERE batch_id = ?`` over the
    database's own client) so a replayed batch is not counted twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if delete_batch is not None:
            delete_batch(batch_id)
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").jdbc(url, table, properties=dict(properties or {}))

    return write


def write_kafka(df: DataFrame, servers: str, topic: str | None = None, value: str = "payload",
                topic_column: str | None = None) -> None:
    """Publish string values, to one topic or to the topic named per row (needs the Kafka connector)."""
    cols = [F.col(value).cast("string").alias("value")]
    if topic_column:
        cols.append(F.col(topic_column).alias("topic"))
    w = df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic and not topic_column:
        w = w.option("topic", topic)
    w.save()


def stream_to_text_files(df: DataFrame, path: str, checkpoint: str, value: str = "value"):
    """Row-encoded UTF-8 text files from a stream, one line per row, exactly once through the checkpoint."""
    return (df.select(F.col(value).cast("string").alias("value")).writeStream.format("text")
            .option("path", path).option("checkpointLocation", checkpoint).start())


def preview(df: DataFrame, n: int = 20) -> list:
    """The first ``n`` rows, fetched to the driver (a bounded fetch, for people to read)."""
    return df.limit(n).collect()
