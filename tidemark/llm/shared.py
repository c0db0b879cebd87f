"""Helpers of the training-data operators: tables, stored intermediate results, per-worker objects."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.sources.tables import table_path


#: Python workers get rows in batches of so many rows and bytes unless the session says otherwise:
#: they hold whole texts and what is made of them, and keep much of the memory they once needed.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}


def use_small_batches(spark: SparkSession) -> None:
    """Apply ``BATCHES`` to the session where it has no such setting."""
    for key, value in BATCHES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read by Spark with its own schema."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Workspace:
    """Intermediate tables of one run, written to the folder all executors share.

    A written table cuts the lineage: losing an executor never repeats the
    work behind it.  ``drop`` removes a table as soon as it is no longer
    needed; the rest goes when the application ends, since returned
    DataFrames still read from it.
    """

    def __init__(self, spark: SparkSession, name: str):
        use_small_batches(spark)
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self._n = 0
        folder = self._hadoop_path(self.root)
        self._fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)

    def _hadoop_path(self, path: str) -> Any:
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and read it back."""
        self._n += 1
        path = f"{self.root}/t{self._n}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        out._stored_at = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables written by ``store``."""
        for t in tables:
            self._fs.delete(self._hadoop_path(t._stored_at), True)


def drawn(key: Column, share: float) -> Column:
    """Whether a row belongs to a sample of this share, decided by a 64-bit hash; exact for the smallest shares too."""
    return key <= F.lit(min(2**63 - 1, int(-2**63 + share * 2**64)))


def per_worker(shared: Broadcast, build: Callable[[Any], Any]) -> Any:
    """``build(shared.value)``, made once in each Python worker and kept beside the broadcast value."""
    built = getattr(shared, "_built", None)
    if built is None:
        built = shared._built = build(shared.value)
    return built
