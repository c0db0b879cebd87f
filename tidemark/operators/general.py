"""General operators: flattening, two-input maps, partitioning, reuse and keyed aggregates.

Most of these are a single Spark call; they exist where the call alone does
not state the semantics the jobs rely on (a scalar counted as a one-element
list, an explicit bucket instead of a physical partition, sorted members,
a changelog of retractions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.sequences import DEFAULT_CHUNK, running_aggregates
from tidemark.session import shared_root


def flat_map(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """One row per element of ``column``; a scalar counts as a one-element list and null gives no row."""
    c = F.col(column)
    arr = c if isinstance(df.schema[column].dataType, T.ArrayType) else F.when(c.isNotNull(), F.array(c))
    return df.withColumn(out or column, F.explode(arr))


def co_map(left: DataFrame, right: DataFrame, left_cols: list[Column], right_cols: list[Column],
           side: str = "side") -> DataFrame:
    """Map two differently typed inputs into one shape and union them, tagged by ``side`` (0 left, 1 right)."""
    return left.select(*left_cols, F.lit(0).alias(side)).unionByName(right.select(*right_cols, F.lit(1).alias(side)))


def write_by_rule(df: DataFrame, rule: Column, path: str, name: str = "bucket", mode: str = "overwrite") -> None:
    """Write rows into one folder per value of a custom rule (for example a key range)."""
    df.withColumn(name, rule).write.mode(mode).partitionBy(name).parquet(path)


def partition_profile(df: DataFrame, bucket: Column | None, value: str) -> DataFrame:
    """Per bucket: rows and maximum, plus the sum of the maxima over all buckets.

    The bucket is an explicit column (default: the physical partition id), so
    the answer is defined by the data rather than by how it happens to be
    split.  The rows of one bucket are ``rows_of_bucket``.
    """
    b = bucket if bucket is not None else F.spark_partition_id()
    per = df.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"), F.max(value).alias("max_value"))
    # one row per bucket, so the total over buckets is a small single-partition window
    return per.withColumn("sum_of_maxima", F.sum("max_value").over(Window.partitionBy()))


def rows_of_bucket(df: DataFrame, bucket: Column, which) -> DataFrame:
    """The rows that fall into one bucket."""
    return df.filter(bucket == F.lit(which))


def reuse(df: DataFrame, durable: bool = False) -> DataFrame:
    """Materialise a result read by several queries: cached in memory and on disk, or checkpointed
    (written to the shared checkpoint folder, which also cuts the lineage)."""
    if durable:
        shared_root(df.sparkSession)
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def group_members(df: DataFrame, key_expr: Column, value: str, partitions: int | None = None) -> DataFrame:
    """Members per computed key (such as a first letter), as ``key, member`` rows sorted by key and member.

    A range-partitioned sort rather than one list per key: a key with very
    many members spreads over several partitions instead of one row.
    """
    rows = df.select(key_expr.alias("key"), F.col(value).alias("member"))
    ranged = rows.repartitionByRange(partitions, "key", "member") if partitions else rows.repartitionByRange("key", "member")
    return ranged.sortWithinPartitions("key", "member")


def two_level_agg(df: DataFrame, key: str, bucket: Column, value: str, zero=10) -> DataFrame:
    """Maximum per (key, bucket) floored at ``zero``, summed over buckets per key."""
    per = df.groupBy(key, bucket.alias("_b")).agg(F.greatest(F.max(value), F.lit(zero)).alias("_m"))
    return per.groupBy(key).agg(F.sum("_m").alias("total"))


def int_mean_by_key(df: DataFrame, key, value: str, out: str = "mean") -> DataFrame:
    """Mean per key truncated toward zero (sum and count are both partial aggregates)."""
    return df.groupBy(key).agg(F.try_divide(F.sum(value), F.count(value)).cast("bigint").alias(out))


def changelog(df: DataFrame, key, ts: str, order: list[str], value: str | None = None,
              chunk=DEFAULT_CHUNK) -> DataFrame:
    """A running per-key total as a changelog: the first row adds; later rows retract the old total, then add.

    ``value`` sums a column (default: counts rows).  Rows come out as
    ``<key>, <order columns>, add, total``; summing ``total`` with sign per
    key gives the final total.
    """
    keys = [key] if isinstance(key, str) else list(key)
    r = running_aggregates(df.withColumn("_one", F.lit(1)), keys, ts, order, "_one", chunk=chunk, prefix="_c_")
    if value is None:
        r = r.withColumn("_v", F.lit(1).cast("bigint")).withColumn("_r_sum", F.col("_c_sum"))
    else:
        r = running_aggregates(r.withColumn("_v", F.col(value).cast("bigint")), keys, ts, order, "_v", chunk=chunk,
                               prefix="_r_")
    first = F.col("_c_sum") == 1
    steps = F.when(first, F.array(F.struct(F.lit(True).alias("add"), F.col("_r_sum").alias("total")))).otherwise(
        F.array(F.struct(F.lit(False).alias("add"), (F.col("_r_sum") - F.col("_v")).alias("total")),
                F.struct(F.lit(True).alias("add"), F.col("_r_sum").alias("total"))))
    out = r.select(*keys, *[c for c in dict.fromkeys(order) if c not in keys], F.explode(steps).alias("_s"))
    return out.select("*", "_s.add", "_s.total").drop("_s")


def rolling_reduce(df: DataFrame, key, ts: str, order: list[str], value: str, how: str = "max",
                   chunk=DEFAULT_CHUNK) -> DataFrame:
    """Running ``max``, ``min`` or ``sum`` of ``value`` per key, one output per input row (column ``rolling_<how>``).

    The current row keeps all its own columns; the first row of a key passes
    its value unchanged.  Computed with chunked scans, so keys are never
    scanned whole in one task.
    """
    if how not in ("max", "min", "sum"):
        raise ValueError("rolling_reduce supports max, min and sum")
    r = running_aggregates(df, key, ts, order, value, chunk=chunk, prefix="_roll_")
    keep = [c for c in r.columns if not c.startswith("_roll_")]
    return r.select(*keep, F.col("_roll_" + how).alias("rolling_" + how))
