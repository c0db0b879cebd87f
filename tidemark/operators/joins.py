"""Joins: lookups, semi joins, interval joins and cogroup.

Spark broadcasts a side when its size in bytes allows it, also at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import duration_us

def broadcast_lookup(df: DataFrame, dim: DataFrame, key: str, value: str, seq: str | None = None,
                     default=0, out_col: str | None = None) -> DataFrame:
    """Look up ``value`` by ``key`` in a dimension; a miss gives ``default``.

    When the dimension repeats a key, the row with the largest ``seq`` wins
    (the last in storage order when ``seq`` is a row sequence).
    """
    out_col = out_col or value
    if seq is not None:
        dim = dim.groupBy(key).agg(F.max_by(value, seq).alias(value))
    else:
        dim = dim.select(key, value).dropDuplicates([key])
    joined = df.join(dim.withColumnRenamed(value, "_v"), key, "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_v"), F.lit(default))).drop("_v")


def semi_join(df: DataFrame, keys: DataFrame, on, bounded: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``.

    ``bounded`` says ``keys`` is small by construction (for example the result
    of ``limit``), so it is broadcast.
    """
    k = keys.select(*([on] if isinstance(on, str) else on)).distinct()
    return df.join(F.broadcast(k) if bounded else k, on, "left_semi")


def interval_join(a: DataFrame, b: DataFrame, key: str, a_ts: str, b_ts: str, lower="-15 seconds",
                  upper="15 seconds") -> DataFrame:
    """Pairs with equal ``key`` and ``b_ts`` in ``[a_ts + lower, a_ts + upper]`` (both bounds inclusive).

    Rows meet in time buckets as wide as the interval, so a key with very many
    rows is spread over them; repeated rows on either side multiply matches.  Both inputs must use distinct column names except
    for ``key``.
    """
    lo, hi = duration_us(lower), duration_us(upper)
    gap = F.unix_micros(F.col(b_ts)) - F.unix_micros(F.col(a_ts))
    width = max(1, hi - lo)
    bucket = lambda ts, shift: F.floor((F.unix_micros(F.col(ts)) + F.lit(shift)) / F.lit(width))
    first = a.withColumn("_bucket", F.explode(F.array_distinct(F.array(bucket(a_ts, lo), bucket(a_ts, hi)))))
    second = b.withColumn("_bucket", bucket(b_ts, 0))
    return first.join(second, [key, "_bucket"]).filter((gap >= F.lit(lo)) & (gap <= F.lit(hi))).drop("_bucket")


def cogroup(a: DataFrame, b: DataFrame, key: str, a_value: str, b_value: str,
            a_name: str = "left_values", b_name: str = "right_values") -> DataFrame:
    """Per key, the sorted value lists of both sides; a missing side gives an empty list.

    One tagged union and one aggregation instead of two groupings and a join.
    """
    dt = a.schema[a_value].dataType
    tagged = a.select(key, F.lit(0).alias("_side"), F.col(a_value).alias("_v")).unionByName(
        b.select(key, F.lit(1).alias("_side"), F.col(b_value).cast(dt).alias("_v")))
    out = tagged.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col("_side") == 0, F.col("_v")))).alias(a_name),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 1, F.col("_v")))).alias(b_name),
    )
    return out
