"""Traffic jobs over the behaviour log: page views, visitors and trending items."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import duration_us, slot_hash, ts_from_us, floor_to
from tidemark.operators.sequences import running_aggregates
from tidemark.operators.windows import tumbling_window, windowed_top_n
from tidemark.session import new_work_dir
from tidemark.sources.tables import SCHEMAS, read_table

BEHAVIORS = ("pv", "cart", "fav", "buy")

# DuckDB statement of the trending-items ranking, used to test hot_items.
HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, epoch_us(ts) AS t FROM user_behavior WHERE behavior = 'pv'),
e AS (SELECT item_id, unnest(range(t - (t % 300000000) + 300000000, t - (t % 300000000) + 3600000000 + 300000000, 300000000)) AS we FROM v),
c AS (SELECT we, item_id, count(*) AS cnt FROM e GROUP BY we, item_id),
r AS (SELECT we, item_id, cnt, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT make_timestamp(we) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, cnt AS count FROM r WHERE rk <= 3
"""


def views(behavior: DataFrame, kind: str = "pv") -> DataFrame:
    """Rows of one behaviour, by exact text."""
    return behavior.filter(F.col("behavior") == F.lit(kind))


# --- trending items ---------------------------------------------------------

def hot_items(behavior: DataFrame, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """The ``n`` most-viewed items of every sliding window, ties by smaller item id.

    Returns ``window_end, rank, item_id, count``.
    """
    return windowed_top_n(views(behavior).select("item_id", "ts"), "ts", ["item_id"], size, slide, n)


def hot_items_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank trending items and write them as a Parquet table; returns the written table."""
    out_dir = out_dir or new_work_dir(spark, "hot_items")
    hot_items(read_table(spark, tables_dir, "user_behavior")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# --- page views and visitors per hour --------------------------------------

def hourly_page_views(behavior: DataFrame, size="1 hour") -> DataFrame:
    """View rows per tumbling window: ``window_start, window_end, pv``."""
    return tumbling_window(views(behavior), "ts", size, aggs=[F.count(F.lit(1)).alias("pv")])


def hourly_unique_visitors(behavior: DataFrame, size="1 hour") -> DataFrame:
    """Exact distinct viewers per tumbling window: ``window_start, window_end, uv``."""
    return tumbling_window(views(behavior), "ts", size, aggs=[F.count_distinct("user_id").alias("uv")])


def hourly_visitor_sketches(behavior: DataFrame, size="1 hour", lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of the viewers of each window (``sketch`` binary column).

    Sketches of several windows merge with ``hll_union_agg``; memory per window
    is fixed by ``lg_k`` (2^lg_k registers), not by the number of users.
    """
    return tumbling_window(views(behavior), "ts", size, aggs=[F.hll_sketch_agg("user_id", lg_k).alias("sketch")])


def hourly_unique_visitors_approx(behavior: DataFrame, size="1 hour", lg_k: int = 14) -> DataFrame:
    """Approximate distinct viewers per window from HLL sketches (about 1% error at ``lg_k`` 14)."""
    sk = hourly_visitor_sketches(behavior, size, lg_k)
    return sk.select("window_start", "window_end", F.hll_sketch_estimate("sketch").alias("uv_estimate"))


def hourly_visitor_slots(behavior: DataFrame, size="1 hour", multiplier: int = 61, bits: int = 30) -> DataFrame:
    """Distinct hash slots of viewers per window.

    Each user id hashes to a slot in ``[0, 2^bits)`` (several users can share
    one); the window's answer is the number of distinct slots, counted by an
    exact distinct aggregation on (window, slot) that Spark pre-aggregates
    before the shuffle.
    """
    v = views(behavior).select("ts", slot_hash("user_id", multiplier, bits).alias("_slot"))
    return tumbling_window(v, "ts", size, aggs=[F.count_distinct("_slot").alias("slots")])


def early_firing_visitor_counts(behavior: DataFrame, size="1 hour") -> DataFrame:
    """Distinct viewers of each window so far, at every distinct view time in it.

    A user counts from their first view in the window.  New users per
    (window, time) are summed in time order with a chunked running sum (per
    window and minute), so a busy window is still spread over many tasks.
    Returns ``window_end, ts, uv_so_far``.
    """
    size_us = duration_us(size)
    v = views(behavior).select("user_id", "ts", floor_to("ts", size).alias("_ws"))
    first_seen = v.groupBy("_ws", "user_id").agg(F.min("ts").alias("ts"))
    new_users = first_seen.groupBy("_ws", "ts").agg(F.count(F.lit(1)).alias("_new"))
    times = v.select("_ws", "ts").distinct()
    joined = times.join(new_users, ["_ws", "ts"], "left").withColumn("_new", F.coalesce("_new", F.lit(0)))
    out = running_aggregates(joined, "_ws", "ts", ["ts"], "_new", chunk="1 minute", prefix="_r_")
    return out.select(ts_from_us(F.col("_ws") + F.lit(size_us)).alias("window_end"), "ts",
                      F.col("_r_sum").cast("bigint").alias("uv_so_far"))


def behavior_type_counts(behavior: DataFrame) -> DataFrame:
    """Rows per behaviour value as stored."""
    return behavior.groupBy("behavior").agg(F.count(F.lit(1)).alias("count"))


# --- ingestion --------------------------------------------------------------

def validate_behavior(behavior: DataFrame) -> DataFrame:
    """Add ``reason``: why a row is invalid, or ``NULL`` for a valid row."""
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("item_id").isNull(), F.lit("missing item_id"))
        .when(F.col("ts").isNull(), F.lit("missing ts"))
        .when(F.col("behavior").isNull() | ~F.col("behavior").isin(*BEHAVIORS), F.lit("unknown behavior"))
    )
    return behavior.withColumn("reason", reason)


def ingest_user_behavior(behavior: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Write valid rows partitioned by UTC ``day`` and invalid ones, with a reason, to quarantine.

    Partitions are overwritten dynamically, so a rerun replaces exactly the days it writes.
    """
    checked = validate_behavior(behavior)
    good = checked.filter(F.col("reason").isNull()).drop("reason").withColumn("day", F.to_date("ts"))
    (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(out_dir))
    checked.filter(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_dir)


def read_ingested_behavior(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["user_behavior"] + ", day date").parquet(out_dir)


def ingest_user_behavior_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ingest_user_behavior")
    out_dir = os.path.join(work, "table")
    ingest_user_behavior(read_table(spark, tables_dir, "user_behavior"), out_dir, os.path.join(work, "quarantine"))
    return read_ingested_behavior(spark, out_dir)


# --- sampling ---------------------------------------------------------------

#: What names a row of a table read from files, however the files are split.
ROW_IN_FILE = ("_metadata.file_name", "_metadata.row_index")


def _draw(seed: int, row: Sequence[str]) -> Column:
    """A number in [0, 1) that depends on the seed and the row alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *row), F.lit(2**52)) / F.lit(float(2**52))


def sample_bernoulli(df: DataFrame, fraction: float = 0.5, seed: int = 42, row: Sequence[str] = ROW_IN_FILE) -> DataFrame:
    """Each row kept at most once, independently with probability ``fraction``.

    ``row`` names columns that tell rows apart; the same seed and rows give the same sample.
    """
    return df.filter(_draw(seed, row) < fraction)


def sample_poisson(df: DataFrame, rate: float = 2.0, seed: int = 42, row: Sequence[str] = ROW_IN_FILE) -> DataFrame:
    """Each row repeated a Poisson(``rate``) number of times; repeatable as ``sample_bernoulli``."""
    bounds, term, total = [], math.exp(-rate), 0.0
    while total < 1 - 1e-12 and len(bounds) < 20 + 10 * rate:
        total += term
        bounds.append(total)
        term *= rate / len(bounds)
    drawn = _draw(seed, row)
    times = sum((drawn >= F.lit(b)).cast("int") for b in bounds)
    return df.select(*df.columns, F.explode(F.array_repeat(F.lit(True), times)).alias("_")).drop("_")


# --- jobs over a tables folder ---------------------------------------------

def _behavior(spark, tables_dir):
    return read_table(spark, tables_dir, "user_behavior")


def hourly_page_views_job(spark, tables_dir):
    return hourly_page_views(_behavior(spark, tables_dir))


def hourly_unique_visitors_job(spark, tables_dir):
    return hourly_unique_visitors(_behavior(spark, tables_dir))


def hourly_unique_visitors_approx_job(spark, tables_dir):
    return hourly_unique_visitors_approx(_behavior(spark, tables_dir))


def hourly_visitor_slots_job(spark, tables_dir):
    return hourly_visitor_slots(_behavior(spark, tables_dir))


def early_firing_visitor_counts_job(spark, tables_dir):
    return early_firing_visitor_counts(_behavior(spark, tables_dir))


def behavior_type_counts_job(spark, tables_dir):
    return behavior_type_counts(_behavior(spark, tables_dir))


def sample_behavior_bernoulli_job(spark, tables_dir):
    return sample_bernoulli(_behavior(spark, tables_dir))


def sample_behavior_poisson_job(spark, tables_dir):
    return sample_poisson(_behavior(spark, tables_dir))


# --- DuckDB statements of the same results, used by the tests ---------------

HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp(b) AS window_start, make_timestamp(b + 3600000000) AS window_end, count(*) AS pv
FROM (SELECT epoch_us(ts) // 3600000000 * 3600000000 AS b FROM user_behavior WHERE behavior = 'pv') GROUP BY b
"""

HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp(b) AS window_start, make_timestamp(b + 3600000000) AS window_end, count(DISTINCT user_id) AS uv
FROM (SELECT user_id, epoch_us(ts) // 3600000000 * 3600000000 AS b FROM user_behavior WHERE behavior = 'pv') GROUP BY b
"""

HOURLY_VISITOR_SLOTS_SQL = """
SELECT make_timestamp(b) AS window_start, make_timestamp(b + 3600000000) AS window_end, count(DISTINCT h) AS slots
FROM (SELECT epoch_us(ts) // 3600000000 * 3600000000 AS b,
             list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)),
                         lambda h, c: (h * 61 + c) % 1073741824, 0) AS h
      FROM user_behavior WHERE behavior = 'pv') GROUP BY b
"""

EARLY_FIRING_VISITOR_COUNTS_SQL = """
WITH v AS (SELECT user_id, ts, epoch_us(ts) // 3600000000 * 3600000000 AS b FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT b, user_id, min(ts) AS ts FROM v GROUP BY b, user_id),
t AS (SELECT DISTINCT b, ts FROM v)
SELECT make_timestamp(t.b + 3600000000) AS window_end, t.ts,
       (SELECT count(*) FROM f WHERE f.b = t.b AND f.ts <= t.ts) AS uv_so_far
FROM t
"""

BEHAVIOR_TYPE_COUNTS_SQL = "SELECT behavior, count(*) AS count FROM user_behavior GROUP BY behavior"

INGEST_USER_BEHAVIOR_SQL = """
SELECT user_id, item_id, category_id, behavior, ts, CAST(ts AS DATE) AS day FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
"""

RUNNING_PAGE_VIEWS_SQL = "SELECT count(*) AS pv FROM user_behavior WHERE behavior = 'pv'"

RUNNING_UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"

VISITORS_BY_WINDOW_END_SQL = f"SELECT window_end, uv FROM ({HOURLY_UNIQUE_VISITORS_SQL})"
