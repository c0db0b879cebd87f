"""Ad-click jobs: counts per province and ad, trending pairs, and the daily click cap."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import top_n, windowed_top_n
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

CLICK_COLUMNS = ["user_id", "ad_id", "province", "city", "ts"]


def province_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (province, ad_id), repeats included."""
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("count"))


def top_ads_per_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-clicked ads in each province, ties by smaller ad id."""
    ranked = top_n(province_ad_clicks(clicks), "province", [F.col("count").desc(), F.col("ad_id")], n)
    return ranked.select("province", F.col("rank").cast("int").alias("rank"), "ad_id", "count")


def hot_province_ads(clicks: DataFrame, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """Top (province, ad) pairs of each sliding window, ranked across provinces together."""
    return windowed_top_n(clicks.select("province", "ad_id", "ts"), "ts", ["province", "ad_id"], size, slide, n)


def hot_user_ads(clicks: DataFrame, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """Top (user, ad) pairs of each sliding window, ties by smaller user id then ad id."""
    return windowed_top_n(clicks.select("user_id", "ad_id", "ts"), "ts", ["user_id", "ad_id"], size, slide, n)


def _daily(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("day", F.to_date("ts"))


def capped_clicks(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """The first ``cap`` clicks of every (user, ad, UTC day) in time order; the rest are dropped.

    A per-group row limit that Spark applies in every partition before the
    shuffle, so even a group with a huge number of clicks ships at most ``cap``
    rows per partition.
    """
    ranked = top_n(_daily(clicks), ["user_id", "ad_id", "day"], [F.col("ts")], cap, rank_col="_n")
    return ranked.select(*CLICK_COLUMNS)


def click_cap_alerts(clicks: DataFrame, cap: int = 100) -> DataFrame:
    """One alert per (user, ad, UTC day) with more than ``cap`` clicks.

    Returns ``user_id, ad_id, day, clicks, alert_ts`` where ``alert_ts`` is the
    time of the click that broke the cap.
    """
    daily = _daily(clicks)
    totals = daily.groupBy("user_id", "ad_id", "day").agg(F.count(F.lit(1)).alias("clicks")).filter(F.col("clicks") > cap)
    breaking = top_n(daily.select("user_id", "ad_id", "day", "ts"), ["user_id", "ad_id", "day"], [F.col("ts")], cap + 1,
                     rank_col="_n").filter(F.col("_n") == cap + 1)
    return totals.join(breaking.select("user_id", "ad_id", "day", F.col("ts").alias("alert_ts")),
                       ["user_id", "ad_id", "day"]).select("user_id", "ad_id", "day", "clicks", "alert_ts")


def run_click_cap(clicks: DataFrame, alerts_dir: str, passed_dir: str, cap: int = 100) -> None:
    """Write the alerts as a table and the capped click stream as a side output."""
    click_cap_alerts(clicks, cap).write.mode("overwrite").parquet(alerts_dir)
    capped_clicks(clicks, cap).write.mode("overwrite").parquet(passed_dir)


def hot_user_ads_capped(clicks: DataFrame, cap: int = 100, size="1 hour", slide="5 minutes", n: int = 3) -> DataFrame:
    """Trending (user, ad) pairs counted only over clicks that pass the daily cap."""
    return hot_user_ads(capped_clicks(clicks, cap), size, slide, n)


def dedup_clicks(clicks: DataFrame) -> DataFrame:
    """Collapse exact repeats (equal in every column, nulls equal)."""
    return clicks.select(*CLICK_COLUMNS).distinct()


def clicks_with_area(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Each click with the sales area of its city name; unknown or null cities give a null area."""
    dim = cities.select(F.col("city_name").alias("city"), "area")
    return clicks.select(*CLICK_COLUMNS).join(dim, "city", "left").select(*CLICK_COLUMNS, "area")


# --- jobs over a tables folder -------------------------------------------

def _clicks(spark, tables_dir):
    return read_table(spark, tables_dir, "ad_clicks")


def province_ad_clicks_job(spark, tables_dir):
    return province_ad_clicks(_clicks(spark, tables_dir))


def top_ads_per_province_job(spark, tables_dir):
    return top_ads_per_province(_clicks(spark, tables_dir))


def hot_province_ads_job(spark, tables_dir):
    return hot_province_ads(_clicks(spark, tables_dir))


def hot_user_ads_job(spark, tables_dir):
    return hot_user_ads(_clicks(spark, tables_dir))


def click_cap_blacklist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "click_cap")
    alerts_dir = os.path.join(work, "alerts")
    run_click_cap(_clicks(spark, tables_dir), alerts_dir, os.path.join(work, "passed"))
    return spark.read.parquet(alerts_dir)


def hot_user_ads_capped_job(spark, tables_dir):
    return hot_user_ads_capped(_clicks(spark, tables_dir))


def ad_clicks_dedup_job(spark, tables_dir):
    return dedup_clicks(_clicks(spark, tables_dir))


def ad_clicks_with_area_job(spark, tables_dir):
    return clicks_with_area(_clicks(spark, tables_dir), read_table(spark, tables_dir, "city_info"))


# --- DuckDB statements of the same results, used by the tests ---------------

PROVINCE_AD_CLICKS_SQL = "SELECT province, ad_id, count(*) AS count FROM ad_clicks GROUP BY province, ad_id"

TOP_ADS_PER_PROVINCE_SQL = """
SELECT province, CAST(rk AS INTEGER) AS rank, ad_id, count FROM (
  SELECT province, ad_id, count(*) AS count,
         row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, ad_id) AS rk
  FROM ad_clicks GROUP BY province, ad_id) WHERE rk <= 3
"""

_SLIDE_1H_5MIN = """unnest(range(t - (t % 300000000) + 300000000, t - (t % 300000000) + 3900000000, 300000000)) AS we"""

HOT_PROVINCE_ADS_SQL = f"""
WITH e AS (SELECT province, ad_id, {_SLIDE_1H_5MIN} FROM (SELECT province, ad_id, epoch_us(ts) AS t FROM ad_clicks)),
c AS (SELECT we, province, ad_id, count(*) AS cnt FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, province, ad_id) AS rk FROM c)
SELECT make_timestamp(we) AS window_end, CAST(rk AS INTEGER) AS rank, province, ad_id, cnt AS count FROM r WHERE rk <= 3
"""

HOT_USER_ADS_SQL = f"""
WITH e AS (SELECT user_id, ad_id, {_SLIDE_1H_5MIN} FROM (SELECT user_id, ad_id, epoch_us(ts) AS t FROM ad_clicks)),
c AS (SELECT we, user_id, ad_id, count(*) AS cnt FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, user_id, ad_id) AS rk FROM c)
SELECT make_timestamp(we) AS window_end, CAST(rk AS INTEGER) AS rank, user_id, ad_id, cnt AS count FROM r WHERE rk <= 3
"""

CLICK_CAP_BLACKLIST_SQL = """
WITH d AS (SELECT user_id, ad_id, CAST(ts AS DATE) AS day, ts,
                  row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE) ORDER BY ts) AS n,
                  count(*) OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE)) AS clicks FROM ad_clicks)
SELECT user_id, ad_id, day, clicks, ts AS alert_ts FROM d WHERE n = 101
"""

HOT_USER_ADS_CAPPED_SQL = f"""
WITH k AS (SELECT user_id, ad_id, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE) ORDER BY ts) AS n
           FROM ad_clicks) WHERE n <= 100),
e AS (SELECT user_id, ad_id, {_SLIDE_1H_5MIN} FROM (SELECT user_id, ad_id, epoch_us(ts) AS t FROM k)),
c AS (SELECT we, user_id, ad_id, count(*) AS cnt FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, user_id, ad_id) AS rk FROM c)
SELECT make_timestamp(we) AS window_end, CAST(rk AS INTEGER) AS rank, user_id, ad_id, cnt AS count FROM r WHERE rk <= 3
"""

AD_CLICKS_DEDUP_SQL = "SELECT DISTINCT user_id, ad_id, province, city, ts FROM ad_clicks"

AD_CLICKS_WITH_AREA_SQL = """
SELECT a.user_id, a.ad_id, a.province, a.city, a.ts, c.area FROM ad_clicks a LEFT JOIN city_info c ON a.city = c.city_name
"""
