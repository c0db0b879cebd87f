"""App-log jobs: routing by log type, event decoding and coupon-abuse alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import duration_us, floor_to, pane_width_us, ts_from_us
from tidemark.operators.general import reuse
from tidemark.session import new_work_dir
from tidemark.sources.app_log import decode_events, invalid_payloads, is_json_object, parse_payloads
from tidemark.sources.tables import read_table


def route_app_logs(logs: DataFrame) -> DataFrame:
    """JSON-object payloads with their ``topic``: ``startup`` when ``logType`` is exactly that, else ``event``."""
    ok = logs.filter(is_json_object(F.col("payload")))
    topic = F.when(F.get_json_object("payload", "$.logType") == "startup", F.lit("startup")).otherwise(F.lit("event"))
    return ok.select("offset_id", topic.alias("topic"), "payload")


def run_routing(logs: DataFrame, archive_dir: str, routed_dir: str, quarantine_dir: str,
                publish=None) -> None:
    """Archive every payload, quarantine non-objects, write routed payloads partitioned by topic.

    ``publish(routed)`` sends routed rows to a message queue (for example
    ``sinks.database.write_kafka``); without it the topic folders are the output.
    """
    logs.write.mode("overwrite").parquet(archive_dir)
    routed = route_app_logs(logs)
    routed.write.mode("overwrite").partitionBy("topic").parquet(routed_dir)
    logs.filter(~is_json_object(F.col("payload")) | F.col("payload").isNull()).withColumn(
        "reason", F.lit("not a JSON object")).write.mode("overwrite").parquet(quarantine_dir)
    if publish is not None:
        publish(routed)


def coupon_abuse(events: DataFrame, size="5 minutes", slide="6 seconds", min_users: int = 4,
                 materialize: bool = True) -> DataFrame:
    """Devices where ``min_users`` or more accounts took coupons in a window and no item was clicked.

    ``events`` are decoded event rows (``mid, uid, event_id, item_id, ts``);
    those without a ``mid`` belong to no device and are left out.
    Every sliding window is made of ``size / slide`` panes of ``gcd(size,
    slide)``.  The events are reduced once, per pane and device (coupon
    accounts and items, click count, event ids).  A window lies in two
    neighbouring blocks as long as itself, so only devices with ``min_users``
    accounts in two such blocks can alert there: their accounts and clicks
    alone are copied into windows.  Then each alerting window is expanded
    into its panes and joined back to the pane table for its details, so the
    lists are built for alerts only.  The pane table feeds three branches; with
    ``materialize`` it is checkpointed once (to the shared checkpoint folder)
    so the payloads are parsed and reduced a single time.
    Returns ``window_end, mid, uids, item_ids, events`` with sorted distinct
    accounts and items and the sorted event ids, repeats kept.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    pane_us = pane_width_us(size, slide)
    is_coupon = F.col("event_id") == "coupon"
    # One pass over the events: everything later steps need, per pane and device.
    panes = events.filter(F.col("mid").isNotNull()).groupBy(floor_to("ts", pane_us / 1e6).alias("_pane"), "mid").agg(
        F.collect_set(F.when(is_coupon, F.col("uid"))).alias("_uids"),
        F.collect_set(F.when(is_coupon, F.col("item_id").cast("string"))).alias("_items"),
        F.count_if(F.col("event_id") == "clickItem").alias("_clicks"),
        F.collect_list("event_id").alias("_events"),
    )
    if materialize:
        panes = reuse(panes, durable=True)
    # Block b holds the windows that start in it; a pane can count in those of its own block and of the one before.
    block = F.floor(F.col("_pane") / F.lit(size_us))
    in_blocks = F.explode(F.array(block - 1, block)).alias("_b")
    crowded = (panes.select(in_blocks, "mid", F.explode("_uids").alias("uid")).distinct()
               .groupBy("_b", "mid").agg(F.count(F.lit(1)).alias("_users")).filter(F.col("_users") >= min_users).select("_b", "mid"))
    last_start = F.col("_pane") - F.pmod(F.col("_pane"), F.lit(slide_us))
    starts = F.filter(F.sequence(last_start - F.lit(size_us - slide_us), last_start, F.lit(slide_us)),
                      lambda start: F.floor(start / F.lit(size_us)) == F.col("_b"))
    # An account's coupon, or a click as a row without account.
    marks = F.concat("_uids", F.when(F.col("_clicks") > 0, F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>")))
    held = panes.select(in_blocks, "_pane", "mid", marks.alias("_marks")).filter(F.size("_marks") > 0).join(crowded, ["_b", "mid"], "left_semi")
    alerts = (held.select("mid", "_marks", F.explode(starts).alias("_ws")).select("_ws", "mid", F.explode("_marks").alias("uid")).distinct()
              .groupBy("_ws", "mid").agg(F.count("uid").alias("_users"), F.count_if(F.col("uid").isNull()).alias("_clicks"))
              .filter((F.col("_users") >= min_users) & (F.col("_clicks") == 0)).select((F.col("_ws") + F.lit(size_us)).alias("_we"), "mid"))
    # each alerting window, expanded into its panes and joined to their details
    members = alerts.select("_we", "mid", F.explode(F.sequence(F.col("_we") - F.lit(size_us), F.col("_we") - F.lit(pane_us),
                                                                F.lit(pane_us))).alias("_pane"))
    out = members.join(panes, ["_pane", "mid"]).groupBy("_we", "mid").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_uids")))).alias("uids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_items")))).alias("item_ids"),
        F.array_sort(F.flatten(F.collect_list("_events"))).alias("events"),
    )
    return out.select(ts_from_us("_we").alias("window_end"), "mid", "uids", "item_ids", "events")


def first_startups(logs: DataFrame) -> DataFrame:
    """The first start of each device on each UTC day: ``mid, log_date, log_hour, ts``; logs without a ``mid`` are left out."""
    p = parse_payloads(logs).filter(F.col("reason").isNull() & (F.col("msg.logType") == "startup"))
    starts = p.select(F.col("msg.mid").alias("mid"), F.timestamp_millis(F.col("msg.ts")).alias("ts")).filter("mid is not null")
    first = starts.groupBy("mid", F.date_format("ts", "yyyy-MM-dd").alias("log_date")).agg(F.min("ts").alias("ts"))
    return first.select("mid", "log_date", F.date_format("ts", "HH").alias("log_hour"), "ts")


def daily_active_devices(startups: DataFrame) -> DataFrame:
    """Devices per day and hour of their first start, from ``first_startups``."""
    return startups.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("devices"))


# --- jobs over a tables folder -------------------------------------------

def _logs(spark, tables_dir):
    return read_table(spark, tables_dir, "app_log")


def route_app_logs_job(spark: SparkSession, tables_dir: str, publish=None) -> DataFrame:
    work = new_work_dir(spark, "route_app_logs")
    routed_dir = os.path.join(work, "routed")
    run_routing(_logs(spark, tables_dir), os.path.join(work, "archive"), routed_dir, os.path.join(work, "quarantine"), publish)
    return spark.read.schema("offset_id bigint, payload string, topic string").parquet(routed_dir).select(
        "offset_id", "topic", "payload")


def decode_app_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "decode_app_events")
    logs = _logs(spark, tables_dir)
    invalid_payloads(logs).write.mode("overwrite").parquet(os.path.join(work, "quarantine"))
    return decode_events(logs)


def coupon_abuse_job(spark, tables_dir):
    return coupon_abuse(decode_events(_logs(spark, tables_dir)))


def daily_active_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store invalid payloads and each device's first start of a day; return the devices per hour."""
    work = new_work_dir(spark, "daily_active_devices")
    logs = _logs(spark, tables_dir)
    invalid_payloads(logs).write.parquet(os.path.join(work, "quarantine"))
    startups = first_startups(logs)
    startups.write.parquet(os.path.join(work, "startups"))
    return daily_active_devices(spark.read.schema(startups.schema).parquet(os.path.join(work, "startups")))


# --- DuckDB statements of the same results, used by the tests ---------------

_VALID_CTE = """v AS (SELECT offset_id, payload::JSON AS j FROM app_log
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' AND json_type(payload::JSON, '$.ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
ev AS (SELECT offset_id, j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.os' AS os, j->>'$.appId' AS app_id,
  j->>'$.area' AS area, j->>'$.eventId' AS event_id, TRY_CAST(j->>'$.pageId' AS BIGINT) AS page_id,
  TRY_CAST(j->>'$.nextPageId' AS BIGINT) AS next_page_id, TRY_CAST(j->>'$.itemId' AS BIGINT) AS item_id,
  make_timestamp(CAST(floor(CAST(j->>'$.ts' AS DOUBLE)) AS BIGINT) * 1000) AS ts FROM v WHERE j->>'$.logType' = 'event')"""

DECODE_APP_EVENTS_SQL = f"""
WITH {_VALID_CTE}
SELECT *, strftime(ts, '%Y-%m-%d') AS log_date, strftime(ts, '%H') AS log_hour FROM ev
"""

ROUTE_APP_LOGS_SQL = """
SELECT offset_id, CASE WHEN payload::JSON->>'$.logType' = 'startup' THEN 'startup' ELSE 'event' END AS topic, payload
FROM app_log WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
"""

COUPON_ABUSE_SQL = f"""
WITH {_VALID_CTE},
w AS (SELECT mid, uid, event_id, CAST(item_id AS VARCHAR) AS item,
             unnest(range(t - (t % 6000000) + 6000000, t - (t % 6000000) + 306000000, 6000000)) AS we
      FROM (SELECT *, epoch_us(ts) AS t FROM ev WHERE mid IS NOT NULL)),
g AS (SELECT we, mid, list_sort(list(DISTINCT uid) FILTER (WHERE event_id = 'coupon')) AS uids,
             list_sort(list(DISTINCT item) FILTER (WHERE event_id = 'coupon' AND item IS NOT NULL)) AS item_ids,
             list_sort(list(event_id)) AS events, count(*) FILTER (WHERE event_id = 'clickItem') AS clicks
      FROM w GROUP BY we, mid)
SELECT make_timestamp(we) AS window_end, mid, uids, coalesce(item_ids, []) AS item_ids, events FROM g
WHERE clicks = 0 AND len(uids) >= 4
"""

DAILY_ACTIVE_DEVICES_SQL = """
WITH s AS (SELECT payload::JSON->>'$.mid' AS mid, make_timestamp(CAST(floor(CAST(payload::JSON->>'$.ts' AS DOUBLE)) AS BIGINT) * 1000) AS ts
  FROM app_log WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
    AND json_type(payload::JSON, '$.ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND payload::JSON->>'$.logType' = 'startup'),
f AS (SELECT mid, min(ts) AS ts FROM s WHERE mid IS NOT NULL GROUP BY mid, CAST(ts AS DATE))
SELECT strftime(ts, '%Y-%m-%d') AS log_date, strftime(ts, '%H') AS log_hour, count(*) AS devices FROM f GROUP BY ALL
"""
