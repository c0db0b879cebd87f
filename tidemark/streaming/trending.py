"""Trending keys on streams whose rows may come late or pass another stateful step first."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import duration_us, floor_to
from tidemark.sources.access_log import split_access_log
from tidemark.streaming.daily_cap import DailyClickCap
from tidemark.streaming.ranking import TopPerWindow
from tidemark.streaming.runner import batch_writer, read_batches, run_to_end


def hot_urls_stream(lines: DataFrame, out_dir: str, late_dir: str, state_dir: str, checkpoint: str, size="10 minutes", slide="5 seconds",
                    n: int = 3, delay="1 minute", heartbeat: Column | None = None) -> None:
    """Most-requested URLs per sliding window of a raw web log.

    A window closes once a line ``delay`` later than its end has been read.  A line
    that comes after some of its windows have closed counts in the others and
    is set aside in ``late_dir``.  ``heartbeat`` is a condition on ``url``.
    """
    requests = split_access_log(lines).select("line", "url", "ts", "parsed")
    top = TopPerWindow({"url": "string"}, out_dir, state_dir, size, slide, n)
    write_late = batch_writer(late_dir)
    is_heartbeat = F.lit(False) if heartbeat is None else F.coalesce(heartbeat, F.lit(False))

    def count(batch: DataFrame, batch_id: int) -> None:
        closed, largest = top.mark(batch.sparkSession, batch_id)
        missed = floor_to("ts", slide) + top.slide_us <= F.lit(closed if closed is not None else -2**63)
        # Kept before the filter, so that each line is parsed once; its text is kept only where it is written.
        kept = batch.select(F.when(missed, F.col("line")).alias("line"), "url", "ts", "parsed", missed.alias("missed")).persist()
        try:
            parsed = kept.filter("parsed")
            rows = parsed.filter(~is_heartbeat)
            write_late(rows.filter("missed").select("line", "url", "ts"), batch_id)
            newest = parsed.agg(F.max(F.unix_micros("ts"))).first()[0]
            largest = max((t for t in (largest, newest) if t is not None), default=None)
            top.add(rows.select("url", "ts"), None if largest is None else largest - duration_us(delay), largest, batch_id)
        finally:
            kept.unpersist()

    run_to_end(requests, checkpoint, count)


def read_hot_urls(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "window_end timestamp, rank int, url string, count bigint").drop("batch_id")


def read_late_lines(spark: SparkSession, late_dir: str) -> DataFrame:
    return read_batches(spark, late_dir, "line string, url string, ts timestamp").drop("batch_id")


def hot_user_ads_capped_stream(clicks: DataFrame, out_dir: str, alerts_dir: str, state_dir: str, checkpoint: str, cap: int = 100, size="1 hour",
                               slide="5 minutes", n: int = 3, delay="3 hours", heartbeat: Column | None = None) -> None:
    """Trending (user, ad) pairs over the clicks that pass the daily cap, and one alert per pair and day over it.

    The cap releases clicks in event-time order, up to the watermark; that time closes the windows.
    """
    limit = DailyClickCap(os.path.join(state_dir, "cap"), cap, delay)
    top = TopPerWindow({"user_id": "bigint", "ad_id": "bigint"}, out_dir, state_dir, size, slide, n)
    write_alerts = batch_writer(alerts_dir)

    def count(batch: DataFrame, batch_id: int) -> None:
        passed, alerts, released_us = limit.release(batch, batch_id)
        write_alerts(alerts, batch_id)
        top.add(passed.select("user_id", "ad_id", "ts"), released_us, released_us, batch_id)

    run_to_end(limit.marked(clicks, heartbeat), checkpoint, count)


def read_hot_user_ads(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "window_end timestamp, rank int, user_id bigint, ad_id bigint, count bigint").drop("batch_id")
