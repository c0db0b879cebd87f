"""A daily cap on the clicks of a stream: counts per user, ad and UTC day, handed from batch to batch."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import top_n
from tidemark.streaming.runner import BatchState, EventClock

KEYS = ["user_id", "ad_id", "day"]


class DailyClickCap:
    """Clicks pass in event-time order, up to ``cap`` per user, ad and day; a day over it raises one alert when it closes.

    A click waits until the watermark has passed it, since earlier ones can still arrive; those behind the
    watermark are dropped.  Each batch is counted as a whole, so its time grows with its clicks and not with the number of keys.
    """

    def __init__(self, state_dir: str, cap: int, delay):
        self.cap = cap
        self.clock = EventClock(os.path.join(state_dir, "clock"), delay)
        self.waiting = BatchState(os.path.join(state_dir, "waiting"), "user_id bigint, ad_id bigint, province string, city string, ts timestamp")
        self.days = BatchState(os.path.join(state_dir, "days"),
                               "user_id bigint, ad_id bigint, day date, clicks bigint, alert_ts timestamp, closed boolean")

    @staticmethod
    def marked(clicks: DataFrame, heartbeat: Column | None) -> DataFrame:
        """The clicks as ``release`` takes them; heartbeats only move the time."""
        is_click = F.lit(True) if heartbeat is None else ~F.coalesce(heartbeat, F.lit(False))
        return clicks.select("user_id", "ad_id", "province", "city", "ts", is_click.alias("is_click"))

    def release(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, int | None]:
        """The clicks that pass, the alerts of closed days, and the time before which all clicks are released."""
        spark = batch.sparkSession
        _, now = self.clock.tick(batch, batch_id, F.col("ts"))
        time = F.unix_micros("ts")
        watermark = F.lit(now if now is not None else -2**63)
        earlier = self.waiting.before(spark, batch_id)
        self.waiting.leave(earlier.unionByName(batch.filter("is_click").drop("is_click")).filter(time >= watermark), batch_id)

        ready = earlier.filter(time < watermark).withColumn("day", F.to_date("ts"))
        days = self.days.before(spark, batch_id).filter("NOT closed").drop("closed")
        counted = days.select(*(F.col(k).alias(f"_{k}") for k in KEYS), F.col("clicks").alias("_before"))
        # One more than the cap: the click that breaks it.
        first = top_n(ready, KEYS, [F.col("ts")], self.cap + 1, rank_col="_n")
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]
        numbered = first.join(counted, same, "left").withColumn("_n", F.col("_n") + F.coalesce("_before", F.lit(0)))
        breaking = numbered.filter(F.col("_n") == self.cap + 1).select(*KEYS, F.lit(0).cast("bigint").alias("clicks"), F.col("ts").alias("alert_ts"))
        new = ready.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("clicks")).withColumn("alert_ts", F.lit(None).cast("timestamp"))
        ends = F.unix_micros(F.date_add("day", 1).cast("timestamp"))
        totals = days.unionByName(new).unionByName(breaking).groupBy(*KEYS).agg(
            F.sum("clicks").alias("clicks"), F.min("alert_ts").alias("alert_ts")).withColumn("closed", ends <= watermark)
        alerts = self.days.leave(totals, batch_id).filter((F.col("clicks") > self.cap) & F.col("closed")).drop("closed")
        passed = numbered.filter(F.col("_n") <= self.cap).select("user_id", "ad_id", "province", "city", "ts")
        return passed, alerts, now
