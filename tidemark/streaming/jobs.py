"""Stream jobs: continuous forms of the traffic, ad, login, order, sensor and app-log jobs.

Each ``*_stream`` function takes streaming DataFrames, writes micro-batches to
``out_dir`` (one ``batch_id=N`` folder per batch) with its state in
``checkpoint``, runs until the available input is processed, and can be run
again on the same folders to resume.  ``read_*`` functions turn an output
folder into the job's current result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import duration_us
from tidemark.plans.applogs import coupon_abuse
from tidemark.plans.logins import consecutive_login_failures
from tidemark.plans.text import words
from tidemark.session import new_work_dir, ship_package
from tidemark.sources.app_log import events_of, parse_payloads
from tidemark.sources.tables import stream_table
from tidemark.streaming import pairing
from tidemark.streaming.daily_cap import DailyClickCap
from tidemark.streaming.processors import (CountChangelog, LoginFailPairs, OrderTimeout, PaymentOutcomes,
                                          RisingAlert, RunningLevels, SensorDigest)
from tidemark.streaming.ranking import TopPerWindow
from tidemark.streaming.runner import (BatchState, EventClock, batch_writer, read_batch, read_batches, run_to_end, split_batch_writer,
                                      use_rocksdb_state)


def _drop_heartbeats(df: DataFrame, heartbeat: Column | None, ts: str = "ts") -> DataFrame:
    """Drop heartbeat rows after the watermark has seen them.

    The predicate also names the event-time column, which keeps the optimizer
    from pushing it below the watermark (where heartbeats would never count).
    """
    if heartbeat is None:
        return df
    return df.filter(_kept(~F.coalesce(heartbeat, F.lit(False)), ts))


def _kept(pred: Column, ts: str = "ts") -> Column:
    """A filter on watermarked rows that stays above the watermark.

    Spark pushes conjuncts that do not name the event-time column below the
    watermark, where filtered-out heartbeats (or any dropped row) would no
    longer move event time.  Wrapping the predicate in one expression over
    ``ts`` keeps every row counted by the watermark.
    """
    return F.when(F.col(ts).isNotNull(), pred)


def _micros_to_ts(c: str) -> Column:
    return F.timestamp_micros(F.col(c))


def latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last-written row per key (largest ``order``), for upsert-style outputs."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


# --- traffic ----------------------------------------------------------------

def _top_per_window(rows: DataFrame, counts: Column, keys: dict[str, str], out_dir: str, checkpoint: str, size, slide, n: int, delay) -> None:
    """The ``n`` most frequent ``keys`` per sliding window, each window written once after the watermark passes its end.

    Only rows that meet ``counts`` are counted; all move the watermark.
    """
    top = TopPerWindow(keys, out_dir, os.path.join(checkpoint, "windows"), size, slide, n)
    delay_us = duration_us(delay)

    def rank(batch: DataFrame, batch_id: int) -> None:
        _, before = top.mark(batch.sparkSession, batch_id)
        newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        largest = max((t for t in (before, newest) if t is not None), default=None)
        top.add(batch.filter("counts").drop("counts"), None if before is None else before - delay_us, largest, batch_id)

    run_to_end(rows.select("ts", *keys, F.coalesce(counts, F.lit(False)).alias("counts")), checkpoint, rank)


def _no_heartbeat(heartbeat: Column | None) -> Column:
    return F.lit(True) if heartbeat is None else ~F.coalesce(heartbeat, F.lit(False))


def hot_items_stream(behavior: DataFrame, out_dir: str, checkpoint: str, size="1 hour", slide="5 minutes", n: int = 3,
                     delay="4 hours", heartbeat: Column | None = None) -> None:
    """Trending items per sliding window."""
    views = _no_heartbeat(heartbeat) & (F.col("behavior") == "pv")
    _top_per_window(behavior, views, {"item_id": "bigint"}, out_dir, checkpoint, size, slide, n, delay)


def read_hot_items(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "window_end timestamp, rank int, item_id bigint, count bigint").drop("batch_id")


#: Who or where an ad is clicked, as ranked by ``hot_ads_stream``.
AD_KEYS = {"province": "string", "user_id": "bigint"}


def hot_ads_stream(clicks: DataFrame, by: str, out_dir: str, checkpoint: str, size="1 hour", slide="5 minutes", n: int = 3,
                   delay="3 hours", heartbeat: Column | None = None) -> None:
    """Trending pairs of ``by`` (a key of ``AD_KEYS``) and ad per sliding window."""
    _top_per_window(clicks, _no_heartbeat(heartbeat), {by: AD_KEYS[by], "ad_id": "bigint"}, out_dir, checkpoint, size, slide, n, delay)


def read_hot_ads(spark: SparkSession, out_dir: str, by: str) -> DataFrame:
    return read_batches(spark, out_dir, f"window_end timestamp, rank int, {by} {AD_KEYS[by]}, ad_id bigint, count bigint").drop("batch_id")


def running_page_views_stream(behavior: DataFrame, out_dir: str, checkpoint: str) -> None:
    """A single running total of page views, updated every micro-batch."""
    total = behavior.filter(F.col("behavior") == "pv").groupBy().agg(F.count(F.lit(1)).alias("pv"))
    run_to_end(total, checkpoint, batch_writer(out_dir), "update")


def read_running_total(spark: SparkSession, out_dir: str, column: str) -> DataFrame:
    b = read_batches(spark, out_dir, f"{column} bigint")
    return b.orderBy(F.col("batch_id").desc()).limit(1).select(column)


def running_unique_visitors_stream(behavior: DataFrame, out_dir: str, checkpoint: str) -> None:
    """A running exact count of distinct viewers: seen users live in checkpointed state.

    ``dropDuplicates`` emits each user once, the first time they view; each
    batch adds its new users to the total of the batch before it, and fails if that is missing.
    """
    new_users = behavior.filter(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
    write = batch_writer(out_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        before = 0
        if batch_id > 0:
            before = read_batch(batch.sparkSession, out_dir, batch_id - 1, "uv bigint").first()[0]
        write(batch.agg((F.lit(before) + F.count(F.lit(1))).alias("uv")), batch_id)

    run_to_end(new_users, checkpoint, add, "append")


def streaming_word_count_stream(docs: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running word counts; each micro-batch writes the words whose counts changed."""
    counts = words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_to_end(counts, checkpoint, batch_writer(out_dir), "update")


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    b = read_batches(spark, out_dir, "word string, count bigint")
    return b.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def sensor_processing_time_stream(readings: DataFrame, out_dir: str, checkpoint: str, size="5 seconds") -> None:
    """Readings per sensor in tumbling windows of arrival time (stamped when a row is read).

    The watermark follows the arrival time, so windows leave the state soon after they end.
    """
    stamped = readings.withColumn("arrival_ts", F.current_timestamp()).withWatermark("arrival_ts", size)
    counts = stamped.groupBy(F.window("arrival_ts", size), "sensor_id").agg(F.count(F.lit(1)).alias("readings"))
    flat = counts.select("sensor_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "readings")
    run_to_end(flat, checkpoint, batch_writer(out_dir), "update")


def read_processing_time_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    b = read_batches(spark, out_dir, "sensor_id string, window_start timestamp, window_end timestamp, readings bigint")
    return latest(b, ["sensor_id", "window_start"], ["batch_id"]).drop("batch_id")


# --- stateful processors ---------------------------------------------------

def _transform(df: DataFrame, keys: list[str], processor, schema: str) -> DataFrame:
    use_rocksdb_state(df.sparkSession)
    ship_package(df.sparkSession)
    processor.key_columns = keys
    return df.groupBy(*keys).transformWithStateInPandas(processor, schema, "Append", "EventTime")


def click_cap_stream(clicks: DataFrame, alerts_dir: str, passed_dir: str, checkpoint: str, cap: int = 100,
                     delay="3 hours", heartbeat: Column | None = None) -> None:
    """Daily click cap with per-(user, ad, day) counts in checkpointed state.

    Clicks pass in event-time order up to the cap; one alert per key and day
    is emitted when the day closes (the watermark passes midnight), with the
    day's total and the time of the click that broke the cap.
    """
    limit = DailyClickCap(os.path.join(checkpoint, "cap"), cap, delay)
    write_alerts, write_passed = batch_writer(alerts_dir), batch_writer(passed_dir)

    def release(batch: DataFrame, batch_id: int) -> None:
        passed, alerts, _ = limit.release(batch, batch_id)
        write_alerts(alerts, batch_id)
        write_passed(passed, batch_id)

    run_to_end(limit.marked(clicks, heartbeat), checkpoint, release)


def read_click_cap_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return read_batches(spark, alerts_dir, "user_id bigint, ad_id bigint, day date, clicks bigint, alert_ts timestamp").drop("batch_id")


def login_fail_stream(logins: DataFrame, out_dir: str, checkpoint: str, within="2 seconds", delay="10 seconds",
                      heartbeat: Column | None = None) -> None:
    """Consecutive failures at most ``within`` apart, replayed per user in event-time order."""
    s = _drop_heartbeats(logins.withWatermark("ts", delay), heartbeat)
    fails = s.filter(_kept(F.col("event_type") == "fail")).select("user_id", F.unix_micros("ts").alias("t_us"))
    out = _transform(fails, ["user_id"], LoginFailPairs(duration_us(within)), "user_id bigint, first_us bigint, second_us bigint")
    flat = out.select("user_id", _micros_to_ts("first_us").alias("first_ts"), _micros_to_ts("second_us").alias("second_ts"))
    run_to_end(flat, checkpoint, batch_writer(out_dir))


def read_login_fail_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "user_id bigint, first_ts timestamp, second_ts timestamp").drop("batch_id")


def consecutive_failures_stream(logins: DataFrame, out_dir: str, checkpoint: str, within="2 seconds", delay="10 seconds",
                                heartbeat: Column | None = None) -> None:
    """Two failed logins of a user in a row, less than ``within`` apart; a success between them breaks the pair.

    Attempts that a later one can still pair with are handed from batch to
    batch; each batch is searched as the batch job does.
    """
    clock, within_us = EventClock(os.path.join(checkpoint, "clock"), delay), duration_us(within)
    waiting = BatchState(os.path.join(checkpoint, "attempts"), "user_id bigint, event_type string, ts timestamp")
    write, time = batch_writer(out_dir), F.unix_micros("ts")

    def find(batch: DataFrame, batch_id: int) -> None:
        closed, until = (F.lit(-2**62 if t is None else t) for t in clock.advance(batch, batch_id, F.col("ts")))
        new = batch.filter(F.col("is_attempt") & (time >= closed)).drop("is_attempt")
        old = waiting.before(batch.sparkSession, batch_id).filter(time > closed - within_us)
        # As a struct, the users of attempts without one are equal.
        attempts = waiting.leave(old.unionByName(new), batch_id).withColumn("user_id", F.struct("user_id"))
        pairs = consecutive_login_failures(attempts.filter(time < until), within)
        write(pairs.filter(F.unix_micros("second_ts") >= closed).select("user_id.user_id", "first_ts", "second_ts"), batch_id)

    run_to_end(logins.select("user_id", "event_type", "ts", _no_heartbeat(heartbeat).alias("is_attempt")), checkpoint, find)


def payment_outcomes_stream(orders: DataFrame, out_dir: str, timed_out_dir: str, checkpoint: str, within="900 seconds",
                            delay="1 minute", heartbeat: Column | None = None) -> None:
    """Every created order once, as paid or as timed out; those timed out also go to ``timed_out_dir``."""
    s = _drop_heartbeats(orders.withWatermark("ts", delay), heartbeat).filter(_kept(F.col("event_type").isin("create", "pay")))
    ev = s.select("order_id", F.unix_micros("ts").alias("t_us"), (F.col("event_type") == "pay").cast("int").alias("is_pay"))
    out = _transform(ev, ["order_id"], PaymentOutcomes(duration_us(within)), "order_id bigint, create_us bigint, outcome string, end_us bigint")
    seconds = F.when(F.col("outcome") == "paid", F.floor((F.col("end_us") - F.col("create_us")) / F.lit(1_000_000)))
    flat = out.select("order_id", _micros_to_ts("create_us").alias("create_ts"), "outcome", _micros_to_ts("end_us").alias("end_ts"),
                      seconds.cast("bigint").alias("seconds"))
    run_to_end(flat, checkpoint, split_batch_writer({
        "all": (out_dir, lambda b: b), "timed_out": (timed_out_dir, lambda b: b.filter(F.col("outcome") == "timed_out"))}))


def read_payment_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "order_id bigint, create_ts timestamp, outcome string, end_ts timestamp, "
                        "seconds bigint").drop("batch_id")


def order_status_stream(orders: DataFrame, out_dir: str, checkpoint: str, timeout="900 seconds", retention="2 hours",
                        delay="1 minute", heartbeat: Column | None = None) -> None:
    """Order timeouts with deadline timers: ``unpaid`` at the deadline, revised by a later pay."""
    s = _drop_heartbeats(orders.withWatermark("ts", delay), heartbeat)
    ev = s.filter(_kept(F.col("event_type").isin("create", "pay"))).select(
        "order_id", F.unix_micros("ts").alias("t_us"), (F.col("event_type") == "pay").cast("int").alias("is_pay"))
    out = _transform(ev, ["order_id"], OrderTimeout(duration_us(timeout), duration_us(retention)),
                     "order_id bigint, status string, create_us bigint, pay_us bigint, rev int")
    run_to_end(out, checkpoint, batch_writer(out_dir))


def read_order_status(spark: SparkSession, out_dir: str, timeout="900 seconds") -> DataFrame:
    """The status table: each order's first create and first pay over all revisions, and what they mean.

    A pay repeated after the order's state has expired is a revision that
    knows no create; it doesn't undo an earlier one.
    """
    b = read_batches(spark, out_dir, "order_id bigint, status string, create_us bigint, pay_us bigint, rev int")
    gap = F.col("pay_us") - F.col("create_us")
    status = (F.when(F.col("create_us").isNull(), "no_create").when(F.col("pay_us").isNull(), "unpaid")
              .when(gap <= duration_us(timeout), "paid").otherwise("paid_late"))
    last = b.groupBy("order_id").agg(F.min("create_us").alias("create_us"), F.min("pay_us").alias("pay_us")).withColumn("status", status)
    wait = F.floor(gap / F.lit(1_000_000)).cast("bigint")
    return last.select("order_id", "status", _micros_to_ts("create_us").alias("create_ts"),
                       _micros_to_ts("pay_us").alias("pay_ts"), wait.alias("wait_seconds"))


def payment_reconciliation_stream(orders: DataFrame, receipts: DataFrame, out_dir: str, checkpoint: str,
                                  horizon="30 minutes", heartbeat: Column | None = None) -> None:
    """One-to-one matching of payments and receipts in either arrival order.

    Rows that can still find a partner within ``horizon`` are handed from batch
    to batch.  Receipts without a transaction match nothing and are written at once.
    """
    is_heartbeat = F.lit(False) if heartbeat is None else F.coalesce(heartbeat, F.lit(False))
    is_pay = (F.col("event_type") == "pay") & (F.col("tx_id") != "")
    t_us = F.unix_micros("ts").alias("t_us")
    pays = orders.filter(is_heartbeat | is_pay).select("tx_id", t_us, F.lit(0).alias("is_receipt"), "order_id",
                                                       F.lit(None).cast("string").alias("pay_channel"), (~is_heartbeat).alias("is_row"))
    recs = receipts.select("tx_id", t_us, F.lit(1).alias("is_receipt"), F.lit(None).cast("bigint").alias("order_id"), "pay_channel",
                           F.lit(True).alias("is_row"))
    horizon_us = duration_us(horizon)
    clock, waiting = EventClock(os.path.join(checkpoint, "clock"), horizon), BatchState(os.path.join(checkpoint, "waiting"), pairing.ROWS)
    write = batch_writer(out_dir)

    def reconcile(batch: DataFrame, batch_id: int) -> None:
        closed, until = (-2**62 if t is None else t for t in clock.advance(batch, batch_id, F.timestamp_micros("t_us")))
        new = batch.filter(F.col("is_row") & (F.col("t_us") >= closed)).drop("is_row")
        has_tx = F.coalesce(F.col("tx_id") != "", F.lit(False))
        every = waiting.before(batch.sparkSession, batch_id).unionByName(new.filter(has_tx))
        paired = pairing.pair_rows(every.filter(F.col("t_us") < until), horizon_us, until).persist()
        try:
            orphans = new.filter(~has_tx).select("tx_id", F.lit("receipt_only").alias("outcome"), "order_id", F.lit(None).cast("bigint").alias("pay_us"),
                                                 F.col("t_us").alias("receipt_us"), "pay_channel")
            done = paired.filter("outcome IS NOT NULL").unionByName(orphans)
            write(done.select("tx_id", "outcome", "order_id", _micros_to_ts("pay_us").alias("pay_ts"),
                              _micros_to_ts("receipt_us").alias("receipt_ts"), "pay_channel"), batch_id)
            waiting.leave(pairing.as_rows(paired.filter("outcome IS NULL")).unionByName(every.filter(F.col("t_us") >= until)), batch_id)
        finally:
            paired.unpersist()

    run_to_end(pays.unionByName(recs), checkpoint, reconcile)


def read_reconciliation(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "tx_id string, outcome string, order_id bigint, pay_ts timestamp, "
                        "receipt_ts timestamp, pay_channel string").drop("batch_id")


def sensor_rising_alert_stream(readings: DataFrame, out_dir: str, checkpoint: str, duration="5 seconds",
                               delay="15 seconds", heartbeat: Column | None = None) -> None:
    """Rising-level alerts with per-sensor levels and timers in checkpointed state."""
    s = _drop_heartbeats(readings.withWatermark("ts", delay), heartbeat)
    ev = s.filter(_kept(F.col("level").isNotNull())).select("sensor_id", F.unix_micros("ts").alias("t_us"), "reading_id", "level")
    out = _transform(ev, ["sensor_id"], RisingAlert(duration_us(duration)), "sensor_id string, alert_us bigint")
    run_to_end(out.select("sensor_id", _micros_to_ts("alert_us").alias("alert_ts")), checkpoint, batch_writer(out_dir))


def read_rising_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "sensor_id string, alert_ts timestamp").drop("batch_id")


def running_levels_stream(readings: DataFrame, out_dir: str, checkpoint: str, size: int = 3, delay="15 seconds",
                          heartbeat: Column | None = None) -> None:
    """Running aggregates of each sensor's level with every distinct reading, and the sum of its last ``size`` levels."""
    s = _drop_heartbeats(readings.withWatermark("ts", delay), heartbeat)
    ev = s.filter(_kept(F.col("level").isNotNull())).select("sensor_id", F.unix_micros("ts").alias("t_us"), "reading_id", "level")
    out = _transform(ev, ["sensor_id"], RunningLevels(size),
                     "sensor_id string, reading_id bigint, t_us bigint, level int, running_max int, running_sum bigint, "
                     "running_min int, position bigint, level_sum bigint")
    run_to_end(out.withColumn("ts", _micros_to_ts("t_us")).drop("t_us"), checkpoint, batch_writer(out_dir))


def _running_levels(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "sensor_id string, reading_id bigint, level int, running_max int, running_sum bigint, "
                        "running_min int, position bigint, level_sum bigint, ts timestamp")


def read_running_aggregates(spark: SparkSession, out_dir: str) -> DataFrame:
    return _running_levels(spark, out_dir).select("reading_id", "sensor_id", "ts", "level", "running_max", "running_sum", "running_min")


def read_sliding_count_windows(spark: SparkSession, out_dir: str, slide: int = 2) -> DataFrame:
    """The sums of the last levels at every ``slide``-th reading of a sensor."""
    rows = _running_levels(spark, out_dir).filter(F.col("position") % slide == 0)
    return rows.select("sensor_id", "position", "ts", "level_sum")


def sensor_keyed_process_stream(readings: DataFrame, out_dir: str, checkpoint: str, after="5 seconds",
                                delay="15 seconds", heartbeat: Column | None = None) -> None:
    """Per-sensor user logic with value, list and map state and a timer (see ``SensorDigest``)."""
    s = _drop_heartbeats(readings.withWatermark("ts", delay), heartbeat)
    ev = s.filter(_kept(F.col("level").isNotNull())).select("sensor_id", F.unix_micros("ts").alias("t_us"), "reading_id", "level")
    out = _transform(ev, ["sensor_id"], SensorDigest(duration_us(after)),
                     "sensor_id string, kind string, reading_id bigint, t_us bigint, level int, previous_level int, "
                     "recent_mean double, band_seen bigint")
    flat = out.select("sensor_id", "kind", "reading_id", _micros_to_ts("t_us").alias("ts"), "level", "previous_level",
                      "recent_mean", "band_seen")
    run_to_end(flat, checkpoint, batch_writer(out_dir))


def read_keyed_process(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "sensor_id string, kind string, reading_id bigint, ts timestamp, level int, "
                        "previous_level int, recent_mean double, band_seen bigint").drop("batch_id")


# --- app logs ---------------------------------------------------------------

def coupon_abuse_stream(logs: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str, size="5 minutes",
                        slide="6 seconds", min_users: int = 4, delay="1 minute", heartbeat: Column | None = None) -> None:
    """Coupon-abuse alerts from queue payloads; invalid payloads go to quarantine.

    Payloads are parsed once a batch.  The events of open windows are kept, and
    alerts are looked for, as the batch job does, in the windows that the watermark closes.
    """
    root = checkpoint
    quarantine = batch_writer(quarantine_dir)
    clock = EventClock(os.path.join(root, "clock"), delay)
    waiting = BatchState(os.path.join(root, "events"), "mid string, uid string, event_id string, item_id bigint, ts timestamp")
    write = batch_writer(out_dir)
    size_us, slide_us = duration_us(size), duration_us(slide)

    def find(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            quarantine(parsed.filter(F.col("reason").isNotNull()).select("offset_id", "payload", "reason"), batch_id)
            search(events_of(parsed).select("mid", "uid", "event_id", "item_id", "ts", is_event.alias("is_event")), batch_id)
        finally:
            parsed.unpersist()

    def search(batch: DataFrame, batch_id: int) -> None:
        closed, until = (F.lit(-2**63 if t is None else t // slide_us * slide_us) for t in clock.tick(batch, batch_id, F.col("ts")))
        every = waiting.before(batch.sparkSession, batch_id).unionByName(batch.filter("is_event").drop("is_event"))
        events = waiting.leave(every.filter(F.unix_micros("ts") + size_us > closed), batch_id)
        alerts = coupon_abuse(events.filter(F.unix_micros("ts") < until), size, slide, min_users, materialize=False)
        end = F.unix_micros("window_end")
        write(alerts.filter((end > closed) & (end <= until)), batch_id)

    is_event = _no_heartbeat(heartbeat) & F.col("mid").isNotNull()
    # Only the text of invalid payloads is needed again.
    rows = parse_payloads(logs).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    run_to_end(rows, os.path.join(root, "alerts"), find)


def read_coupon_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "window_end timestamp, mid string, uids array<string>, item_ids array<string>, "
                        "events array<string>").drop("batch_id")


def archive_stream(rows: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep every row of a stream as it came."""
    run_to_end(rows, checkpoint, batch_writer(out_dir))


def coupon_alert_log(alerts: DataFrame) -> DataFrame:
    """At most one alert per device and minute: that of the earliest window ending in the minute."""
    first = alerts.groupBy("mid", F.date_trunc("minute", "window_end").alias("minute")).agg(
        F.min(F.struct("window_end", "uids", "item_ids", "events")).alias("a"))
    return first.select("mid", "minute", "a.*")


# --- order details ----------------------------------------------------------

def join_order_details_stream(orders: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str, orders_ts: str,
                              lines_ts: str, horizon="30 minutes") -> None:
    """Order headers joined to detail lines arriving within ``horizon`` of each other.

    Detail lines delivered twice within the horizon count once.  Headers and
    distinct lines wait as tables handed from batch to batch until no partner
    can come any more, so each batch is one join over its own and the waiting rows.
    """
    h = duration_us(horizon)
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate", F.col(orders_ts).alias("_ots"))
    line_cols = [c for c in lines.columns if c != lines_ts]
    ln = lines.select(*line_cols, F.col(lines_ts).alias("_lts"))
    ddl = lambda df: ", ".join(f"`{c}` {t}" for c, t in df.dtypes)
    waiting_orders = BatchState(os.path.join(checkpoint, "waiting", "orders"), f"{ddl(o)}, _old boolean")
    waiting_lines = BatchState(os.path.join(checkpoint, "waiting", "lines"), f"{ddl(ln)}, _old_line boolean")
    write = batch_writer(out_dir)

    def waiting(state: BatchState, batch_id: int, ts: str, old: str) -> tuple[DataFrame, int | None]:
        rows = state.before(orders.sparkSession, batch_id)
        return rows.withColumn(old, F.lit(True)), rows.agg(F.max(F.unix_micros(ts))).first()[0]

    def join(batch: DataFrame, batch_id: int) -> None:
        old_orders, last_order = waiting(waiting_orders, batch_id, "_ots", "_old")
        old_lines, last_line = waiting(waiting_lines, batch_id, "_lts", "_old_line")
        # Rows come at most the horizon late, and their partners may be the horizon older still.
        oldest = -2**63 if last_order is None or last_line is None else min(last_order, last_line) - 2 * h
        new_orders = batch.filter("o IS NOT NULL").select("o.*").withColumn("_old", F.lit(False))
        new_lines = batch.filter("l IS NOT NULL").select("l.*").withColumn("_old_line", F.lit(False))
        headers = waiting_orders.leave(old_orders.unionByName(new_orders).filter(F.unix_micros("_ots") >= oldest), batch_id)
        every = old_lines.unionByName(new_lines).filter(F.unix_micros("_lts") >= oldest).repartition("l_orderkey")
        distinct = waiting_lines.leave(every.groupBy(*line_cols).agg(F.min("_lts").alias("_lts"), F.max("_old_line").alias("_old_line")), batch_id)
        near = F.abs(F.unix_micros("_lts") - F.unix_micros("_ots")) <= h
        joined = headers.join(distinct, (F.col("o_orderkey") == F.col("l_orderkey")) & near & ~(F.col("_old") & F.col("_old_line")))
        write(joined.select("o_orderkey", "o_custkey", "o_orderdate", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"), batch_id)

    none = lambda df: F.lit(None).cast(df.schema)
    both = o.select(F.struct("*").alias("o"), none(ln).alias("l")).unionByName(ln.select(none(o).alias("o"), F.struct("*").alias("l")))
    run_to_end(both, checkpoint, join)


def read_order_details(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp, l_linenumber int, "
                        "l_partkey bigint, l_quantity double, l_extendedprice double").drop("batch_id")


# --- jobs over a tables folder (whole table read as a stream) -----------------

def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    work = new_work_dir(spark, name)
    return os.path.join(work, "out"), os.path.join(work, "checkpoint")


def join_order_details_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers and lines matched by when they are read; their own dates play no part."""
    out, ckpt = _work(spark, "join_order_details_stream")
    orders, lines = (stream_table(spark, tables_dir, t).withColumn("read_at", F.current_timestamp()) for t in ("orders", "lineitem"))
    join_order_details_stream(orders, lines, out, ckpt, "read_at", "read_at")
    return read_order_details(spark, out)


def running_page_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "running_page_views")
    running_page_views_stream(stream_table(spark, tables_dir, "user_behavior"), out, ckpt)
    return read_running_total(spark, out, "pv")


def running_unique_visitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "running_unique_visitors")
    running_unique_visitors_stream(stream_table(spark, tables_dir, "user_behavior"), out, ckpt)
    return read_running_total(spark, out, "uv")


def streaming_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "streaming_word_count")
    streaming_word_count_stream(stream_table(spark, tables_dir, "documents").select("text"), out, ckpt)
    return read_word_counts(spark, out)


def sensor_processing_time_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "sensor_processing_time_windows")
    sensor_processing_time_stream(stream_table(spark, tables_dir, "sensor_readings"), out, ckpt)
    return read_processing_time_windows(spark, out)


# --- late data on a stream --------------------------------------------------

def late_rows_stream(readings: DataFrame, out_dir: str, too_late_dir: str, hwm_dir: str, checkpoint: str,
                     size="5 seconds", delay="3 seconds", lateness="2 seconds", seq: str = "reading_id") -> None:
    """Classify each arriving reading as on time, accepted late or too late, in arrival order.

    Spark has no side output for late rows, so this runs in ``foreachBatch``:
    the largest event time of all earlier batches (the high-water mark) is
    kept per batch id in ``hwm_dir``, and rows of a batch are classified in
    ``seq`` order against it and the rows before them in the batch, exactly
    as the batch ``late_rows`` does over the whole input.  Too-late rows also
    go to ``too_late_dir``.  Replaying a batch rewrites the same files.
    """
    from tidemark.plans.sensors import late_rows

    write_all, write_late, write_hwm = batch_writer(out_dir), batch_writer(too_late_dir), batch_writer(hwm_dir)

    def classify(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = None
        if batch_id > 0:
            prior = read_batch(spark, hwm_dir, batch_id - 1, "hwm_us bigint").first()[0]
        rows = batch.select(seq, "sensor_id", "ts")
        if prior is not None:
            # an earlier-arriving marker row carrying the high-water mark of earlier batches
            marker = spark.createDataFrame([(None, None, None)], f"{seq} bigint, sensor_id string, ts timestamp").select(
                F.lit(-(2 ** 62)).cast("bigint").alias(seq), F.lit(None).cast("string").alias("sensor_id"),
                F.timestamp_micros(F.lit(prior)).alias("ts"))
            rows = marker.unionByName(rows)
        classified = late_rows(rows.withColumnRenamed(seq, "reading_id"), size, delay, lateness)
        if prior is not None:
            classified = classified.filter(F.col("reading_id") != -(2 ** 62))
        classified = classified.persist()
        try:
            write_all(classified, batch_id)
            write_late(classified.filter(F.col("status") == "too_late"), batch_id)
            top = batch.agg(F.max(F.unix_micros("ts")).alias("m")).first()[0]
            hwm = max(x for x in (prior, top) if x is not None) if (prior is not None or top is not None) else None
            write_hwm(spark.createDataFrame([(hwm,)], "hwm_us bigint"), batch_id)
        finally:
            classified.unpersist()

    run_to_end(readings, checkpoint, classify)


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "reading_id bigint, sensor_id string, ts timestamp, window_end timestamp, "
                        "status string").drop("batch_id")


def read_window_counts(spark: SparkSession, out_dir: str, size="5 seconds") -> DataFrame:
    """Readings per sensor and window, and how many of them were late but accepted, from ``late_rows_stream``'s output."""
    counted = read_late_rows(spark, out_dir).filter("status <> 'too_late'").groupBy("sensor_id", "window_end").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("status") == "accepted_late").alias("late_updates"))
    start = F.timestamp_micros(F.unix_micros("window_end") - F.lit(duration_us(size)))
    return counted.select("sensor_id", start.alias("window_start"), "window_end", "readings", "late_updates")


def count_changelog_stream(readings: DataFrame, out_dir: str, checkpoint: str, key: str = "sensor_id",
                           seq: str = "reading_id") -> None:
    """Running count per key as a changelog of retractions and additions, in arrival (``seq``) order."""
    use_rocksdb_state(readings.sparkSession)
    ship_package(readings.sparkSession)
    rows = readings.select(key, F.col(seq).alias("seq"))
    out = rows.groupBy(key).transformWithStateInPandas(
        CountChangelog([key]), f"{key} string, seq bigint, add boolean, count bigint", "Append", "None")
    flat = out.select(F.col("seq").alias(seq), "add", key, "count")
    run_to_end(flat, checkpoint, batch_writer(out_dir))


def read_changelog(spark: SparkSession, out_dir: str, key: str = "sensor_id", seq: str = "reading_id") -> DataFrame:
    return read_batches(spark, out_dir, f"{seq} bigint, add boolean, {key} string, count bigint").drop("batch_id")


def allowed_lateness_stream(readings: DataFrame, out_dir: str, checkpoint: str, size="5 seconds", delay="3 seconds",
                            lateness="2 seconds") -> None:
    """Per-sensor window counts that update for late rows until the window is ``lateness`` past the watermark.

    The watermark trails by ``delay + lateness``; in update mode a window's
    count is emitted when it first fills and again whenever a late row
    changes it, until the watermark closes the window.
    """
    slack = f"{(duration_us(delay) + duration_us(lateness)) // 1000} milliseconds"
    counts = (readings.withWatermark("ts", slack).groupBy("sensor_id", F.window("ts", size))
              .agg(F.count(F.lit(1)).alias("readings")))
    flat = counts.select("sensor_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "readings")
    run_to_end(flat, checkpoint, batch_writer(out_dir), "update")


def read_window_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count per (sensor, window) from the update log."""
    b = read_batches(spark, out_dir, "sensor_id string, window_start timestamp, window_end timestamp, readings bigint")
    return latest(b, ["sensor_id", "window_start"], ["batch_id"]).drop("batch_id")


def early_firing_visitors_stream(behavior: DataFrame, out_dir: str, checkpoint: str, size="1 hour",
                                 delay="4 hours") -> None:
    """Hourly distinct viewers, updated every micro-batch rather than only when the hour closes.

    ``dropDuplicates`` on (window, user) keeps each viewer's first view of a
    window (state expires with the watermark); each batch adds its new
    viewers to the totals of open windows, which the batch before has left.
    """
    delay_us, size_us = duration_us(delay), duration_us(size)
    totals = BatchState(os.path.join(checkpoint, "totals"), "window_start timestamp, window_end timestamp, uv bigint, changed boolean")
    v = behavior.withWatermark("ts", delay).filter(_kept(F.col("behavior") == "pv"))
    firsts = v.select(F.window("ts", size).alias("w"), "user_id").dropDuplicates(["w", "user_id"])
    write = batch_writer(out_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
            F.count(F.lit(1)).alias("uv")).withColumn("changed", F.lit(True))
        before = totals.before(batch.sparkSession, batch_id).withColumn("changed", F.lit(False))
        both = before.unionByName(new).groupBy("window_start", "window_end").agg(F.sum("uv").alias("uv"), F.max("changed").alias("changed"))
        # A window can still change while its end is less than the delay behind the newest one.
        newest = F.max(F.unix_micros("window_end")).over(Window.partitionBy())
        open_ = both.withColumn("_newest", newest).filter(F.col("changed") | (F.unix_micros("window_end") > F.col("_newest") - (delay_us + size_us)))
        write(totals.leave(open_.drop("_newest"), batch_id).filter("changed").drop("changed"), batch_id)

    run_to_end(firsts, checkpoint, add)


def read_early_firing_visitors(spark: SparkSession, out_dir: str) -> DataFrame:
    b = read_batches(spark, out_dir, "window_start timestamp, window_end timestamp, uv bigint")
    return latest(b, ["window_start"], ["batch_id"]).drop("batch_id")


def order_receipt_interval_join_stream(orders: DataFrame, receipts: DataFrame, out_dir: str, checkpoint: str,
                                       lower="-15 seconds", upper="15 seconds", delay="1 minute") -> None:
    """Payments joined with receipts of the same transaction within the time bounds, on two streams.

    An inner stream-stream join: a pair is emitted as soon as both rows have
    arrived, and each side's watermark plus the bounds let Spark drop state
    that can no longer match, so state stays bounded.
    """
    lo, hi = duration_us(lower) // 1_000_000, duration_us(upper) // 1_000_000
    pays = orders.withWatermark("ts", delay).filter(
        _kept((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
    ).select("order_id", "tx_id", F.col("ts").alias("pay_ts"))
    recs = receipts.withWatermark("ts", delay).select(F.col("tx_id").alias("r_tx"), F.col("ts").alias("receipt_ts"),
                                                      "pay_channel")
    cond = ((F.col("tx_id") == F.col("r_tx"))
            & (F.col("receipt_ts") >= F.col("pay_ts") + F.expr(f"INTERVAL {lo} SECONDS"))
            & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {hi} SECONDS")))
    joined = pays.join(recs, cond, "inner").select("order_id", "tx_id", "pay_ts", "receipt_ts", "pay_channel")
    run_to_end(joined, checkpoint, batch_writer(out_dir))


def read_interval_join(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "order_id bigint, tx_id string, pay_ts timestamp, receipt_ts timestamp, "
                        "pay_channel string").drop("batch_id")


def order_receipt_interval_join_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _work(spark, "order_receipt_interval_join_stream")
    order_receipt_interval_join_stream(stream_table(spark, tables_dir, "order_log"),
                                       stream_table(spark, tables_dir, "receipt_log"), out, ckpt)
    return read_interval_join(spark, out)
