"""Sensor jobs over water-level readings delivered by two feeds.

Many jobs work on *distinct readings*: one row per (sensor, time, level) with a
non-null level, carrying the smallest ``reading_id`` of its copies, so a
reading delivered by both feeds counts once.  Their per-sensor order is
``(ts, reading_id)``.  Ordered work runs chunked per sensor and hour (see
``operators.sequences``), so a sensor with a large share of the readings is
still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import duration_us, floor_to, ts_from_us
from tidemark.operators.sequences import count_windows as sequence_count_windows
from tidemark.operators.sequences import sliding_count_windows as sequence_sliding_count_windows
from tidemark.operators.sequences import (
    global_running_max_before,
    running_aggregates,
    running_count_by_time,
    running_max,
    sequence_positions,
    with_previous,
)
from tidemark.operators.patterns import match_followed_by, match_followed_by_any, match_next, match_repeated
from tidemark.operators.windows import session_windows, top_n, tumbling_window
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table



def _order() -> list[str]:
    """Per-sensor order of distinct readings: time, then reading id, both ascending."""
    return ["ts", "reading_id"]


# Level bands of the tagging rules: below 50 is normal (and happy), below 80 warn, else alarm.
WARN_LEVEL = 50
ALARM_LEVEL = 80


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per (sensor_id, ts, level) with a non-null level and its smallest reading_id."""
    return (readings.filter(F.col("level").isNotNull())
            .groupBy("sensor_id", "ts", "level")
            .agg(F.min("reading_id").alias("reading_id")))


# --- windows ---------------------------------------------------------------

def window_counts(readings: DataFrame, size="5 seconds") -> DataFrame:
    """Readings per sensor and tumbling window: ``sensor_id, window_start, window_end, readings``."""
    out = tumbling_window(readings, "ts", size, keys=["sensor_id"], aggs=[F.count(F.lit(1)).alias("readings")])
    return out.select("sensor_id", "window_start", "window_end", "readings")


def session_counts(readings: DataFrame, gap="3 seconds") -> DataFrame:
    """Bursts of readings per sensor split by gaps longer than ``gap``: ``sensor_id, session_start, session_end, readings``."""
    rows = readings.select("sensor_id", "ts", "reading_id")
    return session_windows(rows, "ts", "sensor_id", gap, [F.count(F.lit(1)).alias("readings")], tie=["reading_id"])


def count_windows(readings: DataFrame, size: int = 3) -> DataFrame:
    """Sum of levels per consecutive group of ``size`` distinct readings; an incomplete tail is dropped."""
    out = sequence_count_windows(distinct_readings(readings), "sensor_id", "ts", _order(), "level", size)
    return out.select("sensor_id", "window_no", "last_ts", F.col("level_sum"))


def sliding_count_windows(readings: DataFrame, size: int = 3, slide: int = 2) -> DataFrame:
    """On every ``slide``-th distinct reading of a sensor, the sum of it and up to ``size - 1`` before it."""
    out = sequence_sliding_count_windows(distinct_readings(readings), "sensor_id", "ts", _order(), "level", size, slide)
    return out.select("sensor_id", "position", "ts", "level_sum")


# --- per-reading sequences -------------------------------------------------

def moving_count(readings: DataFrame) -> DataFrame:
    """How many of a reading and the two readings just before it exist: 1, 2, then 3 onwards.

    Only a sensor's first two readings differ from 3; they come from a top-2
    per sensor, which Spark trims per partition before any shuffle.
    """
    r = distinct_readings(readings)
    firsts = top_n(r.select("sensor_id", "reading_id", "ts"), "sensor_id", _order(), 2, rank_col="_rn")
    out = r.join(firsts.select("sensor_id", "reading_id", "_rn"), ["sensor_id", "reading_id"], "left")
    return out.select("reading_id", "sensor_id", "ts", F.coalesce("_rn", F.lit(3)).cast("bigint").alias("moving_count"))


def cumulative_count(readings: DataFrame) -> DataFrame:
    """Number of the sensor's distinct readings at or before each reading's time."""
    out = running_count_by_time(distinct_readings(readings), "sensor_id", "ts")
    return out.select("reading_id", "sensor_id", "ts", "cumulative_count")


def running_levels(readings: DataFrame) -> DataFrame:
    """Running max, sum and min of level per sensor, one row per distinct reading."""
    out = running_aggregates(distinct_readings(readings), "sensor_id", "ts", _order(), "level")
    return out.select("reading_id", "sensor_id", "ts", "level",
                      F.col("running_max").cast("int").alias("running_max"), "running_sum",
                      F.col("running_min").cast("int").alias("running_min"))


def previous_level(readings: DataFrame) -> DataFrame:
    """Each distinct reading with the level of the sensor's previous reading."""
    out = with_previous(distinct_readings(readings), "sensor_id", "ts", _order(), ["level"])
    return out.select("reading_id", "sensor_id", "ts", "level", F.col("prev_level").alias("previous_level"))


def count_changelog(readings: DataFrame) -> DataFrame:
    """Running count per sensor in arrival order, as retractions and additions.

    The first row of a sensor adds count 1; every later row retracts the old
    count and adds the new one.  Returns ``reading_id, add, sensor_id, count``.
    """
    pos = sequence_positions(
        readings.select("reading_id", "sensor_id"), "sensor_id", "reading_id", [F.col("reading_id")],
        chunk=F.floor(F.col("reading_id") / F.lit(1_000_000)),
    )
    return pos.select(
        "reading_id", "sensor_id",
        F.explode(F.when(F.col("pos") == 1, F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("add"),
        "pos",
    ).select("reading_id", "add", "sensor_id",
             F.when(F.col("add"), F.col("pos")).otherwise(F.col("pos") - 1).cast("bigint").alias("count"))


# --- alerts and timers -----------------------------------------------------

def first_timer(readings: DataFrame, after="5 seconds") -> DataFrame:
    """One event per sensor ``after`` its first reading."""
    return readings.groupBy("sensor_id").agg(F.min("ts").alias("_first")).select(
        "sensor_id", ts_from_us(F.unix_micros("_first") + F.lit(duration_us(after))).alias("fire_ts")
    )


def rising_alert(readings: DataFrame, duration="5 seconds") -> DataFrame:
    """Alert when a sensor's level keeps strictly rising for ``duration``.

    Per sensor, starting from level 0: a strict rise arms a timer at
    ``ts + duration`` unless one is armed; a non-rise disarms it; the timer
    fires (emitting its deadline) when a later reading is past the deadline,
    or at the end of the input.  A reading exactly at the deadline is applied
    first.

    Cut the readings into *runs*: the rises that follow one non-rise.  A run's
    alerts depend only on its rises' times and on the time of the non-rise
    that closes it, so each run is evaluated on its own by folding over its
    sorted rise times.  Returns ``sensor_id, alert_ts``.
    """
    d = duration_us(duration)
    r = with_previous(distinct_readings(readings), "sensor_id", "ts", _order(), ["level"])
    r = r.withColumn("_rise", F.col("level") > F.coalesce("prev_level", F.lit(0)))
    key = F.struct(F.col("ts"), F.col("reading_id"))
    segs = running_max(r, "sensor_id", "ts", _order(), F.when(~F.col("_rise"), key), out_col="_seg")
    runs = segs.filter("_rise").groupBy("sensor_id", "_seg").agg(
        F.sort_array(F.collect_list(F.unix_micros("ts"))).alias("_rises")
    )
    closers = with_previous(r.filter(~F.col("_rise")).select("sensor_id", "ts", "reading_id"),
                            "sensor_id", "ts", _order(), ["ts", "reading_id"])
    closers = closers.select(
        "sensor_id",
        F.when(F.col("prev_ts").isNotNull(), F.struct(F.col("prev_ts").alias("ts"), F.col("prev_reading_id").alias("reading_id"))).alias("_closes"),
        F.unix_micros("ts").alias("_close_us"),
    )
    joined = runs.join(
        closers,
        (runs["sensor_id"] == closers["sensor_id"]) & runs["_seg"].eqNullSafe(closers["_closes"]),
        "left",
    ).select(runs["sensor_id"], "_rises", "_close_us")
    dl = F.lit(d)
    init = F.struct((F.col("_rises")[0] + dl).alias("deadline"), F.array().cast("array<bigint>").alias("alerts"))

    def step(acc, t):
        fire = t > acc["deadline"]
        return F.struct(
            F.when(fire, t + dl).otherwise(acc["deadline"]).alias("deadline"),
            F.when(fire, F.concat(acc["alerts"], F.array(acc["deadline"]))).otherwise(acc["alerts"]).alias("alerts"),
        )

    def finish(acc):
        closing_fires = F.col("_close_us").isNull() | (F.col("_close_us") > acc["deadline"])
        return F.when(closing_fires, F.concat(acc["alerts"], F.array(acc["deadline"]))).otherwise(acc["alerts"])

    alerts = joined.select(
        "sensor_id",
        F.explode(F.aggregate(F.slice("_rises", 2, F.greatest(F.size("_rises") - 1, F.lit(0))), init, step, finish)).alias("_a"),
    )
    return alerts.select("sensor_id", ts_from_us("_a").alias("alert_ts"))


# --- late data -------------------------------------------------------------

def late_rows(readings: DataFrame, size="5 seconds", delay="3 seconds", lateness="2 seconds") -> DataFrame:
    """Classify each reading, in arrival (``reading_id``) order, against the watermark before it.

    The watermark for a row is the largest earlier ``ts`` minus ``delay``.  With
    ``last`` the window end minus 1 ms, a row is ``on_time`` if the watermark is
    before ``last``, ``accepted_late`` if before ``last + lateness``, else
    ``too_late``.  Returns ``reading_id, sensor_id, ts, window_end, status``.
    """
    size_us, delay_us, late_us = duration_us(size), duration_us(delay), duration_us(lateness)
    r = global_running_max_before(readings.select("reading_id", "sensor_id", "ts").withColumn("_t", F.unix_micros("ts")),
                                  "reading_id", "_t", out_col="_maxb")
    we = floor_to("ts", size) + F.lit(size_us)
    wm = F.col("_maxb") - F.lit(delay_us)
    last = F.col("_we") - F.lit(1000)
    status = (F.when(F.col("_maxb").isNull() | (wm < last), F.lit("on_time"))
              .when(wm < last + F.lit(late_us), F.lit("accepted_late"))
              .otherwise(F.lit("too_late")))
    return r.withColumn("_we", we).select("reading_id", "sensor_id", "ts", ts_from_us("_we").alias("window_end"),
                                           status.alias("status"))


def allowed_lateness_counts(readings: DataFrame, size="5 seconds", delay="3 seconds", lateness="2 seconds") -> DataFrame:
    """Per sensor and window: readings kept (on time or accepted late) and late updates fired."""
    size_us = duration_us(size)
    c = late_rows(readings, size, delay, lateness).filter(F.col("status") != "too_late")
    out = c.groupBy("sensor_id", "window_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("status") == "accepted_late", 1)).alias("late_updates"),
    )
    return out.select("sensor_id", ts_from_us(F.unix_micros("window_end") - F.lit(size_us)).alias("window_start"),
                      "window_end", "readings", "late_updates")


# --- tags, thresholds and single-step patterns ----------------------------

def level_tags(readings: DataFrame) -> DataFrame:
    """One row per reading and tag: normal and happy below 50, warn below 80, alarm from 80."""
    lvl = F.col("level")
    tags = (F.when(lvl < WARN_LEVEL, F.array(F.lit("normal"), F.lit("happy")))
            .when(lvl < ALARM_LEVEL, F.array(F.lit("warn")))
            .when(lvl >= ALARM_LEVEL, F.array(F.lit("alarm"))))
    return readings.select("reading_id", "sensor_id", "ts", "level", F.explode(tags).alias("tag"))


def threshold_alarm(readings: DataFrame, limit: int = 5) -> DataFrame:
    """All readings with ``alarm``: level strictly above ``limit`` (false for a null level)."""
    return readings.select("reading_id", "sensor_id", "ts", "level",
                           F.coalesce(F.col("level") > F.lit(limit), F.lit(False)).alias("alarm"))


def write_threshold_alarm(readings: DataFrame, main_dir: str, side_dir: str, limit: int = 5) -> None:
    """Write every reading to the main output and alarm rows to the side output, from one cached pass."""
    flagged = threshold_alarm(readings, limit).persist()
    try:
        flagged.write.mode("overwrite").parquet(main_dir)
        flagged.filter("alarm").write.mode("overwrite").parquet(side_dir)
    finally:
        flagged.unpersist()


def single_step_pattern(readings: DataFrame, condition: Column | None = None) -> DataFrame:
    """Readings matching one condition; default mid-range levels or the maximum level 120."""
    lvl = F.col("level")
    if condition is None:
        condition = ((lvl >= WARN_LEVEL) & (lvl < ALARM_LEVEL)) | (lvl == 120)
    return readings.filter(condition).select("reading_id", "sensor_id", "ts", "level")


# --- alarm patterns ---------------------------------------------------------

def _alarms(readings: DataFrame) -> DataFrame:
    return distinct_readings(readings).filter(F.col("level") >= ALARM_LEVEL)


def _alarm() -> Column:
    return F.col("level") >= ALARM_LEVEL


def alarm_next(readings: DataFrame, within="3 seconds") -> DataFrame:
    """Alarm readings immediately followed (no reading between) by another alarm, strictly within ``within``."""
    m = match_next(distinct_readings(readings), "sensor_id", "ts", _order(), _alarm(), _alarm(), ["reading_id"], within)
    return m.select("sensor_id", "first_reading_id", "second_reading_id")


def alarm_followed_by(readings: DataFrame, within="3 seconds") -> DataFrame:
    """Each alarm reading with the first later alarm reading of its sensor, strictly within ``within``."""
    m = match_followed_by(distinct_readings(readings), "sensor_id", "ts", _order(), _alarm(), _alarm(), ["reading_id"], within)
    return m.select("sensor_id", "first_reading_id", "second_reading_id")


def alarm_followed_by_any(readings: DataFrame, within="3 seconds") -> DataFrame:
    """Every pair of alarm readings of a sensor, the second after the first and strictly within ``within``."""
    m = match_followed_by_any(distinct_readings(readings), "sensor_id", "ts", _order(), _alarm(), _alarm(),
                              ["reading_id"], within)
    return m.select("sensor_id", "first_reading_id", "second_reading_id")


def alarm_repeated(readings: DataFrame, times=(1, 3), within="3 seconds") -> DataFrame:
    """For each alarm reading, one match per repeat count k in ``times``: the k-th later alarm within ``within``."""
    m = match_repeated(distinct_readings(readings), "sensor_id", "ts", _order(), _alarm(), _alarm(), ["reading_id"],
                       times, within)
    return m.select("sensor_id", "first_reading_id", "repeats", "last_reading_id")


# --- statistics -----------------------------------------------------------

def level_stats(readings: DataFrame) -> DataFrame:
    """Per sensor: all rows, rows with a level, level sum, and the mean truncated toward zero."""
    out = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("level").alias("readings"),
        F.sum(F.col("level").cast("bigint")).alias("level_sum"),
    )
    mean = F.when(F.col("readings") > 0, F.try_divide(F.col("level_sum"), F.col("readings")).cast("bigint"))
    return out.select("sensor_id", "rows", "readings", "level_sum", mean.alias("mean_level"))


def bucket_max_sum(readings: DataFrame, bucket="1 hour", zero: int = 10) -> DataFrame:
    """Per sensor, the sum over hour buckets of ``max(zero, bucket maximum level)``.

    The bucket is an explicit column, so the answer does not depend on partitioning.
    """
    per_bucket = (readings.filter(F.col("level").isNotNull())
                  .groupBy("sensor_id", floor_to("ts", bucket).alias("_b"))
                  .agg(F.greatest(F.max("level"), F.lit(zero)).alias("_m")))
    return per_bucket.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum(F.col("_m").cast("bigint")).alias("max_sum"))


def global_totals(readings: DataFrame, zero: int = 0) -> DataFrame:
    """One row: rows, ``zero`` + sum of non-null levels, and rows with a null level."""
    return readings.agg(*_total_exprs(zero))


def _total_exprs(zero: int):
    return [
        F.count(F.lit(1)).alias("rows"),
        (F.lit(zero) + F.coalesce(F.sum(F.col("level").cast("bigint")), F.lit(0))).cast("bigint").alias("level_sum"),
        F.count(F.when(F.col("level").isNull(), 1)).alias("null_levels"),
    ]


def write_with_totals(spark: SparkSession, readings: DataFrame, out_dir: str, zero: int = 0) -> DataFrame:
    """Write the readings and collect their totals as metrics of that same pass."""
    obs = Observation("reading_totals")
    readings.observe(obs, *_total_exprs(zero)).write.mode("overwrite").parquet(out_dir)
    m = obs.get
    return spark.createDataFrame([(m["rows"], m["level_sum"], m["null_levels"])],
                                 "rows bigint, level_sum bigint, null_levels bigint")


# --- key-value upsert and feeds ------------------------------------------

def latest_per_key(readings: DataFrame) -> DataFrame:
    """The level of the last-arriving reading per (sensor_id, ts), null levels skipped."""
    return (readings.filter(F.col("level").isNotNull())
            .groupBy("sensor_id", "ts")
            .agg(F.max_by("level", "reading_id").alias("level")))


def _feed(readings: DataFrame, name: str) -> DataFrame:
    return readings.filter(F.col("feed") == F.lit(name))


def feed_union_distinct(readings: DataFrame) -> DataFrame:
    return readings.select("sensor_id", "ts", "level").distinct()


def feed_intersect(readings: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    cols = ["sensor_id", "ts", "level"]
    return _feed(readings, a).select(*cols).intersect(_feed(readings, b).select(*cols))


def feed_subtract(readings: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Feed ``a`` rows whose triple never occurs in feed ``b``, keeping ``a``'s duplicates."""
    from tidemark.operators.sets import subtract_keep_duplicates

    return subtract_keep_duplicates(
        _feed(readings, a).select("reading_id", "sensor_id", "ts", "level"),
        _feed(readings, b).select("sensor_id", "ts", "level"),
        ["sensor_id", "ts", "level"],
    )


def feed_zip(readings: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Pair the i-th reading of feed ``a`` with the i-th of feed ``b``, both in reading_id order."""
    from tidemark.operators.sets import zip_by_position

    out = zip_by_position(
        _feed(readings, a).select(F.col("reading_id").alias("a_reading_id")),
        _feed(readings, b).select(F.col("reading_id").alias("b_reading_id")),
        "a_reading_id", "b_reading_id",
    )
    return out.select("position", "a_reading_id", "b_reading_id")


# --- jobs over a tables folder -------------------------------------------

def _readings(spark, tables_dir):
    return read_table(spark, tables_dir, "sensor_readings")


def sensor_window_counts_job(spark, tables_dir):
    return window_counts(_readings(spark, tables_dir))


def sensor_level_tags_job(spark, tables_dir):
    return level_tags(_readings(spark, tables_dir))


def sensor_threshold_alarm_job(spark, tables_dir):
    work = new_work_dir(spark, "sensor_threshold_alarm")
    main_dir, side_dir = os.path.join(work, "all"), os.path.join(work, "alarms")
    write_threshold_alarm(_readings(spark, tables_dir), main_dir, side_dir)
    return spark.read.parquet(main_dir)


def sensor_rising_alert_job(spark, tables_dir):
    return rising_alert(_readings(spark, tables_dir))


def sensor_first_timer_job(spark, tables_dir):
    return first_timer(_readings(spark, tables_dir))


def sensor_moving_count_job(spark, tables_dir):
    return moving_count(_readings(spark, tables_dir))


def sensor_cumulative_count_job(spark, tables_dir):
    return cumulative_count(_readings(spark, tables_dir))


def sensor_running_aggregates_job(spark, tables_dir):
    return running_levels(_readings(spark, tables_dir))


def sensor_previous_level_job(spark, tables_dir):
    return previous_level(_readings(spark, tables_dir))


def sensor_count_windows_job(spark, tables_dir):
    return count_windows(_readings(spark, tables_dir))


def sensor_sliding_count_windows_job(spark, tables_dir):
    return sliding_count_windows(_readings(spark, tables_dir))


def sensor_session_windows_job(spark, tables_dir):
    return session_counts(_readings(spark, tables_dir))


def sensor_late_rows_job(spark, tables_dir):
    work = new_work_dir(spark, "sensor_late_rows")
    classified = late_rows(_readings(spark, tables_dir))
    classified.write.mode("overwrite").parquet(os.path.join(work, "all"))
    out = spark.read.parquet(os.path.join(work, "all"))
    out.filter(F.col("status") == "too_late").write.mode("overwrite").parquet(os.path.join(work, "too_late"))
    return out


def sensor_allowed_lateness_job(spark, tables_dir):
    return allowed_lateness_counts(_readings(spark, tables_dir))


def sensor_count_changelog_job(spark, tables_dir):
    return count_changelog(_readings(spark, tables_dir))


def sensor_feed_union_distinct_job(spark, tables_dir):
    return feed_union_distinct(_readings(spark, tables_dir))


def sensor_feed_intersect_job(spark, tables_dir):
    return feed_intersect(_readings(spark, tables_dir))


def sensor_feed_subtract_job(spark, tables_dir):
    return feed_subtract(_readings(spark, tables_dir))


def sensor_feed_zip_job(spark, tables_dir):
    return feed_zip(_readings(spark, tables_dir))


def sensor_level_stats_job(spark, tables_dir):
    return level_stats(_readings(spark, tables_dir))


def sensor_bucket_max_sum_job(spark, tables_dir):
    return bucket_max_sum(_readings(spark, tables_dir))


def sensor_pattern_single_step_job(spark, tables_dir):
    return single_step_pattern(_readings(spark, tables_dir))


def sensor_alarm_next_job(spark, tables_dir):
    return alarm_next(_readings(spark, tables_dir))


def sensor_alarm_followed_by_job(spark, tables_dir):
    return alarm_followed_by(_readings(spark, tables_dir))


def sensor_alarm_followed_by_any_job(spark, tables_dir):
    return alarm_followed_by_any(_readings(spark, tables_dir))


def sensor_alarm_repeated_job(spark, tables_dir):
    return alarm_repeated(_readings(spark, tables_dir))


def sensor_level_upsert_job(spark, tables_dir):
    """Write the last level per (sensor, time) as the store snapshot; a rerun writes the same contents."""
    store = os.path.join(new_work_dir(spark, "sensor_level_store"), "store")
    latest_per_key(_readings(spark, tables_dir)).write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def sensor_export_delimited_job(spark, tables_dir):
    from tidemark.sinks.files import insert_delimited

    location = os.path.join(new_work_dir(spark, "sensor_export"), "table")
    return insert_delimited(spark, _readings(spark, tables_dir).select("sensor_id", "ts", "level"), location,
                            "sensor_id string, ts timestamp, level int")


def sensor_sequence_file_roundtrip_job(spark, tables_dir):
    from tidemark.sinks.files import read_sequence_file, write_sequence_file

    path = os.path.join(new_work_dir(spark, "sensor_sequence_files"), "pairs")
    pairs = _readings(spark, tables_dir).select(
        F.col("sensor_id").alias("key"), F.coalesce(F.col("level").cast("string"), F.lit("")).alias("value"))
    write_sequence_file(pairs, path, "key", "value")
    return read_sequence_file(spark, path)


def window_levels(readings: DataFrame, size="5 seconds") -> DataFrame:
    """Median and spread of levels per sensor and window, computed by a user function on each window's rows."""
    from tidemark.operators.udf import window_apply

    def summarize(pdf):
        import pandas as pd

        lv = pdf["level"].dropna()
        return pd.DataFrame({
            "sensor_id": [pdf["sensor_id"].iloc[0]],
            "window_start": [pdf["window_start"].iloc[0]],
            "window_end": [pdf["window_end"].iloc[0]],
            "readings": [len(pdf)],
            "median_level": [float(lv.median()) if len(lv) else None],
            "level_range": [int(lv.max() - lv.min()) if len(lv) else None],
        })

    return window_apply(
        readings.select("sensor_id", "ts", "level"), "sensor_id", "ts", size, summarize,
        "sensor_id string, window_start timestamp, window_end timestamp, readings bigint, "
        "median_level double, level_range int")


def higher_level(before: tuple, reading: tuple) -> tuple:
    """Of two readings ``(reading_id, ts, level)`` the one with the higher level, the later one if they are equal."""
    return before if before[2] > reading[2] else reading


def folded_readings(readings: DataFrame, combine: Callable[[tuple, tuple], tuple] = higher_level) -> DataFrame:
    """Each distinct reading with what ``combine`` has made of it and all earlier ones of its sensor: by default the record so far."""
    from tidemark.operators.udf import running_fold

    columns = ["reading_id", "ts", "level"]
    out = running_fold(distinct_readings(readings), "sensor_id", "ts", ["ts", "reading_id"], columns, combine, prefix="record_")
    return out.select("reading_id", "sensor_id", F.col("record_reading_id").alias("record_id"), "record_ts", "record_level")


def sensor_running_fold_job(spark, tables_dir):
    return folded_readings(_readings(spark, tables_dir))


def window_user_function_job(spark, tables_dir):
    return window_levels(_readings(spark, tables_dir))


def reading_global_totals_job(spark, tables_dir):
    return write_with_totals(spark, _readings(spark, tables_dir), new_work_dir(spark, "reading_totals"))


# --- DuckDB statements of the same results, used by the tests ---------------

_READINGS_CTE = """r AS (SELECT sensor_id, ts, level, min(reading_id) AS reading_id FROM sensor_readings
       WHERE level IS NOT NULL GROUP BY sensor_id, ts, level)"""

SENSOR_WINDOW_COUNTS_SQL = """
SELECT sensor_id, make_timestamp(b) AS window_start, make_timestamp(b + 5000000) AS window_end, count(*) AS readings
FROM (SELECT sensor_id, epoch_us(ts) // 5000000 * 5000000 AS b FROM sensor_readings) GROUP BY sensor_id, b
"""

SENSOR_LEVEL_TAGS_SQL = """
SELECT reading_id, sensor_id, ts, level, unnest(CASE WHEN level < 50 THEN ['normal', 'happy']
  WHEN level < 80 THEN ['warn'] WHEN level >= 80 THEN ['alarm'] END) AS tag
FROM sensor_readings WHERE level IS NOT NULL
"""

SENSOR_THRESHOLD_ALARM_SQL = """
SELECT reading_id, sensor_id, ts, level, coalesce(level > 5, false) AS alarm FROM sensor_readings
"""

SENSOR_FIRST_TIMER_SQL = """
SELECT sensor_id, min(ts) + INTERVAL 5 SECOND AS fire_ts FROM sensor_readings GROUP BY sensor_id
"""

SENSOR_MOVING_COUNT_SQL = f"""
WITH {_READINGS_CTE}
SELECT reading_id, sensor_id, ts,
       CAST(least(row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id), 3) AS BIGINT) AS moving_count
FROM r
"""

SENSOR_CUMULATIVE_COUNT_SQL = f"""
WITH {_READINGS_CTE}
SELECT reading_id, sensor_id, ts,
       count(*) OVER (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_count
FROM r
"""

SENSOR_RUNNING_AGGREGATES_SQL = f"""
WITH {_READINGS_CTE}
SELECT reading_id, sensor_id, ts, level,
       max(level) OVER w AS running_max, CAST(sum(level) OVER w AS BIGINT) AS running_sum, min(level) OVER w AS running_min
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_PREVIOUS_LEVEL_SQL = f"""
WITH {_READINGS_CTE}
SELECT reading_id, sensor_id, ts, level, lag(level) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS previous_level
FROM r
"""

SENSOR_COUNT_WINDOWS_SQL = f"""
WITH {_READINGS_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS pos FROM r)
SELECT sensor_id, CAST((pos - 1) // 3 + 1 AS BIGINT) AS window_no, max(ts) AS last_ts, CAST(sum(level) AS BIGINT) AS level_sum
FROM p GROUP BY sensor_id, (pos - 1) // 3 HAVING count(*) = 3
"""

SENSOR_SLIDING_COUNT_WINDOWS_SQL = f"""
WITH {_READINGS_CTE},
p AS (SELECT *, row_number() OVER w AS pos, sum(level) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id))
SELECT sensor_id, CAST(pos AS BIGINT) AS position, ts, CAST(s AS BIGINT) AS level_sum FROM p WHERE pos % 2 = 0
"""

SENSOR_SESSION_WINDOWS_SQL = """
WITH l AS (SELECT sensor_id, ts, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS prev FROM sensor_readings),
s AS (SELECT sensor_id, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 3 SECOND THEN 1 ELSE 0 END)
        OVER (PARTITION BY sensor_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l)
SELECT sensor_id, min(ts) AS session_start, max(ts) + INTERVAL 3 SECOND AS session_end, count(*) AS readings
FROM s GROUP BY sensor_id, sid
"""

_LATE_CTE = """c AS (
  SELECT reading_id, sensor_id, ts, epoch_us(ts) // 5000000 * 5000000 + 5000000 AS we,
         max(epoch_us(ts)) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM sensor_readings),
k AS (SELECT *, CASE WHEN mb IS NULL OR mb - 3000000 < we - 1000 THEN 'on_time'
                     WHEN mb - 3000000 < we - 1000 + 2000000 THEN 'accepted_late' ELSE 'too_late' END AS status FROM c)"""

SENSOR_LATE_ROWS_SQL = f"""
WITH {_LATE_CTE}
SELECT reading_id, sensor_id, ts, make_timestamp(we) AS window_end, status FROM k
"""

SENSOR_ALLOWED_LATENESS_SQL = f"""
WITH {_LATE_CTE}
SELECT sensor_id, make_timestamp(we - 5000000) AS window_start, make_timestamp(we) AS window_end,
       count(*) AS readings, count(*) FILTER (WHERE status = 'accepted_late') AS late_updates
FROM k WHERE status <> 'too_late' GROUP BY sensor_id, we
"""

SENSOR_COUNT_CHANGELOG_SQL = """
WITH p AS (SELECT reading_id, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id) AS n FROM sensor_readings)
SELECT reading_id, true AS add, sensor_id, CAST(n AS BIGINT) AS count FROM p
UNION ALL
SELECT reading_id, false AS add, sensor_id, CAST(n - 1 AS BIGINT) AS count FROM p WHERE n > 1
"""

SENSOR_FEED_UNION_DISTINCT_SQL = "SELECT DISTINCT sensor_id, ts, level FROM sensor_readings"

SENSOR_FEED_INTERSECT_SQL = """
SELECT sensor_id, ts, level FROM sensor_readings WHERE feed = 'a'
INTERSECT SELECT sensor_id, ts, level FROM sensor_readings WHERE feed = 'b'
"""

SENSOR_FEED_SUBTRACT_SQL = """
SELECT reading_id, sensor_id, ts, level FROM sensor_readings a WHERE feed = 'a' AND NOT EXISTS (
  SELECT 1 FROM sensor_readings b WHERE b.feed = 'b' AND b.sensor_id IS NOT DISTINCT FROM a.sensor_id
  AND b.ts IS NOT DISTINCT FROM a.ts AND b.level IS NOT DISTINCT FROM a.level)
"""

SENSOR_LEVEL_UPSERT_SQL = """
SELECT sensor_id, ts, arg_max(level, reading_id) AS level FROM sensor_readings WHERE level IS NOT NULL GROUP BY sensor_id, ts
"""

SENSOR_EXPORT_DELIMITED_SQL = "SELECT sensor_id, ts, level FROM sensor_readings"

SENSOR_SEQUENCE_FILE_ROUNDTRIP_SQL = "SELECT sensor_id AS key, coalesce(CAST(level AS VARCHAR), '') AS value FROM sensor_readings"

SENSOR_LEVEL_STATS_SQL = """
SELECT sensor_id, count(*) AS rows, count(level) AS readings, CAST(sum(level) AS BIGINT) AS level_sum,
       CAST(trunc(sum(level) / nullif(count(level), 0)) AS BIGINT) AS mean_level
FROM sensor_readings GROUP BY sensor_id
"""

SENSOR_BUCKET_MAX_SUM_SQL = """
SELECT sensor_id, count(*) AS buckets, CAST(sum(m) AS BIGINT) AS max_sum FROM (
  SELECT sensor_id, greatest(max(level), 10) AS m FROM sensor_readings WHERE level IS NOT NULL
  GROUP BY sensor_id, epoch_us(ts) // 3600000000) GROUP BY sensor_id
"""

SENSOR_PATTERN_SINGLE_STEP_SQL = """
SELECT reading_id, sensor_id, ts, level FROM sensor_readings WHERE (level >= 50 AND level < 80) OR level = 120
"""

SENSOR_ALARM_NEXT_SQL = f"""
WITH {_READINGS_CTE},
l AS (SELECT *, lag(level) OVER w AS pl, lag(ts) OVER w AS pt, lag(reading_id) OVER w AS pr
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id))
SELECT sensor_id, pr AS first_reading_id, reading_id AS second_reading_id FROM l
WHERE level >= 80 AND pl >= 80 AND ts - pt < INTERVAL 3 SECOND
"""

SENSOR_ALARM_FOLLOWED_BY_SQL = f"""
WITH {_READINGS_CTE},
l AS (SELECT *, lag(ts) OVER w AS pt, lag(reading_id) OVER w AS pr
      FROM r WHERE level >= 80 WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id))
SELECT sensor_id, pr AS first_reading_id, reading_id AS second_reading_id FROM l
WHERE pt IS NOT NULL AND ts - pt < INTERVAL 3 SECOND
"""

_PAIRS_CTE = f"""{_READINGS_CTE},
a AS (SELECT * FROM r WHERE level >= 80),
p AS (SELECT x.sensor_id, x.reading_id AS first_reading_id, y.reading_id AS second_reading_id, y.ts AS yts
      FROM a x JOIN a y ON x.sensor_id = y.sensor_id
      AND (y.ts > x.ts OR (y.ts = x.ts AND y.reading_id > x.reading_id)) AND y.ts - x.ts < INTERVAL 3 SECOND)"""

SENSOR_ALARM_FOLLOWED_BY_ANY_SQL = f"""
WITH {_PAIRS_CTE}
SELECT sensor_id, first_reading_id, second_reading_id FROM p
"""

SENSOR_ALARM_REPEATED_SQL = f"""
WITH {_PAIRS_CTE},
q AS (SELECT *, row_number() OVER (PARTITION BY first_reading_id ORDER BY yts, second_reading_id) AS k FROM p)
SELECT sensor_id, first_reading_id, CAST(k AS INTEGER) AS repeats, second_reading_id AS last_reading_id FROM q WHERE k <= 3
"""

SENSOR_RISING_ALERT_SQL = f"""
WITH RECURSIVE {_READINGS_CTE},
q AS (SELECT sensor_id, epoch_us(ts) AS t, level,
             row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS i FROM r),
s(sensor_id, i, last, deadline, alert) AS (
  SELECT DISTINCT sensor_id, CAST(0 AS BIGINT), 0, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM q
  UNION ALL
  SELECT q.sensor_id, q.i, q.level,
         CASE WHEN q.level > s.last THEN coalesce(CASE WHEN s.deadline IS NOT NULL AND q.t > s.deadline THEN NULL
                                                       ELSE s.deadline END, q.t + 5000000) END,
         CASE WHEN s.deadline IS NOT NULL AND q.t > s.deadline THEN s.deadline END
  FROM s JOIN q ON q.sensor_id = s.sensor_id AND q.i = s.i + 1),
n AS (SELECT sensor_id, max(i) AS i FROM q GROUP BY sensor_id)
SELECT sensor_id, make_timestamp(alert) AS alert_ts FROM s WHERE alert IS NOT NULL
UNION ALL
SELECT s.sensor_id, make_timestamp(s.deadline) FROM s JOIN n USING (sensor_id, i) WHERE s.deadline IS NOT NULL
"""

WINDOW_USER_FUNCTION_SQL = """
SELECT sensor_id, make_timestamp(b) AS window_start, make_timestamp(b + 5000000) AS window_end, count(*) AS readings,
       CAST(median(level) AS DOUBLE) AS median_level, CAST(max(level) - min(level) AS INTEGER) AS level_range
FROM (SELECT sensor_id, level, epoch_us(ts) // 5000000 * 5000000 AS b FROM sensor_readings) GROUP BY sensor_id, b
"""

SENSOR_KEYED_PROCESS_SQL = f"""
WITH {_READINGS_CTE},
b AS (SELECT *, CASE WHEN level < 50 THEN 'normal' WHEN level < 80 THEN 'warn' ELSE 'alarm' END AS band FROM r)
SELECT sensor_id, 'reading' AS kind, reading_id, ts, level,
       lag(level) OVER w AS previous_level,
       avg(level) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS recent_mean,
       count(*) OVER (PARTITION BY sensor_id, band ORDER BY ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS band_seen
FROM b WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id)
UNION ALL
SELECT sensor_id, 'timer', NULL, min(ts) + INTERVAL 5 SECOND, NULL, NULL, NULL, NULL FROM r GROUP BY sensor_id
"""

READING_GLOBAL_TOTALS_SQL = """
SELECT count(*) AS rows, CAST(coalesce(sum(level), 0) AS BIGINT) AS level_sum,
       count(*) FILTER (WHERE level IS NULL) AS null_levels FROM sensor_readings
"""
