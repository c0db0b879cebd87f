"""Patterns, sessions and joins on streams, as keyed state that replays rows in event-time order.

Each processor forgets a row as soon as no later one can belong to it; each job's
result equals its batch form over the rows that were not dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle

from tidemark.functions import duration_us
from tidemark.sources.app_log import parse_payloads
from tidemark.streaming.jobs import _drop_heartbeats, _kept, _micros_to_ts, _transform
from tidemark.streaming.ordered import OrderedProcessor, OrderedRows
from tidemark.streaming.runner import batch_writer, read_batches, run_to_end


class FollowedBy(OrderedProcessor):
    """Per sensor: each distinct reading of at least ``threshold`` with every later one less than ``within`` after it."""

    columns = ["t_us", "reading_id", "level"]
    column_types = ["bigint", "bigint", "int"]
    sort_cols = ["t_us", "reading_id"]
    output_columns = ["first_reading_id", "second_reading_id", "place"]

    def __init__(self, within_us: int, threshold: int):
        self.within_us, self.threshold = within_us, threshold

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getListState("open", "t_us bigint, reading_id bigint, followers bigint")
        self._due = None

    def process(self, key, rows: pd.DataFrame, wm_us: int) -> list[tuple]:
        waiting = [list(x) for x in self.open.get()] if self.open.exists() else []
        rows = rows.drop_duplicates(["t_us", "level"])
        rows = rows[rows["level"] >= self.threshold]
        out = []
        for t, reading in zip(rows["t_us"].tolist(), rows["reading_id"].tolist()):
            waiting = [x for x in waiting if t - x[0] < self.within_us]
            for x in waiting:
                x[2] += 1
                out.append((x[1], reading, x[2]))
            waiting.append([t, reading, 0])
        waiting = [x for x in waiting if x[0] + self.within_us > wm_us]
        self.open.clear()
        if waiting:
            self.open.put([tuple(map(int, x)) for x in waiting])
        self._due = min(x[0] for x in waiting) + self.within_us if waiting else None
        return out

    def due_us(self):
        return self._due


class Sessions(OrderedProcessor):
    """Per key: runs of rows at most ``gap`` apart, released once no further row can join."""

    columns = ["t_us"]
    column_types = ["bigint"]
    output_columns = ["start_us", "end_us", "readings"]

    def __init__(self, gap_us: int):
        self.gap_us = gap_us

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.session = handle.getValueState("session", "start_us bigint, last_us bigint, n bigint")
        self._due = None

    def process(self, key, rows: pd.DataFrame, wm_us: int) -> list[tuple]:
        start, last, n = self.session.get() if self.session.exists() else (None, None, 0)
        out = []
        for t in rows["t_us"].tolist():
            if n and t - last > self.gap_us:
                out.append((start, last + self.gap_us, n))
                n = 0
            start, last, n = start if n else t, t, n + 1
        if n and last + self.gap_us < wm_us:
            out.append((start, last + self.gap_us, n))
            n = 0
        if n:
            self.session.update((int(start), int(last), int(n)))
        else:
            self.session.clear()
        self._due = last + self.gap_us if n else None
        return out

    def due_us(self):
        return self._due


class FirstActions(OrderedRows):
    """Per device: every start with the first action up to ``within`` after it, or with none once none can follow."""

    columns = ["t_us", "is_action", "offset_id", "event_id"]
    column_types = ["bigint", "int", "bigint", "string"]
    sort_cols = ["t_us", "is_action", "offset_id"]
    output_columns = ["start_id", "start_us", "action_id", "event_id", "action_us"]

    def __init__(self, within_us: int):
        self.within_us = within_us

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = handle.getListState("waiting", "start_us bigint, start_id bigint")
        self._due = None

    def process(self, key, rows: list[tuple], wm_us: int) -> list[tuple]:
        waiting = list(self.waiting.get())
        held = bool(waiting)
        out = []
        for t, is_action, offset, event in rows:
            if is_action:  # decides about every start that waits
                out.extend((i, s, offset, event, t) if t - s <= self.within_us else (i, s, None, None, None) for s, i in waiting)
                waiting = []
            else:
                waiting.append((t, offset))
        out.extend((i, s, None, None, None) for s, i in waiting if s + self.within_us < wm_us)
        waiting = [(s, i) for s, i in waiting if s + self.within_us >= wm_us]
        if waiting:
            self.waiting.put(waiting)
        elif held:
            self.waiting.clear()
        self._due = min(waiting)[0] + self.within_us if waiting else None
        return out

    def due_us(self):
        return self._due


class WindowFunction(OrderedProcessor):
    """Per key: gives all rows of a tumbling window to the caller's function once the window has closed."""

    def __init__(self, function: Callable[[pd.DataFrame], pd.DataFrame], size_us: int, columns: dict[str, str], output_columns: list[str]):
        self.function, self.size_us = function, size_us
        self.columns, self.column_types = ["t_us", *columns], ["bigint", *columns.values()]
        self.output_columns = output_columns

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getListState("held", ", ".join(f"{c} {t}" for c, t in zip(self.columns, self.column_types)))
        self._due = None

    def process(self, key, rows: pd.DataFrame, wm_us: int) -> list[tuple]:
        if self.held.exists():
            rows = pd.concat([pd.DataFrame(list(self.held.get()), columns=self.columns), rows], ignore_index=True)
        end = rows["t_us"].astype("int64") // self.size_us * self.size_us + self.size_us
        out = []
        for end_us, window in rows[end <= wm_us].groupby(end[end <= wm_us]):
            frame = window.rename(columns={"t_us": "ts"}).reset_index(drop=True)
            frame["ts"] = pd.to_datetime(frame["ts"].astype("int64"), unit="us")
            for i, name in enumerate(self.key_columns):
                frame.insert(i, name, key[i])
            frame["window_start"], frame["window_end"] = (pd.to_datetime(t, unit="us") for t in (int(end_us) - self.size_us, int(end_us)))
            out.extend(self.function(frame)[self.output_columns].itertuples(index=False, name=None))
        rest = rows[end > wm_us]
        self.held.clear()
        if len(rest):
            self.held.put(self._tuples(rest))
        self._due = int(end[end > wm_us].min()) - 1 if len(rest) else None
        return out

    def due_us(self):
        return self._due


# --- jobs --------------------------------------------------------------------

def alarm_followers_stream(readings: DataFrame, out_dir: str, checkpoint: str, threshold: int = 80, within="3 seconds", delay="15 seconds",
                           heartbeat: Column | None = None) -> None:
    """Alarm readings with all later alarm readings of their sensor less than ``within`` after them, numbered in order."""
    s = _drop_heartbeats(readings.withWatermark("ts", delay), heartbeat)
    ev = s.filter(_kept(F.col("level").isNotNull())).select("sensor_id", F.unix_micros("ts").alias("t_us"), "reading_id", "level")
    out = _transform(ev, ["sensor_id"], FollowedBy(duration_us(within), threshold),
                     "sensor_id string, first_reading_id bigint, second_reading_id bigint, place bigint")
    run_to_end(out, checkpoint, batch_writer(out_dir))


def read_alarm_followers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every pair of an alarm reading and a later one."""
    b = read_batches(spark, out_dir, "sensor_id string, first_reading_id bigint, second_reading_id bigint, place bigint")
    return b.select("sensor_id", "first_reading_id", "second_reading_id")


def read_repeated_alarms(spark: SparkSession, out_dir: str, times: tuple[int, int] = (1, 3)) -> DataFrame:
    """Alarm readings followed by so many further ones, a row for each count."""
    b = read_batches(spark, out_dir, "sensor_id string, first_reading_id bigint, second_reading_id bigint, place bigint")
    return b.filter(F.col("place").between(*times)).select(
        "sensor_id", "first_reading_id", F.col("place").cast("int").alias("repeats"), F.col("second_reading_id").alias("last_reading_id"))


def session_windows_stream(readings: DataFrame, out_dir: str, checkpoint: str, gap="3 seconds", delay="15 seconds",
                           heartbeat: Column | None = None) -> None:
    """Bursts of readings per sensor, each written once when it has ended."""
    s = _drop_heartbeats(readings.withWatermark("ts", delay), heartbeat).select("sensor_id", F.unix_micros("ts").alias("t_us"))
    out = _transform(s, ["sensor_id"], Sessions(duration_us(gap)), "sensor_id string, start_us bigint, end_us bigint, readings bigint")
    flat = out.select("sensor_id", _micros_to_ts("start_us").alias("session_start"), _micros_to_ts("end_us").alias("session_end"), "readings")
    run_to_end(flat, checkpoint, batch_writer(out_dir))


def read_session_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "sensor_id string, session_start timestamp, session_end timestamp, readings bigint").drop("batch_id")


def starts_and_actions(starts: DataFrame, actions: DataFrame, delay, heartbeat: Column | None = None) -> DataFrame:
    """The app starts of one stream of raw app logs and the actions of another, with their times.

    Payloads that are neither get no time and are left out above the watermark.  Left out before it, they
    would be filtered where they are parsed, and each condition would parse every payload again.
    """
    def decoded(logs: DataFrame, log_type: str, is_action: int) -> DataFrame:
        counts = F.col("reason").isNull() & (F.col("msg.logType") == log_type) & F.col("msg.mid").isNotNull()
        return parse_payloads(logs).select(F.when(counts, F.timestamp_millis("msg.ts")).alias("ts"), F.col("msg.mid").alias("mid"),
                                           F.lit(is_action).alias("is_action"), "offset_id", F.col("msg.eventId").alias("event_id"))

    both = decoded(starts, "startup", 0).unionByName(decoded(actions, "event", 1)).withWatermark("ts", delay).filter("ts IS NOT NULL")
    return _drop_heartbeats(both, heartbeat).select("mid", F.unix_micros("ts").alias("t_us"), "is_action", "offset_id", "event_id")


def first_actions_stream(starts: DataFrame, actions: DataFrame, out_dir: str, checkpoint: str, within="30 minutes", delay="1 minute",
                         heartbeat: Column | None = None) -> None:
    """Every app start with the device's first action up to ``within`` after it; both inputs are streams of raw app logs.

    A start without an action is written once the watermark rules one out.
    """
    out = _transform(starts_and_actions(starts, actions, delay, heartbeat), ["mid"], FirstActions(duration_us(within)),
                     "mid string, start_id bigint, start_us bigint, action_id bigint, event_id string, action_us bigint")
    flat = out.select("start_id", "mid", _micros_to_ts("start_us").alias("start_ts"), "action_id", "event_id", _micros_to_ts("action_us").alias("action_ts"))
    run_to_end(flat, checkpoint, batch_writer(out_dir))


def read_first_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "start_id bigint, mid string, start_ts timestamp, action_id bigint, event_id string, "
                        "action_ts timestamp").drop("batch_id")


def level_summary(window: pd.DataFrame) -> pd.DataFrame:
    """Number of readings and median level of a window."""
    levels = window["level"].dropna()
    return pd.DataFrame({"window_end": [window["window_end"].iloc[0]], "readings": [len(window)],
                         "median_level": [float(levels.median()) if len(levels) else None]})


def window_function_stream(readings: DataFrame, out_dir: str, checkpoint: str, function: Callable[[pd.DataFrame], pd.DataFrame] = level_summary,
                           schema: str = "window_end timestamp, readings bigint, median_level double", size="5 seconds", delay="15 seconds",
                           heartbeat: Column | None = None) -> None:
    """Results of ``function`` over all rows of each sensor and window, called once per window when it has closed.

    It gets a pandas frame with ``sensor_id, ts, reading_id, feed, level, window_start, window_end`` and returns one with
    the columns of ``schema``; the sensor is added.
    """
    s = _drop_heartbeats(readings.withWatermark("ts", delay), heartbeat)
    s = s.select("sensor_id", F.unix_micros("ts").alias("t_us"), "reading_id", "feed", "level")
    names = [column.strip().split()[0] for column in schema.split(",")]
    held = {"reading_id": "bigint", "feed": "string", "level": "int"}
    out = _transform(s, ["sensor_id"], WindowFunction(function, duration_us(size), held, names), f"sensor_id string, {schema}")
    run_to_end(out, checkpoint, batch_writer(out_dir))


def read_window_results(spark: SparkSession, out_dir: str, schema: str = "window_end timestamp, readings bigint, median_level double") -> DataFrame:
    return read_batches(spark, out_dir, f"sensor_id string, {schema}").drop("batch_id")
