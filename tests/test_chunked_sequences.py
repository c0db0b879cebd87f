"""Chunked per-key scans equal plain per-key windows, with chunks small enough that keys span many of them."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import sequences as seq
from tidemark.operators.windows import session_windows
from tidemark.sources.tables import read_table

CHUNKS = ["7 seconds", "1 minute"]


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return read_table(spark, sf001, "sensor_readings").filter(F.col("level").isNotNull())


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def w():
    return Window.partitionBy("sensor_id").orderBy("ts", "reading_id")


@pytest.mark.parametrize("chunk", CHUNKS)
def test_positions(readings, chunk):
    got = seq.sequence_positions(readings, "sensor_id", "ts", ["ts", "reading_id"], chunk=chunk)
    want = readings.withColumn("pos", F.row_number().over(w()).cast("bigint"))
    assert rows(got, ["reading_id", "pos"]) == rows(want, ["reading_id", "pos"])


@pytest.mark.parametrize("chunk", CHUNKS)
def test_running_aggregates(readings, chunk):
    got = seq.running_aggregates(readings, "sensor_id", "ts", ["ts", "reading_id"], "level", chunk=chunk)
    frame = w().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = readings.select("reading_id", F.max("level").over(frame), F.sum(F.col("level").cast("bigint")).over(frame),
                           F.min("level").over(frame))
    assert rows(got, ["reading_id", "running_max", "running_sum", "running_min"]) == sorted(tuple(r) for r in want.collect())


@pytest.mark.parametrize("chunk", CHUNKS)
def test_previous_and_running_max(readings, chunk):
    got = seq.with_previous(readings, "sensor_id", "ts", ["ts", "reading_id"], ["level", "reading_id"], chunk=chunk)
    want = readings.select("reading_id", F.lag("level").over(w()), F.lag("reading_id").over(w()))
    assert rows(got, ["reading_id", "prev_level", "prev_reading_id"]) == sorted(tuple(r) for r in want.collect())
    rm = seq.running_max(readings, "sensor_id", "ts", ["ts", "reading_id"], F.when(F.col("level") > 60, F.col("ts")), chunk=chunk)
    frame = w().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = readings.select("reading_id", F.max(F.when(F.col("level") > 60, F.col("ts"))).over(frame))
    assert rows(rm, ["reading_id", "running_max"]) == sorted(tuple(r) for r in want.collect())


@pytest.mark.parametrize("chunk", CHUNKS)
def test_count_by_time(readings, chunk):
    got = seq.running_count_by_time(readings, "sensor_id", "ts", chunk=chunk)
    frame = Window.partitionBy("sensor_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = readings.select("reading_id", F.count(F.lit(1)).over(frame))
    assert rows(got, ["reading_id", "cumulative_count"]) == sorted(tuple(r) for r in want.collect())


def test_sessions_across_chunk_boundaries(spark, readings, monkeypatch):
    monkeypatch.setattr(seq, "DEFAULT_CHUNK", "7 seconds")
    import tidemark.operators.sequences as s2

    def with_small(fn):
        def inner(*a, **k):
            k.setdefault("chunk", "7 seconds")
            return fn(*a, **k)
        return inner

    monkeypatch.setattr(s2, "with_previous", with_small(s2.with_previous))
    monkeypatch.setattr(s2, "running_max", with_small(s2.running_max))
    got = session_windows(readings, "ts", "sensor_id", "3 seconds", tie=["reading_id"])
    prev = F.lag("ts").over(Window.partitionBy("sensor_id").orderBy("ts"))
    flagged = readings.withColumn("_new", F.when(prev.isNull() | (F.unix_micros("ts") - F.unix_micros(prev) > 3_000_000), 1).otherwise(0))
    sid = flagged.withColumn("_sid", F.sum("_new").over(Window.partitionBy("sensor_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)))
    want = sid.groupBy("sensor_id", "_sid").agg(F.min("ts").alias("s"), F.count(F.lit(1)).alias("n"))
    assert rows(got, ["sensor_id", "session_start", "readings"]) == sorted((r.sensor_id, r.s, r.n) for r in want.collect())


def test_global_running_max_before(readings):
    got = seq.global_running_max_before(readings.withColumn("t", F.unix_micros("ts")), "reading_id", "t", chunk_rows=50)
    want = readings.select("reading_id", F.max(F.unix_micros("ts")).over(
        Window.orderBy("reading_id").rowsBetween(Window.unboundedPreceding, -1)))
    assert rows(got, ["reading_id", "max_before"]) == sorted(tuple(r) for r in want.collect())
