"""User functions over ordered rows and windows against plain loops."""

from itertools import accumulate

from tests.helpers import rows_of_spark
from tidemark.operators.udf import running_fold
from tidemark.plans import sensors
from tidemark.sources.tables import read_table


def test_a_text_fold_equals_a_loop_over_all_chunks(spark):
    rows = [(i % 3, f"2026-05-01 {i % 24:02d}:{i % 60:02d}:00", i, None if i % 7 == 0 else chr(97 + i % 26)) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, t string, i int, word string").selectExpr("k", "timestamp(t) ts", "i", "word").repartition(7)
    # joining texts is associative but neither numeric nor commutative
    join = lambda a, b: (f"{a[0] or '-'}{b[0] or '-'}",)
    found = {r.i: r.folded_word for r in running_fold(df, "k", "ts", ["ts", "i"], ["word"], join).collect()}
    expected = {}
    for k in range(3):
        own = sorted(
            ((t, i, word) for key, t, i, word in rows if key == k), key=lambda r: r[:2])
        expected.update(zip((i for _, i, _ in own), (x[0] for x in accumulate([(w,) for *_, w in own], join))))
    assert found == expected


def test_records_equal_the_running_maximum(spark, sf001):
    found = sensors.folded_readings(read_table(spark, sf001, "sensor_readings"))
    running = sensors.sensor_running_aggregates_job(spark, sf001)
    assert rows_of_spark(found.select("reading_id", "record_level")) == rows_of_spark(running.select("reading_id", "running_max"))
