"""Visits through the SQL table function, and orders stored together with their lines."""

import os

from tests.helpers import rows_of_duckdb, rows_of_spark
from tidemark.plans import visits


def test_visits_equal_sql(spark, sf001):
    df = visits.user_visits_job(spark, sf001)
    columns, expected = rows_of_duckdb(visits.USER_VISITS_SQL, sf001)
    assert df.columns == columns and rows_of_spark(df) == expected


def test_the_table_function_takes_any_table(spark):
    visits.register_split_visits(spark)
    spark.createDataFrame([("a", 1), ("a", 9), ("a", 4), ("b", 5), ("a", None)], "host string, s int").selectExpr(
        "host", "timestamp_seconds(s) at").createOrReplaceTempView("calls_made_up")
    found = spark.sql("SELECT host, unix_seconds(at) s, visit FROM split_visits('at', 3, TABLE(calls_made_up) PARTITION BY host ORDER BY at)").collect()
    assert sorted((r.host, r.s or 0, r.visit) for r in found) == [("a", 0, 1), ("a", 1, 1), ("a", 4, 1), ("a", 9, 2), ("b", 5, 1)]


def test_the_table_function_takes_lists_of_times(spark):
    visits.register_split_visits(spark)
    spark.createDataFrame([("a", 1, [1, 3]), ("a", 2, [9, None, 12]), ("a", 3, None), ("a", 4, [13, 17]), ("b", 1, [5])],
                          "host string, part int, at array<bigint>").createOrReplaceTempView("call_lists_made_up")
    found = spark.sql("SELECT host, part, visit FROM split_visits('at', 3, TABLE(call_lists_made_up) PARTITION BY host ORDER BY part)").collect()
    assert sorted(map(tuple, found)) == [("a", 1, [1, 1]), ("a", 2, [2, 2, 2]), ("a", 3, []), ("a", 4, [2, 3]), ("b", 1, [1])]


def test_visits_go_on_from_list_to_list(spark, sf001, monkeypatch):
    expected = rows_of_spark(visits.user_visits_job(spark, sf001))
    monkeypatch.setattr(visits, "LIST_LENGTH", 3)
    assert rows_of_spark(visits.user_visits_job(spark, sf001)) == expected
