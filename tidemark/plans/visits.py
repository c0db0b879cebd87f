"""Visits of users: runs of actions without a long pause, also as a table function for SQL.

    SELECT * FROM split_visits('ts', 1800, TABLE(logins) PARTITION BY user_id ORDER BY ts)

adds the number of its visit to every row of any table; the caller says what a
visitor is (``PARTITION BY``) and what comes after what (``ORDER BY``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import AnalyzeArgument, AnalyzeResult

from tidemark.functions import duration_us
from tidemark.session import ship_package
from tidemark.sources.tables import read_table

#: Most actions of a user handed to the table function as one row.
LIST_LENGTH = 1000

# Calling Python costs far more than looking at a time, so the actions of a user go there as few rows of sorted lists.
VISITS = """
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts) AS n FROM (SELECT DISTINCT user_id, item_id, behavior, ts FROM {actions})
), lists AS (
    SELECT user_id, n DIV {length} AS part, sort_array(collect_list(struct(n, unix_micros(ts) AS at, item_id, behavior = 'buy' AS buy))) AS a
    FROM ordered GROUP BY user_id, n DIV {length}
), visits AS (
    SELECT user_id, inline(arrays_zip(visit, at, item_id, buy))
    FROM split_visits('at', {gap}, TABLE(SELECT user_id, part, a.at, a.item_id, a.buy FROM lists) PARTITION BY user_id ORDER BY part)
)
SELECT user_id, visit, timestamp_micros(min(at)) AS visit_start, timestamp_micros(max(at)) AS visit_end, count(*) AS actions,
       count(DISTINCT item_id) AS items, count_if(buy) AS buys
FROM visits GROUP BY user_id, visit
"""


class SplitVisits:
    """Numbers the visits of a partition: a new one starts more than ``gap`` after the time before.

    Times are timestamps, with ``gap`` in seconds, or numbers, with ``gap`` in their unit.  A row may
    also hold a sorted list of times; it then gets the list of their visits.
    """

    def __init__(self, analyzed: AnalyzeResult) -> None:
        self.last, self.visit = None, 0
        self.lists = isinstance(analyzed.schema.fields[-1].dataType, T.ArrayType)

    @staticmethod
    def analyze(time_column: AnalyzeArgument, gap: AnalyzeArgument, table: AnalyzeArgument) -> AnalyzeResult:
        fields = table.dataType.fields
        lists = any(f.name == time_column.value and isinstance(f.dataType, T.ArrayType) for f in fields)
        return AnalyzeResult(T.StructType([*fields, T.StructField("visit", T.ArrayType(T.LongType()) if lists else T.LongType())]))

    def eval(self, time_column: str, gap: float, row):
        times = row[time_column]
        yield (*row, [self.number(t, gap) for t in times or ()] if self.lists else self.number(times, gap))

    def number(self, time, gap: float) -> int:
        """The visit of the next time; one without a time belongs to the visit before."""
        if not self.visit:
            self.visit = 1
        elif time is not None and self.last is not None:
            pause = time - self.last
            if (pause.total_seconds() if isinstance(pause, dt.timedelta) else pause) > gap:
                self.visit += 1
        self.last = time if time is not None else self.last
        return self.visit


def register_split_visits(spark: SparkSession) -> None:
    """Make ``split_visits`` known to the session's SQL."""
    from pyspark.sql.functions import udtf

    ship_package(spark)
    spark.udtf.register("split_visits", udtf(SplitVisits))


def user_visits(actions: DataFrame, gap="30 minutes") -> DataFrame:
    """One row per visit of a user, numbered in order; repeated actions count once."""
    spark = actions.sparkSession
    register_split_visits(spark)
    by_user = actions.select("user_id", "item_id", "behavior", "ts").repartition("user_id")
    return spark.sql(VISITS.replace("{gap}", str(duration_us(gap))).replace("{length}", str(LIST_LENGTH)), actions=by_user)


def user_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_visits(read_table(spark, tables_dir, "user_behavior"))


USER_VISITS_SQL = """
WITH a AS (SELECT DISTINCT user_id, item_id, behavior, ts FROM user_behavior),
b AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM a),
c AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM b)
SELECT user_id, visit::BIGINT AS visit, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS actions, count(DISTINCT item_id) AS items,
       count(*) FILTER (behavior = 'buy') AS buys
FROM c GROUP BY ALL
"""
