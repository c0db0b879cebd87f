"""Login monitoring: failure pairs and the accounts seen per IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import duration_us
from tidemark.operators.sequences import with_previous
from tidemark.sources.tables import read_table


def login_fail_pairs(logins: DataFrame, within="2 seconds") -> DataFrame:
    """Successive failures of a user at most ``within`` apart (inclusive), successes ignored.

    Returns ``user_id, first_ts, second_ts``; repeated rows are separate failures.
    """
    fails = logins.filter(F.col("event_type") == "fail").select("user_id", "ts")
    prev = with_previous(fails, "user_id", "ts", ["ts"], ["ts"])
    hit = F.col("prev_ts").isNotNull() & (F.unix_micros("ts") - F.unix_micros("prev_ts") <= F.lit(duration_us(within)))
    return prev.filter(hit).select("user_id", F.col("prev_ts").alias("first_ts"), F.col("ts").alias("second_ts"))


def consecutive_login_failures(logins: DataFrame, within="2 seconds") -> DataFrame:
    """Two adjacent attempts of a user, both failures, strictly less than ``within`` apart.

    Attempts are ordered by time, failures before successes at equal times, so a
    success between two failures breaks the pair.
    """
    attempts = logins.select("user_id", "ts", "event_type",
                             (F.col("event_type") != "fail").cast("int").alias("_after"))
    prev = with_previous(attempts, "user_id", "ts", ["ts", "_after"], ["ts", "event_type"])
    hit = ((F.col("event_type") == "fail") & (F.col("prev_event_type") == "fail")
           & (F.unix_micros("ts") - F.unix_micros("prev_ts") < F.lit(duration_us(within))))
    return prev.filter(hit).select("user_id", F.col("prev_ts").alias("first_ts"), F.col("ts").alias("second_ts"))


def accounts_per_ip(logins: DataFrame) -> DataFrame:
    """Per IP: the distinct user ids seen with it, ascending, and their number."""
    out = logins.groupBy("ip").agg(F.sort_array(F.collect_set("user_id")).alias("user_ids"))
    return out.select("ip", "user_ids", F.size("user_ids").cast("bigint").alias("users"))


def _logins(spark, tables_dir):
    return read_table(spark, tables_dir, "login_log")


def login_fail_pairs_job(spark, tables_dir):
    return login_fail_pairs(_logins(spark, tables_dir))


def consecutive_login_failures_job(spark, tables_dir):
    return consecutive_login_failures(_logins(spark, tables_dir))


def accounts_per_ip_job(spark, tables_dir):
    return accounts_per_ip(_logins(spark, tables_dir))


# --- DuckDB statements of the same results, used by the tests ---------------

LOGIN_FAIL_PAIRS_SQL = """
SELECT user_id, pt AS first_ts, ts AS second_ts FROM (
  SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pt FROM login_log WHERE event_type = 'fail')
WHERE pt IS NOT NULL AND ts - pt <= INTERVAL 2 SECOND
"""

CONSECUTIVE_LOGIN_FAILURES_SQL = """
SELECT user_id, pt AS first_ts, ts AS second_ts FROM (
  SELECT user_id, ts, event_type, lag(ts) OVER w AS pt, lag(event_type) OVER w AS pe FROM login_log
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END))
WHERE event_type = 'fail' AND pe = 'fail' AND ts - pt < INTERVAL 2 SECOND
"""

ACCOUNTS_PER_IP_SQL = """
SELECT ip, list_sort(list(DISTINCT user_id)) AS user_ids, count(DISTINCT user_id) AS users FROM login_log GROUP BY ip
"""
