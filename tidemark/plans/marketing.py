"""Marketing-action counts per channel and behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table


def channel_behavior_counts(actions: DataFrame) -> DataFrame:
    """Rows per (channel, behaviour); a null channel forms its own group."""
    return actions.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("count"))


def behavior_counts(actions: DataFrame) -> DataFrame:
    """Rows per behaviour over all channels."""
    return actions.groupBy("behavior").agg(F.count(F.lit(1)).alias("count"))


def channel_and_behavior_counts(actions: DataFrame) -> DataFrame:
    """Both counts from one scan and one shuffle with grouping sets.

    Rows with ``level`` 0 are per (channel, behaviour), rows with ``level`` 1
    are per behaviour (their ``channel`` is meaningless).
    """
    g = actions.groupingSets([["channel", "behavior"], ["behavior"]], "channel", "behavior").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("level"))
    return g


def channel_behavior_counts_job(spark, tables_dir):
    return channel_behavior_counts(read_table(spark, tables_dir, "market_actions"))


def behavior_counts_job(spark, tables_dir):
    return behavior_counts(read_table(spark, tables_dir, "market_actions"))


# --- DuckDB statements of the same results, used by the tests ---------------

CHANNEL_BEHAVIOR_COUNTS_SQL = "SELECT channel, behavior, count(*) AS count FROM market_actions GROUP BY channel, behavior"

BEHAVIOR_COUNTS_SQL = "SELECT behavior, count(*) AS count FROM market_actions GROUP BY behavior"
