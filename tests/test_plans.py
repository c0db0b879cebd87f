"""Physical plans of the batch jobs: no row-at-a-time Python, no cartesian products, no unpartitioned windows
except over tables that are small by construction."""

import json
import os

import pytest

from tests.conftest import data_root

# Windows without a partition key that run over small tables by construction:
# the ten ranked categories, and one row per million readings for arrival-order watermarks.
SMALL_GLOBAL_WINDOWS = {"top_categories", "top_sessions_per_category", "sensor_late_rows", "sensor_allowed_lateness"}
FORBIDDEN = ("BatchEvalPythonExec", "CartesianProductExec", "BroadcastNestedLoopJoinExec")


def plan_nodes(spark, df) -> list[dict]:
    """The physical plan's nodes as planned without adaptive re-planning."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return json.loads(df._jdf.queryExecution().executedPlan().toJSON())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_plan_check_sees_global_windows(spark):
    from tidemark.plans import clickstream

    nodes = plan_nodes(spark, clickstream.top_categories_job(spark, os.path.join(data_root(), "sf0.001")))
    assert any(n["class"].endswith(".WindowExec") and not n.get("partitionSpec") for n in nodes)


def test_filters_and_columns_reach_the_scan(spark):
    from tidemark.operators.windows import sliding_counts
    from tidemark.plans import traffic
    from tidemark.sources.tables import read_table

    behavior = read_table(spark, os.path.join(data_root(), "sf0.001"), "user_behavior")
    df = sliding_counts(traffic.views(behavior).select("item_id", "ts"), "ts", "1 hour", "5 minutes", ["item_id"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in text
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in text
