"""How many rows the operators make on their way: what grows here decides how they scale."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans.applogs import coupon_abuse

START = dt.datetime(2026, 5, 1, 12)


@pytest.fixture()
def fixed_plans(spark):
    """Plans that are not changed while they run, so that their figures can be read."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def copied_rows(df) -> int:
    """Rows that the plan of a collected frame has made by exploding arrays."""
    def count(node) -> int:
        own = node.metrics().apply("numOutputRows").value() if node.nodeName() == "Generate" else 0
        return own + sum(count(node.children().apply(i)) for i in range(node.children().size()))

    return count(df._jdf.queryExecution().executedPlan())


def test_only_devices_with_enough_accounts_are_copied_into_windows(spark, fixed_plans):
    # Four accounts over a border of five minutes on one device; 300 devices with one account each.
    rows = [("busy", f"u{i}", "coupon", i, START + dt.timedelta(seconds=60 * i - 90)) for i in range(4)]
    rows += [(f"lone{i}", "u", "coupon", 1, START + dt.timedelta(seconds=i)) for i in range(300)]
    events = spark.createDataFrame(rows, "mid string, uid string, event_id string, item_id bigint, ts timestamp")
    alerts = coupon_abuse(events, materialize=False)
    got = alerts.collect()
    assert {r.mid for r in got} == {"busy"} and {tuple(r.uids) for r in got} == {("u0", "u1", "u2", "u3")}
    # Windows of five minutes, every six seconds, that hold the three minutes from the first to the last coupon.
    assert len(got) == 20
    assert copied_rows(alerts) < 300 * 20
