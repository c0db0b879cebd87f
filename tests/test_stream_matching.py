"""Patterns, sessions, joins and trending keys on streams that stop and restart, against their batch forms."""

import datetime as dt
import json
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import rows_of_spark
from tests.test_streams import FAR, replay_with_restart
from tidemark.plans import ads, sensors, weblog
from tidemark.sources.tables import SCHEMAS, read_table, stream_table
from tidemark.streaming import jobs, matching, trending


def replay_readings(spark, tables, scratch, run):
    replay_with_restart(spark, tables, scratch, "sensor_readings", (2**62, "heartbeat", "hb", FAR, None),
                        lambda s: run(s, f"{scratch}/out", f"{scratch}/checkpoint", heartbeat=F.col("feed") == "heartbeat"))


def test_alarm_patterns_equal_batch(spark, sf001, scratch):
    replay_readings(spark, sf001, scratch, matching.alarm_followers_stream)
    pairs = rows_of_spark(matching.read_alarm_followers(spark, f"{scratch}/out"))
    assert pairs and pairs == rows_of_spark(sensors.sensor_alarm_followed_by_any_job(spark, sf001))
    repeated = matching.read_repeated_alarms(spark, f"{scratch}/out")
    assert rows_of_spark(repeated) == rows_of_spark(sensors.sensor_alarm_repeated_job(spark, sf001))


def test_sessions_equal_batch(spark, sf001, scratch):
    replay_readings(spark, sf001, scratch, matching.session_windows_stream)
    expected = sensors.sensor_session_windows_job(spark, sf001).select("sensor_id", "session_start", "session_end", "readings")
    assert rows_of_spark(matching.read_session_windows(spark, f"{scratch}/out")) == rows_of_spark(expected)


def test_window_function_sees_every_row_once(spark, sf001, scratch):
    def collect(window):
        ids = sorted(window["reading_id"].astype(int))
        return pd.DataFrame({"window_end": [window["window_end"].iloc[0]], "ids": [json.dumps(ids)]})

    schema = "window_end timestamp, ids string"
    replay_readings(spark, sf001, scratch, lambda *a, **k: matching.window_function_stream(*a, function=collect, schema=schema, **k))
    end = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 5) * 5 + 5).alias("window_end")
    expected = read_table(spark, sf001, "sensor_readings").groupBy("sensor_id", end).agg(F.sort_array(F.collect_list("reading_id")).alias("ids"))
    found = {(r.sensor_id, r.window_end): json.loads(r.ids) for r in matching.read_window_results(spark, f"{scratch}/out", schema).collect()}
    assert found == {(r.sensor_id, r.window_end): r.ids for r in expected.collect()}


def test_each_start_gets_its_first_action_or_none(spark, sf001, scratch):
    hb = '{"logType":"event","mid":"hb","ts":4102444800000}'
    run = lambda s: matching.first_actions_stream(s, s, f"{scratch}/out", f"{scratch}/checkpoint", heartbeat=F.col("mid") == "hb")
    replay_with_restart(spark, sf001, scratch, "app_log", (2**62, hb), run)
    logs = []
    for r in read_table(spark, sf001, "app_log").collect():
        try:
            m = json.loads(r.payload)
        except ValueError:
            continue
        if isinstance(m.get("ts"), (int, float)) and m.get("mid") is not None:
            logs.append((m["ts"], r.offset_id, m["mid"], m["logType"], m.get("eventId")))
    actions = {}
    for ts, offset, mid, kind, event in sorted(logs):
        if kind == "event":
            actions.setdefault(mid, []).append((ts, offset, event))
    expected = {}
    for ts, offset, mid, kind, _ in logs:
        if kind == "startup":
            first = next((a for a in actions.get(mid, []) if ts <= a[0] <= ts + 1_800_000), (None, None, None))
            expected[offset] = (mid, first[1], first[2])
    found = matching.read_first_actions(spark, f"{scratch}/out").collect()
    assert len(found) == len(expected) and {r.start_id: (r.mid, r.action_id, r.event_id) for r in found} == expected


def test_capped_trending_ads_equal_batch(spark, sf001, scratch):
    run = lambda s: trending.hot_user_ads_capped_stream(s, f"{scratch}/out", f"{scratch}/alerts", f"{scratch}/state", f"{scratch}/checkpoint",
                                                        heartbeat=F.col("province") == "heartbeat")
    replay_with_restart(spark, sf001, scratch, "ad_clicks", (-1, -1, "heartbeat", None, FAR), run)
    assert rows_of_spark(trending.read_hot_user_ads(spark, f"{scratch}/out")) == rows_of_spark(ads.hot_user_ads_capped_job(spark, sf001))
    alerts = spark.read.parquet(f"{scratch}/alerts").select("user_id", "ad_id", "day", "clicks")
    assert rows_of_spark(alerts) == rows_of_spark(ads.click_cap_blacklist_job(spark, sf001).select("user_id", "ad_id", "day", "clicks"))


def web_log(spark, folder, requests):
    """Append one file of made-up web log lines, given as seconds after a start and URLs."""
    at = lambda t: (dt.datetime(2026, 5, 1) + dt.timedelta(seconds=t)).strftime("%d/%m/%Y:%H:%M:%S")
    lines = [(f'1.2.3.4 u - {at(t)} +0000 GET {url} 200 5 "-" "made up"',) for t, url in requests]
    spark.createDataFrame(lines, "line string").coalesce(1).write.mode("append").parquet(f"{folder}/access_log.parquet")


def test_trending_urls_equal_batch(spark, sf001, scratch):
    line = 'hb hb - 01/01/2100:00:00:00 +0000 GET heartbeat 200 0 "-" "-"'
    replay_with_restart(spark, sf001, scratch, "access_log", (line,), lambda s: trending.hot_urls_stream(
        s, f"{scratch}/out", f"{scratch}/late", f"{scratch}/state", f"{scratch}/checkpoint", heartbeat=F.col("url") == "heartbeat"))
    assert trending.read_late_lines(spark, f"{scratch}/late").count() == 0
    assert rows_of_spark(trending.read_hot_urls(spark, f"{scratch}/out")) == rows_of_spark(weblog.hot_urls_job(spark, sf001))


def test_late_lines_count_in_windows_still_open(spark, scratch):
    batches = [[(t, "/a") for t in range(0, 400, 7)] + [(399, "/b")], [(100, "/late"), (100, "/late"), (330, "/late"), (350, "/b"), (700, "/c")],
               [(20, "/late"), (641, "/b"), (500, "/late")]]
    size, slide, delay = 60, 5, 30
    closed, counts, late = None, Counter(), []
    for i, requests in enumerate(batches):
        web_log(spark, scratch, requests)
        trending.hot_urls_stream(stream_table(spark, scratch, "access_log", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/late",
                                 f"{scratch}/state", f"{scratch}/checkpoint", "1 minute", "5 seconds", 2, "30 seconds", F.col("url") == "heartbeat")
        for t, url in requests:
            ends = range(t // slide * slide + slide, t // slide * slide + size + 1, slide)
            counts.update((end, url) for end in ends if closed is None or end > closed)
            late += [(t, url)] if closed is not None and ends[0] <= closed else []
        closed = (max(t for batch in batches[:i + 1] for t, _ in batch) - delay) // slide * slide
    start = dt.datetime(2026, 5, 1)
    expected = {}
    for (end, url), n in sorted(counts.items(), key=lambda c: (c[0][0], -c[1], c[0][1])):
        rank = 1 + sum(e == end for e, _ in expected)
        if end <= closed and rank <= 2:
            expected[end, rank] = (url, n)
    found = trending.read_hot_urls(spark, f"{scratch}/out").collect()
    assert {((r.window_end - start).total_seconds(), r.rank): (r.url, r["count"]) for r in found} == expected and len(found) == len(expected)
    aside = [(int((r.ts - start).total_seconds()), r.url) for r in trending.read_late_lines(spark, f"{scratch}/late").collect()]
    assert sorted(aside) == sorted(late) and len(late) == 7


def test_attempts_of_unknown_outcome_are_no_failures(spark, scratch):
    # Made-up attempts: users 1 and null fail twice, user 2 has attempts that say neither.
    rows = [(u, "ip", kind, dt.datetime(2026, 5, 1, 0, 0, s)) for u, kind in ((1, "fail"), (None, "fail"), (2, None)) for s in (0, 1)]
    rows.append((-1, "ip", "heartbeat", dt.datetime(2100, 1, 1)))
    spark.createDataFrame(rows, SCHEMAS["login_log"]).coalesce(1).write.parquet(f"{scratch}/login_log.parquet")
    jobs.consecutive_failures_stream(stream_table(spark, scratch, "login_log"), f"{scratch}/out", f"{scratch}/ckpt",
                                     heartbeat=F.col("event_type") == "heartbeat")
    assert {r.user_id for r in jobs.read_login_fail_pairs(spark, f"{scratch}/out").collect()} == {1, None}


def test_payment_without_order_is_reconciled_over_restarts(spark, scratch):
    # Made-up rows: the receipts come in a later run than their payments, one of them too late.
    at = lambda minute: dt.datetime(2026, 5, 1, 0, minute)
    run = lambda: jobs.payment_reconciliation_stream(
        stream_table(spark, scratch, "order_log"), stream_table(spark, scratch, "receipt_log"), f"{scratch}/out", f"{scratch}/ckpt",
        heartbeat=F.col("event_type") == "heartbeat")
    land = lambda table, rows: spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{scratch}/{table}.parquet")
    land("order_log", [(None, "pay", "a", at(0)), (2, "pay", "b", at(1)), (3, "pay", "a", at(2)), (4, "pay", "c", at(40))])
    land("receipt_log", [(None, "card", at(3))])
    run()
    land("receipt_log", [("a", "card", at(30)), ("a", "bank", at(31)), ("b", "card", at(32))])
    land("order_log", [(-1, "heartbeat", None, dt.datetime(2100, 1, 1))])
    run()
    got = Counter((r.tx_id, r.outcome, r.order_id, r.pay_channel) for r in jobs.read_reconciliation(spark, f"{scratch}/out").collect())
    assert got == Counter([("a", "matched", None, "card"), ("a", "matched", 3, "bank"), ("b", "pay_only", 2, None),
                           ("b", "receipt_only", None, "card"), ("c", "pay_only", 4, None), (None, "receipt_only", None, "card")])
