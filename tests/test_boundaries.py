"""Edge cases on small made-up rows, and brute-force checks of the order-dependent jobs."""

import datetime as dt
import os
import random

import pytest

from tidemark.plans import ads, clickstream, logins, sensors, text, traffic
from tidemark.sources.access_log import parse_access_log, unparsable_lines
from tidemark.sources.app_log import decode_events, invalid_payloads
from tidemark.sinks.files import export_csv, export_json, export_text
from tidemark.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 5, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


READING_DDL = "reading_id bigint, feed string, sensor_id string, ts timestamp, level int"


def readings(spark, rows):
    return spark.createDataFrame([(i + 1, "a", s, at(t), lv) for i, (s, t, lv) in enumerate(rows)], READING_DDL)


def brute_rising(rows, duration=5.0):
    """Brute-force state machine over (sensor, t, level) rows, one reading at a time."""
    out = []
    by = {}
    for s, t, lv in sorted(set(rows), key=lambda r: (r[0], r[1])):
        by.setdefault(s, []).append((t, lv))
    for s, seq in by.items():
        last, deadline = 0, None
        for t, lv in seq:
            if deadline is not None and t > deadline:
                out.append((s, deadline))
                deadline = None
            if lv > last:
                if deadline is None:
                    deadline = t + duration
            else:
                deadline = None
            last = lv
        if deadline is not None:
            out.append((s, deadline))
    return sorted(out)


def test_rising_alert_boundaries(spark):
    rows = [
        ("s1", 0, 10), ("s1", 1, 20), ("s1", 5, 30),   # reading exactly at the deadline is applied first
        ("s1", 6, 40),                                   # past the deadline: fires at 5, re-arms at 11
        ("s1", 7, 5),                                    # fall disarms
        ("s2", 0, 0), ("s2", 1, 0),                      # first value 0 is not a rise
        ("s3", 0, 1),                                    # armed at the end of input: fires at 5
    ]
    got = sorted((r.sensor_id, (r.alert_ts - T0).total_seconds()) for r in sensors.rising_alert(readings(spark, rows)).collect())
    assert got == brute_rising(rows) == [("s1", 5.0), ("s3", 5.0)]


def test_rising_alert_random_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for s in ("a", "b", "c"):
        t = 0
        for _ in range(300):
            # small steps inside runs, and jumps so each sensor spans many hours
            t += rng.choice([0, 1, 2, 3, 4, 7, 1800])
            rows.append((s, t, rng.randint(0, 12)))
    rows = list(dict.fromkeys(rows))
    # several readings share a second; distinct readings keep them all in (ts, reading_id) order
    got = sorted((r.sensor_id, (r.alert_ts - T0).total_seconds()) for r in sensors.rising_alert(readings(spark, rows)).collect())
    assert got == brute_rising_ordered(rows)


def brute_rising_ordered(rows, duration=5.0):
    out = []
    by = {}
    for i, (s, t, lv) in enumerate(rows):
        by.setdefault(s, []).append((t, i, lv))
    for s, seq in by.items():
        last, deadline = 0, None
        for t, _, lv in sorted(seq):
            if deadline is not None and t > deadline:
                out.append((s, deadline))
                deadline = None
            if lv > last:
                if deadline is None:
                    deadline = t + duration
            else:
                deadline = None
            last = lv
        if deadline is not None:
            out.append((s, deadline))
    return sorted(out)


def test_session_windows_exact_gap_merges(spark):
    rows = [("s", 0, 1), ("s", 3, 1), ("s", 6.5, 1), ("t", 0, None)]
    got = sorted((r.sensor_id, (r.session_start - T0).total_seconds(), (r.session_end - T0).total_seconds(), r.readings)
                 for r in sensors.session_counts(readings(spark, rows)).collect())
    assert got == [("s", 0.0, 6.0, 2), ("s", 6.5, 9.5, 1), ("t", 0.0, 3.0, 1)]


def test_count_windows_drop_incomplete_tail_and_copies(spark):
    rows = [("s", 0, 1), ("s", 1, 2), ("s", 1, 2), ("s", 2, 3), ("s", 3, 4), ("s", 4, 5)]
    got = [(r.window_no, r.level_sum) for r in sensors.count_windows(readings(spark, rows)).collect()]
    assert got == [(1, 6)]
    slid = sorted((r.position, r.level_sum) for r in sensors.sliding_count_windows(readings(spark, rows)).collect())
    assert slid == [(2, 3), (4, 9)]


def test_late_rows_classification(spark):
    # arrival order is reading_id; window 5 s, delay 3 s, lateness 2 s
    rows = [("s", 10, 1), ("s", 20, 1), ("s", 12, 1), ("s", 18, 1), ("s", 16.5, 1), ("s", 14.9, 1)]
    got = [r.status for r in sensors.late_rows(readings(spark, rows)).orderBy("reading_id").collect()]
    # wm after 20 is 17: [10,15) last 14.999 -> too late (17 >= 16.999); [15,20) -> on time
    assert got == ["on_time", "on_time", "too_late", "on_time", "on_time", "too_late"]


LOGIN_DDL = "user_id bigint, ip string, event_type string, ts timestamp"


def test_login_detectors(spark):
    rows = [(1, "ip", "fail", at(0)), (1, "ip", "success", at(1)), (1, "ip", "fail", at(2)),
            (2, "ip", "fail", at(0)), (2, "ip", "fail", at(0)), (2, "ip", "success", at(0)), (2, "ip", "fail", at(2))]
    df = spark.createDataFrame(rows, LOGIN_DDL)
    pairs = sorted((r.user_id, (r.first_ts - T0).seconds, (r.second_ts - T0).seconds) for r in logins.login_fail_pairs(df).collect())
    assert pairs == [(1, 0, 2), (2, 0, 0), (2, 0, 2)]
    adjacent = sorted((r.user_id, (r.first_ts - T0).seconds, (r.second_ts - T0).seconds)
                      for r in logins.consecutive_login_failures(df).collect())
    # user 1: a success between; user 2: fail before success at equal time, then a 2 s gap is not < 2 s
    assert adjacent == [(2, 0, 0)]


ORDER_DDL = "order_id bigint, event_type string, tx_id string, ts timestamp"


CLICK_DDL = "user_id bigint, ad_id bigint, province string, city string, ts timestamp"


def test_click_cap_resets_each_day(spark):
    rows = [(1, 9, "p", None, at(i)) for i in range(5)] + [(1, 9, "p", "c", at(86400 + i)) for i in range(2)]
    df = spark.createDataFrame(rows, CLICK_DDL)
    alerts = [(r.day.isoformat(), r.clicks, (r.alert_ts - T0).seconds) for r in ads.click_cap_alerts(df, cap=3).collect()]
    assert alerts == [("2026-05-01", 5, 3)]
    assert ads.capped_clicks(df, cap=3).count() == 5


def test_word_count_splits_on_space_only(spark):
    # made-up text for the test
    docs = spark.createDataFrame([("a  b\ta",), ("A a b",), (None,)], "text string")
    got = dict((r.word, r["count"]) for r in text.word_count(docs).collect())
    assert got == {"a": 1, "b\ta": 1, "A": 1, "a b": 1}


def test_access_log_parsing(spark):
    # made-up log lines for the test
    lines = spark.createDataFrame([
        ('1.2.3.4 - - 01/05/2026:00:00:05 +0000 GET /a?x=1 200 5 "-" "agent with spaces"',),
        ("",), ("1.2.3.4 - - 01/05/",), ('1.2.3.4 u - 2026-05-01T00:00:05 +0000 GET /b 200 5 "-" "-"',),
    ], "line string")
    parsed = [tuple(r) for r in parse_access_log(lines).collect()]
    assert parsed == [("1.2.3.4", "-", at(5), "GET", "/a?x=1")]
    assert unparsable_lines(lines).count() == 3


def test_app_payload_validation(spark):
    # made-up payloads for the test
    logs = spark.createDataFrame([
        (1, '{"logType":"event","mid":"m","uid":"u","eventId":"coupon","itemId":3,"ts":1777593600000}'),
        (2, '{"logType":"event","mid":"m","uid":"u","eventId":"coupon","ts":"1777593600000"}'),
        (3, '{"logType":"event","mid":"m"'),
        (4, '{"logType":"startup","mid":"m","ts":1777593600000}'),
    ], "offset_id bigint, payload string")
    ev = decode_events(logs).collect()
    assert [(e.offset_id, e.log_date, e.log_hour, e.item_id) for e in ev] == [(1, "2026-05-01", "00", 3)]
    assert sorted(r.offset_id for r in invalid_payloads(logs).collect()) == [2, 3]


def test_city_remark_with_one_city(spark):
    counts = spark.createDataFrame([("North", "x", "Alpha", 3)], "area string, product_name string, city_name string, clicks bigint")
    assert clickstream.city_remark(counts, ["area", "product_name"]).collect()[0].remark == "Alpha 100%,其他：0%"


def test_sampling_within_tolerance(spark, sf001):
    beh = traffic._behavior(spark, sf001)
    n = beh.count()
    k = traffic.sample_bernoulli(beh, 0.5, 3).count()
    assert abs(k - 0.5 * n) <= 5 * (n * 0.25) ** 0.5
    assert traffic.sample_bernoulli(beh, 0.5, 3).count() == k
    p = traffic.sample_poisson(beh, 2.0, 3).count()
    assert abs(p - 2 * n) <= 5 * (2 * n) ** 0.5


def test_approximate_visitors_within_five_percent(spark, sf001):
    beh = traffic._behavior(spark, sf001)
    exact = {r.window_start: r.uv for r in traffic.hourly_unique_visitors(beh).collect()}
    approx = {r.window_start: r.uv_estimate for r in traffic.hourly_unique_visitors_approx(beh).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    r = sensors._readings(spark, sf001)
    a = sorted(tuple(x) for x in sensors.running_levels(r).collect())
    b = sorted(tuple(x) for x in sensors.running_levels(r.repartition(13, "reading_id")).collect())
    assert a == b
    c = sorted(tuple(x) for x in sensors.bucket_max_sum(r.repartition(5)).collect())
    assert c == sorted(tuple(x) for x in sensors.bucket_max_sum(r).collect())


def test_exports_keep_every_text(spark, scratch):
    # made-up texts with separators, quotes, codes that look like ours, line breaks and outer spaces
    rows = [(1, ' a;"b"\\n\\ \n\r\n x ', "\\N"), (2, "", None), (3, None, ""), (None, "\\", '"'), (5, "\\s\t", "\u2028é ")]
    df = spark.createDataFrame(rows, "product_id bigint, product_name string, extend_info string")
    for export in (export_csv, export_json, export_text):
        got = [tuple(r) for r in export(df, os.path.join(scratch, export.__name__)).collect()]
        assert sorted(got, key=repr) == sorted(rows, key=repr), export.__name__


def test_funnel_counts_steps_in_order(spark):
    # made-up sessions: order before the click, all three steps at one time, payment without an order
    def act(session, time, click=-1, order="null", pay="null"):
        return ("2026-05-01", 1, session, 1, time, "null", click, -1, order, "null", pay, "null", 1)
    rows = [act("a", "2026-05-01 23:59:59", order="3"), act("a", "2026-05-02 00:00:01", click=3),
            act("b", "2026-05-01 10:00:00", click=3), act("b", "2026-05-01 10:00:00", order="3"), act("b", "2026-05-01 10:00:00", pay="3"),
            act("c", "2026-05-01 10:00:00", click=3), act("c", "2026-05-01 11:00:00", pay="3"), act("d", "no time", click=3)]
    got = clickstream.daily_session_funnel(spark.createDataFrame(rows, SCHEMAS["visit_actions"])).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 5, 1), 3, 3, 1, 1, 1 / 3, 1.0)]


def test_no_payload_time_stops_the_decoder(spark):
    # Made-up payloads: texts and numbers that are no times, and the first and last times that are.
    times = ['"NaN"', '"Infinity"', '"-Infinity"', '"1777593600000"', "1e300", "-1e300", "253402300800000", "null", "true",
             "253402300799999", "-62135596800000", "1777593600000.9"]
    rows = [(i, f' {{"logType":"event","mid":"m","ts":{ts}}}') for i, ts in enumerate(times)]
    rows += [(20, "[]"), (21, None), (22, '{"ts":1} {"ts":2}'), (23, '{"ts":1'), (24, '[{"logType":"event","ts":1}]'), (25, "")]
    logs = spark.createDataFrame(rows, "offset_id bigint, payload string")
    decoded = {r.offset_id: r.log_date for r in decode_events(logs).select("offset_id", "log_date").collect()}
    assert decoded == {9: "9999-12-31", 10: "0001-01-01", 11: "2026-05-01"}
    assert {r.offset_id for r in invalid_payloads(logs).collect()} == {i for i, _ in rows} - set(decoded)
