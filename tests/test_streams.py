"""Stream jobs replayed from landing folders, stopped and restarted, against their batch forms."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.helpers import rows_of_spark
from tidemark.plans import ads, logins, sensors, text, traffic
from tidemark.sources.tables import SCHEMAS, read_table, stream_table
from tidemark.streaming import jobs

FAR = dt.datetime(2100, 1, 1)


def land(spark, df, folder, pieces):
    """Write ``df`` in arrival order as ``pieces`` files, appended one after another."""
    with_seq = df.withColumn("_seq", F.monotonically_increasing_id())
    cuts = with_seq.approxQuantile("_seq", [i / pieces for i in range(1, pieces)], 0.0)
    piece = sum((F.col("_seq") > F.lit(c)).cast("int") for c in cuts)
    with_seq = with_seq.withColumn("_p", piece)
    for i in range(pieces):
        with_seq.filter(F.col("_p") == i).drop("_seq", "_p").coalesce(1).write.mode("append").parquet(folder)


def heartbeat(spark, folder, table, row):
    # a made-up row far in the future that closes windows and timers; written twice
    for _ in range(2):
        spark.createDataFrame([row], SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def replay_with_restart(spark, sf001, scratch, table, hb_row, run):
    """Land half the table, run, land the rest and the heartbeat, run again on the same checkpoint."""
    src = os.path.join(scratch, "landing")
    folder = os.path.join(src, f"{table}.parquet")
    df = read_table(spark, sf001, table).withColumn("_half", F.lit(0))
    seq = df.withColumn("_s", F.monotonically_increasing_id())
    mid = seq.approxQuantile("_s", [0.5], 0.0)[0]
    first = seq.filter(F.col("_s") <= mid).drop("_s", "_half")
    second = seq.filter(F.col("_s") > mid).drop("_s", "_half")
    land(spark, first, folder, 2)
    run(stream_table(spark, src, table, max_files_per_trigger=1))
    land(spark, second, folder, 2)
    if hb_row is not None:
        heartbeat(spark, folder, table, hb_row)
    run(stream_table(spark, src, table, max_files_per_trigger=1))


def test_hot_items_stream_restart_equals_batch(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    replay_with_restart(spark, sf001, scratch, "user_behavior", (-1, -1, None, "heartbeat", FAR),
                        lambda s: jobs.hot_items_stream(s, out, ckpt, heartbeat=F.col("behavior") == "heartbeat"))
    got = rows_of_spark(jobs.read_hot_items(spark, out))
    assert got == rows_of_spark(traffic.hot_items(read_table(spark, sf001, "user_behavior")))


def test_login_fail_stream_restart_equals_batch(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    replay_with_restart(spark, sf001, scratch, "login_log", (-1, "hb", "heartbeat", FAR),
                        lambda s: jobs.login_fail_stream(s, out, ckpt, heartbeat=F.col("event_type") == "heartbeat"))
    got = rows_of_spark(jobs.read_login_fail_pairs(spark, out))
    assert got == rows_of_spark(logins.login_fail_pairs(read_table(spark, sf001, "login_log")))


def test_rising_alert_stream_restart_equals_batch(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    replay_with_restart(spark, sf001, scratch, "sensor_readings", (2**62, "heartbeat", "hb", FAR, None),
                        lambda s: jobs.sensor_rising_alert_stream(s, out, ckpt, heartbeat=F.col("feed") == "heartbeat"))
    got = rows_of_spark(jobs.read_rising_alerts(spark, out))
    assert got and got == rows_of_spark(sensors.rising_alert(read_table(spark, sf001, "sensor_readings")))


def test_click_cap_stream_restart_equals_batch(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    passed = os.path.join(scratch, "passed")
    replay_with_restart(spark, sf001, scratch, "ad_clicks", (-1, -1, "heartbeat", None, FAR),
                        lambda s: jobs.click_cap_stream(s, out, passed, ckpt, heartbeat=F.col("province") == "heartbeat"))
    got = rows_of_spark(jobs.read_click_cap_alerts(spark, out))
    assert got == rows_of_spark(ads.click_cap_alerts(read_table(spark, sf001, "ad_clicks")))


def test_running_counts_and_words_restart(spark, sf001, scratch):
    out_pv, out_uv = os.path.join(scratch, "pv"), os.path.join(scratch, "uv")

    def run(s):
        jobs.running_page_views_stream(s, out_pv, os.path.join(scratch, "ck_pv"))
        jobs.running_unique_visitors_stream(s, out_uv, os.path.join(scratch, "ck_uv"))

    replay_with_restart(spark, sf001, scratch, "user_behavior", None, run)
    beh = read_table(spark, sf001, "user_behavior").filter(F.col("behavior") == "pv")
    assert jobs.read_running_total(spark, out_pv, "pv").first()[0] == beh.count()
    assert jobs.read_running_total(spark, out_uv, "uv").first()[0] == beh.select("user_id").distinct().count()


def test_streaming_word_count_restart(spark, scratch):
    # made-up documents for the test
    src = os.path.join(scratch, "landing")
    folder = os.path.join(src, "documents.parquet")
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in enumerate(["a b a", "b  c", "A a"])], SCHEMAS["documents"])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    docs.limit(2).coalesce(1).write.mode("append").parquet(folder)
    jobs.streaming_word_count_stream(stream_table(spark, src, "documents").select("text"), out, ckpt)
    docs.filter("doc_id = 2").coalesce(1).write.mode("append").parquet(folder)
    jobs.streaming_word_count_stream(stream_table(spark, src, "documents").select("text"), out, ckpt)
    assert rows_of_spark(jobs.read_word_counts(spark, out)) == rows_of_spark(text.word_count(docs))


def test_reconciliation_stream_pairs_within_horizon(spark, scratch):
    t0 = dt.datetime(2026, 5, 1)
    at = lambda s: t0 + dt.timedelta(seconds=s)
    src = os.path.join(scratch, "landing")
    o = spark.createDataFrame([(1, "pay", "a", at(0)), (2, "pay", "b", at(10)), (3, "pay", "c", at(20)),
                               (-1, "heartbeat", None, FAR)], SCHEMAS["order_log"])
    r = spark.createDataFrame([("a", "card", at(-30)), ("b", "bank", at(10 + 3600)), ("d", "card", at(5))], SCHEMAS["receipt_log"])
    o.coalesce(1).write.parquet(os.path.join(src, "order_log.parquet"))
    r.coalesce(1).write.parquet(os.path.join(src, "receipt_log.parquet"))
    spark.createDataFrame([(-1, "heartbeat", None, FAR)], SCHEMAS["order_log"]).coalesce(1).write.mode("append").parquet(
        os.path.join(src, "order_log.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.payment_reconciliation_stream(stream_table(spark, src, "order_log", 1), stream_table(spark, src, "receipt_log", 1),
                                       out, ckpt, heartbeat=F.col("event_type") == "heartbeat")
    got = sorted(((x.tx_id, x.outcome) for x in jobs.read_reconciliation(spark, out).collect()))
    assert got == [("a", "matched"), ("b", "pay_only"), ("b", "receipt_only"), ("c", "pay_only"), ("d", "receipt_only")]


def test_order_details_stream_drops_repeated_lines(spark, scratch):
    t0 = dt.datetime(2026, 5, 1)
    src = os.path.join(scratch, "src")
    o = spark.createDataFrame([(1, 7, t0, t0), (2, 8, t0, t0)], "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp, arrived timestamp")
    lines = spark.createDataFrame([(1, 1, 5, 1.0, 2.0, t0), (1, 1, 5, 1.0, 2.0, t0 + dt.timedelta(minutes=1)),
                                   (1, 2, 6, 1.0, 3.0, t0), (3, 1, 5, 1.0, 2.0, t0)],
                                  "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double, "
                                  "l_extendedprice double, arrived timestamp")
    o.write.parquet(os.path.join(src, "o"))
    lines.write.parquet(os.path.join(src, "l"))
    os_ = spark.readStream.schema(o.schema).parquet(os.path.join(src, "o"))
    ls_ = spark.readStream.schema(lines.schema).parquet(os.path.join(src, "l"))
    out = os.path.join(scratch, "out")
    jobs.join_order_details_stream(os_, ls_, out, os.path.join(scratch, "ckpt"), "arrived", "arrived")
    got = sorted((r.o_orderkey, r.l_linenumber) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1), (1, 2)]


def test_late_rows_stream_equals_batch(spark, sf001, scratch):
    src = os.path.join(scratch, "landing")
    folder = os.path.join(src, "sensor_readings.parquet")
    table = read_table(spark, sf001, "sensor_readings")
    land(spark, table, folder, 4)
    out = os.path.join(scratch, "out")
    jobs.late_rows_stream(stream_table(spark, src, "sensor_readings", 1), out, os.path.join(scratch, "late"),
                          os.path.join(scratch, "hwm"), os.path.join(scratch, "ckpt"))
    assert rows_of_spark(jobs.read_late_rows(spark, out)) == rows_of_spark(sensors.late_rows(table))


def test_count_changelog_stream_equals_batch(spark, sf001, scratch):
    src = os.path.join(scratch, "landing")
    table = read_table(spark, sf001, "sensor_readings")
    land(spark, table, os.path.join(src, "sensor_readings.parquet"), 3)
    out = os.path.join(scratch, "out")
    jobs.count_changelog_stream(stream_table(spark, src, "sensor_readings", 1), out, os.path.join(scratch, "ckpt"))
    assert rows_of_spark(jobs.read_changelog(spark, out)) == rows_of_spark(sensors.count_changelog(table))


def test_early_firing_and_allowed_lateness_streams_final_values(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "uv"), os.path.join(scratch, "ck_uv")
    replay_with_restart(spark, sf001, scratch, "user_behavior", None,
                        lambda s: jobs.early_firing_visitors_stream(s, out, ckpt))
    got = rows_of_spark(jobs.read_early_firing_visitors(spark, out))
    assert got == rows_of_spark(traffic.hourly_unique_visitors(read_table(spark, sf001, "user_behavior")))
    src = os.path.join(scratch, "landing2")
    table = read_table(spark, sf001, "sensor_readings")
    land(spark, table, os.path.join(src, "sensor_readings.parquet"), 3)
    out2 = os.path.join(scratch, "lat")
    jobs.allowed_lateness_stream(stream_table(spark, src, "sensor_readings", 1), out2, os.path.join(scratch, "ck_lat"))
    got = rows_of_spark(jobs.read_window_updates(spark, out2))
    assert got == rows_of_spark(sensors.window_counts(table))


def test_keyed_process_state_matches_batch_sequences(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    replay_with_restart(spark, sf001, scratch, "sensor_readings", (2**62, "heartbeat", "hb", FAR, None),
                        lambda s: jobs.sensor_keyed_process_stream(s, out, ckpt, heartbeat=F.col("feed") == "heartbeat"))
    got = jobs.read_keyed_process(spark, out)
    table = read_table(spark, sf001, "sensor_readings")
    readings = got.filter(F.col("kind") == "reading")
    # one row per distinct reading, with the same previous level as the batch sequence job
    mine = sorted((r.reading_id, r.previous_level) for r in readings.collect())
    batch = sorted((r.reading_id, r.previous_level) for r in sensors.previous_level(table).collect())
    assert mine == batch
    # one timer event per sensor, `after` its first reading
    timers = sorted((r.sensor_id, r.ts) for r in got.filter(F.col("kind") == "timer").collect())
    assert timers == sorted((r.sensor_id, r.fire_ts) for r in sensors.first_timer(table.filter(F.col("level").isNotNull())).collect())
    # the band counter reaches the number of readings in each band
    bands = {(r.sensor_id, r.b): r.m for r in readings.groupBy("sensor_id", F.when(F.col("level") < 50, "normal")
             .when(F.col("level") < 80, "warn").otherwise("alarm").alias("b")).agg(F.max("band_seen").alias("m"), F.count(F.lit(1)).alias("n")).collect()}
    counts = {(r.sensor_id, r.b): r.n for r in readings.groupBy("sensor_id", F.when(F.col("level") < 50, "normal")
              .when(F.col("level") < 80, "warn").otherwise("alarm").alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert bands == counts


def test_window_user_function_matches_pandas(spark, sf001):
    table = read_table(spark, sf001, "sensor_readings")
    got = {(r.sensor_id, r.window_start): (r.readings, r.median_level, r.level_range) for r in sensors.window_levels(table).collect()}
    pdf = table.toPandas()
    pdf["window_start"] = pdf["ts"].dt.floor("5s")
    want = {}
    for (s, w), g in pdf.groupby(["sensor_id", "window_start"]):
        lv = g["level"].dropna()
        want[(s, w.to_pydatetime())] = (len(g), float(lv.median()) if len(lv) else None,
                                        int(lv.max() - lv.min()) if len(lv) else None)
    assert got == want


def test_processing_time_windows_count_every_row(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    jobs.sensor_processing_time_stream(stream_table(spark, sf001, "sensor_readings"), out, os.path.join(scratch, "ck"))
    got = jobs.read_processing_time_windows(spark, out)
    assert got.agg(F.sum("readings")).first()[0] == read_table(spark, sf001, "sensor_readings").count()


def test_coupon_abuse_stream_restart_equals_batch(spark, sf001, scratch):
    from tidemark.plans import applogs
    from tidemark.sources.app_log import decode_events

    # a made-up heartbeat payload far in the future
    payload = '{"logType":"event","mid":"heartbeat","uid":"hb","eventId":"heartbeat","ts":4102444800000}'
    out, quarantine, ckpt = (os.path.join(scratch, x) for x in ("out", "quarantine", "ckpt"))
    replay_with_restart(spark, sf001, scratch, "app_log", (2**62, payload),
                        lambda s: jobs.coupon_abuse_stream(s, out, quarantine, ckpt, heartbeat=F.col("mid") == "heartbeat"))
    got = rows_of_spark(jobs.read_coupon_alerts(spark, out))
    assert got and got == rows_of_spark(applogs.coupon_abuse(decode_events(read_table(spark, sf001, "app_log")),
                                                             materialize=False))
    assert spark.read.parquet(quarantine).count() > 0


def test_hot_ads_stream_restart_equals_batch(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    replay_with_restart(spark, sf001, scratch, "ad_clicks", (-1, -1, "heartbeat", None, FAR),
                        lambda s: jobs.hot_ads_stream(s, "province", out, ckpt, heartbeat=F.col("province") == "heartbeat"))
    assert rows_of_spark(jobs.read_hot_ads(spark, out, "province")) == rows_of_spark(ads.hot_province_ads_job(spark, sf001))


def test_consecutive_failures_stream_restart_equals_batch(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    replay_with_restart(spark, sf001, scratch, "login_log", (-1, "hb", "heartbeat", FAR),
                        lambda s: jobs.consecutive_failures_stream(s, out, ckpt, heartbeat=F.col("event_type") == "heartbeat"))
    assert rows_of_spark(jobs.read_login_fail_pairs(spark, out)) == rows_of_spark(logins.consecutive_login_failures_job(spark, sf001))


def test_payment_outcomes_at_the_time_limit(spark, scratch):
    # made-up orders: paid a second before the limit, paid at the limit, created twice, never paid
    at = lambda s: dt.datetime(2026, 5, 1) + dt.timedelta(seconds=s)
    rows = [(1, "pay", "a", at(899)), (1, "create", None, at(0)), (2, "create", None, at(0)), (2, "pay", "b", at(900)),
            (3, "create", None, at(0)), (3, "create", None, at(10)), (3, "pay", "c", at(905)), (4, "create", None, at(5))]
    folder = os.path.join(scratch, "landing", "order_log.parquet")
    spark.createDataFrame(rows, SCHEMAS["order_log"]).write.parquet(folder)
    heartbeat(spark, folder, "order_log", (-1, "heartbeat", None, FAR))
    out, late, ckpt = (os.path.join(scratch, d) for d in ("out", "late", "ckpt"))
    stream = stream_table(spark, os.path.join(scratch, "landing"), "order_log")
    jobs.payment_outcomes_stream(stream, out, late, ckpt, heartbeat=F.col("event_type") == "heartbeat")
    got = {(r.order_id, r.create_ts, r.outcome, r.end_ts, r.seconds) for r in jobs.read_payment_outcomes(spark, out).collect()}
    assert got == {(1, at(0), "paid", at(899), 899), (2, at(0), "timed_out", at(900), None), (3, at(0), "timed_out", at(900), None),
                   (3, at(10), "paid", at(905), 895), (4, at(5), "timed_out", at(905), None)}
    assert jobs.read_payment_outcomes(spark, late).count() == 3


def test_running_levels_stream_restart_equals_batch(spark, sf001, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    replay_with_restart(spark, sf001, scratch, "sensor_readings", (2**62, "heartbeat", "heartbeat", FAR, None),
                        lambda s: jobs.running_levels_stream(s, out, ckpt, heartbeat=F.col("feed") == "heartbeat"))
    assert rows_of_spark(jobs.read_running_aggregates(spark, out)) == rows_of_spark(sensors.sensor_running_aggregates_job(spark, sf001))
    assert rows_of_spark(jobs.read_sliding_count_windows(spark, out)) == rows_of_spark(sensors.sensor_sliding_count_windows_job(spark, sf001))


def test_order_details_stream_joins_waiting_rows_once(spark, scratch):
    # made-up orders and lines: partners and a repeated line come only after a restart
    o_ddl = "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp, arrived timestamp"
    l_ddl = "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double, l_extendedprice double, arrived timestamp"
    at = lambda m: dt.datetime(2026, 5, 1) + dt.timedelta(minutes=m)
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    line = lambda order, number, minute: (order, number, 5, 1.0, 2.0, at(minute))
    for new_orders, new_lines in (([(1, 7, None, at(0))], [line(1, 1, 0), line(2, 1, 0)]), ([(2, 8, None, at(5))], [line(1, 1, 5), line(1, 2, 5)])):
        spark.createDataFrame(new_orders, o_ddl).coalesce(1).write.mode("append").parquet(os.path.join(src, "o"))
        spark.createDataFrame(new_lines, l_ddl).coalesce(1).write.mode("append").parquet(os.path.join(src, "l"))
        o, ln = (spark.readStream.schema(ddl).parquet(os.path.join(src, d)) for ddl, d in ((o_ddl, "o"), (l_ddl, "l")))
        jobs.join_order_details_stream(o, ln, out, ckpt, "arrived", "arrived")
    assert sorted((r.o_orderkey, r.l_linenumber) for r in jobs.read_order_details(spark, out).collect()) == [(1, 1), (1, 2), (2, 1)]
    # waiting rows are tables, not one state entry per line
    assert not os.path.exists(os.path.join(ckpt, "state"))
