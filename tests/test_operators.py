"""General operators, readers and writers on small made-up inputs: round trips and exact answers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import general, joins, patterns, udf
from tidemark.operators.windows import session_windows, sliding_counts, tumbling_window
from tidemark.sinks import files as file_sinks
from tidemark.sinks.key_value import upsert_key_value
from tidemark.sinks.search_index import documents, index_documents
from tidemark.sources import files

T0 = dt.datetime(2026, 5, 1)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def test_flat_map_scalar_and_list(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, None)], "id int, v array<int>")
    assert sorted(r.v for r in general.flat_map(df, "v").collect()) == [1, 2]
    sc = spark.createDataFrame([(1, 5), (2, None)], "id int, v int")
    assert [r.v for r in general.flat_map(sc, "v").collect()] == [5]


def test_partition_profile_and_two_level(spark):
    df = spark.createDataFrame([(k, b, v) for k, b, v in [("a", 0, 3), ("a", 0, 12), ("a", 1, 4), ("b", 1, 20)]],
                               "k string, b int, v int")
    prof = {r.bucket: (r.rows, r.max_value, r.sum_of_maxima) for r in general.partition_profile(df, F.col("b"), "v").collect()}
    assert prof == {0: (2, 12, 32), 1: (2, 20, 32)}
    assert sorted(r.v for r in general.rows_of_bucket(df, F.col("b"), 0).collect()) == [3, 12]
    tl = {r.k: r.total for r in general.two_level_agg(df, "k", F.col("b"), "v", zero=10).collect()}
    assert tl == {"a": 22, "b": 20}
    assert {r.k: r.mean for r in general.int_mean_by_key(df, "k", "v").collect()} == {"a": 6, "b": 20}


def test_changelog_signs_sum_to_totals(spark):
    df = spark.createDataFrame([("s", at(i), i) for i in range(4)] + [("t", at(0), 9)], "k string, ts timestamp, seq int")
    log = general.changelog(df, "k", "ts", ["ts", "seq"])
    signed = {r.k: r.s for r in log.groupBy("k").agg(F.sum(F.when(F.col("add"), F.col("total")).otherwise(-F.col("total"))).alias("s")).collect()}
    assert signed == {"s": 4, "t": 1}
    assert log.count() == 1 + 2 * 3 + 1


def test_reuse_checkpoint_cuts_lineage(spark):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    kept = general.reuse(df, durable=True)
    assert kept.count() == 10


def test_cogroup_and_lookup(spark):
    a = spark.createDataFrame([("k", 2), ("k", 1), ("m", 3)], "key string, v int")
    b = spark.createDataFrame([("k", 9), ("z", 8)], "key string, w int")
    got = {r.key: (r.left_values, r.right_values) for r in joins.cogroup(a, b, "key", "v", "w").collect()}
    assert got == {"k": ([1, 2], [9]), "m": ([3], []), "z": ([], [8])}
    dim = spark.createDataFrame([("k", 1, 5), ("k", 2, 6)], "key string, seq int, val int")
    look = {r.key: r.val for r in joins.broadcast_lookup(a, dim, "key", "val", seq="seq", default=0).collect()}
    assert look == {"k": 6, "m": 0}


def test_interval_join_inclusive_bounds(spark):
    a = spark.createDataFrame([("t", at(0))], "k string, a_ts timestamp")
    b = spark.createDataFrame([("t", at(-15)), ("t", at(15)), ("t", at(16))], "k string, b_ts timestamp")
    assert joins.interval_join(a, b, "k", "a_ts", "b_ts").count() == 2


def test_patterns_on_made_up_events(spark):
    ev = spark.createDataFrame([("k", at(0), 1, "a"), ("k", at(1), 2, "x"), ("k", at(2), 3, "b"), ("k", at(9), 4, "b")],
                               "key string, ts timestamp, id int, kind string")
    a, b = F.col("kind") == "a", F.col("kind") == "b"
    assert patterns.match_next(ev, "key", "ts", ["ts", "id"], a, b, ["id"]).count() == 0
    fb = [(r.first_id, r.second_id) for r in patterns.match_followed_by(ev, "key", "ts", ["ts", "id"], a, b, ["id"]).collect()]
    assert fb == [(1, 3)]
    any_ = sorted((r.first_id, r.second_id) for r in
                  patterns.match_followed_by_any(ev, "key", "ts", ["ts", "id"], a, b, ["id"], "10 seconds").collect())
    assert any_ == [(1, 3), (1, 4)]
    rep = sorted((r.repeats, r.last_id) for r in
                 patterns.match_repeated(ev, "key", "ts", ["ts", "id"], a, b, ["id"], (1, 3), "10 seconds").collect())
    assert rep == [(1, 3), (2, 4)]
    with pytest.raises(ValueError):
        patterns.match_followed_by_any(ev, "key", "ts", ["ts", "id"], a, b, ["id"], None)


def test_windows_sliding_equals_builtin(spark):
    ev = spark.createDataFrame([("k", at(s)) for s in [0, 3, 4, 11, 29, 30, 61]], "k string, ts timestamp")
    ours = sorted((r.window_start, r.window_end, r["count"]) for r in sliding_counts(ev, "ts", "20 seconds", "5 seconds", ["k"]).collect())
    builtin = sorted((r.window.start, r.window.end, r["count"]) for r in
                     ev.groupBy(F.window("ts", "20 seconds", "5 seconds"), "k").count().collect())
    assert ours == builtin
    tw = sorted((r.window_start, r["count"]) for r in tumbling_window(ev, "ts", "30 seconds").collect())
    assert tw == [(at(0), 5), (at(30), 1), (at(60), 1)]
    sess = sorted((r.session_start, r.readings) for r in session_windows(ev, "ts", "k", "10 seconds").collect())
    assert sess == [(at(0), 4), (at(29), 2), (at(61), 1)]


def test_udf_hooks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4), ("b", 7)], "k string, v int")
    mean = udf.int_mean_udaf()
    assert {r.k: r.m for r in df.groupBy("k").agg(mean("v").alias("m")).collect()} == {"a": 2, "b": 7}
    udf.register_scalar(spark, "with_prefix", lambda s: "name:" + s, "string")
    assert spark.sql("SELECT with_prefix('x') AS p").first().p == "name:x"
    typed = udf.typed_aggregate(df, "k", "v", 0, lambda acc, s: acc + int(s.sum()), lambda x, y: x + y, lambda x: x, "bigint")
    assert {r.k: r.result for r in typed.collect()} == {"a": 5, "b": 7}
    ctx = udf.map_with_context(df, lambda b, c: b.assign(p=c["partition_id"]), "k string, v int, p int")
    assert ctx.count() == 3
    flat = udf.flat_map(df, lambda b: b.loc[b.index.repeat(b.v.clip(upper=2))], "k string, v int")
    assert flat.count() == 5


def test_file_round_trips(spark, scratch):
    df = spark.createDataFrame([("s1", at(1), 50), ("s2", at(2), None)], "sensor_id string, ts timestamp, level int")
    back = file_sinks.insert_delimited(spark, df, os.path.join(scratch, "t"), "sensor_id string, ts timestamp, level int")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    folder = os.path.join(scratch, "t")
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in os.listdir(folder) if f.startswith("part"))
    assert sorted(text.splitlines()) == ["s1¦2026-05-01 00:00:01.000000¦50", "s2¦2026-05-01 00:00:02.000000¦"]
    pairs = df.select(F.col("sensor_id").alias("key"), F.coalesce(F.col("level").cast("string"), F.lit("")).alias("value"))
    file_sinks.write_sequence_file(pairs, os.path.join(scratch, "seq"), "key", "value")
    assert sorted(map(tuple, file_sinks.read_sequence_file(spark, os.path.join(scratch, "seq")).collect())) == [("s1", "50"), ("s2", "")]


def test_text_readers(spark, scratch):
    p = os.path.join(scratch, "in")
    os.makedirs(p)
    with open(os.path.join(p, "sensor.csv"), "w") as f:
        f.write("sensor_1,1547718199,35\nsensor_6,1547718201,15")
    rec = files.scan_records(spark, p, "sensor").collect()
    assert [(r.sensor_id, r.ts, r.level) for r in rec][0] == ("sensor_1", dt.datetime(2019, 1, 17, 9, 43, 19), 35)
    assert files.scan_text(spark, p).count() == 2
    with open(os.path.join(scratch, "actions.txt"), "w") as f:
        f.write("2019-07-17_95_26070e87-1ad7-49a3-8fb3-cc741facaddf_37_2019-07-17 00:00:02_null_-1_-1_12,5_3,4_null_null_3\n")
    va = files.scan_visit_actions(spark, os.path.join(scratch, "actions.txt")).first()
    assert va.search_keyword is None and va.click_category_id is None and va.order_category_ids == [12, 5]
    with open(os.path.join(scratch, "u.json"), "w") as f:
        f.write('{"name":"a","age":3}\n{"name":\n')
    js = files.scan_json(spark, os.path.join(scratch, "u.json"), "name string, age int", corrupt_column="_bad")
    rows = js.collect()
    assert [r.name for r in rows if r._bad is None] == ["a"] and sum(r._bad is not None for r in rows) == 1
    q = files.sql_on_path(spark, "json", os.path.join(scratch, "u.json"), "SELECT count(*) AS n FROM {src}")
    assert q.first().n >= 1


class _FakeIndex:
    """Made-up client standing in for a search service: fails its first bulk call, then appends to a file."""

    def __init__(self, path):
        self.path = path
        self.calls = 0

    def bulk(self, docs):
        self.calls += 1
        if self.calls == 1:
            raise IOError("temporary failure")
        with open(self.path, "a", encoding="utf-8") as f:
            for d in docs:
                f.write(d["body"] + "\n")


class _FakeStore:
    """Made-up key-value client that appends its upserts to a file."""

    def __init__(self, path):
        self.path = path

    def upsert(self, pairs):
        with open(self.path, "a", encoding="utf-8") as f:
            for k, v in pairs:
                f.write(f"{k[0]}|{k[1]}|{v}\n")


def test_search_index_and_key_value_clients(spark, scratch):
    import functools

    lines = spark.createDataFrame([("a b",), ("",), ('q"x',)], "line string").coalesce(1)
    docs = documents(lines)
    assert sorted(r.body for r in docs.collect()) == ['{"data":"a b"}', '{"data":"q\\"x"}']
    sent = os.path.join(scratch, "sent.txt")
    index_documents(docs, functools.partial(_FakeIndex, sent), batch_size=10, retries=2, backoff=0.0)
    assert sorted(open(sent, encoding="utf-8").read().splitlines()) == ['{"data":"a b"}', '{"data":"q\\"x"}']
    kv = spark.createDataFrame([("s", 1, 5, 1), ("s", 1, 6, 2), ("s", 2, 7, 1)], "sensor_id string, t int, level int, seq int")
    store = os.path.join(scratch, "store.txt")
    upsert_key_value(kv, ["sensor_id", "t"], "level", "seq", functools.partial(_FakeStore, store))
    assert sorted(open(store, encoding="utf-8").read().splitlines()) == ["s|1|6", "s|2|7"]


def test_pruned_window_counts_rank_like_plain_counts(spark, sf001):
    from tidemark.operators.windows import windowed_top_n
    from tidemark.plans.traffic import views
    from tidemark.sources.tables import read_table

    beh = views(read_table(spark, sf001, "user_behavior"))
    plain = sorted(map(tuple, windowed_top_n(beh, "ts", ["item_id"], "1 hour", "5 minutes", 3, trim_tail=False).collect()))
    pruned = sorted(map(tuple, windowed_top_n(beh, "ts", ["item_id"], "1 hour", "5 minutes", 3, prune=True,
                                              trim_tail=False).collect()))
    assert plain == pruned and plain
    clicks = read_table(spark, sf001, "ad_clicks")
    plain = sorted(map(tuple, windowed_top_n(clicks, "ts", ["province", "ad_id"], "20 minutes", "30 seconds", 2,
                                             trim_tail=False).collect()))
    pruned = sorted(map(tuple, windowed_top_n(clicks, "ts", ["province", "ad_id"], "20 minutes", "30 seconds", 2, prune=True,
                                              trim_tail=False).collect()))
    assert plain == pruned and plain


def test_group_members_sorted(spark):
    words = spark.createDataFrame([("beta",), ("alpha",), ("bravo",), ("apple",)], "w string")
    got = [tuple(r) for r in general.group_members(words, F.substring("w", 1, 1), "w", 2).collect()]
    assert got == [("a", "alpha"), ("a", "apple"), ("b", "beta"), ("b", "bravo")]


def test_view_sql_table_function_and_rolling_reduce(spark):
    from tidemark.sources.files import list_databases, sql_over_view

    df = spark.createDataFrame([("s", at(0), 3), ("s", at(1), 1), ("s", at(2), 5)], "k string, ts timestamp, v int")
    assert sql_over_view(df, "readings_view", "SELECT max(v) AS m FROM readings_view").first().m == 5
    assert "default" in list_databases(spark)
    rolled = [r.rolling_max for r in general.rolling_reduce(df, "k", "ts", ["ts"], "v").orderBy("ts").collect()]
    assert rolled == [3, 3, 5]

    class Words:
        def eval(self, text: str):
            for w in text.split(" "):
                if w:
                    yield (w,)

    udf.register_table_function(spark, "words_of", Words, "word string")
    got = [r.word for r in spark.sql("SELECT word FROM words_of('a  b c')").collect()]
    assert got == ["a", "b", "c"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tail_trimmed_counts_rank_like_plain_counts(spark, folder):
    from tests.conftest import data_root
    from tidemark.operators.windows import windowed_top_n
    from tidemark.sources.access_log import parse_access_log
    from tidemark.sources.tables import read_table

    tables = os.path.join(data_root(), folder)
    req = parse_access_log(read_table(spark, tables, "access_log")).select("url", "ts")
    for size, slide in (("10 minutes", "5 seconds"), ("1 hour", "5 minutes")):
        plain = sorted(map(tuple, windowed_top_n(req, "ts", ["url"], size, slide, 3, trim_tail=False).collect()))
        trimmed = sorted(map(tuple, windowed_top_n(req, "ts", ["url"], size, slide, 3, trim_tail=True).collect()))
        assert plain == trimmed and plain
    clicks = read_table(spark, tables, "ad_clicks")
    plain = sorted(map(tuple, windowed_top_n(clicks, "ts", ["user_id", "ad_id"], "1 hour", "5 minutes", 3, trim_tail=False).collect()))
    trimmed = sorted(map(tuple, windowed_top_n(clicks, "ts", ["user_id", "ad_id"], "1 hour", "5 minutes", 3, trim_tail=True).collect()))
    assert plain == trimmed and plain


def test_slot_hash_matches_a_plain_fold(spark):
    from tidemark.functions import slot_hash

    def fold(text, m=61, bits=30):
        h = 0
        for ch in text:
            h = (h * m + ord(ch)) % (1 << bits)
        return h

    values = [0, 7, 123, 9999999999, 2**63 - 1, -42]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r.h for r in df.select(slot_hash("v").alias("h")).collect()]
    assert got == [fold(str(abs(v))) for v in values]
    long_text = spark.createDataFrame([("x" * 40,)], "t string")
    assert long_text.select(slot_hash("t").alias("h")).first().h == fold("x" * 40)


def test_repeated_keys_are_trimmed_before_they_are_copied_into_windows(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.windows import tail_trimmed_window_counts

    # 2000 keys, each seen twice in the same ten minutes: all would be copied into 120 windows
    rows = spark.range(4000).select((F.col("id") % 2000).alias("k"), F.timestamp_seconds(1_777_600_000 + F.col("id") % 300).alias("ts"))
    counts = tail_trimmed_window_counts(rows, "ts", "k", "10 minutes", "5 seconds", 3, [F.col("k")])
    per_window = counts.groupBy("window_end").count().agg(F.max("count")).first()[0]
    assert 3 <= per_window <= 3 * 7


def test_keys_too_rare_to_rank_are_left_out_of_window_counts(spark):
    from tidemark.operators.windows import tail_trimmed_window_counts, windowed_top_n

    # Made-up views: items 0 to 3 are seen all the time, the others once each.
    rows = (spark.range(8000).selectExpr("timestamp_seconds(id * 5) AS ts", "id % 4 AS k")
            .union(spark.range(2000).selectExpr("timestamp_seconds(id * 20) AS ts", "id + 10 AS k")))
    counts = tail_trimmed_window_counts(rows, "ts", "k", "1 hour", "5 minutes", 3, [F.col("k")])
    # The first and the last windows hold few rows; there every item may rank.
    inside = counts.filter("window_end > timestamp_seconds(7200) AND window_end < timestamp_seconds(32400)")
    assert {r.k for r in inside.select("k").distinct().collect()} <= {0, 1, 2, 3}
    top = lambda trim: sorted(map(tuple, windowed_top_n(rows, "ts", "k", "1 hour", "5 minutes", 3, trim_tail=trim).collect()))
    assert top(True) == top(False)


def test_counted_panes_are_not_summed_again(spark):
    from tidemark.operators.windows import tail_trimmed_window_counts

    rows = spark.range(3000).selectExpr("id % 7 * (id % 5) AS k", "timestamp_seconds(1777600000 + id % 900 * 5) AS ts")
    panes = rows.groupBy("ts", "k").agg(F.count("*").alias("n")).localCheckpoint()
    summed, counted = (tail_trimmed_window_counts(panes, "ts", "k", "10 minutes", "5 seconds", 3, [F.col("k")], weight="n", counted=known)
                       for known in (False, True))
    found = sorted(map(tuple, counted.collect()))
    assert found and found == sorted(map(tuple, summed.collect()))
    sums = [df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") for df in (counted, summed)]
    assert sums[0] < sums[1]
