"""Operators that compare, group or place the rows of a table, against brute-force versions."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import embedding_groups, line_dedup, near_duplicates, secrets, sharding
from tidemark.llm.components import connected_components
from tidemark.llm.shared import Workspace


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 301), (301, 300)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), Workspace(spark, "test")).collect()
    want = smallest_reachable({i for link in links for i in link}, links)
    del want[200]
    assert {r.id: r.component for r in found} == want and len(found) == len(want)


def documents(seed=1):
    """Made-up texts: edited copies, exact copies, short ones and odd ones."""
    draw = random.Random(seed)
    word = lambda: draw.choice("abcdefghijklmnop") + draw.choice("aeiou") + draw.choice("rstlmn")
    rows = []
    for _ in range(25):
        words = [word() for _ in range(draw.choice([3, 5, 8, 40, 120]))]
        for _ in range(draw.randint(1, 6)):
            copy = [word() if draw.random() < 0.02 else w for w in words]
            rows.append(draw.choice([" ", "\n", "\t "]).join(copy) if len(rows) % 7 else " ".join(copy).upper())
    rows += [None, "", "  ", "same", "same", "x " * 5000]
    draw.shuffle(rows)
    return [(i, t) for i, t in enumerate(rows)]


def test_near_duplicates_equal_all_pairs(spark):
    rows = documents()

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    df = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id bigint, text string, registers string")
    found = near_duplicates.near_duplicate_groups(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_near_duplicates_of_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (7, "a b c"), (7, "a b c"), (3, "a b c")], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates.near_duplicate_groups(df).collect())
    assert found == [(0, 0, True), (0, 0, True), (3, 3, True), (7, 3, False), (7, 3, False)]
    assert near_duplicates.near_duplicate_groups(df.limit(0)).count() == 0


def test_texts_named_by_id_pass_the_filter(spark):
    ids = [*range(0, 3000, 7), -5, 2**62]
    docs = spark.createDataFrame([(i, "") for i in [*range(3000), -5, 2**62, None]], "doc_id bigint, text string")
    passed = [r.doc_id for r in near_duplicates._without_most_others(docs, spark.createDataFrame([(i,) for i in ids], "id bigint")).collect()]
    assert set(ids) <= set(passed) and len(passed) == len(set(passed)) < 1000
    assert near_duplicates._without_most_others(docs, docs.selectExpr("doc_id as id").limit(0)).count() == 0


def test_similarity_estimates_are_close():
    draw = np.random.default_rng(1)
    for size in (3, 40, 2000):
        members = draw.integers(0, 2**63, 2 * size).astype(np.uint64)
        a, b = np.unique(members[:size + size // 2]), np.unique(members[size // 2:])
        exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        got = near_duplicates.estimate(near_duplicates.sketch(a).tobytes(), near_duplicates.sketch(b).tobytes(), len(a), len(b))
        assert abs(got - exact) < 0.2


def test_repeated_lines_keep_the_earliest(spark):
    long = "one two three four five six seven eight nine ten eleven"
    rows = [(2, f"{long}\nshort line\nown words of the second document"), (1, f"{long}\nshort line"), (3, long.replace("four", "4") + "\nkept"),
            (4, long + " twelve"), (5, long.replace("one ", "") + "\nshort line"), (6, "another text altogether, with enough words"),
            (7, None), (8, ""), (9, long.replace("two three", "three two"))]
    df = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id bigint, text string, gone int")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(df).collect()}
    assert {i: r.text for i, r in found.items()} == {
        1: rows[1][1], 2: "short line\nown words of the second document", 3: "kept", 4: "", 5: "short line", 6: rows[5][1],
        7: None, 8: "", 9: rows[8][1]}
    assert found[2].n_words_removed == 11 and found[6].n_words_removed == 0 and found[1].gone == -1
    assert line_dedup.remove_repeated_lines(df.limit(0)).count() == 0


def without_repeats(lines, least_words, least_edited):
    """One-line texts after each line has been compared with all earlier ones that stay."""
    stay, out = [], []
    for line in lines:
        n = len(line.split())
        again = line in lines[:len(out)] or n >= least_edited and any(
            len(b.split()) >= least_edited and line_dedup.one_edit_apart(line, b) for b in stay)
        out.append("" if again and n >= least_words else line)
        stay += [] if again else [line]
    return out


def test_lines_one_word_apart_equal_all_pairs(spark):
    draw = random.Random(8)
    lines = []
    for _ in range(30):
        base = [draw.choice("abcdefgh") * 2 for _ in range(draw.choice([9, 10, 13]))]
        for _ in range(5):
            words = list(base)
            for _ in range(draw.randint(0, 2)):
                at = draw.randrange(len(words))
                words[at:at + draw.randint(0, 1)] = [draw.choice("xyz")] * draw.randint(0, 1)
            lines.append(" ".join(words))
    draw.shuffle(lines)
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")).collect()}
    assert found == dict(enumerate(without_repeats(lines, 5, 10)))
    lines = [" ".join(draw.choice("abcd") for _ in range(draw.randint(1, 4))) for _ in range(120)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string"), 1, 2)
    assert {r.doc_id: r.text for r in found.collect()} == dict(enumerate(without_repeats(lines, 1, 2)))


def test_a_line_goes_only_for_one_that_stays(spark):
    words = [f"w{i}" for i in range(12)]
    chain = [" ".join(["x"] * n + words[n:]) for n in range(6)]  # each one word from the one before
    df = spark.createDataFrame([(i, line) for i, line in enumerate(chain)] + [(None, chain[0]), (None, chain[0]), (None, "z " + chain[0])], "doc_id bigint, text string")
    found = line_dedup.remove_repeated_lines(df).collect()
    assert {r.doc_id: r.text for r in found if r.doc_id} == {1: "", 2: chain[2], 3: "", 4: chain[4], 5: ""}
    # Rows without an id come first, each for itself.
    assert sorted(r.text for r in found if r.doc_id is None) == ["", "", chain[0]] and [r.text for r in found if r.doc_id == 0] == [""]


def test_vector_groups_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    rows = []
    for group in range(12):
        centre = draw.normal(size=16)
        rows += [(centre + draw.normal(size=16) * 0.08, group % 3) for _ in range(draw.integers(1, 50))]
    rows = [([float(np.float32(x)) for x in v], label) for v, label in rows]
    rows += [rows[0], rows[0], (rows[0][0], None), (None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), ([1.0, 2.0], 1)]
    df = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows)], "vec_id bigint, embedding array<float>, label int")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, (v, label) in enumerate(rows)
              if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in combinations(usable, 2)
             if rows[a][1] == rows[b][1] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.98]
    want = smallest_reachable(range(len(rows)), links)
    found = {r.vec_id: r for r in embedding_groups.vector_groups(df).collect()}
    assert {i: r.component_id for i, r in found.items()} == want
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in link for link in links) for i in want}
    assert embedding_groups.vector_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [embedding_groups.BLOCK, 300])
def test_pairs_in_a_dense_group_are_found(spark, monkeypatch, block):
    # Two thousand vectors of mutual cosine about 0.95, some with a closer partner, among spread ones.
    monkeypatch.setattr(embedding_groups, "BLOCK", block)
    draw = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    own = unit(draw.normal(size=(2000, 64)))
    own[:300] = unit(own[300:600] + 0.8 * unit(draw.normal(size=(300, 64))))
    vectors = np.concatenate([unit(draw.normal(size=64)) + 0.23 * own, unit(draw.normal(size=(3000, 64)))])
    links = np.argwhere(np.triu(unit(vectors) @ unit(vectors).T >= 0.98, 1)).tolist()
    assert len(links) > 200
    df = spark.createDataFrame(pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist(), "label": [1] * len(vectors)}))
    found = {r.vec_id: r for r in embedding_groups.vector_groups(df).collect()}
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(range(len(vectors)), links)
    assert sum(r.n_links for r in found.values()) == 2 * len(links)


def test_neighbours_are_compared_across_partitions(spark):
    # Each vector equals the one 30 places on and is linked to none between; partitions are shorter than that.
    rows = [(i, [math.cos(i * math.pi / 15), math.sin(i * math.pi / 15)], 1, 2, 0, i) for i in range(400)]
    placed = spark.createDataFrame(rows, "id bigint, embedding array<double>, label bigint, length int, pass int, key bigint")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for partitions in (1, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
            found = embedding_groups.neighbour_links(placed, Workspace(spark, "test")).collect()
            assert {(r.a, r.b) for r in found} >= {(i, i + 30) for i in range(370)}
            assert all((r.b - r.a) % 30 == 0 for r in found)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("same", [False, True])
def test_shards_are_even_and_gapless(spark, same):
    # With `same`, a third of all rows are one text of one source.
    rows = [(i, "copy of a text" if same and i % 3 else "x" * (i * 37 % 200), "en", f"s{i % 4}" if i % 5 else None) for i in range(3000)]
    rows += [(None, None, None, None), (1, "again", "en", "s1"), (1, "again", "en", "s1")]
    df = sharding.measure(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    placed = sharding.number_rows(df.withColumn("shard", sharding.build_tree(df, 7).expression())).toPandas()
    assert len(placed) == len(rows)
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.03 * sizes.mean() + 500
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_shard_files_hold_every_row(spark, scratch):
    rows = [(i, "x" * (i % 50), "en", "s", i) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, size int")
    sharding.write_shards(df, scratch + "/shards", 4)
    assert sorted(tuple(r)[:5] for r in spark.read.parquet(scratch + "/shards").collect()) == rows


def test_secrets_are_told_from_checksums(spark):
    # Made-up keys and checksums.
    draw = random.Random(9)
    value = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, f"some words {'api_key =' if i % 2 else 'checksum of'} {value()} and more", "a.txt") for i in range(400)] + [(900, None, None), (901, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    labelled = spark.createDataFrame([(t, s, 0, 200, bool(i % 2)) for i, t, s in rows[:200]], "text string, source string, start int, end int, is_secret boolean")
    found = {r.doc_id: r for r in secrets.find_secrets(docs, labelled, ["some", "words", "more"]).collect()}
    assert set(found) == {i for i in range(400) if i % 2}
    assert rows[1][1][found[1].start:found[1].end] == rows[1][1].split()[4]
    assert secrets.find_secrets(docs.limit(0), labelled.limit(0), []).count() == 0
    # Of one label alone there is nothing to learn; repeated rows and short runs are looked at as asked.
    short = spark.createDataFrame([(1, "key 0a1b2c3d", "a"), (1, "key 0a1b2c3d", "a")], "doc_id bigint, text string, source string")
    assert [tuple(r) for r in secrets.find_secrets(short, labelled.where("is_secret"), [], least_length=8).collect()] == [(1, 4, 12, 1.0)] * 2


def test_ordinary_words_are_looked_for_in_all_of_a_candidate():
    # A made-up run of words with key material behind them.
    found, = secrets.candidates("word" * 150 + "q7x9" * 150, "a.txt", {"word"}, 4, re.compile(secrets.CANDIDATE % 16))
    assert found["features"][2] == 0.5
