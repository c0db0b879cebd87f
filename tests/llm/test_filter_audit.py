"""The filter audit against a plain loop over all orders."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tidemark.llm import filter_audit

TEXTS = [None, "", " \t\n", "Short text", "one two " * 150, " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(199)),
         " ".join(f"W{i}" for i in range(220)), "LOUD WORDS", "a|b " * 300, "cost: 5 $ " + " ".join(f"x{i}" for i in range(300)), "Short text",
         "\x0b".join(f"é{i}" for i in range(250)), "A" + "b" * 32, "A" + "b" * 33]


def fails(text, doc_id, rows):
    """The letters of the filters that a document fails."""
    text = text or ""
    words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
              "E": any(other < doc_id and (t or "") == text for other, t, _ in rows if other is not None and doc_id is not None)}
    return {letter for letter, failed in checks.items() if failed}


def audit(rows, good, toxic):
    expected = {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [(i, fails(t, i, rows)) for i, t, lang in rows if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[letter] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return expected


@pytest.fixture()
def corpus(spark, scratch):
    rows = [(i, text, ["en", "fr", None, ""][i % 4]) for i, text in enumerate(TEXTS * 3)] + [(7, TEXTS[7], "en"), (None, "Short text", "de")]
    good, toxic = {0, 4, 5, 9, 13, 20, 33}, {1, 3, 9, 18, 27}
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("mask", F.lit("clash")).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i in good), int(i in toxic)) for i in good | toxic | {2, 6}] + [(None, 1, 1), (9, 1, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, rows, good, toxic


def test_every_order_equals_filtering_step_by_step(spark, corpus):
    folder, rows, good, toxic = corpus
    limit = spark.conf.get(filter_audit.ROW_LIMIT)
    try:
        spark.conf.set(filter_audit.ROW_LIMIT, "50")
        found = filter_audit.filter_audit_job(spark, folder).collect()
        assert spark.conf.get(filter_audit.ROW_LIMIT) == "50"
    finally:
        spark.conf.set(filter_audit.ROW_LIMIT, limit)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == audit(rows, good, toxic)
    assert len(found) == 600 * len({lang or "" for _, _, lang in rows})


def test_no_documents_and_unusable_filters(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id bigint, lang string")
    one = {"A": F.col("doc_id") > 5}
    assert filter_audit.audit_filters(docs.limit(0), one, F.col("lang"), {}).count() == 0
    assert [tuple(r) for r in filter_audit.audit_filters(docs, one, F.col("lang"), {}).collect()] == [("x", "A", 1, 1, 0, 0, 0, 0)]
    for filters in ({}, {"AB": F.lit(True)}, {letter: F.lit(True) for letter in "ABCDEFGH"}):
        with pytest.raises(ValueError):
            filter_audit.audit_filters(docs, filters, F.col("lang"), {})
