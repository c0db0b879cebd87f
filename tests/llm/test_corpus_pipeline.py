"""Stages of the corpus pipeline."""

import corpus_pipeline


def test_own_lines_stay_beside_a_long_repeated_passage(spark):
    passage = "\n".join(" ".join(f"{word}{i}" for word in "abcdefghijkl") for i in range(9))
    own, later = "a line that only this document has", "a line that a later document has too"
    rows = [(1, passage), (2, f"{passage}\n{own}\n{later}"), (3, f"{later}\nand some more words of its own"), (4, passage), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id bigint, text string, n_chars bigint")
    found = {r.doc_id: r for r in corpus_pipeline.new_lines(spark, docs, "").collect()}
    assert {i: r.text for i, r in found.items()} == {
        1: passage, 2: f"{own}\n{later}", 3: "and some more words of its own", 5: None, 6: ""}
    assert found[2].n_chars == len(found[2].text)


def test_repeated_ids_lose_no_text(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(30))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("d")), (None, text("e")), (None, text("c")), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted((r.text or "") for r in left) == sorted(["", "", *map(text, "abcde")])
    left = corpus_pipeline.distinct_documents(spark, docs.where("doc_id in (1, 4)").unionByName(docs.where("doc_id = 5")), "").collect()
    assert sorted(r.doc_id for r in left) == [1, 4, 5]


def test_all_stages_keep_what_is_good_and_new(spark, scratch):
    prose = lambda i: " ".join(f"{'abcdefgh'[(i * k) % 8]}word{i * k % 997}" for k in range(1, 80)).capitalize() + "."
    rows = [(i, prose(i) if i % 4 else "!!! $$$ " * 50, "en", "web") for i in range(1, 400)]
    question = "which of these rivers flows through the largest number of countries"
    rows += [(500, rows[0][1], "en", "web"), (501, prose(600) + " " + question, "en", "web"), (502, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").selectExpr("*", "cast(length(text) as bigint) n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(1, 400)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    good = {i for i in range(1, 400) if i % 4}
    assert len(good & set(found)) > 0.95 * len(good) and len(set(found) & set(range(4, 400, 4))) < 5
    assert not {500, 501} & set(found) and all(r.n_tokens * 4 == len(r.ids) for r in found.values())
