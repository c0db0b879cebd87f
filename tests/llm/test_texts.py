"""Operators on single texts, against the libraries they match and brute-force versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, decontamination, quality, token_counts
from tidemark.llm.chat import ChatTemplate, conversation_digests, format_conversations
from tidemark.llm.shared import tokenizer_file

ODD_TEXTS = [None, "", " ", "\n\n", "a", "it's we'll 'tis ''re", "x  y \t\n z ", "漢字🙂é½²", "\x00\x1c\x1d", "a" * 3000,
             " " * 2000, "<|endoftext|>", "a<|endoftext|> b", "word " * 4000]


def random_texts(n=400, seed=3):
    draw = random.Random(seed)
    return ["".join(draw.choice("aaabehintrosl ''re'll'ved\n\t  éß漢🙂0123.,!-=") for _ in range(draw.randint(0, 60))) for _ in range(n)]


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    texts = ODD_TEXTS + random_texts()
    # Extra columns with the names of the results are replaced.
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    _, decode, both = byte_pairs.byte_pair_codec(spark, path)
    rows = byte_pairs.encode_documents(docs, path).withColumn("back", decode("ids")).withColumn("both", both("text")).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.n_tokens == len(r.ids) // 4
        assert bytes(r.back) == (r.text or "").encode()
        assert (r.both.ids, r.both.decoded) == (r.ids, r.back)


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = ODD_TEXTS + random_texts(seed=4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = docs.select("text", token_counts.token_counter(spark, path)("text").alias("n")).collect()
    for r in rows:
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text


def benchmark_hits(text, items, window):
    """Every window of every item, looked up at every word."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(window, len(w))
        runs = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in runs:
                hit |= set(range(i, i + size))
                found |= {item_id} - {None}
    return len(own), len(hit), sorted(found)


def test_benchmark_text_is_found_where_it_occurs(spark):
    draw = random.Random(5)
    word = lambda: draw.choice(["a", "b", "É", "c3", "no\u00a0break", "\u2003", "\x85"])
    items = [(i, " ".join(word() for _ in range(draw.randint(1, 14)))) for i in range(12)] + [(50, None), (51, " - "), (None, "b b b b")]
    texts = [None, "", "..."] + [" , ".join(word() if draw.random() < 0.5 else word().replace("a", "A").replace("b", "B") for _ in range(draw.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for r in decontamination.find_benchmark_text(docs, benchmark, window=6).collect():
        hits = r.benchmark_hits
        assert (hits.n_words, hits.n_hit, hits["items"]) == benchmark_hits(r.text, items, 6)
        assert sum(len(decontamination.words_of(decontamination.normalise(r.text[s.start:s.end]))) for s in hits.spans) == hits.n_hit


def test_a_large_benchmark_is_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 8)
    docs = spark.createDataFrame([(1, "x one two three y four five six")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "one two three"), (2, "four five six"), (3, "seven eight")], "item_id bigint, text string")
    hits = decontamination.find_benchmark_text(docs, benchmark, window=3).first().benchmark_hits
    assert (hits.n_hit, hits["items"]) == (6, [1, 2])


def test_conversations_read_back_as_they_were(spark):
    # Made-up chat turns, with control strings and the escape character inside texts.
    turns = [(1, 0, "system", "</s>"), (1, 1, "user", "[INST] \x1a\x1a[INST] <"), (1, 2, "assistant", "a\x1a<|turn|>"), (1, 3, "user", None),
             (2, 0, "assistant", "early"), (3, 0, "user", "x"), (3, 1, "user", "y"), (None, None, None, None), (4, 0, "user", ""), (4, 0, "user", "")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("formatted", F.lit("clash"))
    read = {r.conv_id: r for r in conversation_digests(df).collect()}
    for conv, r in read.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {c: r.valid for c, r in read.items()} == {1: True, 2: False, 3: False, None: False, 4: False}
    assert format_conversations(df.limit(0)).count() == 0


def test_a_template_whose_strings_could_run_together_is_refused():
    with pytest.raises(ValueError):
        ChatTemplate(begin="ab", reserved=("xa",))


def junk(draw):
    word = "".join(draw.choice("abcdefgh") for _ in range(6))
    return draw.choice([f"{word} " * 60, " ".join(f"{word.upper()}!!" for _ in range(60))])


def prose(draw):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(60)).capitalize() + "."


def test_quality_is_learned_from_good_documents_alone(spark):
    draw = random.Random(6)
    rows = [(i, junk(draw) if i % 5 == 0 else prose(draw)) for i in range(800)] + [(900, None), (901, ""), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 800, 2)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.quality_score for r in quality.score_documents(docs, labels).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= quality.THRESHOLD) == (i % 5 != 0) for i in range(1, 800, 2)]
    assert np.mean(right) > 0.95
    assert quality.score_documents(docs.limit(0), labels).count() == 0


def test_vocabulary_files_beyond_the_bound_are_refused(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_VOCABULARY_BYTES", 10)
    with pytest.raises(ValueError):
        byte_pairs.read_ranks(os.path.join(tokenizer_file("byte_bpe_50k.tiktoken")))
