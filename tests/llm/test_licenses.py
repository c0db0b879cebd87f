"""License signatures: every rule can fire, overlaps are resolved, and names are counted as a plain search does."""

import random
import re
from itertools import product
from re import _parser

import pytest

from tidemark.llm import licenses

RULES = licenses.read_rules()


def examples(tree) -> list[str]:
    """Shortest texts that a pattern matches, one for each choice of its alternatives."""
    parts = []
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            parts.append([chr(arg)])
        elif name == "IN":
            parts.append([chr(arg[0][1]) if str(arg[0][0]) == "LITERAL" else "x"])
        elif name == "BRANCH":
            parts.append([e for branch in arg[1] for e in examples(branch)])
        elif name == "SUBPATTERN":
            parts.append(examples(arg[3]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            parts.append([e * arg[0] for e in examples(arg[2])] if arg[0] else [""])
        else:
            raise NotImplementedError(name)
    return ["".join(choice) for choice in product(*parts)]


def test_every_signature_is_found_behind_its_keywords():
    assert len(RULES) > 200
    for rule in RULES:
        alone = licenses.LicenseScanner([rule], {})
        for text in examples(_parser.parse(rule.pattern)):
            assert [f["label"] for f in alone.scan(f"so {text} it")["found"]] == [rule.label], rule


@pytest.mark.parametrize("text, labels, weight", [
    ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}, 0.8),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3.0"}, 0.8),
    ("GNU General Public License v2.0 or later", {"gpl-2.0-or-later"}, 0.8),
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}, 0.8),
    ("Released under the MIT License.", {"mit"}, 0.5),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", {"mit"}, 1.0),
    ("ich komme mit license", {"mit"}, 0.5),
    ("Veröffentlicht unter CC BY-SA 3.0; all rights reserved", {"cc-by-sa-3.0", "proprietary"}, 0.8),
    ("no license at all", set(), None),
])
def test_the_most_specific_signature_stands(text, labels, weight):
    standing = [f for f in licenses.LicenseScanner(RULES, licenses.NAMES).scan(text)["found"] if not f["suppressed"]]
    assert {f["label"] for f in standing} == labels
    assert max((f["weight"] for f in standing), default=None) == weight


def plain_search(text):
    """Word count, and the first words of all places of each name."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    places = [(i, label) for name, label in licenses.NAMES.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
    return len(words), places


def test_names_are_reported_at_every_place(spark, scratch):
    draw = random.Random(8)
    words = ["GNU", "General", "public", "LICENSE", "apache", "cc", "By", "mit", "version", "3", "é", "cc by", "\x85"]
    texts = [None, "", " \n", "cc by", "MIT license " * 3000] + [
        " ".join(draw.choice(["gnu general public license", *words]) for _ in range(draw.randint(1, 60))) for _ in range(200)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], None), (None, "cc-by", None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, licenses string").write.parquet(f"{scratch}/documents.parquet")
    found = licenses.document_licenses_job(spark, scratch).collect()
    expected = []
    for doc_id, text, _ in rows:
        n, places = plain_search(text)
        at = [i for i, _ in places]
        expected.append((doc_id, n, len(places), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))))
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r[:6]) for r in found), key=key) == sorted(expected, key=key)
    for r in found:
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


def test_spans_point_into_the_original_text(spark):
    text = "Ünder: GNU General  Public\nLicense (v3)."
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    found = licenses.find_licenses(docs).first().licenses.found
    assert {(text[f.start:f.end], f.suppressed, f.first_word) for f in found} == {
        ("GNU General  Public\nLicense (v3", False, 1), ("GNU General  Public\nLicense", True, 1)}
    assert licenses.find_licenses(docs.limit(0)).count() == 0
