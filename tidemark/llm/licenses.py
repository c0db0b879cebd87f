"""License scans: ordered signature rules over whole texts.

Texts are normalised to words of digits, letters and non-ASCII characters, A-Z
in lower case.  ``license_rules.txt`` holds the signatures, from the grants
that licenses ask people to copy into their files down to bare mentions.  A
rule is tried only on texts that hold its keywords.  Where matches overlap,
one that lies inside the match of an earlier rule is suppressed, so
"Apache License, Version 2.0" is reported as that version alone.  A few plain
names are reported at every place, suppressed or not.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import WORD, normalise, words_of
from tidemark.llm.shared import load, per_worker

RULES_FILE = os.path.join(os.path.dirname(__file__), "license_rules.txt")

#: Plain names and their labels.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: How sure a plain name is about the license of a text.
NAME_WEIGHT = 0.5

LICENSES = ("struct<n_words:bigint,found:array<struct<label:string,weight:double,is_name:boolean,suppressed:boolean,"
            "first_word:bigint,end_word:bigint,start:int,end:int>>>")
_FOUND = pa.struct([("label", pa.string()), ("weight", pa.float64()), ("is_name", pa.bool_()), ("suppressed", pa.bool_()),
                    ("first_word", pa.int64()), ("end_word", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_LICENSES = pa.struct([("n_words", pa.int64()), ("found", pa.list_(_FOUND))])


class Rule(NamedTuple):
    """A signature; ``pattern`` reads normalised text."""

    label: str
    keywords: frozenset[str]
    pattern: str
    weight: float


def _version(m: re.Match) -> str:
    major, minor = m.groups()
    return f"(?: (?:version|v))? v?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def read_rules(path: str = RULES_FILE) -> list[Rule]:
    """Rules in order of priority; the file's head explains its format."""
    rules, weight = [], 0.0
    with open(path, encoding="utf-8") as lines:
        for line in filter(None, map(str.strip, lines)):
            if line.startswith("["):
                weight = float(line.strip("[]").split()[1])
            elif not line.startswith("#"):
                label, keywords, pattern = line.split(" | ", 2)
                pattern = re.sub(r" #(\d+)\.(\d+)", _version, pattern.replace(" ... ", r" (?:\S+ ){0,15}?"))
                rules.append(Rule(label, frozenset(keywords.split()), pattern, weight))
    return rules


class LicenseScanner:
    """Finds signatures and plain names in texts."""

    def __init__(self, rules: list[Rule], names: dict[str, str]):
        self.rules = [(r, re.compile(f" (?:{r.pattern})(?= )")) for r in rules]
        self.names = [(f" {' '.join(words_of(normalise(name)))} ", label) for name, label in names.items()]
        self.keywords = frozenset().union(*(r.keywords for r in rules))

    def places(self, normal: str) -> Iterator[tuple[str, float, bool, list[tuple[int, int]]]]:
        """Label, weight, whether it is a plain name, and spans in the normalised text, in order of priority."""
        present = self.keywords.intersection(words_of(normal))
        for rule, pattern in self.rules if present else ():
            if rule.keywords <= present:
                yield rule.label, rule.weight, False, [m.span() for m in pattern.finditer(normal)]
        for name, label in self.names:
            at, spans = normal.find(name), []
            while at >= 0:
                spans.append((at, at + len(name) - 1))
                at = normal.find(name, at + 1)
            yield label, NAME_WEIGHT, True, spans

    def scan(self, text: str | None) -> dict:
        normal = normalise(text or "")
        found = []
        kept = np.zeros((0, 2), np.int64)  # spans that stand, by start
        for label, weight, is_name, spans in self.places(normal):
            if not spans:
                continue
            new = np.array(spans, np.int64)
            reach = np.concatenate([[-1], np.maximum.accumulate(kept[:, 1])]) if len(kept) else np.array([-1])
            inside = reach[np.searchsorted(kept[:, 0], new[:, 0], "right")] >= new[:, 1]
            kept = np.concatenate([kept, new[~inside]])
            kept = kept[np.argsort(kept[:, 0], kind="stable")]
            found += [(label, weight, is_name, bool(s), a, b) for (a, b), s in zip(spans, inside)]
        if found:
            found = self._placed(text, normal, found)
        return {"n_words": max(0, normal.count(" ") - 1), "found": found}

    @staticmethod
    def _placed(text: str, normal: str, found: list[tuple]) -> list[dict]:
        """The same with positions by word and by character of the original text."""
        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), "<u4") == 32)
        first = np.searchsorted(spaces, [f[4] for f in found]).tolist()
        end = np.searchsorted(spaces, [f[5] for f in found]).tolist()
        edges = {*first, *(e - 1 for e in end)}
        at = {i: m.span() for i, m in enumerate(WORD.finditer(text)) if i in edges}
        return [{"label": label, "weight": weight, "is_name": is_name, "suppressed": suppressed, "first_word": a, "end_word": b,
                 "start": at[a][0], "end": at[b - 1][1]} for (label, weight, is_name, suppressed, _, _), a, b in zip(found, first, end)]


def find_licenses(docs: DataFrame, rules: list[Rule] | None = None, names: dict[str, str] = NAMES) -> DataFrame:
    """``docs`` with a column ``licenses``: the number of words in ``text`` and the signatures ``found`` in it.

    Each has its label and weight, whether it is a plain name, whether an earlier rule's match
    holds it, and its place by words (``end_word`` excluded) and characters.
    Null and empty texts have no words.  Repeated rows are scanned each; a
    column of that name in ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((read_rules() if rules is None else rules, names))

    @F.arrow_udf(LICENSES)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = per_worker(shared, lambda v: LicenseScanner(*v))
        for texts in batches:
            yield pa.array([scanner.scan(t.as_py()) for t in texts], _LICENSES)

    return docs.withColumn("licenses", scan("text"))


def document_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the licenses that each document names, and how sure the best signature is."""
    docs = find_licenses(load(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    names = F.filter("found", lambda f: f["is_name"])
    standing = F.filter("found", lambda f: ~f["suppressed"])
    listed = lambda found: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))))
    place = lambda pick: pick(F.transform(names, lambda f: f["first_word"]))
    weight: Column = F.array_max(F.transform(standing, lambda f: f["weight"]))
    return docs.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"), place(F.array_min).alias("first_word"),
                       place(F.array_max).alias("last_word"), listed(names).alias("base_labels"),
                       listed(F.concat(names, standing)).alias("labels"), F.coalesce(weight, F.lit(0.0)).alias("score"))
