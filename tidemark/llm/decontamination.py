"""Benchmark decontamination: find test questions and answers inside documents.

Texts are normalised to words of digits, letters and non-ASCII characters,
A-Z in lower case, with one space between words.  A document is hit where
``window`` consecutive words of a benchmark item occur, or a whole shorter item.

Any such run covers at least one of the item's consecutive blocks of
``window // 2`` words.  All blocks of all items form one Aho-Corasick
automaton that reads each document once; a block that occurs is extended word
by word in both directions, and the words of long enough runs are mapped back
to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import Workspace, load, per_worker

#: Bytes that separate words become spaces, A-Z become a-z.
NORMALISED = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 32
                   for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Benchmark text held by one automaton and sent to every executor.  A larger
#: benchmark is cut into several, and each of them reads all documents.
AUTOMATON_BYTES = 4 * 1024 * 1024

RUNS = "array<struct<start:int,end:int>>"
HITS = f"struct<n_words:bigint,n_hit:bigint,items:array<bigint>,words:{RUNS},spans:{RUNS}>"


def normalise(text: str) -> str:
    """Words in lower case with one space before, between and after them; a single space if there are none."""
    words = text.encode().translate(NORMALISED).split()
    return f" {b' '.join(words).decode()} " if words else " "


def words_of(normal: str) -> list[str]:
    """Words of a normalised text.  Only spaces separate them; other Unicode spaces belong to words."""
    return normal[1:-1].split(" ") if len(normal) > 1 else []


class BenchmarkScanner:
    """The automaton over benchmark items ``(item_id, text)``."""

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        self.window, self.block = window, max(1, window // 2)
        self.items = [(item_id, words_of(normalise(text))) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, words) in enumerate(self.items):
            size = self.block if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size) if words else ():
                places.setdefault(f" {' '.join(words[at:at + size])} ", []).append((i, at))
        self.automaton = ahocorasick.Automaton()
        for block, found in places.items():
            self.automaton.add_word(block, (block.count(" ") - 1, found))
        self.automaton.make_automaton()
        self.find = self.automaton.iter if places else lambda _: ()

    def runs(self, normal: str) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Runs of words ``[start, end)`` that items share with a normalised text, and the items' ids."""
        matches = list(self.find(normal))
        if not matches:
            return [], set()
        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), "<u4") == 32)
        words, runs, ids = words_of(normal), [], set()
        read: dict[tuple[int, int], int] = {}  # how far an item has been compared at an offset
        for end, (size, found) in matches:
            first = int(np.searchsorted(spaces, end)) - size
            for i, at in found:
                item_id, item = self.items[i]
                if read.get((i, first - at), 0) > first:
                    continue
                start, stop = first, first + size
                while start > 0 and start - first + at > 0 and words[start - 1] == item[start - first + at - 1]:
                    start -= 1
                while stop < len(words) and stop - first + at < len(item) and words[stop] == item[stop - first + at]:
                    stop += 1
                read[i, first - at] = stop
                if stop - start >= min(self.window, len(item)):
                    runs.append((start, stop))
                    ids.add(item_id)
        return runs, ids

    def scan(self, text: str | None, earlier: dict | None) -> dict:
        """Hits of one text, joined with those that an earlier automaton found in it."""
        normal = normalise(text or "")
        n_words = max(0, normal.count(" ") - 1)
        runs, ids = self.runs(normal)
        if earlier:
            runs += [(r["start"], r["end"]) for r in earlier["words"]]
            ids |= set(earlier["items"])
        merged: list[list[int]] = []
        for start, end in sorted(runs):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        at = [m.span() for m in WORD.finditer(text)] if merged else []
        return {"n_words": n_words, "n_hit": sum(b - a for a, b in merged), "items": sorted(i for i in ids if i is not None),
                "words": [{"start": a, "end": b} for a, b in merged],
                "spans": [{"start": at[a][0], "end": at[b - 1][1]} for a, b in merged]}


def _scan_with(shared: Broadcast) -> Column:
    @F.arrow_udf(HITS)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = per_worker(shared, lambda v: BenchmarkScanner(*v))
        for texts, earlier in batches:
            hits = [scanner.scan(t, e) for t, e in zip(texts.to_pylist(), earlier.to_pylist())]
            yield pa.array(hits, _hits_type())

    return scan


def _hits_type() -> pa.DataType:
    runs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                      ("words", runs), ("spans", runs)])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``.

    It holds the number of words and of words hit, the ids of the items found,
    and the runs hit as word positions and as character spans of ``text``.
    Null and empty documents have no words.  Items without words are ignored;
    an item without an id marks words but is not listed; repeated items count
    once.  A column of that name in ``docs`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // AUTOMATON_BYTES * 2
    out = docs.withColumn("benchmark_hits", F.lit(None).cast(HITS))
    for part in range(parts):
        if part:  # each automaton has the memory of the executors to itself
            out = Workspace(spark, "decontamination").store(out)
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast(([tuple(r) for r in own.collect()], window))
        out = out.withColumn("benchmark_hits", _scan_with(shared)("text", "benchmark_hits"))
    return out


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, words inside benchmark text, and a digest of the items found in it."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    hits = find_benchmark_text(docs, load(spark, tables_dir, "benchmark")).select("doc_id", "benchmark_hits.*")
    listed = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
