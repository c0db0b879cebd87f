"""Repeated lines across documents, also when one word differs; the earliest stays.

Equal lines are one line from the start.  Lines that differ by one word
(replaced, added or left out) are found by a deletion-neighbourhood join:
every variant of a line with one word deleted is a hashed key, and lines meet
in equal variants.  A line is compared with the earliest one of each variant
it shares, so a common variant costs one comparison per line.  Variants are
made only for lines that share one half, word for word, with another line:
one changed word always leaves a half of both lines equal.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.shared import Workspace, load

#: By default, lines with fewer words are no passages and always stay.
LEAST_WORDS = 5
#: By default, shorter lines have to be equal: one word of them is too much of a difference.
LEAST_WORDS_EDITED = 10

#: Sides of a line: which of its halves another line has as well.
FIRST, LAST = 1, 2


def _hash(words: bytes, kind: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(words, kind) - 2**63


def halves(words: list[bytes]) -> list[int | None]:
    """Keys of a line's first and last words in turn, as many as stay equal when one word changes."""
    n = len(words)
    keys = [_hash(b" ".join(side), 2 * k + last) for k in sorted({(n - 1) // 2, (n - 2) // 2})
            for last, side in enumerate((words[:k], words[-k:]))]
    return keys + [None] * (4 - len(keys))


#: A line meets others in a variant because one word at the same place differs, or because it is the whole or the
#: longer of two lines.
REPLACED, WHOLE, LONGER = 0, 1, 2


#: Odd factor that gives each place in a line its weight, and its inverse, both modulo 2**64.
PLACE = 0x9E3779B97F4A7C15
BACK = pow(PLACE, -1, 2**64)
#: Variants that are held before they are passed on.
HELD = 200_000


def variants(line: str, sides: int = FIRST | LAST) -> tuple[np.ndarray, np.ndarray]:
    """In which way other lines may share each variant with one word deleted, and the variants' keys.

    Lines that share only one half differ outside it, so only words outside it are deleted.  A key is the sum of
    word hashes weighted by place, so all keys of a line take one pass over it.
    """
    words = line.encode().split()
    n, half = len(words), (len(words) - 2) // 2
    places = np.cumprod(np.full(n, PLACE, np.uint64))
    sums = np.cumsum(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n) * places)
    before = np.concatenate([np.zeros(1, np.uint64), sums[:-1]])
    at = slice(0 if sides & LAST else half, n if sides & FIRST else n - half)
    left = (before + (sums[-1] - sums) * np.uint64(BACK))[at]
    longer = np.unique(left)
    keys = np.concatenate([sums[-1:], left + places[at] * np.uint64(n), longer])
    return np.repeat(np.array([WHOLE, REPLACED, LONGER], np.int32), [1, len(left), len(longer)]), keys.view(np.int64)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether at most one word has to be replaced, added or left out."""
    x, y = sorted((a.split(), b.split()), key=len)
    if len(y) - len(x) > 1:
        return False
    same = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), len(x))
    return x[same + (len(x) == len(y)):] == y[same + 1:]


def _lists(rows: list[list[tuple]], kind: T.ArrayType) -> pa.Array:
    """Arrow lists of structs, built by column."""
    of = to_arrow_type(kind)
    fields = [of.value_type.field(i) for i in range(of.value_type.num_fields)]
    columns = list(zip(*chain.from_iterable(rows))) or [()] * len(fields)
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)
    return pa.ListArray.from_arrays(pa.array([0, *accumulate(map(len, rows))], pa.int32()), values, type=of)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(x, role, key)`` of all variants of lines ``(x, line, sides)``, passed on in small batches."""
    held: list[tuple] = []

    def passed_on() -> pa.RecordBatch:
        xs, roles, keys = zip(*held)
        columns = [np.repeat(np.array(xs, np.int64), list(map(len, keys))), np.concatenate(roles), np.concatenate(keys)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["x", "role", "key"])

    size = 0
    for batch in batches:
        for x, line, sides in zip(*(column.to_pylist() for column in batch.columns)):
            held.append((x, *variants(line, sides)))
            size += len(held[-1][1])
            if size >= HELD:
                yield passed_on()
                held, size = [], 0
    if held:
        yield passed_on()


@F.arrow_udf(T.BooleanType())
def _edited(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(list(map(one_edit_apart, a.to_pylist(), b.to_pylist())), pa.bool_())


_KEYS = T.StructType().add("x", T.LongType()).add("y", T.LongType())
_LINES = T.ArrayType(T.StructType(_KEYS.fields + [T.StructField(c, T.LongType()) for c in ("n", "half0", "half1", "half2", "half3")]))
_PLACED = T.ArrayType(T.StructType(_KEYS.fields + [T.StructField("at", T.IntegerType()), T.StructField("line", T.StringType()),
                                                T.StructField("sides", T.IntegerType())]))
_LEFT = T.StructType().add("text", T.StringType()).add("n_words", T.LongType()).add("n_words_removed", T.LongType())


def passages(text: str | None, least_words: int) -> Iterator[tuple[int, bytes, tuple[int, int]]]:
    """Position, trimmed line and 128-bit key of each line with enough words."""
    for at, line in enumerate((text or "").encode().split(b"\n")):
        data = line.strip(b" ")
        if len(data.split(None, least_words - 1)) == least_words:
            yield at, data, struct.unpack("<qq", xxhash.xxh3_128_digest(data))


@F.arrow_udf(_LINES)
def _distinct_lines(texts: pa.Array, least_words: pa.Array, least_edited: pa.Array) -> pa.Array:
    """Keys of a text's distinct lines, how often it has each, and the keys of their halves."""
    out = []
    for text, least, edited in zip(texts.to_pylist(), least_words.to_pylist(), least_edited.to_pylist()):
        lines = list(passages(text, least))
        times = Counter(key for _, _, key in lines)
        out.append([])
        for key, line in {key: line for _, line, key in lines}.items():
            words = line.split()
            out[-1].append((*key, times[key], *(halves(words) if len(words) >= edited else [None] * 4)))
    return _lists(out, _LINES)


@F.arrow_udf(_PLACED)
def _chosen_lines(texts: pa.Array, chosen: pa.Array) -> pa.Array:
    """The first of each of the lines of a text whose keys are ``chosen``, with the sides noted there."""
    out = []
    for text, keys in zip(texts.to_pylist(), chosen.to_pylist()):
        open_ = {key["x"]: key["sides"] for key in keys}
        out.append([(x, y, at, line.decode(), open_.pop(x)) for at, line, (x, y) in passages(text, 1) if x in open_])
    return _lists(out, _PLACED)


@F.arrow_udf(_LEFT)
def _without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the lines in ``gone``: all of a line, or all but its first if that ``stays``."""
    out = []
    for text, lines in zip(texts.to_pylist(), gone.to_pylist()):
        n = len((text or "").encode().split())
        stays = {line["x"]: line["stays"] for line in lines or []}
        cut = set()
        for at, _, (x, _) in passages(text, 1) if stays else ():
            if stays.get(x):
                stays[x] = False
            elif x in stays:
                cut.add(at)
        left = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in cut) if cut else None
        out.append({"text": left, "n_words": n, "n_words_removed": n - len(left.encode().split()) if cut else 0})
    return pa.array(out, to_arrow_type(_LEFT))


def edited_lines(docs: DataFrame, distinct: DataFrame, work: Workspace) -> DataFrame:
    """``(x, y)`` of lines that differ by one word from an earlier line that stays."""
    keys = F.posexplode(F.array(*(f"half{i}" for i in range(4)))).alias("i", "key")
    half = distinct.select("x", "y", "first", keys).where("key is not null")
    met = half.groupBy("key").count().where("count > 1").select("key")
    side = F.when(F.col("i") % 2 == 0, FIRST).otherwise(LAST)
    near = half.join(met, "key", "left_semi").groupBy("x", "y", "first").agg(F.bit_or(side).alias("sides"))
    chosen = near.groupBy("first").agg(F.collect_set(F.struct("x", "sides")).alias("chosen"))
    placed = docs.join(chosen, F.col("id") == F.col("first")).select("id", F.explode(_chosen_lines("text", "chosen")).alias("l"))
    near = work.store(placed.select(F.struct("l.x", "l.y").alias("hash"), F.struct("id", "l.at").alias("first"), "l.line", "l.sides"))

    lines = near.select(F.col("hash.x").alias("x"), "line", "sides")
    every = work.store(lines.mapInArrow(_variants, "x bigint, role int, key bigint"))
    shared = every.join(every.groupBy("key").count().where("count > 1").select("key"), "key", "left_semi")
    keyed = work.store(shared.join(near.select(F.col("hash.x").alias("x"), "hash", "first"), "x").drop("x"))
    line = F.struct("first", "hash")
    texts = near.select("hash", "line")
    gone = None
    while True:
        pairs = work.store(_earlier_neighbours(keyed, texts))
        # Lines without an earlier neighbour stay; their neighbours go.  The others wait until it is known what stays before them.
        waiting = pairs.select("hash").distinct()
        settled = work.store(pairs.join(waiting.withColumnRenamed("hash", "other"), "other", "left_anti").select("hash").distinct())
        gone = settled if gone is None else gone.unionByName(settled)
        open_ = work.store(waiting.join(settled, "hash", "left_anti"))
        if open_.isEmpty():
            return gone.select("hash.*")
        keys = keyed.join(open_, "hash", "left_semi").select("key").distinct()
        keyed = work.store(keyed.join(settled, "hash", "left_anti").join(keys, "key", "left_semi"))


def _earlier_neighbours(keyed: DataFrame, texts: DataFrame) -> DataFrame:
    """``(hash, other)``: lines and the earliest line with one word changed that they share a variant with."""
    line = F.struct("first", "hash")
    earliest = keyed.groupBy("key").agg(F.count("*").alias("n"), *(
        F.min(F.when(F.col("role") == role, line)).alias(f"e{role}") for role in (REPLACED, WHOLE, LONGER))).where("n > 1")
    other = F.when(F.col("role") == REPLACED, F.col(f"e{REPLACED}")).when(
        F.col("role") == WHOLE, F.col(f"e{LONGER}")).otherwise(F.col(f"e{WHOLE}"))
    pairs = (keyed.join(earliest, "key").select("hash", "first", other.alias("e")).where("e.first < first and e.hash <> hash")
             .select("hash", F.col("e.hash").alias("other")).distinct())
    return (pairs.join(texts, "hash").join(texts.select(F.col("hash").alias("other"), F.col("line").alias("before")), "other")
            .where(_edited("line", "before")).select("hash", "other"))


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, least_words_edited: int = LEAST_WORDS_EDITED) -> DataFrame:
    """``docs`` without lines that an earlier document or line has already, and how much went.

    Adds ``n_words`` and ``n_words_removed`` (columns of these names are replaced).  Lines of fewer than ``least_words``
    words stay, and those of fewer than ``least_words_edited`` (at least 2) go only if they are equal to an earlier one; with 1 for
    the first, no repeated line with a word stays.  Documents are in the order of
    doc_id; each row without one is a document of its own, before all others.  Null
    texts stay null, and a text without repeated lines stays as it is.  Rows that repeat a doc_id
    are one document: they do not remove each other's lines.
    """
    work = Workspace(docs.sparkSession, "line_dedup")
    names = [c for c in docs.columns if c not in ("n_words", "n_words_removed")]
    rows = docs.select(F.struct(*names).alias("doc"))
    # Numbers given to rows without an id hold only once they are stored.
    unnamed = work.store(rows.where("doc.doc_id is null").withColumn("id", F.monotonically_increasing_id() - F.lit(2**63 - 1)))
    rows = rows.where("doc.doc_id is not null").withColumn("id", F.col("doc.doc_id").cast("long")).unionByName(unnamed)
    texts = rows.select("id", "doc.text")
    found = _distinct_lines("text", F.lit(max(1, least_words)), F.lit(max(2, least_words_edited)))
    lines = work.store(texts.select("id", F.explode(found).alias("l")).select("id", "l.*"))
    distinct = work.store(lines.groupBy("x", "y").agg(
        F.min("id").alias("first"), F.sum("n").alias("n"), *(F.min(f"half{i}").alias(f"half{i}") for i in range(4))))
    edited = edited_lines(texts, distinct, work).withColumn("edited", F.lit(True))
    repeated = work.store(distinct.join(edited, ["x", "y"], "left").where("n > 1 or edited").select(
        "x", "y", F.when(F.col("edited").isNull(), F.col("first")).alias("first")))
    gone = lines.select("id", "x", "y", "n").join(repeated, ["x", "y"]).withColumn("stays", F.coalesce(F.col("first") == F.col("id"), F.lit(False)))
    gone = work.store(gone.where("n > 1 or not stays").groupBy("id").agg(F.collect_set(F.struct("x", "stays")).alias("gone")))

    parts = rows.join(gone, "id", "left").select("doc", _without("doc.text", "gone").alias("left"))
    return parts.select(*(F.coalesce("left.text", "doc.text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in names),
                        "left.n_words", "left.n_words_removed")


def deduplicated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones have."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
