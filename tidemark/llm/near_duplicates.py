"""Near-duplicate documents by HyperMinHash sketches, with exact confirmation.

A document is the set of its distinct five-word shingles.  Its sketch has 128
buckets; each holds the smallest hash that fell into it, compressed to the
number of leading zeros and ten further bits.  Four neighbouring registers
form a band, and documents that share a band are compared: first by the
Jaccard similarity estimated from all registers, corrected for registers that
agree by chance, then on their full shingle sets.

Documents with equal sets are one class from the start.  In each band bucket
all classes are compared with the first one.  Buckets that hold several groups
afterwards are compared in full, in blocks of bounded size: a task counts the
common shingles of two blocks as a matrix product and returns only links
between groups.  So no such link is lost, and no pairs are made as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components
from tidemark.llm.shared import Workspace, load

WORDS, PERCENT = 5, 75
BUCKETS, MANTISSA_BITS, BAND = 128, 10, 4
#: Pairs whose estimate is this far below the threshold (over four standard errors) are not compared in full.
MARGIN = 0.18
#: About so many classes and shingles of a bucket make a block; one task compares two blocks at a time.
BLOCK_CLASSES, BLOCK_SHINGLES, BLOCK_COLUMNS = 2048, 2_000_000, 1024

#: Bits for each document id in the bitmap that spares other texts a shuffle, and most bits in all (16 MB).
BITS_PER_ID, MOST_BITS = 16, 2**27

#: Words whose hashes a worker remembers before it starts afresh.
REMEMBERED_WORDS = 100_000

_EDGES = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(57)
_NUMBERS = np.arange(BUCKETS, dtype=np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply and shift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles.

    Words are separated by ASCII white space, A-Z in lower case.  A text of
    fewer than five words has one shingle, all of it; one without words none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = _mix(total + hashes[i:i + n] * _ODD[i])
    return np.unique(total)


def sketch(members: np.ndarray) -> np.ndarray:
    """Registers of a set: leading zeros and mantissa of each bucket's smallest hash.

    All members are dealt over the buckets again and again until each bucket
    has been reached; what is still empty after some rounds takes the smallest
    hash of the whole set.  So small sets fill all buckets too.
    """
    low = np.zeros(BUCKETS, np.uint64)
    empty = np.ones(BUCKETS, bool)
    for turn in range(6):
        h = np.sort(_mix(members + _ODD[:1] * np.uint64(turn + 1)))
        first = np.minimum(np.searchsorted(h, _EDGES), len(h) - 1)
        reached = empty & (h[first] >> np.uint64(57) == _NUMBERS)
        low[reached] = h[first[reached]] << np.uint64(7)
        empty &= ~reached
        if not empty.any():
            break
    for bucket in np.flatnonzero(empty):
        low[bucket] = _mix(members ^ _mix(_NUMBERS[bucket:bucket + 1] + _ODD[4])).min()
    mantissa, exponent = np.frexp(low.astype(np.float64) + 1)
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    return zeros << np.uint16(MANTISSA_BITS) | ((mantissa * 2 - 1) * 2**MANTISSA_BITS).astype(np.uint16)


def chance_agreement(size_a: int, size_b: int) -> float:
    """Probability that a register of two disjoint sets of these sizes agrees.

    The smallest of m hashes in a bucket lies near x with density
    m exp(-m x); within an octave of x a register covers 1 / 2**MANTISSA_BITS of it.
    """
    a, b = max(1.0, size_a / BUCKETS), max(1.0, size_b / BUCKETS)
    x = np.exp2(-np.arange(0, 40, 0.125) - 0.0625)
    cell = np.exp2(np.floor(np.log2(x))) / 2**MANTISSA_BITS
    return float((a * b * np.exp(-(a + b) * x) * cell * x * np.log(2) * 0.125).sum())


def estimate(a: bytes, b: bytes, size_a: int, size_b: int) -> float:
    """Jaccard similarity from the registers of two sets."""
    same = float((np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16)).mean())
    chance = chance_agreement(size_a, size_b)
    return max(0.0, (same - chance) / (1 - chance))


@F.arrow_udf(T.StructType().add("n_shingles", T.LongType()).add("set_hash", T.BinaryType()).add("registers", T.BinaryType()))
def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        sizes, hashes, registers = [], [], []
        for text in texts.to_pylist():
            members = shingles(text)
            sizes.append(len(members))
            hashes.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
            registers.append(sketch(members).tobytes() if len(members) else None)
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(registers, pa.binary())],
            ["n_shingles", "set_hash", "registers"])


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(registers: pa.Array) -> pa.Array:
    """Each band's registers as one number."""
    return pa.array([np.frombuffer(r, np.int64) for r in registers.to_pylist()], pa.list_(pa.int64()))


@F.arrow_udf(T.DoubleType())
def _estimate(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    return pa.array(list(map(estimate, a.to_pylist(), b.to_pylist(), size_a.to_pylist(), size_b.to_pylist())), pa.float64())


def _without_most_others(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most rows whose doc_id is not in ``ids`` (id): a filter by hash, so that few other texts are shuffled.

    It sends a bitmap of bounded size to all tasks.  More ids fill it further and let
    more other rows pass, but every row with one of the ids stays.
    """
    bits = min(MOST_BITS, max(1, ids.count()) * BITS_PER_ID)
    slot = lambda column: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(bits)) + 1
    bitmaps = ids.select(slot("id").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    bit = F.bitmap_bit_position(slot("doc_id"))
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod((byte / F.pow(F.lit(2), bit % 8)).cast("int"), F.lit(2)) == 1
    return docs.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(slot("doc_id")) == F.col("part")) & is_set, "left_semi")


def _blocks(rows: Column, shingles_: Column) -> Column:
    """Number of blocks of bounded size for a group of so many sets and shingles in all."""
    return F.greatest(F.ceil(rows / BLOCK_CLASSES), F.ceil(shingles_ / BLOCK_SHINGLES)).cast("int")


def _similar_to_first(block: pa.Table) -> pa.Table:
    """The texts of a block that are similar to the one its rows name as ``b``, compared on full shingle sets."""
    ids, b = block["id"].to_pylist(), block["b"][0].as_py()
    first = shingles(block["text"][ids.index(b)].as_py())
    found = []
    for i, text in zip(ids, block["text"]):
        if i != b:
            members = shingles(text.as_py())
            common = len(np.intersect1d(members, first, assume_unique=True))
            if 100 * common >= PERCENT * (len(members) + len(first) - common):
                found.append(i)
    return pa.table({"a": pa.array(found, pa.int64()), "b": pa.array([b] * len(found), pa.int64())})


def _confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame, work: Workspace) -> DataFrame:
    """The pairs (a, b) of classes that are similar: by estimate first, then on the full texts."""
    side = lambda s: classes.select(F.col("id").alias(s), F.col("registers").alias(f"r{s}"), F.col("n_shingles").alias(f"n{s}"))
    likely = (pairs.join(side("a"), "a").join(side("b"), "b")
              .where(F.col("na") * 100 >= F.col("nb") * PERCENT).where(F.col("nb") * 100 >= F.col("na") * PERCENT)
              .where(_estimate("ra", "rb", "na", "nb") >= PERCENT / 100 - MARGIN))
    likely = work.store(likely.select("a", "b", "na"))
    # Texts move to blocks of bounded size: each with the first document's text, and those compared with it.
    blocks = likely.groupBy("b").agg(_blocks(F.count("*"), F.sum("na")).alias("blocks"))
    dealt = likely.join(blocks, "b").select(F.col("a").alias("id"), "b", F.pmod(F.xxhash64("a"), "blocks").cast("int").alias("block"))
    ends = work.store(dealt.unionByName(dealt.select(F.col("b").alias("id"), "b", "block").distinct()))
    needed = _without_most_others(docs, ends.select("id"))
    texts = needed.select(F.col("doc_id").cast("long").alias("id"), "text").join(ends.withColumn("b", F.col("b").cast("long")), "id")
    return work.store(texts.groupBy("b", "block").applyInArrow(_similar_to_first, "a long, b long").distinct())


@F.arrow_udf(T.BinaryType())
def _members(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(text).tobytes() for text in texts.to_pylist()], pa.binary())


def common_members(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members each set in ``left`` has in common with each in ``right`` (both are places in ``sets``)."""
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + BLOCK_COLUMNS)))
        has = np.zeros((len(sets), BLOCK_COLUMNS), np.float32)
        has[row[part], column[part] - start] = 1
        common += has[left] @ has[right].T
    return common


def _links_between_groups(blocks: pa.Table) -> pa.Table:
    """Links (a, b) between classes of one or two blocks that are in different groups, one for each class and other group."""
    ids, groups, block = (blocks[c].to_numpy() for c in ("id", "component", "block"))
    a = b = np.zeros(0, np.int64)
    if groups.min() < groups.max():
        sets = [np.frombuffer(m, np.uint64) for m in blocks["members"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        common = common_members(sets, left, right)
        linked = 100 * common >= PERCENT * (sizes[left][:, None] + sizes[right] - common)
        x, y = np.nonzero(linked & (groups[left][:, None] != groups[right]))
        _, one = np.unique(np.stack([x, groups[right][y]]), axis=1, return_index=True)
        a, b = ids[left][x[one]], ids[right][y[one]]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _in_blocks(buckets: DataFrame) -> DataFrame:
    """Classes of each bucket dealt into blocks of bounded size, once for every block that theirs is compared with."""
    count = buckets.groupBy("band", "key").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    dealt = buckets.join(count, ["band", "key"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("band", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        F.col("id").cast("long"), F.col("component").cast("long"), "block")


def _joined_buckets(buckets: DataFrame, work: Workspace) -> DataFrame:
    """``buckets`` with those that have classes in common made one, where that moves fewer sets.

    Classes that are alike meet in many buckets, and each would be sent to all of them.
    """
    least = buckets.groupBy("band", "key").agg(F.min("id").alias("b"))
    area = connected_components(buckets.join(least, ["band", "key"]).select(F.col("id").alias("a"), "b"), work)
    placed = work.store(buckets.join(area.withColumnRenamed("component", "area"), "id"))
    sent = lambda *group: placed.dropDuplicates([*group, "id"]).groupBy(*group).agg(
        (F.count("*") * _blocks(F.count("*"), F.sum("n_shingles"))).alias("sent"))
    apart = sent("area", "band", "key").groupBy("area").agg(F.sum("sent").alias("apart"))
    joined = sent("area").join(apart, "area").where("sent < apart").select("area", F.lit(True).alias("joined"))
    whole = placed.join(joined, "area", "left").withColumn("band", F.when(F.col("joined"), -1).otherwise(F.col("band"))).withColumn(
        "key", F.when(F.col("joined"), F.col("area")).otherwise(F.col("key")))
    return work.store(whole.select("band", "key", "id", "component", "n_shingles").distinct())


def _compare_buckets(buckets: DataFrame, docs: DataFrame, work: Workspace) -> DataFrame:
    """Links between groups within ``buckets`` (band, key, id, component, n_shingles), on full shingle sets."""
    pair = ["band", "key", "low", "high"]
    buckets = _joined_buckets(buckets, work)
    ids = buckets.select("id").distinct()
    sets = _without_most_others(docs, ids).join(ids.withColumnRenamed("id", "doc_id"), "doc_id").groupBy("doc_id").agg(F.first("text").alias("text"))
    sets = work.store(sets.select(F.col("doc_id").cast("long").alias("id"), _members("text").alias("members")))
    blocks = _in_blocks(buckets).join(sets, "id").select(*pair, "id", "component", "block", "members")
    return work.store(blocks.groupBy(*pair).applyInArrow(_links_between_groups, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links between
    documents of at least 75 % similarity, ``kept`` whether it is the row's own.  Null and
    blank texts are linked with nothing.  Rows that repeat a doc_id are one
    document.  A row without doc_id stands alone: it has no component and is kept.
    Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near_duplicates")
    docs = docs.select("doc_id", "text")
    rows = work.store(docs.select("doc_id", _sketch("text").alias("s")).select("doc_id", "s.*"))
    classes = work.store(rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles")))

    banded = classes.select("id", "n_shingles", F.posexplode(_bands("registers")).alias("band", "key"))
    shared = work.store(banded.groupBy("band", "key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    members = work.store(banded.join(shared, ["band", "key"]))
    first = members.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    links = _confirm(first, classes, docs, work)
    groups = work.store(connected_components(links, work))

    placed = work.store(members.where("n > 2").join(groups, "id", "left").select(
        "band", "key", "id", "n_shingles", F.coalesce("component", "id").alias("component")))
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    more = _compare_buckets(work.store(placed.join(mixed.select("band", "key"), ["band", "key"])), docs, work)
    work.drop(shared, members, placed)
    groups = connected_components(links.unionByName(more), work)

    named = work.store(classes.select("set_hash", "id").join(groups, "id", "left").select(
        "set_hash", F.coalesce("component", "id").alias("component")))
    return (rows.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(load(spark, tables_dir, "documents"))
