"""Vector codes by product quantisation, with integer arithmetic throughout.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook of its own.  The codebooks are learned in
rounds: parts go to their nearest entries, and entries move to the mean of their parts.

Most parts keep their entry from round to round.  So every part carries the
numbers of its closest entries, a lower bound on its distance to each of them,
and one outer bound for all others.  When entries move, bounds shrink by as
much.  A part whose own entry is nearer than all bounds stays; one that is
nearer than the outer bound is compared with its closest entries alone; only the rest are
compared with the whole codebook.  How many entries are carried follows from how many were needed in the
round before.  Bounds are rounded down, and every comparison that they leave open is made on integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import Workspace, load

#: A component becomes this many integer steps for every 1.
SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Closest entries that a part carries at first, at least and at most.
CARRIED, LEAST_CARRIED, MOST_CARRIED = 8, 2, 16
#: Components in steps and components of a part, at most: so squared distances are exact in double precision.
LARGEST, LONGEST_PART = 2**20, 1024

STATE = "struct<code:binary,near:binary,low:binary,error:bigint,needed:int>"
_STATE = pa.struct([("code", pa.binary()), ("near", pa.binary()), ("low", pa.binary()), ("error", pa.int64()), ("needed", pa.int32())])


class Codebooks(NamedTuple):
    """Entries of each part, and how far each has moved in the last round."""

    entries: np.ndarray  # part, entry, position
    moved: np.ndarray    # part, entry


def steps(vectors: pa.Array) -> np.ndarray:
    """Vectors in integer steps, rounded down, held as doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(flat * SCALE)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"vectors have components beyond {LARGEST // SCALE}")
    return whole.reshape(len(vectors), -1)


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Between all rows and all entries; exact, since all sums are integers below 2**53."""
    return (x**2).sum(1)[:, None] - 2 * (x @ entries.T) + (entries**2).sum(1)


def bound(squared: np.ndarray) -> np.ndarray:
    """Distances, rounded down."""
    return np.nextafter(np.sqrt(squared).astype(np.float32), np.float32(-1))


def closest(x: np.ndarray, entries: np.ndarray, carried: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closest entries of each row in order, bounds to them and to all others, and squared distances to the first.

    Of several at the smallest distance, the one with the lowest number is first.
    """
    squared = squared_distances(x, entries)
    rows = np.arange(len(x))
    first = squared.argmin(1)
    own = squared[rows, first]
    squared[rows, first] = -1  # stays in front of entries at the same distance
    order = np.argpartition(squared, carried, 1)[:, :carried + 1] if len(entries) > carried else np.tile(np.arange(len(entries)), (len(x), 1))
    near = np.take_along_axis(squared, order, 1)
    by_distance = near.argsort(1)
    order, near = np.take_along_axis(order, by_distance, 1), np.take_along_axis(near, by_distance, 1)
    near[:, 0] = own
    low = bound(near) if len(entries) > carried else np.hstack([bound(near), np.full((len(x), 1), np.inf, np.float32)])
    return order[:, :carried].astype(np.uint8), low, own


def reassign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray, carried: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same as ``closest`` from the bounds of the round before, and how many carried entries each row needed."""
    # Bounds shrink by the movement, rounded against them.
    shrunk = np.hstack([low[:, :-1] - moved[near], low[:, -1:] - moved.max()])
    low = np.nextafter(shrunk.astype(np.float32), np.float32(-np.inf))
    own = ((x - entries[near[:, 0]])**2).sum(1)
    reach = np.nextafter(np.sqrt(own).astype(np.float32), np.float32(np.inf))
    open_ = low[:, 1:-1] <= reach[:, None]
    needed = np.where(open_.any(1), near.shape[1] - np.argmax(open_[:, ::-1], 1), 1) if near.shape[1] > 1 else np.ones(len(x), np.int64)
    low[:, 0] = bound(own)

    some = np.flatnonzero((needed > 1) & (low[:, -1] > reach))
    if len(some):
        candidates = np.sort(near[some], 1)  # so that of equal distances the lowest number comes first
        squared = ((x[some, None, :] - entries[candidates])**2).sum(2)
        order = np.argsort(squared, axis=1, kind="stable")
        squared = np.take_along_axis(squared, order, 1)
        near[some], low[some, :-1], own[some] = np.take_along_axis(candidates, order, 1), bound(squared), squared[:, 0]
    far = low[:, -1] <= reach
    needed[far] = near.shape[1] + 1

    if carried < near.shape[1]:  # what is no longer carried goes into the outer bound
        low = np.hstack([low[:, :carried], low[:, carried:].min(1, keepdims=True)])
        near = near[:, :carried]
    elif carried > near.shape[1]:
        far[:] = True
        near, low = np.zeros((len(x), carried), np.uint8), np.zeros((len(x), carried + 1), np.float32)
    if far.any():
        near[far], low[far], own[far] = closest(x[far], entries, carried)
    return near, low, own, needed


def _assign(books: Codebooks, carried: int, again: bool) -> Callable[[Column, Column], Column]:
    """Column function: the state of vectors after their parts have gone to the nearest entries."""
    carried = min(carried, books.entries.shape[1])

    @F.arrow_udf(STATE)
    def assign(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, before in batches:
            x = steps(vectors).reshape(len(vectors), PARTS, -1)
            codes, nears, lows, errors, most = [], [], [], np.zeros(len(x)), np.ones(len(x), np.int64)
            old = None
            if again and len(x):
                old = [np.frombuffer(b"".join(before.field(name).to_pylist()), kind).reshape(len(x), PARTS, -1)
                       for name, kind in (("near", np.uint8), ("low", np.float32))]
            for part in range(PARTS if len(x) else 0):
                own, entries = np.ascontiguousarray(x[:, part]), books.entries[part]
                if old:
                    near, low, squared, needed = reassign(own, entries, books.moved[part], old[0][:, part].copy(), old[1][:, part], carried)
                    most = np.maximum(most, needed)
                else:
                    near, low, squared = closest(own, entries, carried)
                codes.append(near[:, 0])
                nears.append(near)
                lows.append(low)
                errors += squared
            packed = lambda arrays: [row.tobytes() for row in np.stack(arrays, 1)] if len(x) else []
            yield pa.StructArray.from_arrays([pa.array(packed(codes), pa.binary()), pa.array(packed(nears), pa.binary()), pa.array(packed(lows), pa.binary()),
                                              pa.array(errors.astype(np.int64)), pa.array(most.astype(np.int32))], fields=list(_STATE))

    return assign


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part and entry, the number of parts assigned in a task and the sums of their components."""
    sums = counts = None
    for batch in batches:
        x = steps(batch["vector"]).reshape(batch.num_rows, PARTS, -1).astype(np.int64)
        if not len(x):
            continue
        codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, PARTS)
        if sums is None:
            sums, counts = np.zeros((PARTS, ENTRIES, x.shape[2]), np.int64), np.zeros((PARTS, ENTRIES), np.int64)
        for part in range(PARTS):
            np.add.at(sums[part], codes[:, part], x[:, part])
            counts[part] += np.bincount(codes[:, part], minlength=ENTRIES)
    if sums is not None:
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])


def _moved_entries(coded: DataFrame, books: Codebooks) -> Codebooks:
    """Entries at the mean of their parts, rounded down; entries without parts stay."""
    sums = coded.select("vector", "_state.code").mapInArrow(_sums, "part int, entry int, n bigint, total array<bigint>")
    width = books.entries.shape[2]
    total = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total"))
    entries = books.entries.copy()
    for r in total.collect():  # at most one row for each entry of a codebook
        entries[r.part, r.entry] = [t // r.n for t in r.total]
    moved = np.sqrt(((entries - books.entries)**2).sum(2)).astype(np.float32)
    return Codebooks(entries, np.where(moved > 0, np.nextafter(moved, np.float32(np.inf)), moved))


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, vector, ...) and the codebooks they refer to (part, entry, position).

    Adds ``code`` (one byte for each part) and ``error``, the squared distance
    from the vector to what its code stands for, in steps; columns of these
    names are replaced.  Codebooks start as the parts of the vectors with the
    smallest ids, null ids last.  Vectors that are null or hold null or non-finite
    components are left out.  All others need the same length, a multiple of the number of parts,
    and components within ±1,024; anything else is an error.  Repeated rows count each.
    """
    work = Workspace(vectors.sparkSession, "vector_codes")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = vectors.drop("code", "error").where(F.col("vector").isNotNull() & F.forall("vector", finite))
    first = kept.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    if not first:
        return kept.withColumn("code", F.lit(None).cast("binary")).withColumn("error", F.lit(None).cast("bigint")), np.zeros((PARTS, 0, 0))
    length = len(first[0].vector)
    if not length or length % PARTS or length > PARTS * LONGEST_PART or kept.where(F.size("vector") != length).limit(1).count():
        raise ValueError(f"vectors need one length, a multiple of {PARTS} up to {PARTS * LONGEST_PART}")
    entries = steps(pa.array([r.vector for r in first], pa.list_(pa.float64()))).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    books = Codebooks(np.ascontiguousarray(entries), np.zeros((PARTS, len(first)), np.float32))

    coded, carried = kept.withColumn("_state", F.lit(None).cast(STATE)), CARRIED
    for turn in range(ROUNDS + 1):
        before, coded = coded, work.store(coded.withColumn("_state", _assign(books, carried, again=turn > 0)("vector", "_state")))
        if turn:
            work.drop(before)
            # Carry as many entries as most parts have needed.
            carried = int(np.clip(coded.agg(F.percentile_approx("_state.needed", 0.9)).first()[0], LEAST_CARRIED, MOST_CARRIED))
        if turn < ROUNDS:
            books = _moved_entries(coded, books)
    return coded.select(*kept.columns, "_state.code", "_state.error"), books.entries.astype(np.int64)


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every stored vector, the error of its label, and a digest of the codebooks."""
    vectors = load(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    coded, books = compress_vectors(vectors)
    coded = coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
