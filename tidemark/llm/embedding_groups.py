"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets a sort key of concatenated random hashes, the
signs of its products with random directions.  Vectors are sorted by it within
their label and each is compared with its neighbours in a bounded window.
Similar vectors share long key prefixes, so they lie side by side in most
passes; the links of all passes together give the groups.

Where many vectors are fairly close to each other, more of them share a prefix
than a window holds.  Vectors that share such a prefix are compared with each
other completely, in blocks of bounded size, so that the chance to miss a pair
does not depend on how dense its surroundings are.

Equal vectors are one from the start.  Within the groups, which hold every
link, each vector's links are then counted completely, in blocks of bounded
size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components
from tidemark.llm.shared import Workspace, load

SIMILARITY = 0.98
WINDOW, KEY_BITS = 32, 60
#: Chance that a pair at exactly the similarity bound is missed by all passes, which sets their number.
MISSED = 1e-4
#: Vectors of a group that are compared with as many others at once.
BLOCK = 2048


def telling_bits(rows: int) -> float:
    """Bits that tell a window from the rest of a label of so many rows, if the rows are spread evenly."""
    return max(1.0, math.log2(max(2, rows) / WINDOW) + 2)


def passes_needed(rows: int) -> int:
    """Passes for a label of so many rows: a pair has to agree in all telling bits."""
    agree = 1 - math.acos(SIMILARITY) / math.pi
    near = agree ** telling_bits(rows)
    return math.ceil(math.log(MISSED) / math.log(1 - near))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of a list array as unit vectors in double precision; all have the same length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sort_keys(passes: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def keys(vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        lengths = np.array([len(v) for v in vectors])
        for n in set(lengths.tolist()):
            at = np.flatnonzero(lengths == n)
            directions = np.random.default_rng([7, n]).normal(size=(n, passes * KEY_BITS))
            bits = (_unit(vectors.take(pa.array(at))) @ directions > 0).reshape(len(at), passes, KEY_BITS)
            for i, row in zip(at, bits @ (1 << np.arange(KEY_BITS - 1, -1, -1))):
                out[i] = row
        return pa.array(out, pa.list_(pa.int64()))

    return keys


def _window_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` between rows of one pass, label and vector length that are at most a window apart.

    The first and last window of rows are passed on as ``edge``.
    """
    def edge(rows: pa.RecordBatch) -> pa.RecordBatch:
        none = pa.nulls(rows.num_rows, pa.int64())
        return pa.RecordBatch.from_arrays([none, none, rows.to_struct_array()], ["a", "b", "edge"])

    carried: pa.RecordBatch | None = None
    seen = 0
    for batch in batches:
        if seen < WINDOW:
            yield edge(batch.slice(0, WINDOW - seen))
        seen += batch.num_rows
        fresh = carried.num_rows if carried is not None else 0
        rows = pa.Table.from_batches([b for b in (carried, batch) if b is not None]).combine_chunks()
        carried = rows.slice(max(0, rows.num_rows - WINDOW)).to_batches()[0] if rows.num_rows else None
        ids = rows["id"].to_numpy()
        groups = np.stack([rows[c].to_numpy() for c in ("pass", "label", "length")])
        starts = np.flatnonzero(np.concatenate(([True], (groups[:, 1:] != groups[:, :-1]).any(axis=0)))) if len(ids) else []
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            unit = _unit(rows["embedding"].slice(start, stop - start).combine_chunks())
            for step in range(1, min(WINDOW + 1, stop - start)):
                near = np.flatnonzero(np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= SIMILARITY)
                near = near[near + start + step >= fresh]  # earlier rows were compared with the last batch
                if len(near):
                    none = pa.nulls(len(near), pa.struct(list(batch.schema)))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[near + start]), pa.array(ids[near + start + step]), none], ["a", "b", "edge"])
    if carried is not None and seen > WINDOW:
        yield edge(carried.slice(max(0, carried.num_rows - (seen - WINDOW))))


def neighbour_links(placed: DataFrame, work: Workspace) -> DataFrame:
    """Links between all rows that are at most a window apart in their pass, however the rows are partitioned.

    Rows next to the borders of partitions are few; they are compared once more, side by side, which can also
    link some that are farther apart.
    """
    order = ["pass", "label", "length", "key", "id"]
    out = T.StructType().add("a", T.LongType()).add("b", T.LongType()).add("edge", placed.schema)
    within = work.store(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_window_links, out))
    edges = within.where("edge is not null").select("edge.*").repartition("pass", "label", "length").sortWithinPartitions(*order)
    return within.unionByName(edges.mapInArrow(_window_links, out)).where("edge is null").select("a", "b")


def _block_pairs(members: DataFrame) -> DataFrame:
    """``members`` of groups, dealt into as many ``blocks`` as their group has, for each pair of blocks.

    A pair is named by ``mine`` and ``with``; rows of the first are its ``own``.
    """
    mine = members.withColumn("mine", F.pmod(F.xxhash64("id"), "blocks")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ends = F.when(F.col("mine") == F.col("with"), F.array(F.struct("mine", "with", F.lit(True).alias("own")))).otherwise(F.array(
        F.struct("mine", "with", F.lit(True).alias("own")), F.struct(F.col("with").alias("mine"), F.col("mine").alias("with"), F.lit(False).alias("own"))))
    columns = [c for c in members.columns if c != "blocks"]
    return mine.select(*columns, F.explode(ends).alias("e")).select(*columns, "e.*")


def _ends(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Rows of the two blocks of a pair; a block paired with itself is both."""
    own = block.filter(block["own"])
    same = block["mine"][0].as_py() == block["with"][0].as_py()
    return own, own if same else block.filter(pa.compute.invert(block["own"]))


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a symmetric matrix of links, as few as connect the same rows."""
    new, a, b = np.ones(len(linked), bool), [], []
    for start in range(len(linked)):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & new)
            new[found] = False
            a += [at] * len(found)
            b += found.tolist()
            reached += found.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def _block_links(block: pa.Table) -> pa.Table:
    """Links between the rows of two blocks, as few as connect all that are linked."""
    own, other = _ends(block)
    ids, a, b = own["id"].to_numpy(), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if own.num_rows and other.num_rows:
        linked = _unit(own["embedding"].combine_chunks()) @ _unit(other["embedding"].combine_chunks()).T >= SIMILARITY
        if other is not own:
            ids = np.concatenate([ids, other["id"].to_numpy()])
            linked = np.block([[np.zeros((own.num_rows, own.num_rows), bool), linked], [linked.T, np.zeros((other.num_rows, other.num_rows), bool)]])
        a, b = spanning_links(linked)
    return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})


def _dense_links(placed: DataFrame, bits: int) -> DataFrame:
    """Links between rows that share the first ``bits`` of a key with more rows than a window holds."""
    group = ["pass", "label", "length", "prefix"]
    rows = placed.withColumn("prefix", F.shiftright("key", KEY_BITS - bits))
    dense = rows.groupBy(*group).count().where(F.col("count") > WINDOW + 1).select(*group, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    pairs = _block_pairs(rows.join(dense, group).select(*group, "id", "embedding", "blocks")).where(F.col("mine") <= F.col("with"))
    return pairs.groupBy(*group, "mine", "with").applyInArrow(_block_links, "a bigint, b bigint")


def _count_block(block: pa.Table) -> pa.Table:
    """For the rows of one block, the number of vectors of the other block that are linked to them."""
    own, other = _ends(block)
    totals = np.zeros(own.num_rows, np.int64)
    if own.num_rows and other.num_rows:
        a, b = _unit(own["embedding"].combine_chunks()), _unit(other["embedding"].combine_chunks())
        linked = (a @ b.T >= SIMILARITY) & (own["id"].to_numpy()[:, None] != other["id"].to_numpy())
        totals = linked @ other["copies"].to_numpy()
    return pa.table({"id": own["id"], "n": pa.array(totals, pa.int64())})


def _usable(vector: str) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_groups(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and their cosine is at
    least 0.98.  A vector that is null, empty, zero or has a null or non-finite
    component, or whose label is null, is linked with nothing, as are rows
    without vec_id; so are vectors of different lengths.  Rows that repeat a vec_id are one vector if
    they are equal.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "embedding_groups")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
    usable = _usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal hashes.
    exact = F.struct("label", F.size("embedding").alias("length"), F.xxhash64(F.transform("embedding", lambda x: x + 0.0)).alias("x"),
                     F.xxhash64(F.reverse(F.transform("embedding", lambda x: x + 0.0))).alias("y"))
    rows = work.store(rows.select("vec_id", "embedding", F.when(usable, exact).alias("same")))
    classes = work.store(rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"), F.first("embedding").alias("embedding")))
    largest = classes.groupBy("same.label").count().agg(F.max("count")).first()[0] or 0

    keys = _sort_keys(passes_needed(largest))("embedding").alias("keys")
    hashed = work.store(classes.select("id", "embedding", F.col("same.label").alias("label"), F.col("same.length").alias("length"), keys))
    placed = hashed.select("id", "embedding", "label", "length", F.posexplode("keys").alias("pass", "key"))
    groups = work.store(connected_components(neighbour_links(placed, work).unionByName(_dense_links(placed, int(telling_bits(largest)))), work))
    work.drop(hashed)

    size = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = classes.select("id", "copies", "embedding").join(groups, "id").join(size, "component")
    counted = _block_pairs(members).groupBy("component", "mine", "with").applyInArrow(_count_block, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))

    named = work.store(classes.select("same", "id", "copies").join(groups, "id", "left").join(counted, "id", "left").select(
        "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.select("vec_id", "same").join(named, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def vector_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return vector_groups(load(spark, tables_dir, "embeddings"))
