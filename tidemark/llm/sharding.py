"""Shards of nearly equal bytes by a k-d tree over document metadata.

The tree splits a set of documents at the weighted median (by bytes) along the
metadata dimension in which it is widest, again and again, until each leaf has
the target size.  Documents that agree in that dimension are ordered by their
text and then their id, so copies stay together unless a cut has to go through
them, and even a single source or text with most of the bytes is split.

Medians are found by Spark from sums of bytes per key prefix, all nodes of a
level at once; only one row per node reaches the driver.  The finished tree is
a column expression, so assigning shards moves no data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import Workspace, load

#: Bytes counted for a document besides its text.
ROW_BYTES = 16
#: Rows of a shard that one task numbers.
NUMBERED_ROWS = 200_000

DIMENSIONS = ("lang", "source", "length")
#: Widths in bits of the sort key's four digits: the dimension, the text's checksum in two halves, the id.
DIGITS = (15, 16, 16, 16)


def document_bytes() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")


def text_checksum() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


def _place(name: str) -> Column:
    """A document's place, 0 to 32767, in a dimension; a null value has a place of its own."""
    if name == "length":
        return F.least(F.log2(F.col("size").cast("double")) * 800, F.lit(32767)).cast("long")
    return F.pmod(F.xxhash64(F.lit(name), F.col(name)), F.lit(32768))


def with_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with a sort key per dimension: place, then text, then id."""
    by_id = F.pmod(F.xxhash64("doc_id"), F.lit(65536))
    return rows.withColumns({f"by_{d}": F.shiftleft(_place(d), 48) + F.shiftleft(F.col("text_crc32"), 16) + by_id
                             for d in DIMENSIONS})


@dataclass
class Node:
    """A set of documents that becomes ``shards`` shards, numbered from ``first``."""

    first: int
    shards: int
    dimension: str | None = None
    cut: int = 0
    low: Node | None = None
    high: Node | None = None

    def expression(self) -> Column:
        if self.low is None or self.high is None:
            return F.lit(self.first)
        return F.when(F.col(f"by_{self.dimension}") <= F.lit(self.cut), self.low.expression()).otherwise(self.high.expression())


def _medians(rows: DataFrame, nodes: dict[int, Node], targets: dict[int, float]) -> dict[int, int]:
    """For each node the smallest key up to which its documents hold the target bytes."""
    key = F.lit(None).cast("long")
    for first, node in nodes.items():
        key = F.when(F.col("node") == first, F.col(f"by_{node.dimension}")).otherwise(key)
    keyed = rows.select("node", "size", key.alias("key")).where(F.col("node").isin(*nodes))
    found, left = dict.fromkeys(nodes, 0), dict(targets)
    bits = sum(DIGITS)
    for width in DIGITS:
        bits -= width
        prefix, missing = F.lit(None).cast("long"), F.lit(None).cast("double")
        for first in nodes:
            prefix = F.when(F.col("node") == first, F.lit(found[first])).otherwise(prefix)
            missing = F.when(F.col("node") == first, F.lit(float(left[first]))).otherwise(missing)
        digit = F.shiftright("key", bits)
        sums = (keyed.where(F.shiftright(digit, width) == prefix).groupBy("node", digit.alias("digit"))
                .agg(F.sum("size").alias("bytes")))
        up_to = F.sum("bytes").over(Window.partitionBy("node").orderBy("digit"))
        reached = (sums.withColumn("up_to", up_to).where(F.col("up_to") >= missing).groupBy("node")
                   .agg(F.min_by(F.struct("digit", "bytes", "up_to"), "digit").alias("m")).collect())
        for r in reached:
            found[r.node] = r.m.digit
            left[r.node] -= r.m.up_to - r.m.bytes
    return found


def build_tree(rows: DataFrame, shards: int) -> Node:
    """The tree for measured ``rows``."""
    root = Node(0, shards)
    level = {0: root} if shards > 1 else {}
    while level:
        here = rows.withColumn("node", root.expression())
        place = {d: F.shiftright(f"by_{d}", 48) for d in DIMENSIONS}
        width = [(F.max(p) - F.min(p)).alias(d) for d, p in place.items()]
        found = {r.node: r for r in here.groupBy("node").agg(F.sum("size").alias("bytes"), *width).collect()}
        targets = {}
        for first, node in level.items():
            node.dimension = max(DIMENSIONS, key=lambda d: found[first][d] if first in found else 0)
            targets[first] = found[first].bytes * (node.shards // 2) / node.shards if first in found else 0
        cuts = _medians(here, level, targets)
        for first, node in level.items():
            half = node.shards // 2
            node.cut, node.low, node.high = cuts[first], Node(first, half), Node(first + half, node.shards - half)
        level = {n.first: n for node in level.values() for n in (node.low, node.high) if n.shards > 1}
    return root


def number_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2 ... within each shard, counted by several tasks where a shard is large."""
    counts = rows.groupBy("shard").count()
    largest = counts.agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 + largest // NUMBERED_ROWS))
    rows = rows.withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("within", within).join(offsets, ["shard", "part"])
            .withColumn("slot", F.col("offset") + F.col("within") - 1).drop("part", "within", "offset"))


def measure(docs: DataFrame, *more: Column) -> DataFrame:
    """What sharding needs to know of each document, and the columns ``more``."""
    sized = docs.select("doc_id", "lang", "source", document_bytes().alias("size"), text_checksum().alias("text_crc32"), *more)
    return with_keys(sized).drop("lang", "source")


def write_shards(docs: DataFrame, path: str, shards: int) -> Node:
    """Write ``docs`` (doc_id, text, lang, source, and more) to ``path/shard=N`` folders of nearly equal bytes.

    Null texts have no bytes of their own; null languages and sources are
    values like any other; repeated rows are all written.  An empty table
    gives an empty folder.
    """
    tree = build_tree(Workspace(docs.sparkSession, "sharding").store(measure(docs)), shards)
    whole = measure(docs, F.struct(*docs.columns).alias("doc"))
    placed = whole.select("doc", tree.expression().alias("shard"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"]
    placed.select(*kept, "shard").write.partitionBy("shard").parquet(path)
    return tree


def sharded_documents_job(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's size, text checksum, shard and place in the shard."""
    rows = Workspace(spark, "sharding").store(measure(load(spark, tables_dir, "documents")))
    placed = rows.select("doc_id", "size", "text_crc32", build_tree(rows, shards).expression().alias("shard"))
    return number_rows(placed).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
