"""What each text filter removes, for every order in which a set of filters can be applied.

Filters overlap: a document that one removes would often have been removed by
another.  Every document is reduced to a mask of the filters it fails, and
documents of a part (say, a language) with equal masks are one cell.  A
recursive query then extends orders by one unused filter at a time and reads
each step's figures from the cells, so the corpus is read once, however many orders there are.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import Workspace, load

#: n filters have n! orders, and all of them are in the result.
MOST_FILTERS = 7

ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Extends every order by each filter not yet in it.  ``applied`` holds the bits of an order's filters.
ORDERS = """
WITH RECURSIVE orders(part, filter_order, step, applied, totals) AS (
  SELECT part, '', 0, 0, CAST(NULL AS {totals}) FROM {cells}
  UNION ALL
  SELECT o.part, concat(o.filter_order, f.letter), o.step + 1, o.applied | f.bit,
         aggregate(c.cells, CAST({zeros} AS {totals}), (t, x) -> CAST({sums} AS {totals}))
  FROM orders o JOIN {cells} c ON c.part = o.part LATERAL VIEW inline({filters}) f AS letter, bit
  WHERE o.applied & f.bit = 0
)
SELECT part, filter_order, step, totals.* FROM orders WHERE step > 0
"""

WORD_GAP = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def audit_filters(docs: DataFrame, filters: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """``(part, filter_order, step, kept, removed, redundant, unique_fails, *losses, shapley)`` for all orders of ``filters``.

    ``filters`` maps a letter to the condition under which a document of
    ``docs`` is removed; a null condition removes nothing.  ``losses`` names
    conditions whose documents are counted where they are removed.  A row
    tells what the last of the first ``step`` filters of an order does within
    a part (null: the empty string): documents ``kept`` after it, ``removed`` by it, ``redundant`` ones that
    fail it but had been removed before, and ``unique_fails``, which fail no
    other filter.  ``shapley`` is the sum of what that filter removes over all
    orders.  Repeated rows count each.  Without documents there are no rows.
    """
    letters = list(filters)
    if not letters or len(letters) > MOST_FILTERS or not all(len(letter) == 1 and letter.isalpha() for letter in letters):
        raise ValueError(f"name 1 to {MOST_FILTERS} filters by single letters")
    work = Workspace(docs.sparkSession, "filter_audit")
    mask = reduce(add, (F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())))
    marked = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                         *(F.coalesce(lost, F.lit(False)).alias(name) for name, lost in losses.items()))
    counted = marked.groupBy("part", "mask").agg(F.count("*").alias("docs"), *(F.count_if(F.col(name)).alias(name) for name in losses))
    # A part has at most one cell for each mask.
    cells = work.store(counted.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", *losses)).alias("cells")))
    spark = docs.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the rows of the recursion grow with the parts alone
    try:
        steps = work.store(_extend_orders(cells, letters, list(losses)))
    finally:
        spark.conf.set(ROW_LIMIT, limit)

    each = F.explode(F.sequence(F.lit(1), F.lit(len(letters))))
    whole = steps.where(F.col("step") == len(letters)).select("part", F.col("filter_order").alias("whole"), each.alias("n"))
    every = whole.withColumn("filter_order", F.substring("whole", F.lit(1), F.col("n"))).join(steps, ["part", "filter_order"])
    every = every.withColumn("letter", F.substring("filter_order", -1, 1))
    shares = every.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return every.join(shares, ["part", "letter"]).select(
        "part", F.col("whole").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley")


def _extend_orders(cells: DataFrame, letters: list[str], losses: list[str]) -> DataFrame:
    """Figures of every order's last step, for orders of any length."""
    filters = "array(" + ", ".join(f"struct('{letter}', {1 << i})" for i, letter in enumerate(letters)) + ")"
    free, fails = "x.mask & o.applied = 0", "x.mask & f.bit <> 0"
    sums = {"kept": ("docs", "x.mask & (o.applied | f.bit) = 0"), "removed": ("docs", f"{free} AND {fails}"),
            "redundant": ("docs", f"NOT {free} AND {fails}"), "unique_fails": ("docs", "x.mask = f.bit"),
            **{name: (name, f"{free} AND {fails}") for name in losses}}
    struct = lambda value: "named_struct(" + ", ".join(f"'{name}', {value(name, *of)}" for name, of in sums.items()) + ")"
    sql = ORDERS.format(cells="{cells}", filters=filters, totals="STRUCT<" + ", ".join(f"{name}: BIGINT" for name in sums) + ">",
                        zeros=struct(lambda *_: "0"), sums=struct(lambda name, count, where: f"t.{name} + IF({where}, x.{count}, 0)"))
    return cells.sparkSession.sql(sql, cells=cells)


def repeats_earlier_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, digest, ...) with ``repeated``: whether a smaller doc_id has the same digest."""
    firsts = docs.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return docs.join(firsts, "digest", "left").withColumn("repeated", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))).drop("first")


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filters in all 120 orders, by language.

    They remove short documents (A), those that repeat their words (B), shout
    (C), hold symbols of code or tables (D), or copy the text of an earlier document (E).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda word: word != "")
    docs = load(spark, tables_dir, "documents").select("doc_id", "lang", text.alias("text"), words.alias("words"))
    n = F.size("words")
    capitals = F.length("text") - F.length(F.translate("text", CAPITALS, ""))
    read = docs.select("doc_id", "lang", F.sha2("text", 256).alias("digest"), (n < 200).alias("A"),
                       (100 * F.size(F.array_distinct("words")) < 50 * n).alias("B"), (100 * capitals > 3 * F.length("text")).alias("C"),
                       F.col("text").rlike("[#$%&*|]").alias("D"))
    read = repeats_earlier_text(Workspace(spark, "filter_audit").store(read))
    labels = load(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    filters = {letter: F.col(letter) for letter in "ABCD"} | {"E": F.col("repeated")}
    return audit_filters(read.join(labels, "doc_id", "left"), filters, F.col("lang"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
