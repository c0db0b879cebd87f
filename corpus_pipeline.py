"""Prepare a text corpus for training: filter, deduplicate, decontaminate, encode.

``run`` applies all stages to the ``documents`` table.  Each stage reads what
the one before has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import encode_documents
from tidemark.llm.decontamination import find_benchmark_text
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.quality import THRESHOLD, score_documents
from tidemark.llm.shared import Workspace, load, tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  Null and empty texts are scored as any other."""
    scored = score_documents(docs, load(spark, sf_dir, "labels"))
    return scored.where(F.col("quality_score") >= THRESHOLD).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have.

    A document with no words left goes.  What is left of any other stays, with
    its length updated: later documents may have lost lines that it still has.
    """
    kept = remove_repeated_lines(docs).where((F.col("n_words_removed") == 0) | (F.col("n_words_removed") < F.col("n_words")))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Where an id is missing or stands for several rows, its rows are told apart by
    their texts, so equal rows leave one and different texts all take part.
    """
    work = Workspace(spark, "distinct_documents")
    unclear = work.store(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("unclear")))
    keyed = docs.withColumn("_key", F.col("doc_id").cast("long"))
    if not unclear.isEmpty():
        same = F.col("doc_id").eqNullSafe(F.col("unclear"))
        by_text = docs.join(unclear, same, "left_semi").withColumn("_key", F.xxhash64("doc_id", "text")).dropDuplicates(["_key"])
        keyed = work.store(keyed.join(unclear, same, "left_anti").unionByName(by_text))
    copies = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text")).where(~F.col("kept")).select(F.col("doc_id").alias("_key"))
    return keyed.join(copies, "_key", "left_anti").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark text; null and empty texts have none."""
    return find_benchmark_text(docs, load(spark, sf_dir, "benchmark")).where("benchmark_hits.n_hit = 0").select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as packed token ids; null and empty texts have no ids."""
    encoded = encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("good_documents", good_documents),
    ("new_lines", new_lines),
    ("distinct_documents", distinct_documents),
    ("clean_documents", clean_documents),
    ("encoded_documents", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared folder and read again."""
    work = Workspace(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        before, docs = docs, work.store(stage(spark, docs, sf_dir))
        if i:
            work.drop(before)
    return docs
