"""Word counts over document text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table


def words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per word: text split on the space character only, empty tokens dropped, no normalisation."""
    return docs.select(F.explode(F.split(F.col(text), " ")).alias("word")).filter(F.col("word") != "")


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every distinct word (case-sensitive), repeated documents included."""
    return words(docs, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_job(spark, tables_dir):
    return word_count(read_table(spark, tables_dir, "documents").select("text"))


# --- DuckDB statements of the same results, used by the tests ---------------

WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents) WHERE word <> '' GROUP BY word
"""
