"""File sinks: delimited text tables, sequence files and plain format writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator of the delimited export: the broken bar, U+00A6.
BROKEN_BAR = "¦"
# Microsecond text form of timestamps in delimited files, so a round trip is exact.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", **options) -> None:
    """Write in any built-in format; ``mode`` is ``errorifexists``, ``append``, ``overwrite`` or ``ignore``."""
    df.write.format(fmt).mode(mode).options(**options).save(path)


def create_delimited_table(spark: SparkSession, table: str, ddl: str, location: str, sep: str = BROKEN_BAR) -> str:
    """Create a catalog table over delimited text files at ``location``; returns the table name."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING csv "
        f"OPTIONS (sep '{sep}', timestampFormat '{TIMESTAMP_TEXT}', nullValue '', emptyValue '', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
        f"LOCATION '{location}'"
    )
    return table


def insert_delimited(spark: SparkSession, df: DataFrame, location: str, ddl: str, sep: str = BROKEN_BAR,
                     table: str | None = None) -> DataFrame:
    """Insert rows by position into a delimited-text table (one line per row, nulls as empty fields).

    Returns the table as read back from its files.
    """
    table = table or "delimited_" + uuid.uuid4().hex[:12]
    create_delimited_table(spark, table, ddl, location, sep)
    df.write.insertInto(table)
    return spark.table(table)


# Codes of characters that would end a field or line of a text file, and of the backslash that marks codes.
TEXT_CODES = {"\\": "\\s", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
# Stands for null; no encoded text equals it, since a backslash in a text becomes a code.
NULL_TEXT = "\\N"


def encode_text(c: Column) -> Column:
    """Text on one line and without tabs, reversible by ``decode_text``."""
    for char, code in TEXT_CODES.items():
        c = F.replace(c, F.lit(char), F.lit(code))
    return c


def decode_text(c: Column) -> Column:
    """The text that ``encode_text`` was given."""
    for char, code in reversed(TEXT_CODES.items()):
        c = F.replace(c, F.lit(code), F.lit(char))
    return c


def _coded(df: DataFrame, code: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(code(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in df.schema))


def export_csv(df: DataFrame, path: str, sep: str = ";") -> DataFrame:
    """Write CSV files with a header line and return them as read back; texts keep line breaks, quotes and outer spaces."""
    options = {"header": True, "sep": sep, "escape": '"', "nullValue": NULL_TEXT,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    _coded(df, encode_text).write.options(**options).csv(path)
    return _coded(df.sparkSession.read.schema(df.schema).options(**options).csv(path), decode_text)


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line and return the rows as read back."""
    df.write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def export_text(df: DataFrame, path: str) -> DataFrame:
    """Write one line of tab-separated fields per row and return the rows as read back."""
    fields = [F.coalesce(encode_text(F.col(c).cast("string")), F.lit(NULL_TEXT)) for c in df.columns]
    df.select(F.concat_ws("\t", *fields)).write.text(path)
    parts = df.sparkSession.read.text(path).select(F.split("value", "\t", -1).alias("p"))
    return parts.select(*(decode_text(F.nullif(F.col("p")[i], F.lit(NULL_TEXT))).cast(f.dataType).alias(f.name)
                          for i, f in enumerate(df.schema)))


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write (key, value) text pairs as Hadoop sequence files."""
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string"))
    pairs.rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read text key/value sequence files back as ``key, value``."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "key string, value string")
