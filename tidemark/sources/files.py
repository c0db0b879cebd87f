"""File, catalog, database and queue readers with declared schemas.

Text formats are read with an explicit schema (``FAILFAST`` by default, or
``PERMISSIVE`` with a corrupt-record column), so a malformed line is either an
error or a quarantined row, never a silent shift of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import id_list, sentinel_to_null, text_null

# Record layouts of headerless comma-separated inputs; ``ts`` is epoch seconds.
RECORD_SCHEMAS = {
    "sensor": "sensor_id string, ts bigint, level int",
    "user_behavior": "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint",
    "ad_click": "user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "login": "user_id bigint, ip string, event_type string, ts bigint",
    "order_event": "order_id bigint, event_type string, tx_id string, ts bigint",
    "receipt": "tx_id string, pay_channel string, ts bigint",
}

# Field order of the raw underscore-separated clickstream.
VISIT_ACTION_FIELDS = (
    "action_date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, order_category_ids string, "
    "order_product_ids string, pay_category_ids string, pay_product_ids string, city_id bigint"
)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file, glob or folder as ``value``."""
    return spark.read.text(path)


def scan_records(spark: SparkSession, path: str, kind_or_schema: str, sep: str = ",", mode: str = "FAILFAST") -> DataFrame:
    """Headerless delimited records to typed rows; an epoch-seconds ``ts`` becomes a timestamp."""
    schema = RECORD_SCHEMAS.get(kind_or_schema, kind_or_schema)
    df = spark.read.schema(schema).option("sep", sep).option("mode", mode).csv(path)
    if "ts" in df.columns and isinstance(df.schema["ts"].dataType, T.LongType):
        df = df.withColumn("ts", F.timestamp_seconds("ts"))
    return df


def scan_visit_actions(spark: SparkSession, path: str, sep: str = "_") -> DataFrame:
    """The raw clickstream text: sentinels to nulls and id lists to arrays, at the scan."""
    raw = spark.read.schema(VISIT_ACTION_FIELDS).option("sep", sep).option("mode", "FAILFAST").csv(path)
    return raw.select(
        "action_date", "user_id", "session_id", "page_id", "action_time",
        text_null("search_keyword").alias("search_keyword"),
        sentinel_to_null("click_category_id").alias("click_category_id"),
        sentinel_to_null("click_product_id").alias("click_product_id"),
        *[id_list(c).alias(c) for c in ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")],
        "city_id",
    )


def scan_json(spark: SparkSession, path: str, schema: str | None = None, corrupt_column: str | None = None) -> DataFrame:
    """One JSON object per line; with ``corrupt_column`` malformed lines are kept there instead of failing."""
    r = spark.read
    if schema:
        if corrupt_column:
            schema = f"{schema}, {corrupt_column} string"
        r = r.schema(schema)
    if corrupt_column:
        r = r.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return r.json(path)


def sql_on_path(spark: SparkSession, fmt: str, path: str, query: str = "SELECT * FROM {src}") -> DataFrame:
    """Query files in place, without registering them: ``{src}`` stands for ``fmt.`path```."""
    return spark.sql(query.format(src=f"{fmt}.`{path}`"))


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Read a database table; a numeric ``partition_column`` splits the read into parallel ranges."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket (for demonstrations; it is not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Message values of a topic as text, with their offsets (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("offset").alias("offset_id"), F.col("value").cast("string").alias("payload"))


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register a table or stream as a temporary view and run SQL over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def list_databases(spark: SparkSession) -> list[str]:
    """Names of the catalog's databases."""
    return [d.name for d in spark.catalog.listDatabases()]
