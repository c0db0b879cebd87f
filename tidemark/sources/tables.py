"""Declared schemas of the event tables and their batch and stream readers.

Every table is one Parquet file (or folder) named ``<table>.parquet`` inside a
base folder.  Reading with the declared schema keeps column pruning and filter
pushdown at the scan, and reads stored wall-clock times as UTC instants.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import use_utc

SCHEMAS: dict[str, str] = {
    # one user action on an item: pv, cart, fav or buy
    "user_behavior": "user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp",
    # one raw web server log line
    "access_log": "line string",
    # one ad click
    "ad_clicks": "user_id bigint, ad_id bigint, province string, city string, ts timestamp",
    # one login attempt, success or fail
    "login_log": "user_id bigint, ip string, event_type string, ts timestamp",
    # order lifecycle events, create or pay
    "order_log": "order_id bigint, event_type string, tx_id string, ts timestamp",
    # payment provider receipts
    "receipt_log": "tx_id string, pay_channel string, ts timestamp",
    # water-level readings from two feeds
    "sensor_readings": "reading_id bigint, feed string, sensor_id string, ts timestamp, level int",
    # raw shop clickstream with -1 and 'null' sentinels
    "visit_actions": (
        "action_date string, user_id bigint, session_id string, page_id bigint, action_time string, "
        "search_keyword string, click_category_id bigint, click_product_id bigint, "
        "order_category_ids string, order_product_ids string, pay_category_ids string, "
        "pay_product_ids string, city_id bigint"
    ),
    "product_info": "product_id bigint, product_name string, extend_info string",
    "city_info": "city_id bigint, city_name string, area string",
    # JSON app logs as received from a queue
    "app_log": "offset_id bigint, payload string",
    # app marketing actions, epoch milliseconds
    "market_actions": "user_id bigint, behavior string, channel string, ts_ms bigint",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp, o_orderpriority string"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp"
    ),
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of one table: every file that appears under its path is a new arrival.

    ``base/<name>.parquet`` may be a folder of files (a landing folder) or a
    single file; a single file is read through its parent folder with a name
    filter, since the file source watches folders.
    """
    use_utc(spark)
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or ("://" in path and not path.startswith("file:")):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
