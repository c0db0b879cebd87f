"""Web-log jobs: parsing with quarantine, trending URLs, URLs of a day, and search indexing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import windowed_top_n
from tidemark.session import new_work_dir
from tidemark.sinks.search_index import documents
from tidemark.sources.access_log import parse_access_log, unparsable_lines
from tidemark.sources.tables import read_table


def hot_urls(requests: DataFrame, size="10 minutes", slide="5 seconds", n: int = 3) -> DataFrame:
    """The ``n`` most-requested URLs per sliding window, ties by URL in code-point order.

    A 10 min window sliding by 5 s holds each request 120 times; requests are
    counted per 5 s pane first, and only URLs that can rank are copied into windows.
    """
    return windowed_top_n(requests.select("url", "ts"), "ts", ["url"], size, slide, n)


def urls_on_date(requests: DataFrame, date: str | dt.date = "2026-05-03") -> DataFrame:
    """URLs requested on one UTC date, duplicates kept."""
    d = dt.date.fromisoformat(date) if isinstance(date, str) else date
    return requests.filter(F.to_date("ts") == F.lit(d)).select("url")


def parse_access_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write parsed requests as a table and unparsable lines, raw, to quarantine; return the table."""
    work = new_work_dir(spark, "parse_access_log")
    lines = read_table(spark, tables_dir, "access_log")
    parse_access_log(lines).write.mode("overwrite").parquet(os.path.join(work, "requests"))
    unparsable_lines(lines).write.mode("overwrite").parquet(os.path.join(work, "quarantine"))
    return spark.read.parquet(os.path.join(work, "requests"))


def hot_urls_job(spark, tables_dir):
    return hot_urls(parse_access_log(read_table(spark, tables_dir, "access_log")))


def urls_on_date_job(spark, tables_dir):
    return urls_on_date(parse_access_log(read_table(spark, tables_dir, "access_log")))


def index_access_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one ``{"data": line}`` document per non-empty line and write them as bulk files.

    On a cluster with a search service, pass the same documents to
    ``sinks.search_index.index_documents`` with a client factory.
    """
    work = new_work_dir(spark, "index_access_logs")
    docs = documents(read_table(spark, tables_dir, "access_log"))
    docs.write.mode("overwrite").text(os.path.join(work, "bulk"))
    return spark.read.schema("value string").text(os.path.join(work, "bulk")).select(F.col("value").alias("body"))


# --- DuckDB statements of the same results, used by the tests ---------------

_PARSED_CTE = """p AS (SELECT string_split(line, ' ') AS f FROM access_log),
r AS (SELECT f[1] AS ip, f[2] AS "user", try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts, f[6] AS method, f[7] AS url
      FROM p WHERE len(f) >= 7 AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL)"""

PARSE_ACCESS_LOG_SQL = f"WITH {_PARSED_CTE} SELECT * FROM r"

HOT_URLS_SQL = f"""
WITH {_PARSED_CTE},
e AS (SELECT url, unnest(range(t - (t % 5000000) + 5000000, t - (t % 5000000) + 605000000, 5000000)) AS we
      FROM (SELECT url, epoch_us(ts) AS t FROM r)),
c AS (SELECT we, url, count(*) AS cnt FROM e GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, url) AS rk FROM c)
SELECT make_timestamp(we) AS window_end, CAST(rk AS INTEGER) AS rank, url, cnt AS count FROM k WHERE rk <= 3
"""

URLS_ON_DATE_SQL = f"WITH {_PARSED_CTE} SELECT url FROM r WHERE CAST(ts AS DATE) = DATE '2026-05-03'"

INDEX_ACCESS_LOGS_SQL = "SELECT CAST(json_object('data', line) AS VARCHAR) AS body FROM access_log WHERE line <> ''"
