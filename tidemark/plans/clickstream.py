"""Shop clickstream jobs: category rankings, page conversion, dwell time and regional best sellers.

Raw clickstream rows mark missing ids with ``-1`` and missing text with the
word ``null``; id lists are comma-joined.  ``clean_actions`` turns them into
nulls and ``array<bigint>`` once, at the scan.  A session's rows are ordered
by ``action_time`` text, then ``page_id``; ordered steps are chunked per
session and hour of ``action_time`` (see ``operators.sequences``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import id_list, parse_time, sentinel_to_null, text_null
from tidemark.operators.joins import broadcast_lookup, semi_join
from tidemark.operators.sequences import with_previous
from tidemark.operators.windows import rank_top, top_n
from tidemark.session import new_work_dir
from tidemark.sinks.files import export_csv, export_json, export_text
from tidemark.sources.tables import read_table

ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Default label of the remainder in the city-share remark ("others:").
OTHERS_LABEL = "其他："


def clean_actions(raw: DataFrame) -> DataFrame:
    """Sentinels to nulls, id lists to arrays, ``action_ts`` parsed from ``action_time`` (UTC)."""
    return raw.select(
        "action_date", "user_id", "session_id", "page_id", "action_time",
        parse_time("action_time", ACTION_TIME_FORMAT).alias("action_ts"),
        text_null("search_keyword").alias("search_keyword"),
        sentinel_to_null("click_category_id").alias("click_category_id"),
        sentinel_to_null("click_product_id").alias("click_product_id"),
        id_list("order_category_ids").alias("order_category_ids"),
        id_list("order_product_ids").alias("order_product_ids"),
        id_list("pay_category_ids").alias("pay_category_ids"),
        id_list("pay_product_ids").alias("pay_product_ids"),
        "city_id",
    )


# --- categories ---------------------------------------------------------

def category_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category in one pass.

    A row is a click if it has a click category, else an order if it has order
    categories, else a payment; orders and payments count list occurrences.
    """
    a = clean_actions(actions)
    as_click = F.array(F.struct(F.col("click_category_id").alias("c"), F.lit(0).alias("k")))
    as_list = lambda col, k: F.transform(col, lambda x: F.struct(x.alias("c"), F.lit(k).alias("k")))
    events = (F.when(F.col("click_category_id").isNotNull(), as_click)
              .when(F.col("order_category_ids").isNotNull(), as_list(F.col("order_category_ids"), 1))
              .when(F.col("pay_category_ids").isNotNull(), as_list(F.col("pay_category_ids"), 2)))
    e = a.select(F.explode(events).alias("e")).select(F.col("e.c").alias("category_id"), F.col("e.k").alias("k"))
    return e.filter(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count_if(F.col("k") == 0).alias("click_count"),
        F.count_if(F.col("k") == 1).alias("order_count"),
        F.count_if(F.col("k") == 2).alias("pay_count"),
    )


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with most clicks, then orders, then payments; ties by category id."""
    from pyspark.sql import Window

    order = [F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(), F.col("category_id")]
    best = category_action_counts(actions).orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "category_id", "click_count", "order_count", "pay_count")


def top_sessions_per_category(actions: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """For each of the ``n`` top categories, the ``k`` sessions that clicked it most (ties by session id)."""
    cats = top_categories(actions, n).select(F.col("category_id").alias("click_category_id"))
    clicks = semi_join(clean_actions(actions).select("click_category_id", "session_id"), cats, "click_category_id",
                       bounded=True)
    counts = clicks.groupBy("click_category_id", "session_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n(counts, "click_category_id", [F.col("clicks").desc(), F.col("session_id")], k)
    return ranked.select(F.col("click_category_id").alias("category_id"), F.col("rank").cast("int").alias("rank"),
                         "session_id", "clicks")


def visit_category_events(actions: DataFrame) -> DataFrame:
    """One row per category touched by a click, an order or a payment (lists flattened)."""
    a = clean_actions(actions)
    tagged = lambda col, kind: F.transform(F.coalesce(col, F.array().cast("array<bigint>")),
                                           lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("category_id")))
    click = F.when(F.col("click_category_id").isNotNull(),
                   F.array(F.struct(F.lit("click").alias("kind"), F.col("click_category_id").alias("category_id")))
                   ).otherwise(F.array().cast("array<struct<kind:string,category_id:bigint>>"))
    ev = F.concat(click, tagged(F.col("order_category_ids"), "order"), tagged(F.col("pay_category_ids"), "pay"))
    return a.select("session_id", "action_time", F.explode(ev).alias("e")).select(
        "session_id", "action_time", "e.kind", "e.category_id")


# --- page flow --------------------------------------------------------------

def _with_previous_page(actions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ["page_id"] + (extra or [])
    rows = actions.select("session_id", "action_time", "page_id")
    return with_previous(rows, "session_id", "action_time", ["action_time", "page_id"], cols,
                         chunk=F.substring("action_time", 1, 13))


def page_conversion(actions: DataFrame, steps: list[tuple[int, int]] | None = None) -> DataFrame:
    """Share of visits to a page that move directly to another page within the session.

    ``moves(A, B)`` counts adjacent (A, B) rows in session order; ``visits(A)``
    counts all rows of page A, session-ending ones included.  ``steps`` keeps
    only the given (from, to) pairs, after pairing over the full data.
    """
    prev = _with_previous_page(actions)
    moves = prev.filter(F.col("prev_page_id").isNotNull()).groupBy(
        F.col("prev_page_id").alias("from_page"), F.col("page_id").alias("to_page")).agg(F.count(F.lit(1)).alias("moves"))
    if steps:
        cond = None
        for a, b in steps:
            c = (F.col("from_page") == a) & (F.col("to_page") == b)
            cond = c if cond is None else cond | c
        moves = moves.filter(cond)
    visits = actions.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("visits"))
    j = moves.join(visits, "from_page")
    return j.select("from_page", "to_page", "moves", "visits", (F.col("moves") / F.col("visits")).alias("rate"))


def path_conversion(actions: DataFrame, path: list[int] | None = None) -> DataFrame:
    """Conversion along the consecutive steps of a page path (default pages 1 to 7)."""
    path = path or [1, 2, 3, 4, 5, 6, 7]
    return page_conversion(actions, list(zip(path[:-1], path[1:])))


def page_dwell_time(actions: DataFrame) -> DataFrame:
    """Total, count and truncated mean of milliseconds on a page before the session's next action."""
    prev = with_previous(
        actions.select("session_id", "action_time", "page_id",
                       F.unix_millis(parse_time("action_time", ACTION_TIME_FORMAT)).alias("_ms")),
        "session_id", "action_time", ["action_time", "page_id"], ["page_id", "_ms"],
        chunk=F.substring("action_time", 1, 13))
    d = prev.filter(F.col("prev_page_id").isNotNull()).select(
        F.col("prev_page_id").alias("page_id"), (F.col("_ms") - F.col("prev__ms")).alias("_d"))
    out = d.groupBy("page_id").agg(F.sum("_d").cast("bigint").alias("total_ms"), F.count(F.lit(1)).alias("visits"))
    return out.select("page_id", "total_ms", "visits", (F.col("total_ms") / F.col("visits")).cast("bigint").alias("mean_ms"))


# --- products ---------------------------------------------------------------

def product_clicks(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per city and product, with city name, area and product name; unknown cities and products drop out.

    Clicks are counted before the joins, so these see one row per city and product.
    """
    clicks = clean_actions(actions).filter(F.col("click_product_id").isNotNull()).select(
        "city_id", F.col("click_product_id").alias("product_id")).groupBy("city_id", "product_id").agg(F.count("*").alias("clicks"))
    j = clicks.join(cities.select("city_id", "city_name", "area"), "city_id")
    return j.join(products.select("product_id", "product_name"), "product_id")


def top_products_per_area(actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Product names with ``rank() <= n`` by clicks in each area; ties can give more than ``n`` rows."""
    counts = product_clicks(actions, cities, products).groupBy("area", "product_name").agg(F.sum("clicks").alias("clicks"))
    ranked = rank_top(counts, "area", [F.col("clicks").desc()], n)
    return ranked.select("area", "product_name", "clicks", F.col("rank").cast("int").alias("rank"))


def city_remark(city_counts: DataFrame, group: list[str], top: int = 2, label: str = OTHERS_LABEL) -> DataFrame:
    """Remark per group: the ``top`` cities by clicks with floored shares, then the rest.

    ``city_counts`` holds ``<group>, city_name, clicks``.  Output like
    ``A 21%,B 13%,<label>66%``; the remainder is always appended.
    """
    totals = city_counts.groupBy(*group).agg(F.sum("clicks").alias("_total"))
    best = top_n(city_counts, group, [F.col("clicks").desc(), F.col("city_name")], top, rank_col="_r")
    shares = best.join(totals, group).withColumn("_p", F.floor(F.col("clicks") * 100 / F.col("_total")).cast("bigint"))
    parts = shares.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("_r", F.format_string("%s %d%%", F.col("city_name"), F.col("_p")).alias("_t")))).alias("_parts"),
        F.sum("_p").alias("_sum"))
    remark = F.concat(F.concat_ws(",", F.transform("_parts", lambda x: x["_t"])), F.lit("," + label),
                      (F.lit(100) - F.col("_sum")).cast("string"), F.lit("%"))
    return parts.select(*group, remark.alias("remark"))


def top_products_with_city_share(actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3,
                                 label: str = OTHERS_LABEL) -> DataFrame:
    """``top_products_per_area`` with a remark of the two leading cities' shares and the rest."""
    clicks = product_clicks(actions, cities, products)
    per_city = clicks.groupBy("area", "product_name", "city_name").agg(F.sum("clicks").alias("clicks"))
    counts = per_city.groupBy("area", "product_name").agg(F.sum("clicks").alias("clicks"))
    ranked = rank_top(counts, "area", [F.col("clicks").desc()], n)
    remarks = city_remark(per_city.join(ranked.select("area", "product_name"), ["area", "product_name"], "left_semi"),
                          ["area", "product_name"], label=label)
    return ranked.join(remarks, ["area", "product_name"]).select(
        "area", "product_name", F.col("clicks").cast("bigint").alias("clicks"), F.col("rank").cast("int").alias("rank"), "remark")


def product_click_counts_all(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with its number of clicks, zero included."""
    counts = clean_actions(actions).filter(F.col("click_product_id").isNotNull()).groupBy(
        F.col("click_product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("clicks"))
    j = products.select("product_id", "product_name").join(counts, "product_id", "left")
    return j.select("product_id", "product_name", F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"))


def product_status_lookup(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Product clicks with the product's status flag; 0 when unknown. The last duplicate product row wins."""
    dim = products.select("product_id", F.monotonically_increasing_id().alias("_seq"),
                          F.get_json_object("extend_info", "$.product_status").try_cast("int").alias("product_status"))
    clicks = actions.filter(F.col("click_product_id") != -1).select("session_id", "action_time", "click_product_id")
    out = broadcast_lookup(clicks.withColumnRenamed("click_product_id", "product_id"), dim, "product_id",
                           "product_status", seq="_seq", default=0)
    return out.select("session_id", "action_time", F.col("product_id").alias("click_product_id"),
                      F.col("product_status").cast("int").alias("product_status"))


# --- ingestion ------------------------------------------------------------

INGESTED_SCHEMA = (
    "action_date date, user_id bigint, session_id string, page_id bigint, action_ts timestamp, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids array<bigint>, order_product_ids array<bigint>, pay_category_ids array<bigint>, "
    "pay_product_ids array<bigint>, city_id bigint"
)


def ingest_visit_actions(spark: SparkSession, actions: DataFrame, table: str, location: str, quarantine_dir: str) -> DataFrame:
    """Create a typed catalog table, load the parsable rows into it, and quarantine the rest.

    Returns the catalog table.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({INGESTED_SCHEMA}) USING parquet LOCATION '{location}'")
    a = clean_actions(actions)
    date = F.col("action_date").try_cast("date")
    good = a.filter(F.col("action_ts").isNotNull() & date.isNotNull()).select(
        date.alias("action_date"), "user_id", "session_id", "page_id", "action_ts",
        "search_keyword", "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
        "pay_category_ids", "pay_product_ids", "city_id")
    good.write.insertInto(table, overwrite=True)
    reason = F.when(parse_time("action_time", ACTION_TIME_FORMAT).isNull(), "unparsable action_time").when(
        date.isNull(), "unparsable action_date")
    actions.withColumn("reason", reason).filter(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_dir)
    return spark.table(table)


def daily_session_funnel(actions: DataFrame) -> DataFrame:
    """Sessions per day, and how many went from a click to an order to a payment.

    A session's day is that of its earliest row.  An order counts from the
    session's first click on, a payment from the first such order on.  Each step
    is a minimum per session, aggregated before the shuffle, so a session of any length is split.
    """
    a = clean_actions(actions).filter(F.col("action_ts").isNotNull())
    kind = (F.when(F.col("click_category_id").isNotNull(), "click").when(F.col("order_category_ids").isNotNull(), "order")
            .when(F.col("pay_category_ids").isNotNull(), "pay"))
    rows = a.select("session_id", "action_ts", kind.alias("kind"))
    sessions = rows.groupBy("session_id").agg(
        F.min("action_ts").alias("start"), F.min(F.when(F.col("kind") == "click", F.col("action_ts"))).alias("click_ts"))

    def after(step: str, before: DataFrame, since: str) -> DataFrame:
        later = rows.filter(F.col("kind") == step).join(before, "session_id").filter(F.col("action_ts") >= F.col(since))
        return later.groupBy("session_id").agg(F.min("action_ts").alias(f"{step}_ts"))

    ordered = after("order", sessions.select("session_id", "click_ts"), "click_ts")
    paid = after("pay", ordered, "order_ts")
    steps = sessions.join(ordered, "session_id", "left").join(paid, "session_id", "left")
    days = steps.groupBy(F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("click_ts").alias("clicked"), F.count("order_ts").alias("ordered"),
        F.count("pay_ts").alias("paid"))
    return days.select("*", F.try_divide("ordered", "clicked").alias("order_rate"), F.try_divide("paid", "ordered").alias("pay_rate"))


# --- jobs over a tables folder -------------------------------------------

def _actions(spark, tables_dir):
    return read_table(spark, tables_dir, "visit_actions")


def category_action_counts_job(spark, tables_dir):
    return category_action_counts(_actions(spark, tables_dir))


def top_categories_job(spark, tables_dir):
    return top_categories(_actions(spark, tables_dir))


def top_sessions_per_category_job(spark, tables_dir):
    return top_sessions_per_category(_actions(spark, tables_dir))


def visit_category_events_job(spark, tables_dir):
    return visit_category_events(_actions(spark, tables_dir))


def page_conversion_job(spark, tables_dir):
    return page_conversion(_actions(spark, tables_dir))


def path_conversion_job(spark, tables_dir):
    return path_conversion(_actions(spark, tables_dir))


def page_dwell_time_job(spark, tables_dir):
    return page_dwell_time(_actions(spark, tables_dir))


def top_products_per_area_job(spark, tables_dir):
    return top_products_per_area(_actions(spark, tables_dir), read_table(spark, tables_dir, "city_info"),
                                 read_table(spark, tables_dir, "product_info"))


def top_products_with_city_share_job(spark, tables_dir):
    return top_products_with_city_share(_actions(spark, tables_dir), read_table(spark, tables_dir, "city_info"),
                                        read_table(spark, tables_dir, "product_info"))


def product_click_counts_all_job(spark, tables_dir):
    return product_click_counts_all(_actions(spark, tables_dir), read_table(spark, tables_dir, "product_info"))


def product_status_lookup_job(spark, tables_dir):
    return product_status_lookup(_actions(spark, tables_dir), read_table(spark, tables_dir, "product_info"))


def ingest_visit_actions_job(spark, tables_dir):
    work = new_work_dir(spark, "ingest_visit_actions")
    table = "visit_actions_" + uuid.uuid4().hex[:12]
    return ingest_visit_actions(spark, _actions(spark, tables_dir), table, os.path.join(work, "table"),
                                os.path.join(work, "quarantine"))


def daily_session_funnel_job(spark, tables_dir):
    return daily_session_funnel(_actions(spark, tables_dir))


def product_export_formats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the products as CSV, JSON and text; return what each format's files hold."""
    work = new_work_dir(spark, "product_export_formats")
    products = read_table(spark, tables_dir, "product_info")
    csv, json, text = (export(products, os.path.join(work, name)).select(F.lit(name).alias("format"), "*")
                       for name, export in (("csv", export_csv), ("json", export_json), ("text", export_text)))
    return csv.unionByName(json).unionByName(text)


# --- DuckDB statements of the same results, used by the tests ---------------

_CLEAN_CTE = """a AS (
  SELECT session_id, action_time, page_id, city_id,
         nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
         CASE WHEN order_category_ids = 'null' THEN NULL ELSE list_transform(string_split(order_category_ids, ','), lambda x: TRY_CAST(x AS BIGINT)) END AS oc,
         CASE WHEN pay_category_ids = 'null' THEN NULL ELSE list_transform(string_split(pay_category_ids, ','), lambda x: TRY_CAST(x AS BIGINT)) END AS pc
  FROM visit_actions)"""

_COUNTS_CTE = f"""{_CLEAN_CTE},
e AS (SELECT click_category_id AS c, 0 AS k FROM a WHERE click_category_id IS NOT NULL
      UNION ALL SELECT unnest(oc), 1 FROM a WHERE click_category_id IS NULL AND oc IS NOT NULL
      UNION ALL SELECT unnest(pc), 2 FROM a WHERE click_category_id IS NULL AND oc IS NULL AND pc IS NOT NULL),
cnt AS (SELECT c AS category_id, count(*) FILTER (WHERE k = 0) AS click_count, count(*) FILTER (WHERE k = 1) AS order_count,
        count(*) FILTER (WHERE k = 2) AS pay_count FROM e WHERE c IS NOT NULL GROUP BY c)"""

CATEGORY_ACTION_COUNTS_SQL = f"WITH {_COUNTS_CTE} SELECT * FROM cnt"

TOP_CATEGORIES_SQL = f"""
WITH {_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM cnt ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
"""

TOP_SESSIONS_PER_CATEGORY_SQL = f"""
WITH {_COUNTS_CTE},
t AS (SELECT category_id FROM cnt ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
s AS (SELECT click_category_id AS category_id, session_id, count(*) AS clicks FROM a
      WHERE click_category_id IN (SELECT category_id FROM t) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rk FROM s)
SELECT category_id, CAST(rk AS INTEGER) AS rank, session_id, clicks FROM r WHERE rk <= 10
"""

VISIT_CATEGORY_EVENTS_SQL = f"""
WITH {_CLEAN_CTE}
SELECT session_id, action_time, 'click' AS kind, click_category_id AS category_id FROM a WHERE click_category_id IS NOT NULL
UNION ALL SELECT session_id, action_time, 'order', unnest(oc) FROM a WHERE oc IS NOT NULL
UNION ALL SELECT session_id, action_time, 'pay', unnest(pc) FROM a WHERE pc IS NOT NULL
"""

_MOVES_CTE = """l AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt FROM visit_actions),
m AS (SELECT page_id AS from_page, nxt AS to_page, count(*) AS moves FROM l WHERE nxt IS NOT NULL GROUP BY ALL),
v AS (SELECT page_id AS from_page, count(*) AS visits FROM visit_actions GROUP BY ALL)"""

PAGE_CONVERSION_SQL = f"""
WITH {_MOVES_CTE}
SELECT from_page, to_page, moves, visits, moves / visits AS rate FROM m JOIN v USING (from_page)
"""

PATH_CONVERSION_SQL = f"""
WITH {_MOVES_CTE}
SELECT from_page, to_page, moves, visits, moves / visits AS rate FROM m JOIN v USING (from_page)
WHERE to_page = from_page + 1 AND from_page BETWEEN 1 AND 6
"""

PAGE_DWELL_TIME_SQL = """
WITH l AS (SELECT page_id, epoch_ms(lead(strptime(action_time, '%Y-%m-%d %H:%M:%S')) OVER w)
                        - epoch_ms(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS d
           FROM visit_actions WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id))
SELECT page_id, CAST(sum(d) AS BIGINT) AS total_ms, count(*) AS visits, CAST(trunc(sum(d) / count(*)) AS BIGINT) AS mean_ms
FROM l WHERE d IS NOT NULL GROUP BY page_id
"""

_PRODUCT_CLICKS_CTE = """k AS (SELECT c.area, c.city_name, p.product_name FROM visit_actions v
  JOIN city_info c ON v.city_id = c.city_id JOIN product_info p ON v.click_product_id = p.product_id
  WHERE v.click_product_id <> -1),
n AS (SELECT area, product_name, count(*) AS clicks FROM k GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY area ORDER BY clicks DESC) AS rk FROM n)"""

TOP_PRODUCTS_PER_AREA_SQL = f"""
WITH {_PRODUCT_CLICKS_CTE}
SELECT area, product_name, clicks, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""

TOP_PRODUCTS_WITH_CITY_SHARE_SQL = f"""
WITH {_PRODUCT_CLICKS_CTE},
pc AS (SELECT area, product_name, city_name, count(*) AS cc FROM k GROUP BY ALL),
t AS (SELECT pc.*, n.clicks, row_number() OVER (PARTITION BY pc.area, pc.product_name ORDER BY cc DESC, city_name) AS cr,
             CAST(floor(cc * 100 / n.clicks) AS BIGINT) AS p
      FROM pc JOIN n USING (area, product_name)),
rm AS (SELECT area, product_name,
              string_agg(city_name || ' ' || p || '%', ',' ORDER BY cr) || ',其他：' || (100 - sum(p)) || '%' AS remark
       FROM t WHERE cr <= 2 GROUP BY area, product_name)
SELECT r.area, r.product_name, r.clicks, CAST(r.rk AS INTEGER) AS rank, rm.remark FROM r JOIN rm USING (area, product_name)
WHERE r.rk <= 3
"""

PRODUCT_CLICK_COUNTS_ALL_SQL = """
SELECT p.product_id, p.product_name, count(v.click_product_id) AS clicks
FROM product_info p LEFT JOIN visit_actions v ON v.click_product_id = p.product_id GROUP BY p.product_id, p.product_name
"""

PRODUCT_STATUS_LOOKUP_SQL = """
SELECT v.session_id, v.action_time, v.click_product_id,
       coalesce(TRY_CAST(json_extract_string(p.extend_info, '$.product_status') AS INTEGER), 0) AS product_status
FROM visit_actions v LEFT JOIN product_info p ON v.click_product_id = p.product_id WHERE v.click_product_id <> -1
"""

INGEST_VISIT_ACTIONS_SQL = """
SELECT CAST(action_date AS DATE) AS action_date, user_id, session_id, page_id,
       strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts, nullif(search_keyword, 'null') AS search_keyword,
       nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
       CASE WHEN order_category_ids = 'null' THEN NULL ELSE list_transform(string_split(order_category_ids, ','), lambda x: TRY_CAST(x AS BIGINT)) END AS order_category_ids,
       CASE WHEN order_product_ids = 'null' THEN NULL ELSE list_transform(string_split(order_product_ids, ','), lambda x: TRY_CAST(x AS BIGINT)) END AS order_product_ids,
       CASE WHEN pay_category_ids = 'null' THEN NULL ELSE list_transform(string_split(pay_category_ids, ','), lambda x: TRY_CAST(x AS BIGINT)) END AS pay_category_ids,
       CASE WHEN pay_product_ids = 'null' THEN NULL ELSE list_transform(string_split(pay_product_ids, ','), lambda x: TRY_CAST(x AS BIGINT)) END AS pay_product_ids,
       city_id
FROM visit_actions WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

DAILY_SESSION_FUNNEL_SQL = """
WITH r AS (SELECT session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts,
    CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids <> 'null' THEN 'order' WHEN pay_category_ids <> 'null' THEN 'pay' END AS kind
  FROM visit_actions),
s AS (SELECT session_id, min(ts) AS start, min(ts) FILTER (kind = 'click') AS c FROM r WHERE ts IS NOT NULL GROUP BY session_id),
o AS (SELECT s.*, (SELECT min(ts) FROM r WHERE r.session_id = s.session_id AND kind = 'order' AND ts >= c) AS o FROM s),
p AS (SELECT o.*, (SELECT min(ts) FROM r WHERE r.session_id = o.session_id AND kind = 'pay' AND ts >= o.o) AS p FROM o)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(c) AS clicked, count(o) AS ordered, count(p) AS paid,
       count(o) / nullif(count(c), 0) AS order_rate, count(p) / nullif(count(o), 0) AS pay_rate
FROM p GROUP BY day
"""

PRODUCT_EXPORT_FORMATS_SQL = """
SELECT f.format, p.* FROM product_info p, (VALUES ('csv'), ('json'), ('text')) f(format)
"""
