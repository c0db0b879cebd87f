"""App-log payloads: JSON messages from a queue, decoded with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of both log types; ids other than the page and item numbers are text, ts is epoch ms.
PAYLOAD_SCHEMA = (
    "logType string, mid string, uid string, os string, appId string, area string, channel string, "
    "version string, eventId string, pageId bigint, nextPageId bigint, itemId bigint, ts double"
)


#: Epoch milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def is_json_object(payload: Column) -> Column:
    """True when the text is one JSON object with nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.coalesce(F.ltrim(F.translate(payload, "\t\r\n", "   ")).startswith("{") & alone, F.lit(False))


def parse_payloads(logs: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``msg`` (the decoded struct) and ``reason`` (why a payload is invalid, or ``NULL``).

    A payload is valid when it is a JSON object whose ``ts`` is a JSON number within the years 1 to 9999; fractions
    of a millisecond are cut off.  Texts such as "NaN" are no numbers.
    """
    p = F.col(payload)
    read = logs.withColumn("msg", F.from_json(p, PAYLOAD_SCHEMA))
    ts = F.col("msg.ts")
    in_range = F.coalesce((ts >= FIRST_MS) & (ts < LAST_MS + 1), F.lit(False))
    reason = (F.when(~is_json_object(p) | p.isNull(), F.lit("not a JSON object"))
              .when(ts.isNull() | F.isnan(ts), F.lit("ts is not a number")).when(~in_range, F.lit("ts is no time")))
    msg = F.col("msg").withField("ts", F.when(in_range, F.floor(ts)).cast("bigint"))
    return read.withColumn("reason", reason).withColumn("msg", msg)


def decode_events(logs: DataFrame) -> DataFrame:
    """Valid ``event`` payloads as typed rows with ``log_date`` and ``log_hour`` from ``ts`` (UTC)."""
    return events_of(parse_payloads(logs))


def events_of(parsed: DataFrame) -> DataFrame:
    """The rows of ``decode_events`` from what ``parse_payloads`` has returned."""
    p = parsed.filter(F.col("reason").isNull() & (F.col("msg.logType") == "event"))
    ts = F.timestamp_millis(F.col("msg.ts"))
    return p.select(
        "offset_id",
        F.col("msg.mid").alias("mid"), F.col("msg.uid").alias("uid"), F.col("msg.os").alias("os"),
        F.col("msg.appId").alias("app_id"), F.col("msg.area").alias("area"), F.col("msg.eventId").alias("event_id"),
        F.col("msg.pageId").alias("page_id"), F.col("msg.nextPageId").alias("next_page_id"),
        F.col("msg.itemId").alias("item_id"),
        ts.alias("ts"), F.date_format(ts, "yyyy-MM-dd").alias("log_date"), F.date_format(ts, "HH").alias("log_hour"),
    )


def invalid_payloads(logs: DataFrame) -> DataFrame:
    """Payloads that fail validation, with the reason: the quarantine."""
    return parse_payloads(logs).filter(F.col("reason").isNotNull()).drop("msg")
