"""Web server log lines to typed requests.

A line is split on single spaces; fields 0, 1, 3, 5 and 6 are the client ip,
user, time (``dd/MM/yyyy:HH:mm:ss``, UTC), method and url.  Lines with fewer
than seven fields or another time format do not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import parse_time

ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def split_access_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed fields and ``parsed``, true for lines that parse."""
    parts = F.split(F.col(line), " ", 8)  # the seven fields looked at, and the rest of the line
    ts = parse_time(F.get(parts, 3), ACCESS_TIME_FORMAT)
    return lines.select(
        F.col(line).alias("line"),
        F.get(parts, 0).alias("ip"), F.get(parts, 1).alias("user"), ts.alias("ts"),
        F.get(parts, 5).alias("method"), F.get(parts, 6).alias("url"),
        F.coalesce((F.size(parts) >= 7) & ts.isNotNull(), F.lit(False)).alias("parsed"),
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parsable lines as ``ip, user, ts, method, url``; repeated lines stay repeated."""
    return split_access_log(lines).filter("parsed").select("ip", "user", "ts", "method", "url")


def unparsable_lines(lines: DataFrame) -> DataFrame:
    """Raw text of the lines that do not parse: the quarantine."""
    return split_access_log(lines).filter(~F.col("parsed")).select("line")
