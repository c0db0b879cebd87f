"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import datetime as _dt
import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_SECONDS = {
    "us": 1e-6, "microsecond": 1e-6, "microseconds": 1e-6,
    "ms": 1e-3, "millisecond": 1e-3, "milliseconds": 1e-3,
    "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
}


def duration_us(d) -> int:
    """A duration as whole microseconds.

    Accepts seconds as a number, a ``timedelta``, or text such as ``"5 min"``,
    ``"1 hour"`` or ``"15s"``.
    """
    if isinstance(d, _dt.timedelta):
        return int(round(d.total_seconds() * 1_000_000))
    if isinstance(d, (int, float)):
        return int(round(d * 1_000_000))
    m = re.fullmatch(r"\s*(-?\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", str(d))
    if not m or m.group(2).lower() not in _UNIT_SECONDS:
        raise ValueError(f"cannot read duration {d!r}")
    return int(round(float(m.group(1)) * _UNIT_SECONDS[m.group(2).lower()] * 1_000_000))


def duration_seconds(d) -> float:
    return duration_us(d) / 1_000_000


def interval(d) -> Column:
    """A duration as a day-time interval literal, for timestamp arithmetic."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(duration_us(d) / 1_000_000))


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(ts) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col_of(ts))


def ts_from_us(us) -> Column:
    return F.timestamp_micros(col_of(us))


def floor_to(ts, size, offset=0) -> Column:
    """Start of the epoch-aligned bucket of width ``size`` holding ``ts``, as epoch microseconds."""
    s = duration_us(size)
    o = duration_us(offset)
    us = epoch_us(ts)
    return us - F.pmod(us - F.lit(o), F.lit(s))


def pane_width_us(size, slide) -> int:
    """Width of the panes of a sliding window: the largest duration dividing both size and slide."""
    return math.gcd(duration_us(size), duration_us(slide))


def sentinel_to_null(c, sentinel=-1) -> Column:
    """``NULL`` where a column holds its missing-value sentinel."""
    return F.nullif(col_of(c), F.lit(sentinel))


def text_null(c, text: str = "null") -> Column:
    """``NULL`` where a text column holds the word used for missing values."""
    return F.nullif(col_of(c), F.lit(text))


def id_list(c, sep: str = ",", missing: str = "null") -> Column:
    """A comma-joined id list as ``array<bigint>`` in written order; ``NULL`` when missing."""
    c = col_of(c)
    return F.when(c.isNull() | (c == F.lit(missing)), F.lit(None)).otherwise(
        F.transform(F.split(c, re.escape(sep)), lambda x: x.try_cast("bigint"))
    )


def field(text, index: int, sep: str = " ") -> Column:
    """Field ``index`` of text split on a literal separator; ``NULL`` past the end."""
    return F.get(F.split(col_of(text), re.escape(sep)), index)


def parse_time(text, pattern: str) -> Column:
    """Text to timestamp with a datetime pattern; ``NULL`` when it does not match."""
    return F.try_to_timestamp(col_of(text), F.lit(pattern))


def slot_hash(value, multiplier: int = 61, bits: int = 30) -> Column:
    """Polynomial hash of the decimal text of ``value`` reduced to ``bits`` bits.

    ``h = (h * multiplier + code point) mod 2^bits`` over the characters left
    to right, reduced at every step so it never overflows.  (A closed form
    over a table of powers was measured three times slower than this fold.)
    """
    text = F.regexp_replace(col_of(value).cast("string"), "^-", "")  # decimal text without its sign
    modulus = F.lit(1 << bits).cast("bigint")
    length = F.length(text)
    positions = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    chars = F.transform(positions, lambda i: F.ascii(F.substring(text, i, 1)))
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda h, ch: F.pmod(h * F.lit(multiplier) + ch.cast("bigint"), modulus),
    )


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(col_of(ts))
