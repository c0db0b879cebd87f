"""Event patterns over each key's ordered rows, written as DataFrame operators.

Patterns take ``Column`` predicates for their steps; there is no pattern
language.  Every operator keys its rows (a constant key reproduces an unkeyed
pattern), orders them by ``order`` (time first, ascending) and works with the
chunked scans of ``operators.sequences`` or a time-bucketed band join, so a
busy key is still spread over many tasks.  Time limits are exclusive:
``second - first < within``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import duration_us
from tidemark.operators.sequences import DEFAULT_CHUNK, running_aggregates, sequence_positions, with_previous


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def match_event(df: DataFrame, predicate: Column) -> DataFrame:
    """One-step pattern: rows matching the predicate (``(a & b) | c`` composes conditions)."""
    return df.filter(predicate)


def _pair_columns(keys, columns, first_prefix="first_", second_prefix="second_"):
    return keys, [(c, first_prefix + c, second_prefix + c) for c in columns]


def match_next(df: DataFrame, key, ts: str, order: Sequence[str], first: Column, second: Column,
               columns: Sequence[str], within=None, chunk=DEFAULT_CHUNK) -> DataFrame:
    """``second`` immediately after ``first`` (no row between), strictly within ``within``.

    Returns the key and ``first_<c>``, ``second_<c>`` for every column in ``columns``.
    """
    keys = _keys(key)
    tagged = df.withColumn("_a", first).withColumn("_b", second)
    carry = list(dict.fromkeys([*columns, ts, "_a"]))
    prev = with_previous(tagged, keys, ts, order, carry, chunk=chunk, prefix="_p_")
    cond = F.coalesce(F.col("_p__a"), F.lit(False)) & F.col("_b")
    if within is not None:
        cond = cond & (F.unix_micros(ts) - F.unix_micros("_p_" + ts) < F.lit(duration_us(within)))
    return prev.filter(cond).select(
        *keys, *[F.col("_p_" + c).alias("first_" + c) for c in columns], *[F.col(c).alias("second_" + c) for c in columns])


def match_followed_by(df: DataFrame, key, ts: str, order: Sequence[str], first: Column, second: Column,
                      columns: Sequence[str], within=None, chunk=DEFAULT_CHUNK) -> DataFrame:
    """Each ``first`` row with the first later ``second`` row; other rows may come between.

    With ``b`` the running count of ``second`` rows (inclusive), a ``first``
    row with count ``b`` is matched by the ``second`` row numbered ``b + 1``:
    an equi-join on (key, number), so no key's rows are scanned as a whole.
    """
    keys = _keys(key)
    tagged = df.withColumn("_a", F.coalesce(first, F.lit(False))).withColumn("_b", F.coalesce(second, F.lit(False)))
    counted = running_aggregates(tagged.withColumn("_bi", F.col("_b").cast("int")), keys, ts, order, "_bi",
                                 chunk=chunk, prefix="_r_")
    firsts = counted.filter("_a").select(*keys, (F.col("_r_sum") + 1).alias("_n"),
                                         *[F.col(c).alias("first_" + c) for c in dict.fromkeys([*columns, ts])])
    seconds = counted.filter("_b").select(*keys, F.col("_r_sum").alias("_n"),
                                          *[F.col(c).alias("second_" + c) for c in dict.fromkeys([*columns, ts])])
    j = firsts.join(seconds, [*keys, "_n"])
    if within is not None:
        j = j.filter(F.unix_micros("second_" + ts) - F.unix_micros("first_" + ts) < F.lit(duration_us(within)))
    return j.select(*keys, *["first_" + c for c in columns], *["second_" + c for c in columns])


def match_followed_by_any(df: DataFrame, key, ts: str, order: Sequence[str], first: Column, second: Column,
                          columns: Sequence[str], within) -> DataFrame:
    """Every pair of a ``first`` row and a later ``second`` row strictly within ``within``.

    The output can grow with the square of a key's rows, so a time limit is
    required: rows are bucketed by ``within`` and a ``first`` row meets the
    ``second`` rows of its own and the next bucket only (a band join).
    """
    if within is None:
        raise ValueError("followed-by-any needs a time limit")
    keys = _keys(key)
    w_us = duration_us(within)
    cols = list(dict.fromkeys([*order, *columns]))
    bucket = F.floor(F.unix_micros(ts) / F.lit(w_us))
    a = df.filter(first).select(*keys, *[F.col(c).alias("first_" + c) for c in cols],
                                F.explode(F.array(bucket, bucket + 1)).alias("_bk"))
    b = df.filter(second).select(*keys, *[F.col(c).alias("second_" + c) for c in cols], bucket.alias("_bk"))
    after = None
    for i in range(len(order)):
        eq = [F.col("second_" + o) == F.col("first_" + o) for o in order[:i]]
        gt = F.col("second_" + order[i]) > F.col("first_" + order[i])
        term = gt
        for e in eq:
            term = term & e
        after = term if after is None else after | term
    close = F.unix_micros("second_" + ts) - F.unix_micros("first_" + ts) < F.lit(w_us)
    return a.join(b, [*keys, "_bk"]).filter(after & close).select(
        *keys, *[F.col("first_" + c) for c in cols], *[F.col("second_" + c) for c in cols])


def match_repeated(df: DataFrame, key, ts: str, order: Sequence[str], first: Column, second: Column,
                   columns: Sequence[str], times=(1, 3), within="3 seconds") -> DataFrame:
    """For each ``first`` row, one match per repeat count k in ``times``: the k-th later ``second`` row within the limit.

    ``second`` rows are numbered, so each match is one equi-join row and no
    pairs are built.  Returns the key, ``first_<c>``, ``repeats`` and ``last_<c>`` (the k-th row).
    """
    lo, hi = times
    keys = _keys(key)
    tagged = df.withColumn("_a", F.coalesce(first, F.lit(False))).withColumn("_b", F.coalesce(second, F.lit(False)).cast("int"))
    counted = running_aggregates(tagged, keys, ts, order, "_b", prefix="_r_")
    cols = list(dict.fromkeys([*columns, ts]))
    firsts = counted.filter("_a").select(*keys, "_r_sum", *[F.col(c).alias("first_" + c) for c in cols],
                                         F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("repeats"))
    firsts = firsts.withColumn("_n", F.col("_r_sum") + F.col("repeats")).drop("_r_sum")
    seconds = counted.filter("_b = 1").select(*keys, F.col("_r_sum").alias("_n"), *[F.col(c).alias("last_" + c) for c in cols])
    close = F.unix_micros("last_" + ts) - F.unix_micros("first_" + ts) < F.lit(duration_us(within))
    return firsts.join(seconds, [*keys, "_n"]).filter(close).select(
        *keys, *["first_" + c for c in columns], "repeats", *["last_" + c for c in columns])


def number_in_order(df: DataFrame, key, ts: str, order: Sequence[str], chunk=DEFAULT_CHUNK) -> DataFrame:
    """Each row's 1-based position in its key's order (``pos``)."""
    return sequence_positions(df, _keys(key), ts, order, chunk=chunk)
