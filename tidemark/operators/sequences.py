"""Ordered analytics per key that stay parallel when one key holds a large share of the rows.

Orderings are lists of column names (or plain column expressions), all
ascending, whose first entry is the chunked time.

A plain ``Window.partitionBy(key)`` sorts all of a key's rows in one task.  The
helpers here split each key's ordered rows into *chunks* (epoch-aligned buckets
of the ordering time, one hour by default), work inside each (key, chunk) in
parallel, and carry what crosses a chunk boundary through a small per-chunk
summary table: row counts for positions, totals for running aggregates, the
last row for "previous" lookups.  The summary holds one row per key and chunk,
so its prefix scan per key stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import floor_to

DEFAULT_CHUNK = "1 hour"


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _chunked(df: DataFrame, ts: str, chunk) -> DataFrame:
    """Add ``_chunk``: a bucket that never decreases along the ordering.

    ``chunk`` is a duration bucketing ``ts``, or a ``Column`` computing the bucket.
    """
    if isinstance(chunk, Column):
        return df.withColumn("_chunk", chunk)
    return df.withColumn("_chunk", floor_to(ts, chunk))


def sequence_positions(df: DataFrame, key, ts: str, order: Sequence, chunk=DEFAULT_CHUNK,
                       pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row in its key's order.

    ``order`` must start with ``ts`` ascending; later columns break ties.
    """
    keys = _keys(key)
    c = _chunked(df, ts, chunk)
    local = c.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*order)))
    counts = c.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(prior), F.lit(0))).drop("_n")
    out = local.join(offsets, [*keys, "_chunk"])
    return out.withColumn(pos_col, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_chunk", "_local", "_off")


def running_aggregates(df: DataFrame, key, ts: str, order: Sequence, value: str,
                       chunk=DEFAULT_CHUNK, prefix: str = "running_") -> DataFrame:
    """Add running max, sum and min of ``value`` over each row and all earlier rows of its key."""
    keys = _keys(key)
    c = _chunked(df, ts, chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (c.withColumn("_lmax", F.max(value).over(w))
              .withColumn("_lsum", F.sum(F.col(value).cast("bigint")).over(w))
              .withColumn("_lmin", F.min(value).over(w)))
    totals = c.groupBy(*keys, "_chunk").agg(
        F.max(value).alias("_cmax"), F.sum(F.col(value).cast("bigint")).alias("_csum"), F.min(value).alias("_cmin")
    )
    prior = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *keys, "_chunk",
        F.max("_cmax").over(prior).alias("_pmax"),
        F.sum("_csum").over(prior).alias("_psum"),
        F.min("_cmin").over(prior).alias("_pmin"),
    )
    out = local.join(carried, [*keys, "_chunk"])
    return (out
            .withColumn(prefix + "max", F.greatest("_lmax", "_pmax"))
            .withColumn(prefix + "sum", (F.col("_lsum") + F.coalesce("_psum", F.lit(0))).cast("bigint"))
            .withColumn(prefix + "min", F.least("_lmin", "_pmin"))
            .drop("_chunk", "_lmax", "_lsum", "_lmin", "_pmax", "_psum", "_pmin"))


def running_count_by_time(df: DataFrame, key, ts: str, chunk=DEFAULT_CHUNK, out_col: str = "cumulative_count") -> DataFrame:
    """Add the number of the key's rows with time at or before each row's time (equal times share it)."""
    keys = _keys(key)
    c = _chunked(df, ts, chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = c.withColumn("_local", F.count(F.lit(1)).over(w))
    counts = c.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(prior), F.lit(0))).drop("_n")
    out = local.join(offsets, [*keys, "_chunk"])
    return out.withColumn(out_col, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_chunk", "_local", "_off")


def with_previous(df: DataFrame, key, ts: str, order: Sequence, columns: Sequence[str],
                  chunk=DEFAULT_CHUNK, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` for each column: its value on the key's previous row, ``NULL`` on the first.

    Inside a chunk this is ``lag``; the first row of a chunk takes the last row
    of the nearest earlier non-empty chunk from the per-chunk summary.
    """
    keys = _keys(key)
    c = _chunked(df, ts, chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local = c.withColumn("_first", F.row_number().over(w) == 1)
    for col in columns:
        local = local.withColumn(prefix + col, F.lag(col).over(w))
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    # last row of each chunk: max_by over the ordering columns
    last = c.groupBy(*keys, "_chunk").agg(
        *[F.max_by(F.col(col), order_struct).alias("_last_" + col) for col in columns]
    )
    prior = Window.partitionBy(*keys).orderBy("_chunk")
    carried = last.select(*keys, "_chunk", *[F.lag("_last_" + col).over(prior).alias("_carry_" + col) for col in columns])
    out = local.join(carried, [*keys, "_chunk"])
    for col in columns:
        out = out.withColumn(prefix + col, F.when(F.col("_first"), F.col("_carry_" + col)).otherwise(F.col(prefix + col)))
    return out.drop("_chunk", "_first", *["_carry_" + col for col in columns])


def lookback_sums(positioned: DataFrame, key, pos: str, value: str, size: int, keep: Column | None = None,
                  out_col: str = "level_sum") -> DataFrame:
    """Sum of ``value`` over each position and the ``size - 1`` positions before it.

    Each row is sent to the ``size`` positions whose sums include it and summed
    per (key, target), so a group never exceeds ``size`` rows.  ``keep`` filters
    target positions early (for example every second one).  Returns
    ``<key>, pos, <out_col>, _rows`` where ``_rows`` counts contributing rows.
    """
    keys = _keys(key)
    targets = positioned.select(
        *keys, F.explode(F.sequence(F.col(pos), F.col(pos) + F.lit(size - 1))).alias("_target"), value
    )
    if keep is not None:
        targets = targets.filter(keep)
    summed = targets.groupBy(*keys, "_target").agg(
        F.sum(F.col(value).cast("bigint")).alias(out_col), F.count(F.lit(1)).alias("_rows")
    )
    return summed.withColumnRenamed("_target", pos)


def running_max(df: DataFrame, key, ts: str, order: Sequence, value: Column | str,
                chunk=DEFAULT_CHUNK, out_col: str = "running_max") -> DataFrame:
    """Add the running maximum of ``value`` (any orderable type, structs included) per key."""
    keys = _keys(key)
    c = _chunked(df, ts, chunk).withColumn("_v", value if isinstance(value, Column) else F.col(value))
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = c.withColumn("_lmax", F.max("_v").over(w))
    totals = c.groupBy(*keys, "_chunk").agg(F.max("_v").alias("_cmax"))
    prior = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_chunk", F.max("_cmax").over(prior).alias("_pmax"))
    out = local.join(carried, [*keys, "_chunk"])
    return out.withColumn(out_col, F.greatest("_lmax", "_pmax")).drop("_chunk", "_v", "_lmax", "_pmax")


def global_running_max_before(df: DataFrame, seq: str, value: str, chunk_rows: int = 1_000_000,
                              out_col: str = "max_before") -> DataFrame:
    """Add the maximum of ``value`` over all rows with a smaller ``seq`` (``NULL`` for the first row).

    For an arrival-order scan over the whole table, such as a watermark.  Rows
    are chunked by ``seq // chunk_rows``; only the per-chunk maxima (one row per
    chunk) are scanned in a single ordered pass.
    """
    c = df.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk_rows)))
    w = Window.partitionBy("_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    local = c.withColumn("_lmax", F.max(value).over(w))
    totals = c.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    prior = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_chunk", F.max("_cmax").over(prior).alias("_pmax"))
    out = local.join(carried, "_chunk")
    return out.withColumn(out_col, F.greatest("_lmax", "_pmax")).drop("_chunk", "_lmax", "_pmax")


def count_windows(df: DataFrame, key, ts: str, order: Sequence, value: str, size: int,
                  chunk=DEFAULT_CHUNK) -> DataFrame:
    """Sum of ``value`` per consecutive group of ``size`` rows of a key; an incomplete last group is dropped.

    Returns ``<key>, window_no (1, 2, ...), last_ts, <value>_sum``.
    """
    keys = _keys(key)
    pos = sequence_positions(df, keys, ts, order, chunk=chunk)
    grouped = pos.groupBy(*keys, (F.floor((F.col("pos") - 1) / size) + 1).cast("bigint").alias("window_no")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(ts).alias("last_ts"), F.sum(F.col(value).cast("bigint")).alias(value + "_sum"))
    return grouped.filter(F.col("_n") == size).drop("_n")


def sliding_count_windows(df: DataFrame, key, ts: str, order: Sequence, value: str, size: int, slide: int,
                          chunk=DEFAULT_CHUNK) -> DataFrame:
    """On every ``slide``-th row of a key, the sum of ``value`` over it and up to ``size - 1`` rows before it.

    Each row is sent to the ``size`` positions whose sums include it and the
    sums are formed per (key, position), so no group exceeds ``size`` rows.
    Returns ``<key>, position, <ts>, <value>_sum``.
    """
    keys = _keys(key)
    pos = sequence_positions(df, keys, ts, order, chunk=chunk)
    sent = pos.select(*keys, ts, value, "pos", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_back")) \
        .withColumn("_target", F.col("pos") + F.col("_back")).filter(F.col("_target") % slide == 0)
    out = sent.groupBy(*keys, "_target").agg(
        F.sum(F.col(value).cast("bigint")).alias(value + "_sum"),
        F.max(F.when(F.col("_back") == 0, F.col(ts))).alias(ts),
        F.max((F.col("_back") == 0).cast("int")).alias("_self"),
    )
    return out.filter(F.col("_self") == 1).select(*keys, F.col("_target").alias("position"), ts, value + "_sum")
