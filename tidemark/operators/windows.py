"""Event-time windows: tumbling, sliding (through panes), session and top-N per window.

Sliding windows copy each row into every window that holds it.  With a large
size / slide ratio (a 10 min window sliding by 5 s holds a row 120 times) we
first count rows in tumbling *panes* of ``gcd(size, slide)`` and only copy the
much smaller per-pane partial counts into their windows (Li et al., "No Pane,
No Gain", SIGMOD Record 2005).  The partial aggregation before each shuffle is
Spark's own map-side combine, so a hot key never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import col_of, duration_us, floor_to, pane_width_us, ts_from_us


#: Partitions over which the keys of one block of windows are spread.
SPREAD = 32


def window_ends(pane: Column, size_us: int, slide_us: int) -> Column:
    """The ends of all sliding windows holding a pane that starts at ``pane`` (epoch microseconds).

    A literal list of offsets from the pane's last window start, so the copy
    stays in generated code; one entry per window, ``size / slide`` in all.
    """
    last_start = pane - F.pmod(pane, F.lit(slide_us))
    return F.array(*[last_start + F.lit(k * slide_us) for k in range(1, size_us // slide_us + 1)])


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def tumbling_window(df: DataFrame, ts: str, size, keys=None, aggs: Sequence[Column] | None = None) -> DataFrame:
    """Aggregate per key and epoch-aligned tumbling window ``[start, start + size)``.

    Returns ``window_start, window_end, <keys>, <aggs>``; the default aggregate is
    ``count`` (all rows).
    """
    size_us = duration_us(size)
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("count")]
    start = floor_to(ts, size)
    out = df.groupBy(start.alias("_ws"), *_keys(keys)).agg(*aggs)
    return out.select(
        ts_from_us("_ws").alias("window_start"),
        ts_from_us(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        *_keys(keys),
        *[c for c in out.columns if c not in ("_ws", *_keys(keys))],
    )


def sliding_counts(df: DataFrame, ts: str, size, slide, keys=None, weight: str | None = None) -> DataFrame:
    """Row counts per key for every epoch-aligned sliding window ``[s, s + size)``.

    Windows start at whole multiples of ``slide``; a row counts in every window
    holding its ``ts``.  Rows are first counted per pane of ``gcd(size, slide)``;
    each pane's partial count is then added to the ``size / slide`` windows that
    contain the pane.  ``weight`` sums a column instead of counting rows.
    Returns ``window_start, window_end, <keys>, count``.
    """
    keys = _keys(keys)
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a whole multiple of the slide")
    pane_us = pane_width_us(size, slide)
    amount = F.sum(col_of(weight)) if weight else F.count(F.lit(1))
    panes = df.groupBy(floor_to(ts, pane_us / 1e6).alias("_pane"), *keys).agg(amount.alias("_n"))
    # A pane [p, p + pane) lies in the windows starting at multiples of slide in (p - size, p].
    per_window = panes.select(F.explode(window_ends(F.col("_pane"), size_us, slide_us)).alias("_we"), *keys, "_n")
    out = per_window.groupBy("_we", *keys).agg(F.sum("_n").alias("count"))
    return out.select(
        ts_from_us(F.col("_we") - F.lit(size_us)).alias("window_start"),
        ts_from_us("_we").alias("window_end"),
        *keys,
        "count",
    )


def top_n(df: DataFrame, group, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered ``1..n`` in ``rank_col``.

    ``row_number() <= n`` is planned as a ``WindowGroupLimit`` that trims each
    group to ``n`` rows before and after the shuffle, so a group's rows are never
    all sorted in one task.  ``order`` must break every tie for a unique answer.
    """
    w = Window.partitionBy(*_keys(group)).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def rank_top(df: DataFrame, group, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` (shared on ties, with gaps) is at most ``n``; ties can exceed ``n`` rows."""
    w = Window.partitionBy(*_keys(group)).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= n)


def windowed_top_n(df: DataFrame, ts: str, keys, size, slide, n: int, tie_order: Sequence[Column] | None = None,
                   prune: bool = False, trim_tail: bool = True) -> DataFrame:
    """Top ``n`` keys by row count per sliding window, ties broken by ``tie_order`` (default: keys ascending).

    Returns ``window_end, rank, <keys>, count``.  With ``prune`` (and
    overlapping windows) only keys that can reach a window's top ``n`` are
    counted per window; see ``pruned_window_counts``.  Pruning pays off when
    a few heavy keys dominate every window; with a long tail of keys of equal
    weight nothing can be pruned and the extra passes cost more, so it is off
    by default.  With ``trim_tail`` (the default) keys are trimmed over
    stretches of windows before counts are copied into windows; see
    ``tail_trimmed_window_counts``.  It bounds the copies of a long tail of
    rare keys, which dominates at scale.
    """
    keys = _keys(keys)
    ties = list(tie_order) if tie_order else [F.col(k).asc() for k in keys]
    overlapping = duration_us(size) != duration_us(slide)
    if trim_tail and overlapping:
        counts = tail_trimmed_window_counts(df, ts, keys, size, slide, n, ties)
    elif prune and overlapping:
        counts = pruned_window_counts(df, ts, keys, size, slide, n)
    else:
        counts = sliding_counts(df, ts, size, slide, keys)
    order = [F.col("count").desc()] + ties
    ranked = top_n(counts, "window_end", order, n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), *keys, "count")


def tail_trimmed_window_counts(df: DataFrame, ts: str, keys, size, slide, n: int,
                               ties: Sequence[Column], weight: str | None = None, counted: bool = False) -> DataFrame:
    """Window counts sufficient for an exact top ``n``, without copying every pane count into all its windows.

    A key's count changes only where one of its panes enters or leaves the
    window, so between two changes a whole *span* of windows shares one count.
    Time is cut into blocks of ``size / slide`` windows.  Keys too rare to rank
    in a block are left out of it first (``_able_to_rank``).  Per block:

    1. Every pane count adds to the count where it enters and is taken off
       where it leaves; running sums give each key's spans.
    2. A span is cut into aligned *stretches* of 1, 2, 4, ... windows.  A
       stretch's keys all count in each of its windows, so only its first
       ``n`` keys can rank in any of them.
    3. Those few are copied into their windows.

    Keys of a block are spread over ``SPREAD`` partitions, and each partition trims its stretches before
    they are shuffled: what moves on depends on the number of windows, not of rows.
    ``weight`` sums a column instead of counting rows; with ``counted`` it is the
    count of a whole pane, one row for each key in it, and nothing is summed again.
    """
    keys = _keys(keys)
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a whole multiple of the slide")
    width = size_us // slide_us
    amount = F.sum(col_of(weight)) if weight else F.count(F.lit(1))
    pane = F.coalesce(F.floor(floor_to(ts, slide) / F.lit(slide_us)), F.lit(0))
    timed = df.filter(F.col(ts).isNotNull())
    panes = (timed.select(pane.alias("_p"), *keys, col_of(weight).alias("_n")) if counted
             else timed.groupBy(pane.alias("_p"), *keys).agg(amount.alias("_n")))
    # Windows are numbered by their end: a pane counts in windows _p + 1 to _p + width, which lie in at most two blocks.
    first, last = F.floor((F.col("_p") + 1) / F.lit(width)), F.floor((F.col("_p") + width) / F.lit(width))
    placed = panes.select(*keys, "_p", "_n", F.explode(F.array_distinct(F.array(first, last))).alias("_b"))
    if width % 2 == 0:
        placed = _able_to_rank(placed, panes, keys, width, n)
    enter, leave = F.col("_p") + 1 - F.col("_b") * width, F.col("_p") + 1 + width - F.col("_b") * width
    change = lambda at, n: F.struct(at.cast("int").alias("_at"), n.alias("_d"))
    changes = F.when(enter >= 0, F.array(change(enter, F.col("_n")))).otherwise(
        F.array(change(F.lit(0), F.col("_n")), change(leave, -F.col("_n"))))
    moved = (placed.select(*keys, "_b", F.inline(changes)).withColumn("_s", F.pmod(F.xxhash64(*keys), F.lit(SPREAD)))
             .repartition("_b", "_s"))
    in_order = Window.partitionBy("_b", "_s", *keys).orderBy("_at")
    spans = moved.select("_b", "_s", *keys, "_at", F.sum("_d").over(in_order.rangeBetween(Window.unboundedPreceding, 0)).alias("count"),
                         F.lead("_at", 1, width).over(in_order).alias("_to")).filter("count > 0 AND _to > _at")
    # Stretch i of length l holds windows i * l to (i + 1) * l - 1 of the block.
    stretches = []
    for level in range(width.bit_length()):
        low, high = F.shiftright(F.col("_at") + ((1 << level) - 1), level), F.shiftright("_to", level)
        stretch = lambda i: F.struct(F.lit(1 << level).alias("_l"), i.alias("_i"))
        stretches += [F.when((low < high) & (low % 2 == 1), stretch(low)), F.when((low < high) & (high % 2 == 1), stretch(high - 1))]
    cut = spans.select("_b", *keys, "count", F.inline(F.array_compact(F.array(*stretches))))
    best = top_n(cut, ["_b", "_l", "_i"], [F.col("count").desc(), *ties], n, rank_col="_r")
    window = F.explode(F.sequence(F.col("_i") * F.col("_l"), (F.col("_i") + 1) * F.col("_l") - 1))
    ends = best.select(*keys, "count", "_b", window.alias("_w")).withColumn("_we", (F.col("_b") * width + F.col("_w")) * F.lit(slide_us))
    return ends.select(ts_from_us(F.col("_we") - F.lit(size_us)).alias("window_start"), ts_from_us("_we").alias("window_end"),
                       *keys, "count")


def _able_to_rank(placed: DataFrame, panes: DataFrame, keys: list[str], width: int, n: int) -> DataFrame:
    """Pane counts ``placed`` in blocks of windows, without the keys that cannot be among the first ``n`` there.

    Time is also cut into cells as long as a window.  Each window of block b lies in the cells b - 1 and b and holds
    the second half of the one or the first half of the other.  So its n-th key has at least the n-th largest
    count of that half, and a key that ranks has half of that in one of the two cells.
    Blocks where this would leave out nothing are passed on as they are.
    """
    second = F.pmod("_p", F.lit(width)) >= width // 2
    cells = panes.groupBy(F.floor(F.col("_p") / F.lit(width)).alias("_c"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.sum(F.when(second, 0).otherwise(F.col("_n"))).alias("_early"), F.sum(F.when(second, F.col("_n")).otherwise(0)).alias("_late"))
    half = lambda block, late, count: F.struct(block.alias("_b"), F.lit(late).alias("_h"), count.alias("_u"))
    halves = cells.select(F.inline(F.array(half(F.col("_c"), False, F.col("_early")), half(F.col("_c") + 1, True, F.col("_late")))))
    # Few counts differ, so a table of how many keys have each count is small.
    reached = F.sum("_keys").over(Window.partitionBy("_b", "_h").orderBy(F.col("_u").desc()))
    nth = (halves.groupBy("_b", "_h", "_u").agg(F.count("*").alias("_keys")).withColumn("_keys", reached).filter(F.col("_keys") >= n)
           .groupBy("_b", "_h").agg(F.max("_u").alias("_u")))
    least = F.broadcast(nth.groupBy("_b").agg(F.min("_u").alias("_least"), F.count("*").alias("_halves"))
                        .filter("_halves = 2 AND _least > 2").select("_b", "_least"))
    able = (cells.select(F.explode(F.array(F.col("_c"), F.col("_c") + 1)).alias("_b"), *[f"_k{i}" for i in range(len(keys))], "_early", "_late")
            .join(least, "_b").filter((F.col("_early") + F.col("_late")) * 2 >= F.col("_least")).drop("_early", "_late", "_least").withColumnRenamed("_b", "_able"))
    bounded = placed.join(least, "_b", "left")
    same = [F.col("_b") == F.col("_able"), *[F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]]
    kept = bounded.filter("_least IS NOT NULL").join(able, same, "left_semi")
    return bounded.filter("_least IS NULL").unionByName(kept).drop("_least")


def pruned_window_counts(df: DataFrame, ts: str, keys, size, slide, n: int) -> DataFrame:
    """Exact window counts of every key that can be among the top ``n`` of a sliding window.

    Copying every pane count into all ``size / slide`` windows is wasteful
    when most keys are rare.  Time is cut into aligned *blocks* one window
    long, so a window overlaps at most two blocks and a key's count in it is at
    most the sum of its two block counts.

    1. Seeds: the top ``n`` keys of each block.  Their exact counts in each
       window give ``L``, the n-th largest seed count: a lower bound on the
       count the window's n-th key has (1 when fewer than ``n`` seeds occur).
    2. A key reaching ``L`` in a window has at least ``L / 2`` in one of its
       two blocks, so only (block, key) pairs with ``2 * count >= min L`` over
       the windows touching the block are candidates.
    3. Exact counts are computed for the candidates only, from their pane
       counts.

    Every key tied with a window's n-th count is a candidate, so ranking the
    candidates gives exactly the top ``n``.  Returns ``window_start,
    window_end, <keys>, count`` for the candidate keys.
    """
    keys = _keys(keys)
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a whole multiple of the slide")
    pane_us = pane_width_us(size, slide)
    panes = df.groupBy(floor_to(ts, pane_us / 1e6).alias("_p"), *keys).agg(F.count(F.lit(1)).alias("_n"))
    block_of = lambda c: F.floor(c / F.lit(size_us))
    blocks = panes.groupBy(block_of(F.col("_p")).alias("_b"), *keys).agg(F.sum("_n").alias("_bn"))

    def windows_touching_block():
        # window ends e with (e - size, e) overlapping [b * size, (b + 1) * size)
        start = F.col("_b") * F.lit(size_us) + F.lit(slide_us)
        return F.explode(F.sequence(start, start + F.lit(2 * size_us - 2 * slide_us), F.lit(slide_us))).alias("_e")

    def blocks_of_window():
        return F.explode(F.array_distinct(F.array(block_of(F.col("_e") - F.lit(size_us)),
                                                  block_of(F.col("_e") - F.lit(1))))).alias("_b")

    def exact(pairs: DataFrame) -> DataFrame:
        """Exact counts for (window end, keys) pairs, from the pane counts of their blocks."""
        needed = pairs.select(blocks_of_window(), *keys).distinct()
        rows = panes.join(needed, [block_of(panes["_p"]) == needed["_b"], *[panes[k].eqNullSafe(needed[k]) for k in keys]],
                          "left_semi")
        last_start = F.col("_p") - F.pmod(F.col("_p"), F.lit(slide_us))
        spread = rows.select(F.explode(F.sequence(last_start + F.lit(slide_us), last_start + F.lit(size_us),
                                                  F.lit(slide_us))).alias("_e"), *keys, "_n")
        joined = spread.join(pairs, ["_e", *keys], "left_semi")
        return joined.groupBy("_e", *keys).agg(F.sum("_n").alias("count"))

    seeds = top_n(blocks, "_b", [F.col("_bn").desc(), *[F.col(k) for k in keys]], n, rank_col="_r")
    seed_pairs = seeds.select(windows_touching_block(), *keys).distinct()
    nth = top_n(exact(seed_pairs), "_e", [F.col("count").desc()], n, rank_col="_r").filter(F.col("_r") == n)
    bound = (seed_pairs.select("_e").distinct()
             .join(nth.select("_e", F.col("count").alias("_L")), "_e", "left")
             .select("_e", F.coalesce("_L", F.lit(1)).alias("_L")))
    block_bound = bound.select(blocks_of_window(), "_L").groupBy("_b").agg(F.min("_L").alias("_minL"))
    heavy = blocks.join(block_bound, "_b").filter(F.col("_bn") * 2 >= F.col("_minL"))
    candidates = heavy.select(windows_touching_block(), *keys).distinct()
    counts = exact(candidates)
    return counts.select(ts_from_us(F.col("_e") - F.lit(size_us)).alias("window_start"), ts_from_us("_e").alias("window_end"),
                         *keys, "count")


def session_windows(df: DataFrame, ts: str, key, gap, aggs: Sequence[Column] | None = None,
                    tie: Sequence[str] = ()) -> DataFrame:
    """Sessions of rows per key whose times are at most ``gap`` apart, directly or through a chain.

    A row starts a session when the key's previous row is more than ``gap``
    earlier; each row then belongs to the latest session start at or before
    it.  Both steps are chunked per key and hour (``operators.sequences``), so
    a key with a large share of the rows is spread over many tasks, and the
    final aggregation per session is an ordinary partial aggregation.
    Returns ``<key>, session_start, session_end (last ts + gap), <aggs>``.
    """
    from tidemark.operators.sequences import running_max, with_previous

    keys = _keys(key)
    gap_us = duration_us(gap)
    order = [ts, *tie]
    prev = with_previous(df, keys, ts, order, [ts], prefix="_prev_")
    starts = prev.withColumn("_start", F.when(
        F.col("_prev_" + ts).isNull() | (F.unix_micros(ts) - F.unix_micros("_prev_" + ts) > F.lit(gap_us)), F.col(ts)))
    tagged = running_max(starts, keys, ts, order, "_start", out_col="session_start")
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("readings")]
    out = tagged.groupBy(*keys, "session_start").agg(F.max(ts).alias("_last"), *aggs)
    return out.select(
        *keys, "session_start",
        ts_from_us(F.unix_micros("_last") + F.lit(gap_us)).alias("session_end"),
        *[c for c in out.columns if c not in (*keys, "session_start", "_last")],
    )


def with_event_time(df: DataFrame, ts: str, delay=None) -> DataFrame:
    """Declare ``ts`` as event time for a stream.

    With ``delay`` the watermark trails the largest time seen by that much
    (bounded disorder); without it the input is taken as ascending and the
    watermark trails by one millisecond.
    """
    lag = "1 millisecond" if delay is None else f"{duration_us(delay) // 1000} milliseconds"
    return df.withWatermark(ts, lag)
