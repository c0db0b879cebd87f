"""User-function hooks: scalar functions, aggregates and per-group or per-partition Python code.

Built-in expressions come first everywhere in the library; these hooks exist
for logic a user supplies.  All of them move data to Python as Arrow batches
(pandas), never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.functions import duration_us, floor_to, ts_from_us


def register_scalar(spark: SparkSession, name: str, func: Callable[[pd.Series], pd.Series], return_type: str):
    """Register a vectorised (pandas) scalar function callable from SQL as ``name``."""
    udf = pandas_udf(func, return_type)
    spark.udf.register(name, udf)
    return udf


def int_mean(value) -> Column:
    """Mean truncated toward zero, from built-in partial aggregates (sum and count)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.try_divide(F.sum(c), F.count(c)).cast("bigint")


def int_mean_udaf() -> Callable:
    """The truncated mean as a grouped-aggregate pandas function, usable in ``agg`` and SQL."""

    @pandas_udf("bigint")
    def _mean(v: pd.Series) -> int:
        v = v.dropna()
        return int(v.sum() / len(v)) if len(v) else None

    return _mean


def typed_aggregate(df: DataFrame, key: str, value: str, zero, add: Callable, merge: Callable, finish: Callable,
                    result_type: str, start=None) -> DataFrame:
    """A mergeable aggregate written in Python: partials per key and partition, then one merge per key.

    ``zero`` is the accumulator of no rows, which merging must leave without
    effect; ``start``, if given, is merged once into every key's result.

    ``add(acc, values: pd.Series)`` folds a batch into an accumulator; ``merge``
    combines two accumulators; ``finish`` gives the result.  Partials are
    computed map-side with ``mapInPandas`` (one row per key and partition), so
    only those small partials are shuffled to ``applyInPandas``.
    """
    import pickle

    if merge(zero, zero) != zero:
        raise ValueError("zero has to be neutral; give a start value as start")

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for b in batches:
            for k, g in b.groupby(key, dropna=False, sort=False):
                accs[k] = add(accs.get(k, zero), g[value])
        if accs:
            yield pd.DataFrame({key: list(accs.keys()), "_acc": [pickle.dumps(a) for a in accs.values()]})

    key_type = df.schema[key].dataType.simpleString()
    part = df.select(key, value).mapInPandas(partials, f"{key} {key_type}, _acc binary")

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = zero if start is None else start
        for blob in pdf["_acc"]:
            acc = merge(acc, pickle.loads(blob))
        return pd.DataFrame({key: [pdf[key].iloc[0]], "result": [finish(acc)]})

    return part.groupBy(key).applyInPandas(final, f"{key} {key_type}, result {result_type}")


def map_with_context(df: DataFrame, func: Callable[[pd.DataFrame, dict], pd.DataFrame], schema: str,
                     open_hook: Callable[[], dict] | None = None, close_hook: Callable[[dict], None] | None = None) -> DataFrame:
    """Map batches with per-task open and close hooks; ``func`` also sees the task's partition id."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = dict(open_hook() if open_hook else {})
        tc = TaskContext.get()
        ctx["partition_id"] = tc.partitionId() if tc else None
        try:
            for b in batches:
                yield func(b, ctx)
        finally:
            if close_hook:
                close_hook(ctx)

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row, from a function over Arrow batches."""
    return df.mapInPandas(lambda batches: (func(b) for b in batches), schema)


def window_apply(df: DataFrame, key, ts: str, size, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``func`` to all rows of each tumbling window and key.

    ``func`` receives a pandas frame with the rows plus ``window_start`` and
    ``window_end`` and returns rows of ``schema``.  Each group that moves to
    Python holds one key's rows of an hour, or of one window if that is longer,
    and is split into its windows there.
    """
    keys = [key] if isinstance(key, str) else list(key)
    size_us = duration_us(size)
    w = df.withColumn("_ws", floor_to(ts, size)).withColumn("window_start", ts_from_us("_ws")).withColumn(
        "window_end", ts_from_us(F.col("_ws") + F.lit(size_us))).drop("_ws")
    chunk_us = max(1, 3_600_000_000 // size_us) * size_us

    def per_window(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([func(window) for _, window in rows.drop(columns="_chunk").groupby("window_start", sort=False)], ignore_index=True)

    chunk = F.floor(F.unix_micros("window_start") / F.lit(chunk_us))
    return w.withColumn("_chunk", chunk).groupBy(*keys, "_chunk").applyInPandas(per_window, schema)


def running_fold(df: DataFrame, key, ts: str, order: list[str], columns: list[str], combine: Callable[[tuple, tuple], tuple],
                 chunk="1 hour", prefix: str = "folded_") -> DataFrame:
    """Fold each key's rows one after another with the caller's ``combine``; every row gets the result so far.

    ``combine(before, row)`` makes one tuple of ``columns`` out of two and has to be
    associative; a key's first row is its own result.  ``order`` starts with
    ``ts`` and leaves no ties.  A key is split into chunks of time: the totals of all chunks,
    one row for each, are combined per key, and every chunk then starts from the total of those before it.
    Adds the result's columns under ``prefix``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    ddl = lambda names: ", ".join(f"`{n}` {types[n]}" for n in names)
    results = ", ".join(f"`{prefix}{c}` {types[c]}" for c in columns)
    chunked = df.withColumn("_chunk", floor_to(ts, chunk))

    def tuples(rows: pd.DataFrame) -> list[tuple]:
        plain = rows[columns].astype(object)
        return list(plain.where(plain.notna(), None).itertuples(index=False, name=None))

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        out = rows.iloc[:1][[*keys, "_chunk"]].reset_index(drop=True)
        return out.join(pd.DataFrame([reduce(combine, tuples(rows.sort_values(order)))], columns=columns))

    def before(totals: pd.DataFrame) -> pd.DataFrame:
        totals = totals.sort_values("_chunk")
        so_far = list(accumulate(tuples(totals), combine))[:-1]
        return totals.iloc[1:][[*keys, "_chunk"]].reset_index(drop=True).join(pd.DataFrame(so_far, columns=columns))

    def fold(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order).reset_index(drop=True)
        first = tuples(start)
        so_far = list(accumulate(first + tuples(rows), combine))[len(first):]
        return rows.drop(columns="_chunk").join(pd.DataFrame(so_far, columns=[prefix + c for c in columns]))

    group = [*keys, "_chunk"]
    totals = chunked.select(*dict.fromkeys([*group, *order, *columns])).groupBy(*group).applyInPandas(total, f"{ddl(keys)}, _chunk bigint, {ddl(columns)}")
    starts = totals.groupBy(*keys).applyInPandas(before, f"{ddl(keys)}, _chunk bigint, {ddl(columns)}")
    return chunked.groupBy(*group).cogroup(starts.groupBy(*group)).applyInPandas(fold, f"{ddl(df.columns)}, {results}")


def register_table_function(spark: SparkSession, name: str, cls, return_type: str):
    """Register a Python table function (zero or more rows per call) for SQL and ``LATERAL`` joins.

    ``cls`` has an ``eval(self, *args)`` generator yielding tuples of
    ``return_type``; rows are exchanged with the JVM as Arrow batches.
    """
    from pyspark.sql.functions import udtf

    fn = udtf(cls, returnType=return_type, useArrow=True)
    spark.udtf.register(name, fn)
    return fn
