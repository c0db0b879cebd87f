"""The most frequent keys of sliding windows on a stream.

Rows are counted per pane of one slide.  The counts of panes that open windows
still need are handed from batch to batch, and a window is ranked and written
once, when it closes.  A late row still counts in its windows that are open.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import duration_us, floor_to, ts_from_us
from tidemark.operators.windows import tail_trimmed_window_counts, top_n
from tidemark.streaming.runner import BatchState, batch_writer


class TopPerWindow:
    """The ``n`` most frequent keys of each sliding window, written to ``out_dir`` when the window closes."""

    def __init__(self, keys: dict[str, str], out_dir: str, state_dir: str, size, slide, n: int):
        self.keys, self.size, self.slide, self.n = list(keys), size, slide, n
        self.size_us, self.slide_us = duration_us(size), duration_us(slide)
        columns = "".join(f", {name} {kind}" for name, kind in keys.items())
        self.panes = BatchState(os.path.join(state_dir, "panes"), f"pane bigint{columns}, n bigint")
        self.marks = BatchState(os.path.join(state_dir, "marks"), "closed_us bigint, largest_us bigint")
        self.write = batch_writer(out_dir)

    def mark(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None]:
        """End of the last closed window and largest time seen before a batch."""
        row = self.marks.before(spark, batch_id).first()
        return tuple(row) if row else (None, None)

    def add(self, rows: DataFrame, complete_us: int | None, largest_us: int | None, batch_id: int) -> None:
        """Count ``rows`` (ts and keys), then close all windows that end by ``complete_us``."""
        spark = rows.sparkSession
        closed, _ = self.mark(spark, batch_id)
        until = closed if complete_us is None else max(complete_us // self.slide_us * self.slide_us, closed or 0)
        new = rows.select(floor_to("ts", self.slide).alias("pane"), *self.keys, F.lit(1).cast("bigint").alias("n"))
        every = self.panes.before(spark, batch_id).unionByName(new)
        if closed is not None:
            every = every.filter(F.col("pane") + self.size_us > closed)
        panes = self.panes.leave(every.groupBy("pane", *self.keys).agg(F.sum("n").alias("n")), batch_id)
        due = panes.filter(F.col("pane") < F.lit(until)) if until is not None and until != closed else panes.limit(0)
        counts = tail_trimmed_window_counts(due.withColumn("ts", ts_from_us("pane")), "ts", self.keys, self.size, self.slide, self.n,
                                            [F.col(k) for k in self.keys], weight="n", counted=True)
        end = F.unix_micros("window_end")
        counts = counts.filter((end > F.lit(closed if closed is not None else -2**63)) & (end <= F.lit(until if until is not None else -2**63)))
        ranked = top_n(counts, "window_end", [F.col("count").desc(), *map(F.col, self.keys)], self.n)
        self.write(ranked.select("window_end", F.col("rank").cast("int").alias("rank"), *self.keys, "count"), batch_id)
        self.marks.leave(spark.createDataFrame([(until, largest_us)], self.marks.schema), batch_id)
