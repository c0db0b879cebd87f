"""Per-key event-time replay for stateful stream operators.

A stateful processor sees each micro-batch's rows unsorted, and rows can
arrive out of order within the watermark delay.  ``OrderedProcessor`` keeps a
key's rows in list state until the watermark passes them; then no earlier row
can still arrive (Spark drops rows behind the watermark), so it hands them to
``process`` sorted, together with the watermark.  Rows that arrive already
behind the watermark are dropped as late.  Subclasses keep their own
state and say through ``due_us`` when they next need a timer (a deadline, a
day end, an expiry) even without buffered rows.  One event-time timer per key
is kept at the earliest moment anything is due.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


class OrderedProcessor(StatefulProcessor):
    """Buffer rows per key and replay them in ``sort_cols`` order once the watermark passes them.

    ``columns``/``column_types`` describe the buffered columns; ``t_us`` (event
    time in epoch microseconds) must be among them.  Output rows carry the
    grouping key first, under ``key_columns``.
    """

    columns: list[str] = []
    column_types: list[str] = []
    sort_cols: list[str] = ["t_us"]
    output_columns: list[str] = []
    key_columns: list[str] = []

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        ddl = ", ".join(f"{c} {t}" for c, t in zip(self.columns, self.column_types))
        self.buffer = handle.getListState("buffer", ddl)
        self.timer = handle.getValueState("timer", "at_ms bigint")
        self.setup(handle)

    # --- hooks ---------------------------------------------------------------
    def setup(self, handle: StatefulProcessorHandle) -> None:
        """Create the subclass's own state."""

    def process(self, key: tuple, rows: pd.DataFrame, wm_us: int) -> list[tuple]:
        """Apply released rows (sorted) and everything due before ``wm_us``; return output rows."""
        raise NotImplementedError

    def due_us(self) -> int | None:
        """Event time (microseconds) at which the key needs attention without new rows, if any."""
        return None

    # --- machinery -----------------------------------------------------------
    def _schedule(self, at_us: int | None) -> None:
        """Keep exactly one timer, at the first millisecond after ``at_us`` (none when ``None``)."""
        current = self.timer.get()[0] if self.timer.exists() else None
        want = None if at_us is None else at_us // 1000 + 1
        if current == want:
            return
        if current is not None:
            self.handle.deleteTimer(current)
            self.timer.clear()
        if want is not None:
            self.handle.registerTimer(want)
            self.timer.update((want,))

    def _tuples(self, frame: pd.DataFrame) -> list[tuple]:
        """Rows as tuples of plain Python values matching the buffer schema (pandas NaN becomes None)."""
        cols = []
        for c, t in zip(self.columns, self.column_types):
            if t in ("bigint", "int"):
                cols.append([None if pd.isna(v) else int(v) for v in frame[c]])
            else:
                cols.append([None if (v is None or (isinstance(v, float) and pd.isna(v))) else v for v in frame[c]])
        return list(zip(*cols))

    def _next_due(self, buffered_min: int | None) -> int | None:
        cands = [x for x in (buffered_min, self.due_us()) if x is not None]
        return min(cands) if cands else None

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frames = [f[self.columns] for f in rows]
        new = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=self.columns)
        # Rows behind the watermark are late: rows after them in time may already have been replayed.
        wm_ms = timerValues.getCurrentWatermarkInMs()
        if wm_ms is not None and wm_ms > 0:
            new = new[new["t_us"] >= wm_ms * 1000]
        if len(new):
            self.buffer.appendList(self._tuples(new))
            first = int(new["t_us"].min())
            current = self.timer.get()[0] if self.timer.exists() else None
            if current is None or first // 1000 + 1 < current:
                self._schedule(first)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.timer.clear()
        wm_us = timerValues.getCurrentWatermarkInMs() * 1000
        held = pd.DataFrame(list(self.buffer.get()), columns=self.columns) if self.buffer.exists() else pd.DataFrame(columns=self.columns)
        ready = held[held["t_us"] < wm_us].sort_values(self.sort_cols, kind="stable")
        rest = held[held["t_us"] >= wm_us]
        self.buffer.clear()
        if len(rest):
            self.buffer.put(self._tuples(rest))
        out = self.process(key, ready.reset_index(drop=True), wm_us)
        self._schedule(self._next_due(int(rest["t_us"].min()) if len(rest) else None))
        if out:
            frame = pd.DataFrame(out, columns=self.output_columns)
            for i, name in enumerate(self.key_columns):
                frame.insert(i, name, key[i])
            yield frame

    def close(self) -> None:
        pass


class OrderedRows(OrderedProcessor):
    """The same replay for streams of many keys that have a few rows each, such as users or orders.

    There the work per key decides the cost.  ``process`` gets sorted tuples of ``columns``, since a pandas
    frame takes far longer to build than to replay, and states are called only where needed, as each call is
    a message to Spark.  Values are still asked for before they are read: Spark logs a warning when one is missing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", ", ".join(f"{c} {t}" for c, t in zip(self.columns, self.column_types)))
        self._time, self._sort_places = self.columns.index("t_us"), [self.columns.index(c) for c in self.sort_cols]
        self.setup(handle)

    def process(self, key: tuple, rows: list[tuple], wm_us: int) -> list[tuple]:
        raise NotImplementedError

    def _order(self, row: tuple) -> list[tuple]:
        """Sorts rows by ``sort_cols``, nulls last."""
        return [(row[i] is None, row[i]) for i in self._sort_places]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        wm_ms = timerValues.getCurrentWatermarkInMs()
        first = None
        for frame in rows:
            new = [row for row in self._tuples(frame) if row[self._time] is not None]
            # Rows behind the watermark are late: rows after them in time may already have been replayed.
            if wm_ms is not None and wm_ms > 0:
                new = [row for row in new if row[self._time] >= wm_ms * 1000]
            if new:
                self.buffer.appendList(new)
                first = min([row[self._time] for row in new] + ([] if first is None else [first]))
        if first is not None:
            at, current = first // 1000 + 1, min(self.handle.listTimers(), default=None)
            if current is None or at < current:
                if current is not None:
                    self.handle.deleteTimer(current)
                self.handle.registerTimer(at)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm_us = timerValues.getCurrentWatermarkInMs() * 1000
        held = list(self.buffer.get())
        rest = [row for row in held if row[self._time] >= wm_us]
        if rest:
            self.buffer.put(rest)
        elif held:
            self.buffer.clear()
        out = self.process(key, sorted((row for row in held if row[self._time] < wm_us), key=self._order), wm_us)
        # Spark removes the timer that has expired; it was the key's only one.
        due = self._next_due(min((row[self._time] for row in rest), default=None))
        if due is not None:
            self.handle.registerTimer(due // 1000 + 1)
        if out:
            # As objects, since numbers next to missing ones would become floats and lose digits.
            yield pd.DataFrame([(*key, *row) for row in out], columns=[*self.key_columns, *self.output_columns], dtype=object)
