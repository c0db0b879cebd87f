"""Stateful stream processors built on ``OrderedProcessor``: each replays a key's rows in event-time order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.streaming.ordered import OrderedProcessor, OrderedRows

US = 1_000_000


class LoginFailPairs(OrderedRows):
    """Per user: consecutive failures at most ``within`` apart."""

    columns = ["t_us"]
    column_types = ["bigint"]
    output_columns = ["first_us", "second_us"]

    def __init__(self, within_us: int = 2 * US):
        self.within_us = within_us

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_fail", "t_us bigint")

    def process(self, key, rows: list[tuple], wm_us: int) -> list[tuple]:
        known = self.last.exists()
        last = self.last.get()[0] if known else None
        out = []
        for (t,) in rows:
            if last is not None and t - last <= self.within_us:
                out.append((last, t))
            last = t
        # Later rows are not before the watermark, so most failures have none to pair with and need not be kept.
        if last is not None and last + self.within_us >= wm_us:
            self.last.update((last,))
        elif known:
            self.last.clear()
        return out


class PaymentOutcomes(OrderedProcessor):
    """Per order: each create ends as ``paid`` at the first pay less than ``within`` after it, else as ``timed_out``."""

    columns = ["t_us", "is_pay"]
    column_types = ["bigint", "int"]
    sort_cols = ["t_us", "is_pay"]
    output_columns = ["create_us", "outcome", "end_us"]

    def __init__(self, within_us: int = 900 * US):
        self.within_us = within_us

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = handle.getListState("waiting", "create_us bigint")
        self._due = None

    def process(self, key, rows: pd.DataFrame, wm_us: int) -> list[tuple]:
        waiting = [w[0] for w in self.waiting.get()] if self.waiting.exists() else []
        out = []

        def time_out(until: int) -> list[int]:
            out.extend((c, "timed_out", c + self.within_us) for c in waiting if c + self.within_us <= until)
            return [c for c in waiting if c + self.within_us > until]

        for t, is_pay in zip(rows["t_us"].tolist(), rows["is_pay"].tolist()):
            if is_pay:
                out.extend((c, "paid", t) for c in time_out(t))
                waiting = []
            else:
                waiting.append(t)
        waiting = time_out(wm_us)
        self.waiting.clear()
        if waiting:
            self.waiting.put([(int(c),) for c in waiting])
        self._due = min(waiting) + self.within_us if waiting else None
        return out

    def due_us(self):
        return self._due


class RunningLevels(OrderedProcessor):
    """Per sensor: running maximum, sum and minimum with each distinct reading, its number, and the sum of the last ``size``.

    Readings equal in time and level are one, with the smallest id; all of a time are released together.
    """

    columns = ["t_us", "reading_id", "level"]
    column_types = ["bigint", "bigint", "int"]
    sort_cols = ["t_us", "reading_id"]
    output_columns = ["reading_id", "t_us", "level", "running_max", "running_sum", "running_min", "position", "level_sum"]

    def __init__(self, size: int = 3):
        self.size = size

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", "n bigint, high int, total bigint, low int")
        self.recent = handle.getListState("recent", "level int")

    def process(self, key, rows: pd.DataFrame, wm_us: int) -> list[tuple]:
        n, high, total, low = self.totals.get() if self.totals.exists() else (0, None, 0, None)
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        out = []
        rows = rows.drop_duplicates(["t_us", "level"])
        for t, reading, level in zip(rows["t_us"].tolist(), rows["reading_id"].tolist(), rows["level"].tolist()):
            n, total = n + 1, total + level
            high, low = (level, level) if n == 1 else (max(high, level), min(low, level))
            recent = [*recent, level][-self.size:]
            out.append((reading, t, level, high, total, low, n, sum(recent)))
        if out:
            self.totals.update((n, high, total, low))
            self.recent.put([(level,) for level in recent])
        return out


class RisingAlert(OrderedProcessor):
    """Per sensor: a strict rise arms a timer unless armed, a non-rise disarms, a passed deadline fires."""

    columns = ["t_us", "reading_id", "level"]
    column_types = ["bigint", "bigint", "int"]
    sort_cols = ["t_us", "reading_id"]
    output_columns = ["alert_us"]

    def __init__(self, duration_us: int = 5 * US):
        self.duration_us = duration_us

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("rise", "last int, deadline bigint")
        self._deadline = None

    def process(self, key, rows: pd.DataFrame, wm_us: int) -> list[tuple]:
        last, deadline = self.state.get() if self.state.exists() else (0, None)
        # Distinct readings: copies with equal time and level count once (the first reading id wins).
        rows = rows.drop_duplicates(["t_us", "level"], keep="first")
        out = []
        for t, level in zip(rows["t_us"].tolist(), rows["level"].tolist()):
            if deadline is not None and t > deadline:
                out.append((int(deadline),))
                deadline = None
            if level > last:
                if deadline is None:
                    deadline = t + self.duration_us
            else:
                deadline = None
            last = level
        if deadline is not None and deadline < wm_us:
            out.append((int(deadline),))
            deadline = None
        self.state.update((int(last), None if deadline is None else int(deadline)))
        self._deadline = deadline
        return out

    def due_us(self):
        return self._deadline


class OrderTimeout(OrderedRows):
    """Per order: report ``unpaid`` at the deadline and revise to ``paid_late`` within the retention period."""

    columns = ["t_us", "is_pay"]
    column_types = ["bigint", "int"]
    sort_cols = ["t_us", "is_pay"]
    output_columns = ["status", "create_us", "pay_us", "rev"]

    def __init__(self, timeout_us: int = 900 * US, retention_us: int = 7200 * US):
        self.timeout_us = timeout_us
        self.retention_us = retention_us

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(
            "order", "create_us bigint, pay_us bigint, unpaid_sent boolean, rev int, first_us bigint")
        self._due = None

    def _emit(self, out, status, create, pay, rev):
        out.append((status, create, pay, rev + 1))
        return rev + 1

    def process(self, key, rows: list[tuple], wm_us: int) -> list[tuple]:
        known = self.state.exists()
        create, pay, unpaid_sent, rev, first = self.state.get() if known else (None, None, False, 0, None)
        out = []
        for t, is_pay in rows:
            first = t if first is None else first
            if create is not None and pay is None and not unpaid_sent and t > create + self.timeout_us:
                rev = self._emit(out, "unpaid", create, None, rev)
                unpaid_sent = True
            if is_pay:
                if pay is not None:
                    continue
                pay = t
                if create is None:
                    rev = self._emit(out, "no_create", None, pay, rev)
                elif pay - create <= self.timeout_us:
                    rev = self._emit(out, "paid", create, pay, rev)
                else:
                    rev = self._emit(out, "paid_late", create, pay, rev)
            elif create is None:
                create = t
                if pay is not None:
                    # the pay came first: a pay before its create is on time
                    rev = self._emit(out, "paid", create, pay, rev)
        if create is not None and pay is None and not unpaid_sent and create + self.timeout_us < wm_us:
            rev = self._emit(out, "unpaid", create, None, rev)
            unpaid_sent = True
        anchor = create if create is not None else pay
        expire = anchor + self.timeout_us + self.retention_us
        if expire < wm_us:
            if known:
                self.state.clear()
            self._due = None
        else:
            self.state.update((create, pay, bool(unpaid_sent), int(rev), first))
            pending_deadline = create + self.timeout_us if (create is not None and pay is None and not unpaid_sent) else None
            self._due = min(x for x in (pending_deadline, expire) if x is not None)
        return out

    def due_us(self):
        return self._due


class SensorDigest(OrderedProcessor):
    """A keyed process with value, list and map state: per distinct reading, the previous level, the
    mean of the last three levels and how often its level band was seen so far; ``after`` the first
    reading a one-off timer event fires."""

    columns = ["t_us", "reading_id", "level"]
    column_types = ["bigint", "bigint", "int"]
    sort_cols = ["t_us", "reading_id"]
    output_columns = ["kind", "reading_id", "t_us", "level", "previous_level", "recent_mean", "band_seen"]

    def __init__(self, after_us: int = 5 * US):
        self.after_us = after_us

    def setup(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "level int, first_us bigint, fired boolean")
        self.recent = handle.getListState("recent", "level int")
        self.bands = handle.getMapState("bands", "band string", "seen bigint")
        self._due = None

    @staticmethod
    def band(level: int) -> str:
        return "normal" if level < 50 else ("warn" if level < 80 else "alarm")

    def process(self, key, rows: pd.DataFrame, wm_us: int) -> list[tuple]:
        prev, first, fired = self.last.get() if self.last.exists() else (None, None, False)
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        # distinct readings: a copy with equal time and level (from the other feed) counts once
        rows = rows.drop_duplicates(["t_us", "level"], keep="first")
        # Map state is read and written once per band, not with every reading.
        counts = {b: self.bands.getValue((b,))[0] if self.bands.containsKey((b,)) else 0 for b in {self.band(x) for x in rows["level"].tolist()}}
        out = []
        for rid, t, level in zip(rows["reading_id"].tolist(), rows["t_us"].tolist(), rows["level"].tolist()):
            if first is None:
                first = t
            if not fired and t > first + self.after_us:
                out.append(("timer", None, int(first + self.after_us), None, None, None, None))
                fired = True
            b = self.band(level)
            counts[b] += 1
            recent = (recent + [level])[-3:]
            out.append(("reading", int(rid), int(t), int(level), prev, float(sum(recent)) / len(recent), counts[b]))
            prev = level
        for b, seen in counts.items():
            self.bands.updateValue((b,), (seen,))
        if first is not None and not fired and first + self.after_us < wm_us:
            out.append(("timer", None, int(first + self.after_us), None, None, None, None))
            fired = True
        self.last.update((prev, first, bool(fired)))
        self.recent.clear()
        if recent:
            self.recent.put([(x,) for x in recent])
        self._due = None if fired or first is None else first + self.after_us
        return out

    def due_us(self):
        return self._due


class CountChangelog(StatefulProcessor):
    """Per key, in arrival order (``seq``): the first row adds count 1; every later row retracts the old
    count and adds the new one.  Needs no event time; the count lives in value state."""

    def __init__(self, key_columns: list[str]):
        self.key_columns = key_columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n bigint")

    def handleInputRows(self, key, rows, timerValues):
        frame = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        n = self.count.get()[0] if self.count.exists() else 0
        out = []
        for s in frame["seq"].tolist():
            if n > 0:
                out.append((int(s), False, n))
            n += 1
            out.append((int(s), True, n))
        self.count.update((n,))
        result = pd.DataFrame(out, columns=["seq", "add", "count"])
        for i, name in enumerate(self.key_columns):
            result.insert(i, name, key[i])
        yield result

    def close(self) -> None:
        pass
