"""Stateful processors replayed over states in memory, and the plan of their input."""

from types import SimpleNamespace

import pandas as pd

from tidemark.sources.tables import stream_table
from tidemark.streaming.matching import FirstActions, starts_and_actions
from tidemark.streaming.processors import LoginFailPairs, OrderTimeout

MINUTE = 60_000_000


class States:
    """Keeps the states and timers of one key as Spark does, and counts the calls."""

    def __init__(self):
        self.calls, self.stored, self.timers = 0, {}, set()

    def _state(self, name, schema):
        def call(change):
            def called(*args):
                self.calls += 1
                return change(*args)
            return called

        stored = self.stored
        return SimpleNamespace(
            exists=call(lambda: name in stored), clear=call(lambda: stored.pop(name, None)), update=call(lambda v: stored.update({name: v})),
            put=call(lambda v: stored.update({name: list(v)})), appendList=call(lambda v: stored.update({name: stored.get(name, []) + v})),
            get=call(lambda: iter(stored.get(name, [])) if name in self.lists else stored.get(name)))

    lists = ("buffer", "waiting")
    getValueState = getListState = _state

    def registerTimer(self, at):
        self.calls += 1
        self.timers.add(at)

    def deleteTimer(self, at):
        self.calls += 1
        self.timers.discard(at)

    def listTimers(self):
        self.calls += 1
        return iter(sorted(self.timers))


def replay(processor, batches, states=None):
    """Give ``(rows, watermark in us)`` to the processor of key 7, batch by batch; returns all output rows."""
    states = states or States()
    processor.key_columns = ["key"]
    processor.init(states)
    out = []
    for rows, wm_us in batches:
        times = SimpleNamespace(getCurrentWatermarkInMs=lambda: wm_us // 1000)
        if rows:
            assert not list(processor.handleInputRows((7,), iter([pd.DataFrame(rows, columns=processor.columns)]), times))
        for at in sorted(t for t in states.timers if t < wm_us // 1000):
            for frame in processor.handleExpiredTimer((7,), times, None):
                out.extend(frame.itertuples(index=False, name=None))
            states.timers.discard(at)
    return out


def test_device_without_starts_costs_few_state_calls():
    states = States()
    assert replay(FirstActions(30 * MINUTE), [([(5 * MINUTE, 1, 1, "a")], 0), ([], 90 * MINUTE)], states) == []
    assert states.calls <= 6 and not states.stored and not states.timers


def test_rows_without_time_or_behind_the_watermark_are_left_out():
    start, action = (70 * MINUTE, 0, 2, None), (71 * MINUTE, 1, 2**53 + 1, None)
    late = (10 * MINUTE, 1, 9, "late")
    found = replay(FirstActions(30 * MINUTE), [([action, (None, 1, 8, "no time"), start], 0), ([late], 60 * MINUTE), ([], 200 * MINUTE)])
    assert found == [(7, 2, 70 * MINUTE, 2**53 + 1, None, 71 * MINUTE)]


def test_payloads_are_parsed_once_per_stream(spark, sf001, capsys):
    logs = stream_table(spark, sf001, "app_log")
    starts_and_actions(logs, logs, "1 minute").explain()
    assert capsys.readouterr().out.count("from_json(") == 2


def test_finished_order_costs_few_state_calls():
    states = States()
    order = [(5 * MINUTE, 0), (6 * MINUTE, 1), (6 * MINUTE, 1)]
    assert replay(OrderTimeout(), [(order, 0), ([], 600 * MINUTE)], states) == [(7, "paid", 5 * MINUTE, 6 * MINUTE, 1)]
    assert states.calls <= 6 and not states.stored and not states.timers


def test_unpaid_order_is_revised_by_a_late_payment():
    batches = [([(0, 0)], 0), ([], 20 * MINUTE), ([(30 * MINUTE, 1)], 20 * MINUTE), ([], 40 * MINUTE)]
    found = replay(OrderTimeout(), batches)
    assert [r[:3] for r in found] == [(7, "unpaid", 0), (7, "paid_late", 0)] and found[1][3:] == (30 * MINUTE, 2)


def test_failures_are_kept_only_while_another_can_pair():
    states, second = States(), 1_000_000
    first = [([(10 * second,), (10 * second,)], 0), ([], 12 * second)]
    assert replay(LoginFailPairs(2 * second), first, states) == [(7, 10 * second, 10 * second)]
    assert states.stored == {"last_fail": (10 * second,)}
    second_batch = [([(12 * second,)], 12 * second), ([], 60 * second)]
    assert replay(LoginFailPairs(2 * second), second_batch, states) == [(7, 10 * second, 12 * second)]
    assert not states.stored and not states.timers
