"""One-to-one pairing of payments and receipts in time order, over rows sorted by transaction."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

ROWS = "tx_id string, t_us bigint, is_receipt int, order_id bigint, pay_channel string"
PAIRS = "tx_id string, outcome string, order_id bigint, pay_us bigint, receipt_us bigint, pay_channel string"


def pair_rows(rows: DataFrame, horizon_us: int, until_us: int) -> DataFrame:
    """Pair the payments and receipts (``ROWS``) of each transaction that are at most ``horizon_us`` apart, earliest first.

    Returns ``PAIRS``; ``outcome`` is null for rows without a partner that may still find one after ``until_us``.
    """
    ship_package(rows.sparkSession)
    names = [column.split()[0] for column in ROWS.split(", ")]
    return rows.select(*names).repartition("tx_id").sortWithinPartitions(*names).mapInArrow(_pairing(horizon_us, until_us), PAIRS)


def _pairing(horizon_us: int, until_us: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("tx_id", pa.string()), ("outcome", pa.string()), ("order_id", pa.int64()), ("pay_us", pa.int64()),
                        ("receipt_us", pa.int64()), ("pay_channel", pa.string())])

    def alone(row: tuple) -> tuple:
        tx, t, is_receipt, order, channel = row
        over = t < until_us - horizon_us
        return (tx, "receipt_only" if over else None, None, None, t, channel) if is_receipt else (tx, "pay_only" if over else None, order, t, None, None)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[tuple] = deque()  # rows of one transaction and one side
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                tx, t, is_receipt, order, channel = row
                while waiting and (waiting[0][0] != tx or waiting[0][1] < t - horizon_us):
                    out.append(alone(waiting.popleft()))
                if not waiting or waiting[0][2] == is_receipt:
                    waiting.append(row)
                    continue
                _, other_t, _, other_order, other_channel = waiting.popleft()
                out.append((tx, "matched", other_order, other_t, t, channel) if is_receipt else (tx, "matched", order, t, other_t, other_channel))
            yield _record_batch(out, schema)
        yield _record_batch([alone(row) for row in waiting], schema)

    return pair


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def as_rows(pairs: DataFrame) -> DataFrame:
    """Unpaired rows of ``PAIRS`` as ``ROWS`` again."""
    return pairs.select("tx_id", F.coalesce("pay_us", "receipt_us").alias("t_us"), F.col("receipt_us").isNotNull().cast("int").alias("is_receipt"),
                        "order_id", "pay_channel")
