"""Key-value upserts: last write wins per key.

Rows are first reduced to the last write per key (by a sequence column), so a
store receives each key once per run and a rerun writes the same contents.
``upsert_key_value`` sends them from every partition through a client made by
a caller-supplied factory (for example a hash-set command per field).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_write_per_key(df: DataFrame, keys: list[str], value: str, seq: str) -> DataFrame:
    """The ``value`` of the row with the largest ``seq`` for every key."""
    return df.groupBy(*keys).agg(F.max_by(value, seq).alias(value))


def upsert_key_value(df: DataFrame, keys: list[str], value: str, seq: str, client_factory: Callable,
                     batch_size: int = 1000) -> None:
    """Upsert the last write per key into an external store.

    ``client_factory()`` returns an object with ``upsert(list[tuple[key, value]])``
    where ``key`` is the tuple of key columns.
    """
    latest = last_write_per_key(df, keys, value, seq)

    def send(rows):
        client = client_factory()
        batch = []
        for r in rows:
            batch.append((tuple(r[k] for k in keys), r[value]))
            if len(batch) >= batch_size:
                client.upsert(batch)
                batch = []
        if batch:
            client.upsert(batch)
        close = getattr(client, "close", None)
        if close:
            close()

    latest.foreachPartition(send)
