"""Search-index documents and a bulk sender with retries.

Documents are ``{"data": <raw line>}`` JSON objects built on the JVM side with
``to_json``.  ``index_documents`` sends them in bulk from every partition
through a client made by a caller-supplied factory, so any search service
client can be plugged in; a failed bulk request is retried whole, so no
document is lost.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def documents(lines: DataFrame, line: str = "line", doc_id: str | None = None) -> DataFrame:
    """One document per non-empty line: ``body`` and, when ``doc_id`` is given, ``id``."""
    ok = lines.filter(F.col(line).isNotNull() & (F.col(line) != ""))
    cols = [F.to_json(F.struct(F.col(line).alias("data"))).alias("body")]
    if doc_id:
        cols.append(F.col(doc_id).cast("string").alias("id"))
    return ok.select(*cols)


def _send_partition(rows: Iterable, client_factory: Callable, batch_size: int, retries: int, backoff: float) -> None:
    client = client_factory()
    try:
        batch = []
        for r in rows:
            batch.append(r.asDict())
            if len(batch) >= batch_size:
                _bulk(client, batch, retries, backoff)
                batch = []
        if batch:
            _bulk(client, batch, retries, backoff)
    finally:
        close = getattr(client, "close", None)
        if close:
            close()


def _bulk(client, batch: list[dict], retries: int, backoff: float) -> None:
    for attempt in range(retries + 1):
        try:
            client.bulk(batch)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff * (2 ** attempt))


def index_documents(docs: DataFrame, client_factory: Callable, batch_size: int = 500, retries: int = 3,
                    backoff: float = 0.5) -> None:
    """Send documents in bulk from each partition; ``client_factory()`` returns an object with ``bulk(list[dict])``."""
    docs.foreachPartition(lambda rows: _send_partition(rows, client_factory, batch_size, retries, backoff))
