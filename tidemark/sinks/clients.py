"""Per-partition delivery to external stores (key-value hashes, search indexes).

The store client is injected: a factory called once per partition, inside the task, so each
task opens one connection.  Payloads are idempotent: a hash entry is keyed by its field and a
search document by its id, so rewriting the same input leaves the store unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, Protocol

from pyspark.sql import DataFrame


class HashClient(Protocol):
    def hset(self, name: str, mapping: dict[str, str | None]) -> None: ...

    def close(self) -> None: ...


class SearchClient(Protocol):
    def bulk_index(self, index: str, docs: list[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


def _chunks(rows: Iterable[Any], size: int) -> Iterable[list[Any]]:
    chunk: list[Any] = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_hash(entries: DataFrame, name: str, make_client: Callable[[], HashClient],
               field: str = "field", value: str = "value", batch_size: int = 500) -> None:
    """Write ``field -> value`` entries (one per field, e.g. from a latest-per-key aggregate)
    into hash ``name``, one client per partition."""

    def run(rows: Iterable) -> None:
        client = make_client()
        try:
            for chunk in _chunks(rows, batch_size):
                client.hset(name, {r[field]: r[value] for r in chunk})
        finally:
            client.close()

    entries.select(field, value).foreachPartition(run)


def write_documents(docs: DataFrame, index: str, make_client: Callable[[], SearchClient],
                    doc_id: str = "doc_id", source: str = "source", bulk_size: int = 500) -> None:
    """Send ``(doc_id, source)`` documents to ``index`` in bulk requests, one client per
    partition; a re-sent id overwrites the stored document."""

    def run(rows: Iterable) -> None:
        client = make_client()
        try:
            for chunk in _chunks(rows, bulk_size):
                client.bulk_index(index, [(r[doc_id], r[source]) for r in chunk])
        finally:
            client.close()

    docs.select(doc_id, source).foreachPartition(run)
