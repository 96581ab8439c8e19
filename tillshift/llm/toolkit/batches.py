"""Batching helpers that bound Python worker memory regardless of Spark's input batch size."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Item = TypeVar("Item")

CHUNK_BYTES = 4 * 1024**2
_CONVERSION_BATCH_SIZE = 256


def iter_rows(batches: Iterable[pa.Array | pa.RecordBatch]) -> Iterator:
    """Yield array values, or record batch rows as dicts, converting from Arrow in small slices."""
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_SIZE):
            yield from batch.slice(start, _CONVERSION_BATCH_SIZE).to_pylist()


def chunked(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int = CHUNK_BYTES
) -> Iterator[list[Item]]:
    """Group consecutive items into lists of about `limit` bytes. Each item counts as at least 256 bytes."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += max(size_fn(item), 256)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
