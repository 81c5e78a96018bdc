"""Helpers that keep the memory of Python tasks bounded."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sized
from itertools import pairwise
from operator import length_hint
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20
CACHE_MAX_ENTRIES = 400_000
CACHE_MAX_KEY_LENGTH = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices containing at most `CHUNK_BYTES` of `column`, plus one value."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as dicts, transferring them in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(func(_to_rows(batches)), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches of about `CHUNK_BYTES` elements, bytes or characters."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(length_hint(value, 8) for value in row.values())
        if size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * CHUNK_BYTES // (batch.nbytes + 1))
        for start in range(0, batch.num_rows, rows_per_chunk):
            yield from batch.slice(start, rows_per_chunk).to_pylist()


class WordCache(dict):
    """Memoize `compute(word)` as `cache[word]`. Only short words are cached, and the cache is cleared when full."""

    def __init__(self, compute: Callable[[Any], Any]):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: Sized) -> Any:
        value = self.compute(word)
        if len(word) <= CACHE_MAX_KEY_LENGTH:
            if len(self) >= CACHE_MAX_ENTRIES:
                self.clear()
            self[word] = value
        return value


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, so executors do not need the library."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
