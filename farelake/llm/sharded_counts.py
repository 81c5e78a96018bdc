"""Count 64-bit keys over a corpus, and score texts against counts too large for a single machine.

Counts are sharded by key. For scoring, documents are hash-partitioned into blocks. Each block sends one lookup
request per shard for its distinct keys, and the responses are cogrouped with the block. Nothing is broadcast,
texts are shuffled once, and even a hot key costs one entry per block. Keys are shuffled as packed arrays, not rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, lit, octet_length, pmod, xxhash64

from farelake.llm.corpus import select_texts
from farelake.llm.tasks import iter_chunks, map_rows, to_batches
from farelake.operators.frames import union_all
from farelake.scratch import carry_over

BLOCK_BYTES = 16 * 2**20
# A task flushes its partial counts once it has buffered this many distinct keys.
TASK_KEYS = 2_000_000

_COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "keys": pa.binary(), "values": pa.binary()}
)


class KeyScheme(Protocol):
    """Interface for extracting a model's keys from texts."""

    def keys(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the int64 keys of all texts in order, and the number of keys per text (at least one)."""

    def shard_keys(self, keys: np.ndarray) -> np.ndarray:
        """Return a well-distributed hash for each key. Keys with equal hashes go to the same shard."""


class Scorer(Protocol):
    """Interface for computing a model's scores from counts. Runs on the executors."""

    columns: tuple[str, ...]

    def values(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Given a shard's sorted keys and counts, return a function mapping any key of that shard to a value."""

    def terms(self, values: np.ndarray) -> Sequence[np.ndarray]:
        """Return each value's additive contribution to each of its text's score `columns`."""


@dataclass(frozen=True)
class ShardedCounts:
    """One row per `shard` with sorted `keys` and their counts as `values`, plus `total` and `distinct` key counts."""

    scheme: KeyScheme
    shards: int
    rows: DataFrame
    total: int
    distinct: int


def count_keys(docs: DataFrame, scheme: KeyScheme, num_shards: int) -> ShardedCounts:
    """Count keys over the full text of every document, including duplicate rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _merge_counts(
            map(_count_chunk_keys, _keys_by_chunk(batches, scheme)), TASK_KEYS
        ):
            splits = _split_by_shard(keys, scheme, num_shards)
            yield from to_batches(
                (
                    _serialize_shard(shard, keys[idx], counts[idx])
                    for shard, idx in splits
                ),
                _COUNTS_SCHEMA,
            )

    def merge_partial_counts(rows: Iterator[dict]) -> Iterator[dict]:
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            for keys, counts in _merge_counts(map(unpacked, shard_rows), math.inf):
                yield _serialize_shard(shard, keys, counts) | {
                    "total": int(counts.sum()),
                    "distinct": len(keys),
                }

    schema = "shard bigint, keys binary, values binary"
    partial_counts = (
        select_texts(docs).select("text").mapInArrow(count_partition, schema)
    )
    by_shard = partial_counts.repartition("shard").sortWithinPartitions("shard")
    merged = map_rows(
        by_shard, merge_partial_counts, f"{schema}, total bigint, distinct bigint"
    )
    merged = carry_over(merged)
    total, distinct = merged.agg(F.sum("total"), F.sum("distinct")).first()
    return ShardedCounts(
        scheme, num_shards, merged.drop("total", "distinct"), total or 0, distinct or 0
    )


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Return the block count, at least one per core. With this many shards, each holds a block's worth of keys."""
    total_bytes = (
        select_texts(docs).agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    )
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )


def score_texts(
    docs: DataFrame, models: Sequence[tuple[ShardedCounts, Scorer]], blocks: int
) -> DataFrame:
    """Score each row, returning `doc_id` and every scorer's columns as doubles."""
    layouts = [(counts.scheme, counts.shards) for counts, _ in models]
    scorers = [scorer for _, scorer in models]

    def build_requests(block: pa.Table) -> pa.Table:
        requests = []
        for model, (scheme, num_shards) in enumerate(layouts):
            ((keys, _),) = _merge_counts(
                map(_count_chunk_keys, _keys_by_chunk(block.to_batches(), scheme)),
                math.inf,
            )
            routing_key = {"model": model, "block": block["block"][0].as_py()}
            splits = _split_by_shard(keys, scheme, num_shards)
            requests += [
                routing_key | {"shard": shard, "keys": keys[idx].tobytes()}
                for shard, idx in splits
            ]
        return pa.Table.from_pylist(requests)

    def lookup_values(rows: Iterator[dict]) -> Iterator[dict]:
        for (model, _), shard_rows in groupby(rows, itemgetter("model", "shard")):
            lookup = scorers[model].values(np.empty(0, np.int64), np.empty(0))
            for row in shard_rows:
                if row["block"] is None:
                    lookup = scorers[model].values(*unpacked(row))
                else:
                    yield row | {
                        "values": lookup(np.frombuffer(row["keys"], np.int64)).tobytes()
                    }

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        result = {"doc_id": block["doc_id"]}
        response_rows = responses.to_pylist()
        for model, ((scheme, _), scorer) in enumerate(
            zip(layouts, scorers, strict=True)
        ):
            model_responses = (
                unpacked(row) for row in response_rows if row["model"] == model
            )
            keys, values = map(np.concatenate, zip(*model_responses, strict=True))
            index, terms, sums = pd.Index(keys), scorer.terms(values), []
            for keys, lengths in _keys_by_chunk(block.to_batches(), scheme):
                positions, starts = (
                    index.get_indexer(keys),
                    np.cumsum(lengths) - lengths,
                )
                sums.append(
                    [
                        np.add.reduceat(term[positions], starts, dtype=float)
                        for term in terms
                    ]
                )
            result |= dict(zip(scorer.columns, np.hstack(sums), strict=True))
        return pa.table(result)

    # Over-partition so blocks rarely share a task. Both consumers of the texts reuse this shuffle.
    num_partitions = max(
        4 * blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    texts = select_texts(docs).withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(blocks))
    )
    by_block = texts.repartition(num_partitions, "block").groupBy("block")
    requests = by_block.applyInArrow(
        build_requests, "model bigint, block bigint, shard bigint, keys binary"
    )
    count_dfs = (
        counts.rows.selectExpr("*", f"{model} AS model", "NULL AS block")
        for model, (counts, _) in enumerate(models)
    )
    combined = union_all(
        [requests.withColumn("values", lit(None).cast("binary")), *count_dfs]
    )
    combined = combined.repartition("model", "shard").sortWithinPartitions(
        "model", "shard", asc_nulls_first("block")
    )
    responses = map_rows(
        combined,
        lookup_values,
        "model bigint, block bigint, keys binary, values binary",
    )
    score_schema = ", ".join(
        f"{name} double" for scorer in scorers for name in scorer.columns
    )
    return by_block.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, f"doc_id bigint, {score_schema}"
    )


def unpacked(pack: dict) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a row's packed keys and values into arrays."""
    return np.frombuffer(pack["keys"], np.int64), np.frombuffer(
        pack["values"], np.float64
    )


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values for each."""
    order = np.argsort(keys, kind="stable")
    starts = _run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts, dtype=float)


def lookup_keys(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the query keys present in `sorted_keys`, and the indices of those matches."""
    indices = np.searchsorted(sorted_keys, queries)
    is_present = (
        sorted_keys.take(indices, mode="clip") == queries
        if len(sorted_keys)
        else np.zeros(queries.shape, bool)
    )
    return is_present, indices[is_present]


def _serialize_shard(shard: int, keys: np.ndarray, values: np.ndarray) -> dict:
    return {"shard": shard, "keys": keys.tobytes(), "values": values.tobytes()}


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def _keys_by_chunk(
    batches: Iterable[pa.RecordBatch], scheme: KeyScheme
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        scheme.keys(chunk["text"].cast(pa.binary()).to_pylist())
        for chunk in iter_chunks(batches)
    )


def _count_chunk_keys(
    chunk: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(chunk[0], return_counts=True)


def _merge_counts(
    partials: Iterable[tuple[np.ndarray, np.ndarray]], max_keys: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Incrementally merge (keys, counts) pairs, flushing at `max_keys` distinct keys and at the end of input."""

    def merge_buffer() -> tuple[np.ndarray, np.ndarray]:
        return sum_by_key(*map(np.concatenate, zip(*buffer, strict=True)))

    buffer, num_unmerged = [], 0
    for partial in partials:
        buffer.append(partial)
        num_unmerged += len(partial[0])
        if num_unmerged >= max(TASK_KEYS // 2, len(buffer[0][0])):
            buffer, num_unmerged = [merge_buffer()], 0
            if len(buffer[0][0]) >= max_keys:
                yield buffer.pop()
    if buffer:
        yield merge_buffer()


def _split_by_shard(
    keys: np.ndarray, scheme: KeyScheme, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    shard_ids = scheme.shard_keys(keys) % num_shards
    order = np.argsort(shard_ids, kind="stable")
    for start, end in pairwise([*_run_starts(shard_ids[order]), len(keys)]):
        yield int(shard_ids[order[start]]), order[start:end]
