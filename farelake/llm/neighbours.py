"""Approximate nearest neighbour search over inverted lists using ADSampling (Gao and Long, 2023).

Vectors are randomly rotated, so that any subset of dimensions carries a proportional share of a distance. Each
list is stored in cells with a columnar layout. A scan accumulates one block of dimensions at a time, and prunes a
candidate once a hypothesis test shows that it is further away than the query's current k-th neighbour. The
remaining candidates are scored by exact Euclidean distance on the original vectors.

A vector is ignored if it is null, is all zero, has a null or non-finite component, has a null id, or differs from
the most common length. Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from farelake.llm.tasks import broadcast_object
from farelake.operators.frames import create_local_df
from farelake.operators.ranking import top_per_group
from farelake.scratch import carry_over

LOG = logging.getLogger(__name__)

NEIGHBOURS = 10
RECALL = 0.98
# Maximum number of scalar values in the k-means sample, and number of sampled vectors used to tune the probe count.
SAMPLE_VALUES = 4_000_000
TUNING_QUERIES = 200
SAMPLE_ROWS_PER_LIST = 20
KMEANS_STEPS = 8
CELL_VECTORS = 1024
QUERIES_PER_SCAN = 256
BLOCK_DIMENSIONS = 16
# Number of standard deviations the hypothesis test requires to prune a candidate.
SIGNIFICANCE = 2.1

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, list int, score double"


@dataclass(frozen=True)
class Quantizer:
    """The random rotation matrix and the centroids of the inverted lists."""

    rotation: np.ndarray
    centres: np.ndarray

    def ranked_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, nearest centroid first."""
        return np.argsort(
            _squared_distances(vectors, self.centres), axis=1, kind="stable"
        )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: all valid vectors in `cells`, the list `sizes`, and the `probes` per query."""

    quantizer: Broadcast
    dimensions: int
    sizes: np.ndarray
    cells: DataFrame
    probes: int = 1


def build_index(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    cell_vectors: int = CELL_VECTORS,
) -> VectorIndex:
    """Index every valid (`vec_id`, `embedding`) row, splitting large lists into cells of about `cell_vectors`.

    The probe count is tuned to reach the target `recall` on the true `k` nearest neighbours of the tuning
    queries, which are found by brute force over all rows.
    """
    spark = vectors.sparkSession
    length_counts = (
        _filter_finite_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, num_vectors = length_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = _clean_vectors(vectors, dimensions)
    sample = _sample_vectors(valid_vectors, num_vectors, dimensions)
    quantizer_bc = broadcast_object(spark, quantizer := _fit(sample, num_vectors))

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            distances = _squared_distances(
                _to_matrix(batch["embedding"], dimensions), quantizer_bc.value.centres
            )
            yield batch.append_column(
                "list", pa.array(distances.argmin(axis=1), pa.int32())
            )

    def add_rotated_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell in _slice_batches(batches, 1):
            members = _to_matrix(
                cell["members"].flatten().field("embedding"), dimensions
            )
            columns = np.nan_to_num(
                (members @ quantizer_bc.value.rotation).T.astype(np.float32)
            )
            yield cell.append_column("columns", pa.array([columns.tobytes()]))

    assigned = carry_over(
        valid_vectors.mapInArrow(
            assign_lists, valid_vectors.withColumn("list", lit(None).cast("int")).schema
        )
    )
    sizes = np.zeros(len(quantizer.centres), int)
    for list_id, size in assigned.groupBy("list").count().collect():
        sizes[list_id] = size
    cell_counts = create_local_df(
        spark,
        enumerate(np.ceil(sizes / cell_vectors).astype(int).tolist()),
        "list int, parts int",
    )
    cell_id = pmod(xxhash64("vec_id"), "parts").alias("part")
    cells = assigned.join(broadcast(cell_counts), "list").groupBy("list", cell_id)
    cells = cells.agg(collect_list(struct("vec_id", "embedding")).alias("members"))
    cells = carry_over(
        cells.mapInArrow(
            add_rotated_columns,
            cells.withColumn("columns", lit(None).cast("binary")).schema,
        )
    )
    index = VectorIndex(quantizer_bc, dimensions, sizes, cells)
    return replace(
        index, probes=_tune_probes(index, quantizer, sample[:TUNING_QUERIES], k, recall)
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and exact distance `score`.

    Self-matches are excluded, ties go to the smaller id, and all candidates are returned if there are fewer than `k`.
    The nearest lists are scanned first, and their k-th distance is the initial pruning bound for the other lists.
    """
    queries = _clean_vectors(queries, index.dimensions).withColumnRenamed(
        "vec_id", "query_id"
    )
    first_pass = carry_over(
        _top_k_per_query(
            _scan_lists(
                index, queries.withColumn("radius", lit(math.inf)), k, first=True
            ),
            k,
        )
    )
    radii = first_pass.filter(col("rank") == k).select(
        "query_id", col("score").alias("radius")
    )
    second_pass = _scan_lists(index, queries.join(radii, "query_id"), k, first=False)
    return _top_k_per_query(first_pass.drop("rank").unionByName(second_pass), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def prune_candidate_pairs(
    queries: np.ndarray, columns: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the (query, vector) indices left after pruning, given rotated queries and a cell's rotated `columns`."""
    dimensions, cell_size = columns.shape
    partial_sums = _squared_distances(
        queries[:, :BLOCK_DIMENSIONS], columns[:BLOCK_DIMENSIONS].T.astype(float)
    )
    if cell_size > k + 1:
        # Tighten the radius with the nearest vectors by partial distance. Take k + 1, as one may be the query itself.
        nearest = columns.T[np.argpartition(partial_sums, k, axis=1)[:, : k + 1]]
        radii = np.minimum(
            radii, np.linalg.norm(nearest - queries[:, None], axis=2).max(axis=1)
        )
    # Add a tolerance so that float32 rounding of the columns cannot break a tie.
    thresholds = (radii + 1e-6 * (radii + np.linalg.norm(queries, axis=1))) ** 2

    def threshold_ratio(scanned_dims: int) -> float:
        return min(
            1.0,
            scanned_dims
            / dimensions
            * (1 + SIGNIFICANCE / math.sqrt(scanned_dims)) ** 2,
        )

    query_idx, vector_idx = np.nonzero(
        partial_sums <= thresholds[:, None] * threshold_ratio(BLOCK_DIMENSIONS)
    )
    partial_sums = partial_sums[query_idx, vector_idx]
    for start in range(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS):
        end = start + BLOCK_DIMENSIONS
        for query_column, column in zip(
            queries.T[start:end], columns[start:end], strict=True
        ):
            partial_sums += (
                query_column.take(query_idx) - column.take(vector_idx)
            ) ** 2
        keep_mask = partial_sums <= thresholds[query_idx] * threshold_ratio(end)
        query_idx = query_idx[keep_mask]
        vector_idx = vector_idx[keep_mask]
        partial_sums = partial_sums[keep_mask]
    return query_idx, vector_idx


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("bigint"), "embedding").filter(is_valid)


def _clean_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_finite_vectors(vectors).filter(
        F.size("embedding") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(-1, dimensions)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = QUERIES_PER_SCAN
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def _squared_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        (first**2).sum(axis=1)[:, None] - 2 * first @ second.T + (second**2).sum(axis=1)
    )


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, dimensions: int
) -> np.ndarray:
    limit = max(1, SAMPLE_VALUES // dimensions)
    id_hash = pmod(xxhash64("vec_id"), lit(2**53))
    oversampled = vectors.filter(id_hash < 2.0**53 * 2 * limit / max(num_vectors, 1))
    return _to_matrix(
        oversampled.orderBy(id_hash)
        .limit(limit)
        .toArrow()["embedding"]
        .combine_chunks(),
        dimensions,
    )


def _fit(sample: np.ndarray, num_vectors: int) -> Quantizer:
    """Fit a quantizer with a random rotation and about sqrt(`num_vectors`) k-means centroids."""
    dimensions = sample.shape[1]
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    )
    num_lists = min(math.isqrt(num_vectors), len(sample) // SAMPLE_ROWS_PER_LIST)
    centroids = sample[-num_lists:].copy() if num_lists else np.zeros((1, dimensions))
    for _ in range(KMEANS_STEPS if num_lists else 0):
        chunks = np.array_split(sample, math.ceil(len(sample) / CELL_VECTORS))
        assignments = np.concatenate(
            [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sizes = np.bincount(assignments, minlength=num_lists)
        sums = np.column_stack(
            [np.bincount(assignments, column, num_lists) for column in sample.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return Quantizer(rotation, centroids)


def _tune_probes(
    index: VectorIndex, quantizer: Quantizer, queries: np.ndarray, k: int, recall: float
) -> int:
    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, list_ids = np.empty((len(queries), 0)), np.empty((len(queries), 0), int)
        for cell in _slice_batches(batches, 1):
            distances = _squared_distances(
                queries,
                _to_matrix(
                    cell["members"].flatten().field("embedding"), queries.shape[1]
                ),
            )
            scores = np.hstack([scores, distances])
            list_ids = np.hstack(
                [list_ids, np.full(distances.shape, cell["list"][0].as_py())]
            )
            top_idx = np.argpartition(scores, min(k, scores.shape[1] - 1), axis=1)[
                :, : k + 1
            ]
            scores, list_ids = (
                np.take_along_axis(values, top_idx, axis=1)
                for values in (scores, list_ids)
            )
        query_idx = np.arange(len(queries)).repeat(scores.shape[1])
        yield pa.record_batch(
            {"query": query_idx, "list": list_ids.ravel(), "score": scores.ravel()}
        )

    candidates = index.cells.select("list", "members").mapInArrow(
        brute_force, "query bigint, list bigint, score double"
    )
    # Skip rank 1: each tuning query is in the index, so it is its own nearest neighbour.
    ground_truth = (
        top_per_group(candidates, ["query"], ["score", "list"], k + 1, "rank")
        .filter(col("rank") > 1)
        .collect()
    )
    list_ranks = np.argsort(quantizer.ranked_lists(queries), axis=1)
    min_probes = np.array(
        [list_ranks[row.query, row.list] + 1 for row in ground_truth] or [1]
    )
    probes = int(np.quantile(min_probes, recall, method="higher"))
    LOG.info(
        "%d of %d lists hold %.3f of the true neighbours",
        probes,
        len(index.sizes),
        np.mean(min_probes <= probes),
    )
    return probes


def _scan_lists(
    index: VectorIndex, queries: DataFrame, k: int, first: bool
) -> DataFrame:
    """Return each query's top `k` per cell, from the nearest eighth of its probed lists if `first`, else the rest."""
    quantizer_bc = index.quantizer
    dimensions = index.dimensions
    sizes = index.sizes
    probes = index.probes

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.arange(len(sizes))
        for batch in _slice_batches(batches, 16):
            ranked = quantizer_bc.value.ranked_lists(
                _to_matrix(batch["embedding"], dimensions)
            )
            is_first_pass = (ranks < probes / 8) | (
                np.cumsum(sizes[ranked], axis=1) - sizes[ranked] <= k
            )
            row_idx, rank = np.nonzero(
                is_first_pass if first else ~is_first_pass & (ranks < probes)
            )
            yield batch.take(row_idx).append_column(
                "list", pa.array(ranked[row_idx, rank], pa.int32())
            )

    def scan_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _scan_cell(cell, quantizer_bc.value.rotation, k)
            for cell in _slice_batches(batches, 1)
        )

    routed = queries.mapInArrow(
        route_queries, queries.withColumn("list", lit(None).cast("int")).schema
    )
    # There are at most SAMPLE_VALUES / SAMPLE_ROWS_PER_LIST lists, so per-list counts are small enough to broadcast.
    scan_counts = routed.groupBy("list").agg(
        ceil(count("*") / QUERIES_PER_SCAN).alias("scans")
    )
    max_cell_ids = index.cells.groupBy("list").agg(F.max("part").alias("last_part"))
    batched = routed.join(broadcast(scan_counts), "list").groupBy(
        "list", pmod(xxhash64("query_id"), "scans")
    )
    batched = batched.agg(
        collect_list(struct("query_id", "embedding", "radius")).alias("queries")
    )
    batched = batched.join(broadcast(max_cell_ids), "list")
    batched = batched.select(
        "list",
        "queries",
        explode(sequence(lit(0).cast("bigint"), "last_part")).alias("part"),
    )
    return index.cells.join(batched, ["list", "part"]).mapInArrow(
        scan_cells, _CANDIDATE_SCHEMA
    )


def _scan_cell(cell: pa.RecordBatch, rotation: np.ndarray, k: int) -> pa.RecordBatch:
    members = cell["members"].flatten()
    queries = cell["queries"].flatten()
    dimensions = len(rotation)
    vectors = _to_matrix(members.field("embedding"), dimensions)
    query_vectors = _to_matrix(queries.field("embedding"), dimensions)
    columns = np.frombuffer(cell["columns"][0].as_buffer(), np.float32).reshape(
        dimensions, -1
    )
    query_idx, vector_idx = prune_candidate_pairs(
        query_vectors @ rotation, columns, queries.field("radius").to_numpy(), k
    )

    squared_distances = np.zeros(len(query_idx))
    for query_column, column in zip(query_vectors.T, vectors.T, strict=True):
        squared_distances += (query_column[query_idx] - column[vector_idx]) ** 2
    query_ids = queries.field("query_id").to_numpy()[query_idx]
    vec_ids = members.field("vec_id").to_numpy()[vector_idx]
    order = np.lexsort((vec_ids, scores := np.sqrt(squared_distances), query_idx))
    order = order[query_ids[order] != vec_ids[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    list_ids = pa.repeat(cell["list"][0], len(top_k))
    return pa.record_batch(
        {
            "query_id": query_ids[top_k],
            "vec_id": vec_ids[top_k],
            "list": list_ids,
            "score": scores[top_k],
        }
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
