"""Check adaptive nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from farelake.llm.neighbours import (
    build_index,
    nearest_neighbours,
    prune_candidate_pairs,
)
from farelake.operators.frames import create_local_df
from tests.llm.support import add_conflicting_columns


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def test_pruning_drops_distant_vectors_and_keeps_neighbours():
    np_rng = np.random.default_rng(0)
    queries = np_rng.normal(size=(40, 128))
    vectors = np_rng.normal(size=(900, 128))
    distances = np.linalg.norm(queries[:, None] - vectors, axis=2)
    radii = np.sort(distances)[:, 9]
    query_indices, vector_indices = prune_candidate_pairs(
        queries, vectors.T.astype(np.float32), radii, 10
    )
    assert 395 <= len(query_indices) <= 400
    assert (distances[query_indices, vector_indices] <= radii[query_indices]).all()

    skewed_vector = np.zeros((128, 1), np.float32)
    skewed_vector[:16] = 1
    assert (
        len(
            prune_candidate_pairs(
                np.zeros((1, 128)), skewed_vector, np.array([4.5]), 10
            )[0]
        )
        == 0
    )


def test_recall_is_high_and_scores_are_exact_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 40)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, cell_vectors=200)
    actual = (
        nearest_neighbours(index, vectors_df.filter(col("vec_id") % 50 == 0))
        .orderBy("query_id", "rank")
        .collect()
    )
    assert index.probes < len(index.sizes)
    assert index.cells.agg(
        F.sum(size("members")), F.max(size("members")) < 300
    ).first() == (3000, True)

    true_positives = 0
    for query_id in range(0, 3000, 50):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        neighbours = [row for row in actual if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(distances[row.vec_id] for row in neighbours), rel=1e-12
        )
        assert query_id % 3 or [row.vec_id for row in neighbours] == expected_ids
        true_positives += len({row.vec_id for row in neighbours} & set(expected_ids))
    assert true_positives / 600 >= 0.95


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (1, [9.0, 9.0]),
        (2, [0.0, 8.0]),
        (3, [6.0, 8.0]),
        (4, [3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    actual = (
        nearest_neighbours(build_index(vectors_df), vectors_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.query_id for row in actual] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert [tuple(row) for row in actual[:3]] == [
        (1, 1, 4, 0),
        (1, 2, 2, 5),
        (1, 3, 3, 5),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            build_index(make_vectors_df(spark, [])),
            make_vectors_df(spark, [(1, [1.0])]),
        ).collect()
        == []
    )
