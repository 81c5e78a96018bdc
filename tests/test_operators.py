"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit, spark_partition_id

from farelake.operators import joins
from farelake.operators.bootstrap import bootstrap_means
from farelake.operators.clipping import sigma_clip
from farelake.operators.effects import member_effects
from farelake.operators.frames import create_local_df
from farelake.operators.graph import connected_components, page_rank
from farelake.operators.least_squares import least_squares
from farelake.operators.ordering import as_of_join, with_previous, with_row_number
from farelake.operators.quantiles import WINDOW_VALUES_SETTING, describe
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows, to_records


@pytest.fixture(autouse=True)
def many_partitions(settings):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rng, how):
    keys = rng.choices(["hot", None, "cold", "absent"], [60, 30, 5, 5], k=400)
    facts_df = create_local_df(
        spark, [(key, rng.randrange(9)) for key in keys], "key string, value int"
    )
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("cold", 4), ("unused", 5)],
        "key string, extra int",
    )
    assert_same_rows(
        joins.salted_join(facts_df, lookup_df, ["key"], how),
        joins.join_on_keys(facts_df, lookup_df, ["key"], how),
    )


def test_lookup_join_over_broadcast_limit_spreads_duplicate_rows_across_partitions(
    spark, settings
):
    settings(
        {joins.BROADCAST_SETTING: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    facts_df = spark.range(0, 6400, numPartitions=32).select(
        greatest("id", lit(6000)).alias("key")
    )
    joined_df = joins.lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    partition_sizes = Counter(
        row["task"]
        for row in to_records(
            joined_df.select("count", spark_partition_id().alias("task"))
        )
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes.values()) < 6400 / 3


def test_salted_join_reduces_skew_when_already_partitioned_by_join_key(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = (
        spark.range(6400)
        .withColumn("key", greatest("id", lit(6000)))
        .repartition("key")
    )
    joined_df = joins.salted_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    partition_sizes = Counter(
        row["task"]
        for row in to_records(
            joined_df.select("count", spark_partition_id().alias("task"))
        )
    )
    assert max(partition_sizes.values()) < 6400 / 3


@pytest.mark.parametrize("window_values", ["1000000", "0"], ids=["one window", "bands"])
def test_quantiles_are_exact(spark, rng, settings, window_values):
    settings({WINDOW_VALUES_SETTING: window_values})
    groups = {
        "spread": [rng.lognormvariate(0, 8) * rng.choice([-1, 1]) for _ in range(1500)],
        "tight": [1e6 + rng.random() for _ in range(500)],
        "ties": [float(rng.randrange(-2, 3)) for _ in range(101)],
        "pair": [-0.0, 1e30],
    }
    df = create_local_df(
        spark,
        [(key, v) for key in groups for v in [*groups[key], None]],
        "k string, v double",
    )
    expected = [
        {
            "k": key,
            "n": len(v),
            "mean_v": np.mean(v),
            "std_v": np.std(v, ddof=1),
            "min_v": min(v),
            "max_v": max(v),
        }
        | dict(
            zip(
                ("q1", "median_v", "q3"), np.quantile(v, [0.25, 0.5, 0.75]), strict=True
            )
        )
        for key, v in groups.items()
    ]
    assert_same_rows(describe(df, ["k"], "v", "v"), expected)


def test_row_numbers_are_consecutive_in_sort_order(spark, rng):
    values = [rng.choice([0, rng.randrange(500)]) for _ in range(900)]
    numbered_df = with_row_number(
        create_local_df(spark, zip(values), "value int"), ["value"], "number", start=11
    )
    assert_same_rows(
        numbered_df,
        [{"value": v, "number": n} for n, v in enumerate(sorted(values), 11)],
    )


def test_previous_non_null_value_carries_across_partitions(spark, rng):
    keys = rng.choices(["hot", "cold", None], [90, 5, 5], k=800)
    rows = [
        (key, time, time if rng.random() < 0.006 or key != "hot" else None)
        for time, key in enumerate(keys)
    ]
    expected, last_value_by_key = [], {}
    for key, time, value in rows:
        expected.append(
            {
                "key": key,
                "time": time,
                "value": value,
                "before": last_value_by_key.get(key),
            }
        )
        last_value_by_key |= {} if value is None else {key: value}
    rng.shuffle(rows)
    df = create_local_df(spark, rows, "key string, time int, value int")
    assert_same_rows(with_previous(df, ["key"], ["time"], "value", "before"), expected)


def test_as_of_join_matches_equal_timestamps(spark):
    history_df = create_local_df(
        spark,
        [("a", 5, "early"), ("a", 9, "late"), ("b", 1, "other")],
        "k string, t int, v string",
    )
    probe_df = create_local_df(
        spark,
        [("a", 4), ("a", 5), ("a", 8), ("a", 8), ("a", 20), ("c", 5)],
        "k string, t int",
    )
    joined_rows = (
        as_of_join(probe_df, history_df, ["k"], "t", "match")
        .orderBy("k", "t")
        .select("match.v")
        .collect()
    )
    assert [row.v for row in joined_rows] == [
        None,
        "early",
        "early",
        "early",
        "late",
        None,
    ]


def test_page_rank_matches_closed_form_solution(spark, rng):
    edges = {(rng.randrange(6), rng.randrange(8)): rng.randint(1, 9) for _ in range(20)}
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    damping = 0.85
    expected = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )

    edges_df = create_local_df(
        spark,
        [(*edge, w) for edge, w in edges.items()],
        "source int, target int, weight int",
    )
    scores = dict(page_rank(edges_df).collect())
    assert scores == pytest.approx(dict(zip(nodes, expected, strict=True)), abs=1e-10)


def test_connected_components_handles_long_chains(spark, rng):
    chain = rng.sample(range(60), 60)
    star = range(100, 130)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((115, leaf) for leaf in star),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    assignments = to_records(
        connected_components(create_local_df(spark, edges, "source int, target int"))
    )
    components = sorted(
        sorted(row["node"] for row in rows)
        for rows in group_rows(assignments, "component").values()
    )
    assert components == [list(range(60)), list(star), [200, 201]]


def test_sigma_clipping(spark, rng):
    groups = {
        "shrinks": [rng.gauss(100, 5) for _ in range(40)] + [1e3, 1e4, 1e5, 1e30],
        "stays large": [rng.uniform(90, 110) for _ in range(80)] + [-500.0] * 2,
        "far from zero": [1e9 + rng.gauss(0, 1) for _ in range(60)] + [1e9 + 9],
        "equal": [0.1] * 7,
        "single": [5.0],
        "on the limit": [0.0] * 17 + [-1.0, 1.0],
    }
    expected = []
    for key, values in groups.items():
        inliers, iterations = np.array(values), 0
        while (
            len(set(inliers)) > 1
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        counts = {
            "passes": iterations,
            "kept": len(inliers),
            "removed": len(values) - len(inliers),
        }
        expected.append(
            {
                "k": key,
                "mean": inliers.mean(),
                "lowest": inliers.min(),
                "highest": inliers.max(),
            }
            | counts
        )
    df = create_local_df(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "k string, v double",
    )
    assert_same_rows(sigma_clip(df, ["k"], "v"), expected)


def test_many_distributed_clipping_iterations_do_not_stall_planner(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    values = [float(i % 5) for i in range(40)] + [
        1000.0**power for power in range(1, 11)
    ]
    df = create_local_df(
        spark, [("a", value) for value in values], "k string, v double"
    )
    clipped = sigma_clip(df, ["k"], "v").first()
    assert (clipped.passes, clipped.kept, clipped.removed, clipped.highest) == (
        10,
        40,
        10,
        4.0,
    )


def test_member_effects_match_penalised_least_squares(spark, rng):
    rows = [
        (rng.randrange(5), rng.randrange(4), rng.gauss(0, 1)) for _ in range(60)
    ] + [(5, 4, 9.0)]
    design_matrix = np.array(
        [np.append(np.eye(6)[group], np.eye(5)[member]) for group, member, _ in rows]
    )
    solution = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(11)[6:]]), [row[2] for row in rows] + [0] * 5
    )[0]

    effects_df = member_effects(
        create_local_df(spark, rows, "g int, m int, v double"), ["g"], "m", "v"
    )
    assert [row.effect for row in effects_df.orderBy("m").collect()] == pytest.approx(
        solution[6:], abs=1e-9
    )


@pytest.mark.parametrize("chunk_values", [4096, 50], ids=["whole groups", "chunks"])
def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, rng, chunk_values
):
    groups = {
        "varied": [rng.gauss(50, 9) for _ in range(600)],
        "repeated": rng.choices([1.0, 2.0, 4.0], k=900),
    }
    rows = (
        [(key, v) for key, values in groups.items() for v in values]
        + [("one", 3.0)]
        + [("equal", 0.1)] * 3
    )

    def compute_intervals() -> list[dict]:
        rng.shuffle(rows)
        df = create_local_df(spark, rows, "k string, v double")
        return to_records(bootstrap_means(df, ["k"], "v", chunk_values=chunk_values))

    intervals = {row["k"]: row for row in compute_intervals()}
    assert_same_rows(compute_intervals(), intervals.values())
    assert (
        intervals["one"]["ci_low"],
        intervals["equal"]["ci_low"],
        intervals["equal"]["ci_high"],
    ) == (None, 0.1, 0.1)
    for key, values in groups.items():
        mean, std_error = np.mean(values), np.std(values, ddof=1) / len(values) ** 0.5
        z_scores = [
            (intervals[key][bound] - mean) / std_error
            for bound in ("ci_low", "ci_high")
        ]
        assert z_scores == pytest.approx([-1.96, 1.96], abs=0.3)


def test_chunked_bootstrap_sample_size_equals_group_size(spark):
    df = create_local_df(
        spark, [("k", 1e9 + i % 100) for i in range(1000)], "k string, v double"
    )
    interval = bootstrap_means(df, ["k"], "v", chunk_values=7).first()
    assert (interval.ci_low - 1e9, interval.ci_high - 1e9) == pytest.approx(
        (47.7, 51.3), abs=0.3
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 2, 3), (2, 1, 4), (5, 5, 1)],
        [(x, x * x, 7) for x in range(9)],
        [(x, 0.1 * x + 3, x * x) for x in range(9)],
        [(x, 0.1, x * x) for x in range(9)],
    ],
    ids=["too few rows", "constant target", "dependent terms", "constant term"],
)
def test_least_squares_returns_none_for_degenerate_input(spark, rows):
    assert (
        least_squares(
            create_local_df(spark, rows, "a double, b double, y double"),
            ["a", "b"],
            "y",
        )
        is None
    )
