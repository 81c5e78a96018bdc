"""Tests that estimates and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import fmean, stdev

import pytest
from pyspark.sql.functions import col, hll_sketch_estimate, length, lit

from farelake.analysis import estimates
from farelake.analysis.distributions import duration_sample, scatter_sample
from farelake.analysis.levels import bootstrap_mean_intervals
from farelake.schemas import FLIGHT, ROUTE
from farelake.sources.tables import read_flights
from farelake.sources.versioned import VersionedTable
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows, to_records, select


def assert_counts_are_close(pairs: list[tuple[int, int]]) -> None:
    assert all(
        abs(estimate - exact) <= max(0.1 * exact, 3) and (exact or not estimate)
        for estimate, exact in pairs
    )
    assert (
        fmean(
            abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs
        )
        >= 0.95
    )


def assert_rank_is_close(
    estimate: float, q: float, sorted_values: list[float], rank_error: float
) -> None:
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert (
        bisect_left(sorted_values, estimate)
        <= (q + rank_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (q - rank_error) * len(sorted_values) - 1
    )


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    expected = select(
        any_dir,
        """origin, destination, count(*) AS offers, count(DISTINCT airlines) AS carriers,
           count(DISTINCT flight_id) AS flights FROM routed GROUP BY ALL ORDER BY ALL""",
    )
    actual = to_records(
        estimates.approx_route_competition(spark, any_dir).orderBy(*ROUTE)
    )
    assert [row["offers"] for row in actual] == [row["offers"] for row in expected]
    for name in ("carriers", "flights"):
        assert_counts_are_close(
            [(a[name], b[name]) for a, b in zip(actual, expected, strict=True)]
        )


def test_approx_quantiles_are_within_rank_error(spark, any_dir):
    rows = select(any_dir, "origin, destination, price FROM priced ORDER BY price")
    routes = group_rows(rows, *ROUTE) | {("(all)", "(all)"): rows}
    actual = estimates.approx_price_quantiles(spark, any_dir).collect()
    assert {row[:2]: row.n for row in actual} == {
        route: len(offers) for route, offers in routes.items()
    }
    for row in actual:
        assert list(row[3:]) == sorted(row[3:])
        for estimate, percent in zip(row[3:], estimates.PERCENTS, strict=True):
            assert_rank_is_close(
                estimate,
                percent / 100,
                [offer["price"] for offer in routes[row[:2]]],
                0.01,
            )


def test_approx_tercile_boundaries_and_labels(spark, any_dir):
    prices = {
        row["row_id"]: row["price"]
        for row in select(any_dir, "row_id, price FROM flights")
    }
    actual = to_records(estimates.approx_price_terciles(spark, any_dir))
    folders = group_rows(actual, "folder", "low_edge", "high_edge")
    assert (len(actual), len(folders)) == (
        len(prices),
        len(group_rows(actual, "folder")),
    )
    for (_, low, high), rows in folders.items():
        sorted_prices = sorted(
            price for row in rows if (price := prices[row["row_id"]]) is not None
        )
        if not sorted_prices:
            assert low is high is None
            continue
        assert_rank_is_close(low, 1 / 3, sorted_prices, 0.005)
        assert_rank_is_close(high, 2 / 3, sorted_prices, 0.005)
        for row in rows:
            price = prices[row["row_id"]]
            label = (
                None
                if price is None
                else (
                    "cheap" if price <= low else "standard" if price <= high else "high"
                )
            )
            assert row["price_category"] == label


def test_rolling_flight_counts_are_estimated_from_daily_sketches(
    spark, any_dir, output_dir
):
    rows = select(any_dir, f"{', '.join(FLIGHT)}, search_date FROM routed")
    daily_offers = group_rows(
        (row for row in rows if None not in row.values()), "destination", "search_date"
    )
    daily_flights = {
        key: set(group_rows(offers, *FLIGHT)) for key, offers in daily_offers.items()
    }

    def count_distinct_flights(row, window_days: int) -> int:
        window_dates = (
            row.search_date - timedelta(offset) for offset in range(window_days)
        )
        return len(
            set().union(
                *(daily_flights.get((row.destination, day), ()) for day in window_dates)
            )
        )

    actual = estimates.rolling_distinct_flights(spark, any_dir, output_dir).collect()
    assert {row[:2]: row.offers for row in actual} == {
        key: len(offers) for key, offers in daily_offers.items()
    }
    assert_counts_are_close(
        [(row.flights_day, count_distinct_flights(row, 1)) for row in actual]
    )
    assert_counts_are_close(
        [(row.flights_28d, count_distinct_flights(row, 28)) for row in actual]
    )

    sketches_df = VersionedTable(spark, output_dir, "daily_flight_sketches").read()
    actual_90d = estimates.estimate_rolling_flight_counts(sketches_df, 90).collect()
    assert_counts_are_close(
        [(row.flights_90d, count_distinct_flights(row, 90)) for row in actual_90d]
    )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark, data_dir):
    template_row = read_flights(spark, data_dir).dropna().first().asDict()
    flights_df = spark.range(300_000).withColumns(
        {name: lit(value) for name, value in template_row.items()}
    )
    sketch_df = estimates.daily_flight_sketches(
        flights_df.withColumn("origin", col("id").cast("string"))
    )
    size, estimate = sketch_df.select(
        length("sketch"), hll_sketch_estimate("sketch")
    ).first()
    assert size == pytest.approx(2**estimates.SKETCH_BITS, abs=64)
    assert estimate == pytest.approx(300_000, rel=0.05)


def test_bootstrap_intervals_are_consistent_with_standard_error(spark, any_dir):
    rows = select(
        any_dir, "* FROM categories WHERE factor IN ('airlines', 'checked_baggage')"
    )
    groups = group_rows(rows, "destination", "factor", "category")
    actual = bootstrap_mean_intervals(spark, any_dir).collect()
    widths = []
    assert {row[:3]: row.n for row in actual} == {
        key: len(offers) for key, offers in groups.items()
    }
    for row in actual:
        prices = [offer["price"] for offer in groups[row[:3]]]
        assert row.mean_price == pytest.approx(fmean(prices))
        if row.n == 1:
            assert row.ci_low is row.ci_high is None
            continue
        assert min(prices) <= row.ci_low <= row.ci_high <= max(prices)
        if row.n >= 30 and (std_error := stdev(prices) / math.sqrt(row.n)):
            assert 0.8 <= (row.mean_price - row.ci_low) / std_error <= 3.5
            assert 0.8 <= (row.ci_high - row.mean_price) / std_error <= 3.5
            widths.append((row.ci_high - row.ci_low) / std_error)
    assert fmean(abs(width / 3.92 - 1) <= 0.15 for width in widths) >= 0.9


def test_stratified_sample_is_unbiased_and_independent_of_row_order(spark, any_dir):
    rows = select(
        any_dir,
        """row_id, destination, is_direct, duration, price,
           count(*) OVER (PARTITION BY destination, is_direct) AS group_rows
           FROM priced WHERE duration IS NOT NULL AND is_direct IS NOT NULL ORDER BY row_id""",
    )
    sample = to_records(scatter_sample(spark, any_dir))
    sampled_ids = {row["row_id"] for row in sample}
    assert_same_rows(sample, [row for row in rows if row["row_id"] in sampled_ids])
    assert_same_rows(
        duration_sample(read_flights(spark, any_dir).repartition(5, "price")), sample
    )
    for group in group_rows(rows, "destination", "is_direct").values():
        assert sum(row["row_id"] in sampled_ids for row in group) == min(
            200, len(group)
        )
        for sorted_rows in (
            (group, sorted(group, key=lambda row: row["price"]))
            if len(group) > 400
            else ()
        ):
            assert (
                60
                <= sum(
                    row["row_id"] in sampled_ids
                    for row in sorted_rows[: len(group) // 2]
                )
                <= 140
            )
