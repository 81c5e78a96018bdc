"""Test fitted models against brute-force references and predictive models on held-out searches."""

import math
from collections import Counter
from datetime import date
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from farelake.analysis.network import layover_hub_rank
from farelake.models import fare_model, price_structure
from farelake.models.forecast import forecast_trip_prices
from farelake.models.price_rise import predict_price_rise
from farelake.models.route_clusters import LEAD_BANDS, cluster_routes, with_cluster
from farelake.models.training import DEFAULT_CUTOFF
from farelake.operators.frames import create_local_df
from farelake.schemas import ROUTE
from farelake.sources.versioned import VersionedTable
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows, to_records, select
from tests.support.tables import make_flight, load, write_tables


def mean_absolute_log_error(
    rows: list[dict], prediction_col: str, actual_col: str
) -> float:
    return fmean(
        abs(math.log(row[prediction_col] / row[actual_col]))
        for row in rows
        if row[actual_col]
    )


def perturb_prices_from(start_date: date, data_dir: str, target_dir) -> str:
    flights = load(data_dir, "combined_flights")
    for row in flights:
        if row["price"] and row["search_date"] and row["search_date"] >= start_date:
            row["price"] *= 1 + row["row_id"] % 5
    return write_tables(target_dir, combined_flights=flights)


def test_price_regression_matches_numpy(spark, any_dir):
    rows = select(
        any_dir,
        """1 AS intercept, ln(distance_km) AS log_distance, duration / 60 AS duration_hours,
           lead_days / 7 AS lead_weeks, is_direct, is_weekend, ln(price) AS y FROM flights
           WHERE price > 0 AND duration > 0 AND distance_km > 0 AND lead_days IS NOT NULL AND is_direct IS NOT NULL""",
    )
    design_pdf = pd.DataFrame(rows).astype(float)
    y = design_pdf.pop("y").to_numpy()
    x = design_pdf.to_numpy()
    coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - 6))
    fit_stats = {"n": len(y), "r_squared": 1 - rss / (len(y) * y.var())}
    estimates = zip(design_pdf.columns, coefficients, std_errors, strict=True)
    expected = [
        {"term": term, "coefficient": c, "std_error": e} | fit_stats
        for term, c, e in estimates
    ]
    assert_same_rows(price_structure.price_driver_regression(spark, any_dir), expected)


def test_carrier_effects(spark, any_dir):
    columns = "origin || '>' || destination AS route, airlines, ln(price) AS y"
    offers_pdf = pd.DataFrame(
        select(
            any_dir, f"{columns} FROM priced WHERE price > 0 AND airlines IS NOT NULL"
        )
    )
    route_dummies, carrier_dummies = (
        pd.get_dummies(offers_pdf[name], dtype=float) for name in ("route", "airlines")
    )
    x = np.hstack([carrier_dummies, route_dummies])
    penalty = np.diag([1.0] * carrier_dummies.shape[1] + [0.0] * route_dummies.shape[1])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ offers_pdf["y"])
    expected = [
        {
            "airlines": name,
            "offers": len(carrier_pdf),
            "routes": carrier_pdf["route"].nunique(),
            "price_factor": math.exp(effect),
        }
        for (name, carrier_pdf), effect in zip(
            offers_pdf.groupby("airlines"), effects, strict=False
        )
    ]
    assert_same_rows(price_structure.carrier_price_effects(spark, any_dir), expected)


def test_trimmed_prices(spark, any_dir):
    expected = []
    for route, rows in group_rows(
        select(any_dir, "* FROM priced WHERE price > 0"), *ROUTE
    ).items():
        inliers = np.array([row["price"] for row in rows])
        iterations = 0
        while (
            np.ptp(inliers)
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        counts = {
            "rounds": iterations,
            "kept": len(inliers),
            "removed": len(rows) - len(inliers),
        }
        price_stats = {
            "mean_price": inliers.mean(),
            "min_price": inliers.min(),
            "max_price": inliers.max(),
        }
        expected.append(dict(zip(ROUTE, route, strict=True)) | counts | price_stats)
    assert_same_rows(price_structure.trimmed_route_prices(spark, any_dir), expected)


def test_hub_rank(spark, any_dir):
    edge_counts = Counter()
    for row in select(any_dir, "origin, layover_airport, destination FROM routed"):
        stops = list(filter(None, row.values()))
        edge_counts.update(
            (a, b) for a, b in zip(stops, stops[1:], strict=False) if a != b
        )
    nodes = sorted({node for edge in edge_counts for node in edge})
    adjacency = np.array([[edge_counts[a, b] for b in nodes] for a in nodes])
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(len(nodes), 1 / len(nodes))
            for row in adjacency
        ]
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    node_stats = zip(nodes, adjacency.sum(axis=0).tolist(), scores, strict=True)
    assert_same_rows(
        layover_hub_rank(spark, any_dir),
        [{"place": p, "arrivals": n, "score": s} for p, n, s in node_stats],
    )


def test_route_clusters(spark, any_dir, output_dir):
    band_exprs = ", ".join(
        f"coalesce(geomean(CASE WHEN lead_days BETWEEN {low} AND {high} THEN price END) / geomean(price), 1) AS {name}"
        for name, (low, high) in LEAD_BANDS.items()
    )
    result_df = cluster_routes(spark, any_dir, output_dir)
    expected_profiles = select(
        any_dir,
        f"origin, destination, {band_exprs} FROM bookable WHERE lead_days >= 0 GROUP BY ALL",
    )
    assert_same_rows(result_df.drop("cluster_no"), expected_profiles)

    routes_pdf = result_df.drop(*ROUTE).toPandas().set_index("cluster_no")
    centroids_pdf = routes_pdf.groupby("cluster_no").mean()
    nearest_clusters = np.linalg.norm(
        routes_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids_pdf.index) == [0, 1, 2, 3]
    assert np.mean(nearest_clusters == routes_pdf.index) >= 0.98
    saved_profiles_df = (
        VersionedTable(spark, output_dir, "cluster_profiles").read().drop("routes")
    )
    assert_same_rows(saved_profiles_df, centroids_pdf.reset_index().to_dict("records"))


def test_four_distinct_profiles_produce_four_clusters(spark):
    profiles = [(value, 1.0, 1.0, 1.0) for value in [1.0] * 200 + [1.0001, 1.01, 500.0]]
    routes_df = create_local_df(
        spark, profiles, ", ".join(f"{name} double" for name in LEAD_BANDS)
    )
    assert with_cluster(routes_df).select("cluster_no").distinct().count() == 4


def test_fare_predictions_beat_baseline_and_match_explanations(
    spark, data_dir, output_dir
):
    result_df = fare_model.predict_fare_price(spark, data_dir, output_dir)
    baselines = select(
        data_dir,
        f"""row_id, price, exp(coalesce(avg(known) OVER (PARTITION BY origin, destination), avg(known) OVER ()))
            AS baseline_price
            FROM (SELECT *, CASE WHEN search_date < '{DEFAULT_CUTOFF}' THEN ln(price) END AS known FROM bookable)
            QUALIFY known IS NULL""",
    )
    assert_same_rows(result_df.drop("predicted_price"), baselines)
    errors = [
        mean_absolute_log_error(to_records(result_df), name, "price")
        for name in ("predicted_price", "baseline_price")
    ]
    assert errors[0] <= 0.8 * errors[1]
    assert VersionedTable(spark, output_dir, "fare_model_errors").read().first()[
        1:
    ] == pytest.approx(errors)

    for model_dir in (None, f"{output_dir}/fare_model"):
        explanations_df = fare_model.explain_fare_predictions(
            spark, data_dir, model_dir
        )
        assert_same_rows(
            explanations_df.select("row_id", "predicted_price"),
            result_df.select("row_id", "predicted_price"),
        )
    explanations_pdf = explanations_df.toPandas()
    reconstructed_prices = explanations_pdf["base_price"] * explanations_pdf.filter(
        like="_factor"
    ).prod(axis=1)
    assert reconstructed_prices.tolist() == pytest.approx(
        explanations_pdf["predicted_price"].tolist()
    )
    factor_by_class = explanations_pdf.groupby("fare_class")["fare_class_factor"].mean()
    assert (
        factor_by_class["Business"] > factor_by_class["Flex"] > factor_by_class["Light"]
    )


def test_future_prices_do_not_leak_into_fare_predictions(spark, awkward_dir, tmp_path):
    perturbed_dir = perturb_prices_from(DEFAULT_CUTOFF, awkward_dir, tmp_path)
    original_df, perturbed_df = (
        fare_model.predict_fare_price(spark, path).drop("price")
        for path in (awkward_dir, perturbed_dir)
    )
    assert_same_rows(perturbed_df, original_df)
    assert all(0 < row.predicted_price < math.inf for row in original_df.collect())


@pytest.mark.parametrize(
    ("history", "expected"),
    [([], None), ([make_flight(1)], 100.0)],
    ids=["none", "one offer"],
)
def test_fare_predictions_with_minimal_training_data(
    spark, tmp_path, history, expected
):
    holdout_flight = make_flight(
        2,
        search_date=DEFAULT_CUTOFF,
        destination="NEW",
        airlines=None,
        departure_time=None,
        price=7.0,
    )
    result_df = fare_model.predict_fare_price(
        spark, write_tables(tmp_path, combined_flights=[*history, holdout_flight])
    )
    assert_same_rows(
        result_df,
        [
            {
                "row_id": 2,
                "price": 7.0,
                "baseline_price": expected,
                "predicted_price": expected,
            }
        ],
    )


def test_rise_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, data_dir, output_dir
):
    result_df = predict_price_rise(spark, data_dir, output_dir)
    outcomes = select(
        data_dir,
        f"""*, price < lead(price) OVER (
                PARTITION BY origin, destination, flight_date, departure_time, arrival_time ORDER BY search_date
            ) AS rose FROM day_prices QUALIFY search_date >= '{DEFAULT_CUTOFF}'""",
    )
    assert_same_rows(result_df.drop("rise_probability"), outcomes)

    labelled_pdf = result_df.dropna().toPandas()
    positive_scores, negative_scores = (
        labelled_pdf["rise_probability"][labelled_pdf["rose"] == label].to_numpy()
        for label in (True, False)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert auc >= 0.57
    assert labelled_pdf["rise_probability"].mean() == pytest.approx(
        labelled_pdf["rose"].mean(), abs=0.05
    )
    metrics = VersionedTable(spark, output_dir, "rise_model_quality").read().first()
    assert (metrics.outcomes, metrics.area_under_roc) == (
        len(labelled_pdf),
        pytest.approx(auc, abs=1e-12),
    )


def test_future_searches_do_not_leak_into_rise_probabilities(
    spark, awkward_dir, tmp_path
):
    flights = load(awkward_dir, "combined_flights")
    flights_through_cutoff = [
        row for row in flights if (row["search_date"] or date.max) <= DEFAULT_CUTOFF
    ]
    cutoff_df = predict_price_rise(
        spark, write_tables(tmp_path, combined_flights=flights_through_cutoff)
    ).drop("rose")
    full_df = predict_price_rise(spark, awkward_dir).drop("rose")
    assert (
        cutoff_df.where("rise_probability BETWEEN 0 AND 1").count()
        == cutoff_df.count()
        > 0
    )
    assert_same_rows(full_df.where(full_df.search_date == DEFAULT_CUTOFF), cutoff_df)


def test_forecasts_beat_last_price_baseline(spark, data_dir):
    rows = to_records(forecast_trip_prices(spark, data_dir))
    assert mean_absolute_log_error(
        rows, "forecast_price", "actual_price"
    ) < mean_absolute_log_error(rows, "last_price", "actual_price")


def test_forecasts_cover_all_upcoming_trips_and_ignore_future_prices(
    spark, awkward_dir, tmp_path
):
    daily_median_sql = "SELECT origin, destination, flight_date, search_date, median(price) AS level FROM bookable GROUP BY ALL"
    expected = select(
        awkward_dir,
        f"""* FROM (
                SELECT *, DATE '{DEFAULT_CUTOFF}' + unnest(range(14))::INTEGER AS forecast_date FROM (
                    SELECT origin, destination, flight_date, arg_max(level, search_date) AS last_price
                    FROM ({daily_median_sql}) WHERE search_date < '{DEFAULT_CUTOFF}' GROUP BY ALL
                )
            ) NATURAL LEFT JOIN ({daily_median_sql}) AS later (origin, destination, flight_date, forecast_date, actual_price)
            WHERE forecast_date <= flight_date""",
    )
    result_df = forecast_trip_prices(spark, awkward_dir)
    assert_same_rows(result_df.drop("forecast_price"), expected)
    assert all(0 < row.forecast_price < math.inf for row in result_df.collect())
    perturbed_df = forecast_trip_prices(
        spark, perturb_prices_from(DEFAULT_CUTOFF, awkward_dir, tmp_path)
    )
    assert_same_rows(perturbed_df.drop("actual_price"), result_df.drop("actual_price"))
