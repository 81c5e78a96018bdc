"""Test jobs against small hand-computed examples that cover ties and edge cases."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from farelake.catalog import JOBS
from tests.support.tables import (
    NOON,
    make_flight,
    make_offer,
    make_page,
    make_snapshot,
    write_tables,
)


def day(offset: int) -> date:
    return date(2024, 10, 1) + timedelta(days=offset)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, *flights: dict, **tables: list[dict]) -> list[tuple]:
        stored_flights = [
            make_flight(row_id, **overrides) for row_id, overrides in enumerate(flights)
        ]
        return sorted(
            map(
                tuple,
                JOBS[job_name](
                    spark,
                    write_tables(tmp_path, combined_flights=stored_flights, **tables),
                ).collect(),
            )
        )

    return run_job


def test_connections_require_later_day_within_week_and_prefer_fewer_legs(run):
    def make_leg(
        origin: str,
        destination: str,
        flight_day: int,
        price: float,
        search_day: int = -5,
    ) -> dict:
        dates = {"flight_date": day(flight_day), "search_date": day(search_day)}
        return {"origin": origin, "destination": destination, "price": price} | dates

    assert run(
        "cheapest_connections",
        make_leg("BOD", "A", 0, 5, search_day=-9),
        make_leg("BOD", "A", 0, 10),
        make_leg("BOD", "B", 0, 100),
        make_leg("A", "B", 0, 1),
        make_leg("A", "B", 1, 20),
        make_leg("B", "C", 7, 5),
        make_leg("A", "C", 2, 25),
        make_leg("B", "D", 8, 1),
        make_leg("A", "BOD", 3, 1),
    ) == [
        (day(0), "A", 10, 1, 10),
        (day(0), "B", 30, 2, 100),
        (day(0), "C", 35, 2, None),
    ]


def test_price_index_uses_only_matched_flights(run):
    observations = [
        ("a", 0, 100),
        ("b", 0, 50),
        ("a", 1, 200),
        ("a", 1, 900),
        ("b", 1, 400),
        ("c", 1, 7),
        ("a", 3, 1),
    ]
    flights = (
        {"departure_time": departure, "search_date": day(search_day), "price": price}
        for departure, search_day, price in observations
    )
    assert run("fare_price_index", *flights) == [
        ("BOD", day(0), 0, 1, 100),
        ("BOD", day(1), 2, approx(4), approx(400)),
        ("BOD", day(3), 0, 1, approx(400)),
    ]


def test_best_booking_window_breaks_ties_by_lowest_week(run):
    observations = [
        (30, 24, 100),
        (30, 23, 150),
        (30, 17, 200),
        (30, 16, 100),
        (30, 16, 500),
        (30, 31, 1),
        (60, 0, 5),
    ]
    flights = (
        {"flight_date": day(flight_day), "search_date": day(search_day), "price": price}
        for flight_day, search_day, price in observations
    )
    assert [row[2:] for row in run("best_booking_window", *flights)] == [
        (0, 1, 1, True),
        (1, 2, 1.75, False),
        (2, 1, 1, False),
    ]


def test_reverted_price_starts_new_version_and_survival_is_measured_from_each_search_date(
    run,
):
    observations = [(0, 100), (5, 100), (6, 80), (6, 300), (9, 100), (10, 100)]
    flights = [
        {"search_date": day(search_day), "price": price}
        for search_day, price in observations
    ]
    assert [row[5:] for row in run("flight_price_history", *flights)] == [
        (day(0), day(6), 100, 2, None),
        (day(6), day(9), 80, 1, -20),
        (day(9), None, 100, 2, 20),
    ]
    assert [row[2:] for row in run("fare_survival_curve", *flights)] == [
        (1, 4, 0, 1, 1),
        (3, 3, 1, 0, approx(2 / 3)),
        (5, 2, 0, 1, approx(2 / 3)),
        (10, 1, 0, 1, approx(2 / 3)),
    ]


def test_pareto_frontier_drops_dominated_offers_and_breaks_ties_by_lowest_id(run):
    offers = [
        (100, 60),
        (100, 60),
        (100, 61),
        (101, 60),
        (50, 300),
        (70, 300),
        (70, 200),
        (1, 0),
        (0, 1),
    ]
    frontier = run(
        "best_tradeoff_offers",
        *({"price": price, "duration": minutes} for price, minutes in offers)
    )
    assert [row[0] for row in frontier] == [0, 4, 6]


def test_backtest_falls_back_and_breaks_ties_by_model_order(run):
    train_rows = [
        {"price": 2},
        {"price": 8, "airlines": None},
        {"price": 256, "destination": "BBB"},
    ]
    holdout_rows = [
        {"price": 8, "airlines": "N/A", "fare_class": "Flex"},
        {"price": 4, "airlines": "New Air"},
    ]
    result = run(
        "backtest_price_models",
        *train_rows,
        *(values | {"search_date": day(40)} for values in holdout_rows)
    )
    assert [(row[1], row[2], row[3] / math.log(2), row[4]) for row in result] == [
        ("overall", 2, approx(1.5), False),
        ("route", 2, approx(0.5), False),
        ("route_carrier", 2, approx(0), True),
        ("route_carrier_fare", 2, approx(0), False),
    ]


def test_factor_strength_is_share_of_variance_explained(run):
    offers = [
        ("A", "Light", 1),
        ("A", "Flex", 4),
        ("B", "Light", 16),
        ("B", "Flex", 64),
    ]
    flights = (
        dict(zip(("airlines", "fare_class", "price"), values, strict=True))
        for values in offers
    )
    factor_stats = {row[0]: row[1:] for row in run("price_factor_strength", *flights)}
    assert (factor_stats["airlines"], factor_stats["fare_class"]) == (
        (4, 2, approx(0.8)),
        (4, 2, approx(0.2)),
    )
    assert (
        factor_stats["weekday"],
        factor_stats["layover_airport"],
        len(factor_stats),
    ) == ((4, 1, approx(0)), (0, 0, None), 8)


def test_correlation_uses_pairwise_complete_rows(run):
    offers = [(1, 1), (2, 3), (3, 2), (math.inf, 50), (9, None)]
    result = run(
        "correlation_matrix",
        *({"price": price, "duration": minutes} for price, minutes in offers)
    )
    pairs = {row[1:3]: row[3:] for row in result}
    assert (pairs["duration", "price"], pairs["price", "price"]) == (
        (3, approx(0.5)),
        (4, approx(1)),
    )
    assert (pairs["distance_km", "distance_km"], len(pairs)) == ((5, None), 21)


def test_retries_only_latest_failed_page_of_unsuccessful_search(run):
    card = '<div class="nrc6"></div>'
    pages = [
        make_page(1, card),
        make_page(2, None),
        make_page(3, card + "CAPTCHA", destination="B"),
        make_page(4, "", destination="B"),
    ]
    pages += [
        make_page(5, None, destination="C", attempt=3),
        make_page(6, '<div class="nrc6-wrapper"></div>', destination="D"),
    ]
    assert run("classify_pages", result_pages=pages) == [
        (1, 1, "ok", False),
        (2, 0, "no_content", False),
        (3, 1, "blocked", False),
        (4, 0, "no_content", True),
        (5, 0, "no_content", False),
        (6, 0, "no_results", False),
    ]


def test_parses_html_character_references_and_both_quote_styles(run):
    html = """<div id='a>"b' class='x nrc6'>
        <div class='f8F1'>1&#8239;480&#xA0;&euro; &amp;lt; &odd; &#0; & &#x1F642;</div>
        <div class="c5iUd-leg-carrier"><img alt='L&#39;Air "A"'><img alt="D'Aéro"></div></div>"""
    (card,) = run("extract_flight_cards", result_pages=[make_page(1, html)])
    assert (card[4], card[7]) == (
        "1 480\xa0€ &lt; &odd; &#0; & 🙂",
        ['L\'Air "A"', "D'Aéro"],
    )


def test_reports_unparseable_values_by_pattern_and_unresolved_cities(run):
    next_day = NOON + timedelta(days=1)
    snapshots = [
        make_snapshot(1, make_offer(price="$12"), make_offer(price="N/A")),
        make_snapshot(2, make_offer(price="$7"), landed_at=next_day),
    ]
    snapshots += [make_snapshot(3, destination_city="Beta")] * 2 + [
        make_snapshot(4, destination_city="Gamma")
    ]
    location_tables = {
        "city_countries": [
            {"city": "Alpha", "country": "Farland"},
            {"city": "Gamma", "country": "Farland"},
        ],
        "geocodes": [
            {"place": place, "lat": 1.0, "lon": 1.0}
            for place in ("Alpha, Farland", "Beta, France")
        ],
    }
    assert run("unreadable_value_report", fare_snapshots=snapshots) == [
        ("price", "$9", 2, "$12", NOON, next_day)
    ]
    assert run(
        "unlocated_city_report", fare_snapshots=snapshots, **location_tables
    ) == [
        ("Beta", 1, "France", True, True),
        ("Gamma", 1, "Farland", False, False),
    ]


def test_drift_is_max_cdf_difference_and_zero_for_equal_distributions(run):
    stored_flights = [
        {"price": price, "duration": minutes}
        for price, minutes in [(1, 60), (2, 60), (3, 120), (4, 120)]
    ]
    snapshot = make_snapshot(
        1,
        make_offer(price="3", duration="1h"),
        make_offer(price="9"),
        None,
        make_offer(price="N/A", duration=None),
    )
    result = run(
        "fare_drift_report",
        *stored_flights,
        {"destination": "BBB"},
        fare_snapshots=[snapshot, snapshot]
    )
    assert [row[2:] for row in result] == [
        ("days_until_flight", 4, 3, 0, 0, 0, 0),
        ("duration", 4, 2, 0, 1, 0, 0),
        ("layover_duration", 0, 0, 4, 3, None, None),
        ("price", 4, 2, 0, 1, 3.5, 0.5),
    ]
