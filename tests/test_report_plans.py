"""Test that the price report keeps partition sizes bounded and matches the standalone analyses."""

import math
import re

import pytest

from farelake.analysis.levels import OVERVIEW_FACTORS
from farelake.operators.ordering import RANGE_ROWS_SETTING
from farelake.operators.quantiles import WINDOW_VALUES_SETTING
from farelake.plans.report import price_analysis_report, read_report_table
from farelake.sql_definitions import sql_definitions
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import plans_run
from tests.support.tables import make_flight, write_tables

DEFINED_BY = {
    "overview": "price_analysis_report",
    "carrier_statistics": "describe_by_carrier",
    "box_statistics": "price_box_stats",
    "densities": "price_density",
    "hourly_histograms": "price_histogram_by_hour",
    "weekday_means": "weekday_mean_price",
}


def test_price_count_and_rank_partitions_scale_with_offer_count(
    spark, settings, tmp_path
):
    settings({RANGE_ROWS_SETTING: str(len(OVERVIEW_FACTORS))})
    flights = [
        make_flight(n, price=float(n))
        for n in range(spark.sparkContext.defaultParallelism + 2)
    ]
    with plans_run() as plans:
        price_analysis_report(spark, write_tables(tmp_path, combined_flights=flights))
    shuffles = re.findall(
        r"hashpartitioning\((.*?)\), [A-Z]", re.sub(r"#\d+L?", "", "".join(plans))
    )
    num_partitions = len(flights) + 1
    assert shuffles.count(f"destination, price, {num_partitions}") == 1
    assert shuffles.count(f"destination, factor, category, {num_partitions}") == 1
    # Each count is computed within one partition, so no task buffers and shuffles partial aggregates.
    assert not [keys for keys in shuffles if "value" in keys]


@pytest.mark.parametrize("window_values", ["1000", "0"])
def test_report_tables_match_sql_for_edge_cases_and_duplicates(
    spark, settings, tmp_path, output_dir, window_values
):
    settings({WINDOW_VALUES_SETTING: window_values})
    prices = (None, math.nan, math.inf, 0.0, -0.0, -5.0, 80.0, 100.0, 100.0, 900.0)
    flights = [make_flight(1, price=price) for price in prices]
    flights += [
        make_flight(2, price=None, airlines="Air Two", fare_class="Flex"),
        make_flight(3, price=None, destination="BBB"),
    ]
    flights += [
        make_flight(4, airlines=missing, departure_time=missing, flight_date=None)
        for missing in (None, "", "N/A")
    ]
    flights += [
        make_flight(5, destination=None),
        make_flight(6, origin=""),
        make_flight(7, is_direct=None, destination="CCC"),
    ]
    data_dir = write_tables(tmp_path / "data", combined_flights=flights)
    price_analysis_report(spark, data_dir, output_dir)
    for table, job in DEFINED_BY.items():
        assert_same_rows(
            read_report_table(spark, output_dir, table),
            run_sql(data_dir, sql_definitions()[job]),
        )
