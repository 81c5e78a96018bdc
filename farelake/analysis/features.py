"""Route and calendar features for each stored flight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    month,
    stddev_samp,
    try_divide,
)

from farelake.analysis.selection import filter_routed
from farelake.functions.dates import is_weekend, season
from farelake.functions.text import null_if_missing
from farelake.ingest.csv_exports import EXPORTED_FLIGHT, read_exported_flights
from farelake.operators.joins import lookup_join
from farelake.schemas import ROUTE
from farelake.scratch import carry_over, output_folder
from farelake.sources.tables import read_flights
from farelake.sources.versioned import save_table

FEATURES = (
    "price_vs_route_avg",
    "price_per_minute",
    "price_volatility",
    "search_month",
    "flight_month",
    "is_weekend",
    "season",
    "route_competition",
    "route_frequency",
)


def volatility(price: Column) -> Column:
    """Aggregate to the coefficient of variation (sample stddev / mean); null for under two prices or a zero mean."""
    return try_divide(stddev_samp(price), avg(price))


def compute_route_statistics(
    flights: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the offer count, distinct carrier count, mean price and volatility per route."""
    return (
        filter_routed(flights)
        .groupBy(*within, *ROUTE)
        .agg(
            count("*").alias("route_frequency"),
            count_distinct(null_if_missing("airlines")).alias("route_competition"),
            avg("price").alias("route_mean"),
            volatility(col("price")).alias("price_volatility"),
        )
    )


def with_features(flights: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return flights that have a route, with the nine `FEATURES` added. `within` lists extra route grouping keys.

    The route statistics are aggregated and joined back. A window partitioned by route would shuffle every row
    and send the busiest route to a single task.
    """
    enriched = lookup_join(
        filter_routed(flights),
        compute_route_statistics(flights, within),
        [*within, *ROUTE],
        "inner",
    )
    derived_cols = {
        "price_vs_route_avg": try_divide("price", "route_mean"),
        "price_per_minute": try_divide("price", "duration"),
        "search_month": month("search_date"),
        "flight_month": month("flight_date"),
        "is_weekend": is_weekend("flight_date"),
        "season": season("flight_date"),
    }
    return enriched.withColumns(derived_cols).select(*flights.columns, *FEATURES)


def read_features(
    spark: SparkSession, data_dir: str, destination: str | None, csv_dir: str | None
) -> DataFrame:
    """Compute features for the stored flights or, if `csv_dir` is set, separately for each exported table in it."""
    if csv_dir is None:
        return with_features(read_flights(spark, data_dir, destination))
    flights = read_exported_flights(
        spark, data_dir, csv_dir, EXPORTED_FLIGHT, "table_name"
    )
    if destination is not None:
        flights = flights.filter(col("destination") == destination)
    return with_features(carry_over(flights), within=["table_name"])


def build_flight_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    destination: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Write the `flight_features` table for one or all destinations and return the features for each row.

    If `csv_dir` is set, rows are read from its CSV exports and keyed by `table_name` and `record_no`.
    """
    features = read_features(spark, data_dir, destination, csv_dir)
    saved_features = save_table(
        features, output_folder(spark, output_dir), "flight_features"
    )
    return saved_features.select(
        *(["row_id"] if csv_dir is None else ["table_name", "record_no"]),
        *ROUTE,
        *FEATURES
    )
