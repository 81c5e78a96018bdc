"""Shared row filters for the analyses. All predicates are pushed down to the Parquet scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelake.functions.numbers import finite_or_null, is_finite, is_positive
from farelake.functions.text import is_present
from farelake.schemas import FLIGHT


def _filter_has_route(flights: DataFrame) -> DataFrame:
    return flights.filter(is_present("origin") & is_present("destination"))


def filter_routed(flights: DataFrame) -> DataFrame:
    """Keep rows with an origin and a destination. Cast `price` to double, replacing non-finite values with null."""
    return _filter_has_route(flights).withColumn("price", finite_or_null("price"))


def filter_priced(flights: DataFrame) -> DataFrame:
    """Keep rows with a route and a finite price. Zero and negative prices are kept so distributions show them."""
    return (
        _filter_has_route(flights)
        .filter(is_finite("price"))
        .withColumn("price", col("price").cast("double"))
    )


def filter_bookable(flights: DataFrame) -> DataFrame:
    """Keep bookable offers: rows with a route, a search date, a flight date and a positive price."""
    has_dates = col("search_date").isNotNull() & col("flight_date").isNotNull()
    return filter_priced(flights.filter(has_dates & is_positive("price")))


def get_daily_min_prices(flights: DataFrame) -> DataFrame:
    """Return the minimum `price` per flight and search date.

    When the result is windowed by flight, each partition has at most one row per calendar day, regardless
    of the number of offers.
    """
    flights_with_times = filter_bookable(flights).filter(
        is_present("departure_time") & is_present("arrival_time")
    )
    return flights_with_times.groupBy(*FLIGHT, "search_date").agg(
        F.min("price").alias("price")
    )
