"""Sketch-based approximations for tables where exact aggregation is too expensive.

Sketches have a bounded size and are merged before the shuffle, so a hot route key costs no more than others.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from farelake.analysis.levels import SUBTOTAL_LABEL
from farelake.analysis.selection import filter_priced, filter_routed
from farelake.functions.numbers import finite_or_null
from farelake.functions.text import is_present, null_if_missing
from farelake.ingest.terciles import price_category
from farelake.operators.joins import lookup_join
from farelake.schemas import FLIGHT, ROUTE
from farelake.scratch import output_folder
from farelake.sources.tables import read_flights
from farelake.sources.versioned import save_table

# 2^13 one-byte registers: at most 8 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTS = (5, 25, 50, 75, 95)
ROLLING_DAYS = 28


def _hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, SKETCH_BITS)


def estimate_route_competition(flights: DataFrame) -> DataFrame:
    """Compute each route's exact offer count and approximate distinct counts of carriers and flight ids."""
    return (
        filter_routed(flights)
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("offers"),
            hll_sketch_estimate(_hll_sketch(null_if_missing("airlines"))).alias(
                "carriers"
            ),
            hll_sketch_estimate(_hll_sketch(col("flight_id"))).alias("flights"),
        )
    )


def estimate_price_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate price quantiles per route, plus an overall row labelled '(all)'."""
    offers = filter_priced(flights)
    quantiles = percentile_approx(
        "price", [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    agg_exprs = count("*").alias("n"), quantiles.alias("quantiles")
    overall = offers.agg(
        *(lit(SUBTOTAL_LABEL).alias(name) for name in ROUTE), *agg_exprs
    )
    quantile_cols = (
        col("quantiles")[i].alias(f"p{percent:02d}")
        for i, percent in enumerate(PERCENTS)
    )
    return (
        offers.groupBy(*ROUTE)
        .agg(*agg_exprs)
        .unionByName(overall)
        .select(*ROUTE, "n", *quantile_cols)
    )


def with_estimated_category(flights: DataFrame) -> DataFrame:
    """Add each folder's approximate tercile boundaries and the resulting `price_category`."""
    price = finite_or_null("price")
    terciles = percentile_approx(price, [1 / 3, 2 / 3], QUANTILE_ACCURACY)
    tercile_edges = flights.groupBy("folder").agg(
        terciles[0].alias("low_edge"), terciles[1].alias("high_edge")
    )
    return lookup_join(flights, tercile_edges, ["folder"]).withColumn(
        "price_category", price_category(price)
    )


def daily_flight_sketches(flights: DataFrame) -> DataFrame:
    """Compute the offer count and a bounded-size HyperLogLog `sketch` of flights per destination and search date."""
    scheduled_flights = filter_routed(flights).filter(
        is_present("departure_time") & is_present("arrival_time")
    )
    return (
        scheduled_flights.filter(
            col("flight_date").isNotNull() & col("search_date").isNotNull()
        )
        .groupBy("destination", "search_date")
        .agg(count("*").alias("offers"), _hll_sketch(xxhash64(*FLIGHT)).alias("sketch"))
    )


def estimate_rolling_flight_counts(
    sketches: DataFrame, days: int = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct flights per day and over a rolling window of `days` days, using only the daily sketches."""
    rolling_window = (
        Window.partitionBy("destination")
        .orderBy(unix_date("search_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "destination",
        "search_date",
        "offers",
        hll_sketch_estimate("sketch").alias("flights_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            f"flights_{days}d"
        ),
    )


def approx_route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct carriers and flights per route."""
    return estimate_route_competition(read_flights(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per route and overall."""
    return estimate_price_quantiles(read_flights(spark, data_dir))


def approx_price_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify all stored flights as cheap, standard or high using approximate terciles per folder."""
    return with_estimated_category(
        read_flights(spark, data_dir).select("row_id", "folder", "price")
    ).drop("price")


def rolling_distinct_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = ROLLING_DAYS,
) -> DataFrame:
    """Write the `daily_flight_sketches` table and use it to estimate rolling distinct flight counts."""
    sketches = daily_flight_sketches(read_flights(spark, data_dir))
    saved_sketches = save_table(
        sketches, output_folder(spark, output_dir), "daily_flight_sketches"
    )
    return estimate_rolling_flight_counts(saved_sketches, days)
