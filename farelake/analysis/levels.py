"""Price levels by carrier, lead time, weekday, season and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    stddev_samp,
    when,
)

from farelake.analysis.factors import (
    CATEGORY_KEYS,
    explode_factors,
    compute_price_statistics,
    rank_prices,
    filter_statistics_by_factors,
)
from farelake.analysis.selection import filter_bookable, filter_priced, filter_routed
from farelake.functions.dates import (
    WEEKDAYS,
    is_weekend,
    lead_days,
    season,
    weekday_name,
)
from farelake.functions.numbers import is_positive
from farelake.functions.schedule import flight_type
from farelake.functions.text import is_present, null_if_missing
from farelake.ingest.places import with_country
from farelake.operators.bootstrap import bootstrap_means
from farelake.sources.tables import read_flights, read_table

SUBTOTAL_LABEL = "(all)"
# Standard normal critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96
OVERVIEW_FACTORS = (
    "airlines",
    "checked_baggage",
    "fare_class",
    "is_direct",
    "weekday",
    "flight_month",
    "lead_days",
    "hour",
)


def build_price_overview(
    ranked_prices: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Summarise `rank_prices` output as offer count, mean and exact median per destination and overview category."""
    overview_stats = filter_statistics_by_factors(
        statistics or compute_price_statistics(ranked_prices), OVERVIEW_FACTORS
    )
    return overview_stats.select(
        *CATEGORY_KEYS, col("n").alias("offers"), "mean_price", "median_price"
    )


def carrier_statistics(
    ranked_prices: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per destination and carrier from `rank_prices`."""
    carrier_stats = (statistics or compute_price_statistics(ranked_prices)).filter(
        col("factor") == "airlines"
    )
    return carrier_stats.drop("factor").withColumnRenamed("category", "airlines")


def lead_time_means(flights: DataFrame) -> DataFrame:
    """Compute the mean price per destination, carrier and lead time in days."""
    offers = filter_routed(flights).withColumn("days_until_flight", lead_days())
    return (
        offers.filter(is_present("airlines") & col("days_until_flight").isNotNull())
        .groupBy("destination", "airlines", "days_until_flight")
        .agg(count("price").alias("offers"), avg("price").alias("mean_price"))
    )


def weekday_means(flights: DataFrame, statistics: DataFrame | None = None) -> DataFrame:
    """Compute the mean price and 95% confidence interval per destination and departure weekday (Monday = 1).

    To avoid rescanning `flights`, pass `compute_price_statistics` output with the 'weekday' factor as `statistics`.
    """
    weekday_stats = (
        filter_statistics_by_factors(statistics, ["weekday"])
        if statistics
        else _compute_weekday_statistics(flights)
    )
    mean = col("mean_price")
    margin = Z_SCORE_95 * col("std_price") / sqrt("n")
    return weekday_stats.select(
        "destination",
        array_position(lit(list(WEEKDAYS)), col("category"))
        .cast("int")
        .alias("weekday_no"),
        col("category").alias("day_of_week"),
        col("n").alias("offers"),
        mean,
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def _compute_weekday_statistics(flights: DataFrame) -> DataFrame:
    return (
        filter_priced(flights)
        .filter(col("flight_date").isNotNull())
        .groupBy("destination", weekday_name("flight_date").alias("category"))
        .agg(
            count("*").alias("n"),
            avg("price").alias("mean_price"),
            stddev_samp("price").alias("std_price"),
        )
    )


def compute_category_means(flights: DataFrame) -> DataFrame:
    """Compute the mean price per destination by carrier and by checked baggage, with 95% bootstrap intervals."""
    category_prices = explode_factors(
        filter_priced(flights), ["airlines", "checked_baggage"]
    )
    return bootstrap_means(category_prices, CATEGORY_KEYS, "price").withColumnRenamed(
        "mean", "mean_price"
    )


def compute_seasonal_totals(flights: DataFrame) -> DataFrame:
    """Aggregate prices by destination, season and day type, with subtotals labelled '(all)' for every combination.

    Offers are pre-aggregated, so the cube's eightfold row expansion applies to a small table, not the full input.
    """
    dimensions = ("destination", "season", "day_type")
    day_type = when(is_weekend("flight_date"), "weekend").otherwise("weekday")
    pre_aggregated = (
        filter_bookable(flights)
        .withColumns(
            {
                "season": season("flight_date"),
                "day_type": day_type,
                "airlines": null_if_missing("airlines"),
            }
        )
        .groupBy(*dimensions, "airlines")
        .agg(
            count("*").alias("offers"),
            F.sum("price").alias("total"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        F.sum("offers").alias("offers"),
        count_distinct("airlines").alias("carriers"),
        (F.sum("total") / F.sum("offers")).alias("mean_price"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
    )
    return totals.fillna(SUBTOTAL_LABEL, list(dimensions))


def compute_unit_prices(flights: DataFrame, city_countries: DataFrame) -> DataFrame:
    """Divide total price by total distance and by total duration, per destination country and flight type."""
    measures = ("price", "duration", "distance_km")
    has_valid_measures = (
        is_positive("price") & (col("duration") > 0) & is_positive("distance_km")
    )
    city_totals = (
        flights.filter(is_present("destination_city") & has_valid_measures)
        .groupBy("destination_city", flight_type("duration").alias("flight_type"))
        .agg(
            count("*").alias("offers"), *(F.sum(name).alias(name) for name in measures)
        )
    )
    return (
        with_country(city_totals, city_countries)
        .groupBy("country", "country_is_default", "flight_type")
        .agg(
            F.sum("offers").alias("offers"),
            (F.sum("price") / F.sum("distance_km")).alias("price_per_km"),
            (F.sum("price") / F.sum("duration")).alias("price_per_minute"),
        )
    )


def describe_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary price statistics per destination and carrier."""
    return carrier_statistics(rank_prices(read_flights(spark, data_dir), ["airlines"]))


def lead_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price by days before departure, for each destination and carrier."""
    return lead_time_means(read_flights(spark, data_dir))


def weekday_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price by departure weekday for each destination."""
    return weekday_means(read_flights(spark, data_dir))


def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price by carrier and by baggage with bootstrap confidence intervals, for each destination."""
    return compute_category_means(read_flights(spark, data_dir))


def seasonal_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices by destination, season and day type (weekday or weekend), with all subtotals."""
    return compute_seasonal_totals(read_flights(spark, data_dir))


def price_per_km_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per kilometre and per minute, by country and flight length."""
    return compute_unit_prices(
        read_flights(spark, data_dir), read_table(spark, data_dir, "city_countries")
    )
