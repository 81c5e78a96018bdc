"""Price distribution tables for box plots, violin plots, histograms and scatter plots."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    posexplode,
    when,
    xxhash64,
)

from farelake.analysis.factors import (
    CATEGORY_KEYS,
    count_prices,
    compute_price_statistics,
    filter_prices_by_factors,
    rank_prices,
    filter_statistics_by_factors,
)
from farelake.analysis.selection import filter_priced
from farelake.functions.numbers import bin_start
from farelake.functions.text import mark_missing
from farelake.operators.joins import lookup_join
from farelake.operators.ranking import top_per_group
from farelake.sources.tables import read_flights

BOX_FACTORS = ("airlines", "checked_baggage", "is_direct", "flight_month")
# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

DENSITY_FACTORS = ("fare_class", "hour")
GRID_POINTS = 100
# The grid extends this many bandwidths beyond the minimum and maximum price.
GRID_MARGIN = 2
POINTS_PER_ROW = 20

SAMPLE_SIZE = 200


def box_statistics(
    ranked_prices: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per destination and category from `rank_prices` output."""
    ranked_prices = filter_prices_by_factors(ranked_prices, BOX_FACTORS)
    quartile_cols = ("q1", "median_price", "q3")
    quartiles = filter_statistics_by_factors(
        statistics or compute_price_statistics(ranked_prices), BOX_FACTORS
    ).select(*CATEGORY_KEYS, *quartile_cols)
    price = col("value")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = price.between(
        col("q1") - max_whisker_length, col("q3") + max_whisker_length
    )
    return (
        lookup_join(
            ranked_prices.select(*CATEGORY_KEYS, "value", "weight"),
            quartiles,
            CATEGORY_KEYS,
            "inner",
        )
        .groupBy(*CATEGORY_KEYS)
        .agg(
            F.sum("weight").alias("n"),
            *(F.max(name).alias(name) for name in quartile_cols),
            F.min(when(is_inlier, price)).alias("whisker_low"),
            F.max(when(is_inlier, price)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("outliers"),
        )
    )


def compute_density_curves(
    ranked_prices: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth per destination and category from `rank_prices` output.

    Each distinct price is evaluated once and weighted by its count. Each row covers a batch of grid points,
    so the aggregation does not hash its keys once per point.
    """
    category_prices = filter_prices_by_factors(ranked_prices, DENSITY_FACTORS)
    bandwidth = col("std_price") * col("n") ** -0.2
    grid_span = col("max_price") - col("min_price") + 2 * GRID_MARGIN * bandwidth
    grids = (
        filter_statistics_by_factors(
            statistics or compute_price_statistics(category_prices), DENSITY_FACTORS
        )
        .select(
            *CATEGORY_KEYS,
            "n",
            bandwidth.alias("bandwidth"),
            (col("min_price") - GRID_MARGIN * bandwidth).alias("start"),
            (grid_span / (GRID_POINTS - 1)).alias("step"),
        )
        .filter(col("bandwidth") > 0)
    )

    def get_grid_price(offset: Column | int) -> Column:
        return col("start") + (col("first_point") + offset) * col("step")

    def sum_kernel_weights(offset: int) -> Column:
        distance = (get_grid_price(offset) - col("value")) / col("bandwidth")
        return F.sum(col("weight") * exp(-0.5 * distance * distance))

    batch_starts = explode(lit(list(range(0, GRID_POINTS, POINTS_PER_ROW))))
    norm_factor = col("n") * col("bandwidth") * math.sqrt(2 * math.pi)
    return (
        lookup_join(
            category_prices.select(*CATEGORY_KEYS, "value", "weight"),
            grids,
            CATEGORY_KEYS,
            "inner",
        )
        .withColumn("first_point", batch_starts)
        .groupBy(*grids.columns, "first_point")
        .agg(array(*map(sum_kernel_weights, range(POINTS_PER_ROW))).alias("masses"))
        .select("*", posexplode("masses").alias("offset", "mass"))
        .select(
            *CATEGORY_KEYS,
            (col("first_point") + col("offset")).alias("point_no"),
            get_grid_price(col("offset")).alias("grid_price"),
            (col("mass") / norm_factor).alias("density"),
        )
    )


def hourly_histograms(price_counts: DataFrame, bin_width: int = 25) -> DataFrame:
    """Bin `count_prices` output per destination and departure hour, with each bin's count and share of the hour."""
    hour_keys = ["destination", "departure_hour"]
    bins = (
        filter_prices_by_factors(price_counts, ["hour"])
        .withColumn("departure_hour", col("category").try_cast("int"))
        .groupBy(*hour_keys, bin_start("value", bin_width).alias("price_from"))
        .agg(F.sum("weight").alias("offers"))
    )
    totals = bins.groupBy(*hour_keys).agg(F.sum("offers").alias("total"))
    return (
        bins.join(totals, hour_keys)
        .withColumn("share", col("offers") / col("total"))
        .drop("total")
    )


def duration_grid(flights: DataFrame, minutes: int = 30, euros: int = 50) -> DataFrame:
    """Compute the offer count and mean price per duration and price bin, by destination and `is_direct`."""
    bin_cols = bin_start("duration", minutes).alias("duration_from"), bin_start(
        "price", euros
    ).alias("price_from")
    return (
        _filter_known_duration(flights)
        .groupBy("destination", "is_direct", *bin_cols)
        .agg(count("*").alias("offers"), avg("price").alias("mean_price"))
    )


def duration_sample(
    flights: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `size` offers per destination and `is_direct`.

    Rows are ranked by a hash of their id, so the sample does not depend on their order or partitioning.
    """
    group_keys = ["destination", "is_direct"]
    offers = _filter_known_duration(flights).select(
        "row_id", *group_keys, "duration", "price"
    )
    sampled = top_per_group(
        offers, group_keys, [xxhash64("row_id", lit(seed)), "row_id"], size, "draw"
    )
    group_sizes = offers.groupBy(*group_keys).agg(count("*").alias("group_rows"))
    return sampled.join(group_sizes, group_keys).select(*offers.columns, "group_rows")


def layover_prices(flights: DataFrame) -> DataFrame:
    """Aggregate prices by destination, layover airport and layover duration in whole hours."""
    layover_hours = floor(col("layover_duration") / 60).cast("int")
    return (
        filter_priced(flights)
        .filter(col("layover_duration").isNotNull())
        .withColumns(
            {
                "layover_airport": mark_missing("layover_airport"),
                "layover_hours": layover_hours,
            }
        )
        .groupBy("destination", "layover_airport", "layover_hours")
        .agg(
            count("*").alias("offers"),
            avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            avg("layover_duration").alias("mean_layover"),
        )
    )


def _filter_known_duration(flights: DataFrame) -> DataFrame:
    return filter_priced(flights).filter(
        col("duration").isNotNull() & col("is_direct").isNotNull()
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plots of price by carrier, baggage, stops and month, for each destination."""
    return box_statistics(rank_prices(read_flights(spark, data_dir), BOX_FACTORS))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of price by departure hour and fare class, for each destination."""
    return compute_density_curves(
        rank_prices(read_flights(spark, data_dir), DENSITY_FACTORS)
    )


def price_histogram_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers in price bins of 25 euros per departure hour, for each destination."""
    return hourly_histograms(count_prices(read_flights(spark, data_dir), ["hour"]))


def price_duration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of price and trip duration for each destination."""
    return duration_grid(read_flights(spark, data_dir))


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a deterministic stratified sample of offers for scatter plots of price against duration."""
    return duration_sample(read_flights(spark, data_dir), size, seed)


def layover_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices by layover duration and airport for each destination."""
    return layover_prices(read_flights(spark, data_dir))
