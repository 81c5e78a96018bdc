"""Streaming aggregations that incrementally maintain summary tables.

Spark's state store holds the running aggregates. Each micro-batch emits the updated groups, which are
upserted into the output table; earlier input is never reprocessed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    hour,
    sqrt,
    timestamp_add,
    try_divide,
    var_pop,
)

from farelake.analysis.selection import filter_routed
from farelake.collection.pages import has_no_content, is_blocked
from farelake.functions.dates import parse_day
from farelake.functions.text import is_present, null_if_missing
from farelake.ingest.searches import positive_prices
from farelake.schemas import ROUTE
from farelake.scratch import materialize, output_folder
from farelake.sources.versioned import VersionedTable
from farelake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
)


def compute_daily_price_stats(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots and compute the price count, mean, min and max per destination and search day."""
    day = parse_day("search_date")
    return (
        snapshots.filter(is_present("destination") & day.isNotNull())
        .select(
            "snapshot_id",
            "destination",
            day.alias("search_day"),
            positive_prices().alias("prices"),
        )
        .dropDuplicates(["snapshot_id"])
        .select("destination", "search_day", explode("prices").alias("price"))
        .groupBy("destination", "search_day")
        .agg(
            count("*").alias("offers"),
            avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def count_hourly_fetches(pages: DataFrame) -> DataFrame:
    """Count fetches, retries, empty pages and blocked pages per clock hour."""
    midnight = col("fetched_at").cast("date").cast("timestamp_ntz")
    hour_start = timestamp_add("HOUR", hour("fetched_at"), midnight)
    hourly_counts = pages.groupBy(hour_start.alias("hour_start")).agg(
        count("*").alias("fetches"),
        count_if(col("attempt") > 1).alias("retries"),
        count_if(has_no_content()).alias("no_content"),
        F.sum(is_blocked().cast("int")).alias("blocked"),
    )
    return hourly_counts.withColumn("blocked_share", col("blocked") / col("fetches"))


def compute_carrier_moments(flights: DataFrame) -> DataFrame:
    """Compute row counts and price moments per route and carrier, as fixed-size state for deriving route features."""
    return (
        filter_routed(flights)
        .groupBy(*ROUTE, null_if_missing("airlines").alias("airlines"))
        .agg(
            count("*").alias("rows"),
            count("price").alias("prices"),
            F.sum("price").alias("total"),
            var_pop("price").alias("variance"),
        )
    )


def derive_route_features(moments: DataFrame) -> DataFrame:
    """Roll up per-carrier moments into each route's frequency, competition, mean price and volatility."""
    price_count = col("prices")
    route_window = Window.partitionBy(*ROUTE)
    mean_offset = try_divide("total", price_count) - try_divide(
        F.sum("total").over(route_window), F.sum(price_count).over(route_window)
    )
    mean = try_divide(F.sum("total"), F.sum(price_count))
    sum_of_squares = F.sum(price_count * (col("variance") + col("offset") ** 2))
    return (
        moments.withColumn("offset", mean_offset)
        .groupBy(*ROUTE)
        .agg(
            F.sum("rows").alias("route_frequency"),
            count("airlines").alias("route_competition"),
            mean.alias("mean_price"),
            try_divide(
                sqrt(try_divide(sum_of_squares, F.sum(price_count) - 1)), mean
            ).alias("price_volatility"),
        )
    )


def _materialize_aggregate(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    output_dir: str | None,
    table_name: str,
    pace: TriggerConfig,
) -> DataFrame:
    output_dir = output_folder(agg_df.sparkSession, output_dir)
    table = VersionedTable(agg_df.sparkSession, output_dir, table_name)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Evaluating the batch updates the state store, so materialize it even if a replay skips the write.
        table.replace_keys(materialize(batch_df), key_cols, label=label)

    run_batches(agg_df, process_batch, output_dir, table_name, pace)
    return table.read()


def stream_price_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily price statistics per destination in `price_trend`. Late snapshots update their search day."""
    daily_stats = compute_daily_price_stats(
        read_stream(spark, data_dir, "fare_snapshots", pace)
    )
    return _materialize_aggregate(
        daily_stats, ["destination", "search_day"], output_dir, "price_trend", pace
    )


def stream_block_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts of blocked and empty pages in the `block_rate` table."""
    hourly_counts = count_hourly_fetches(
        read_stream(spark, data_dir, "result_pages", pace)
    )
    return _materialize_aggregate(
        hourly_counts, ["hour_start"], output_dir, "block_rate", pace
    )


def stream_route_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the `route_features` table as flight rows arrive.

    Streaming aggregations do not support distinct counts, so state is kept per route and carrier and mirrored
    in `carrier_moments`. The routes affected by each micro-batch are re-aggregated from that table.
    """
    output_dir = output_folder(spark, output_dir)
    moments = VersionedTable(spark, output_dir, "carrier_moments")
    features = VersionedTable(spark, output_dir, "route_features")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        current_moments = moments.read(
            moments.replace_keys(batch_df, [*ROUTE, "airlines"], label=label)
        )
        affected_moments = current_moments.join(
            batch_df.select(*ROUTE).distinct(), list(ROUTE), "left_semi"
        )
        features.replace_keys(
            derive_route_features(affected_moments), ROUTE, label=label
        )

    flights = read_stream(spark, data_dir, "combined_flights", pace)
    run_batches(
        compute_carrier_moments(flights),
        process_batch,
        output_dir,
        "route_features",
        pace,
    )
    return features.read()
