"""Price history and trends across searches.

Offers are aggregated to one row per day before windowing, so window size is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    lag,
    lead,
    log,
    row_number,
    unix_date,
    when,
)

from farelake.analysis.selection import (
    filter_bookable,
    get_daily_min_prices,
    filter_priced,
)
from farelake.ingest.searches import get_min_price_per_search
from farelake.operators.joins import lookup_join
from farelake.operators.ordering import as_of_join
from farelake.schemas import FLIGHT, ROUTE, TRIP
from farelake.scratch import materialize
from farelake.sources.tables import read_flights, read_snapshots

INDEX_BASE = 100


def build_price_versions(flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per flight and price version, valid until the next price change."""
    flight_window = Window.partitionBy(*FLIGHT)
    date_window = flight_window.orderBy("search_date")
    daily_prices = get_daily_min_prices(flights).withColumns(
        {
            "price_change": col("price") - lag("price").over(date_window),
            "day_no": row_number().over(date_window),
            "days": count("*").over(flight_window),
        }
    )
    price_changes = daily_prices.filter(~col("price_change").eqNullSafe(0.0))
    next_day_no = coalesce(lead("day_no").over(date_window), col("days") + 1)
    return price_changes.select(
        *FLIGHT,
        col("search_date").alias("valid_from"),
        lead("search_date").over(date_window).alias("valid_to"),
        "price",
        (next_day_no - col("day_no")).alias("days_seen"),
        "price_change",
    )


def compute_daily_trend(flights: DataFrame) -> DataFrame:
    """Compute the mean price, seven-day rolling mean and week-over-week ratio per route and search date."""
    daily_totals = (
        filter_bookable(flights)
        .groupBy(*ROUTE, "search_date")
        .agg(count("*").alias("offers"), F.sum("price").alias("total"))
    )

    def compute_weekly_mean(lag_days: int) -> Column:
        date_window = Window.partitionBy(*ROUTE).orderBy(unix_date("search_date"))
        week_window = date_window.rangeBetween(-lag_days - 6, -lag_days)
        return F.sum("total").over(week_window) / F.sum("offers").over(week_window)

    return daily_totals.select(
        *ROUTE,
        "search_date",
        "offers",
        (col("total") / col("offers")).alias("mean_price"),
        compute_weekly_mean(0).alias("mean_7d"),
        (compute_weekly_mean(0) / compute_weekly_mean(7)).alias("week_ratio"),
    )


def compute_chained_index(flights: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per origin, using flights priced on two consecutive days."""
    date_window = Window.partitionBy(*FLIGHT).orderBy("search_date")
    is_consecutive_day = (
        datediff("search_date", lag("search_date").over(date_window)) == 1
    )
    log_ratio = when(
        is_consecutive_day, log(col("price") / lag("price").over(date_window))
    )
    daily_links = (
        get_daily_min_prices(flights)
        .withColumn("log_ratio", log_ratio)
        .groupBy("origin", "search_date")
        .agg(
            count("log_ratio").alias("matched_flights"), avg("log_ratio").alias("link")
        )
        .fillna({"link": 0.0})
    )
    cumulative_log_ratio = F.sum("link").over(
        Window.partitionBy("origin").orderBy("search_date")
    )
    index_cols = {
        "daily_ratio": exp("link"),
        "price_index": INDEX_BASE * exp(cumulative_log_ratio),
    }
    return daily_links.withColumns(index_cols).drop("link")


def compare_with_stored_prices(snapshots: DataFrame, flights: DataFrame) -> DataFrame:
    """Compare each snapshot's lowest price with that of the trip's latest stored search at or before the snapshot."""
    searches = materialize(get_min_price_per_search(snapshots))
    stored_offers = filter_priced(flights).filter(
        (col("price") > 0) & col("search_date_with_hour").isNotNull()
    )
    history = (
        lookup_join(stored_offers, searches.select(*TRIP).distinct(), TRIP, "left_semi")
        .groupBy(*TRIP, col("search_date_with_hour").alias("searched_at"))
        .agg(F.min("price").alias("price"))
    )
    return as_of_join(searches, history, TRIP, "searched_at", "previous").select(
        "snapshot_id",
        col("price").alias("lowest_price"),
        col("previous.searched_at").alias("previous_searched_at"),
        col("previous.price").alias("previous_price"),
        (col("price") - col("previous.price")).alias("price_change"),
    )


def flight_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each flight's price history from repeated searches, with a new version for each price change."""
    return build_price_versions(read_flights(spark, data_dir))


def route_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily mean price, seven-day rolling mean and week-over-week ratio."""
    return compute_daily_trend(read_flights(spark, data_dir))


def fare_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily fare index per origin that is unaffected by changes in the flight mix."""
    return compute_chained_index(read_flights(spark, data_dir))


def offers_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each new snapshot's cheapest offer with the latest stored search for the same trip."""
    return compare_with_stored_prices(
        read_snapshots(spark, data_dir), read_flights(spark, data_dir)
    )
