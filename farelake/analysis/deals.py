"""Fare recommendations: top deals, cheapest flight dates and best booking windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    median,
    row_number,
    struct,
    trunc,
    unix_date,
)

from farelake.analysis.selection import filter_bookable
from farelake.functions.dates import lead_days, lead_week
from farelake.operators.quantiles import quantile, ranked_values
from farelake.operators.ranking import top_per_group
from farelake.schemas import MARKET, ROUTE, TRIP
from farelake.sources.tables import read_flights

DEALS_PER_ROUTE = 10
FLEXIBLE_DAYS = 3


def find_top_deals(flights: DataFrame, count: int = DEALS_PER_ROUTE) -> DataFrame:
    """Return the offers on each route with the lowest price relative to the median for their travel month.

    Within a month the ratio increases with price, so only the `count` cheapest offers per month can
    qualify. Only those candidates are joined to the medians.
    """
    month_keys = [*ROUTE, "month"]
    offers = filter_bookable(flights).withColumn("month", trunc("flight_date", "month"))
    medians = (
        ranked_values(offers, month_keys, "price")
        .groupBy(*month_keys)
        .agg(quantile(0.5).alias("usual_price"))
    )
    candidates = top_per_group(
        offers, month_keys, ["price", "row_id"], count, "rank_in_month"
    ).join(medians, month_keys)
    scored = candidates.withColumn("price_ratio", col("price") / col("usual_price"))
    deals = top_per_group(scored, ROUTE, ["price_ratio", "row_id"], count, "deal_rank")
    return deals.select(
        *ROUTE,
        "deal_rank",
        "row_id",
        "flight_date",
        "price",
        "usual_price",
        "price_ratio",
    )


def build_fare_calendar(
    flights: DataFrame, flexible_days: int = FLEXIBLE_DAYS
) -> DataFrame:
    """Return each trip's cheapest offer on its latest search date, and the lowest such fare within `flexible_days`."""
    offers = filter_bookable(flights).select(*MARKET, "row_id", "price")
    latest_offers = top_per_group(
        offers, TRIP, [desc("search_date"), "price", "row_id"], 1, "rank"
    ).drop("rank")
    date_window = Window.partitionBy(*ROUTE).orderBy(unix_date("flight_date"))
    cheapest_nearby = F.min(struct("price", "flight_date")).over(
        date_window.rangeBetween(-flexible_days, flexible_days)
    )
    return latest_offers.withColumn("nearby", cheapest_nearby).select(
        *latest_offers.columns,
        col("nearby.price").alias("best_nearby_price"),
        col("nearby.flight_date").alias("best_nearby_date"),
    )


def compute_booking_window_markups(flights: DataFrame) -> DataFrame:
    """Compute the median markup over each trip's lowest observed price, per route and lead week.

    An observation is a trip's lowest price on one search date. A route has at most seven per flight date
    and lead week, so the group size for each median is bounded by the number of dates.
    """
    trip_window = Window.partitionBy(*TRIP)
    observations = (
        filter_bookable(flights)
        .filter(lead_days() >= 0)
        .groupBy(*MARKET)
        .agg(F.min("price").alias("price"))
        .withColumns(
            {
                "markup": col("price") / F.min("price").over(trip_window),
                "seen": F.count("*").over(trip_window),
            }
        )
        .filter(col("seen") >= 2)
    )
    weekly_markups = observations.groupBy(*ROUTE, lead_week().alias("lead_week")).agg(
        F.count("*").alias("observations"), median("markup").alias("median_markup")
    )
    rank_window = Window.partitionBy(*ROUTE).orderBy("median_markup", "lead_week")
    return weekly_markups.withColumn("is_best", row_number().over(rank_window) == 1)


def top_deals_per_route(
    spark: SparkSession, data_dir: str, count: int = DEALS_PER_ROUTE
) -> DataFrame:
    """List the cheapest offers on each route relative to the median price for their travel month."""
    return find_top_deals(read_flights(spark, data_dir), count)


def cheapest_fare_calendar(
    spark: SparkSession, data_dir: str, flexible_days: int = FLEXIBLE_DAYS
) -> DataFrame:
    """Return the latest cheapest fare per route and flight date, and the lowest within `flexible_days` of that date."""
    return build_fare_calendar(read_flights(spark, data_dir), flexible_days)


def best_booking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many weeks before departure each route is cheapest to book."""
    return compute_booking_window_markups(read_flights(spark, data_dir))
