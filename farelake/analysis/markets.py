"""Market competition analyses. A market is a combination of route, flight date and search date.

Each analysis first aggregates a market by carrier, duration or flight type, so window partitions
stay small regardless of the number of offers in the market.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from farelake.analysis.selection import filter_bookable
from farelake.functions.text import is_present
from farelake.schemas import MARKET, ROUTE
from farelake.sources.tables import read_flights


def compute_carrier_shares(flights: DataFrame) -> DataFrame:
    """Compute each carrier's share of a route's offers and how often it is cheapest in contested markets.

    `concentration` is the route's Herfindahl index. Carriers tied for the lowest price all count as cheapest.
    """
    market_window = Window.partitionBy(*MARKET)
    route_window = Window.partitionBy(*ROUTE)
    carrier_prices = (
        filter_bookable(flights)
        .filter(is_present("airlines"))
        .groupBy(*MARKET, "airlines")
        .agg(count("*").alias("offers"), F.min("price").alias("price"))
        .withColumn("has_rival", count("*").over(market_window) > 1)
        .withColumn("is_lowest", col("price") == F.min("price").over(market_window))
    )
    return (
        carrier_prices.groupBy(*ROUTE, "airlines")
        .agg(
            F.sum("offers").alias("offers"),
            count_if("has_rival").alias("contested"),
            count_if(col("has_rival") & col("is_lowest")).alias("cheapest"),
        )
        .withColumn("offer_share", col("offers") / F.sum("offers").over(route_window))
        .withColumn("concentration", F.sum(col("offer_share") ** 2).over(route_window))
        .select(
            *ROUTE,
            "airlines",
            "offers",
            "offer_share",
            "concentration",
            "contested",
            "cheapest"
        )
    )


def compute_direct_premiums(flights: DataFrame) -> DataFrame:
    """Compare the cheapest direct and connecting fares per route, using only markets that have both."""
    direct_price = col("direct")
    connecting_price = col("connecting")
    markets = (
        filter_bookable(flights)
        .groupBy(*MARKET)
        .agg(
            F.min(when(col("is_direct"), col("price"))).alias("direct"),
            F.min(when(~col("is_direct"), col("price"))).alias("connecting"),
        )
        .filter(direct_price.isNotNull() & connecting_price.isNotNull())
    )
    return markets.groupBy(*ROUTE).agg(
        count("*").alias("markets"),
        avg(direct_price - connecting_price).alias("mean_premium"),
        avg(direct_price / connecting_price).alias("mean_ratio"),
        count_if(direct_price < connecting_price).alias("direct_cheaper"),
    )


def find_pareto_optimal_offers(flights: DataFrame) -> DataFrame:
    """Return each market's Pareto-optimal offers by price and duration, breaking ties by lowest `row_id`.

    Avoids pairwise comparison: only the cheapest offer per duration is a candidate, and it is optimal if it
    costs less than every shorter offer.
    """
    cheapest_per_duration = (
        filter_bookable(flights)
        .filter(col("duration") > 0)
        .groupBy(*MARKET, "duration")
        .agg(F.min(struct("price", "row_id")).alias("offer"))
        .select("offer.row_id", *MARKET, "offer.price", "duration")
    )
    preceding_window = (
        Window.partitionBy(*MARKET)
        .orderBy("duration")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = cheapest_per_duration.withColumn(
        "to_beat", F.min("price").over(preceding_window)
    )
    return candidates.filter(
        col("to_beat").isNull() | (col("price") < col("to_beat"))
    ).drop("to_beat")


def carrier_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's share of offers per route and how often it is the cheapest."""
    return compute_carrier_shares(read_flights(spark, data_dir))


def direct_flight_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each route's price premium for direct over connecting flights in the same market."""
    return compute_direct_premiums(read_flights(spark, data_dir))


def best_tradeoff_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offers on each market's Pareto frontier of price and duration."""
    return find_pareto_optimal_offers(read_flights(spark, data_dir))
