"""Survival analysis of the time until a fare rises."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    get,
    inline,
    product,
    sort_array,
    struct,
)

from farelake.analysis.selection import get_daily_min_prices
from farelake.schemas import FLIGHT, ROUTE
from farelake.sources.tables import read_flights


def compute_time_to_price_rise(flights: DataFrame) -> DataFrame:
    """Compute the days until a higher price is first seen, for each flight and search date except its last.

    Fares that never rise are right-censored at the flight's last search date (`rose` is false). A flight's
    history has at most one entry per calendar day, so it is scanned as an array to avoid a self-join.
    """
    searches = sort_array(collect_list(struct("search_date", "price"))).alias(
        "searches"
    )
    histories = (
        get_daily_min_prices(flights)
        .groupBy(*FLIGHT)
        .agg(searches, F.max("search_date").alias("last_day"))
    )

    def is_later_price_rise(search: Column) -> Column:
        return (search["search_date"] > col("search_date")) & (
            search["price"] > col("price")
        )

    observations = histories.select("*", inline("searches")).filter(
        col("search_date") < col("last_day")
    )
    observations = observations.withColumn(
        "rise", get(F.filter("searches", is_later_price_rise), 0)
    )
    duration_days = datediff(coalesce("rise.search_date", "last_day"), "search_date")
    return observations.select(
        *ROUTE,
        duration_days.alias("days_waited"),
        col("rise").isNotNull().alias("rose")
    )


def estimate_survival_curves(observations: DataFrame) -> DataFrame:
    """Compute each route's Kaplan-Meier estimate of the probability that a fare has not risen after `days_waited`."""
    event_counts = observations.groupBy(*ROUTE, "days_waited").agg(
        count_if("rose").alias("risen"), count_if(~col("rose")).alias("censored")
    )
    route_window = Window.partitionBy(*ROUTE)
    at_risk = F.sum(col("risen") + col("censored")).over(
        route_window.orderBy(desc("days_waited"))
    )
    survival = product(1 - col("risen") / col("at_risk")).over(
        route_window.orderBy("days_waited")
    )
    risk_table = event_counts.select(
        *ROUTE, "days_waited", at_risk.alias("at_risk"), "risen", "censored"
    )
    return risk_table.withColumn("survival", survival)


def fare_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per route, the probability that an observed fare has not risen after a given number of days."""
    return estimate_survival_curves(
        compute_time_to_price_rise(read_flights(spark, data_dir))
    )
