"""Median price forecasting per trip.

A single regression across all trips models the price change between two search dates: prices rise
as departure approaches, and an unusual latest price reverts towards the trip's moving average.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    exp,
    explode,
    inline,
    lead,
    lit,
    log,
    sequence,
    size,
    struct,
)

from farelake.analysis.selection import filter_bookable
from farelake.models import training
from farelake.operators.quantiles import quantile, ranked_values
from farelake.schemas import MARKET, TRIP
from farelake.scratch import materialize, materialize_with_metric
from farelake.sources.tables import read_flights

HORIZON_DAYS = 14
# Lead offsets that pair each search date with later ones, so training covers both short and long horizons.
STEPS_AHEAD = (1, 2, 4, 8)
# Window sizes, in search dates, of the moving averages that the latest price is compared with.
LOOKBACK_WINDOWS = (3, 12)
# Huber threshold: larger log-price residuals are penalised linearly, so misparsed prices cannot dominate the fit.
TYPICAL_ERROR = 0.2

FEATURES = {
    **{f"pull_{days}": f"tanh(below_last_{days})" for days in LOOKBACK_WINDOWS},
    **{
        f"climb_{scale}": " - ".join(
            training.lead_time_decay(f"datediff(flight_date, {day})", scale)
            for day in ("forecast_date", "search_date")
        )
        for scale in training.LEAD_SCALES
    },
}


def daily_levels(flights: DataFrame) -> DataFrame:
    """Return the exact median price (`level`) per trip and search date."""
    return (
        ranked_values(filter_bookable(flights), MARKET, "price")
        .groupBy(*MARKET)
        .agg(quantile(0.5).alias("level"))
    )


def forecast_levels(
    prices: DataFrame, cutoff: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each trip for `days` days from `cutoff`, capped at departure, using only prices before `cutoff`."""
    history = _with_trip_features(prices.filter(col("search_date") < cutoff))
    history, pair_count = materialize_with_metric(history, F.sum(size("later")))
    horizon = sequence(lit(cutoff), lit(cutoff + timedelta(days=days - 1)))
    targets = (
        history.filter(size("later") == 0)
        .withColumn("forecast_date", explode(horizon))
        .filter(col("forecast_date") <= col("flight_date"))
    )
    log_change = lit(0.0)
    if pair_count:
        train_df = history.select("*", inline("later"))
        label = log(col("later_level") / col("level"))
        log_change = training.LinearModel.robust(
            train_df, FEATURES, label, TYPICAL_ERROR
        ).score()
    forecast = col("level") * exp(log_change)
    return targets.select(
        *TRIP,
        "forecast_date",
        col("level").alias("last_price"),
        forecast.alias("forecast_price"),
    )


def _with_trip_features(prices: DataFrame) -> DataFrame:
    """Add each log price's gap to the trip's moving averages, and the `later` prices used as training targets."""
    window = Window.partitionBy(*TRIP).orderBy("search_date")
    log_price = log("level")
    gaps = {
        f"below_last_{n}": avg(log_price).over(window.rowsBetween(1 - n, 0)) - log_price
        for n in LOOKBACK_WINDOWS
    }
    observation = struct(
        col("search_date").alias("forecast_date"), col("level").alias("later_level")
    )
    future_prices = array(
        *(lead(observation, offset).over(window) for offset in STEPS_AHEAD)
    )
    return prices.withColumns(gaps | {"later": future_prices}).withColumn(
        "later", array_compact("later")
    )


def forecast_trip_prices(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = training.DEFAULT_CUTOFF,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast the median price per route and flight date, alongside the last observed and actual prices."""
    prices = materialize(daily_levels(read_flights(spark, data_dir)))
    actuals = prices.filter(col("search_date") >= cutoff).toDF(
        *TRIP, "forecast_date", "actual_price"
    )
    joined = forecast_levels(prices, cutoff, days).join(
        actuals, [*TRIP, "forecast_date"], "left"
    )
    return joined.select(
        *TRIP, "forecast_date", "last_price", "actual_price", "forecast_price"
    )
