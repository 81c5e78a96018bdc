"""Monthly expanding-window backtest of baseline price models, each trained only on earlier searches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    posexplode,
    transform,
    trunc,
)

from farelake.analysis.selection import filter_bookable
from farelake.functions.text import mark_missing
from farelake.operators.joins import lookup_join
from farelake.schemas import ROUTE
from farelake.scratch import materialize
from farelake.sources.tables import read_flights

# Each model predicts the historical mean log price for its grouping columns. If a group has no history,
# it falls back to the previous model.
MODELS = {
    "overall": (),
    "route": ROUTE,
    "route_carrier": (*ROUTE, "airlines"),
    "route_carrier_fare": (*ROUTE, "airlines", "fare_class"),
}
CELL_KEY = ("test_month", *MODELS["route_carrier_fare"])
# Errors that are equal when rounded to this many decimal places are treated as a tie.
TIE_DECIMALS = 12


def monthly_errors(flights: DataFrame) -> DataFrame:
    """Compute each model's log-price MAE for every month after the first, and flag each month's best model.

    Predictions come from cumulative sums of monthly totals rather than per-month training, so the offers
    are scanned twice regardless of the number of months and models.
    """
    offers = filter_bookable(flights).select(
        trunc("search_date", "month").alias("test_month"),
        *ROUTE,
        *(mark_missing(name).alias(name) for name in ("airlines", "fare_class")),
        log("price").alias("log_price"),
    )
    totals = materialize(
        offers.groupBy(*CELL_KEY).agg(
            count("*").alias("rows"), F.sum("log_price").alias("total")
        )
    )
    errors = array(*(avg(F.abs(col(model) - col("log_price"))) for model in MODELS))
    monthly_metrics = (
        lookup_join(offers, _predictions(totals), CELL_KEY, "inner")
        .groupBy("test_month")
        .agg(count("*").alias("test_rows"), errors.alias("errors"))
    )
    rounded_errors = transform("errors", lambda error: F.round(error, TIE_DECIMALS))
    best_index = array_position(rounded_errors, array_min(rounded_errors)) - 1
    return monthly_metrics.select(
        "*", posexplode("errors").alias("position", "mean_error")
    ).select(
        "test_month",
        lit(list(MODELS))[col("position")].alias("model"),
        "test_rows",
        "mean_error",
        (col("position") == best_index).alias("is_best"),
    )


def _predictions(totals: DataFrame) -> DataFrame:
    """Return one prediction column per model for each `CELL_KEY` group after the first month."""
    predictions = totals.select(*CELL_KEY)
    fallback = lit(None)
    for model, keys in MODELS.items():
        history = (
            Window.partitionBy(*keys)
            .orderBy("test_month")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        means = (
            totals.groupBy("test_month", *keys)
            .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
            .select(
                "test_month",
                *keys,
                (F.sum("total").over(history) / F.sum("rows").over(history)).alias(
                    model
                ),
            )
        )
        predictions = predictions.join(means, ["test_month", *keys]).withColumn(
            model, coalesce(model, fallback)
        )
        fallback = col(model)
    return predictions.filter(col("overall").isNotNull())


def backtest_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline price models by month and flag each month's best model."""
    return monthly_errors(read_flights(spark, data_dir))
