"""Binary classifier that predicts whether a flight's price will be higher at its next search."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lag,
    lead,
    lit,
    log,
    try_divide,
    weekday,
)

from farelake.analysis.selection import get_daily_min_prices
from farelake.functions.numbers import weighted_mean
from farelake.models import training
from farelake.operators.frames import create_local_df
from farelake.operators.ordering import with_row_number
from farelake.schemas import FLIGHT
from farelake.scratch import materialize, output_folder
from farelake.sources.tables import read_flights
from farelake.sources.versioned import VersionLog, save_table

SIGNALS = ("last_change", "above_recent", "mean_gap", "lead_days", "weekday")
RECENT_SEARCHES = 8

# Bound price changes with tanh, so a fare class switch or a misparsed price does not outweigh normal changes.
FEATURES = {
    "change": "tanh(20 * last_change)",
    "unchanged": "last_change = 0",
    "excess": "tanh(10 * above_recent)",
    "is_first": "mean_gap = 0",
    "pace": "1 / greatest(mean_gap, 1)",
    **{
        f"urgency_{scale}": training.lead_time_decay("lead_days", scale)
        for scale in training.LEAD_SCALES
    },
    **training.one_hot_features("searched_on", "weekday", range(1, 7)),
}


def price_signals(flights: DataFrame) -> DataFrame:
    """Return each flight's daily minimum prices with the `SIGNALS` (no look-ahead) and the `rose` label."""
    window = Window.partitionBy(*FLIGHT).orderBy("search_date")
    lookback = window.rowsBetween(-RECENT_SEARCHES, -1)
    log_price = log("price")
    lookback_days = datediff("search_date", F.min("search_date").over(lookback))
    signals = {
        "last_change": log_price - lag(log_price).over(window),
        "above_recent": log_price - avg(log_price).over(lookback),
        "mean_gap": try_divide(lookback_days, count("*").over(lookback)),
        "lead_days": datediff("flight_date", "search_date").cast("double"),
        "weekday": weekday("search_date").cast("double"),
        "rose": lead("price").over(window) > col("price"),
        "known_on": lead("search_date").over(window),
    }
    return get_daily_min_prices(flights).withColumns(signals).fillna(0.0, list(SIGNALS))


def fit_rise_model(signals: DataFrame, cutoff: date) -> training.LinearModel:
    """Fit a logistic regression on rows whose label was known before `cutoff`."""
    labelled = signals.filter(col("known_on") < cutoff).select(*SIGNALS, "rose")
    # Add one neutral row per class so the fit is defined even if the training data is single-class or empty.
    neutral_rows = [(*[0.0] * len(SIGNALS), label) for label in (False, True)]
    train_df = labelled.union(
        create_local_df(signals.sparkSession, neutral_rows, labelled.schema.toDDL())
    )
    return training.LinearModel.logistic(train_df, FEATURES, col("rose"))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled row count, positive rate, mean predicted probability and ROC AUC.

    The AUC is exact: it is computed from the rank sum of the positives, using average ranks for ties.
    """
    labelled = predictions.filter(col("rose").isNotNull()).select(
        "rise_probability", "rose"
    )
    ties = with_row_number(labelled, ["rise_probability"], "rank").groupBy(
        "rise_probability"
    )
    ties = ties.agg(
        count("*").alias("rows"),
        count_if("rose").alias("rises"),
        avg("rank").alias("rank"),
    )
    total = F.sum("rows")
    positives = F.sum("rises").cast("double")
    u_statistic = F.sum(col("rises") * col("rank")) - positives * (positives + 1) / 2
    return ties.agg(
        coalesce(total, lit(0)).alias("outcomes"),
        (positives / total).alias("rise_share"),
        weighted_mean("rise_probability", "rows").alias("mean_probability"),
        try_divide(u_statistic, positives * (total - positives)).alias(
            "area_under_roc"
        ),
    )


def predict_price_rise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = training.DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of a price rise for each flight and search date on or after `cutoff`.

    Saves `rise_model`, and writes `rise_predictions` and `rise_model_quality`.
    """
    output_dir = output_folder(spark, output_dir)
    signals = materialize(price_signals(read_flights(spark, data_dir)))
    path = VersionLog(spark, output_dir, "rise_model").publish(
        partial(fit_rise_model(signals, cutoff).save, spark)
    )
    probability = 1 / (1 + exp(-training.LinearModel.load(spark, path).score()))
    test_df = signals.filter(col("search_date") >= cutoff)
    scored = test_df.select(
        *FLIGHT, "search_date", "price", "rose", probability.alias("rise_probability")
    )
    predictions = save_table(scored, output_dir, "rise_predictions")
    save_table(evaluate_predictions(predictions), output_dir, "rise_model_quality")
    return predictions
