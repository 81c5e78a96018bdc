"""Offer price prediction and feature attribution.

The model is additive in ln(price). Route, carrier and fare class have too many values to one-hot encode,
so each is target-encoded in an effect table that is joined to the offers. A linear regression then
combines these effects with timing and service features.
"""

import json
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    trim,
    upper,
)

from farelake.analysis.selection import filter_bookable
from farelake.functions.text import mark_missing
from farelake.models import training
from farelake.operators.joins import Lookup, lookup_join
from farelake.schemas import ROUTE
from farelake.scratch import materialize_with_metric, output_folder
from farelake.session import run_concurrently
from farelake.sources import files
from farelake.sources.tables import read_flights
from farelake.sources.versioned import VersionLog, save_table

# Offer columns required by the model.
INPUT_COLUMNS = (
    *ROUTE,
    "search_date",
    "flight_date",
    "departure_time",
    "airlines",
    "fare_class",
    "is_direct",
    "checked_baggage",
)
# Join keys of the effect tables, in fitting order. Each is fitted on the residuals of the previous ones.
EFFECT_KEYS = {"route": ROUTE, "fare_class": ("fare_key",), "carrier": ("carrier_key",)}
# Pseudo-count of average offers that shrinks each effect towards 0.
SMOOTHING_OFFERS = 2
# Keeps predictions finite and positive for any input.
MAX_LOG_PRICE = 700.0

_LEAD_DAYS = "datediff(flight_date, search_date)"
_YEAR_ANGLE = "2 * pi() * dayofyear(flight_date) / 365.25"
_DAY_PART = "try_cast(substring_index(departure_time, ':', 1) AS int) div 3"

# Regression features as SQL expressions, grouped by price component.
FEATURES = {
    "route": {"by_route": "route_effect"},
    "carrier": {"by_carrier": "carrier_effect"},
    "fare_class": {"by_fare_class": "fare_class_effect"},
    "timing": {
        **{
            f"urgency_{scale}": training.lead_time_decay(_LEAD_DAYS, scale)
            for scale in training.LEAD_SCALES
        },
        **{
            f"season_{func}_{k}": f"{func}({k} * {_YEAR_ANGLE})"
            for func in ("sin", "cos")
            for k in (1, 2, 3)
        },
        **training.one_hot_features("weekday", "weekday(flight_date)", range(1, 7)),
        **training.one_hot_features("day_part", _DAY_PART, range(2, 8)),
    },
    "service": {
        "direct": "is_direct <=> true",
        # Use the checked baggage allowance as a proxy when the fare class is missing.
        **{
            f"bags_{n}": f"fare_key = 'N/A' AND left(checked_baggage, 1) <=> '{n}'"
            for n in range(3)
        },
    },
}


@dataclass(frozen=True)
class FareModel:
    """A fitted fare model, with the row count and mean log price of its training data."""

    effects: dict[str, Lookup]
    regression: training.LinearModel
    offers: int
    mean_log_price: float

    @classmethod
    def fit(cls, offers: DataFrame) -> Self | None:
        """Fit on offers with the `INPUT_COLUMNS` and a positive `price`. Return None if there are no offers."""
        offers = _with_keys(offers).withColumn("log_price", log("price"))
        all_keys = [key for keys in EFFECT_KEYS.values() for key in keys]
        stats = offers.groupBy(*all_keys).agg(
            F.count("*").alias("offers"), F.sum("log_price").alias("total")
        )
        stats, (count, total) = materialize_with_metric(
            stats, array(F.sum("offers"), F.sum("total"))
        )
        if not count:
            return None

        effects = {}
        residual = col("total") - col("offers") * (total / count)
        for name, keys in EFFECT_KEYS.items():
            effect = F.sum(residual) / (F.sum("offers") + SMOOTHING_OFFERS)
            effects[name] = Lookup(
                stats.groupBy(*keys).agg(effect.alias(f"{name}_effect")), keys
            )
            stats = effects[name].attach(stats)
            residual -= col("offers") * col(f"{name}_effect")

        features = {
            name: sql for group in FEATURES.values() for name, sql in group.items()
        }
        regression = training.LinearModel.ridge(
            _with_effects(offers, effects), features, col("log_price")
        )
        return cls(effects, regression, int(count), total / count)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""

        def read_effects(name: str) -> Lookup:
            return Lookup(
                spark.read.parquet(files.join(folder, "effects", name)),
                EFFECT_KEYS[name],
            )

        lookups = run_concurrently(
            spark, *(partial(read_effects, name) for name in EFFECT_KEYS)
        )
        summary = json.loads(files.read_text(spark, files.join(folder, "summary.json")))
        return cls(
            dict(zip(EFFECT_KEYS, lookups, strict=True)),
            training.LinearModel.load(spark, folder),
            **summary,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the effect tables, the feature SQL and the weights to `folder`."""

        def write_effects(name: str) -> None:
            self.effects[name].rows.write.parquet(files.join(folder, "effects", name))

        run_concurrently(
            spark, *(partial(write_effects, name) for name in self.effects)
        )
        self.regression.save(spark, folder)
        summary = {"offers": self.offers, "mean_log_price": self.mean_log_price}
        files.create_text(
            spark, files.join(folder, "summary.json"), json.dumps(summary)
        )

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add `predicted_price`. Unseen routes, carriers and fare classes get an effect of 0 (the average)."""
        return self._prepared(offers).select(*offers.columns, self._predicted_price())

    def explain(self, offers: DataFrame) -> DataFrame:
        """Add `predicted_price` and its multiplicative breakdown: `base_price` and each `<component>_factor`."""
        base_price = exp(lit(self.regression.intercept)).alias("base_price")
        factors = (
            exp(self.regression.contribution(FEATURES[name])).alias(f"{name}_factor")
            for name in FEATURES
        )
        return self._prepared(offers).select(
            *offers.columns, self._predicted_price(), base_price, *factors
        )

    def _prepared(self, offers: DataFrame) -> DataFrame:
        return _with_effects(_with_keys(offers), self.effects)

    def _predicted_price(self) -> Column:
        log_price = greatest(
            least(self.regression.score(), lit(MAX_LOG_PRICE)), lit(-MAX_LOG_PRICE)
        )
        return exp(log_price).alias("predicted_price")


def _with_keys(offers: DataFrame) -> DataFrame:
    """Add normalised carrier and fare class join keys, so case and padding variants share one effect."""
    source_cols = {"carrier_key": "airlines", "fare_key": "fare_class"}
    return offers.withColumns(
        {key: mark_missing(upper(trim(name))) for key, name in source_cols.items()}
    )


def _with_effects(offers: DataFrame, effects: dict[str, Lookup]) -> DataFrame:
    for lookup in effects.values():
        offers = lookup.attach(offers)
    return offers.fillna(0.0, [f"{name}_effect" for name in effects])


def publish_model(version_log: VersionLog, offers: DataFrame) -> FareModel | None:
    """Fit a model, publish it as the latest version and return the reloaded copy, or None if there are no offers."""
    model = FareModel.fit(offers)
    if model is None:
        return None
    return FareModel.load(
        version_log.spark, version_log.publish(partial(model.save, version_log.spark))
    )


def log_error(prediction_col: str, actual_col: str) -> Column:
    """Return an aggregate expression for the mean absolute log error, |ln(prediction / actual)|."""
    return avg(F.abs(log(col(prediction_col) / col(actual_col))))


def _split_offers(flights: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    offers = filter_bookable(flights).select("row_id", *INPUT_COLUMNS, "price")
    return offers.filter(col("search_date") < cutoff), offers.filter(
        col("search_date") >= cutoff
    )


def _with_null_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit(None).cast("double") for name in names})


def predict_fare_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = training.DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on searches before `cutoff` and predict prices for searches on or after it.

    `baseline_price` is the geometric mean of the route's training prices. Saves `fare_model`, and writes
    `fare_predictions` and `fare_model_errors`, which compares the model with the baseline.
    """
    output_dir = output_folder(spark, output_dir)
    train_df, test_df = _split_offers(read_flights(spark, data_dir), cutoff)
    model = publish_model(VersionLog(spark, output_dir, "fare_model"), train_df)
    if model is None:
        scored = _with_null_columns(test_df, "baseline_price", "predicted_price")
    else:
        route_means = train_df.groupBy(*ROUTE).agg(
            avg(log("price")).alias("route_level")
        )
        baseline = exp(coalesce("route_level", lit(model.mean_log_price)))
        scored = model.predict(
            lookup_join(test_df, route_means, ROUTE).withColumn(
                "baseline_price", baseline
            )
        )

    scored = scored.select("row_id", "price", "baseline_price", "predicted_price")
    predictions = save_table(scored, output_dir, "fare_predictions")
    errors = predictions.agg(
        F.count("*").alias("offers"),
        log_error("predicted_price", "price").alias("model_error"),
        log_error("baseline_price", "price").alias("baseline_error"),
    )
    save_table(errors, output_dir, "fare_model_errors")
    return predictions


def explain_fare_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = training.DEFAULT_CUTOFF,
) -> DataFrame:
    """Decompose the predicted fare of each offer on or after `cutoff` into its price components.

    `base_price` times the route, carrier, fare class, timing and service factors gives `predicted_price`.
    Uses the latest model in `model_dir` if given; otherwise fits one on searches before `cutoff`.
    """
    train_df, test_df = _split_offers(read_flights(spark, data_dir), cutoff)
    model = (
        FareModel.load(spark, VersionLog(spark, model_dir).location())
        if model_dir
        else FareModel.fit(train_df)
    )
    cols = ("predicted_price", "base_price", *(f"{name}_factor" for name in FEATURES))
    explained = model.explain(test_df) if model else _with_null_columns(test_df, *cols)
    return explained.select(
        "row_id",
        *ROUTE,
        "airlines",
        "fare_class",
        "search_date",
        "flight_date",
        "price",
        *cols,
    )
