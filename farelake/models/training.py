"""Shared training utilities: the train/test cutoff and linear models that store their feature definitions."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, lit

from farelake.sources import files

# By default, models are trained on searches before this date and evaluated on the rest.
DEFAULT_CUTOFF = date(2024, 11, 1)
# Exponential decay scales, in days, used to model the rise in fares as departure approaches.
LEAD_SCALES = (5, 15, 45)
REWEIGHTING_ITERATIONS = 3


def lead_time_decay(lead_days: str, scale: int) -> str:
    """Return SQL for a feature that is 1 on the flight date and decays exponentially with lead time."""
    return f"exp(-greatest({lead_days}, 0) / {scale})"


def one_hot_features(prefix: str, expression: str, values: range) -> dict[str, str]:
    """Return SQL that one-hot encodes `expression` over `values`. Null is encoded as all zeros."""
    return {f"{prefix}_{value}": f"({expression}) <=> {value}" for value in values}


@dataclass(frozen=True)
class LinearModel:
    """A linear model stored as named SQL feature expressions and weights fitted by Spark ML.

    Scoring is a plain column expression. A saved model computes its features as it did in training,
    even if the library's definitions have since changed.
    """

    features: dict[str, str]
    weights: dict[str, float]
    intercept: float

    @classmethod
    def ridge(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        label: Column,
        weight: Column | None = None,
    ) -> Self:
        """Fit a ridge regression using the normal equations, with a small L2 penalty to handle collinearity.

        Standardisation is disabled because it would amplify features that vary only by floating-point error.
        """
        estimator = LinearRegression(
            solver="normal", regParam=1e-5, standardization=False
        )
        return cls._fit(df, features, label, estimator, weight)

    @classmethod
    def robust(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        label: Column,
        huber_delta: float,
    ) -> Self:
        """Fit a Huber-loss ridge regression by iteratively downweighting residuals larger than `huber_delta`."""
        model = cls(dict(features), dict.fromkeys(features, 0.0), 0.0)
        for _ in range(REWEIGHTING_ITERATIONS):
            error = greatest(F.abs(label - model.score()), lit(huber_delta))
            model = cls.ridge(df, features, label, huber_delta / error)
        return model

    @classmethod
    def logistic(
        cls, df: DataFrame, features: Mapping[str, str], label: Column
    ) -> Self:
        """Fit a logistic regression. Its `score` returns the log odds of the positive class."""
        return cls._fit(
            df, features, label, LogisticRegression(regParam=1e-3, tol=1e-3)
        )

    @classmethod
    def _fit(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        label: Column,
        estimator: LinearRegression | LogisticRegression,
        weight: Column | None = None,
    ) -> Self:
        vector = array_to_vector(array(*map(_as_double, features.values())))
        train_df = df.select(
            vector, label.cast("double"), lit(1.0) if weight is None else weight
        )
        fitted = estimator.setWeightCol("weight").fit(
            train_df.toDF("features", "label", "weight")
        )
        weights = dict(
            zip(features, fitted.coefficients.toArray().tolist(), strict=True)
        )
        return cls(dict(features), weights, fitted.intercept)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        return cls(
            **json.loads(files.read_text(spark, files.join(folder, "model.json")))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the features and weights to a JSON file in `folder`."""
        files.create_text(
            spark, files.join(folder, "model.json"), json.dumps(asdict(self), indent=2)
        )

    def contribution(self, feature_names: Iterable[str]) -> Column:
        """Return the weighted sum of the given features."""
        return sum(
            self.weights[name] * _as_double(self.features[name])
            for name in feature_names
        )

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of all features."""
        return self.intercept + self.contribution(self.features)


def _as_double(sql: str) -> Column:
    return expr(f"double({sql})")
