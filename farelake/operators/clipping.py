"""Sigma clipping: iterative outlier removal until convergence."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, sqrt, when

from farelake.functions.numbers import clamp, weighted_mean
from farelake.operators.frames import union_all
from farelake.operators.joins import Lookup
from farelake.operators.quantiles import quantile, ranked_values
from farelake.scratch import carry_over, materialize_with_metric

# Prevents floating-point error from dropping a value that lies exactly on a bound.
_ROUNDING_MARGIN = 1 + 1e-12


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, n_sigma: float = 3.0
) -> DataFrame:
    """Sigma-clip each group and return the number of `passes` that removed values, the `kept` and `removed`
    counts, and the `mean`, `lowest` and `highest` of the remaining values.

    Each pass removes all values more than `n_sigma` sample standard deviations from the mean. The input is
    scanned once and aggregated to value counts. The remaining values always form a contiguous range, so each
    unconverged group only needs two bounds to identify them in the next pass.
    """
    ranked = ranked_values(df.filter(col(value_col).isNotNull()), keys, value_col)
    counts = ranked.select(*keys, "value", "weight")
    bounds = ranked.groupBy(*keys, "n").agg(quantile(0.5).alias("centre"))
    bounds = bounds.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    has_outliers = (col("lowest") < col("low")) | (col("highest") > col("high"))
    converged = []
    while True:
        valid = (
            Lookup(bounds, keys)
            .attach(counts, "inner")
            .filter(col("value").between(col("low"), col("high")))
        )
        stats = _compute_clip_bounds(valid, keys, n_sigma * _ROUNDING_MARGIN)
        stats, unconverged_count = materialize_with_metric(
            stats, count_if(has_outliers), carry_over
        )
        converged.append(
            stats.filter(~has_outliers).withColumn("passes", lit(len(converged)))
        )
        if not unconverged_count:
            removed = (col("n") - col("kept")).alias("removed")
            return union_all(converged).select(
                *keys, "passes", "kept", removed, "mean", "lowest", "highest"
            )
        centre = clamp(col("centre"), col("low"), col("high")).alias("centre")
        bounds = stats.filter(has_outliers).select(*keys, "n", centre, "low", "high")


def _compute_clip_bounds(
    counts: DataFrame, keys: Sequence[str], n_sigma: float
) -> DataFrame:
    """Compute each group's summary statistics and its `low` and `high` bounds for the next pass.

    Moments are computed about `centre`, a value near the median, to avoid catastrophic cancellation.
    """
    offset = col("value") - col("centre")
    weight = col("weight")
    sum_sq = F.sum(weight * offset * offset) - F.sum(weight * offset) ** 2 / F.sum(
        weight
    )
    has_variance = (F.min("value") < F.max("value")) & (sum_sq > 0)
    mean = weighted_mean("value", weight)
    margin = when(has_variance, n_sigma * sqrt(sum_sq / (F.sum(weight) - 1)))
    return counts.groupBy(*keys, "n", "centre").agg(
        F.sum(weight).alias("kept"),
        mean.alias("mean"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        greatest(F.min("value"), mean - margin).alias("low"),
        least(F.max("value"), mean + margin).alias("high"),
    )
