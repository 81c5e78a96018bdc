"""Bootstrap confidence intervals for the means of groups of any size."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    floor,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farelake.functions.numbers import clamp
from farelake.operators.quantiles import ranked_values
from farelake.session import register_module_by_value

register_module_by_value(__name__)

RESAMPLES = 1000
# Maximum number of distinct values per resampling chunk.
CHUNK_VALUES = 4096


def bootstrap_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
    seed: int = 0,
    chunk_values: int = CHUNK_VALUES,
) -> DataFrame:
    """Return each group's `n`, `mean` and percentile interval (`ci_low`, `ci_high`; null when n is 1).

    Every resample draws exactly n rows with replacement. Groups are split into chunks of consecutive ranks.
    Each chunk computes its number of draws and distributes them over its distinct values, so the cost scales
    with cardinality rather than row count. Results are deterministic for a given `seed`.
    """

    @pandas_udf("array<double>")
    def resample_sums(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _chunk_resample_sums(*chunk, resamples)
                for chunk in zip(*columns, strict=True)
            ]
        )

    chunks = (
        ranked_values(df.where(col(value_col).isNotNull()), keys, value_col)
        .groupBy(*keys, "n", "mean", floor(col("below") / chunk_values))
        .agg(
            sort_array(collect_list(struct("value", "weight"))).alias("counts"),
            F.min("below").alias("below"),
        )
    )
    sums = resample_sums(
        "counts.value", "counts.weight", "below", "n", xxhash64(*keys, lit(seed))
    )
    group_stats = (
        chunks.repartition(*keys, "below")
        .withColumn("sums", sums)
        .groupBy(*keys, "n", "mean")
        .agg(
            sort_array(
                vector_to_array(Summarizer.sum(array_to_vector(col("sums"))))
            ).alias("sums"),
            F.min(array_min("counts.value")).alias("lowest"),
            F.max(array_max("counts.value")).alias("highest"),
        )
    )

    def ci_bound(q: float) -> Column:
        position = q * (resamples - 1)
        lower = col("sums")[math.floor(position)]
        upper = col("sums")[math.ceil(position)]
        mean = (lower + (upper - lower) * (position % 1)) / col("n")
        return when(col("n") > 1, clamp(mean, col("lowest"), col("highest")))

    tail = (1 - confidence) / 2
    return group_stats.select(
        *keys,
        "n",
        "mean",
        ci_bound(tail).alias("ci_low"),
        ci_bound(1 - tail).alias("ci_high")
    )


def _chunk_resample_sums(
    values: np.ndarray,
    weights: np.ndarray,
    start: int,
    n: int,
    seed: int,
    resamples: int,
) -> np.ndarray:
    """Return the chunk's partial sum for each resample."""
    seed, size = int(seed) % 2**64, int(weights.sum())
    draws = _draws_below(start + size, n, seed, resamples) - _draws_below(
        start, n, seed, resamples
    )
    return (
        np.random.default_rng([seed, start]).multinomial(draws, weights / size) @ values
    )


def _draws_below(rank: int, n: int, seed: int, resamples: int) -> np.ndarray:
    """Count how many of each resample's n draws fall below `rank`.

    Bisects the rank range and seeds each binomial split by its bounds, so all chunks of a group get consistent counts.
    """
    low = 0
    high = n
    below_range = np.zeros(resamples, int)
    in_range = np.full(resamples, n)
    while low < rank < high:
        mid = (low + high) // 2
        left_draws = np.random.default_rng([seed, low, high]).binomial(
            in_range, (mid - low) / (high - low)
        )
        if rank <= mid:
            high, in_range = mid, left_draws
        else:
            low = mid
            below_range = below_range + left_draws
            in_range = in_range - left_draws
    return below_range + in_range if rank == high else below_range
