"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's values in one task's memory. This module first aggregates to value
counts. Because prices repeat, that is the only step whose cost grows with the row count. At low cardinality,
each group's counts are then ranked with a plain window. Otherwise they are ranked within narrow value
buckets, and only the per-bucket totals are combined for each group.

Use the aggregates below on `ranked_values(...).groupBy(*keys)`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
    when,
)

from farelake.functions.binding import ColumnOrName, as_column
from farelake.operators.frames import alias_columns
from farelake.scratch import materialize_with_metric

WINDOW_VALUES_SETTING = "spark.farelake.windowValues"
DEFAULT_WINDOW_VALUES = 1_000_000
# Log-scale buckets (bands) are about 6% wide. 23,000 cover all doubles, and each holds at most a million floats.
BANDS_PER_LOG_UNIT = 16


def value_counts(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Count each distinct `value` per group as `weight`. Nulls get weight 0, so all-null groups are retained."""
    values = df.select(*keys, as_column(value).cast("double").alias("value"))
    return values.groupBy(*keys, "value").agg(count("value").alias("weight"))


def ranked_values(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return `value_counts` with the number of smaller values (`below`) and the group's size `n` and `mean`.

    Keys must not be null, and values must be finite or null. The input is scanned once.
    """
    return ranked_counts(value_counts(df, keys, value), keys)


def ranked_counts(
    counts: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Compute `ranked_values` from pre-aggregated counts with one `weight` per group and `value`.

    Ranking without buckets uses `num_partitions` partitions, defaulting to the session's shuffle partitions.
    """
    counts, cardinality = materialize_with_metric(
        counts, approx_count_distinct("value")
    )
    value, weight = col("value"), col("weight")
    if cardinality <= int(
        counts.sparkSession.conf.get(WINDOW_VALUES_SETTING, str(DEFAULT_WINDOW_VALUES))
    ):
        partitioned = (
            counts.repartition(num_partitions, *keys) if num_partitions else counts
        )
        return partitioned.select(
            "*", *alias_columns(_running_totals(keys, "value", value * weight))
        )

    bucket = floor(signum(value) * log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)
    counts = counts.withColumn("_band", coalesce(bucket, lit(0)))
    bucket_keys = [*keys, "_band"]
    buckets = counts.groupBy(*bucket_keys).agg(
        F.sum(weight).alias("weight"), F.sum(value * weight).alias("_total")
    )
    buckets = buckets.select(
        *bucket_keys, *alias_columns(_running_totals(keys, "_band", col("_total")))
    )
    count_below = (
        col("below") + _running_totals(bucket_keys, "value", value * weight)["below"]
    )
    return (
        counts.join(buckets, bucket_keys).withColumn("below", count_below).drop("_band")
    )


def _running_totals(
    keys: Sequence[str], order_by: str, weighted_value: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_size = F.sum("weight").over(full_window)
    count_below = F.sum("weight").over(running_window) - col("weight")
    return {
        "below": count_below,
        "n": group_size,
        "mean": try_divide(F.sum(weighted_value).over(full_window), group_size),
    }


def quantile(q: float) -> Column:
    """Return an aggregate for the value at position q * (n - 1), linearly interpolated from the nearer neighbour."""
    position = (col("n") - 1) * q
    rank = floor(position)
    lower, upper = (
        F.max(when(col("below") <= rank + offset, col("value"))) for offset in (0, 1)
    )
    gap = upper - lower
    fraction = F.max(position - rank)
    return when(fraction >= 0.5, upper - gap * (1 - fraction)).otherwise(
        lower + gap * fraction
    )


def sample_stddev() -> Column:
    """Return a sample standard deviation aggregate: null for fewer than two values, exactly 0 if all are equal."""
    deviation = col("value") - col("mean")
    n = F.sum("weight")
    sum_of_squares = F.sum(col("weight") * deviation * deviation)
    return when(F.min("value") < F.max("value"), sqrt(sum_of_squares / (n - 1))).when(
        n > 1, 0.0
    )


def describe(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, suffix: str
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per group, in columns such as `mean_<suffix>`."""
    return describe_ranked(ranked_values(df, keys, value), keys, suffix)


def describe_ranked(ranked: DataFrame, keys: Sequence[str], suffix: str) -> DataFrame:
    """Compute the `describe` statistics from values that are already ranked."""
    statistics = {
        "n": F.sum("weight"),
        f"mean_{suffix}": F.max("mean"),
        f"std_{suffix}": sample_stddev(),
        f"min_{suffix}": F.min("value"),
        "q1": quantile(0.25),
        f"median_{suffix}": quantile(0.5),
        "q3": quantile(0.75),
        f"max_{suffix}": F.max("value"),
    }
    return ranked.groupBy(*keys).agg(*alias_columns(statistics))
