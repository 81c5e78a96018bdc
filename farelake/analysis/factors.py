"""Categorical offer attributes (factors) used to group prices."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, stack

from farelake.analysis.selection import filter_routed
from farelake.functions.dates import lead_days, lead_week, weekday_name
from farelake.functions.schedule import extract_hour
from farelake.functions.text import null_if_missing
from farelake.operators.quantiles import describe_ranked, ranked_counts, value_counts

# Category expression builder for each factor. The expression is null if the row has no category.
FACTORS: dict[str, Callable[[], Column]] = {
    "airlines": lambda: null_if_missing("airlines"),
    "checked_baggage": lambda: null_if_missing("checked_baggage"),
    "fare_class": lambda: null_if_missing("fare_class"),
    "layover_airport": lambda: null_if_missing("layover_airport"),
    "is_direct": lambda: col("is_direct"),
    "weekday": lambda: weekday_name("flight_date"),
    "flight_month": lambda: month("flight_date"),
    "lead_days": lead_days,
    "lead_week": lead_week,
    "hour": lambda: extract_hour("departure_time"),
}

CATEGORY_KEYS = ("destination", "factor", "category")


def explode_factors(
    df: DataFrame,
    factors: Sequence[str],
    id_cols: Sequence[str] = ("destination", "price"),
) -> DataFrame:
    """Unpivot to one row per input row and `factor` with a non-null `category`, so all factors share one scan."""
    categories = df.select(
        *id_cols, *(FACTORS[name]().cast("string").alias(name) for name in factors)
    )
    stack_args = (column for name in factors for column in (lit(name), col(name)))
    # Use `stack` because Spark loses partitioning information after `unpivot`.
    stacked = categories.select(
        *id_cols, stack(lit(len(factors)), *stack_args).alias("factor", "category")
    )
    return stacked.filter(col("category").isNotNull())


def count_prices(
    flights: DataFrame, factors: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Count occurrences of each price by `CATEGORY_KEYS`. Most charts use these counts instead of the raw offers.

    With many factors, partial aggregation holds several counts per offer in each task. If `num_partitions` is set,
    offers are first repartitioned by destination and price, so each count is held by only one task.
    """
    offers = filter_routed(flights)
    if num_partitions:
        offers = offers.repartition(num_partitions, "destination", "price")
    return value_counts(explode_factors(offers, factors), CATEGORY_KEYS, "price")


def rank_prices(
    flights: DataFrame, factors: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Evaluate `count_prices` once and rank the prices within each category."""
    return ranked_counts(
        count_prices(flights, factors, num_partitions), CATEGORY_KEYS, num_partitions
    )


def compute_price_statistics(ranked_prices: DataFrame) -> DataFrame:
    """Compute the count `n`, mean, stddev, min, max and exact quartiles by `CATEGORY_KEYS` from `rank_prices` output.

    Downstream functions accept the result as `statistics`, so several tables can share one computation.
    """
    return describe_ranked(ranked_prices, CATEGORY_KEYS, "price")


def filter_statistics_by_factors(
    statistics: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Filter `compute_price_statistics` output to the given factors, excluding categories with no prices."""
    return statistics.filter(col("factor").isin(*factors) & (col("n") > 0))


def filter_prices_by_factors(
    price_counts: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Filter price counts to the given factors, excluding null prices."""
    return price_counts.filter(col("factor").isin(*factors) & col("value").isNotNull())
