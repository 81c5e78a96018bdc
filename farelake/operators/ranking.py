"""Top-N and last-row selection per group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, max_by, struct

from farelake.functions.binding import ColumnOrName
from farelake.operators.joins import Lookup
from farelake.operators.ordering import in_key_ranges
from farelake.scratch import materialize_with_metric

# Shuffle planning samples one in SAMPLE_SPACING rows. A key is hot if its sample count reaches the threshold.
SAMPLE_SPACING = 1000
HOT_KEY_SAMPLE_THRESHOLD = 20


@dataclass(frozen=True)
class GroupSizes:
    """The `total` row count and an upper bound (`at_most`) on the size of any group."""

    total: int
    at_most: int


def top_per_group(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every input partition before the shuffle, so a hot key shuffles only `limit` rows
    per partition. This applies to limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (default 1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def last_per_group(
    rows: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values in each group."""
    return top_per_group(
        rows, keys, [desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def last_per_group_in_ranges(
    rows: DataFrame,
    keys: Sequence[Column],
    order_by: str,
    size: str,
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return the row with the greatest `order_by` value in each group, with the group's row count in `size`.

    The result is range-partitioned by `keys`, so it can be written partitioned by the leading keys without another
    shuffle. Hot keys are pre-aggregated to avoid skew. Sampling only decides which keys to pre-aggregate, so
    the result is always exact. Sampling is skipped if `group_sizes` rules out hot keys.
    """
    if group_sizes and group_sizes.at_most < HOT_KEY_SAMPLE_THRESHOLD * SAMPLE_SPACING:
        candidates = rows.withColumn(size, lit(1).cast("bigint"))
        row_count = group_sizes.total
    else:
        candidates, row_count = _reduce_hot_keys(rows, keys, order_by, size)

    window = Window.partitionBy(*keys).orderBy(desc(order_by))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = in_key_ranges(candidates, keys, row_count)
    ranked = partitioned.withColumns(
        {size: F.sum(size).over(full_window), "_rank": F.row_number().over(window)}
    )
    return ranked.filter(col("_rank") == 1).drop("_rank")


def _reduce_hot_keys(
    rows: DataFrame, keys: Sequence[Column], order_by: str, size: str
) -> tuple[DataFrame, int]:
    """Reduce each hot key to its last row, and return the result with the estimated input row count.

    The `size` column holds the number of input rows that each output row represents.
    """
    key_cols = [f"_key{i}" for i in range(len(keys))]
    keyed = rows.withColumns(dict(zip(key_cols, keys, strict=True)))
    sample_counts = (
        keyed.select(*key_cols)
        .sample(1 / SAMPLE_SPACING, seed=0)
        .groupBy(*key_cols)
        .count()
    )
    sample_counts, sample_size = materialize_with_metric(sample_counts, F.sum("count"))
    hot_keys = Lookup(
        sample_counts.filter(col("count") >= HOT_KEY_SAMPLE_THRESHOLD).drop("count"),
        key_cols,
    )

    non_hot_rows = rows if hot_keys.is_empty else hot_keys.attach(keyed, "left_anti")
    candidates = non_hot_rows.select(*rows.columns, lit(1).cast("bigint").alias(size))
    if not hot_keys.is_empty:
        last_row = max_by(struct(*rows.columns), struct(order_by)).alias("last")
        reduced = (
            hot_keys.attach(keyed, "left_semi")
            .groupBy(*key_cols)
            .agg(last_row, count("*").alias(size))
        )
        candidates = candidates.unionByName(reduced.select("last.*", size))
    return candidates, (sample_size or 0) * SAMPLE_SPACING
