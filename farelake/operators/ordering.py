"""Order-dependent operations that avoid a window over an entire table or group.

Rows are range-partitioned evenly by sort order. Each partition is processed independently and then
adjusted using a one-row summary of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from farelake.functions.binding import ColumnOrName
from farelake.operators.frames import create_local_df
from farelake.operators.joins import join_on_keys
from farelake.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_POSITION_BITS = 33

RANGE_ROWS_SETTING = "spark.farelake.rangeRows"
DEFAULT_RANGE_ROWS = 250_000
# Above this partition count, a shuffle sorts its output and may spill. Partitions grow up to 4x before exceeding it.
_BYPASS_MERGE_THRESHOLD = 200


def partitions_for(spark: SparkSession, count: int) -> int:
    """Return the number of partitions to use for `count` rows so that each partition fits in memory."""
    target_partitions = (
        count // int(spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS))) + 1
    )
    return max(
        spark.sparkContext.defaultParallelism,
        min(target_partitions, _BYPASS_MERGE_THRESHOLD),
        target_partitions // 4,
    )


def in_key_ranges(
    rows: DataFrame, keys: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Range-partition roughly `count` rows by `keys` into balanced partitions small enough to sort in memory."""
    return rows.repartitionByRange(partitions_for(rows.sparkSession, count), *keys)


def _range_partition_and_sort(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID `_slice` and the row's `_position` within it.

    The result is materialized because the range boundaries come from a sample.
    """
    # Using the input partition ID as the last sort key lets a long run of equal rows span several partitions.
    order_by = [*order_by, "_source"]
    partitioned = rows.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order_by
    )
    position = monotonically_increasing_id() % (1 << _POSITION_BITS)
    sorted_rows = partitioned.sortWithinPartitions(*order_by).drop("_source")
    return materialize(
        sorted_rows.withColumns({"_slice": spark_partition_id(), "_position": position})
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given order, beginning at `start`."""
    partitioned = _range_partition_and_sort(rows, order_by)
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_sizes = dict(sorted(partitioned.groupBy("_slice").count().collect()))
    partition_starts = zip(
        partition_sizes,
        accumulate(partition_sizes.values(), initial=start),
        strict=False,
    )
    offsets = create_local_df(
        rows.sparkSession, partition_starts, "_slice int, _first bigint"
    )
    joined = partitioned.join(broadcast(offsets), "_slice")
    return joined.select(
        *rows.columns, (col("_first") + col("_position")).alias(output_col)
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows in the same group as `output_col`."""
    partitioned = _range_partition_and_sort(rows, [*keys, *order_by])
    preceding_frame = (Window.unboundedPreceding, -1)

    last_in_partition = max_by(value, when(col(value).isNotNull(), col("_position")))
    preceding_partitions = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    boundary_values = (
        partitioned.groupBy(*keys, "_slice")
        .agg(last_in_partition.alias("_last"))
        .select(
            *keys,
            "_slice",
            last("_last", ignorenulls=True)
            .over(preceding_partitions)
            .alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )

    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_position")
        .rowsBetween(*preceding_frame)
    )
    locally_filled = partitioned.withColumn(
        output_col, last(value, ignorenulls=True).over(preceding_rows)
    )
    # Only a partition's first group can continue from an earlier one, so this broadcasts at most one row per partition.
    joined = join_on_keys(
        locally_filled, broadcast(boundary_values), [*keys, "_slice"], "left"
    )
    return joined.select(
        *rows.columns, coalesce(output_col, "_carried").alias(output_col)
    )


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest matching `history` row at or before each probe row's time, as the struct `output_col`.

    `history` must be unique on `keys` and `time_col`. Both sides are unioned and sorted, so no probe row
    is ever paired with more than one history row.
    """
    payload = struct(*(column for column in history.columns if column not in keys))
    history_rows = history.select(
        *keys, time_col, payload.alias("_known"), lit(False).alias("_is_probe")
    )
    combined = probes.withColumn("_is_probe", lit(True)).unionByName(
        history_rows, allowMissingColumns=True
    )
    filled = with_previous(
        combined, keys, [time_col, "_is_probe"], "_known", output_col
    )
    return filled.filter("_is_probe").select(*probes.columns, output_col)
