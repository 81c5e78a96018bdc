"""Declarative column-level data quality tests."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from farelake.operators.frames import union_all
from farelake.operators.joins import salted_join, with_bloom_filter_flag
from farelake.scratch import carry_over, output_folder
from farelake.sources.tables import read_flights
from farelake.sources.versioned import save_table

UNIQUE = "unique"

# Failure conditions for the row-level tests. Both null and NaN pass 'positive_values'.
VALUE_TESTS: dict[str, Callable[[Column], Column]] = {
    "not_null": lambda value: value.isNull(),
    "positive_values": lambda value: value <= 0,
}


class DataTestError(AssertionError):
    """Raised when a table fails required data tests."""


@dataclass(frozen=True)
class DataTest:
    """A test on a single column. `name` is 'unique' or a key of `VALUE_TESTS`."""

    name: str
    column: str

    def __post_init__(self) -> None:
        if self.name != UNIQUE and self.name not in VALUE_TESTS:
            raise ValueError(f"Unknown data test {self.name!r}.")

    @property
    def tag(self) -> str:
        """A short label for the test and its column, such as 'positive_price'."""
        return f"{self.name.removesuffix('_values')}_{self.column}"


FLIGHT_TESTS = (
    DataTest("unique", "flight_id"),
    DataTest("not_null", "flight_id"),
    DataTest("not_null", "origin"),
    DataTest("not_null", "destination"),
    DataTest("not_null", "flight_date"),
    DataTest("not_null", "price"),
    DataTest("positive_values", "price"),
    DataTest("positive_values", "duration"),
)


def run_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test, where `failures` counts failing rows, or duplicated values for 'unique'.

    All row-level tests share one scan; each uniqueness test shuffles only its own column.
    """

    def build_result(test: DataTest, failures: Column) -> Column:
        name_cols = lit(test.name).alias("test_name"), lit(test.column).alias(
            "column_name"
        )
        return struct(
            *name_cols, failures.alias("failures"), (failures == 0).alias("passed")
        )

    result_dfs = [
        _find_duplicates(df, test.column, "rows").agg(
            array(build_result(test, count("*"))).alias("results")
        )
        for test in tests
        if test.name == UNIQUE
    ]
    value_results = [
        build_result(test, count_if(_failure_condition(test)))
        for test in tests
        if test.name != UNIQUE
    ]
    if value_results:
        result_dfs.append(df.agg(array(*value_results).alias("results")))
    return union_all(result_dfs).select(inline("results"))


def assert_tests_pass(df: DataFrame, tests: Sequence[DataTest]) -> None:
    """Run the tests and raise a `DataTestError` listing all failures, if any."""
    failed = run_tests(df, tests).filter(~col("passed")).collect()
    if failed:
        raise DataTestError(
            "; ".join(
                f"{r.test_name}({r.column_name}): {r.failures} failures" for r in failed
            )
        )


def failing_rows(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return the rows that fail any test, with the tags of those tests in `failed_tests`.

    For each uniqueness test, `rows_with_<column>` counts the rows with the same value. The set of duplicate
    values grows with the table, so it needs a shuffle join; rows known to pass are filtered out before the join.
    """
    unique_columns = [test.column for test in tests if test.name == UNIQUE]
    duplicates = {
        column: carry_over(_find_duplicates(df, column, f"rows_with_{column}"))
        for column in unique_columns
    }
    flag_cols = {column: f"_may_repeat_{column}" for column in unique_columns}
    for column, duplicates_df in duplicates.items():
        df = with_bloom_filter_flag(df, duplicates_df, [column], flag_cols[column])
    prefilters = [
        *map(col, flag_cols.values()),
        *(_failure_condition(test) for test in tests if test.name != UNIQUE),
    ]
    df = df.filter(reduce(or_, prefilters, lit(False))).drop(*flag_cols.values())
    for column, duplicates_df in duplicates.items():
        count_col = f"rows_with_{column}"
        df = salted_join(df, duplicates_df, [column])
        df = df.withColumn(
            count_col, when(col(column).isNotNull(), coalesce(count_col, lit(1)))
        )
    tags = array_compact(
        array(*(when(_failure_condition(test), test.tag) for test in tests))
    )
    return df.withColumn("failed_tests", tags).filter(size("failed_tests") > 0)


def _failure_condition(test: DataTest) -> Column:
    if test.name == UNIQUE:
        return col(f"rows_with_{test.column}") > 1
    return VALUE_TESTS[test.name](col(test.column))


def _find_duplicates(df: DataFrame, column: str, count_col: str) -> DataFrame:
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )
    return counts.filter(col(count_col) > 1)


def data_test_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `FLIGHT_TESTS` on the stored flights and write the `data_test_report` table."""
    report = run_tests(read_flights(spark, data_dir), FLIGHT_TESTS)
    return save_table(report, output_folder(spark, output_dir), "data_test_report")


def failing_flight_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the stored flights that fail any of `FLIGHT_TESTS` and write the full rows to `failing_flights`."""
    failing_df = failing_rows(read_flights(spark, data_dir), FLIGHT_TESTS)
    saved_df = save_table(
        failing_df, output_folder(spark, output_dir), "failing_flights"
    )
    return saved_df.select(
        "row_id",
        "flight_id",
        col("rows_with_flight_id").alias("rows_with_id"),
        "failed_tests",
    )
