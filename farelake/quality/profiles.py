"""Column profiles of a flight table, per landing folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from farelake.functions.numbers import finite_or_null
from farelake.functions.text import MISSING_MARKERS
from farelake.operators.quantiles import describe
from farelake.sources.tables import read_flights

MEASURES = ("price", "duration", "layover_duration", "distance_km")


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null or NaN values, populated values and, among those, missing-value markers per folder and column."""

    def build_counts(field: StructField) -> Column:
        value = col(field.name)
        marker_count = lit(0).cast("bigint")
        if isinstance(field.dataType, StringType):
            marker_count = count_if(value.isin(*MISSING_MARKERS))
        if isinstance(field.dataType, FloatType | DoubleType):
            value = when(~isnan(value), value)
        name = lit(field.name).alias("column_name")
        return struct(
            name, count(value).alias("filled_rows"), marker_count.alias("marker_rows")
        )

    column_counts = array(*(build_counts(df.schema[name]) for name in columns))
    folder_counts = df.groupBy("folder").agg(
        count("*").alias("total_rows"), column_counts.alias("columns")
    )
    null_rows = col("total_rows") - col("filled_rows")
    return folder_counts.select("folder", "total_rows", inline("columns")).select(
        "folder",
        "column_name",
        "total_rows",
        null_rows.alias("null_rows"),
        "filled_rows",
        "marker_rows",
    )


def numeric_statistics(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of finite values per folder and column."""
    numeric_df = df.select(
        "folder", *(finite_or_null(name).alias(name) for name in columns)
    )
    unpivoted_df = numeric_df.unpivot("folder", list(columns), "column_name", "number")
    return describe(unpivoted_df, ["folder", "column_name"], "number", "value")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value markers in every column of the stored flights, per folder."""
    flights = read_flights(spark, data_dir)
    return missing_counts(flights, flights.drop("row_id", "folder").columns)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric columns of the stored flights, per folder."""
    return numeric_statistics(read_flights(spark, data_dir))
