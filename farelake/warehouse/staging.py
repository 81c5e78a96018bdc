"""The staging model: one standardised, validated row per flight id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.functions.numbers import finite_or_null
from farelake.functions.text import null_if_missing
from farelake.operators.ranking import last_per_group
from farelake.quality.data_tests import DataTest, assert_tests_pass
from farelake.scratch import output_folder
from farelake.sources.tables import read_flights
from farelake.sources.versioned import VersionedTable

STAGING_NAME = "stg_flights"
STAGING_TESTS = (
    DataTest("unique", "flight_id"),
    DataTest("not_null", "flight_id"),
    DataTest("positive_values", "price"),
)


def stage_flights(flights: DataFrame) -> DataFrame:
    """Return the latest row with a positive or null price per flight id, with missing text values set to null."""
    normalized = flights.select(
        "flight_id",
        "row_id",
        "search_date",
        "flight_date",
        *(
            null_if_missing(name).alias(name)
            for name in ("origin", "destination", "airlines", "fare_class")
        ),
        "is_direct",
        "duration",
        finite_or_null("price").alias("price"),
    )
    valid = normalized.filter(
        col("flight_id").isNotNull() & (col("price").isNull() | (col("price") > 0))
    )
    return last_per_group(valid, ["flight_id"], ["row_id"])


def build_staging_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_table: bool = False,
) -> DataFrame:
    """Run the staging data tests and register the `stg_flights` view for downstream models.

    With `as_table`, the rows are written to a table of the same name, which backs the view. If a
    test fails, `DataTestError` is raised and both the view and the table are left unchanged.
    """
    staged = stage_flights(read_flights(spark, data_dir))
    if as_table:
        table = VersionedTable(spark, output_folder(spark, output_dir), STAGING_NAME)
        staged = table.read(
            table.replace(staged, check=lambda df: assert_tests_pass(df, STAGING_TESTS))
        )
    else:
        assert_tests_pass(staged, STAGING_TESTS)
    staged.createOrReplaceTempView(STAGING_NAME)
    return spark.table(STAGING_NAME)
