"""Compact the flight store for efficient reads by destination and build a catalogue of its contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, substring_index

from farelake.functions.numbers import finite_or_null
from farelake.functions.text import mark_missing, fill_not_found
from farelake.scratch import output_folder
from farelake.sources.tables import (
    FLIGHT_BUCKETS,
    flight_layout,
    has_table,
    read_flights,
)
from farelake.sources.versioned import VersionedTable


class CompactionError(RuntimeError):
    """Raised when the compacted store's row count differs from the source's."""


def build_catalogue(flights: DataFrame) -> DataFrame:
    """Compute offer and folder counts and row ID, flight date and price ranges per destination and search month."""
    month = fill_not_found(substring_index(col("search_date").cast("string"), "-", 2))
    return flights.groupBy(
        mark_missing("destination").alias("destination"), month.alias("search_month")
    ).agg(
        count("*").alias("offers"),
        count_distinct("folder").alias("folders"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.min("flight_date").alias("first_flight_date"),
        F.max("flight_date").alias("last_flight_date"),
        F.min(finite_or_null("price")).alias("min_price"),
        F.max(finite_or_null("price")).alias("max_price"),
    )


def compact_flight_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = FLIGHT_BUCKETS,
) -> DataFrame:
    """Rewrite the stored flights, unchanged, into `buckets` partitions by destination and return their catalogue.

    Reads the store in `output_dir` if one exists. Jobs that filter by destination then scan only its bucket,
    and merges preserve the layout. The new version is committed only after its row count is validated.
    """
    output_dir = output_folder(spark, output_dir)
    flights = read_flights(
        spark,
        output_dir if has_table(spark, output_dir, "combined_flights") else data_dir,
    )

    def validate_row_count(written_df: DataFrame) -> None:
        if (actual := written_df.count()) != (expected := flights.count()):
            raise CompactionError(
                f"{actual} of {expected} rows were written; the store is unchanged."
            )

    store = VersionedTable(spark, output_dir, "combined_flights")
    return build_catalogue(
        store.read(
            store.replace_partitions(
                flights, flight_layout(buckets), check=validate_row_count
            )
        )
    )
