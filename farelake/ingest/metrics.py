"""Counters and error messages of an ingest run."""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    format_string,
    lit,
    size,
    transform,
    when,
)

from farelake.ingest import landing
from farelake.schemas import DOUBLE, TEXT, with_fields
from farelake.scratch import materialize, output_folder
from farelake.sources import files
from farelake.sources.tables import read_landing
from farelake.sources.versioned import VersionLog

COUNTERS = ("processed_files", "error_count", "total_rows")


def summarise_file_outcomes(parsed_files: DataFrame) -> DataFrame:
    """Return the processing status, offer count and error messages for each parsed file."""
    offer_errors = transform(
        "document.flights",
        lambda offer, i: when(
            offer.isNull(), format_string("offer %d is not an object", i + 1)
        ),
    )
    is_processed = col("problem").isNull()
    file_errors = array(concat(lit("file skipped: "), "problem"))
    return parsed_files.select(
        *landing.FILE_COLUMNS,
        is_processed.alias("processed"),
        landing.offer_count().alias("offers"),
        when(is_processed, array_compact(offer_errors))
        .otherwise(file_errors)
        .alias("errors"),
    )


def aggregate_run_counters(outcomes: DataFrame) -> DataFrame:
    """Count processed files, errors and rows per folder, and append a grand total row."""
    folder_counts = outcomes.groupBy(lit(False).alias("is_total"), "folder").agg(
        count_if("processed").alias("processed_files"),
        F.sum(size("errors")).alias("error_count"),
        F.sum("offers").alias("total_rows"),
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in COUNTERS)
    return folder_counts.unionByName(
        folder_counts.agg(
            lit(True).alias("is_total"), lit("TOTAL").alias("folder"), *totals
        )
    )


def process_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Report processed file, error and row counts for the landing area, per folder and in total.

    Each run publishes a new version of `metrics` with two JSON outputs: `counters`, which includes the run's
    start time and duration, and `errors`. Earlier versions remain readable.
    """
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    outcomes = materialize(
        summarise_file_outcomes(
            landing.parse_files(read_landing(spark, data_dir, landing_dir))
        )
    )
    counters = aggregate_run_counters(outcomes)

    def write_metrics(path: str) -> None:
        errors = outcomes.select(
            *landing.FILE_COLUMNS, explode("errors").alias("message")
        )
        errors.write.json(files.join(path, "errors"))
        run_metadata = {
            "started_at": lit(started_at.isoformat()),
            "seconds": lit(time.monotonic() - timer_start),
        }
        counters.withColumns(run_metadata).write.json(files.join(path, "counters"))

    version_path = VersionLog(
        spark, output_folder(spark, output_dir), "metrics"
    ).publish(write_metrics)
    schema = with_fields(counters.schema, started_at=TEXT, seconds=DOUBLE)
    return (
        spark.read.schema(schema)
        .json(files.join(version_path, "counters"))
        .select(*counters.columns)
    )
