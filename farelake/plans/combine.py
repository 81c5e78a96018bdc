"""Initial load of the landing area, combining JSON files into one CSV flight table per folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.functions.identity import table_name
from farelake.ingest import landing
from farelake.ingest.flight_rows import build_flight_rows
from farelake.ingest.places import read_city_points
from farelake.quality.profiles import MEASURES, missing_counts, numeric_statistics
from farelake.schemas import FLIGHT_TABLE
from farelake.scratch import materialize, output_folder
from farelake.session import run_concurrently
from farelake.sources.quoted_csv import write_quoted_csv
from farelake.sources.tables import read_landing
from farelake.sources.versioned import VersionLog, save_table

PROFILED_NUMERIC_COLUMNS = (*MEASURES, "second_flight_duration", "days_until_flight")


def landed_flights(parsed: DataFrame, data_dir: str) -> DataFrame:
    """Build flight table rows from the offers in parsed landing files."""
    rows = build_flight_rows(
        landing.get_valid_documents(parsed),
        read_city_points(parsed.sparkSession, data_dir),
        ["file_id"],
    )
    return rows.withColumn("price", col("price").cast("float"))


def export_flights(flights: DataFrame, output_dir: str) -> str:
    """Write each folder's 33-column flight table as CSV to a new version of `combined`, and return its path."""
    version_log = VersionLog(flights.sparkSession, output_dir, "combined")
    return version_log.publish(
        lambda path: write_quoted_csv(
            flights, path, FLIGHT_TABLE.names, table_name("folder")
        )
    )


def combine_landing_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Flatten, clean and enrich every landed offer, and write the 33-column flight table per folder.

    Writes the rows to `flights` and, as CSV named vols_<folder>_combines, to `combined`. Invalid files and
    offers go to `quarantine`; `missing_values` and `numeric_statistics` profile each folder. Rows are not
    deduplicated. Every output is fully overwritten, so a restart neither loses nor duplicates rows.
    """
    output_dir = output_folder(spark, output_dir)
    parsed = materialize(
        landing.parse_files(read_landing(spark, data_dir, landing_dir))
    )
    flights = save_table(landed_flights(parsed, data_dir), output_dir, "flights")
    run_concurrently(
        spark,
        lambda: export_flights(flights, output_dir),
        lambda: save_table(
            landing.get_rejected_records(parsed), output_dir, "quarantine"
        ),
        lambda: save_table(
            missing_counts(flights, FLIGHT_TABLE.names), output_dir, "missing_values"
        ),
        lambda: save_table(
            numeric_statistics(flights, PROFILED_NUMERIC_COLUMNS),
            output_dir,
            "numeric_statistics",
        ),
    )
    return flights
