"""Load CSV exports into the warehouse.

The warehouse is one versioned table with a `table_name` column, so the union of all tables is a plain
scan and small tables do not each need their own files. A single commit replaces all loaded tables.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from farelake.ingest.csv_exports import EXPORTED_FLIGHT, describe_exports, records_of
from farelake.operators.frames import conform_to_schema, ensure_parallelism
from farelake.operators.ranking import last_per_group
from farelake.schemas import TEXT, TEXT_MAP, struct, types_of
from farelake.scratch import materialize, materialize_with_metric, output_folder
from farelake.sources.export_folders import read_exports
from farelake.sources.versioned import Version, VersionedTable, save_table

log = logging.getLogger(__name__)

# `folder` is only available in exports written by this library.
LOADED_FLIGHT = struct(**types_of(EXPORTED_FLIGHT), folder=TEXT)
WAREHOUSE_ROW = struct(
    table_name=TEXT, **types_of(LOADED_FLIGHT), other_columns=TEXT_MAP
)


class LoadError(RuntimeError):
    """Raised when a load finds corrupt files or the row counts written do not match those read."""


def open_warehouse(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned warehouse table in `output_dir`."""
    return VersionedTable(spark, output_dir, "warehouse")


def read_warehouse_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> DataFrame:
    """Read the warehouse rows for `table_name`."""
    return open_warehouse(spark, output_dir).read(where=col("table_name") == table_name)


def replace_tables(
    warehouse: VersionedTable,
    rows: DataFrame,
    expected: DataFrame,
    label: str | None = None,
    gathered: bool = False,
) -> Version:
    """Replace the tables named in `expected`, committing only if the written row counts match `rows_loaded`.

    Set `gathered` to skip the sort when the rows are already clustered by table.
    """

    def validate_row_counts(written: DataFrame) -> None:
        negated_counts = written.select(
            "table_name", lit(-1).cast("bigint").alias("rows_loaded")
        )
        signed_counts = expected.select("table_name", "rows_loaded").unionByName(
            negated_counts
        )
        count_diffs = signed_counts.groupBy("table_name").agg(
            F.sum("rows_loaded").alias("missing")
        )
        if mismatch := count_diffs.filter(col("missing") != 0).first():
            raise LoadError(
                f"{mismatch.table_name} is off by {mismatch.missing} rows; nothing was loaded."
            )

    rows = conform_to_schema(rows, WAREHOUSE_ROW)
    clustered = rows if gathered else rows.sortWithinPartitions("table_name")
    return warehouse.replace_keys(
        clustered, ["table_name"], expected, label, validate_row_counts
    )


def load_exports(
    exports: DataFrame,
    export_metadata: DataFrame,
    output_dir: str,
    fail_on_error: bool = False,
) -> DataFrame:
    """Load each table's latest valid export using `describe_exports` metadata, then write and return `load_report`."""
    status = (
        when(col("starts_blank"), "skipped")
        .when(col("damage").isNotNull(), "failed")
        .otherwise("loaded")
    )
    status_columns = {
        "status": status,
        "rows_loaded": when(status == "loaded", col("record_count")).otherwise(0),
        "error": when(status == "failed", col("damage")),
    }
    export_statuses = export_metadata.withColumns(status_columns).select(
        "export_id", "written_at", "table_name", *status_columns, "parts"
    )
    export_statuses, failed_count = materialize_with_metric(
        export_statuses, count("error")
    )
    valid_exports = export_statuses.filter(col("status") == "loaded")
    latest_exports = materialize(
        last_per_group(valid_exports, ["table_name"], ["written_at", "export_id"])
    )
    rows = records_of(exports, latest_exports, LOADED_FLIGHT, "table_name")
    replace_tables(
        open_warehouse(exports.sparkSession, output_dir), rows, latest_exports
    )

    report = export_statuses.join(
        latest_exports.select("export_id", lit(True).alias("is_current")),
        "export_id",
        "left",
    )
    report = save_table(
        report.drop("parts").fillna({"is_current": False}), output_dir, "load_report"
    )
    if failed_count:
        message = f"{failed_count} files could not be loaded; see load_report in {output_dir}."
        if fail_on_error:
            raise LoadError(message)
        log.error(message)
    return report


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Load the exported CSV files into the warehouse, overwriting the corresponding tables.

    Empty files are skipped and corrupt files are rejected. Of the remaining files, only the latest per table
    is loaded, since it would overwrite the others. Each file's status and any error are written to
    `load_report`. With `fail_on_error`, corrupt files raise `LoadError` after the valid files are loaded.
    """
    exports = ensure_parallelism(read_exports(spark, data_dir, csv_dir))
    report = load_exports(
        exports,
        describe_exports(exports),
        output_folder(spark, output_dir),
        fail_on_error,
    )
    return report.select(
        "export_id", "table_name", "status", "rows_loaded", "is_current"
    )
