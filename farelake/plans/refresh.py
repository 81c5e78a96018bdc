"""Automated pipeline that refreshes the warehouse from landing files."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.identity import table_name
from farelake.ingest import landing
from farelake.ingest.flight_rows import with_derived_columns
from farelake.ingest.places import read_city_points
from farelake.operators.joins import lookup_join
from farelake.scratch import materialize, output_folder, shared_folder
from farelake.session import run_concurrently
from farelake.sources import files
from farelake.sources.quoted_csv import read_quoted_csv, write_quoted_csv
from farelake.sources.tables import has_table, read_landing
from farelake.sources.versioned import (
    MAX_FOLDERS,
    Version,
    VersionedTable,
    VersionLog,
    save_table,
)
from farelake.warehouse.load import LOADED_FLIGHT, open_warehouse, replace_tables
from farelake.warehouse.store import (
    Batch,
    MergeResult,
    merge_batch,
    open_store,
    prepare_batch,
)

log = logging.getLogger(__name__)


class SettingsError(ValueError):
    """Raised when the configured input or output paths are invalid."""


def check_settings(
    spark: SparkSession, data_dir: str, output_dir: str, landing_dir: str | None
) -> None:
    """Validate paths and required tables before any writes, raising one `SettingsError` that lists all errors."""
    shared_folder(spark)
    required_tables = ["city_countries", "geocodes"]
    if landing_dir is None:
        required_tables.append("landing_files")
    if not has_table(spark, output_dir, "combined_flights"):
        required_tables.append("combined_flights")
    errors = [
        f"{data_dir} holds no table {name}"
        for name in required_tables
        if not has_table(spark, data_dir, name)
    ]
    if landing_dir is not None:
        if not files.exists(spark, landing_dir):
            errors.append(f"the landing folder {landing_dir} does not exist")
        if f"{files.qualify_path(spark, output_dir)}/".startswith(
            f"{files.qualify_path(spark, landing_dir)}/"
        ):
            errors.append("the output folder lies inside the landing folder")
    if errors:
        raise SettingsError("; ".join(errors))


def reload_warehouse(
    store: VersionedTable,
    merge: MergeResult,
    output_dir: str,
    uncompressed: bool = False,
) -> DataFrame:
    """Export the store's current version as CSV per folder and load the files. Returns each folder's `rows_loaded`.

    If the outputs are behind by only this merge, the load is incremental: only changed tables are exported and loaded.
    The new version of `exports` then also references the previous files, so it always covers every folder.
    """
    spark = store.spark
    current_version = store.current()
    exports = VersionLog(spark, output_dir, "exports")
    warehouse = open_warehouse(spark, output_dir)
    flights, label = store.read(current_version), _load_label(current_version)
    is_merge_current = current_version == merge.merged
    row_counts = (
        merge.report.select("folder", "merged_rows")
        if is_merge_current
        else flights.groupBy("folder").count()
    )
    row_counts = expected_counts = row_counts.toDF("folder", "rows_loaded").withColumn(
        "table_name", table_name("folder")
    )

    previous_export = (
        exports.labelled(_load_label(merge.backup))
        if warehouse.labelled(_load_label(merge.backup))
        else None
    )
    is_incremental = (
        is_merge_current
        and previous_export is not None
        and len(previous_export.folders) < MAX_FOLDERS
    )
    if is_incremental:
        changed_tables = merge.changed.select(table_name("folder").alias("table_name"))
        expected_counts = row_counts.join(changed_tables, "table_name", "left_semi")
        flights = lookup_join(
            flights, expected_counts.select("folder"), ["folder"], "left_semi"
        )

    def write_export(path: str) -> None:
        options = {
            "compressed": not uncompressed,
            "gathered": store.layout(current_version) is not None,
        }
        write_quoted_csv(
            with_derived_columns(flights),
            path,
            LOADED_FLIGHT.names,
            table_name("folder"),
            **options,
        )

    export_dir = exports.publish(write_export, label, is_incremental)
    log.info("Loading %s into the warehouse.", export_dir)
    rows = read_quoted_csv(spark, export_dir, LOADED_FLIGHT, verbatim=["folder"])
    replace_tables(
        warehouse,
        rows.withColumn("table_name", table_name("folder")),
        expected_counts,
        label,
        gathered=True,
    )
    return row_counts


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    uncompressed: bool = False,
) -> DataFrame:
    """Clean the landing files, merge them into the flight store, export CSV and reload the warehouse.

    Writes `quarantine`, `combined_flights`, `merge_report`, `exports` and `warehouse`, in that order. A
    failed stage stops the run, and a restart skips any merge, export or load that was already committed.
    Folders whose offers are unchanged since the last run are not merged, exported or loaded again.
    Exports are gzip-compressed unless `uncompressed` is set. Returns each folder's row counts.
    """
    output_dir = output_folder(spark, output_dir)
    check_settings(spark, data_dir, output_dir, landing_dir)

    def build_batch() -> Batch:
        parsed = materialize(
            landing.parse_files(read_landing(spark, data_dir, landing_dir))
        )
        save_table(landing.get_rejected_records(parsed), output_dir, "quarantine")
        documents = landing.get_valid_documents(parsed).withColumnRenamed(
            "file_id", "document_id"
        )
        return prepare_batch(documents, read_city_points(spark, data_dir))

    batch, store = run_concurrently(
        spark,
        build_batch,
        lambda: open_store(spark, data_dir, output_dir, for_merging=True),
    )
    merge = merge_batch(store, batch)
    merge = replace(merge, report=save_table(merge.report, output_dir, "merge_report"))
    counts = merge.report.join(
        reload_warehouse(store, merge, output_dir, uncompressed), "folder"
    )
    return counts.select(
        "folder", "table_name", "stored_rows", "new_rows", "rows_loaded"
    )


def _load_label(store_version: Version) -> str:
    return f"flights-{store_version.number}"
