"""Pipelines that load the warehouse and build the price report from CSV exports or landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit

from farelake.analysis.features import with_features
from farelake.functions.text import mark_missing
from farelake.ingest import landing
from farelake.ingest.csv_exports import describe_exports, row_counts
from farelake.operators.frames import ensure_parallelism
from farelake.operators.joins import Lookup
from farelake.plans.combine import export_flights, landed_flights
from farelake.plans.report import publish_report, read_report_table
from farelake.schemas import ROUTE
from farelake.scratch import materialize, output_folder
from farelake.session import run_concurrently
from farelake.sources.export_folders import read_export_folder
from farelake.sources.tables import read_landing
from farelake.sources.versioned import save_table
from farelake.warehouse.load import LoadError, load_exports, open_warehouse


def analyse_exports(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Count, load and analyse the CSV exports in a folder, optionally restricted to `table_name`.

    Writes `export_row_counts`, `warehouse` with its `load_report`, `passed_over_files`, and `price_report` with
    the features. Routes are scoped to each table. Returns the feature means per table, route and carrier, with the
    table's exported and loaded row counts. Raises `LoadError` before writing the report if those counts differ.
    """
    output_dir = output_folder(spark, output_dir)
    exports, skipped_files = read_export_folder(spark, csv_dir)
    if table_name is not None:
        exports = exports.filter(col("file_name") == f"{table_name}.csv")
    exports = ensure_parallelism(exports)
    export_metadata = materialize(describe_exports(exports))
    export_counts, load_report, _ = run_concurrently(
        spark,
        lambda: save_table(
            row_counts(export_metadata), output_dir, "export_row_counts"
        ),
        lambda: load_exports(exports, export_metadata, output_dir),
        lambda: save_table(skipped_files, output_dir, "passed_over_files"),
    )

    table_counts = Lookup(_table_sizes(export_counts, load_report), ["table_name"])
    if row := table_counts.rows.filter(
        col("exported_rows") != col("loaded_rows")
    ).first():
        raise LoadError(
            f"{row.table_name} has {row.exported_rows} exported and {row.loaded_rows} loaded rows."
        )

    flights = table_counts.attach(open_warehouse(spark, output_dir).read(), "left_semi")
    publish_report(with_features(flights, within=["table_name"]), output_dir)
    return table_counts.attach(
        _carrier_means(read_report_table(spark, output_dir, "features"))
    )


def _table_sizes(export_counts: DataFrame, load_report: DataFrame) -> DataFrame:
    """Return the exported and loaded row counts for each loaded table.

    A load verifies `rows_loaded` against the written files before it commits.
    """
    tables = load_report.filter("is_current").withColumn(
        "file_name", concat("table_name", lit(".csv"))
    )
    table_counts = tables.join(export_counts, "file_name").select(
        "table_name", "row_count", "rows_loaded"
    )
    return table_counts.toDF("table_name", "exported_rows", "loaded_rows")


def _carrier_means(features: DataFrame) -> DataFrame:
    return features.groupBy(
        "table_name", *ROUTE, mark_missing("airlines").alias("airlines")
    ).agg(
        count("*").alias("offers"),
        *(
            avg(name).alias(f"mean_{name}")
            for name in ("price", "price_vs_route_avg", "price_per_minute")
        ),
        *(
            F.max(name).alias(name)
            for name in ("price_volatility", "route_competition", "route_frequency")
        ),
    )


def analyse_landed_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Export the landed offers as CSV to `combined`, then count, load and analyse the exported files.

    Invalid files and offers are written to `quarantine`. See `analyse_exports` for the other outputs and the result.
    """
    output_dir = output_folder(spark, output_dir)
    parsed = materialize(
        landing.parse_files(read_landing(spark, data_dir, landing_dir))
    )
    export_dir, _ = run_concurrently(
        spark,
        lambda: export_flights(landed_flights(parsed, data_dir), output_dir),
        lambda: save_table(
            landing.get_rejected_records(parsed), output_dir, "quarantine"
        ),
    )
    return analyse_exports(spark, export_dir, output_dir)
