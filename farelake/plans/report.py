"""End-to-end price analysis report."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from farelake.analysis import associations, distributions, levels
from farelake.analysis.factors import compute_price_statistics, rank_prices
from farelake.analysis.features import read_features
from farelake.operators.ordering import partitions_for
from farelake.scratch import materialize, materialize_with_metric, output_folder
from farelake.session import run_concurrently
from farelake.sources import files
from farelake.sources.versioned import VersionLog

TableBuilders = dict[str, Callable[..., DataFrame]]


@dataclass(frozen=True)
class PriceInputs:
    """Shared inputs for the price tables: features, prices ranked per factor, and price statistics."""

    features: DataFrame
    ranked: DataFrame
    statistics: DataFrame


# These tables reuse the per-factor price counts and statistics from a single scan of the features.
PRICE_TABLE_BUILDERS: TableBuilders = {
    "overview": lambda inputs: levels.build_price_overview(
        inputs.ranked, inputs.statistics
    ),
    "carrier_statistics": lambda inputs: levels.carrier_statistics(
        inputs.ranked, inputs.statistics
    ),
    "box_statistics": lambda inputs: distributions.box_statistics(
        inputs.ranked, inputs.statistics
    ),
    "densities": lambda inputs: distributions.compute_density_curves(
        inputs.ranked, inputs.statistics
    ),
    "hourly_histograms": lambda inputs: distributions.hourly_histograms(inputs.ranked),
    "weekday_means": lambda inputs: levels.weekday_means(
        inputs.features, inputs.statistics
    ),
}
FEATURE_TABLE_BUILDERS: TableBuilders = {
    "lead_time_curves": levels.lead_time_means,
    "correlations": associations.correlations,
    "price_by_duration": distributions.duration_grid,
    "price_by_layover": distributions.layover_prices,
}
REPORT_TABLES = (*PRICE_TABLE_BUILDERS, *FEATURE_TABLE_BUILDERS)


def read_report_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> DataFrame:
    """Read a table from the latest report: 'features' or one of `REPORT_TABLES`."""
    return spark.read.parquet(
        files.join(VersionLog(spark, output_dir, "price_report").location(), table_name)
    )


def publish_report(features: DataFrame, output_dir: str) -> None:
    """Atomically publish the features and all `REPORT_TABLES` as a new version of `price_report`."""
    spark = features.sparkSession

    def write_report(path: str) -> None:
        def write_tables(
            builders: TableBuilders, source: DataFrame | PriceInputs
        ) -> None:
            def write_table(name: str) -> None:
                builders[name](source).write.parquet(files.join(path, name))

            run_concurrently(spark, *(partial(write_table, name) for name in builders))

        def write_features(df: DataFrame) -> DataFrame:
            df.write.parquet(files.join(path, "features"))
            return spark.read.schema(df.schema).parquet(files.join(path, "features"))

        saved_features, offer_count = materialize_with_metric(
            features, count("*"), write_features
        )

        def write_price_tables() -> None:
            num_partitions = partitions_for(
                spark, offer_count * len(levels.OVERVIEW_FACTORS)
            )
            # Materialize in ranked order so that each downstream task processes only a few categories.
            ranked_df = materialize(
                rank_prices(saved_features, levels.OVERVIEW_FACTORS, num_partitions)
            )
            write_tables(
                PRICE_TABLE_BUILDERS,
                PriceInputs(
                    saved_features,
                    ranked_df,
                    materialize(compute_price_statistics(ranked_df)),
                ),
            )

        run_concurrently(
            spark,
            write_price_tables,
            lambda: write_tables(FEATURE_TABLE_BUILDERS, saved_features),
        )

    VersionLog(spark, output_dir, "price_report").publish(write_report)


def price_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    destination: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Build the flight features, write the tables for all price charts, and return the overview.

    Reads the exports in `csv_dir` if given, otherwise the stored flights. A rerun replaces the entire `price_report`.
    """
    output_dir = output_folder(spark, output_dir)
    publish_report(read_features(spark, data_dir, destination, csv_dir), output_dir)
    return read_report_table(spark, output_dir, "overview")
