"""Sync the flight table with a landing zone whose files can be overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.ingest import landing
from farelake.ingest.flight_rows import build_flight_rows
from farelake.ingest.places import read_city_points
from farelake.operators.joins import Lookup
from farelake.operators.ranking import last_per_group
from farelake.scratch import materialize, output_folder
from farelake.session import run_concurrently
from farelake.sources.versioned import Layout, VersionedTable
from farelake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_landing_batches

FOLDER_LAYOUT = Layout("pmod(xxhash64(folder), 32)", ("folder", "file_name"))
RESULT_COLUMNS = (
    "file_id",
    "offer_no",
    "folder",
    "file_name",
    "search_date",
    "flight_date",
    "origin",
    "destination",
    "departure_time",
    "arrival_time",
    "duration",
    "price",
    "airlines",
    "distance_km",
    "price_category",
)


def stream_sync_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    landing_dir: str | None = None,
) -> DataFrame:
    """Sync the `synced_flights` table with the offers from the latest delivery of each landing file.

    A newer delivery retracts earlier offers from the same path even if it is malformed; an older one that arrives
    late is ignored. The latest parsed deliveries are stored in `current_files` and used to rebuild each affected
    folder in full, because its price terciles can shift. Invalid files go to `sync_quarantine`.
    """
    output_dir = output_folder(spark, output_dir)
    current_files, flights, quarantine = (
        VersionedTable(spark, output_dir, name)
        for name in ("current_files", "synced_flights", "sync_quarantine")
    )

    def rebuild_folders(parsed_df: DataFrame, label: str) -> None:
        folders = Lookup(parsed_df.select("folder").distinct(), ["folder"])
        buckets = FOLDER_LAYOUT.partitions_of(folders.rows)
        deliveries = parsed_df.drop("body")
        if current_files.current():
            deliveries = deliveries.unionByName(current_files.read(partitions=buckets))
        latest_df = last_per_group(
            deliveries, ["folder", "file_name"], ["landed_at", "file_id"]
        )
        version = current_files.replace_partitions(
            latest_df, FOLDER_LAYOUT, buckets, label
        )
        latest_df = current_files.read(version, partitions=buckets)
        documents = landing.get_valid_documents(folders.attach(latest_df, "left_semi"))
        rows = build_flight_rows(
            documents, read_city_points(spark, data_dir), ["file_id", "file_name"]
        )
        flights.replace_keys(
            rows.withColumn("price", col("price").cast("float")),
            ["folder"],
            folders.rows,
            label,
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = materialize(landing.parse_files(batch_df))
        rejected_df = landing.get_rejected_records(parsed_df)
        run_concurrently(
            spark,
            lambda: rebuild_folders(parsed_df, label),
            lambda: quarantine.append(rejected_df, label),
        )

    run_landing_batches(
        spark, data_dir, landing_dir, process_batch, output_dir, "synced_flights", pace
    )
    return flights.read().select(*RESULT_COLUMNS)
