"""Streaming jobs that ingest offers from landing files, deduplicate snapshots and upsert flights."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit

from farelake.functions.identity import flight_key_parts
from farelake.ingest import landing, offers
from farelake.operators.frames import ensure_parallelism
from farelake.operators.ranking import last_per_group
from farelake.schemas import FLIGHT_KEY
from farelake.scratch import materialize, output_folder
from farelake.session import run_concurrently
from farelake.sources import files
from farelake.sources.versioned import Layout, VersionedTable
from farelake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_landing_batches,
    read_stream,
    run_query,
    run_batches,
)

# Sort columns for deduplicating offers for the same flight; the offer that sorts last is kept.
PRECEDENCE = ("landed_at", "snapshot_id", "offer_no")
SEARCH_DATE_LAYOUT = Layout(
    "coalesce(unix_date(search_date), 0)", ("destination", "flight_date")
)


def upsert_flights(
    table: VersionedTable, snapshots: DataFrame, label: str | None = None
) -> None:
    """Upsert the offers in `snapshots` into `table`, keeping the latest offer per flight.

    The table is partitioned by search date, and only the affected partitions are read and rewritten.
    """
    candidates = materialize(
        offers.clean_offers(ensure_parallelism(snapshots)).withColumns(
            flight_key_parts()
        )
    )
    days = SEARCH_DATE_LAYOUT.partitions_of(candidates)
    if table.current() is not None:
        candidates = candidates.unionByName(table.read(partitions=days))
    table.replace_partitions(
        last_per_group(candidates, FLIGHT_KEY, PRECEDENCE),
        SEARCH_DATE_LAYOUT,
        days,
        label,
    )


def stream_ingest_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    landing_dir: str | None = None,
) -> DataFrame:
    """Clean the offers in incoming landing files and append each to `landed_offers` exactly once.

    Invalid files and offers are appended to `landing_quarantine` and do not fail the stream.
    """
    output_dir = output_folder(spark, output_dir)
    table = VersionedTable(spark, output_dir, "landed_offers")
    quarantine = VersionedTable(spark, output_dir, "landing_quarantine")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = materialize(landing.parse_files(batch_df))
        run_concurrently(
            spark,
            lambda: table.append(
                offers.clean_offers(landing.get_valid_documents(parsed_df)), label
            ),
            lambda: quarantine.append(landing.get_rejected_records(parsed_df), label),
        )

    run_landing_batches(
        spark, data_dir, landing_dir, process_batch, output_dir, "landed_offers", pace
    )
    return table.read().select(
        "file_id",
        "offer_no",
        "folder",
        "landed_at",
        "destination",
        "flight_date",
        "price",
    )


def stream_dedup_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate snapshots by ID and append them to the Parquet folder `distinct_snapshots`.

    The state holds only the IDs and never expires, so duplicates are dropped however late they arrive.
    """
    output_dir = output_folder(spark, output_dir)
    output_path = files.join(output_dir, "distinct_snapshots")
    deduped_df = read_stream(spark, data_dir, "fare_snapshots", pace).dropDuplicates(
        ["snapshot_id"]
    )
    run_query(
        deduped_df.writeStream.format("parquet").option("path", output_path),
        output_dir,
        "distinct_snapshots",
        pace,
    )
    offer_count = coalesce(array_size("flights"), lit(0))
    written_df = spark.read.schema(deduped_df.schema).parquet(output_path)
    return written_df.select(
        "snapshot_id",
        "folder",
        "landed_at",
        "destination",
        "flight_date",
        offer_count.alias("offers"),
    )


def stream_upsert_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest offer per flight in `latest_flights`, even when snapshots arrive out of order."""
    output_dir = output_folder(spark, output_dir)
    table = VersionedTable(spark, output_dir, "latest_flights")
    snapshots = read_stream(spark, data_dir, "fare_snapshots", pace)
    run_batches(
        snapshots, partial(upsert_flights, table), output_dir, "latest_flights", pace
    )
    return table.read().select(*FLIGHT_KEY, "snapshot_id", "offer_no", "price")
