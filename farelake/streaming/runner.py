"""Helpers for reading input tables as streams and running streaming queries.

Every job checkpoints its progress and state under `<output_dir>/_progress/<query_name>` and resumes from there
when rerun with the same output folder. No job sets a watermark, so late data is never dropped.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from farelake.operators.frames import create_local_df
from farelake.operators.joins import Lookup
from farelake.schemas import INPUT_TABLES
from farelake.session import apply_defaults
from farelake.sources import files
from farelake.sources.tables import read_landing
from farelake.sources.versioned import VersionedTable

BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Each micro-batch reads at most `files_per_batch` files. With an `interval`, such as '1 minute', the query
    polls for new files at that interval until stopped. Without one, it processes all available data and exits.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream `<data_dir>/<table_name>.parquet`, a file or an append-only folder, using its declared schema."""
    apply_defaults(spark)
    if VersionedTable(spark, data_dir, table_name).current():
        raise ValueError(
            f"{table_name} in {data_dir} is a versioned table, whose rows get replaced, and a stream can only follow"
            f" rows that are added. Run a batch job on it, or follow a folder that holds only {table_name}.parquet."
        )
    reader = spark.readStream.schema(INPUT_TABLES[table_name]).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # The file source requires a literal path to be a folder; a glob can also match a single file.
    return reader.parquet(files.join(data_dir, f"{{{table_name}.parquet}}"))


def run_query(
    writer: DataStreamWriter, output_dir: str, query_name: str, pace: TriggerConfig
) -> None:
    """Start a streaming query, or resume it from its checkpoint, and block until it terminates."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    checkpoint_dir = files.join(output_dir, "_progress", query_name)
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    output_dir: str,
    query_name: str,
    pace: TriggerConfig,
) -> None:
    """Call `handler` with each micro-batch's new or updated rows and a label that is stable across replays.

    If no batch has been committed yet, it is called with an empty DataFrame so that its output tables are created.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update")
    run_query(
        writer.foreachBatch(lambda df, batch_id: handler(df, f"batch-{batch_id}")),
        output_dir,
        query_name,
        pace,
    )
    if (
        files.last_match(
            spark, files.join(output_dir, "_progress", query_name, "commits"), "[0-9]*"
        )
        is None
    ):
        handler(create_local_df(spark, [], stream.schema.toDDL()), "start")


def run_landing_batches(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    handler: BatchHandler,
    output_dir: str,
    query_name: str,
    pace: TriggerConfig,
) -> None:
    """Process landing files in micro-batches, from `landing_dir` if given, otherwise from the table in `data_dir`.

    Spark's file source reads each path only once and skips empty files. `landing_dir` is therefore listed on
    every poll, and unprocessed deliveries are copied to a staging table, each version of which is one batch.
    """
    if landing_dir is None:
        run_batches(
            read_stream(spark, data_dir, "landing_files", pace),
            handler,
            output_dir,
            query_name,
            pace,
        )
        return
    processed, pending = (
        VersionedTable(spark, output_dir, "_progress", query_name, table)
        for table in ("seen", "pending")
    )
    poll_interval = (
        pace.interval
        and spark.range(1).select(expr(f"INTERVAL '{pace.interval}'")).first()[0]
    )
    while True:
        if (batch := pending.current()) and not processed.labelled(
            label := f"tree-{batch.number}"
        ):
            handler(pending.read(batch), label)
            processed.append(pending.read(batch).select("file_id"), label)
        landing_df = read_landing(spark, data_dir, landing_dir)
        new_ids = (
            landing_df.select("file_id").subtract(processed.read())
            if batch
            else landing_df.select("file_id")
        )
        next_file_ids = Lookup(new_ids.limit(pace.files_per_batch), ["file_id"])
        if not (batch and next_file_ids.is_empty):
            pending.replace(next_file_ids.attach(landing_df, "left_semi"))
        elif poll_interval:
            time.sleep(poll_interval.total_seconds())
        else:
            return
