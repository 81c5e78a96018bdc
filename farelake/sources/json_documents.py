"""Read and write snapshot documents as UTF-8 JSON Lines, partitioned by destination and flight date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit, xxhash64
from pyspark.sql.types import StructType

from farelake.functions.identity import snapshot_file_name
from farelake.schemas import DOCUMENT, TEXT, with_fields
from farelake.sources import files

ALL_DAYS = "all"
# Marker file for documents that are already cleaned. Cleaning them again would corrupt their values.
CLEANED_MARKER = "_CLEANED"


def write_documents(
    documents: DataFrame,
    path: str,
    partition_by_day: bool = False,
    compressed: bool = False,
    gathered: bool = False,
) -> None:
    """Append documents under `to=<destination>/day=<flight date>`.

    Daily partitions are only worthwhile when each has many documents, so by default a destination's documents
    go to `day=all`, sorted by flight date. Each task commits its own files on completion, so an interrupted
    run keeps its completed output and leaves nothing for a later run to commit by mistake.
    With `compressed`, files end in '.json.gz'. Set `gathered` to skip the shuffle when the input is already
    clustered so that each task writes to only a few partition directories.
    """
    keyed_df = documents.withColumns(
        {
            "to": files.folder_name(col("destination")),
            "day": col("flight_date") if partition_by_day else lit(ALL_DAYS),
        }
    )
    partitioned_df = keyed_df if gathered else keyed_df.hint("rebalance", "to", "day")
    sorted_df = partitioned_df.sortWithinPartitions("to", "day", "flight_date")
    writer = sorted_df.write.option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2"
    )
    writer = writer.options(**files.GZIP_OPTIONS if compressed else {})
    writer.partitionBy("to", "day").json(path, mode="append", encoding="UTF-8")


def read_documents(
    spark: SparkSession,
    path: str,
    schema: StructType = DOCUMENT,
    destination: str | None = None,
    flight_date: date | None = None,
) -> DataFrame:
    """Read documents, optionally filtering by destination or flight date with partition pruning."""
    documents = spark.read.schema(with_fields(schema, to=TEXT, day=TEXT)).json(path)
    if destination is not None:
        partition_filter = col("to") == files.folder_name(lit(destination))
        documents = documents.filter(
            partition_filter & (col("destination") == destination)
        )
    if flight_date is not None:
        day = flight_date.isoformat()
        documents = documents.filter(
            col("day").isin(day, ALL_DAYS) & (col("flight_date") == day)
        )
    return documents.select(*schema.names)


def has_documents(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains output from `write_documents`."""
    return files.last_match(spark, path, "to=*") is not None


def mark_as_cleaned(spark: SparkSession, path: str) -> None:
    """Write a marker that prevents the documents at `path` from being ingested as landing files."""
    files.create_text(
        spark,
        files.join(path, CLEANED_MARKER),
        "These documents hold cleaned values, not page text.\n",
    )


def read_as_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document as a separate `landing_files` row for the ingest jobs."""
    if files.exists(spark, files.join(path, CLEANED_MARKER)):
        raise ValueError(
            f"The documents in {path} are already cleaned, so they cannot be ingested as landing files."
        )
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(
        xxhash64("value").alias("file_id"),
        get_json_object("value", "$.destination").alias("folder"),
        snapshot_file_name(get_json_object("value", "$.flight_date")).alias(
            "file_name"
        ),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        col("value").alias("body"),
    )
