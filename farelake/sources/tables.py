"""Readers for the input tables in a data directory, and for raw files mapped to the same schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size, when

from farelake.operators.frames import create_local_df
from farelake.schemas import INPUT_TABLES
from farelake.session import apply_defaults
from farelake.sources import files, json_documents
from farelake.sources.trees import read_tree
from farelake.sources.versioned import Layout, VersionedTable, VersionLog

FLIGHT_BUCKETS = 32


def flight_layout(num_buckets: int = FLIGHT_BUCKETS) -> Layout:
    """Return the flight table layout: hash-bucketed by destination and sorted by destination within each file."""
    return Layout(
        f"pmod(xxhash64(destination), {num_buckets})",
        ("destination", "folder", "row_id"),
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists, either as a versioned table or as plain Parquet."""
    is_versioned = VersionedTable(spark, data_dir, name).current() is not None
    return is_versioned or files.exists(spark, files.join(data_dir, f"{name}.parquet"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the versioned table `<data_dir>/<name>` if there is one, else `<data_dir>/<name>.parquet`.

    So once a merge has written its store into a folder, every job that reads that folder sees the result.
    """
    apply_defaults(spark)
    table = VersionedTable(spark, data_dir, name)
    if version := table.current():
        return table.read(version)
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def read_flights(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Read the stored flights, optionally for one destination, pruning other buckets if the table is bucketed."""
    if destination is None:
        return read_table(spark, data_dir, "combined_flights")
    table = VersionedTable(spark, data_dir, "combined_flights")
    predicate = col("destination") == destination
    if (layout := table.layout()) is None:
        return read_flights(spark, data_dir).filter(predicate)
    apply_defaults(spark)
    bucket = layout.partitions_of(
        create_local_df(spark, [(destination,)], "destination string")
    )
    return table.read(where=predicate, partitions=bucket)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested snapshots without deduplication; a redelivered snapshot appears as a duplicate row."""
    return read_table(spark, data_dir, "fare_snapshots")


def read_landing(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read landing files from `landing_dir` if given, otherwise from the table in `data_dir`.

    `landing_dir` contains either a `<folder>/<file>` tree with one document per file, or the output of
    `collect_snapshots` or `backfill_from_pages`. Every file in a tree is included: top-level files get an
    empty `folder`, and more deeply nested files keep their subdirectories in `file_name`.
    """
    if landing_dir is None:
        return read_table(spark, data_dir, "landing_files")
    apply_defaults(spark)
    if (version_log := VersionLog(spark, landing_dir)).current():
        landing_dir = version_log.location()
    if json_documents.has_documents(spark, landing_dir):
        return json_documents.read_as_landing_files(spark, landing_dir)
    path_segments = col("steps")
    has_folder = size("steps") > 1
    relative_path = array_join(F.slice(path_segments, 2, size(path_segments)), "/")
    return read_tree(spark, landing_dir).select(
        "file_id",
        when(has_folder, path_segments[0]).otherwise("").alias("folder"),
        when(has_folder, relative_path).otherwise(path_segments[0]).alias("file_name"),
        col("modified_at").alias("landed_at"),
        "body",
    )
