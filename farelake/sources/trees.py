"""Read a directory tree into a DataFrame with one row per file, including empty files."""

from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    try_validate_utf8,
    url_decode,
    xxhash64,
)

from farelake.operators.frames import create_local_df
from farelake.operators.joins import Lookup
from farelake.session import apply_defaults
from farelake.sources import files


def read_tree(
    spark: SparkSession, root: str, compressed_glob: str | None = None
) -> DataFrame:
    """Return one row per file: `path`, `steps` (path segments below `root`), `file_id`, `modified_at` and `body`.

    `file_id` is stable until the file is rewritten. `body` is read only if used, and is null for invalid UTF-8.
    As usual in Spark, names starting with '_' or '.' are ignored. Compressed files whose names match
    `compressed_glob` are decompressed.
    """
    apply_defaults(spark)
    scan_df = spark.read.format("binaryFile").load(str(root), recursiveFileLookup=True)
    files_df = (
        _decompress_files(scan_df, root, compressed_glob)
        if compressed_glob
        else scan_df
    ).unionByName(_empty_files(scan_df))
    relative_path = substr("path", lit(len(files.qualify_path(spark, root)) + 2))
    return files_df.select(
        "path",
        split(relative_path, "/").alias("steps"),
        xxhash64("path", "modificationTime", "length").alias("file_id"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )


def _decompress_files(scan_df: DataFrame, root: str, pattern: str) -> DataFrame:
    """Decompress the scanned files matching `pattern`. Each is test-read first; corrupt files are left unchanged."""
    reader = scan_df.sparkSession.read.option("ignoreCorruptFiles", True)
    text_df = reader.text(
        str(root), wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    uri = regexp_replace("_metadata.file_path", ":///", ":/")
    decompressed_df = text_df.select(
        url_decode(replace(uri, lit("+"), lit("%2B"))).alias("path"),
        col("_metadata.file_modification_time").alias("modificationTime"),
        col("_metadata.file_size").alias("length"),
        col("value").cast("binary").alias("content"),
    )
    readable_paths = Lookup(decompressed_df.select("path"), ["path"])
    return (
        scan_df
        if readable_paths.is_empty
        else readable_paths.attach(scan_df, "left_anti").unionByName(decompressed_df)
    )


def _empty_files(scan_df: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file. Spark includes these in its file listing but omits them from the scan."""
    spark = scan_df.sparkSession

    def normalize_uri(uri_col: str) -> Column:
        return regexp_replace(uri_col, ":///", ":/")

    missing_uris = (
        files.listed_uris(scan_df)
        .select(normalize_uri("uri"))
        .subtract(scan_df.select(normalize_uri("_metadata.file_path")))
    )
    paths = (
        files.qualify_path(spark, unquote(uri))
        for (uri,) in missing_uris.toLocalIterator()
    )
    rows = (
        (path, datetime.fromtimestamp(files.modified_at(spark, path), UTC), 0, b"")
        for path in paths
    )
    return create_local_df(
        spark,
        rows,
        "path string, modificationTime timestamp, length bigint, content binary",
    )
