"""Read directories of CSV exports using the `csv_exports` table schema.

An export is either a top-level file or a `name=<table>` subdirectory of part files, as written by this library.
For a versioned output, such as `combined` or `exports`, the current version's exports are read.
Part files may be gzip-compressed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit, size, when, xxhash64

from farelake.operators.frames import union_all
from farelake.operators.joins import lookup_join
from farelake.sources import files
from farelake.sources.quoted_csv import COMPRESSED_PARTS, with_export_name
from farelake.sources.tables import read_table
from farelake.sources.trees import read_tree
from farelake.sources.versioned import VersionLog

log = logging.getLogger(__name__)


def read_exports(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Read CSV export parts from `csv_dir` if given, otherwise from the table in `data_dir`.

    All parts of an export share its `export_id`, `file_name` and `written_at`; each has its own header.
    """
    if csv_dir is None:
        return read_table(spark, data_dir, "csv_exports").withColumn("part", lit(""))
    exports, skipped_files = read_export_folder(spark, csv_dir)
    count, example = skipped_files.agg(F.count("*"), F.min("path")).first()
    if count:
        log.warning(
            "%d files in %s are no exports and were passed over, such as %s.",
            count,
            csv_dir,
            example,
        )
    return exports


def read_export_folder(
    spark: SparkSession, csv_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the export parts in `csv_dir`, along with the `path` and `reason` for each skipped file."""
    version = VersionLog(spark, csv_dir).current()
    folders = (
        [files.join(csv_dir, folder) for folder in version.folders]
        if version
        else [csv_dir]
    )
    files_df = union_all(
        _list_export_files(spark, folder).withColumn("age", lit(-i))
        for i, folder in enumerate(folders)
    )
    parts = files_df.filter(col("reason").isNull())
    exports = parts.groupBy("file_name").agg(
        F.min("age").alias("age"), F.max("modified_at").alias("written_at")
    )
    latest_parts = lookup_join(parts, exports, ["file_name", "age"], "inner")
    export_id = xxhash64("file_name", "written_at").alias("export_id")
    return (
        latest_parts.select(
            export_id, "file_name", "written_at", "body", col("path").alias("part")
        ),
        files_df.filter(col("reason").isNotNull()).select("path", "reason"),
    )


def _list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = with_export_name(
        read_tree(spark, folder, COMPRESSED_PARTS), folder, col("steps")[0]
    )
    is_part = (size("steps") == 2) & col("name").isNotNull()
    file_name = when(is_part, concat("name", lit(".csv"))).otherwise(col("steps")[0])
    is_csv = col("path").endswith(".csv") | (
        is_part & get("steps", 1).like(COMPRESSED_PARTS.replace("*", "%"))
    )
    skip_reason = when(~is_csv, "not_csv").when(
        ~is_part & (size("steps") > 1), "in_subfolder"
    )
    return files_df.withColumns({"file_name": file_name, "reason": skip_reason})
