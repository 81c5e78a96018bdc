"""Helpers for any file system supported by Spark. None of them delete files."""

import posixpath
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, regexp_count, sha2, when

# File names are limited to 255 bytes, and the 'name=' prefix uses five.
MAX_FOLDER_NAME_BYTES = 250
# Characters that Spark percent-encodes (three bytes each) in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
# Writer options for compressed CSV or JSON. The data is repetitive enough that a fast gzip level is sufficient.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def join(folder: str, *segments: str) -> str:
    """Append path segments to `folder`, which may be a URI."""
    return posixpath.join(str(folder), *segments)


def folder_name(text: Column) -> Column:
    """Return `text` as a partition value, or its SHA-256 hash if it would exceed the file name length limit."""
    escaped_length = octet_length(text) + 2 * regexp_count(
        text, lit(_ESCAPED_CHARS_PATTERN)
    )
    return when(escaped_length > MAX_FOLDER_NAME_BYTES, sha2(text, 256)).otherwise(text)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def skip_local_checksums(spark: SparkSession) -> None:
    """Disable local `.crc` checksum files, which clutter the exports and double the per-file overhead."""
    fs, _ = _resolve_hadoop_path(spark, "file:///")
    fs.setWriteChecksum(False)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> float:
    """Return a file's modification time in seconds since the Unix epoch."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def listed_uris(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `df` without transferring the list from the JVM to Python."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, glob_path = _resolve_hadoop_path(
        spark, join(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(folder)), pattern)
    )
    return fs.globStatus(glob_path)


def matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the entries in `folder` that match the glob `pattern`."""
    return [
        status.getPath().getName() for status in _glob(spark, folder, pattern) or ()
    ]


def last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last path in `folder` that matches the glob `pattern`, or None."""
    statuses = _glob(spark, folder, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raises `FileExistsError` if it already exists."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
