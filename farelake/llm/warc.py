"""Write web archives as ZIP packages in the WACZ layout, and read them by byte range without extraction.

A package contains WARC files under `archive/`, stored without ZIP compression, and CDXJ indexes under `indexes/`.
Reading takes three steps, each returning a DataFrame that can be filtered before the next: `list_members`,
`locate_records` and `read_records`. Tasks can access packages on any file system that Arrow supports.
"""

import gzip
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    format_string,
    from_json,
    instr,
    lit,
    octet_length,
    raise_error,
    sha2,
    struct,
    substr,
    substring_index,
    unhex,
    when,
)

from farelake.llm import warc_records, zip_directory
from farelake.llm.tasks import map_rows
from farelake.operators.joins import lookup_join
from farelake.scratch import carry_over
from farelake.sources import files

ARCHIVE_BYTES = 32 * 2**20
ARCHIVES_PER_PACKAGE = 32
TASK_RANGE_BYTES = 2**20
READ_AHEAD_BYTES = 2**18

ARCHIVE_NAME_PATTERN = r"\.warc(\.gz)?$"
INDEX_NAME_PATTERN = r"\.cdxj?(\.gz)?$"
MEMBER_SCHEMA = (
    "package string, name string, method int, position bigint, length bigint"
)
INDEX_ENTRY_SCHEMA = "url string, filename string, offset string, length string"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, refers_to_record string,"
    " payload_digest string, payload binary"
)


def write_packages(
    pages: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write a record for each row of (`page_id`, `url`, `html`), and return the path of each `package`.

    Identical html is deduplicated: the smallest id gets a response record and the rest get revisits. Null html is
    empty, a null url is 'about:blank', and a null id is never the smallest. Duplicate rows give duplicate records.

    The paths are also written to the manifest table `<output_dir>/packages`, which must not already exist. It lists
    only the output of successful task attempts, so orphaned files from a lost executor are never read.
    """
    spark, now = pages.sparkSession, datetime.now(UTC)
    output_dir = files.qualify_path(spark, output_dir)
    html = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        "page_id", "url", html.alias("html"), unhex(sha2(html, 256)).alias("digest")
    )
    digest_stats = df.groupBy("digest").agg(
        F.min("page_id").alias("first"), count("*").alias("copies")
    )
    df = lookup_join(df, digest_stats.filter(col("copies") > 1), ["digest"])
    refers_to = when(~col("first").eqNullSafe(col("page_id")), col("first"))

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for page in rows:
            package = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            _write_package(package, chain([page], rows), now, archive_bytes)
            yield {"package": package}

    manifest_path = files.join(output_dir, "packages")
    manifest = map_rows(
        df.select("page_id", "url", "html", refers_to.alias("refers_to")),
        write_partition,
        "package string",
    )
    manifest.write.parquet(manifest_path)
    return spark.read.schema(manifest.schema).parquet(manifest_path)


def list_members(packages: DataFrame) -> DataFrame:
    """Return the `name`, compression `method`, `position` and `length` of every member of each `package`."""

    def read_directories(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_package(row["package"]) as file:
                yield from (
                    row | member._asdict()
                    for member in zip_directory.iter_members(file)
                )

    return map_rows(
        _repartition_work(packages.select("package").dropna(), "package").distinct(),
        read_directories,
        MEMBER_SCHEMA,
    )


def locate_records(members: DataFrame) -> DataFrame:
    """Return the `package`, `position`, `length` and `url` of every indexed record.

    An unindexed archive is returned as a single range with a null url. The job fails if an index entry points
    outside the package's archives, or if an archive uses ZIP compression.
    """

    def read_indexes(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_package(row["package"]) as file:
                index = _decompress_if_gzip(
                    zip_directory.open_range(
                        file, row["position"], row["length"], row["method"]
                    )
                )
                entries = (
                    line
                    for line in index
                    if not line.isspace() and not line.startswith(b"!")
                )
                yield from (
                    {"package": row["package"], "line": line.decode()}
                    for line in entries
                )

    members = carry_over(members)
    indexes = _repartition_work(
        members.filter(col("name").rlike(INDEX_NAME_PATTERN)), "package", "name"
    )
    lines = map_rows(indexes, read_indexes, "package string, line string")
    entry = from_json(substr("line", instr("line", " {")), INDEX_ENTRY_SCHEMA)
    entries = lines.select("package", entry.alias("entry")).withColumn(
        "filename", col("entry.filename")
    )
    archives = members.filter(col("name").rlike(ARCHIVE_NAME_PATTERN))
    archives = archives.withColumn("filename", substring_index("name", "/", -1))
    joined = entries.join(archives, ["package", "filename"], "full")

    offset = when(col("entry").isNull(), 0).otherwise(
        col("entry.offset").try_cast("bigint")
    )
    length = when(col("entry").isNull(), col("length")).otherwise(
        col("entry.length").try_cast("bigint")
    )
    is_readable = (col("method") == zip_directory.STORED) & offset.between(
        0, col("length") - length
    )
    error_message = format_string(
        "%s has no stored archive %s with the indexed range", "package", "filename"
    )
    position = when(is_readable, col("position") + offset).otherwise(
        raise_error(error_message)
    )
    return joined.select(
        "package", position.alias("position"), length.alias("length"), "entry.url"
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Read the records in the given ranges, including `payload` and `payload_bytes` (both null for a revisit).

    Adjacent ranges are read together, and a large package is split across many tasks.
    """

    def read_ranges(rows: Iterator[dict]) -> Iterator[dict]:
        for package, ranges in groupby(rows, itemgetter("package")):
            with _open_package(package) as file:
                for row in ranges:
                    stream = zip_directory.open_range(
                        file, row["position"], row["length"]
                    )
                    yield from warc_records.parse_records(_decompress_if_gzip(stream))

    offset_bucket = floor(col("position") / TASK_RANGE_BYTES)
    ranges = _repartition_work(
        locations.select("package", "position", "length"), "package", offset_bucket
    )
    records = map_rows(
        ranges.sortWithinPartitions("package", "position"), read_ranges, RECORD_SCHEMA
    )
    return records.withColumn("payload_bytes", octet_length("payload").cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its original response, and add that page id as `refers_to`.

    Drop `payload` first if only its size and digest are needed. Revisits with no matching response are unchanged.
    """
    records = carry_over(records)
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    revisited = (
        records.filter(col("record_type") == "revisit")
        .select("refers_to_record")
        .distinct()
    )
    original = struct("page_id", *payload_cols).alias("original")
    originals = records.select(col("record_id").alias("refers_to_record"), original)
    originals = (
        originals.distinct()
        .join(revisited, "refers_to_record")
        .withColumn("record_type", lit("revisit"))
    )
    resolved_cols = {
        name: coalesce(col("original")[name], name) for name in payload_cols
    }
    joined = lookup_join(records, originals, ["refers_to_record", "record_type"])
    return joined.withColumns(
        resolved_cols | {"refers_to": col("original.page_id")}
    ).drop("original")


def _repartition_work(df: DataFrame, *keys) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce rows that are small but expensive to process."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _resolve_filesystem(package: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        package if package.startswith("/") else quote(package, safe="/:@")
    )


@contextmanager
def _open_package(package: str) -> Iterator[BinaryIO]:
    filesystem, path = _resolve_filesystem(package)
    try:
        with io.BufferedReader(
            filesystem.open_input_file(path), READ_AHEAD_BYTES
        ) as file:
            yield file
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{package} is damaged: {error}") from error


def _decompress_if_gzip(stream: io.BufferedReader) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )


def _write_package(
    package: str, pages: Iterator[dict], now: datetime, archive_bytes: int
) -> None:
    """Write pages until the iterator is exhausted or the package is full."""
    filesystem, path = _resolve_filesystem(package)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        path, buffer_size=READ_AHEAD_BYTES
    ) as file, zipfile.ZipFile(file, "w") as zf:
        for archive_id, page in enumerate(islice(pages, ARCHIVES_PER_PACKAGE)):
            name = f"data-{archive_id}.warc.gz"
            with zf.open(f"archive/{name}", "w", force_zip64=True) as archive:
                index = sorted(
                    _write_archive(
                        archive, name, chain([page], pages), now, archive_bytes
                    )
                )
            zf.writestr(
                f"indexes/data-{archive_id}.cdxj", "".join(index), zipfile.ZIP_DEFLATED
            )
        resources = [
            {"path": member.filename, "bytes": member.file_size}
            for member in zf.infolist()
        ]
        zf.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )


def _write_archive(
    archive: BinaryIO, name: str, pages: Iterable[dict], now: datetime, max_bytes: int
) -> Iterator[str]:
    """Write each page as a separate gzip member and yield its index line, until the archive is full."""
    offset = 0
    date = f"{now:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{now:%Y%m%d%H%M%S}"
    for page in pages:
        uri = warc_records.target_uri(page["url"])
        record = warc_records.format_record(
            page["page_id"], uri, date, page["html"], page["refers_to"]
        )
        length = archive.write(gzip.compress(record, compresslevel=3, mtime=0))
        entry = {"url": uri, "filename": name, "offset": offset, "length": length}
        yield f"{uri.lower()} {timestamp} {json.dumps(entry)}\n"
        offset += length
        if offset >= max_bytes:
            return
