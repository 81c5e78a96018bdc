"""Versioned outputs with atomic commits and full history.

Spark's overwrite mode deletes before it writes, so an interrupted job leaves a partial table. Here every
change is staged in a new folder and becomes visible only when a small, numbered manifest references it.
Nothing is overwritten or deleted, so each earlier version is a timestamped, zero-copy backup.

A write may carry a label, which acts as an idempotency key: repeating a labelled write is a no-op, so
restarts and replayed micro-batches are safe. Each output supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from farelake.operators.frames import create_local_df, union_all
from farelake.operators.joins import join_on_keys
from farelake.sources import files

# Reads slow down as a version accumulates folders; at this threshold, the small ones are compacted.
MAX_FOLDERS = 12

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Version:
    """Metadata for one committed version of an output.

    `folders` lists its data folders, oldest first. `undone` lists the earlier versions rolled back by a restore.
    """

    number: int
    label: str
    committed_at: str
    folders: list[str]
    details: dict
    undone: list[int]


@dataclass(frozen=True)
class Layout:
    """Storage layout: rows are partitioned by the SQL expression `partition` and sorted by `order` within each file.

    The expression must return a non-null, low-cardinality integer, such as a bucket or day number.
    """

    partition: str
    order: tuple[str, ...]

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of `rows`."""
        return set(rows.agg(collect_set(expr(self.partition))).first()[0])

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` by partition value. Skewed partitions are split across several tasks."""
        return (
            rows.withColumn("part", expr(self.partition))
            .hint("rebalance", "part")
            .drop("part")
        )


class VersionLog:
    """Commit log for one output, independent of its file format."""

    def __init__(self, spark: SparkSession, *path: str):
        self.spark = spark
        self.root = files.join(*path)
        self._log_folder = files.join(self.root, "_versions")

    def current(self) -> Version | None:
        """Return the latest version, or None if nothing has been committed."""
        return self._load("*.json")

    def version(self, number: int) -> Version:
        """Return the version with the given number."""
        version = self._load(f"{number:010d}.*.json")
        if version is None:
            raise FileNotFoundError(f"{self.root} has no version {number}.")
        return version

    def labelled(self, label: str | None) -> Version | None:
        """Return the version committed with `label`, or None if there is none or it was rolled back."""
        version = self._load(f"*.{label}.json") if label else None
        return (
            version if version and version.number not in self.current().undone else None
        )

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        latest = self.current()
        return (
            [self.version(number) for number in range(1, latest.number + 1)]
            if latest
            else []
        )

    def location(self, version: Version | None = None) -> str:
        """Return the path of the newest folder in `version`, which defaults to the current version."""
        return files.join(self.root, self._or_current(version).folders[-1])

    def publish(
        self,
        write_fn: Callable[[str], object],
        label: str | None = None,
        incremental: bool = False,
    ) -> str:
        """Commit a new folder written by `write_fn` and return its path. It replaces the rest unless `incremental`."""
        if committed := self.labelled(label):
            return self.location(committed)
        base, folder = self.current(), _new_folder_name()
        write_fn(files.join(self.root, folder))
        return self.location(
            self._commit(
                base, [*base.folders, folder] if incremental else [folder], label, {}
            )
        )

    def restore(self, number: int) -> Version:
        """Roll back to an earlier version by committing it as a new version."""
        target = self.version(number)
        base = self.current()
        rolled_back = [*target.undone, *range(number + 1, base.number + 1)]
        return self._commit(
            base, target.folders, f"restore-{number}", target.details, rolled_back
        )

    def _or_current(self, version: Version | None) -> Version:
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.root}.")
        return version

    def _load(self, pattern: str) -> Version | None:
        path = files.last_match(self.spark, self._log_folder, pattern)
        return (
            Version(**json.loads(files.read_text(self.spark, path))) if path else None
        )

    def _commit(
        self,
        base: Version | None,
        folders: list[str],
        label: str | None,
        details: dict,
        rolled_back: list[int] | None = None,
    ) -> Version:
        label = label or "change"
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if self.current() != base:
            raise RuntimeError(
                f"Another writer changed {self.root}; nothing was committed."
            )
        number = base.number + 1 if base else 1
        if rolled_back is None:
            rolled_back = base.undone if base else []
        version = Version(
            number, label, datetime.now(UTC).isoformat(), folders, details, rolled_back
        )
        path = files.join(self._log_folder, f"{number:010d}.{label}.json")
        files.create_text(self.spark, path, json.dumps(asdict(version)))
        return version


class VersionedTable(VersionLog):
    """A versioned Parquet table.

    Each folder stores its data in `rows`. `replace_keys` also writes `keys`, tombstones that mask matching rows
    in older folders (merge-on-read), so only changed data is written. For tables that are read by partition, use
    `replace_partitions` instead: readers then scan only the partitions they need and no superseded rows.

    The `replace*` methods accept an optional `check` callback, which validates the staged rows before they
    become visible and can abort the commit by raising.
    """

    def layout(self, version: Version | None = None) -> Layout | None:
        """Return the layout of `version` (default: current), or None if it has none."""
        version = version or self.current()
        layout_spec = version and version.details.get("layout")
        return Layout(layout_spec[0], tuple(layout_spec[1:])) if layout_spec else None

    def read(
        self,
        version: Version | None = None,
        where: Column | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table at `version` (default: current). `where` may reference only key columns.

        `partitions` prunes the scan if the table has a layout, and is ignored otherwise.
        """
        version = self._or_current(version)
        if "layout" in version.details:
            rows = self._read_partitions(version, partitions)
            return rows if where is None else rows.filter(where)
        rows = self._scan(version, "rows", "_written_in", where)
        if not version.details["replacing"]:
            return rows.drop("_written_in")
        tombstones = self._scan(version, "keys", "_replaced_in", where)
        is_superseded = col("_written_in") < col("_replaced_in")
        return join_on_keys(
            rows, tombstones, version.details["key"], "left_anti", is_superseded
        ).drop("_written_in")

    def replace(
        self, rows: DataFrame, label: str | None = None, check: Check | None = None
    ) -> Version:
        """Replace the entire table with `rows`."""
        if committed := self.labelled(label):
            return committed
        base = self.current()
        details = {"schema": rows.schema.jsonValue(), "key": [], "replacing": []}
        return self._commit(base, [self._stage(rows, check)], label, details)

    def replace_partitions(
        self,
        rows: DataFrame,
        layout: Layout,
        partitions: Collection[int] | None = None,
        label: str | None = None,
        check: Check | None = None,
        gathered: bool = False,
    ) -> Version:
        """Replace the data returned by `read(partitions=partitions)` with `rows`. Defaults to the entire table.

        Set `gathered` to skip the shuffle if `rows` is already clustered so that each task holds few partitions.
        """
        if committed := self.labelled(label):
            return committed
        base = self.current()
        folder = _new_folder_name()
        retained = {}
        if partitions is not None and (current_layout := self.layout(base)):
            if current_layout != layout:
                raise ValueError(
                    f"{self.root} has the layout {current_layout}, not {layout}."
                )
            retained = {
                name: data_dir
                for name, data_dir in base.details["partitions"].items()
                if int(name) not in partitions
            }

        path = files.join(self.root, folder, "rows")
        partitioned_df = (rows if gathered else layout.gather(rows)).withColumn(
            "part", expr(layout.partition)
        )
        writer = partitioned_df.sortWithinPartitions("part", *layout.order).write
        writer.partitionBy("part").parquet(path, compression=self._codec())
        written = {
            name.removeprefix("part="): folder
            for name in files.matching_names(self.spark, path, "part=*")
        }
        if conflicts := written.keys() & retained.keys():
            raise ValueError(
                f"Rows belong in the partitions {sorted(conflicts)}, which were not to be replaced."
            )
        if check:
            check(self._read_part(folder, "rows", rows.schema).select(*rows.columns))
        partition_metadata = {
            "layout": [layout.partition, *layout.order],
            "partitions": retained | written,
        }
        folders = [*sorted(set(retained.values())), folder]
        return self._commit(
            base,
            folders,
            label,
            {"schema": rows.schema.jsonValue()} | partition_metadata,
        )

    def append(self, rows: DataFrame, label: str | None = None) -> Version:
        """Append `rows` to the table."""
        if committed := self.labelled(label):
            return committed
        base = self._compacted()
        if base is None:
            return self.replace(rows, label)
        return self._commit(
            base, [*base.folders, self._stage(rows)], label, base.details
        )

    def replace_keys(
        self,
        rows: DataFrame,
        key: Sequence[str],
        keys: DataFrame | None = None,
        label: str | None = None,
        check: Check | None = None,
    ) -> Version:
        """Upsert `rows` on the `key` columns, replacing all rows of the affected keys and leaving the rest untouched.

        The affected keys come from `keys` if given, otherwise from `rows`. A key with no new rows is deleted.
        """
        if committed := self.labelled(label):
            return committed
        base = self._compacted()
        if base is None:
            return self.replace(rows, label, check)
        if base.details["key"] not in ([], list(key)):
            raise ValueError(
                f"{self.root} is keyed by {base.details['key']}, not by {list(key)}."
            )
        folder = self._stage(rows, check)
        keys = self._read_part(folder, "rows", rows.schema) if keys is None else keys
        self._write_part(folder, "keys", keys.select(*key).distinct())
        tombstone_folders = [*base.details["replacing"], folder]
        details = {
            "schema": rows.schema.jsonValue(),
            "key": list(key),
            "replacing": tombstone_folders,
        }
        return self._commit(base, [*base.folders, folder], label, details)

    def _stage(self, rows: DataFrame, check: Check | None = None) -> str:
        folder = _new_folder_name()
        self._write_part(folder, "rows", rows)
        if check:
            check(self._read_part(folder, "rows", rows.schema))
        return folder

    def _write_part(self, folder: str, subfolder: str, rows: DataFrame) -> None:
        rows.write.parquet(
            files.join(self.root, folder, subfolder), compression=self._codec()
        )

    def _codec(self) -> str:
        """Return the session's Parquet codec if set, otherwise zstd to save space, since every version is retained."""
        return (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )

    def _read_part(self, folder: str, subfolder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.join(self.root, folder, subfolder)
        )

    def _read_partitions(
        self, version: Version, partitions: Collection[int] | None
    ) -> DataFrame:
        schema = StructType.fromJson(version.details["schema"])
        paths = [
            files.join(self.root, folder, "rows", f"part={name}")
            for name, folder in version.details["partitions"].items()
            if partitions is None or int(name) in partitions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema.toDDL())
        )

    def _scan(
        self,
        version: Version,
        subfolder: str,
        index_col: str,
        where: Column | None = None,
    ) -> DataFrame:
        """Union the `rows` or `keys` subfolders of a version, adding each folder's index as `index_col`."""
        schema, folders = (
            StructType.fromJson(version.details["schema"]),
            version.folders,
        )
        if subfolder == "keys":
            schema = StructType([schema[name] for name in version.details["key"]])
            folders = version.details["replacing"]
        combined_df = union_all(
            self._read_part(folder, subfolder, schema).withColumn(
                index_col, lit(version.folders.index(folder))
            )
            for folder in folders
        )
        return combined_df if where is None else combined_df.filter(where)

    def _compacted(self) -> Version | None:
        """Return the current version, first compacting its newest folders if it has reached `MAX_FOLDERS`.

        Compaction starts at the first folder no larger than all later ones combined, falling back to the
        last two. This avoids rewriting a large table for a few small changes.
        """
        base = self.current()
        if self.layout(base):
            raise ValueError(
                f"{self.root} has a layout; change it with replace_partitions."
            )
        if base is None or len(base.folders) < MAX_FOLDERS:
            return base
        sizes = [
            files.size_in_bytes(self.spark, files.join(self.root, folder))
            for folder in base.folders
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        older = _restrict_to_folders(base, base.folders[:start])
        newer = _restrict_to_folders(base, base.folders[start:])
        folder = self._stage(self.read(newer))
        tombstone_folders = older.details["replacing"]
        if older.folders and newer.details["replacing"]:
            self._write_part(
                folder, "keys", self._scan(newer, "keys", "_in").drop("_in").distinct()
            )
            tombstone_folders = [*tombstone_folders, folder]
        return self._commit(
            base,
            [*older.folders, folder],
            "compact",
            base.details | {"replacing": tombstone_folders},
        )


def save_table(rows: DataFrame, *path: str) -> DataFrame:
    """Replace the versioned table at `path` by `rows`, and return the stored rows."""
    table = VersionedTable(rows.sparkSession, *path)
    return table.read(table.replace(rows))


def _restrict_to_folders(version: Version, folders: list[str]) -> Version:
    tombstone_folders = [
        folder for folder in version.details["replacing"] if folder in folders
    ]
    return replace(
        version,
        folders=folders,
        details=version.details | {"replacing": tombstone_folders},
    )


def _new_folder_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
