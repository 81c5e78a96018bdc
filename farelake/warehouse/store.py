"""The flight store: a versioned table that new offers are merged into.

It is filed by destination, and a merge rewrites only the buckets that hold the folders it changes.
Every change leaves the previous version in place as its backup; `VersionedTable.restore` brings it back.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from farelake.functions.identity import (
    KEY_DATES,
    KEY_TEXTS,
    flight_id,
    flight_key_parts,
)
from farelake.functions.text import is_present, null_if_missing
from farelake.ingest.flight_rows import build_flight_rows
from farelake.ingest.places import read_city_points
from farelake.operators.frames import conform_to_schema, ensure_parallelism
from farelake.operators.joins import Lookup, lookup_join
from farelake.operators.ordering import with_row_number
from farelake.operators.ranking import GroupSizes, last_per_group_in_ranges
from farelake.schemas import DOUBLE, INPUT_TABLES, LONG, TEXT, with_fields, types_of
from farelake.scratch import materialize, materialize_with_metric, output_folder
from farelake.session import run_concurrently
from farelake.sources.tables import flight_layout, read_flights, read_snapshots
from farelake.sources.versioned import Layout, Version, VersionedTable, save_table

log = logging.getLogger(__name__)

# The stored flight schema, widened for new rows: `document_id` identifies a new row's source document, and `batch`
# is the fingerprint of all offers that arrived for its folder in the same batch.
STORED_FLIGHT = with_fields(
    INPUT_TABLES["combined_flights"],
    flight_id=TEXT,
    price=DOUBLE,
    price_category=TEXT,
    batch=TEXT,
    document_id=LONG,
)
# New offers get row ids in this order, so deduplication keeps the offer that sorts last for each flight.
ARRIVAL_ORDER = ("landed_at", "document_id", "offer_no")


@dataclass(frozen=True)
class Batch:
    """A batch of cleaned new offers, with a per-folder summary in `folders`.

    Two batches have the same `label` exactly when they contain the same offers with the same values.
    """

    label: str
    rows: DataFrame
    folders: DataFrame


@dataclass(frozen=True)
class MergeResult:
    """The result of a committed merge: versions before and after, per-folder row counts and the `changed` folders."""

    backup: Version
    merged: Version
    report: DataFrame
    changed: DataFrame


def rewrite_store(store: VersionedTable, flights: DataFrame) -> Version:
    """Overwrite the store with `flights`, using its existing layout or the default flight layout."""
    return store.replace_partitions(flights, store.layout() or flight_layout())


def open_store(
    spark: SparkSession, data_dir: str, output_dir: str, for_merging: bool = False
) -> VersionedTable:
    """Open the `combined_flights` store in `output_dir`, initializing it from `data_dir` if it is new.

    A new store is a plain copy. Bucketing by destination is deferred to the first change, which moves the rows anyway.
    """
    store = VersionedTable(spark, output_dir, "combined_flights")
    is_new = store.current() is None
    flights = read_flights(spark, data_dir) if is_new else store.read()
    must_widen_schema = (
        for_merging
        and not types_of(STORED_FLIGHT).items() <= types_of(flights.schema).items()
    )
    flights = (
        conform_to_schema(flights, STORED_FLIGHT) if must_widen_schema else flights
    )
    if must_widen_schema and store.layout():
        rewrite_store(store, flights)
    elif must_widen_schema or is_new:
        store.replace(flights)
    return store


def prepare_batch(documents: DataFrame, city_points: DataFrame) -> Batch:
    """Build a batch of offers from snapshots with `document_id`, `folder` and `landed_at` columns."""
    offers = build_flight_rows(documents, city_points, ["document_id", "landed_at"])
    required_columns = {*STORED_FLIGHT.names, *ARRIVAL_ORDER}
    offers = materialize(
        offers.select(*(name for name in offers.columns if name in required_columns))
    )
    folder_stats = offers.groupBy("folder").agg(
        count("*").alias("new_rows"),
        count_distinct("flight_id").alias("new_flights"),
        _fingerprint(offers.columns).alias("batch"),
    )
    folder_stats, fingerprint = materialize_with_metric(
        folder_stats, _fingerprint(["batch"])
    )
    return Batch(f"batch-{fingerprint}", offers, folder_stats)


def merge_batch(store: VersionedTable, batch: Batch) -> MergeResult:
    """Upsert a batch into the store, unless it has already been merged.

    A folder is skipped if it has no new offers, or if they match its last merged batch and it has no duplicate flights.
    """
    merged_version = store.labelled(batch.label)
    backup = (
        store.version(merged_version.number - 1) if merged_version else store.current()
    )
    layout = store.layout(backup) or flight_layout()
    daily_counts = materialize(
        _count_rows_by_search_day(store.read(backup), batch.rows)
    )
    folder_stats = _summarize_stored_folders(
        daily_counts.filter(~col("is_new")), layout
    ).join(batch.folders, "folder", "full")
    is_replay = col("last.batch").eqNullSafe(col("batch")) & (
        col("last.rows") == col("new_flights")
    )
    folder_stats = folder_stats.fillna(0, ["stored_rows", "new_rows"]).withColumn(
        "changes", (col("new_rows") > 0) & ~is_replay
    )
    folder_stats, max_row_id = materialize_with_metric(
        folder_stats, F.max("last.row_id")
    )
    changed_folders = Lookup(
        folder_stats.filter("changes").select("folder", "batch"), ["folder"]
    )
    new_rows = changed_folders.attach(batch.rows, "inner")
    changed_daily_counts = changed_folders.attach(daily_counts, "left_semi")
    stored_buckets = (
        folder_stats.select(explode("buckets"), "changes").distinct().collect()
    )
    affected_buckets = layout.partitions_of(changed_daily_counts.filter("is_new")) | {
        bucket for bucket, is_changed in stored_buckets if is_changed
    }

    if merged_version is None:
        log.info(
            "Merging %s; version %d of %s is the backup.",
            batch.label,
            backup.number,
            store.root,
        )
        # Drop flight ids before numbering the rows: they do not compress, and the merge regenerates them.
        numbered = with_row_number(
            new_rows.drop("flight_id"), ARRIVAL_ORDER, "row_id", (max_row_id or 0) + 1
        )
        stored_rows = store.read(backup, partitions=affected_buckets).select(
            *STORED_FLIGHT.names
        )
        shared_folders = folder_stats.filter(
            col("changes") & (col("stored_rows") > 0)
        ).select("folder")
        merged_rows = merge_rows(
            stored_rows,
            conform_to_schema(numbered, STORED_FLIGHT),
            shared_folders,
            layout,
            _estimate_flight_group_sizes(changed_daily_counts),
        )
        mixed_bucket_rows = store.read(
            backup,
            partitions=affected_buckets
            & {bucket for bucket, is_changed in stored_buckets if not is_changed},
        )
        unchanged_rows = layout.gather(
            changed_folders.attach(
                mixed_bucket_rows.select(*STORED_FLIGHT.names), "left_anti"
            )
        )
        merged_version = store.replace_partitions(
            merged_rows.unionByName(unchanged_rows),
            layout,
            affected_buckets,
            batch.label,
            gathered=True,
        )

    merged_counts = (
        store.read(merged_version, partitions=affected_buckets)
        .groupBy("folder")
        .count()
    )
    report = folder_stats.join(merged_counts, "folder", "left").select(
        "folder",
        "stored_rows",
        "new_rows",
        when(col("changes"), col("count"))
        .otherwise(col("stored_rows"))
        .alias("merged_rows"),
        lit(backup.number).alias("backup_version"),
    )
    return MergeResult(
        backup, merged_version, report, changed_folders.rows.select("folder")
    )


def _fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that hashes all values of `columns` to a string, independent of row order."""
    hashes = xxhash64(*columns, *map(isnull, columns)).cast("decimal(38, 0)")
    return coalesce(F.abs(F.sum(hashes)), lit(0)).cast("string")


def _count_rows_by_search_day(stored_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Count stored and new `rows` per folder, destination and search day. Merge planning needs only these counts."""
    group_keys = ["folder", "destination", "search_date"]
    stored_rows = stored_rows.select(
        *group_keys, "batch", "row_id", lit(False).alias("is_new")
    )
    combined = stored_rows.unionByName(
        new_rows.select(*group_keys, lit(True).alias("is_new")),
        allowMissingColumns=True,
    )
    return combined.groupBy(*group_keys, "batch", "is_new").agg(
        count("*").alias("rows"), F.max("row_id").alias("row_id")
    )


def _estimate_flight_group_sizes(daily_counts: DataFrame) -> GroupSizes:
    """Return the total rows to merge and an upper bound on rows per flight: the largest count per folder and day."""
    sizes = daily_counts.groupBy("folder", "search_date").agg(
        F.sum("rows").alias("rows")
    )
    total_rows, max_group_size = sizes.agg(F.sum("rows"), F.max("rows")).first()
    return GroupSizes(total_rows or 0, max_group_size or 0)


def _summarize_stored_folders(daily_counts: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate `_count_rows_by_search_day` output into each folder's `stored_rows`, `buckets` and `last` batch."""
    batch_stats = daily_counts.groupBy("folder", "batch").agg(
        F.sum("rows").alias("rows"),
        F.max("row_id").alias("row_id"),
        collect_set(expr(layout.partition)).alias("buckets"),
    )
    return batch_stats.groupBy("folder").agg(
        F.sum("rows").alias("stored_rows"),
        array_distinct(flatten(collect_set("buckets"))).alias("buckets"),
        F.max(struct("row_id", "batch", "rows")).alias("last"),
    )


def merge_rows(
    stored_rows: DataFrame,
    new_rows: DataFrame,
    shared_folders: DataFrame,
    layout: Layout,
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return the merged rows of every folder that has new rows, clustered for the store's `layout`.

    `shared_folders` have both stored and new rows. They are deduplicated to the highest `row_id` per
    flight, and `flight_id` is regenerated. A folder's initial load is not deduplicated.
    """
    shared_lookup = Lookup(
        shared_folders.withColumn("is_shared", lit(True)), ["folder"]
    )
    combined = shared_lookup.attach(stored_rows, "inner").unionByName(
        shared_lookup.attach(new_rows)
    )
    initial_load_key = when(col("is_shared").isNull(), col("row_id"))
    latest = last_per_group_in_ranges(
        combined,
        [*_build_dedup_key(layout), initial_load_key],
        "row_id",
        "rivals",
        group_sizes,
    )
    return latest.withColumn("flight_id", flight_id()).drop("is_shared", "rivals")


def _build_dedup_key(layout: Layout) -> list[Column]:
    """Build the per-folder flight key, with the bucket first so one shuffle both deduplicates and clusters rows.

    Missing destinations get a null bucket: their placeholders are stored in different buckets but must still match.
    """
    key_parts = flight_key_parts()
    bucket = when(is_present("destination"), expr(layout.partition))
    return [bucket, key_parts.pop("destination"), col("folder"), *key_parts.values()]


def deduplicate_flights(flights: DataFrame, layout: Layout) -> DataFrame:
    """Return the latest row per flight and folder, with the number of dropped duplicates in `superseded`.

    The output is clustered for the store's `layout`.
    """
    latest = last_per_group_in_ranges(
        flights.drop("superseded"), _build_dedup_key(layout), "row_id", "superseded"
    )
    return latest.withColumn("superseded", col("superseded") - 1)


def merge_into_combined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the collected snapshots into the flight store, keeping the latest row for each flight.

    Writes the `combined_flights` store and a `merge_report` with each folder's row counts before and after,
    and returns the merged flights. `is_new` flags rows added by this merge; `source_id` is the snapshot id
    for those rows and the `row_id` for all others.
    """
    output_dir = output_folder(spark, output_dir)
    documents = ensure_parallelism(read_snapshots(spark, data_dir)).withColumnRenamed(
        "snapshot_id", "document_id"
    )
    store, batch = run_concurrently(
        spark,
        lambda: open_store(spark, data_dir, output_dir, for_merging=True),
        lambda: prepare_batch(documents, read_city_points(spark, data_dir)),
    )
    merge_result = merge_batch(store, batch)
    save_table(merge_result.report, output_dir, "merge_report")

    is_new = col("new_rows").isNotNull()
    return lookup_join(
        store.read(merge_result.merged), batch.folders, ["folder", "batch"]
    ).select(
        "folder",
        *KEY_DATES,
        *(null_if_missing(name).alias(name) for name in KEY_TEXTS),
        "price",
        is_new.alias("is_new"),
        when(is_new, col("document_id")).otherwise(col("row_id")).alias("source_id"),
    )


def dedupe_with_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the flight store, keeping the previous version as a restorable backup."""
    store = open_store(spark, data_dir, output_folder(spark, output_dir))
    backup = store.current()
    log.info(
        "Version %d of %s, from %s, is the backup.",
        backup.number,
        store.root,
        backup.committed_at,
    )
    layout = store.layout(backup) or flight_layout()
    deduplicated_version = store.replace_partitions(
        deduplicate_flights(store.read(backup), layout), layout, gathered=True
    )
    return store.read(deduplicated_version).select(
        "row_id", "folder", "airlines", "price", "superseded"
    )
