"""Read CSV exports from earlier runs, handling inconsistent headers and corrupt files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from farelake.functions import csv_text
from farelake.functions.binding import with_column_once
from farelake.functions.text import is_blank
from farelake.operators.frames import ensure_parallelism
from farelake.operators.joins import lookup_join
from farelake.operators.ranking import last_per_group
from farelake.schemas import DOUBLE, FLIGHT_TABLE, LONG, with_fields
from farelake.scratch import materialize, output_folder
from farelake.sources.export_folders import read_exports
from farelake.sources.quoted_csv import read_quoted_csv, write_quoted_csv
from farelake.sources.tables import read_flights
from farelake.sources.versioned import VersionLog, save_table

# Read schema compatible with every export. The ID is a string to support both numeric IDs and hashes.
EXPORTED_FLIGHT = with_fields(FLIGHT_TABLE, price=DOUBLE)

CORE_COLUMNS = (
    "flight_id",
    "search_date",
    "flight_date",
    "origin",
    "destination",
    "duration",
    "price",
    "is_direct",
    "layover_duration",
    "airlines",
    "fare_class",
    "distance_km",
)

# Covers each type that a CSV round trip can corrupt: large integers, timestamps, floats, booleans and free text.
FRAGILE_COLUMNS = (
    "flight_id",
    "search_date_with_hour",
    "flight_date",
    "destination_city",
    "url",
    "duration",
    "price",
    "is_direct",
    "airlines",
    "fare_class",
    "destination_coordinates",
    "distance_km",
)


def split_csv_files(exports: DataFrame) -> DataFrame:
    """Split each '.csv' file into `records` of fields, including the header, and report any error in `damage`."""
    files = exports.filter(col("file_name").endswith(".csv"))
    files = with_column_once(files, "lines", csv_text.split_records("body"))
    files = with_column_once(
        files, "records", transform("lines", csv_text.split_fields)
    )
    field_counts = transform("records", size)
    error_reason = (
        when(col("body").isNull(), "the file could not be read")
        .when(size("lines") == 0, "the file has no record")
        .when(
            csv_text.ends_inside_quotes(try_element_at("lines", lit(-1))),
            "the file ends inside quotes",
        )
        .when(
            array_max(field_counts) > get(field_counts, 0),
            "a record has more fields than the header",
        )
    )
    record_count = (array_size("records") - 1).cast("bigint")
    return files.withColumns(
        {"damage": error_reason, "record_count": record_count}
    ).drop("lines")


def parse_csv_records(
    split_files: DataFrame, schema: StructType, *keep: str
) -> DataFrame:
    """Parse each record after the header into a row with `record_no` and the columns of `schema`.

    Columns are resolved by name against each file's header. Columns missing from a file or a short record
    are null; columns not in `schema` are kept as strings in the `other_columns` map.
    """
    header = transform(get("records", 0), csv_text.unquote)
    files = with_column_once(split_files, "header", header)

    def get_indices(names: Column) -> Column:
        return transform(
            names, lambda name: (array_position("header", name) - 1).cast("int")
        )

    def get_field(index: Column) -> Column:
        return csv_text.unquote(get("fields", index))

    known = lit(schema.names)
    extra = array_except("header", lit(schema.names))
    layout = struct(
        get_indices(known).alias("known"),
        extra.alias("names"),
        get_indices(extra).alias("others"),
    )
    records = (
        with_column_once(files, "layout", layout)
        .select(*keep, "layout", posexplode("records").alias("record_no", "fields"))
        .filter(col("record_no") > 0)
    )
    records = with_column_once(records, "cells", transform("layout.known", get_field))
    values = (
        csv_text.parse_value(col("cells")[i], f.dataType).alias(f.name)
        for i, f in enumerate(schema)
    )
    other_columns = map_from_arrays(
        "layout.names", transform("layout.others", get_field)
    )
    return records.select(
        *keep, "record_no", *values, other_columns.alias("other_columns")
    )


def describe_exports(exports: DataFrame) -> DataFrame:
    """Return one row per '.csv' export with its `table_name`, `record_count`, `damage` and `starts_blank` flag.

    `parts` lists the export's part files, each with its record offset in `earlier_records`. One corrupt part
    marks the whole export as corrupt.
    """
    export_key = ["export_id", "file_name", "written_at"]
    starts_blank = is_blank(substring_index("body", "\n", 1)).alias("starts_blank")
    parts = split_csv_files(exports).select(
        *export_key, "part", "record_count", "damage", starts_blank
    )
    record_offset = F.sum("record_count").over(
        Window.partitionBy(*export_key).orderBy("part")
    ) - col("record_count")
    grouped = parts.withColumn("earlier_records", record_offset).groupBy(*export_key)
    return grouped.agg(
        regexp_replace("file_name", r"\.csv\z", "").alias("table_name"),
        F.sum("record_count").alias("record_count"),
        F.min("damage").alias("damage"),
        bool_and("starts_blank").alias("starts_blank"),
        collect_list(struct("part", "earlier_records")).alias("parts"),
    )


def records_of(
    exports: DataFrame, chosen: DataFrame, schema: StructType, *keep: str
) -> DataFrame:
    """Parse the exports in `chosen`, a subset of `describe_exports`, numbering records consecutively across parts."""
    parts = chosen.select("export_id", "table_name", inline("parts"))
    split_files = split_csv_files(
        lookup_join(exports, parts, ["export_id", "part"], "inner")
    )
    records = parse_csv_records(split_files, schema, *keep, "earlier_records")
    return records.withColumn(
        "record_no", expr("int(earlier_records + record_no)")
    ).drop("earlier_records")


def row_counts(summaries: DataFrame) -> DataFrame:
    """Return the `row_count` of each valid export by `file_name`, plus a 'TOTAL' row."""
    counts = summaries.filter(col("damage").isNull()).select(
        "file_name", col("record_count").alias("row_count")
    )
    return counts.union(counts.agg(lit("TOTAL"), coalesce(F.sum("row_count"), lit(0))))


def read_exported_flights(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None,
    schema: StructType,
    *keep: str
) -> DataFrame:
    """Read the records of all valid exports, including `export_id` or `table_name` if listed in `keep`."""
    exports = ensure_parallelism(read_exports(spark, data_dir, csv_dir))
    return records_of(
        exports, describe_exports(exports).filter(col("damage").isNull()), schema, *keep
    )


def read_csv_exports(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Read every valid version of every CSV export into one typed flight table.

    By default, return the core columns with the numeric ID used by earlier runs. With `all_columns`, return
    all 33 columns with the ID as a string, plus any unknown columns.
    """
    if all_columns:
        return read_exported_flights(
            spark, data_dir, csv_dir, EXPORTED_FLIGHT, "export_id"
        )
    numeric_id_schema = with_fields(EXPORTED_FLIGHT, flight_id=LONG)
    schema = StructType([numeric_id_schema[name] for name in CORE_COLUMNS])
    return read_exported_flights(spark, data_dir, csv_dir, schema, "export_id").drop(
        "other_columns"
    )


def count_export_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Count the records in the latest version of each CSV export and append a 'TOTAL' row.

    Unreadable files are excluded and listed in the `unreadable_files` table.
    """
    exports = read_exports(spark, data_dir, csv_dir)
    latest_ids = last_per_group(
        exports.drop("body"), ["file_name"], ["written_at", "export_id"]
    ).select("export_id")
    latest = materialize(
        describe_exports(
            lookup_join(
                ensure_parallelism(exports), latest_ids, ["export_id"], "left_semi"
            )
        )
    )
    unreadable = latest.filter(col("damage").isNotNull()).select(
        "export_id", "file_name", "written_at", "damage"
    )
    save_table(unreadable, output_folder(spark, output_dir), "unreadable_files")
    return row_counts(latest)


def csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uncompressed: bool = False,
) -> DataFrame:
    """Export all stored flights as quoted CSV per folder, then read back the columns most prone to corruption.

    Values are preserved, except that missing-value markers and NaN become null and timestamps are truncated
    to seconds. The files are published as the current version of `flights_csv`, gzipped unless `uncompressed`.
    """
    flights = read_flights(spark, data_dir)
    version_log = VersionLog(spark, output_folder(spark, output_dir), "flights_csv")

    def write_export(path: str) -> None:
        write_quoted_csv(
            flights, path, flights.columns, col("folder"), compressed=not uncompressed
        )

    export_path = version_log.publish(write_export)
    restored = read_quoted_csv(spark, export_path, flights.schema, verbatim=["folder"])
    return restored.select("row_id", "folder", *FRAGILE_COLUMNS)
