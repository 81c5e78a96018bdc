"""Schema drift monitoring for landing documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    flatten,
    inline,
    lit,
    map_entries,
    struct,
    transform,
)

from farelake.functions.binding import with_column_once
from farelake.functions.json_text import json_type, parse_strict_json
from farelake.ingest.landing import filter_snapshot_files
from farelake.sources.tables import read_landing

JSON_OBJECT_SCHEMA = "map<string, variant>"


def _describe_keys(json_object: Column, scope: str) -> Column:
    def describe_entry(entry: Column) -> Column:
        value_type = json_type(entry["value"])
        return struct(
            lit(scope).alias("scope"),
            entry["key"].alias("field"),
            value_type.alias("json_type"),
        )

    return transform(map_entries(json_object), describe_entry)


def profile_json_keys(landing: DataFrame) -> DataFrame:
    """Return one row per key and JSON type found in documents or their offers. No predefined schema is needed."""
    documents = with_column_once(
        filter_snapshot_files(landing),
        "members",
        parse_strict_json("body").try_cast(JSON_OBJECT_SCHEMA),
    )
    offers = array_compact(
        col("members")["flights"].try_cast(f"array<{JSON_OBJECT_SCHEMA}>")
    )
    offer_keys = flatten(
        transform(offers, lambda offer: _describe_keys(offer, "offer"))
    )
    keys = concat(
        _describe_keys(col("members"), "document"), coalesce(offer_keys, array())
    )
    return (
        documents.select("file_id", "landed_at", inline(keys))
        .groupBy("scope", "field", "json_type")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("file_id").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def schema_drift_report(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report the keys and value types in landing documents, with counts and first- and last-seen timestamps."""
    return profile_json_keys(read_landing(spark, data_dir, landing_dir))
