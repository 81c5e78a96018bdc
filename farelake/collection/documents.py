"""Prune snapshot documents and rebuild them from flattened rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    element_at,
    exists,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from farelake.functions.binding import with_column_once
from farelake.functions.numbers import finite_or_null
from farelake.functions.text import NOT_FOUND, is_blank, is_present
from farelake.operators.frames import ensure_parallelism
from farelake.operators.ordering import in_key_ranges
from farelake.operators.ranking import last_per_group
from farelake.schemas import CLEAN_OFFER, OFFER, TEXT
from farelake.scratch import output_folder
from farelake.sources.json_documents import (
    mark_as_cleaned,
    read_documents,
    write_documents,
)
from farelake.sources.tables import read_flights, read_snapshots
from farelake.sources.versioned import VersionLog, save_table

# The collector sets the origin airport itself, so that field does not indicate that anything was scraped.
SCRAPED_TEXT_FIELDS = tuple(
    f.name for f in OFFER if f.dataType == TEXT and f.name != "origin_airport"
)


def is_non_empty_offer(offer: Column) -> Column:
    """Check whether any scraped text field or carrier name in the offer is neither blank nor 'N/A'."""

    def has_value(text: Column) -> Column:
        return ~is_blank(text) & (text != NOT_FOUND)

    has_carrier = coalesce(exists(offer["airlines"], has_value), lit(False))
    return (
        reduce(or_, (has_value(offer[name]) for name in SCRAPED_TEXT_FIELDS))
        | has_carrier
    )


def remove_empty_offers(snapshots: DataFrame) -> DataFrame:
    """Drop empty offers and any snapshots left empty. Add `kept_offers` (1-based positions) and `dropped` (count)."""
    positions = array_compact(
        transform("flights", lambda offer, i: when(is_non_empty_offer(offer), i + 1))
    )
    non_empty_snapshots = with_column_once(snapshots, "kept_offers", positions).filter(
        size("kept_offers") > 0
    )
    return non_empty_snapshots.withColumns(
        {
            "flights": transform(
                "kept_offers", lambda position: element_at("flights", position)
            ),
            "dropped": size("flights") - size("kept_offers"),
        }
    )


def nest_offers(flights: DataFrame) -> DataFrame:
    """Nest offers into one document per search, ordered by `row_id`, taking the city and URL from the first row.

    Each group contains the offers from a single fetch of a result page. The result is range-partitioned
    by destination and flight date, ready for writing.
    """
    has_dates = (
        col("flight_date").isNotNull() & col("search_date_with_hour").isNotNull()
    )
    valid_flights = flights.filter(
        is_present("origin") & is_present("destination") & has_dates
    )
    entry = struct("row_id", struct(*CLEAN_OFFER.names).alias("offer"))
    search_keys = ("destination", "flight_date", "origin", "search_date_with_hour")
    searches = (
        in_key_ranges(valid_flights, search_keys, flights.count())
        .withColumn("price", finite_or_null("price"))
        .groupBy(*search_keys)
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            min_by(struct("destination_city", "url"), "row_id").alias("first"),
        )
    )
    return searches.select(
        col("search_date_with_hour").cast("string").alias("search_date"),
        col("flight_date").cast("string"),
        "origin",
        "destination",
        "first.*",
        col("entries.offer").alias("flights"),
    )


def drop_empty_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove offers with no scraped values and report which offers remain in each snapshot.

    The remaining snapshots are deduplicated and written, still nested, to the `pruned_snapshots` table.
    """
    snapshots = read_snapshots(spark, data_dir)
    pruned = remove_empty_offers(ensure_parallelism(snapshots))
    deduplicated = last_per_group(
        pruned.select(*snapshots.columns), ["snapshot_id"], ["landed_at"]
    )
    save_table(deduplicated, output_folder(spark, output_dir), "pruned_snapshots")
    return pruned.select("snapshot_id", "kept_offers", "dropped").distinct()


def nest_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day_folders: bool = False,
    uncompressed: bool = False,
) -> DataFrame:
    """Rebuild snapshot documents from the stored flights, write them as JSON, and summarise the files.

    The files are published as the current version of `snapshots`; use `json_documents.read_documents` to
    read them by destination and flight date. They contain cleaned values, so the landing jobs reject them.
    Output is gzip-compressed unless `uncompressed` is set.
    """
    documents = nest_offers(read_flights(spark, data_dir))

    def write_snapshots(path: str) -> None:
        write_documents(
            documents, path, day_folders, compressed=not uncompressed, gathered=True
        )
        mark_as_cleaned(spark, path)

    published_path = VersionLog(
        spark, output_folder(spark, output_dir), "snapshots"
    ).publish(write_snapshots)
    return read_documents(spark, published_path, documents.schema).select(
        "origin",
        "destination",
        col("flight_date").cast("date"),
        col("search_date").cast("timestamp_ntz"),
        size("flights").cast("bigint").alias("offers"),
        col("flights.departure_time").alias("departure_times"),
        col("flights.airlines").alias("airlines"),
        col("flights.price").alias("prices"),
    )
