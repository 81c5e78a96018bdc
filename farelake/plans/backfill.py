"""Pipeline that backfills the fare history from the full archive of fetched pages, e.g. after a parser fix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from farelake.collection.frontier import select_watched_destinations
from farelake.collection.pages import SEARCH_KEYS
from farelake.functions.text import fill_not_found
from farelake.ingest.flight_rows import build_flight_rows
from farelake.ingest.places import read_city_points
from farelake.operators.frames import ensure_parallelism
from farelake.operators.joins import lookup_join
from farelake.plans.collect import as_documents, parse_pages
from farelake.scratch import materialize, output_folder
from farelake.sources.json_documents import read_documents, write_documents
from farelake.sources.tables import read_table
from farelake.sources.versioned import VersionLog, save_table

RESULT_COLUMNS = (
    "search_date_with_hour",
    "flight_date",
    "destination",
    "destination_city",
    "raw_arrival_time",
    "departure_time",
    "arrival_time",
    "duration",
    "price",
    "is_direct",
    "checked_baggage",
    "layover_airport",
    "layover_duration",
    "airlines",
    "flight_connection_company",
    "fare_class",
    "distance_km",
    "price_category",
)


def backfill_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert every usable page to a snapshot document, then build cleaned flight rows from the documents.

    Includes repeated fetches and searches that have already landed. Writes the documents to `backfilled_snapshots`,
    which the landing jobs can read, the flight table to `backfilled_flights`, and unusable pages with their
    outcome to `pages_left_out`. A rerun overwrites all three. Returns the main fields of each offer card.
    """
    output_dir = output_folder(spark, output_dir)
    is_usable = col("outcome") == "ok"
    cities = select_watched_destinations(read_table(spark, data_dir, "destinations"))
    pages = lookup_join(
        ensure_parallelism(read_table(spark, data_dir, "result_pages")),
        cities,
        ["destination"],
    )
    pages = materialize(
        parse_pages(
            pages.withColumn("destination_city", fill_not_found("destination_city"))
        )
    )
    save_table(
        pages.filter(~is_usable).select("page_id", *SEARCH_KEYS, "outcome"),
        output_dir,
        "pages_left_out",
    )

    documents = as_documents(pages.filter(is_usable), "page_id")
    snapshot_log = VersionLog(spark, output_dir, "backfilled_snapshots")
    snapshot_dir = snapshot_log.publish(lambda path: write_documents(documents, path))
    offers = transform(
        "flights",
        lambda offer: offer.withField("raw_arrival_time", offer["arrival_time"]),
    )
    snapshots = read_documents(spark, snapshot_dir, documents.schema)
    snapshots = snapshots.withColumns({"folder": col("destination"), "flights": offers})
    rows = build_flight_rows(
        snapshots, read_city_points(spark, data_dir), ["page_id", "raw_arrival_time"]
    )
    flights = save_table(
        rows.withColumn("price", col("price").cast("float")),
        output_dir,
        "backfilled_flights",
    )
    return flights.select("page_id", col("offer_no").alias("card_no"), *RESULT_COLUMNS)
