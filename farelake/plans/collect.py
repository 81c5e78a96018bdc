"""Pipeline that parses fetched result pages into snapshot documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, transform, when

from farelake.collection.cards import CARD_CLASS, extract_cards, offer_of
from farelake.collection.frontier import (
    get_landed_searches,
    select_watched_destinations,
)
from farelake.collection.pages import SEARCH_KEYS, classify_fetch_outcome
from farelake.functions.binding import with_column_once
from farelake.functions.markup import has_element, strip_invisible
from farelake.home import HOME_ORIGIN
from farelake.operators.frames import ensure_parallelism
from farelake.operators.joins import lookup_join
from farelake.operators.ranking import top_per_group
from farelake.scratch import materialize, output_folder
from farelake.sources import files
from farelake.sources.json_documents import (
    has_documents,
    read_documents,
    write_documents,
)
from farelake.sources.tables import read_landing, read_table
from farelake.sources.versioned import save_table


def filter_pending_pages(
    pages: DataFrame, destinations: DataFrame, completed: DataFrame
) -> DataFrame:
    """Return the pages for watched destinations with their city added, excluding `completed` searches."""
    watched = (
        pages.select(*SEARCH_KEYS)
        .distinct()
        .join(select_watched_destinations(destinations), "destination")
    )
    return lookup_join(
        ensure_parallelism(pages),
        watched.join(completed, list(SEARCH_KEYS), "left_anti"),
        SEARCH_KEYS,
        "inner",
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with its fetch `outcome` and, for usable pages, the parsed `flights`."""
    cleaned = with_column_once(pages, "shown", strip_invisible("html"))
    classified = with_column_once(
        cleaned,
        "outcome",
        classify_fetch_outcome(has_element("shown", "div", CARD_CLASS)),
    )
    offers = when(
        col("outcome") == "ok", transform(extract_cards(col("shown")), offer_of)
    )
    return classified.withColumn("flights", offers).drop("html", "shown")


def select_best_pages(pages: DataFrame) -> DataFrame:
    """Return each search's earliest usable page with its `flights`, or its earliest page if none is usable.

    Pages are parsed before ranking to avoid shuffling raw HTML.
    """
    is_usable = col("outcome") == "ok"
    return top_per_group(
        parse_pages(pages),
        SEARCH_KEYS,
        [is_usable.desc(), "fetched_at", "page_id"],
        1,
        "rank",
    ).drop("rank")


def as_documents(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert parsed pages to the landing file schema."""
    return pages.select(
        *extra_cols,
        substring_index(col("fetched_at").cast("string"), ".", 1).alias("search_date"),
        col("flight_date").cast("string"),
        lit(HOME_ORIGIN).alias("origin"),
        "destination",
        "destination_city",
        "url",
        "flights",
    )


def collect_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    day_folders: bool = False,
) -> DataFrame:
    """Write one JSON snapshot per destination and flight date from the fetched pages.

    Skips searches that have already landed or that a previous or interrupted run wrote to `snapshots`.
    Searches without a usable page are listed in `uncollected_searches`. Returns all documents in
    `snapshots`, with the displayed prices of their offers.
    """
    output_dir = output_folder(spark, output_dir)
    snapshot_dir = files.join(output_dir, "snapshots")
    completed = get_landed_searches(read_landing(spark, data_dir, landing_dir))
    if has_documents(spark, snapshot_dir):
        existing = read_documents(spark, snapshot_dir).select(
            "destination", col("flight_date").cast("date")
        )
        completed = completed.unionByName(existing)

    pages, destinations = (
        read_table(spark, data_dir, name) for name in ("result_pages", "destinations")
    )
    best_pages = materialize(
        select_best_pages(filter_pending_pages(pages, destinations, completed))
    )
    is_usable = col("outcome") == "ok"
    write_documents(
        as_documents(best_pages.filter(is_usable)), snapshot_dir, day_folders
    )
    save_table(
        best_pages.filter(~is_usable).select(*SEARCH_KEYS, "url", "outcome"),
        output_dir,
        "uncollected_searches",
    )

    prices = col("flights.price").alias("prices")
    return read_documents(spark, snapshot_dir).select(
        *SEARCH_KEYS, "search_date", "origin", "destination_city", "url", prices
    )
