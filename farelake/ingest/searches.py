"""Extract searches and their valid prices from snapshots for price tracking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, transform

from farelake.functions.binding import with_column_once
from farelake.functions.numbers import parse_price
from farelake.functions.text import is_present
from farelake.ingest.offers import with_dates
from farelake.schemas import TRIP


def positive_prices() -> Column:
    """Parse a snapshot's offer prices, dropping unparseable and non-positive values."""
    return F.filter(transform("flights.price", parse_price), lambda price: price > 0)


def get_min_price_per_search(snapshots: DataFrame) -> DataFrame:
    """Return the minimum `price` for each distinct snapshot that has a trip, a `searched_at` and a valid price."""
    valid_snapshots = with_dates(
        snapshots.filter(is_present("origin") & is_present("destination"))
    )
    min_prices = with_column_once(
        valid_snapshots, "price", array_min(positive_prices())
    )
    searches = min_prices.select(
        "snapshot_id", *TRIP, col("search_date_with_hour").alias("searched_at"), "price"
    )
    return searches.dropna().distinct()
