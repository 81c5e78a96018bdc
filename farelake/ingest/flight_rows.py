"""End-to-end transformation of snapshot documents into flight table rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farelake.functions.identity import flight_id
from farelake.ingest import offers
from farelake.ingest.places import with_distance_from_home
from farelake.ingest.terciles import with_price_category
from farelake.schemas import FLIGHT_TABLE


def with_derived_columns(rows: DataFrame) -> DataFrame:
    """Add the seven flight table columns derived from each cleaned row's own values."""
    return (
        rows.transform(offers.with_lead_time)
        .transform(offers.with_timetable)
        .transform(offers.with_trip_length)
    )


def build_flight_rows(
    documents: DataFrame, geocoded_cities: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Build one row per offer with `passthrough_cols`, `offer_no`, `folder` and the 33 flight columns.

    `geocoded_cities` comes from `places.geocode_cities`. Prices remain doubles. Only the price counts used for
    the terciles are shuffled, never the offers; computing those counts scans `documents` a second time.
    """
    return (
        documents.transform(with_distance_from_home, geocoded_cities)
        .transform(offers.clean_offers)
        .transform(with_price_category)
        .transform(with_derived_columns)
        .withColumn("flight_id", flight_id())
        .select(*passthrough_cols, "offer_no", "folder", *FLIGHT_TABLE.names)
    )
