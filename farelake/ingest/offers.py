"""Flatten snapshots and parse the display text of their offers into typed values.

Each step is a `DataFrame -> DataFrame` projection without a shuffle, so chained steps run in a single stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode

from farelake.functions import identity, schedule
from farelake.functions.dates import lead_days, parse_day, parse_timestamp, weekday_name
from farelake.functions.numbers import parse_price
from farelake.functions.text import fill_not_found, parse_flag
from farelake.operators.frames import ensure_parallelism
from farelake.sources.tables import read_snapshots

SEARCH_TEXT_FIELDS = ("origin", "destination", "destination_city", "url")
OFFER_TEXT_FIELDS = (
    "origin_airport",
    "destination_airport",
    "checked_baggage",
    "hand_baggage",
    "layover_airport",
    "fare_class",
)
OFFER_KEYS = ("snapshot_id", "offer_no")


def explode_offers(documents: DataFrame) -> DataFrame:
    """Explode to one row per offer, with its fields as columns. Null offers are dropped, leaving `offer_no` gaps."""
    snapshot_cols = [name for name in documents.columns if name != "flights"]
    return (
        documents.select(
            *snapshot_cols, posexplode("flights").alias("position", "offer")
        )
        .filter(col("offer").isNotNull())
        .select(*snapshot_cols, (col("position") + 1).alias("offer_no"), "offer.*")
        .withColumn("is_direct", parse_flag("is_direct"))
    )


def with_dates(documents: DataFrame) -> DataFrame:
    """Parse the search and flight dates and add `search_date_with_hour`. Cheapest before exploding the offers."""
    return documents.withColumns(
        {
            "search_date_with_hour": parse_timestamp("search_date"),
            "search_date": parse_day("search_date"),
            "flight_date": parse_day("flight_date"),
        }
    )


def with_labels(offers: DataFrame) -> DataFrame:
    """Fill null labels with 'N/A' and extract the main and connecting carriers from `airlines`."""
    carriers = {
        "airlines": fill_not_found(get("airlines", 0)),
        "flight_connection_company": fill_not_found(get("airlines", 1)),
    }
    return offers.withColumns(
        {name: fill_not_found(name) for name in SEARCH_TEXT_FIELDS + OFFER_TEXT_FIELDS}
        | carriers
    )


def with_price(offers: DataFrame) -> DataFrame:
    """Parse `price` into an amount in euros."""
    return offers.withColumn("price", parse_price("price"))


def with_minutes(offers: DataFrame) -> DataFrame:
    """Parse `duration` and `layover_duration` into minutes."""
    return offers.withColumns(
        {
            name: schedule.parse_minutes(name)
            for name in ("duration", "layover_duration")
        }
    )


def with_times(offers: DataFrame) -> DataFrame:
    """Split the `departure_time` range into departure and arrival times; the raw `arrival_time` is unreliable."""
    departure, arrival = schedule.split_time_range("departure_time")
    return offers.withColumns({"departure_time": departure, "arrival_time": arrival})


def clean_offers(documents: DataFrame) -> DataFrame:
    """Return one row per offer, with parsed dates, price, durations and times, and null labels filled."""
    offers = explode_offers(with_dates(documents)).drop(
        "flight_number", "equipment_type"
    )
    return (
        offers.transform(with_labels)
        .transform(with_price)
        .transform(with_minutes)
        .transform(with_times)
    )


def with_lead_time(rows: DataFrame) -> DataFrame:
    """Add `days_until_flight` and `day_of_week` to rows with parsed dates."""
    return rows.withColumns(
        {"days_until_flight": lead_days(), "day_of_week": weekday_name("flight_date")}
    )


def with_timetable(rows: DataFrame) -> DataFrame:
    """Add departure and arrival timestamps and `departure_period` to rows with split times."""
    return rows.withColumns(
        {
            "flight_date_with_time": schedule.clock_to_timestamp(
                "flight_date", "departure_time"
            ),
            "flight_arrival_with_time": schedule.clock_to_timestamp(
                "flight_date", "arrival_time"
            ),
        }
    ).withColumn("departure_period", schedule.day_period("flight_date_with_time"))


def with_trip_length(rows: DataFrame) -> DataFrame:
    """Add `second_flight_duration` and `flight_type` to rows with durations in minutes."""
    flight_minutes = schedule.minutes_excluding_layover(
        "duration", "layover_duration", "is_direct"
    )
    return rows.withColumns(
        {
            "second_flight_duration": flight_minutes,
            "flight_type": schedule.flight_type("duration"),
        }
    )


def _read_offers_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_offers(
        with_dates(ensure_parallelism(read_snapshots(spark, data_dir)))
    )


def flatten_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the snapshots to one row per offer, with 'N/A' for every missing label."""
    offers = with_labels(explode_offers(read_snapshots(spark, data_dir)))
    carrier_cols = ("airlines", "flight_connection_company")
    return offers.select(
        *OFFER_KEYS, "folder", *SEARCH_TEXT_FIELDS, *OFFER_TEXT_FIELDS, *carrier_cols
    )


def parse_offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's raw price text and parsed price."""
    offers = _read_offers_with_dates(spark, data_dir).withColumn(
        "price_text", col("price")
    )
    return with_price(offers).select(*OFFER_KEYS, "price_text", "price")


def parse_offer_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's total, layover and in-flight durations in minutes, and its `flight_type`."""
    offers = with_trip_length(with_minutes(_read_offers_with_dates(spark, data_dir)))
    return offers.select(
        *OFFER_KEYS,
        "duration",
        "layover_duration",
        "second_flight_duration",
        "flight_type"
    )


def parse_offer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's departure and arrival times, as text and timestamps, and its `departure_period`."""
    offers = with_timetable(with_times(_read_offers_with_dates(spark, data_dir)))
    timestamp_cols = ("flight_date_with_time", "flight_arrival_with_time")
    return offers.select(
        *OFFER_KEYS,
        "departure_time",
        "arrival_time",
        *timestamp_cols,
        "departure_period"
    )


def parse_offer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed dates, booking lead time and flight weekday for each distinct snapshot."""
    searches = (
        read_snapshots(spark, data_dir)
        .select("snapshot_id", "search_date", "flight_date")
        .distinct()
    )
    return with_lead_time(with_dates(searches)).select(
        "snapshot_id",
        "search_date_with_hour",
        "search_date",
        "flight_date",
        "days_until_flight",
        "day_of_week",
    )


def flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a deterministic flight key and id from each offer's search date, flight date, route and times."""
    return with_times(_read_offers_with_dates(spark, data_dir)).select(
        *OFFER_KEYS,
        identity.flight_key().alias("flight_key"),
        identity.flight_id().alias("flight_id")
    )
