"""Build the crawl frontier: the pending searches for a collection run."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, format_string, lit, sequence

from farelake.functions.identity import snapshot_file_name
from farelake.functions.text import regexp_extract_or_null
from farelake.home import HOME_ORIGIN
from farelake.scratch import output_folder
from farelake.sources.tables import read_landing, read_table
from farelake.sources.versioned import save_table

# Format arguments: origin, destination, flight date.
SEARCH_URL = "https://fares.example/flights/%s-%s/%s?sort=bestflight_a"
# Default flight date range, used when no start date is given.
SEASON = (date(2024, 12, 16), date(2025, 5, 1))
DEFAULT_DAYS = 30


def select_watched_destinations(destinations: DataFrame) -> DataFrame:
    """Select the destination code and city, renamed to match the snapshot schema."""
    return destinations.select(
        col("code").alias("destination"), col("city").alias("destination_city")
    )


def get_landed_searches(landing: DataFrame) -> DataFrame:
    """Return distinct `destination` and `flight_date` pairs whose snapshot file has landed, regardless of content."""
    flight_date = regexp_extract_or_null(
        "file_name", r"^flights_(.*)\.json\z"
    ).try_cast("date")
    files = landing.select(
        col("folder").alias("destination"),
        flight_date.alias("flight_date"),
        "file_name",
    )
    return (
        files.filter(col("file_name") == snapshot_file_name("flight_date"))
        .drop("file_name")
        .distinct()
    )


def resolve_planning_period(
    start: date | None, end: date | None, days: int | None
) -> tuple[date, date]:
    """Resolve the inclusive flight date range from a start date and either an end date or a number of days."""
    if end is not None and days is not None:
        raise ValueError("Give an end day or a number of days, not both.")
    start_date = start or SEASON[0]
    if end is None and (start or days):
        end = start_date + timedelta(days=(days or DEFAULT_DAYS) - 1)
    end_date = end or SEASON[1]
    if end_date < start_date:
        raise ValueError(
            f"The period ends on {end_date}, before it starts on {start_date}."
        )
    return start_date, end_date


def find_pending_searches(
    destinations: DataFrame, landing: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each watched destination and flight date in the range that has no landed file, with its search URL."""
    flight_dates = explode(sequence(lit(start_date), lit(end_date)))
    expected_searches = select_watched_destinations(destinations).withColumn(
        "flight_date", flight_dates
    )
    url = format_string(
        SEARCH_URL, lit(HOME_ORIGIN), "destination", col("flight_date").cast("string")
    )
    pending = expected_searches.join(
        get_landed_searches(landing), ["destination", "flight_date"], "left_anti"
    )
    return pending.withColumns(
        {"file_name": snapshot_file_name("flight_date"), "url": url}
    )


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
    days: int | None = None,
) -> DataFrame:
    """Find the pending searches and write them to the `collection_plan` table.

    The plan runs from `start` through `end`, or for `days` days (30 by default). If none of the three
    is given, it covers `SEASON`.
    """
    start_date, end_date = resolve_planning_period(start, end, days)
    destinations = read_table(spark, data_dir, "destinations")
    plan = find_pending_searches(
        destinations, read_landing(spark, data_dir, landing_dir), start_date, end_date
    )
    return save_table(plan, output_folder(spark, output_dir), "collection_plan")
