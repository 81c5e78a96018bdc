"""Reports on parsing and geocoding failures, which the cleaning steps convert to null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, regexp_replace, when

from farelake.functions import schedule
from farelake.functions.dates import parse_timestamp
from farelake.functions.numbers import parse_price
from farelake.functions.text import is_present
from farelake.ingest.offers import explode_offers
from farelake.ingest.places import read_city_points, with_country
from farelake.operators.frames import alias_columns, ensure_parallelism
from farelake.sources.tables import read_snapshots, read_table


def _parse_time_range(text: str) -> Column:
    departure, arrival = (
        schedule.parse_clock_minutes(part) for part in schedule.split_time_range(text)
    )
    return arrival - departure


# Parser for each raw text field. Each returns null for unparseable input.
PARSERS = {
    "search_date": parse_timestamp,
    "flight_date": parse_timestamp,
    "departure_time": _parse_time_range,
    "duration": schedule.parse_minutes,
    "layover_duration": schedule.parse_minutes,
    "price": parse_price,
}


def find_unparseable_patterns(snapshots: DataFrame) -> DataFrame:
    """Group present but unparseable values by `field` and `shape` (the text with each number replaced by 9)."""
    failures = {
        name: when(is_present(name) & parse(name).isNull(), col(name))
        for name, parse in PARSERS.items()
    }
    return (
        explode_offers(snapshots)
        .select("landed_at", *alias_columns(failures))
        .unpivot("landed_at", list(PARSERS), "field", "text")
        .filter(col("text").isNotNull())
        .groupBy("field", regexp_replace("text", r"\d+", "9").alias("shape"))
        .agg(
            count("*").alias("offers"),
            F.min("text").alias("example"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def find_unresolved_cities(
    snapshots: DataFrame, city_countries: DataFrame, city_points: DataFrame
) -> DataFrame:
    """Return destination cities that use the default country or lack coordinates, with their snapshot counts."""
    cities = (
        snapshots.filter(is_present("destination_city"))
        .groupBy("destination_city")
        .agg(count_distinct("snapshot_id").alias("snapshots"))
    )
    geocoded_df = with_country(cities, city_countries).join(
        city_points, "destination_city", "left"
    )
    flagged_df = geocoded_df.withColumn("is_located", col("point").isNotNull()).drop(
        "point"
    )
    return flagged_df.filter(col("country_is_default") | ~col("is_located"))


def unreadable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw prices, durations, times and dates that fail to parse, and when they first appeared."""
    return find_unparseable_patterns(
        ensure_parallelism(read_snapshots(spark, data_dir))
    )


def unlocated_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the destination cities whose distance is missing or based on the default country."""
    city_countries = read_table(spark, data_dir, "city_countries")
    return find_unresolved_cities(
        read_snapshots(spark, data_dir),
        city_countries,
        read_city_points(spark, data_dir),
    )
