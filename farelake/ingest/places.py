"""Geocode cities using the stored geocoder results in the `city_countries` and `geocodes` lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, left, length, lit, when

from farelake.functions.geo import format_point, geodesic_km, make_point
from farelake.functions.text import is_present
from farelake.home import HOME_COUNTRY, HOME_LATITUDE, HOME_LONGITUDE
from farelake.operators.joins import lookup_join
from farelake.sources.tables import read_snapshots, read_table


def with_country(
    rows: DataFrame, city_countries: DataFrame, city_col: str = "destination_city"
) -> DataFrame:
    """Add the city's `country`. Unmatched cities default to the home country, flagged by `country_is_default`."""
    country_lookup = city_countries.select(col("city").alias(city_col), "country")
    has_city = is_present(city_col)
    return lookup_join(rows, country_lookup, [city_col]).withColumns(
        {
            "country": when(has_city, coalesce("country", lit(HOME_COUNTRY))),
            "country_is_default": when(has_city, col("country").isNull()),
        }
    )


def geocode_cities(city_countries: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return each `destination_city` that can be geocoded, with its `point`.

    Cities in `city_countries` are looked up in their own country; all others default to the home country.
    Only the two small lookup tables are read, so the cost is independent of the number of flights.
    """
    mapped_cities = city_countries.select(
        "city", concat_ws(", ", "city", "country").alias("place")
    )
    home_suffix = f", {HOME_COUNTRY}"
    unmapped_cities = (
        geocodes.filter(col("place").endswith(home_suffix))
        .withColumn("city", left("place", length("place") - len(home_suffix)))
        .join(city_countries, "city", "left_anti")
    )
    return (
        mapped_cities.join(geocodes, "place")
        .unionByName(unmapped_cities)
        .select(
            col("city").alias("destination_city"),
            make_point("lat", "lon").alias("point"),
        )
        .filter(is_present("destination_city") & col("point").isNotNull())
    )


def read_city_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup tables in `data_dir` and apply `geocode_cities`."""
    return geocode_cities(
        read_table(spark, data_dir, "city_countries"),
        read_table(spark, data_dir, "geocodes"),
    )


def with_distance_from_home(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Add origin and destination coordinate strings and the geodesic `distance_km`, computed once per city."""
    home_point = make_point(lit(HOME_LATITUDE), lit(HOME_LONGITUDE))
    city_distances = points.select(
        "destination_city",
        format_point("point").alias("destination_coordinates"),
        geodesic_km(home_point, "point").alias("distance_km"),
    )
    enriched = lookup_join(rows, city_distances, ["destination_city"])
    return enriched.withColumn(
        "origin_coordinates", lit(f"{HOME_LATITUDE}, {HOME_LONGITUDE}")
    )


def snapshot_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each distinct snapshot's destination city and compute its distance from the home location."""
    searches = (
        read_snapshots(spark, data_dir)
        .select("snapshot_id", "destination_city")
        .distinct()
    )
    searches = with_country(searches, read_table(spark, data_dir, "city_countries"))
    enriched = with_distance_from_home(searches, read_city_points(spark, data_dir))
    destination_cols = (
        "country",
        "country_is_default",
        "destination_coordinates",
        "distance_km",
    )
    return enriched.select("snapshot_id", "origin_coordinates", *destination_cols)
