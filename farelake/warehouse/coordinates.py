"""Update stored coordinates and distances to match the current geocoding results."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, min_by, when

from farelake.functions.geo import format_point, geodesic_km, parse_point
from farelake.functions.text import is_present
from farelake.ingest.places import read_city_points
from farelake.operators.joins import lookup_join
from farelake.scratch import materialize, output_folder
from farelake.sources.tables import has_table, read_flights
from farelake.sources.versioned import VersionedTable, save_table
from farelake.warehouse.store import rewrite_store

log = logging.getLogger(__name__)

CORRECTION_JOIN_KEYS = ("destination_city", "origin_coordinates")


def find_corrections(flights: DataFrame, city_points: DataFrame) -> DataFrame:
    """Return the old and new coordinates and the new distance for each stale city and origin point.

    A city is stale if its geocoded point differs from that of its first stored row. Flights are aggregated
    to distinct routes first, so the geodesic distance is computed only once per route.
    """
    route_variants = materialize(
        flights.filter(is_present("destination_city"))
        .groupBy(*CORRECTION_JOIN_KEYS, "destination_coordinates")
        .agg(
            F.min("row_id").alias("row_id"),
            min_by("distance_km", "row_id").alias("old_distance"),
        )
    )
    stale_cities = (
        route_variants.groupBy("destination_city")
        .agg(min_by("destination_coordinates", "row_id").alias("old_coordinates"))
        .join(city_points, "destination_city", "left")
        .filter(~parse_point("old_coordinates").eqNullSafe(col("point")))
    )
    recomputed = (
        route_variants.join(stale_cities, "destination_city")
        .withColumn("start", parse_point("origin_coordinates"))
        .withColumns(
            {
                "new_coordinates": format_point("point"),
                "new_distance": geodesic_km("start", "point"),
            }
        )
    )
    distance_changed = col("point").isNotNull() & ~col("new_distance").eqNullSafe(
        col("old_distance")
    )
    by_route = recomputed.groupBy(
        *CORRECTION_JOIN_KEYS, "old_coordinates", "new_coordinates", "new_distance"
    )
    return by_route.agg(bool_or(distance_changed).alias("distance_changed"))


def apply_corrections(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the flights with updated coordinates and distances, plus a `corrected` flag.

    A city that can no longer be geocoded gets null coordinates but keeps its distance.
    """
    updates = corrections.select(
        *CORRECTION_JOIN_KEYS,
        "new_coordinates",
        "new_distance",
        lit(True).alias("is_stale")
    )
    is_stale = col("is_stale").isNotNull()
    new_coordinates = col("new_coordinates")
    updated_columns = {
        "destination_coordinates": when(is_stale, new_coordinates).otherwise(
            col("destination_coordinates")
        ),
        "distance_km": when(new_coordinates.isNull(), col("distance_km")).otherwise(
            col("new_distance")
        ),
        "corrected": is_stale,
    }
    corrected = lookup_join(flights, updates, CORRECTION_JOIN_KEYS).withColumns(
        updated_columns
    )
    return corrected.drop("new_coordinates", "new_distance", "is_stale")


def correct_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct stored destination coordinates and distances wherever the geocoding result has changed.

    Reads the flight store in `output_dir` if it exists. Writes the full corrected table as the store's next
    version, and each corrected city's old and new coordinates to `correction_log`.
    """
    output_dir = output_folder(spark, output_dir)
    flights = read_flights(
        spark,
        output_dir if has_table(spark, output_dir, "combined_flights") else data_dir,
    )
    corrections = materialize(
        find_corrections(flights, read_city_points(spark, data_dir))
    )

    correction_log = corrections.groupBy(
        "destination_city", "old_coordinates", "new_coordinates"
    ).agg(bool_or("distance_changed").alias("distance_changed"))
    correction_log = save_table(correction_log, output_dir, "correction_log")
    city_count, distance_changed_count = correction_log.agg(
        count("*"), count_if("distance_changed")
    ).first()
    log.info(
        "Correcting the coordinates of %d cities and the distances of %d.",
        city_count,
        distance_changed_count,
    )

    store = VersionedTable(spark, output_dir, "combined_flights")
    corrected = store.read(
        rewrite_store(store, apply_corrections(flights, corrections))
    )
    return corrected.withColumn("point", parse_point("destination_coordinates")).select(
        "row_id",
        col("point.lat").alias("destination_lat"),
        col("point.lon").alias("destination_lon"),
        "distance_km",
        "corrected",
    )
