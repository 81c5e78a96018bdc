"""Collection coverage reports: date gaps and landing folder inventory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    substring,
    when,
)

from farelake.analysis.selection import filter_routed
from farelake.ingest.landing import is_destination_folder, is_json_file
from farelake.schemas import ROUTE
from farelake.sources.tables import read_flights, read_landing, read_table


def find_collection_gaps(flights: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each route's consecutive search dates."""
    search_dates = (
        filter_routed(flights).select(*ROUTE, "search_date").dropna().distinct()
    )
    next_search_date = lead("search_date").over(
        Window.partitionBy(*ROUTE).orderBy("search_date")
    )
    return search_dates.select(
        *ROUTE,
        date_add("search_date", 1).alias("gap_start"),
        date_sub(next_search_date, 1).alias("gap_end"),
        (datediff(next_search_date, "search_date") - 1).alias("gap_days"),
    ).filter(col("gap_days") > 0)


def build_folder_inventory(landing: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return the code, city and file counts for each destination folder, without reading file contents."""
    is_json = is_json_file()
    metric_columns = ("deliveries", "json_files", "other_files", "last_landed_at")
    return (
        landing.filter(is_destination_folder())
        .groupBy("folder")
        .agg(
            count_if(is_json).alias("deliveries"),
            count_distinct(when(is_json, col("file_name"))).alias("json_files"),
            count_if(~is_json).alias("other_files"),
            F.max(when(is_json, col("landed_at"))).alias("last_landed_at"),
        )
        .withColumn("code", substring("folder", 1, 3))
        .join(destinations, "code", "left")
        .select(
            "folder", "code", col("city").alias("destination_city"), *metric_columns
        )
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which no data was collected for a route."""
    return find_collection_gaps(read_flights(spark, data_dir))


def discover_landing_folders(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """List the destination folders in the landing area and summarise their contents."""
    destinations = read_table(spark, data_dir, "destinations")
    return build_folder_inventory(
        read_landing(spark, data_dir, landing_dir), destinations
    )
