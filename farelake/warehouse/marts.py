"""Summary tables for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
    when,
)

from farelake.analysis.features import volatility
from farelake.analysis.selection import filter_routed
from farelake.functions.text import null_if_missing
from farelake.home import HOME_COUNTRY
from farelake.operators.frames import alias_columns
from farelake.schemas import ROUTE
from farelake.scratch import output_folder
from farelake.sources.tables import read_flights, read_table
from farelake.sources.versioned import save_table


def summarize_routes(
    flights: DataFrame, destinations: DataFrame, city_countries: DataFrame
) -> DataFrame:
    """Aggregate price, volatility, competition and service metrics per route, then join city and country."""
    price, duration = (when(col(name) > 0, col(name)) for name in ("price", "duration"))
    metrics = {
        "offers": count("*"),
        "carriers": count_distinct(null_if_missing("airlines")),
        # The set of dates stays small, and avoids a second count_distinct, which would duplicate every row.
        "search_days": size(collect_set("search_date")).cast("bigint"),
        "mean_price": avg(price),
        "min_price": F.min(price),
        "price_volatility": volatility(price),
        "direct_share": avg(col("is_direct").cast("int")),
        "mean_duration": avg(duration),
    }
    country = when(col("city").isNotNull(), coalesce("country", lit(HOME_COUNTRY)))
    return (
        filter_routed(flights)
        .groupBy(*ROUTE)
        .agg(*alias_columns(metrics))
        .join(
            destinations.withColumnRenamed("code", "destination"), "destination", "left"
        )
        .join(city_countries, "city", "left")
        .select(*ROUTE, "city", country.alias("country"), *metrics)
    )


def route_summary_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the `route_summary` table, replacing the previous build."""
    location_tables = (
        read_table(spark, data_dir, name) for name in ("destinations", "city_countries")
    )
    summary = summarize_routes(read_flights(spark, data_dir), *location_tables)
    return save_table(summary, output_folder(spark, output_dir), "route_summary")
