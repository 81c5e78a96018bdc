"""Categorise offers as cheap, standard or high by price tercile within their landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from farelake.ingest.offers import OFFER_KEYS, explode_offers, with_price
from farelake.operators.joins import lookup_join
from farelake.operators.quantiles import quantile, ranked_values
from farelake.sources.tables import read_snapshots

# 1/3 and 2/3 after a floating-point round trip through percentages, matching pandas.qcut. Both are
# slightly low, so a price exactly on a tercile boundary can fall into the higher category.
TERCILES = (0.33333333333333326, 0.6666666666666665)
# Sentinel used to rank and categorise offers with a null price.
UNKNOWN_PRICE = -1.0


def price_category(price: Column) -> Column:
    """Categorise a price using the `low_edge` and `high_edge` columns. Upper bounds are inclusive."""
    low, high = col("low_edge"), col("high_edge")
    return (
        when(price <= low, "cheap")
        .when(price <= high, "standard")
        .when(price > high, "high")
    )


def with_price_category(offers: DataFrame) -> DataFrame:
    """Add `price_category` based on the exact price terciles of each `folder`.

    The category is null for an entire folder if its prices are too similar to give distinct bin edges.
    """
    price = coalesce("price", lit(UNKNOWN_PRICE))
    low, high = map(quantile, TERCILES)
    has_distinct_edges = (F.min("value") < low) & (low < high) & (high < F.max("value"))
    bin_edges = (
        ranked_values(offers, ["folder"], price)
        .groupBy("folder")
        .agg(
            when(has_distinct_edges, low).alias("low_edge"),
            when(has_distinct_edges, high).alias("high_edge"),
        )
    )
    categorised = lookup_join(offers, bin_edges, ["folder"]).withColumn(
        "price_category", price_category(price)
    )
    return categorised.drop("low_edge", "high_edge")


def price_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each offer as cheap, standard or high by the exact price terciles of its landing folder."""
    offers = with_price(explode_offers(read_snapshots(spark, data_dir)))
    return with_price_category(offers.select(*OFFER_KEYS, "folder", "price"))
