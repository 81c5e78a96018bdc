"""Graph analyses of the route network and carrier partnerships."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    inline,
    lit,
    named_struct,
    struct,
    when,
)

from farelake.analysis.selection import filter_bookable, filter_routed
from farelake.functions.text import null_if_missing
from farelake.home import HOME_ORIGIN
from farelake.operators.graph import connected_components, page_rank
from farelake.operators.joins import Lookup, lookup_join
from farelake.operators.ranking import top_per_group
from farelake.schemas import MARKET, TRIP
from farelake.scratch import carry_over, materialize
from farelake.sources.tables import read_flights

JOURNEY_DAYS = 7


def find_cheapest_journeys(
    flights: DataFrame, home: str = HOME_ORIGIN, days: int = JOURNEY_DAYS
) -> DataFrame:
    """Find the cheapest sequence of flights from `home` to every destination, for each start date.

    A leg's cost is its lowest price on its latest search date. Each leg departs on a later day than the previous
    one, and at most `days` days after the start. The search iterates one day at a time and keeps only the
    cheapest path to each destination, so an iteration joins each leg at most once and paths are never enumerated.
    """
    markets = (
        filter_bookable(flights).groupBy(*MARKET).agg(F.min("price").alias("price"))
    )
    legs = materialize(
        top_per_group(markets, TRIP, [desc("search_date")], 1, "rank").select(
            *TRIP, "price"
        )
    )

    flight_edges = legs.select(
        col("origin").alias("destination"),
        "flight_date",
        col("destination").alias("onward"),
        col("price").alias("fare"),
    )
    # Self-loops allow waiting at nodes with departures; the outer join already preserves all other nodes.
    self_loops = flight_edges.select("destination", "flight_date").distinct()
    edge_lookup = Lookup(
        flight_edges.unionByName(self_loops, allowMissingColumns=True),
        ["destination", "flight_date"],
    )

    best_paths = legs.filter(col("origin") == home).select(
        col("flight_date").alias("start_date"),
        "destination",
        col("price").alias("total_price"),
        lit(1).alias("legs"),
        col("price").alias("single_price"),
    )
    for day in range(1, days + 1):
        best_paths = _relax_edges(
            edge_lookup.attach(
                best_paths.withColumn("flight_date", date_add("start_date", day))
            )
        )
        if not edge_lookup.fits_in_memory:
            best_paths = carry_over(best_paths)
    return best_paths.filter(col("destination") != home)


def _relax_edges(candidates: DataFrame) -> DataFrame:
    is_self_loop = col("onward").isNull()
    path_cost = struct(
        (col("total_price") + coalesce("fare", lit(0.0))).alias("total_price"),
        (col("legs") + (~is_self_loop).cast("int")).alias("legs"),
    )
    return (
        candidates.groupBy(
            "start_date", coalesce("onward", "destination").alias("destination")
        )
        .agg(
            F.min(path_cost).alias("best"),
            F.min(when(is_self_loop, col("single_price"))).alias("single_price"),
        )
        .select("start_date", "destination", "best.*", "single_price")
    )


def compute_hub_scores(flights: DataFrame) -> DataFrame:
    """Compute each location's weighted in-degree and PageRank. An offer with a layover contributes two edges."""

    def make_edge(source: Column | str, target: Column | str) -> Column:
        return named_struct(lit("source"), source, lit("target"), target)

    itineraries = (
        filter_routed(flights)
        .groupBy(
            "origin", "destination", null_if_missing("layover_airport").alias("via")
        )
        .count()
    )
    via = coalesce("via", "origin")
    edges = materialize(
        itineraries.select(
            inline(array(make_edge("origin", via), make_edge(via, "destination"))),
            "count",
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )
    arrivals = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    hub_scores = page_rank(edges).join(arrivals, "node", "left").fillna({"arrivals": 0})
    return hub_scores.select(col("node").alias("place"), "arrivals", "score")


def find_partner_groups(flights: DataFrame) -> DataFrame:
    """Group carriers into connected components, linking those that sell a connecting flight together."""
    main_carrier = col("main")
    partner = col("second")
    pair_counts = materialize(
        flights.groupBy(
            null_if_missing("airlines").alias("main"),
            null_if_missing("flight_connection_company").alias("second"),
        ).count()
    )
    edges = pair_counts.filter(main_carrier != partner).select(
        main_carrier.alias("source"), partner.alias("target")
    )

    symmetric_pairs = pair_counts.union(
        pair_counts.select(partner, main_carrier, lit(0))
    ).filter(main_carrier.isNotNull())
    carriers = symmetric_pairs.groupBy(main_carrier.alias("node")).agg(
        count_distinct(when(main_carrier != partner, partner)).alias("partners"),
        F.sum("count").alias("offers"),
    )
    members = materialize(
        carriers.join(connected_components(edges), "node", "left").select(
            col("node").alias("carrier"),
            coalesce("component", "node").alias("component"),
            "partners",
            "offers",
        )
    )
    group_stats = members.groupBy("component").agg(
        F.min("carrier").alias("group_name"),
        count("*").alias("group_size"),
        F.sum("offers").alias("group_offers"),
    )
    members_with_stats = lookup_join(members, group_stats, ["component"], "inner")
    return members_with_stats.select(
        "carrier", "group_name", "group_size", "partners", "group_offers"
    )


def cheapest_connections(
    spark: SparkSession,
    data_dir: str,
    home: str = HOME_ORIGIN,
    days: int = JOURNEY_DAYS,
) -> DataFrame:
    """Find the cheapest journey from home to each destination per start date, combining separately sold flights."""
    return find_cheapest_journeys(read_flights(spark, data_dir), home, days)


def layover_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hubs by PageRank in the network of offered routes and layovers."""
    return compute_hub_scores(read_flights(spark, data_dir))


def carrier_partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group carriers that sell connections together, directly or through other partners."""
    return find_partner_groups(read_flights(spark, data_dir))
