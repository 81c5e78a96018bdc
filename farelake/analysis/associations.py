"""Price correlations and variance explained by each factor."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    isnull,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from farelake.analysis.factors import explode_factors
from farelake.analysis.features import compute_route_statistics
from farelake.analysis.selection import filter_bookable, filter_routed
from farelake.functions.dates import lead_days
from farelake.functions.numbers import finite_or_null
from farelake.operators.frames import create_local_df, alias_columns
from farelake.operators.joins import lookup_join
from farelake.schemas import ROUTE
from farelake.sources.tables import read_flights

CORRELATION_COLUMNS = (
    "price",
    "duration",
    "days_until_flight",
    "route_competition",
    "route_frequency",
    "distance_km",
)
OFFER_MEASURES = ("price", "duration", "days_until_flight", "distance_km")
ROUTE_MEASURES = ("route_competition", "route_frequency")

EXPLANATORY_FACTORS = (
    "airlines",
    "fare_class",
    "checked_baggage",
    "layover_airport",
    "is_direct",
    "weekday",
    "flight_month",
    "lead_week",
)
# Log price differences below this threshold are floating-point error.
VARIANCE_EPSILON = 1e-12


def correlations(flights: DataFrame) -> DataFrame:
    """Compute the lower triangle of the Pearson correlation matrix per destination, using pairwise-complete rows.

    Offers are aggregated in one pass to moments per route and null pattern. Within each group, the route
    features are constant and every pair is either complete or missing, so all 21 coefficients can be derived
    from the groups without joining route features to individual offers. Route features already present in
    `flights` are reused.
    """
    pair_keys = ("destination", "var_x", "var_y")
    x = col("x")
    y = col("y")
    row_count = col("rows")
    variables_up_to_x = F.slice("variables", 1, col("i") + 1)
    complete_count = when(x["mean"].isNotNull() & y["mean"].isNotNull(), row_count)
    pairs = (
        _compute_group_moments(flights)
        .select("*", posexplode("variables").alias("i", "x"))
        .select(
            "destination",
            "rows",
            "i",
            "x",
            posexplode(variables_up_to_x).alias("j", "y"),
        )
        .withColumns({"var_x": x["name"], "var_y": y["name"], "rows": complete_count})
    )

    def centre_mean(variable: Column) -> Column:
        pair_window = Window.partitionBy(*pair_keys)
        return variable["mean"] - F.sum(row_count * variable["mean"]).over(
            pair_window
        ) / F.sum(row_count).over(pair_window)

    def sum_cross_products(
        variable: Column, index_col: str, between_group_term: Column
    ) -> Column:
        return F.sum(
            row_count * (variable["covariances"][col(index_col)] + between_group_term)
        )

    def has_variance(variable: Column) -> Column:
        return F.min(when(row_count > 0, variable["low"])) < F.max(
            when(row_count > 0, variable["high"])
        )

    dx, dy = col("dx"), col("dy")
    pearson = try_divide(
        sum_cross_products(x, "j", dx * dy),
        sqrt(sum_cross_products(x, "i", dx * dx) * sum_cross_products(y, "j", dy * dy)),
    )
    return (
        pairs.withColumns({"dx": centre_mean(x), "dy": centre_mean(y)})
        .groupBy(*pair_keys)
        .agg(
            coalesce(F.sum(row_count), lit(0)).alias("n"),
            when(has_variance(x) & has_variance(y), pearson).alias("correlation"),
        )
    )


def _compute_group_moments(flights: DataFrame) -> DataFrame:
    """Compute the row count and each variable's mean, range and covariances per route and null pattern."""
    offers = filter_routed(flights).withColumn("days_until_flight", lead_days())
    existing_features = (
        ROUTE_MEASURES if set(ROUTE_MEASURES) <= set(flights.columns) else ()
    )
    offers = offers.select(
        *ROUTE,
        *existing_features,
        *(finite_or_null(name).alias(name) for name in OFFER_MEASURES),
    )

    def build_stats_struct(
        name: str, mean: Column, min_value: Column, max_value: Column
    ) -> Column:
        covariances = (
            (
                covar_pop(*sorted((name, other)))
                if {name, other} <= set(OFFER_MEASURES)
                else lit(0.0)
            )
            for other in CORRELATION_COLUMNS
        )
        fields = {
            "name": lit(name),
            "mean": mean,
            "low": min_value,
            "high": max_value,
            "covariances": array(*covariances),
        }
        return struct(*alias_columns(fields))

    moments = offers.groupBy(
        *ROUTE,
        *existing_features,
        *(isnull(name).alias(f"lacks_{name}") for name in OFFER_MEASURES),
    ).agg(
        count("*").alias("rows"),
        *(
            build_stats_struct(name, avg(name), F.min(name), F.max(name)).alias(name)
            for name in OFFER_MEASURES
        ),
    )
    variables = (
        (
            col(name)
            if name in OFFER_MEASURES
            else build_stats_struct(name, *[col(name).cast("double")] * 3)
        )
        for name in CORRELATION_COLUMNS
    )
    moments = (
        moments
        if existing_features
        else moments.join(compute_route_statistics(flights), list(ROUTE))
    )
    return moments.select("destination", "rows", array(*variables).alias("variables"))


def compute_explained_variance(flights: DataFrame) -> DataFrame:
    """Compute the share of within-route log price variance explained by each factor (eta squared)."""
    offers = filter_bookable(flights).withColumn("log_price", log("price"))
    route_means = offers.groupBy(*ROUTE).agg(avg("log_price").alias("route_level"))
    centred = lookup_join(offers, route_means, ROUTE, "inner").withColumn(
        "value", expr("log_price - route_level")
    )
    category_stats = (
        explode_factors(centred, EXPLANATORY_FACTORS, ["value"])
        .groupBy("factor", "category")
        .agg(
            count("*").alias("rows"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    # The values are centred on zero, so subtracting these sums loses no precision.
    row_count, mean = col("rows"), col("mean")
    ss_between = greatest(
        F.sum(row_count * mean * mean)
        - F.sum(row_count * mean) ** 2 / F.sum(row_count),
        lit(0.0),
    )
    ss_total = ss_between + F.sum(row_count * col("variance"))
    explained_shares = category_stats.groupBy("factor").agg(
        F.sum(row_count).alias("offers"),
        count("*").alias("categories"),
        when(
            ss_total > F.sum(row_count) * VARIANCE_EPSILON**2, ss_between / ss_total
        ).alias("explained_share"),
    )
    factors = create_local_df(
        flights.sparkSession, [(name,) for name in EXPLANATORY_FACTORS], "factor string"
    )
    return factors.join(explained_shares, "factor", "left").fillna(
        0, ["offers", "categories"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price, duration, lead time, competition, frequency and distance for each destination."""
    return correlations(read_flights(spark, data_dir))


def price_factor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the price variation within routes each factor explains."""
    return compute_explained_variance(read_flights(spark, data_dir))
