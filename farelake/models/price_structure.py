"""Descriptive (non-predictive) models of price structure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log

from farelake.analysis.selection import filter_priced
from farelake.functions.dates import is_weekend, lead_days
from farelake.functions.numbers import is_positive
from farelake.functions.text import is_present
from farelake.operators.clipping import sigma_clip
from farelake.operators.effects import member_effects
from farelake.operators.frames import create_local_df, alias_columns
from farelake.operators.least_squares import least_squares
from farelake.schemas import ROUTE
from farelake.sources.tables import read_flights

REGRESSION_SCHEMA = (
    "term string, coefficient double, std_error double, n bigint, r_squared double"
)


def log_price_regression(flights: DataFrame) -> DataFrame:
    """Fit an OLS regression of ln(price) on distance, duration, lead time, and direct and weekend flags.

    Returns one row per term, or an empty DataFrame if the fit is underdetermined.
    """
    terms = {
        "log_distance": log("distance_km"),
        "duration_hours": col("duration") / 60,
        "lead_weeks": lead_days() / 7,
        "is_direct": col("is_direct").cast("double"),
        "is_weekend": is_weekend("flight_date").cast("double"),
    }
    valid_df = flights.filter(
        is_positive("price") & (col("duration") > 0) & is_positive("distance_km")
    )
    df = valid_df.filter(lead_days().isNotNull() & col("is_direct").isNotNull())
    fit = least_squares(
        df.select(*alias_columns(terms), log("price").alias("log_price")),
        list(terms),
        "log_price",
    )
    estimates = (
        zip(["intercept", *terms], fit.coefficients, fit.std_errors, strict=True)
        if fit
        else ()
    )
    return create_local_df(
        flights.sparkSession,
        [(*row, fit.n, fit.r_squared) for row in estimates],
        REGRESSION_SCHEMA,
    )


def carrier_factors(flights: DataFrame) -> DataFrame:
    """Estimate each carrier's `price_factor`, controlling for route.

    Route and carrier effects are fitted jointly on log prices. A ridge penalty of 1 shrinks the factors of
    carriers with few offers towards 1, and makes the log factors sum to 0.
    """
    offers = filter_priced(flights).filter((col("price") > 0) & is_present("airlines"))
    effects = member_effects(
        offers.withColumn("log_price", log("price")), ROUTE, "airlines", "log_price"
    )
    count_cols = col("rows").alias("offers"), col("groups").alias("routes")
    return effects.select("airlines", *count_cols, exp("effect").alias("price_factor"))


def normal_price_ranges(flights: DataFrame) -> DataFrame:
    """Summarise each route's prices after iteratively removing outliers beyond three standard deviations."""
    clipped = sigma_clip(
        filter_priced(flights).filter(col("price") > 0), ROUTE, "price"
    )
    renames = {
        "passes": "rounds",
        "mean": "mean_price",
        "lowest": "min_price",
        "highest": "max_price",
    }
    return clipped.withColumnsRenamed(renames)


def price_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify how distance, duration, lead time, stops and weekends affect the price."""
    return log_price_regression(read_flights(spark, data_dir))


def carrier_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's relative price, controlling for the routes it flies."""
    return carrier_factors(read_flights(spark, data_dir))


def trimmed_route_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's typical price range by removing outliers until none remain."""
    return normal_price_ranges(read_flights(spark, data_dir))
