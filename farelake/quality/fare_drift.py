"""Distribution drift between newly collected offers and the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, try_divide, when

from farelake.analysis.selection import filter_routed
from farelake.functions.numbers import finite_or_null, weighted_mean
from farelake.ingest import offers
from farelake.operators.frames import union_all
from farelake.operators.joins import Lookup
from farelake.operators.quantiles import ranked_counts
from farelake.operators.ranking import last_per_group
from farelake.schemas import ROUTE
from farelake.scratch import materialize
from farelake.sources.tables import read_flights, read_snapshots

VARIABLES = ("price", "duration", "layover_duration", "days_until_flight")
SIDES = ("stored", "new")


def value_drift(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare `VARIABLES` between two tables of cleaned offers for each route present in both.

    `drift` is the exact Kolmogorov-Smirnov distance over the finite values. Offers are first aggregated to
    counts per value. Each value is weighted by the difference between its two relative frequencies, so the
    cumulative sum of the weights is the difference between the two empirical CDFs.
    """
    group_cols = [*ROUTE, "variable"]
    is_not_null = col("value").isNotNull()
    grouped_values = union_all(map(_values, (stored_df, new_df), SIDES)).groupBy(
        *group_cols, "value"
    )
    counts = materialize(
        grouped_values.agg(
            *(count_if(col("side") == side).alias(side) for side in SIDES)
        )
    )
    non_null = {side: when(is_not_null, col(side)).otherwise(0) for side in SIDES}
    totals = counts.groupBy(*group_cols).agg(
        *(F.sum(non_null[side]).alias(f"{side}_values") for side in SIDES),
        *(F.sum(col(side) - non_null[side]).alias(f"{side}_missing") for side in SIDES),
        (
            weighted_mean("value", non_null["new"])
            - weighted_mean("value", non_null["stored"])
        ).alias("mean_shift"),
        (least(*map(F.sum, SIDES)) > 0).alias("has_both"),
    )
    totals = Lookup(totals.filter("has_both").drop("has_both"), group_cols)

    weight = try_divide("new", "new_values") - try_divide("stored", "stored_values")
    weighted_df = totals.attach(counts.filter(is_not_null), "inner").select(
        *group_cols, "value", weight.alias("weight")
    )
    cdf_diffs = ranked_counts(weighted_df, group_cols)
    drift_df = cdf_diffs.groupBy(*group_cols).agg(F.max(F.abs("below")).alias("drift"))
    return totals.rows.join(drift_df, group_cols, "left")


def _values(rows: DataFrame, side: str) -> DataFrame:
    wide_df = offers.with_lead_time(filter_routed(rows)).select(
        *ROUTE, *(finite_or_null(name).alias(name) for name in VARIABLES)
    )
    return wide_df.unpivot(
        list(ROUTE), list(VARIABLES), "variable", "value"
    ).withColumn("side", lit(side))


def fare_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-route drift between collected and stored offers, as a check before merging or retraining."""
    snapshots = last_per_group(
        read_snapshots(spark, data_dir), ["snapshot_id"], ["landed_at"]
    )
    return value_drift(read_flights(spark, data_dir), offers.clean_offers(snapshots))
