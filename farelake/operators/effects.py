"""Two-way fixed effects regression: value ~ group intercept + member effect, with a ridge penalty on the effects.

Eliminating the unpenalised intercepts leaves one linear system (D + I - sum(w w^T / W)) e = b in the effects.
D holds the members' row counts, w a group's row counts by member, W their sum, and b each member's total
deviation from its groups' means. There is no limit on the number of groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from farelake.operators.joins import lookup_join
from farelake.scratch import carry_over, materialize, materialize_with_metric

TOLERANCE = 1e-10


def member_effects(
    df: DataFrame, keys: Sequence[str], member_col: str, value_col: str
) -> DataFrame:
    """Return each member's row count (`rows`), group count (`groups`) and estimated `effect`."""
    cells = df.groupBy(*keys, col(member_col).alias("member"))
    cells = materialize(
        cells.agg(count("*").alias("weight"), F.sum(value_col).alias("total"))
    )
    group_totals = cells.groupBy(*keys).agg(
        F.sum("weight").alias("group_weight"), F.sum("total").alias("group_total")
    )
    cells = carry_over(lookup_join(cells, group_totals, keys, "inner"))

    group_share = col("weight") / col("group_weight")
    members = cells.groupBy("member").agg(
        F.sum("weight").alias("rows"),
        count("*").alias("groups"),
        F.sum(col("total") - group_share * col("group_total")).alias("deviation"),
        (1 + F.sum(col("weight") * (1 - group_share))).alias("diagonal"),
    )
    return _solve_conjugate_gradient(cells, members, keys).select(
        col("member").alias(member_col), "rows", "groups", "effect"
    )


def _solve_conjugate_gradient(
    cells: DataFrame, members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Solve for the effects by Jacobi-preconditioned conjugate gradient, storing vectors as DataFrame columns.

    Each iteration runs one query, which also collects the inner products needed for the next residual norm.
    """
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    scaled = residual / col("diagonal")
    terms = (
        residual * scaled,
        direction * matvec,
        matvec * scaled,
        matvec**2 / col("diagonal"),
    )
    inner_products = struct(*map(F.sum, terms))
    state = members.withColumns({"effect": lit(0.0), "residual": col("deviation")})
    state, error = materialize_with_metric(
        state.withColumn("direction", scaled), F.sum(residual * scaled), carry_over
    )
    threshold = (error or 0) * TOLERANCE**2
    while error and error > threshold:
        joined = cells.join(state.select("member", "direction"), "member")
        means = joined.groupBy(*keys).agg(
            F.sum(col("weight") * direction / col("group_weight")).alias("mean")
        )
        corrections = (
            cells.join(means, list(keys))
            .groupBy("member")
            .agg(expr("sum(weight * mean) AS pull"))
        )
        state = state.join(corrections, "member").withColumn(
            "image", (col("rows") + 1) * direction - col("pull")
        )
        state, metrics = materialize_with_metric(
            state.drop("pull"), inner_products, carry_over
        )
        prev_error, curvature, cross_term, matvec_norm_sq = metrics
        if prev_error <= threshold:
            break
        step = prev_error / curvature
        error = abs(prev_error - 2 * step * cross_term + step**2 * matvec_norm_sq)
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        state = state.withColumn("direction", scaled + error / prev_error * direction)
    return state
