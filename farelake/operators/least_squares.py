"""Single-pass ordinary least squares regression for a small number of features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """Regression coefficients and their classical standard errors, with the intercept at index 0."""

    coefficients: np.ndarray
    std_errors: np.ndarray
    n: int
    r_squared: float


def least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearFit | None:
    """Regress `target_col` on `feature_cols` with an intercept. The columns must not contain nulls.

    Spark aggregates sums and cross products; only that small matrix is collected. Returns None if the
    fit is degenerate: too few rows, a constant target, or collinear features.
    """
    columns = [*feature_cols, target_col]
    # Shifting by a reference row avoids catastrophic cancellation and makes a constant column exactly zero.
    reference_row = df.select(*columns).first()
    if reference_row is None:
        return None
    shifted = df.select(
        *((col(name) - reference_row[name]).alias(name) for name in columns)
    )
    products = (
        array(*(F.sum(col(min(a, b)) * col(max(a, b))) for b in columns))
        for a in columns
    )
    n, sums, products = shifted.agg(
        count("*"), array(*map(F.sum, columns)), array(*products)
    ).first()

    shifted_means = np.array(sums) / n
    means = shifted_means + reference_row
    covariance = np.array(products) / n - np.outer(shifted_means, shifted_means)
    if n <= len(columns) or np.diag(covariance).min() <= 0:
        return None
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < SINGULARITY_TOLERANCE:
        return None

    inv_covariance = np.linalg.inv(correlation) / np.outer(stddevs, stddevs)
    slopes = inv_covariance @ covariance[:-1, -1]
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    variance_factors = np.append(
        1 + means[:-1] @ inv_covariance @ means[:-1], np.diag(inv_covariance)
    )
    return LinearFit(
        coefficients=np.append(means[-1] - slopes @ means[:-1], slopes),
        std_errors=np.sqrt(variance_factors * residual_variance / (n - len(columns))),
        n=n,
        r_squared=1 - residual_variance / covariance[-1, -1],
    )
