"""Helpers for binding expensive expressions to a name so they are evaluated only once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return transform(array(value), body)[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into every filter pushed past the projection, which
    would parse a document several times. The `explode` generator acts as a pushdown barrier.
    """
    return df.withColumn(name, explode(array(value)))
