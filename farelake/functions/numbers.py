"""Price parsing and numeric column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, translate, try_divide, try_multiply, when

from farelake.functions.binding import ColumnOrName, as_column
from farelake.functions.text import regexp_extract_or_null, strip

DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# The euro sign and the three space characters that pages use as thousands separators.
PRICE_STRIP_CHARS = "€ \N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}"


def is_finite(number: ColumnOrName) -> Column:
    """Check whether the number is neither NaN nor infinite, using a range to allow Parquet predicate pushdown."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def is_positive(number: ColumnOrName) -> Column:
    """Check whether the number is finite and greater than zero."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def finite_or_null(number: ColumnOrName) -> Column:
    """Cast the number to double, replacing NaN and infinite values with null."""
    number = as_column(number).cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent. Return null for invalid input."""
    return finite_or_null(
        regexp_extract_or_null(text, rf"^({DECIMAL_NUMBER})\z").try_cast("double")
    )


def parse_price(text: ColumnOrName) -> Column:
    """Parse a euro price such as '1 480 €'. Return null if it has words, commas or another currency."""
    return parse_decimal(strip(translate(text, PRICE_STRIP_CHARS, "")))


def bin_start(number: ColumnOrName, width: int) -> Column:
    """Return the lower bound of the fixed-width bin that contains the number."""
    return try_multiply(floor(as_column(number) / width), lit(width))


def clamp(number: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the number to the range from `low` to `high`, preserving nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate `value` into a mean weighted by `weight`. Return null if the total weight is zero or null."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))
