"""String helpers for handling missing-value markers and whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif, regexp_extract, when

from farelake.functions.binding import ColumnOrName, as_column

NOT_FOUND = "N/A"
MISSING_MARKERS = ("", NOT_FOUND)

# All Unicode whitespace, including no-break spaces, as a string and as a regex character class.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_CLASS = r"[\s\p{Z}\x1c-\x1f\x85]"


def is_present(text: ColumnOrName) -> Column:
    """Check whether the string is not null, empty or 'N/A'."""
    text = as_column(text)
    return text.isNotNull() & ~text.isin(*MISSING_MARKERS)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace empty strings and 'N/A' with null."""
    return when(is_present(text), as_column(text))


def fill_not_found(text: ColumnOrName) -> Column:
    """Replace nulls with 'N/A'."""
    return coalesce(text, lit(NOT_FOUND))


def mark_missing(text: ColumnOrName) -> Column:
    """Replace nulls and empty strings with 'N/A'."""
    return fill_not_found(null_if_missing(text))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only whitespace."""
    text = as_column(text)
    return text.isNull() | text.rlike(rf"^{WHITESPACE_CLASS}*+\z")


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a group of the first match, or null if unmatched. Null is cheaper to cast than an empty string."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def parse_flag(
    value: ColumnOrName, true_value: str = "true", false_value: str = "false"
) -> Column:
    """Parse a boolean by exact match against `true_value` and `false_value`. Return null for anything else."""
    text = as_column(value).cast("string")
    return when(text == true_value, True).when(text == false_value, False)
