"""Expressions for parsing CSV files stored in a string column.

Spark's CSV reader requires the same header for all files and cannot identify which file is malformed, so files
with unknown schemas are parsed with these expressions instead. Fields are comma-separated and optionally
double-quoted with inner quotes doubled. Outside quotes, LF or CRLF ends a record. All regex quantifiers are
possessive, so parsing time is linear in the file length and a long field cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from farelake.functions.binding import ColumnOrName, as_column
from farelake.functions.dates import parse_day, parse_timestamp
from farelake.functions.numbers import parse_decimal
from farelake.functions.text import parse_flag

# CSV field values that are treated as null.
NULL_MARKERS = ("", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "NaN", "nan", "None")

_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_records(csv_text: ColumnOrName) -> Column:
    """Split CSV text into records, skipping empty lines and a leading byte-order mark."""
    record_pattern = (
        rf"(?!\A{_BYTE_ORDER_MARK}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )
    return regexp_extract_all(csv_text, lit(record_pattern), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def ends_inside_quotes(record: ColumnOrName) -> Column:
    """Check whether the record's last field has an unterminated quote."""
    return as_column(record).rlike(
        rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def replace_null_markers(text: ColumnOrName) -> Column:
    """Replace values in `NULL_MARKERS` with null."""
    text = as_column(text)
    return when(~text.isin(*NULL_MARKERS), text)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse an unquoted field as `data_type`, returning null if the value is invalid."""
    match data_type:
        case StringType():
            return replace_null_markers(text)
        case BooleanType():
            return parse_flag(text, "True", "False")
        case IntegerType() | LongType():
            return when(
                text.rlike(r"^[+-]?\d++(?:\.0)?\z"),
                substring_index(text, ".", 1).try_cast(data_type),
            )
        case FloatType() | DoubleType():
            return parse_decimal(text).cast(data_type)
        case DateType():
            return when(length(text) == len("yyyy-MM-dd"), parse_day(text))
        case TimestampNTZType():
            return parse_timestamp(text)
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}.")
