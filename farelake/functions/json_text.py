"""Functions for parsing and inspecting JSON stored in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from farelake.functions.binding import ColumnOrName, let

JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Maps Spark type names to JSON types. Any unlisted type is a number.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def parse_strict_json(text: ColumnOrName) -> Column:
    """Parse a string into a variant. Return null unless the entire string is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing garbage. To detect it, the input is
    wrapped in an array and followed by its own checksum, which must be parsed as the second element.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    return let(
        try_parse_json(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == checksum,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def quote_numbers(text: ColumnOrName, key: str) -> Column:
    """Quote the numeric values of `key` so that parsing preserves their original formatting."""
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    return regexp_replace(text, rf'("{key_pattern}"\s*+:\s*+)({JSON_NUMBER})', '$1"$2"')


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    spark_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    type_map = create_map(*(lit(name) for pair in JSON_TYPES.items() for name in pair))
    return coalesce(type_map[spark_type], lit("number"))
