"""The CSV dialect of the flight exports: UTF-8, a header row, all fields quoted, embedded quotes doubled."""

from collections.abc import Collection, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    lit,
    replace,
    substr,
    try_url_decode,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from farelake.functions.csv_text import replace_null_markers
from farelake.operators.joins import lookup_join
from farelake.session import default_setting
from farelake.sources import files

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to NUL, which would drop any NUL character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# CSV files with multiline fields are not splittable, so keep them small.
MAX_RECORDS_PER_FILE = 50_000
LONG_NAMES = "_long_names"
COMPRESSED_PARTS = "part-*.csv.gz"
# A task writing to at most this many partition directories uses concurrent writers and avoids a sort.
MAX_OPEN_FILES = 256


def write_quoted_csv(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    name: Column,
    compressed: bool = False,
    gathered: bool = False,
) -> None:
    """Write `columns` as CSV, partitioned by `name` into `name=<value>` directories.

    Small partitions produce one file each; large ones are split across tasks. Values that exceed the file name
    length limit are hashed, and the originals are saved in the `LONG_NAMES` lookup table under `path`.
    With `compressed`, files end in '.csv.gz'. Set `gathered` to skip the shuffle when the input is already
    clustered so that each task writes to only a few partition directories.
    """
    fields = [_encode_field(rows.schema[column]).alias(column) for column in columns]
    partition_col = files.folder_name(name).alias("name")
    output_df = rows.select(*fields, partition_col)
    writer = (
        output_df if gathered else output_df.hint("rebalance", "name")
    ).write.options(**files.GZIP_OPTIONS if compressed else {})
    writer = writer.options(
        **DIALECT, quoteAll=True, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    concurrent_writers = default_setting(
        rows.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(MAX_OPEN_FILES),
    )
    with concurrent_writers if gathered else nullcontext():
        writer.partitionBy("name").csv(path)
    if files.last_match(rows.sparkSession, path, "name=" + "[0-9a-f]" * 64):
        name_lookup = rows.select(partition_col, name.alias("full_name")).filter(
            col("name") != col("full_name")
        )
        name_lookup.distinct().write.parquet(files.join(path, LONG_NAMES))


def with_export_name(rows: DataFrame, path: str, subfolder: Column) -> DataFrame:
    """Add the original `name` of a `write_quoted_csv` partition under `path`, or null for any other subfolder."""
    encoded_name = replace(
        substr(subfolder, lit(len("name=") + 1)), lit("+"), lit("%2B")
    )
    named_df = rows.withColumn(
        "name", when(subfolder.startswith("name="), try_url_decode(encoded_name))
    )
    spark = rows.sparkSession
    long_names_path = files.join(path, LONG_NAMES)
    if not files.exists(spark, long_names_path):
        return named_df
    joined_df = lookup_join(named_df, spark.read.parquet(long_names_path), ["name"])
    return joined_df.withColumn("name", coalesce("full_name", "name")).drop("full_name")


def read_quoted_csv(
    spark: SparkSession, path: str, schema: StructType, verbatim: Collection[str] = ()
) -> DataFrame:
    """Read the output of `write_quoted_csv`, failing on malformed records.

    NaN and missing-value markers are converted to null, except in the string columns listed in `verbatim`.
    """
    reader = spark.read.schema(schema).options(**DIALECT)
    rows = reader.csv(path, multiLine=True, mode="FAILFAST", recursiveFileLookup=True)
    return rows.select(
        *(_decode_field(field, verbatim).alias(field.name) for field in schema)
    )


def _encode_field(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, BooleanType):
        return when(value, "True").when(~value, "False")
    return value


def _decode_field(field: StructField, verbatim: Collection[str]) -> Column:
    value = col(field.name)
    if field.name in verbatim:
        return coalesce(value, lit(""))
    if isinstance(field.dataType, StringType):
        return replace_null_markers(value)
    if isinstance(field.dataType, FloatType | DoubleType):
        return when(~isnan(value), value)
    return value
