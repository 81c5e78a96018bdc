"""Corpus table readers and conventions shared by all text operators.

A document is a row with a `doc_id` and a `text`. Null text is treated as empty, and null is a valid id.
Operators select the columns they need before adding their own, to avoid column name collisions.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from farelake.functions.binding import ColumnOrName, let
from farelake.operators.joins import lookup_join
from farelake.session import apply_defaults
from farelake.sources import files

SPLIT_BYTES = 4 * 2**20
WORD_PATTERN = r"[\p{L}\p{N}]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    apply_defaults(spark)
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning if needed to use all cores."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file scan too small to give every core an input split. Return other inputs unchanged."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(paths) < cores
        and sum(files.size_in_bytes(spark, path) for path in paths)
        < cores * SPLIT_BYTES
    )
    return df.repartition(cores) if is_small else df


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Pass tokenizer_dir, or set TOKENIZER_DIR to the folder of the vocabulary files."
        )
    return os.path.join(folder, filename)


def sanitised_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_hash() -> Column:
    """Hash the sanitised text to distinguish different texts that share a `doc_id`."""
    return xxhash64(sanitised_text()).alias("text_hash")


def select_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitised_text(), *extra_cols
    )


def extract_words(text: ColumnOrName) -> Column:
    """Extract the lowercased alphanumeric words from a text column."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def hash_bigrams(words: Column) -> Column:
    """Return a 64-bit hash of each word bigram."""

    def hash_pairs(words: Column) -> Column:
        return transform(
            F.slice(words, 2, size(words)),
            lambda word, index: xxhash64(words[index], word),
        )

    return let(words, hash_pairs)


def assign_fold(num_folds: int) -> Column:
    """Hash `doc_id` into one of `num_folds` deterministic folds for holdout splits. Null ids map to fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_docs` on `doc_id`, preserving all columns of `docs`."""
    packed = docs.select("doc_id", struct("*").alias("row"))
    return lookup_join(
        packed, excluded_docs.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")
