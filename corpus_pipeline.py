"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage reads the full output of the previous stage from a Parquet table in the cluster's shared directory.
Columns other than `doc_id`, `text` and `source` pass through until the last stage, regardless of name. Null
text is treated as empty and a null id is treated as a regular id. Text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.llm.corpus import (
    read_corpus_table,
    repartition_if_small,
    exclude_documents,
)
from farelake.llm.decontamination import find_benchmark_items
from farelake.llm.jobs import fit_quality_model, tokenize_with_digests
from farelake.llm.near_duplicates import drop_near_duplicates
from farelake.llm.quality import filter_by_quality
from farelake.llm.secret_scan import find_secrets, redact
from farelake.scratch import carry_over


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the `labels` table. Keep all if there are no labels."""
    docs = repartition_if_small(docs)
    return filter_by_quality(docs, fit_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated, and all null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, and any rows with the same id."""
    docs = repartition_if_small(docs)
    return exclude_documents(
        docs, find_benchmark_items(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied examples and update `n_chars`. No documents are dropped."""
    docs = repartition_if_small(docs)
    return redact(docs, find_secrets(docs).filter(col("verdict") != "example"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed BPE token ids, with digests of the ids and the decoded text."""
    return tokenize_with_digests(repartition_if_small(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, encoding_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = carry_over(stage(spark, docs, sf_dir))
    return encoding_stage(spark, docs, sf_dir)
