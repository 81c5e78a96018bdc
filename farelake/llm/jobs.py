"""Jobs that run each operator on a full table from a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from farelake.llm import (
    bpe,
    decontamination,
    language_model,
    licences,
    near_duplicates,
    neighbours,
    quality,
    secret_scan,
    token_counts,
    warc,
)
from farelake.llm.corpus import (
    assign_fold,
    read_corpus_table,
    read_documents,
    repartition_if_small,
    resolve_tokenizer_path,
)
from farelake.llm.rule_ensemble import RuleEnsemble
from farelake.scratch import output_folder

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
QUALITY_FOLDS = 5
LANGUAGE_FOLDS, HELD_OUT_LANGUAGE_FOLD = 7, 2
QUERY_ID_STRIDE = 100

# Expected output of `archive_round_trip`, as a DuckDB query over the `pages` table.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(html) AS payload_bytes, unhex(sha1(html))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY html) AS response_id
    FROM (SELECT page_id, coalesce(html, '') AS html FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INTEGER + 1]
            FOR place IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM payloads
"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    return tokenize_with_digests(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's packed `token_ids`, with digests for verifying the ids and the decoded text."""
    tokenizer = bpe.ByteBpe.from_file(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    return bpe.encode_and_decode(docs, tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models trained on six of seven folds; the remaining fold is flagged `held_out`."""
    docs = read_documents(spark, data_dir)
    is_held_out = assign_fold(LANGUAGE_FOLDS) == HELD_OUT_LANGUAGE_FOLD
    model = language_model.train_language_model(docs.filter(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.words.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document the id of its cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(read_documents(spark, data_dir))


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page in ZIP packages, then read the records back and return their metadata."""
    pages = repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    packages = warc.write_packages(pages, output_folder(spark, output_dir))
    records = warc.read_records(warc.locate_records(warc.list_members(packages)))
    resolved = warc.resolve_revisits(records.drop("payload"))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, using the pieces and scores in `PIECE_FILE` as a unigram vocabulary."""
    counter = token_counts.UnigramCounter.from_file(
        resolve_tokenizer_path(PIECE_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(read_documents(spark, data_dir), counter)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that occur in each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_items(
        read_documents(spark, data_dir), benchmark
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's secrets as `kind:start:end`, with counts and a digest of the base findings.

    Each document is treated as a separate repository, with its `source` as the owner. Base spans cover the
    full match, so the span of an assignment starts at the variable name.
    """
    docs = read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.spans_by_document(
        docs, secret_scan.find_secrets(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("live")).cast("bigint").alias("n_live"),
        "n_examples",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of `QUERY_ID_STRIDE`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(vectors), queries)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document."""
    docs = read_documents(spark, data_dir)
    return licences.summarise_licences_by_document(docs, licences.match_licences(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels to measure accuracy."""
    docs = read_documents(spark, data_dir)
    return quality.score_quality(docs, fit_quality_model(docs, data_dir)).select(
        "doc_id",
        (assign_fold(QUALITY_FOLDS) == 0).alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the `labels` table in `data_dir`, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(
        docs, labels.filter(assign_fold(QUALITY_FOLDS) != 0)
    )
