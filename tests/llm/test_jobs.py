"""Test the jobs on the sample tables against Python or SQL reference implementations."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from farelake.llm import jobs
from farelake.llm.corpus import resolve_tokenizer_path
from farelake.operators.frames import create_local_df
from tests.llm.test_language_model import tokenize
from tests.support.compare import assert_same_rows
from tests.support.tables import load


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def corpus(data_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in load(data_dir, "documents")}


def test_token_digests_match_reference_tokenizer(spark, data_dir, corpus):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BPE_FILE))
    expected = {
        (
            doc_id,
            len(encoding.ids),
            sha256(np.array(encoding.ids, "<u4").tobytes()),
            sha256(corpus[doc_id].encode()),
        )
        for doc_id, encoding in zip(
            corpus, reference_tokenizer.encode_batch(list(corpus.values())), strict=True
        )
    }
    assert set(map(tuple, jobs.bpe_round_trip(spark, data_dir).collect())) == expected


def test_language_model_training_excludes_held_out_documents(spark, data_dir, corpus):
    training_tokens = [
        token
        for doc_id, text in corpus.items()
        if assign_fold(doc_id, 7) != 2
        for token in tokenize(text)
    ]
    vocabulary = set(training_tokens)
    assert {row[:5] for row in jobs.language_scores(spark, data_dir).collect()} == {
        (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            len(tokenize(text)),
            sum(token in vocabulary for token in tokenize(text)),
            len(training_tokens),
        )
        for doc_id, text in corpus.items()
    }


def test_archived_pages_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{data_dir}/pages.parquet'"
        )
        result = connection.sql(jobs.ARCHIVED_PAGES_SQL)
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(jobs.archive_round_trip(spark, data_dir), expected)


def test_secret_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These credentials are made up for the test.
    rows = [
        (1, "🙂 Token = '0123456789abcdef' passwd=too_short", "one"),
        (2, None, None),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    secret_row, null_text_row = sorted(
        jobs.secret_report(spark, str(tmp_path)).collect()
    )
    assert secret_row[:6] == (
        1,
        1,
        0,
        1,
        sha256(b"assign:2:27,hex:11:27"),
        "assign:2:27,hex:11:27,live:11:27",
    )
    assert null_text_row[:6] == (2, 0, 0, 0, sha256(b""), "")


def test_predicts_quality_for_held_out_documents(spark, data_dir):
    scores = {row.doc_id: row for row in jobs.quality_scores(spark, data_dir).collect()}
    for doc_id, row in scores.items():
        assert (row.held_out, row.predicted) == (
            assign_fold(doc_id, 5) == 0,
            row.score >= 0.3,
        )
    held_out = [
        label for label in load(data_dir, "labels") if scores[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.95
    )
