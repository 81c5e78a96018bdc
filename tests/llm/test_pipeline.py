"""End-to-end tests covering every corpus pipeline stage. The low-quality text and credentials are synthetic."""

import hashlib
from pathlib import Path

import pytest

import corpus_pipeline
from farelake.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def write_corpus(
    spark, corpus_dir: Path, rows: list, labels: list, benchmark: list
) -> str:
    make_documents_df(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    create_local_df(spark, benchmark, "item_id bigint, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def test_tokenizes_only_clean_text(spark, rng, tmp_path):
    clean_docs = {
        doc_id: generate_text(rng, rng.randrange(40, 200)) for doc_id in range(80)
    }
    low_quality_docs = {
        doc_id: generate_text(rng, 80).upper().replace(" ", "!! ")
        for doc_id in range(100, 140)
    }
    benchmark_text = generate_text(rng, 20)
    base_text = generate_text(rng, 150)
    rows_to_drop = [
        (200, clean_docs[1]),
        (201, apply_random_edits(rng, base_text, 1)),
        (202, f"{generate_text(rng, 99)} {benchmark_text}"),
    ]
    rows = [
        *make_edge_case_rows(),
        *clean_docs.items(),
        *low_quality_docs.items(),
        (90, f"{base_text} token=0a1b2c3d4e5f6a7b8c9d"),
        *rows_to_drop,
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(-7, 130)]

    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    )
    expected = {
        *make_edge_case_rows()[2:],
        *clean_docs.items(),
        (90, f"{base_text} token=[SECRET]"),
    }
    expected_digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]
    actual = map(tuple, result_df.select("doc_id", "decoded_sha256").collect())
    assert sorted(actual, key=repr) == sorted(expected_digests, key=repr)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
