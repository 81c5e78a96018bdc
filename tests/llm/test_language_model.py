"""Test context-tree weighting against its recursive definition, and the unigram baseline against token counts."""

import math
from collections import Counter, defaultdict

import pytest

from farelake.llm import sharded_counts
from farelake.llm.language_model import score_documents, train_language_model
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix, context with the most recent byte first, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for byte_pos in range(depth, len(data)):
        bits = f"{data[byte_pos]:08b}"
        yield from (
            (
                bits[:bit_pos],
                data[byte_pos - depth : byte_pos][::-1],
                int(bits[bit_pos]),
            )
            for bit_pos in range(8)
        )


def weighted_probability(events: list[tuple[bytes, int]]) -> float:
    kt_estimate = 1.0
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= (bit_counts[bit] + 0.5) / (sum(bit_counts) + 1)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"<end of text>"]


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_recursive_context_tree_weighting(spark, depth):
    training_texts = [
        "the cat sat on the mat",
        "The cat ate the rat",
        "the cat ate the rat",
        "ça va",
        None,
    ]
    events_by_prefix = defaultdict(list)
    for prefix, *event in (
        bit_context
        for text in training_texts
        for bit_context in iter_bit_contexts(text, depth)
    ):
        events_by_prefix[prefix].append(event)

    def compute_expected_score(text: str) -> float:
        ratios = (
            weighted_probability([*events_by_prefix[prefix], event])
            / weighted_probability(events_by_prefix[prefix])
            for prefix, *event in iter_bit_contexts(text, depth)
        )
        return sum(map(math.log10, ratios))

    eval_texts = ["the rat sat", "THE CAT", "zü?", ""]
    model = train_language_model(
        make_documents_df(spark, enumerate(training_texts)), depth
    )
    actual = (
        score_documents(make_documents_df(spark, enumerate(eval_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        [compute_expected_score(text) for text in eval_texts]
    )
    assert actual[0].bits_per_byte == pytest.approx(
        -compute_expected_score(eval_texts[0]) * math.log2(10) / 12
    )


def test_baseline_is_exact_and_scores_are_independent_of_block_size(
    spark, rng, monkeypatch
):
    training_rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(rng, 80)) for doc_id in range(30)),
    ]
    eval_rows = [
        *training_rows,
        (100, generate_text(rng, 80)),
        (101, "".join(rng.choices("abcdefgh ", k=500))),
    ]
    token_counts = Counter(
        token for _, text in training_rows for token in tokenize(text)
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in token_counts for token in tokenize(text)),
            "base_score": sum(
                math.log10(token_counts[token] + 1) for token in tokenize(text)
            )
            - len(tokenize(text))
            * math.log10(token_counts.total() + len(token_counts) + 1),
        }
        for doc_id, text in eval_rows
    ]
    actual = score_documents(
        make_documents_df(spark, eval_rows),
        train_language_model(make_documents_df(spark, training_rows)),
    ).cache()
    assert_same_rows(actual.drop("score", "bits_per_byte"), expected)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in actual.collect()}
    assert bits_per_byte[100] < 2.5 < 6 < bits_per_byte[101]

    monkeypatch.setattr(sharded_counts, "TASK_KEYS", 100)
    model = train_language_model(
        make_documents_df(spark, training_rows), block_bytes=10_000
    )
    assert_same_rows(
        score_documents(make_documents_df(spark, eval_rows), model, block_bytes=7_000),
        actual,
    )


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    model = train_language_model(make_documents_df(spark, []))
    row = score_documents(make_documents_df(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.bits_per_byte) == (
        3,
        0,
        0,
        pytest.approx(8),
    )
    assert score_documents(make_documents_df(spark, []), model).collect() == []
