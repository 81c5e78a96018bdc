"""Check Order MinHash clustering against a brute-force pairwise comparison."""

import itertools
from collections import Counter

import numpy as np
import pytest

from farelake.llm import near_duplicates, order_minhash
from farelake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def cluster_by_brute_force(texts: list[str]) -> dict[int, int]:
    doc_words = [order_minhash.tokenize(text) for text in texts]
    kmers = [
        Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        for words in doc_words
    ]
    cluster_ids = dict(enumerate(range(len(texts))))
    for left, right in itertools.combinations(cluster_ids, 2):
        intersection_size = (kmers[left] & kmers[right]).total()
        union_size = (kmers[left] | kmers[right]).total()
        if (
            cluster_ids[left] != cluster_ids[right]
            and 5 * intersection_size >= 4 * union_size
        ):
            if 5 * edit_distance(doc_words[left], doc_words[right]) <= max(
                len(doc_words[left]), len(doc_words[right])
            ):
                min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
                cluster_ids = {
                    doc_id: min_id if cluster_id == max_id else cluster_id
                    for doc_id, cluster_id in cluster_ids.items()
                }
    return cluster_ids


def test_banded_distance_is_exact_within_band(rng):
    for _ in range(600):
        shared = [1, 2] * rng.choice([0, 0, 50])
        left, right = (
            rng.choices([1, 2, 3], k=rng.randint(1, 9))
            + shared
            + rng.choices([1, 2], k=2)
            for _ in "ab"
        )
        band = rng.randrange(12)
        distance = edit_distance(left, right)
        actual = order_minhash.banded_distance(np.uint64(left), np.uint64(right), band)
        assert actual == (distance if distance <= band else None)


def test_sketches_are_sensitive_to_order_and_repetition(rng):
    def compute_sketch(words: list[bytes]) -> np.ndarray:
        return order_minhash.Sketcher(400, 5).sketch(
            order_minhash.labelled_kmers(order_minhash.hash_words(words), 5)
        )

    words = order_minhash.tokenize(generate_text(rng, 9000))
    assert 0.5 < np.mean(compute_sketch(words) == compute_sketch(words[:8100])) < 0.68
    assert (
        np.mean(compute_sketch(words) == compute_sketch(words[4500:] + words[:4500]))
        < 0.12
    )
    assert (
        np.mean(compute_sketch(words[:50] * 2) == compute_sketch(words[:50] * 8)) < 0.02
    )


def test_parity_bits_give_lower_bound_on_symmetric_difference(rng):
    for size in (3, 300, 30_000):
        left, right = (
            {rng.randrange(2 * size) * 7919 for _ in range(size)} for _ in "ab"
        )
        bits = [
            order_minhash.parity_bits(np.uint64(list(kmers)), 32).view(np.uint64)
            for kmers in (left, right)
        ]
        assert (
            0.8 * min(len(left ^ right), 900)
            <= np.bitwise_count(bits[0] ^ bits[1]).sum()
            <= len(left ^ right)
        )


@pytest.mark.parametrize(
    "pivots", [near_duplicates.PIVOTS, 2], ids=["one turn", "several turns"]
)
def test_clusters_match_brute_force(spark, rng, monkeypatch, pivots):
    monkeypatch.setattr(near_duplicates, "PIVOTS", pivots)
    common_prefix = generate_text(rng, 90)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 200)]
    words = generate_text(rng, 300).split(" ")
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(90)),
        *(
            f"{common_prefix} {generate_text(rng, rng.choice([5, 15, 40]))}"
            for _ in range(30)
        ),
        *edit_chain,
        " ".join(words),
        " ".join(words[150:] + words[:150]),
        *(generate_text(rng, 60) for _ in range(10)),
        "one two three four five six seven eight",
        "one two three four five six seven eight nine",
    ]
    rng.shuffle(texts)
    expected = cluster_by_brute_force(texts)
    cluster_sizes = Counter(expected.values())
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert {row.doc_id: (row.class_id, row.class_size) for row in actual} == {
        doc_id: (cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in expected.items()
    }
    assert cluster_sizes[expected[texts.index(" ".join(words))]] == 1
    assert cluster_sizes[expected[texts.index(edit_chain[0])]] == 13


def test_short_texts_cluster_with_copies_one_word_longer(spark):
    lengths = [7, 8, 10, 12] * 50 + [9] * 2000
    texts = [
        " ".join(f"t{pair_id}w{i}" for i in range(n + extra_words))
        for pair_id, n in enumerate(lengths)
        for extra_words in (0, 1)
    ]
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    expected = {
        doc_id: doc_id if lengths[doc_id // 2] == 7 else doc_id - doc_id % 2
        for doc_id in range(len(texts))
    }
    assert {row.doc_id: row.class_id for row in actual} == expected


def test_keeps_one_representative_per_cluster_with_edge_case_rows(spark, rng):
    rows = make_edge_case_rows()
    long_text, null_id_text = rows[4][1], rows[5][1]
    rows += enumerate(
        [
            apply_random_edits(rng, long_text, 200),
            null_id_text.upper(),
            "Hi there!",
            "hi, there",
            "hi",
            "?!",
        ],
        start=1,
    )
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -7,
        -7,
        -5,
        -4,
        -3,
        2,
        3,
        5,
        6,
    ]


def test_repeated_near_duplicate_rows_do_not_fan_out(spark, rng):
    text = generate_text(rng, 200)
    clusters_df = cluster_near_duplicates(
        make_documents_df(
            spark, [(2, text)] * 3 + [(1, apply_random_edits(rng, text, 1))]
        )
    )
    assert sorted(clusters_df.collect()) == [(1, 1, 4)] + [(2, 1, 4)] * 3


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
