"""Test windowed SimHash against a majority-vote reference, and contamination detection on injected passages."""

import math

import pytest
from pyspark.sql.functions import array, col, explode, lit

from farelake.llm import decontamination
from farelake.llm.corpus import exclude_documents
from farelake.llm.decontamination import WINDOW_SIZES, find_benchmark_items
from farelake.operators.frames import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def items(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


def test_window_simhash_matches_bitwise_majority_of_features(spark, rng):
    words_df = create_local_df(
        spark, [(generate_text(rng, 330).split(),)], "words array<string>"
    )
    features = words_df.selectExpr(
        "transform(sequence(0, 328), at -> xxhash64(words[at], words[at + 1]))"
    ).first()[0]
    expected = {
        (start, size): sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(feature >> bit & 1 for feature in window) > size
        )
        for size in WINDOW_SIZES
        for start in range(len(features) - size + 1)
        for window in [features[start : start + size]]
    }
    actual = decontamination._compute_simhashes(words_df, WINDOW_SIZES).collect()
    assert len(actual) == len(expected)
    assert {
        (row.start, row.size): row.fingerprint % 2**64 for row in actual
    } == expected


def test_block_keys_match_all_fingerprints_within_hamming_radius(spark, rng):
    item = create_local_df(
        spark,
        [(1, 6, 5, list("abcdef"))],
        "item int, length int, item_size int, words array<string>",
    )
    index = decontamination._build_fingerprint_index(
        item.withColumn("stretch_size", lit(5)), [5], blocks=4
    )
    masks = [sum(1 << bit for bit in rng.sample(range(64), 7)) for _ in range(2000)]
    probes = create_local_df(
        spark,
        [((mask + 2**63) % 2**64 - 2**63, 5) for mask in masks],
        "mask bigint, size int",
    )
    probes = probes.withColumn(
        "fingerprint", col("mask").bitwiseXOR(index.first().item_fingerprint)
    )
    candidates = probes.withColumn(
        "key", explode(array(*decontamination._block_keys(4)))
    ).join(index, "key")
    assert candidates.select("mask").distinct().count() == len(set(masks))


@pytest.mark.parametrize(
    "index_rows", [1_000_000, 15_000], ids=["one pass", "two passes"]
)
def test_matches_only_contaminated_documents(spark, rng, index_rows):
    short = generate_text(rng, 5)
    medium = generate_text(rng, 24)
    long = generate_text(rng, 300)
    benchmark = [
        (1, short),
        (2, medium),
        (2, medium),
        (None, medium),
        (3, long),
        (4, None),
        (5, ""),
        (6, "ka lo"),
    ]
    words = long.split(" ")
    injected_rows = [
        (1, short),
        (2, f"{generate_text(rng, 40_000)} {medium.upper().replace(' ', '!! ')}"),
        (
            3,
            " ".join(
                [
                    generate_text(rng, 250),
                    *words[:100],
                    "extra",
                    *words[100:200],
                    *words[202:],
                    generate_text(rng, 9),
                ]
            ),
        ),
        (4, " ".join([*words[:150], generate_text(rng, 200)])),
        (5, " ".join(reversed(medium.split()))),
        (None, f"{long} {long}"),
    ]
    docs = make_documents_df(
        spark, [*make_edge_case_rows(), *injected_rows, injected_rows[0]]
    )
    matches = find_benchmark_items(docs, items(spark, benchmark), index_rows=index_rows)
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches.collect()}
    assert actual == {
        (1, 1): 1,
        (2, 2): 1,
        (2, None): 1,
        (3, 3): pytest.approx(286 / 296),
        (None, 3): 1,
    }
    assert_no_python_udfs(matches)
    clean_docs = exclude_documents(docs, matches)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [
        -7,
        -7,
        -7,
        -5,
        -4,
        -3,
        -2,
        -1,
        4,
        5,
    ]


def test_finds_all_edited_items_meeting_similarity_threshold(spark, rng):
    def get_shingles(text: str) -> set:
        words = text.split()
        return {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}

    originals = [
        " ".join(f"q{item_id}w{pos}" for pos in range(rng.randrange(9, 120)))
        for item_id in range(600)
    ]
    passages = [
        apply_random_edits(rng, text, rng.randint(1, 1 + text.count(" ") // 20))
        for text in originals
    ]
    similarities = [
        len(get_shingles(original) & get_shingles(edited)) / len(get_shingles(original))
        for original, edited in zip(originals, passages)
    ]
    expected = {
        (item_id, item_id): similarity
        for item_id, similarity in enumerate(similarities)
        if similarity >= 0.8
    }
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
            for doc_id, text in enumerate(passages)
        ],
    )
    actual = find_benchmark_items(docs, items(spark, enumerate(originals))).collect()
    assert 200 < len(actual) == len(expected) < len(originals)
    assert {
        (row.doc_id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected)


def test_finds_item_regardless_of_insertion_length(spark, rng):
    words = [f"w{pos}" for pos in range(40)]
    insertions = [(20, 8), (20, 5000), (6, 300), (34, 300)]
    contaminated = [
        " ".join(
            [
                generate_text(rng, 30),
                *words[:pos],
                generate_text(rng, num_words),
                *words[pos:],
            ]
        )
        for pos, num_words in insertions
    ]
    docs = make_documents_df(
        spark, enumerate([*contaminated, " ".join(words[:30] * 2)])
    )
    actual = find_benchmark_items(docs, items(spark, [(1, " ".join(words))])).collect()
    assert {row.doc_id: row.similarity for row in actual} == pytest.approx(
        dict.fromkeys(range(4), 32 / 36)
    )


def test_finds_edited_items_nested_in_other_items(spark, rng):
    inner_items = [[f"q{item_id}w{pos}" for pos in range(40)] for item_id in range(60)]
    # Items of 40 and 60 words share a `stretch_size`, so every span of an inner item also occurs in its outer item.
    outer_items = [
        [generate_text(rng, 10), *words, generate_text(rng, 10)]
        for words in inner_items
    ]
    contaminated = [
        [
            generate_text(rng, 30),
            *words[:20],
            "changed",
            *words[21:],
            generate_text(rng, 30),
        ]
        for words in inner_items
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, contaminated)))
    actual = find_benchmark_items(
        docs, items(spark, enumerate(map(" ".join, inner_items + outer_items)))
    ).collect()
    expected = {(item_id, item_id): 31 / 36 for item_id in range(60)}
    assert {
        (row.doc_id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected)


def test_downweights_template_shared_by_all_items(spark, rng):
    template = generate_text(rng, 44)
    questions = [
        " ".join(f"q{item_id}w{pos}" for pos in range(8)) for item_id in range(30)
    ]
    benchmark = items(
        spark,
        [
            (item_id, f"{template} {question}")
            for item_id, question in enumerate(questions)
        ],
    )
    docs = make_documents_df(
        spark,
        [
            (1, f"{template} {generate_text(rng, 20)}"),
            (2, f"{template} {questions[7]}"),
        ],
    )
    actual = {
        (row.doc_id, row.item_id): row.similarity
        for row in find_benchmark_items(docs, benchmark, 0).collect()
    }
    assert actual[1, 0] == pytest.approx(
        40 * math.log(2) / (40 * math.log(2) + 8 * math.log(31))
    )
    assert [pair for pair, similarity in actual.items() if similarity >= 0.8] == [
        (2, 7)
    ]


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, "one two three four five")]
    assert (
        find_benchmark_items(make_documents_df(spark, []), items(spark, rows)).collect()
        == []
    )
    assert (
        find_benchmark_items(make_documents_df(spark, rows), items(spark, [])).collect()
        == []
    )
