"""Check the rule ensemble's held-out accuracy and compare its Spark expression with NumPy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import struct

from farelake.llm.quality import filter_by_quality, score_quality, train_quality_model
from farelake.llm.rule_ensemble import fit_rule_ensemble
from farelake.operators.frames import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_sparse_ensemble_learns_interaction_and_spark_scores_match_numpy(spark):
    np_rng = np.random.default_rng(0)
    features = dict(zip("abcd", np_rng.random((4, 4000)), strict=True))
    true_labels = (features["a"] > 0.4) & (features["b"] <= 0.7)
    noisy_labels = (true_labels ^ (np_rng.random(4000) < 0.05)).astype(int)
    model = fit_rule_ensemble(
        {name: column[:3000] for name, column in features.items()},
        noisy_labels[:3000],
        penalty=0.005,
    )
    assert 1 <= len(model.weights) <= 12
    assert " if a > 0." in str(model)

    rule_masks = {
        rule: np.all([condition.holds(features) for condition in rule], axis=0)
        for rule in model.weights
    }
    expected = 1 / (
        1
        + np.exp(
            -model.intercept
            - sum(weight * rule_masks[rule] for rule, weight in model.weights.items())
        )
    )
    features_df = create_local_df(
        spark,
        zip(*features.values(), strict=True),
        "a double, b double, c double, d double",
    )
    assert [
        row[0]
        for row in features_df.select(model.probability(struct(*"abcd"))).collect()
    ] == pytest.approx(expected)
    assert np.mean((expected > 0.5)[3000:] == true_labels[3000:]) > 0.98
    for rule, weight in model.weights.items():
        assert np.mean(
            ((noisy_labels - expected) * rule_masks[rule])[:3000]
        ) == pytest.approx(0.005 * np.sign(weight), abs=2e-4)


def test_detects_low_quality_text_in_held_out_documents(spark, rng):
    # Generate the low-quality examples by deliberately corrupting clean text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(sorted(text.split()[:6] * 20)),
    ]
    rows = [
        (doc_id, generate_text(rng, rng.randrange(10, 300))) for doc_id in range(600)
    ]
    rows = [
        (doc_id, text if doc_id % 4 else rng.choice(corruptions)(text))
        for doc_id, text in rows
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    model = train_quality_model(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), training_rows=300
    )
    assert model == train_quality_model(
        docs_df.repartition(5),
        create_local_df(spark, labels[::-1], LABEL_SCHEMA),
        training_rows=300,
    )

    scored_df = score_quality(docs_df, model)
    scores = scored_df.collect()
    assert len(scores) == 609 and all(0 < row.score < 1 for row in scores)
    assert (
        np.mean(
            [
                (row.score >= 0.3) == (row.doc_id % 4 > 0)
                for row in scores
                if (row.doc_id or 0) >= 400
            ]
        )
        >= 0.98
    )
    assert_no_python_udfs(scored_df)
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in scores if row.score >= 0.3
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1)], 0.75), ([(1, 0), (1, 1)], 0.5)]
)
def test_too_few_labels_give_a_constant_score(spark, marks, score):
    docs_df = make_documents_df(spark, [(1, "Some text."), (2, None)])
    model = train_quality_model(docs_df, create_local_df(spark, marks, LABEL_SCHEMA))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score, score])
    assert score_quality(make_documents_df(spark, []), model).collect() == []
