"""Check licence matching against brute-force Dice coefficients for every passage and template."""

import re
from itertools import combinations, pairwise

import pytest

from farelake.llm.licence_templates import TEMPLATES
from farelake.llm.licences import summarise_licences_by_document, match_licences
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

FULL_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def extract_bigrams(text: str) -> set:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, rng, min_dice):
    template_bigrams = [(licence, extract_bigrams(text)) for licence, text in TEMPLATES]
    lines = [
        " ".join(
            f"{apply_random_edits(rng, text, rng.randrange(3))} {generate_text(rng, rng.randrange(len(text) // 5))}".split()
        )
        for _, text in rng.choices(TEMPLATES, k=400)
    ]
    expected = {}
    passages = (
        (doc_id, passage)
        for doc_id, line in enumerate(lines)
        for passage in [line, *re.split(r"[.!?] ", line)]
    )
    for doc_id, bigrams in (
        (doc_id, extract_bigrams(passage)) for doc_id, passage in passages
    ):
        neg_dice, licence = min(
            (-2 * len(bigrams & template) / (len(bigrams) + len(template)), licence)
            for licence, template in template_bigrams
        )
        if -neg_dice >= expected.get((doc_id, licence), min_dice):
            expected[doc_id, licence] = -neg_dice
    actual = match_licences(
        make_documents_df(spark, enumerate(lines)), min_dice=min_dice
    ).collect()
    assert len(expected) > 5
    assert {(row.doc_id, row.licence): row.dice for row in actual} == pytest.approx(
        expected
    )


def test_detects_licence_files_headers_and_notices_with_edge_case_rows(spark, rng):
    header = "\n".join(f"# {line}" for line in FULL_TEXTS["MPL-2.0"].splitlines())
    rows = [
        (
            1,
            "Copyright (c) 2020 A Made-Up Name\n\n"
            + FULL_TEXTS["BSD-3-Clause"].replace(". ", ".\n\n"),
        ),
        (2, f"#!/bin/sh\n#\n{header}\n\n{generate_text(rng, 200)}"),
        (
            3,
            f"{generate_text(rng, 20_000)}\n© 2021 Nobody Ltd. All rights reserved.\nRELEASED UNDER THE MIT LICENCE!",
        ),
        (4, "The license under the mat is all right."),
    ]
    docs_df = make_documents_df(spark, [*make_edge_case_rows(), *rows, rows[0]])
    summary_df = summarise_licences_by_document(docs_df, match_licences(docs_df))
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = {
        doc_id: (licence, 1, [licence])
        for doc_id, licence in {1: "BSD-3-Clause", 2: "MPL-2.0"}.items()
    }
    expected |= {
        3: (all_rights_reserved, 1, [all_rights_reserved, "MIT"])
    } | dict.fromkeys([*dict(make_edge_case_rows()), 4], (None, None, []))
    assert {row.doc_id: row[1:] for row in summary_df.collect()} == expected
    assert_no_python_udfs(summary_df)


def test_detects_multi_paragraph_header_in_long_document(spark, rng):
    bsd2_text, bsd3_text = (
        FULL_TEXTS[f"BSD-{count}-Clause"].replace(". THIS ", ".\n\nTHIS ")
        for count in (2, 3)
    )
    headers = [
        ("BSD-2-Clause", bsd2_text),
        ("BSD-3-Clause", "\n".join(f"# {line}" for line in bsd3_text.splitlines())),
        ("BSD-3-Clause", "\n\n\n\n".join(bsd3_text.split())),
        ("BSD-3-Clause", "this software\n\n" * 3000 + bsd3_text),
    ]
    texts = [
        f"{generate_text(rng, 300)}\n\n{header}\n\n{generate_text(rng, 2000)}"
        for _, header in headers
    ]
    actual = match_licences(make_documents_df(spark, enumerate(texts))).collect()
    assert sorted(actual) == [
        (doc_id, licence, 1) for doc_id, (licence, _) in enumerate(headers)
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_multi_paragraph_matches(spark, rng, min_dice):
    template_bigrams = [(licence, extract_bigrams(text)) for licence, text in TEMPLATES]
    rows = []
    expected = {}
    for doc_id, text in enumerate([*FULL_TEXTS.values()] * 2):
        words = re.findall(
            r"[^\W_]+",
            f"{generate_text(rng, 120)} {apply_random_edits(rng, text, rng.randrange(4))} {generate_text(rng, 120)}",
        )
        boundaries = [0, *sorted(rng.sample(range(1, len(words)), 16)), len(words)]
        rows.append(
            (
                doc_id,
                "\n\n".join(
                    " ".join(words[start:end]) for start, end in pairwise(boundaries)
                ),
            )
        )
        for bigrams in (
            extract_bigrams(" ".join(words[start:end]))
            for start, end in combinations(boundaries, 2)
        ):
            neg_dice, licence = min(
                (-2 * len(bigrams & template) / (len(bigrams) + len(template)), name)
                for name, template in template_bigrams
            )
            if -neg_dice >= expected.get((doc_id, licence), min_dice):
                expected[doc_id, licence] = -neg_dice
    actual = match_licences(make_documents_df(spark, rows), min_dice=min_dice).collect()
    assert len(expected) > 5
    assert {(row.doc_id, row.licence): row.dice for row in actual} == pytest.approx(
        expected
    )


def test_detects_spdx_tags_and_inline_notices(spark):
    rows = [
        (1, "// SPDX-License-Identifier: GPL-2.0-only\nint main(void);"),
        (
            2,
            "A small tool for maps. Licensed under the Apache License, Version 2.0. Patches are very welcome here!",
        ),
        (3, "# SPDX-License-Identifier: Unheard-Of"),
    ]
    actual = match_licences(make_documents_df(spark, rows)).collect()
    assert sorted(row[:2] for row in actual) == [(1, "GPL-2.0"), (2, "Apache-2.0")]


def test_empty_documents_or_templates_return_no_matches(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        summarise_licences_by_document(empty_df, match_licences(empty_df)).collect()
        == []
    )
    assert (
        match_licences(
            make_documents_df(spark, [(1, "All rights reserved")]), templates=[]
        ).collect()
        == []
    )
