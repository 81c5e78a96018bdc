"""Check the BPE automaton and Viterbi token counter against the `tokenizers` library and brute force."""

import itertools
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from farelake.llm import bpe
from farelake.llm.corpus import resolve_tokenizer_path
from farelake.llm.jobs import BPE_FILE, PIECE_FILE
from farelake.llm.token_counts import UnigramCounter, count_tokens
from farelake.operators.frames import create_local_df
from tests.llm.support import make_documents_df, make_edge_case_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "▁",
    "'s",
    "'ll",
    "a",
    "the",
    "é",
    "12",
    "²",
    "!",
    "🙂",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "࢏", "\U000323b0"])
    | st.text(max_size=4)
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteBpe.from_file(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))


def apply_bpe_merges(word: bytes, merges) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = [b"".join(merge)]
    return tokens


def build_reference_unigram_tokenizer(
    scores: dict[str, float], byte_fallback: bool
) -> Tokenizer:
    reserved_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    reference = Tokenizer(
        models.Unigram(
            [*((piece, 0.0) for piece in reserved_pieces), *scores.items()],
            0,
            byte_fallback,
        )
    )
    reference.pre_tokenizer = pre_tokenizers.Metaspace()
    return reference


def test_automaton_accepts_exactly_the_canonical_bpe_tokenizations(rng):
    for _ in range(60):
        vocab, merges = [b"a", b"b"], []
        while len(merges) < 7:
            merge = rng.choice(vocab), rng.choice(vocab)
            if b"".join(merge) not in vocab:
                merges.append(merge)
                vocab.append(b"".join(merge))
        automaton = bpe.TokenAutomaton(merges)
        arc_by_label = {label: automaton.labels.index(label) for label in vocab}
        for tokens in itertools.product(vocab, repeat=3):
            state, word = automaton.start, b"".join(tokens)
            for token in tokens:
                state = (
                    state
                    if state is None
                    else automaton.step(state, arc_by_label[token])
                )
            expected = apply_bpe_merges(word, merges)
            assert (state is not None) == (list(tokens) == expected)
            assert [automaton.labels[arc] for arc in automaton.path(word)] == expected


@given(text=TEXTS)
@trials(max_examples=400, deadline=None, database=None)
def test_encode_matches_reference_tokenizer(tokenizer, library, text):
    packed_ids = tokenizer.encode(text)
    assert (
        np.frombuffer(packed_ids, "<u4").tolist()
        == library.encode(text, add_special_tokens=False).ids
    )
    assert tokenizer.decode(packed_ids) == text


def test_decode_matches_reference_tokenizer(tokenizer, library, rng):
    for _ in range(300):
        ids = [
            rng.choice([rng.randrange(256), rng.randrange(50_300), 50_256])
            for _ in range(8)
        ]
        assert tokenizer.decode(np.array(ids, "<u4").tobytes()) == library.decode(
            ids, skip_special_tokens=False
        )


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier"):
        bpe.TokenAutomaton([(b"ab", b"c"), (b"a", b"b")])


def test_bpe_round_trips_edge_case_rows(spark, tokenizer, library):
    rows = [*make_edge_case_rows(), (1, "a" * 20_001)]
    actual = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), tokenizer), tokenizer
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    for row in actual:
        ids = library.encode(row.text, add_special_tokens=False).ids
        assert (row.n_tokens, np.frombuffer(row.token_ids, "<u4").tolist()) == (
            len(ids),
            ids,
        )
    assert bpe.encode(make_documents_df(spark, []), tokenizer).collect() == []
    # This text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, tokenizer), tokenizer).first().text
        == "a\N{REPLACEMENT CHARACTER}"
    )
    assert (
        bpe.decode(
            create_local_df(spark, [("old", None)], "text string, token_ids binary"),
            tokenizer,
        )
        .first()
        .text
        == ""
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_token_counts_match_reference_for_ties_and_unknown_characters(
    rng, byte_fallback
):
    for _ in range(60):
        pieces = (
            rng.choice(["", "▁"]) + "".join(rng.choices("abé", k=rng.randint(0, 4)))
            for _ in range(14)
        )
        scores = {
            piece: -float(len(piece) + rng.randrange(2)) for piece in pieces if piece
        }
        counter = UnigramCounter(scores, byte_fallback)
        reference = build_reference_unigram_tokenizer(scores, byte_fallback)
        for text in (
            "".join(rng.choices("aabbé z", k=rng.randrange(25))) for _ in range(40)
        ):
            assert counter.count(text) == len(reference.encode(text).ids)


def test_counts_tokens_in_edge_case_rows_with_real_vocabulary(spark):
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_FILE)
    )
    reference = build_reference_unigram_tokenizer(
        {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(259, len(model))
        },
        True,
    )
    counter = UnigramCounter.from_file(resolve_tokenizer_path(PIECE_FILE))
    rows = [*make_edge_case_rows(), (1, "".join(FRAGMENTS))]
    expected = Counter(
        (doc_id, len(reference.encode(text or "").ids)) for doc_id, text in rows
    )
    assert (
        Counter(
            map(tuple, count_tokens(make_documents_df(spark, rows), counter).collect())
        )
        == expected
    )
    assert count_tokens(make_documents_df(spark, []), counter).collect() == []
