"""Detect licences by the Dice coefficient of word bigrams, using only native Spark expressions.

A licence may cover a whole document, a span of paragraphs, one paragraph, a line or a sentence, so all of these are
compared with the templates. Text is first normalised to ignore case, punctuation, comment markers, the
'licence'/'license' spelling difference and copyright statements.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    floor,
    get,
    lit,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from farelake.functions.binding import let, with_column_once
from farelake.llm.corpus import WORD_PATTERN, hash_bigrams, select_texts
from farelake.llm.licence_templates import TEMPLATES
from farelake.operators.frames import create_local_df
from farelake.operators.joins import join_on_keys

MIN_DICE = 0.8

# Matches a dated copyright statement at the start of a line, up to the end of its sentence.
COPYRIGHT_PATTERN = r"(?m)^[ \t#*/;-]*(?:copyright|\(c\)|©)(?: \(c\)| ©)? ?\d{4}[^.\n]*"
PARAGRAPH_BREAK = r"\n[ \t\r#*/;-]*\n"
SENTENCE_BREAK = r"[.!?]\s"


def match_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return one row per `doc_id` and `licence` that is the best match for some passage, with its highest `dice`.

    `templates` is an in-memory list of (licence, text) pairs, which bounds the broadcast size. Ties within a
    passage go to the first licence by name. Null and empty texts never match, and rows with the same id are
    treated as one document.
    """
    templates_df = create_local_df(
        docs.sparkSession, templates, "licence string, text string"
    )
    templates_df = templates_df.select(
        "licence", _words(_normalise_text("text")).alias("words")
    )
    templates_df = templates_df.withColumn("wording", _bigrams(col("words"))).filter(
        F.size("wording") > 0
    )

    # Dice >= t requires an overlap of at least t / (2 - t) of each set, which also bounds the ratio of their sizes.
    min_overlap = min_dice / (2 - min_dice) - 1e-9
    template_rows = templates_df.collect()
    known_bigrams = sorted({bigram for row in template_rows for bigram in row.wording})
    anchor_words = sorted(
        {
            word
            for row in template_rows
            for word in _select_anchor_words(row.words, min_overlap)
        }
    )
    size = F.size("bigrams")
    template_size = F.size("wording")
    min_size = ceil(template_size * min_overlap)
    max_size = floor(template_size / min_overlap)
    templates_by_size = templates_df.withColumn(
        "size_class", explode(sequence(_size_bucket(min_size), _size_bucket(max_size)))
    )

    max_bigrams = (
        max((len(row.wording) for row in template_rows), default=0) / min_overlap
    )
    passages = _extract_passages(
        docs,
        anchor_words,
        lambda paragraphs: _find_candidate_spans(
            paragraphs, known_bigrams, min_overlap, max_bigrams
        ),
    )
    candidates = passages.filter(
        (size > 0)
        & (
            _count_unknown_bigrams(col("bigrams"), known_bigrams)
            <= size * (1 - min_overlap)
        )
    )
    pairs = candidates.withColumn("size_class", _size_bucket(size)).join(
        broadcast(templates_by_size), "size_class"
    )
    dice = 2 * F.size(array_intersect("bigrams", "wording")) / (size + template_size)
    matches = (
        pairs.filter(size.between(min_size, max_size))
        .withColumn("dice", dice)
        .filter(col("dice") >= min_dice)
    )

    best_licence = min_by("licence", struct(-col("dice"), "licence")).alias("licence")
    best_per_passage = matches.groupBy("doc_id", xxhash64("bigrams")).agg(
        best_licence, F.max("dice").alias("dice")
    )
    return best_per_passage.groupBy("doc_id", "licence").agg(
        F.max("dice").alias("dice")
    )


def summarise_licences_by_document(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the best `licence` (first by name on ties), its `dice` and all matched `licences` for each `doc_id`.

    Unmatched documents get a null `licence` and `dice` and an empty `licences` array. Other columns are dropped.
    """
    summary = matches.groupBy("doc_id").agg(
        min_by("licence", struct(-col("dice"), "licence")).alias("licence"),
        F.max("dice").alias("dice"),
        sort_array(collect_set("licence")).alias("licences"),
    )
    all_docs = join_on_keys(
        select_texts(docs).select("doc_id").distinct(), summary, ["doc_id"], "left"
    )
    return all_docs.withColumn("licences", coalesce("licences", array()))


def _normalise_text(text: str) -> Column:
    return replace(
        regexp_replace(lower(text), COPYRIGHT_PATTERN, ""), lit("licenc"), lit("licens")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    return array_distinct(hash_bigrams(words))


def _select_anchor_words(words: Sequence[str], min_overlap: float) -> Iterator[str]:
    """Yield a template's words, longest first, until a passage containing none of them cannot reach `min_overlap`."""
    bigrams = remaining = set(pairwise(words))
    for word in sorted(set(words), key=lambda word: (-len(word), word)):
        if len(remaining) < min_overlap * len(bigrams):
            return
        remaining = {bigram for bigram in remaining if word not in bigram}
        yield word


def _count_unknown_bigrams(bigrams: Column, known_bigrams: Sequence[int]) -> Column:
    """Count the bigrams that do not appear in any template."""
    return F.size(F.filter(bigrams, lambda bigram: ~bigram.isin(known_bigrams)))


def _extract_passages(
    docs: DataFrame, anchor_words: Sequence[str], find_spans: Callable[[Column], Column]
) -> DataFrame:
    """Return the `bigrams` of each passage, for documents that contain at least one anchor word."""
    text = col("normalised")
    normalised_docs = with_column_once(
        select_texts(docs), "normalised", _normalise_text("text")
    )
    paragraphs, lines, sentences = (
        split(text, pattern) for pattern in (PARAGRAPH_BREAK, "\n", SENTENCE_BREAK)
    )
    segments = array_distinct(concat(array(text), paragraphs, lines, sentences))
    # With two paragraphs, the only multi-paragraph span is the full text, which is already included.
    spans = when(F.size(paragraphs) > 2, find_spans(paragraphs)).otherwise(array())
    passages = concat(
        transform(segments, lambda segment: _bigrams(_words(segment))), spans
    )
    candidate_docs = normalised_docs.filter(
        exists(_words(text), lambda word: word.isin(anchor_words))
    )
    return candidate_docs.select("doc_id", explode(passages).alias("bigrams"))


def _find_candidate_spans(
    paragraphs: Column,
    known_bigrams: Sequence[int],
    min_overlap: float,
    max_bigrams: float,
) -> Column:
    """Return the bigrams of every span of consecutive paragraphs that could match a template, in a single pass.

    A span stays open until it has too many total or unknown bigrams to match any template. Each open span is a
    superset of the next, so spans of equal size are identical and can be deduplicated, however repetitive the text.
    """

    def prune_spans(spans: Column) -> Column:
        distinct_spans = F.filter(
            spans, lambda span, i: ~F.size(span).eqNullSafe(F.size(get(spans, i + 1)))
        )
        within_limit = F.filter(
            distinct_spans, lambda span: F.size(span) <= max_bigrams
        )
        return F.filter(
            within_limit,
            lambda span: _count_unknown_bigrams(span, known_bigrams)
            <= max_bigrams * (1 - min_overlap),
        )

    def merge_paragraph(state: Column, words: Column) -> Column:
        def extend_spans(new_bigrams: Column) -> Column:
            return transform(state["open"], lambda span: array_union(span, new_bigrams))

        def build_next_state(spans: Column) -> Column:
            candidates = F.filter(
                spans,
                lambda span: _count_unknown_bigrams(span, known_bigrams)
                <= F.size(span) * (1 - min_overlap),
            )
            found = concat(state["found"], candidates)
            return struct(
                F.slice(words, -1, 1).alias("last_word"),
                spans.alias("open"),
                found.alias("found"),
            )

        extended_spans = let(_bigrams(concat(state["last_word"], words)), extend_spans)
        return let(
            let(concat(extended_spans, array(_bigrams(words))), prune_spans),
            build_next_state,
        )

    empty_words = array().cast("array<string>")
    empty_spans = array().cast("array<array<bigint>>")
    initial_state = struct(
        empty_words.alias("last_word"),
        empty_spans.alias("open"),
        empty_spans.alias("found"),
    )
    paragraph_words = F.filter(
        transform(paragraphs, _words), lambda words: F.size(words) > 0
    )
    return aggregate(
        paragraph_words, initial_state, merge_paragraph, lambda state: state["found"]
    )


def _size_bucket(size: Column) -> Column:
    """Bucket sizes on a logarithmic scale, so the range join on size can run as an equi-join."""
    return floor(4 * log2(size))
