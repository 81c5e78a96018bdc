"""Detect credentials and distinguish live secrets from examples by ownership, using only Spark expressions.

Regex patterns extract candidates. A candidate shared by many owners across many repositories is treated as a
documentation example; one that has few owners and looks random is probably live. Only candidate digests are
shuffled or stored. Span offsets are zero-based code point positions with an exclusive end.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from farelake.functions.binding import let
from farelake.llm.corpus import text_hash, select_texts
from farelake.operators.joins import lookup_join
from farelake.scratch import carry_over


class Detector(NamedTuple):
    """A regex rule. The candidate is capture `group`, which must end the match and be at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Candidates from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
# A long token with digits and mixed case. This is a weak signal, so it is reported only when classified as live.
OPAQUE_DETECTOR = Detector(
    "opaque",
    r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
)

BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{6}"
MIN_DISTINCT_CHARACTERS = 5
MASK = "[SECRET]"

_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Ownership:
    """Owner and repository column names, and the minimum count of each to classify a value as an example.

    Repositories are counted separately per owner. All null owners count as a single owner.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def find_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Return one row per candidate with `kind`, `start`, `end`, `digest`, `owners`, `repositories` and `verdict`.

    The verdict is 'example' if the value is widely copied, else 'live' if it looks random, else 'placeholder'.
    `match_start` is the offset of the full match, which for an assignment includes the name before the value.
    `doc_id` and `text_hash` identify the text. Null and empty texts have no findings; duplicate rows count once.
    """
    ownership_cols = (
        col(getattr(ownership, name)).cast("string").alias(name)
        for name in ("owner", "repository")
    )
    candidates = carry_over(
        _extract_candidates(select_texts(docs, text_hash(), *ownership_cols))
    )
    by_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_stats = by_owner.groupBy("digest").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )
    has_many_owners = col("owners") >= ownership.example_owners
    is_example = has_many_owners & (
        col("repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_random"), "live")
        .otherwise("placeholder")
    )
    classified = lookup_join(
        candidates.drop("owner", "repository").distinct(),
        digest_stats,
        ["digest"],
        "inner",
    )
    classified = classified.withColumn("verdict", verdict).drop("looks_random")
    return classified.filter(col("kind").isin(BASE_KINDS) | (col("verdict") == "live"))


def spans_by_document(
    docs: DataFrame, findings: DataFrame, whole_matches: bool = False
) -> DataFrame:
    """Return `doc_id`, `spans` of (kind, start, end) and the example count `n_examples` for each row of `docs`.

    Every base finding is a span, and every live value adds one of kind 'live'. Spans are sorted by start and
    then by kind, in detector order. Duplicate rows are preserved, and other columns are dropped.
    With `whole_matches`, a base span covers the full regex match instead of just the value.
    """
    kinds = lit([*BASE_KINDS, "live"])
    span_kinds = array_intersect(array("kind", "verdict"), kinds)
    exploded = findings.select(
        *_TEXT_KEY,
        "match_start",
        "start",
        "end",
        "verdict",
        explode(span_kinds).alias("kind")
    )
    if whole_matches:
        is_base = col("kind").isin(BASE_KINDS)
        exploded = exploded.withColumn(
            "start", when(is_base, col("match_start")).otherwise(col("start"))
        )
    span = struct(
        "start", array_position(kinds, col("kind")).alias("order"), "end", "kind"
    )
    doc_spans = exploded.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_set(span)).alias("spans"),
        count_if(col("verdict") == "example").alias("n_examples"),
    )
    spans = transform(
        "spans",
        lambda x: struct(*(x[name].alias(name) for name in ("kind", "start", "end"))),
    )
    return lookup_join(
        select_texts(docs, text_hash()).drop("text"), doc_spans, _TEXT_KEY
    ).select(
        "doc_id",
        coalesce(spans, array()).alias("spans"),
        coalesce("n_examples", lit(0)).alias("n_examples"),
    )


def redact(docs: DataFrame, findings: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each finding in `docs` with `mask`. Overlapping or adjacent spans are merged into one mask.

    Rows without findings are unchanged. In other rows, only `text` and `n_chars` (if present) are updated.
    """
    preceding = (
        Window.partitionBy(*_TEXT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = findings.withColumn("covered", F.max("end").over(preceding))
    starts_new_mask = col("covered").isNull() | (col("start") > col("covered"))
    gap = struct(coalesce("covered", lit(0)).alias("start"), col("start").alias("end"))
    gaps = with_max_end.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_list(when(starts_new_mask, gap))).alias("gaps"),
        F.max("end").alias("tail"),
    )
    text = col("row.text")
    unmasked_parts = transform(
        "gaps", lambda x: substr(text, x["start"] + 1, x["end"] - x["start"])
    )
    masked = array_join(
        array_append(unmasked_parts, substr(text, col("tail") + 1)), mask
    )
    joined = lookup_join(
        select_texts(docs, text_hash(), struct("*").alias("row")).drop("text"),
        gaps,
        _TEXT_KEY,
    )
    row = col("row").withField("text", coalesce("masked", text))
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return joined.withColumn("masked", masked).select(row.alias("row")).select("row.*")


def _extract_candidates(df: DataFrame) -> DataFrame:
    """Extract candidates. Spark does not report match offsets, so use running sums of gap and match lengths."""
    matches = concat(*map(_extract_matches, (*BASE_DETECTORS, OPAQUE_DETECTOR)))
    row_key = [*_TEXT_KEY, "owner", "repository"]
    exploded = df.select(*row_key, inline(matches)).distinct()
    end = F.sum("advance").over(Window.partitionBy(*row_key, "kind").orderBy("number"))
    candidates = exploded.withColumn("end", end).filter("is_long_enough")
    start = (col("end") - col("length")).alias("start")
    match_start = (col("end") - col("match_length")).alias("match_start")
    return candidates.select(
        *row_key, "kind", start, "end", match_start, "digest", "looks_random"
    )


def _extract_matches(detector: Detector) -> Column:
    """Return all leftmost non-overlapping matches, each with its end offset relative to the previous match's end."""

    def build_match_struct(match: Column, index: Column, gaps: Column) -> Column:
        value = (
            regexp_extract(match, detector.pattern, detector.group)
            if detector.group
            else match
        )
        has_enough_distinct_chars = (
            size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        return struct(
            lit(detector.kind).alias("kind"),
            index.alias("number"),
            (F.length(gaps[index]) + F.length(match)).alias("advance"),
            F.length(match).alias("match_length"),
            F.length(value).alias("length"),
            (F.length(value) >= detector.min_length).alias("is_long_enough"),
            sha2(value, 256).alias("digest"),
            (has_enough_distinct_chars & ~value.rlike(PLACEHOLDER_PATTERN)).alias(
                "looks_random"
            ),
        )

    def build_match_array(matches: Column) -> Column:
        gaps_expr = when(size(matches) > 0, split("text", detector.pattern))
        return let(
            gaps_expr,
            lambda gaps: transform(
                matches, lambda match, i: build_match_struct(match, i, gaps)
            ),
        )

    return let(regexp_extract_all("text", lit(detector.pattern), 0), build_match_array)
