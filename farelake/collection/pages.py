"""Classify result pages as successful, blocked or empty."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, lower, struct, when

from farelake.collection.cards import CARD_CLASS
from farelake.functions.binding import let, with_column_once
from farelake.functions.markup import count_elements
from farelake.operators.frames import ensure_parallelism
from farelake.scratch import materialize
from farelake.sources.tables import read_table

# Phrases that indicate the site blocked a search, matched case-insensitively.
BLOCKED_PAGE_PHRASES = ("captcha", "verify you're a human")
MAX_ATTEMPTS = 3
SEARCH_KEYS = ("destination", "flight_date")


def has_no_content() -> Column:
    """Check whether `html` is null or empty, e.g. after a timeout."""
    return col("html").isNull() | (col("html") == "")


def is_blocked() -> Column:
    """Check whether `html`, including its markup, contains any of `BLOCKED_PAGE_PHRASES`."""
    has_phrase = let(
        lower("html"),
        lambda text: reduce(
            or_, (text.contains(phrase) for phrase in BLOCKED_PAGE_PHRASES)
        ),
    )
    return coalesce(has_phrase, lit(False))


def classify_fetch_outcome(has_cards: Column) -> Column:
    """Classify the outcome of the fetch that returned `html`."""
    return (
        when(has_no_content(), "no_content")
        .when(is_blocked(), "blocked")
        .when(~has_cards, "no_results")
        .otherwise("ok")
    )


def with_outcome(pages: DataFrame) -> DataFrame:
    """Add the number of `cards` and the `outcome`: 'no_content', 'blocked', 'no_results' or 'ok'."""
    pages_with_counts = with_column_once(
        pages, "cards", coalesce(count_elements("html", "div", CARD_CLASS), lit(0))
    )
    return with_column_once(
        pages_with_counts, "outcome", classify_fetch_outcome(col("cards") > 0)
    )


def with_retry_flag(outcomes: DataFrame) -> DataFrame:
    """Add `retry`: true for a search's latest page if it is retryable and the search has never succeeded."""
    is_retryable = col("outcome").isin("blocked", "no_content") & (
        col("attempt") < MAX_ATTEMPTS
    )
    latest_pages = outcomes.groupBy(*SEARCH_KEYS).agg(
        F.max(struct("fetched_at", "page_id", is_retryable.alias("retry"))).alias(
            "last"
        ),
        bool_or(col("outcome") == "ok").alias("succeeded"),
    )
    retries = latest_pages.filter(col("last.retry") & ~col("succeeded")).select(
        "last.page_id", "last.retry"
    )
    return outcomes.join(retries, "page_id", "left").fillna({"retry": False})


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as successful, blocked or empty, and flag the fetches to retry."""
    pages = ensure_parallelism(read_table(spark, data_dir, "result_pages"))
    outcomes = materialize(with_outcome(pages).drop("html", "url"))
    return with_retry_flag(outcomes).select("page_id", "cards", "outcome", "retry")
