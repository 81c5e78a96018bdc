"""Synthetic text and edge-case rows for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelake.operators.frames import create_local_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "bé", "or", "in", "que", "da", "vo"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row words lines counts statistics score digest text_hash owner repository kind start end gaps tail masked
node class bucket count first stays rank item size key features block n_tokens token_ids licence dice passage bigrams
list radius part copies refers_to quality _salt _salts _right_doc_id""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).capitalize()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in `text`."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice([[], [new_word], [words[pos], new_word]])
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding columns that conflict with internal names."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").withColumn(
            "source", lit("web")
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and repartition into three partitions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))).repartition(
        3
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and very long text, null and duplicate ids and a duplicate row."""
    rng = random.Random(1)
    duplicate_row = (-7, generate_text(rng, 30))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "雪が降る 🙂 Ωμέγα İSTANBUL x\x00y"),
        (-5, generate_text(rng, long_text_words)),
        (None, generate_text(rng, 20)),
        duplicate_row,
        duplicate_row,
        (-7, generate_text(rng, 25)),
    ]


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "InPandas", "InArrow"))
