"""Document quality classifier: a sparse rule ensemble that uses only language-agnostic text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    get,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    xxhash64,
)

from farelake.functions.binding import with_column_once
from farelake.llm.corpus import select_texts, sanitised_text
from farelake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from farelake.operators.frames import alias_columns

TRAINING_ROWS = 20_000
PENALTY = 0.002
THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    penalty: float = PENALTY,
) -> RuleEnsemble:
    """Train on the 0/1 `quality` column of `labels`, using at most `training_rows` documents sampled by id hash.

    Labels that are null or have no matching document are ignored. Duplicate rows count once, and a document with
    both labels counts once per label. With no labels, the model scores every text 0.5.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("quality").cast("int")
    )
    valid_labels = valid_labels.filter(col("quality").isin(0, 1)).distinct()
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sort_keys = xxhash64("doc_id"), "quality"
    labelled = select_texts(docs).join(
        broadcast(valid_labels.orderBy(*sort_keys).limit(training_rows)), "doc_id"
    )
    sample = (
        with_statistics(labelled).select("doc_id", "quality", "statistics").distinct()
    )
    table = (
        sample.orderBy(*sort_keys, "statistics")
        .limit(training_rows)
        .select("quality", "statistics.*")
        .toArrow()
    )
    features = {name: table[name].to_numpy() for name in table.column_names[1:]}
    return fit_rule_ensemble(features, table["quality"].to_numpy(), penalty)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full text is high quality, without a shuffle.

    Null and empty texts are scored with all statistics equal to 0. Duplicate rows are preserved, and other
    columns are dropped.
    """
    return with_statistics(select_texts(docs)).select(
        "doc_id", model.probability(col("statistics")).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    with_features = with_statistics(
        docs.select(struct("*").alias("row"), sanitised_text())
    )
    scored = with_column_once(
        with_features, "score", model.probability(col("statistics"))
    )
    return scored.filter(col("score") >= threshold).select("row.*")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` struct column of features computed from `text`."""
    temp_columns = {
        "words": regexp_extract_all("text", lit(r"\S+"), 0),
        "lines": array_remove(split("text", "\n"), ""),
        "marks": regexp_replace("text", r"[\p{Ll} ]+", ""),
    }
    counts = {
        "characters": length("text"),
        "words": size("words"),
        "distinct_words": size(array_distinct("words")),
        "echoes": size(
            F.filter("words", lambda word, index: word == get("words", index + 1))
        ),
        "lines": size("lines"),
        "distinct_lines": size(array_distinct("lines")),
        "capitals": regexp_count("marks", lit(r"\p{Lu}")),
        "digits": regexp_count("marks", lit(r"\d")),
        "stops": regexp_count("marks", lit(r"[.,]")),
        "symbols": regexp_count("marks", lit(r"[!#$%&*+<=>@^_`{|}~\\]")),
    }
    with_counts = with_column_once(
        docs.withColumns(temp_columns), "counts", struct(*alias_columns(counts))
    )
    count = col("counts").getField

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    features = {
        "words": count("words").cast("double"),
        "characters_per_word": safe_divide(count("characters"), count("words")),
        "words_per_line": safe_divide(count("words"), count("lines")),
        "distinct_word_share": safe_divide(count("distinct_words"), count("words")),
        "vocabulary_growth": safe_divide(
            log1p(count("distinct_words")), log1p(count("words"))
        ),
        "echoed_word_share": safe_divide(count("echoes"), count("words")),
        "distinct_line_share": safe_divide(count("distinct_lines"), count("lines")),
        "capital_share": safe_divide(count("capitals"), count("characters")),
        "digit_share": safe_divide(count("digits"), count("characters")),
        "symbol_share": safe_divide(count("symbols"), count("characters")),
        "stops_per_word": safe_divide(count("stops"), count("words")),
    }
    return with_column_once(
        with_counts, "statistics", struct(*alias_columns(features))
    ).drop("counts", *temp_columns)
