"""Detect benchmark contamination in documents with sliding-window SimHash, using only native Spark expressions.

1. Compute a 64-bit SimHash over the word bigrams of each window, with one window per item size at every word
   position. Item sizes are rounded down to `WINDOW_SIZES`; an item is indexed by all its windows of that size.
2. Use multi-index hashing (Norouzi, Punjani and Fleet, 2012) to find every indexed fingerprint within the Hamming
   radius: with radius // 2 + 1 blocks, two such fingerprints differ by at most one bit in some block. Edits can
   push a fingerprint outside the radius, so items are also indexed by spans short enough that one must stay intact.
   A span shared by several items is indexed once, and hits on it are resolved to items by their rarest shingles.
3. Verify each candidate (document, item) pair. It matches if the text contains enough of the item's five-word
   shingles, at any position. Shingles are weighted by inverse frequency in the benchmark to discount shared templates.
"""

import math
from collections.abc import Sequence
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from farelake.functions.binding import let, with_column_once
from farelake.llm.corpus import (
    hash_bigrams,
    extract_words,
    text_hash,
    select_texts,
    sanitised_text,
)
from farelake.operators.frames import union_all
from farelake.operators.joins import join_on_keys, lookup_join
from farelake.scratch import carry_over, materialize_with_metric

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
HAMMING_RADIUS = 7
# Measured in bigrams. Sizes are odd so the majority vote for a fingerprint bit can never tie.
WINDOW_SIZES = (3, 5, 9, 13, 19, 27, 39, 55)
# Maximum index rows per broadcast. A larger index requires multiple passes over the documents.
INDEX_ROWS = 1_000_000
SEGMENT_WINDOWS = 256


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    index_rows: int = INDEX_ROWS,
) -> DataFrame:
    """Return one row per matching `doc_id` and benchmark `item_id`, with their `similarity`.

    Matching ignores case and punctuation. Verbatim items are always found, as are edited items that retain
    `min_similarity` of their shingles by both count and weight, regardless of insertions or overlap with other
    items. Null texts, and texts or items shorter than a shingle, never match. Rows with the same id are treated as
    one document or item, and other columns are dropped.
    """
    items = benchmark.select("item_id", extract_words(sanitised_text()).alias("words"))
    items = items.filter(F.size("words") >= SHINGLE_WORDS).withColumns(
        {
            "item": xxhash64("words"),
            "item_size": _window_size(F.size("words") - 1),
            "length": F.size("words"),
        }
    )
    length, blocks = col("length"), radius // 2 + 1
    items = items.withColumn(
        "stretch_size", _window_size(_min_intact_bigrams(length, min_similarity))
    )
    n_keys = F.sum(
        (length - col("item_size")) * (64 + blocks) + length - col("stretch_size")
    )
    items, (n_items, n_keys, item_sizes, span_sizes) = materialize_with_metric(
        items,
        struct(
            F.count("*"), n_keys, collect_set("item_size"), collect_set("stretch_size")
        ),
        carry_over,
    )
    unique_items = items.drop("item_id").distinct()
    sizes = sorted({*item_sizes, *span_sizes}) or WINDOW_SIZES[:1]

    index = _build_fingerprint_index(unique_items, sizes, blocks)
    n_passes = max(1, math.ceil((n_keys or 0) / index_rows))
    probes = _compute_simhashes(
        select_texts(docs).select("doc_id", extract_words("text").alias("words")), sizes
    )
    probes = probes.withColumn("key", explode(array(*_block_keys(blocks))))
    is_within_radius = (
        bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint"))) <= radius
    )
    bucket = pmod(xxhash64("item", "item_fingerprint"), lit(n_passes))
    hits = union_all(
        probes.join(broadcast(index.filter(bucket == i)), "key")
        for i in range(n_passes)
    )
    hits = carry_over(hits.filter(is_within_radius).select("doc_id", "item").distinct())

    weights = carry_over(_compute_shingle_weights(unique_items, n_items))
    doc_shingles = carry_over(_find_document_shingles(docs, hits, weights))
    candidates = _generate_candidate_pairs(hits, doc_shingles, weights, min_similarity)
    matches = _score_candidate_pairs(candidates, doc_shingles, weights).filter(
        col("similarity") >= min_similarity
    )
    matches_with_ids = lookup_join(
        matches, items.select("item", "item_id").distinct(), ["item"], "inner"
    )
    return matches_with_ids.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity")
    )


def _window_size(n_bigrams: Column) -> Column:
    return array_max(F.filter(lit(list(WINDOW_SIZES)), lambda size: size <= n_bigrams))


def _min_intact_bigrams(n_words: Column, min_similarity: float) -> Column:
    """Return how many consecutive bigrams must stay intact if an edited item retains `min_similarity` of its shingles.

    An edit between two intact spans removes every shingle that crosses it, which bounds the number of spans.
    """
    n_shingles = n_words - SHINGLE_WORDS + 1
    min_retained = least(ceil(n_shingles * min_similarity - 1e-9), n_shingles)
    max_spans = floor((n_shingles - min_retained) / (SHINGLE_WORDS - 1)) + 1
    return ceil(min_retained / max_spans) + SHINGLE_WORDS - 2


def _block_bounds(blocks: int) -> list[tuple[int, int]]:
    return list(pairwise(64 * block // blocks for block in range(blocks + 1)))


def _block_keys(blocks: int) -> list[Column]:
    """Build one join key per `fingerprint` block from its bits, its block index and the window `size`."""
    return [
        F.expr(
            f"((fingerprint << {64 - high}) >>> {64 - high + low}) ^ (bigint((size << 6) | {block}) << 32)"
        )
        for block, (low, high) in enumerate(_block_bounds(blocks))
    ]


def _build_fingerprint_index(
    items: DataFrame, sizes: Sequence[int], blocks: int
) -> DataFrame:
    """Index each item-sized window by its block keys and by all keys at Hamming distance 1 from them.

    An intact span matches its fingerprint exactly, so it needs only one key. A span shared by several items is
    deduplicated to a single row with a null `item`.
    """
    is_item_sized = col("size") == col("item_size")
    is_span = col("size") == col("stretch_size")
    windows = carry_over(
        _compute_simhashes(items, sizes).filter(is_item_sized | is_span)
    )
    uniqueness_flags = windows.groupBy("fingerprint").agg(
        (F.min("item") == F.max("item")).alias("is_own")
    )
    item = when(is_item_sized | col("is_own"), col("item")).alias("item")
    windows = windows.join(uniqueness_flags, "fingerprint")
    windows = windows.select(
        item, "size", "fingerprint", is_item_sized.alias("is_item_sized")
    ).distinct()

    def expand_key(key: Column, bounds: tuple[int, int]) -> Column:
        bit_masks = F.expr(
            f"transform(sequence(0, {bounds[1] - bounds[0] - 1}), bit -> 1L << bit)"
        )
        flipped_keys = transform(bit_masks, key.bitwiseXOR)
        return array_append(flipped_keys, key)

    expanded_keys = concat(*map(expand_key, _block_keys(blocks), _block_bounds(blocks)))
    keys = when(col("is_item_sized"), expanded_keys).otherwise(
        array(_block_keys(blocks)[0])
    )
    return windows.select(
        explode(keys).alias("key"), "item", col("fingerprint").alias("item_fingerprint")
    )


def _compute_simhashes(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Replace `words` with the `start`, `size` and `fingerprint` of every window of the given sizes.

    The 64 vote counters are bit-sliced, with one integer per bit plane, so they are updated together. Each window
    extends the counts of the next smaller one, so every feature is added once per start position.
    """
    key_cols = [name for name in df.columns if name != "words"]
    df, retained_cols = _explode_window_starts(df, key_cols, sizes), [
        *key_cols,
        "first",
        "features",
        "step",
    ]
    bit_planes = []
    aliases = (f"bits_{i}" for i in count())
    for prev_size, size in pairwise(
        [0, *(size for size in WINDOW_SIZES if size <= max(sizes))]
    ):
        exprs = {
            next(aliases): f"coalesce(get(features, step + {offset}), 0L)"
            for offset in range(prev_size, size)
        }
        bit_planes = _add_votes(bit_planes, exprs, aliases)
        if size in sizes:
            exprs[f"fingerprint_{size}"] = _count_exceeds_sql(bit_planes, size // 2)
            retained_cols.append(f"fingerprint_{size}")
        df = df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in exprs.items()))
        # The generator splits the generated Java method here, keeping it small enough for the JVM to compile.
        df = df.select(inline(array(struct(*retained_cols, *bit_planes))))
    fingerprints = posexplode(array(*(f"fingerprint_{size}" for size in sizes))).alias(
        "number", "fingerprint"
    )
    df = df.select("*", fingerprints).withColumn(
        "size", get(lit(list(sizes)), "number")
    )
    full_windows = df.filter(col("step") + col("size") <= F.size("features"))
    return full_windows.select(
        *key_cols, (col("first") + col("step")).alias("start"), "size", "fingerprint"
    )


def _explode_window_starts(
    df: DataFrame, key_cols: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Explode to one row per window start. Each row keeps only a segment of `features`, which bounds the row size."""
    last_start = greatest(F.size("features") - min(sizes), lit(0))
    return (
        with_column_once(df, "features", hash_bigrams(col("words")))
        .withColumn(
            "first", explode(sequence(lit(0), last_start, lit(SEGMENT_WINDOWS)))
        )
        .select(
            *key_cols,
            "first",
            F.slice("features", col("first") + 1, SEGMENT_WINDOWS + max(sizes)).alias(
                "features"
            ),
        )
        .withColumn(
            "step",
            explode(sequence(lit(0), least(last_start, lit(SEGMENT_WINDOWS - 1)))),
        )
    )


def _add_votes(bit_planes: list[str], exprs: dict[str, str], aliases) -> list[str]:
    """Add the features in `exprs` to the counts using carry-save adders, appending their SQL to `exprs` in place."""
    carries, sums = list(exprs), []
    while carries or len(sums) < len(bit_planes):
        addends = [*carries, *bit_planes[len(sums) : len(sums) + 1]]
        carries = []
        while len(addends) > 1:
            a, b, c = [*addends, "0L"][:3]
            sum_col, carry_col = next(aliases), next(aliases)
            exprs |= {
                sum_col: f"{a} ^ {b} ^ {c}",
                carry_col: f"({a} & {b}) | ({c} & ({a} | {b}))",
            }
            addends = [*addends[3:], sum_col]
            carries.append(carry_col)
        sums += addends
    return sums


def _count_exceeds_sql(bit_planes: Sequence[str], threshold: int) -> str:
    """Build SQL for the mask of bits whose count exceeds `threshold`, given `bit_planes` least significant first."""
    sql = "0L"
    for position, plane in enumerate(bit_planes):
        sql = f"({plane} {'&' if threshold >> position & 1 else '|'} {sql})"
    return sql


def _shingles(words: Column) -> Column:
    def build_shingles(words: Column) -> Column:
        end_words = F.slice(words, SHINGLE_WORDS, F.size(words))
        return transform(
            end_words,
            lambda _, index: concat_ws(" ", F.slice(words, index + 1, SHINGLE_WORDS)),
        )

    return array_distinct(let(words, build_shingles))


def _compute_shingle_weights(items: DataFrame, n_items: int) -> DataFrame:
    """Weight each `shingle` by inverse frequency across items and return its `share` of each item's total weight."""
    shingles = items.select("item", explode(_shingles(col("words"))).alias("shingle"))
    weights = shingles.groupBy("shingle").agg(
        log1p(n_items / F.count("*")).alias("weight")
    )
    weighted = shingles.join(weights, "shingle")
    totals = weighted.groupBy("item").agg(F.sum("weight").alias("total"))
    return weighted.join(totals, "item").select(
        "item", "shingle", (col("weight") / col("total")).alias("share")
    )


def _find_document_shingles(
    docs: DataFrame, hits: DataFrame, weights: DataFrame
) -> DataFrame:
    """Find the benchmark shingles in documents with a hit. Scans the full text, since insertions can shift them."""
    candidate_docs = lookup_join(
        select_texts(docs), hits.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    texts = candidate_docs.select("doc_id", text_hash(), "text")
    shingles = texts.select(
        "doc_id",
        "text_hash",
        explode(_shingles(extract_words("text"))).alias("shingle"),
    )
    return lookup_join(
        shingles, weights.select("shingle").distinct(), ["shingle"], "left_semi"
    ).distinct()


def _generate_candidate_pairs(
    hits: DataFrame, doc_shingles: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the (`doc_id`, `item`) pairs to verify, expanding a hit on a shared span to every item it could match.

    Uses prefix filtering: an item's most common shingles cannot produce a match while their total weight is below
    `min_similarity`, so a text must contain a rarer one. This avoids pairing a text that only quotes a template
    with every item that uses it.
    """
    cumulative_window = Window.partitionBy("item").orderBy("share", "shingle")
    rare_shingles = weights.withColumn(
        "reached", F.sum("share").over(cumulative_window)
    ).filter(col("reached") >= min_similarity - 1e-9)
    is_shared = col("item").isNull()
    unresolved = lookup_join(
        doc_shingles, hits.filter(is_shared).select("doc_id"), ["doc_id"], "left_semi"
    )
    resolved = lookup_join(
        unresolved, rare_shingles.select("shingle", "item"), ["shingle"], "inner"
    )
    return hits.filter(~is_shared).union(resolved.select("doc_id", "item")).distinct()


def _score_candidate_pairs(
    candidates: DataFrame, doc_shingles: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute the `similarity` of each (`doc_id`, `item`) pair, separately for every text with that id."""
    overlap = join_on_keys(
        lookup_join(candidates, weights, ["item"], "inner"),
        doc_shingles,
        ["doc_id", "shingle"],
    )
    return overlap.groupBy("doc_id", "item", "text_hash").agg(
        F.round(F.sum("share"), 9).alias("similarity")
    )
