"""Score texts with byte-level context-tree weighting and a word unigram baseline with add-one smoothing.

Both models lowercase ASCII letters, train on the full training text, and are not updated during scoring. The
baseline splits on ASCII whitespace, appends one end-of-text token, and identifies tokens by a 64-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline
from xxhash import xxh3_64_intdigest

from farelake.llm import context_tree
from farelake.llm.context_tree import LevelStatistics, TreeLevel
from farelake.llm.sharded_counts import (
    BLOCK_BYTES,
    ShardedCounts,
    block_count,
    count_keys,
    lookup_keys,
    score_texts,
    unpacked,
)
from farelake.llm.tasks import broadcast_object, map_rows

DEPTH = 4
MAX_DEPTH = 6
# Contexts that end in the same two bytes form a subtree, and share a shard. The two levels above them have
# at most 257 × 255 nodes, and are broadcast.
SHARD_DEPTH = 2


@dataclass(frozen=True)
class LanguageModel:
    """Distributed byte n-gram and word counts, plus the top levels of the context trees."""

    grams: ShardedCounts
    top_levels: list[TreeLevel]
    words: ShardedCounts


def train_language_model(
    docs: DataFrame, depth: int = DEPTH, block_bytes: int = BLOCK_BYTES
) -> LanguageModel:
    """Train on contexts of up to `depth` bytes. Null texts are treated as empty, and duplicate rows are all counted."""
    if not SHARD_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SHARD_DEPTH} to {MAX_DEPTH} bytes.")
    n_shards = block_count(docs, block_bytes)
    ngram_counts = count_keys(docs, _NgramExtractor(depth), n_shards)
    return LanguageModel(
        ngram_counts,
        _build_top_levels(ngram_counts, depth),
        count_keys(docs, _WordExtractor(), n_shards),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score the full text of each row.

    `score` is the log10 probability of the bytes and the end-of-text symbol, and `bits_per_byte` is the code length
    per symbol. `base_score` is the baseline's log10 probability of the `n_tokens` tokens, of which `n_known` were
    seen in training.

    A null or empty text contains only the end-of-text symbol. With no training data, every byte costs 8 bits.
    Duplicate rows are preserved, and other columns are dropped.
    """
    tree_scorer = _TreeScorer(
        model.grams.scheme.depth, broadcast_object(docs.sparkSession, model.top_levels)
    )
    word_scorer = _WordScorer(model.words.total + model.words.distinct + 1)
    scores = score_texts(
        docs,
        [(model.grams, tree_scorer), (model.words, word_scorer)],
        block_count(docs, block_bytes),
    )
    return scores.select(
        "doc_id",
        *(col(name).cast("bigint") for name in ("n_tokens", "n_known")),
        "base_score",
        "score",
        (-col("score") * np.log2(10) / col("symbols")).alias("bits_per_byte"),
    )


@dataclass(frozen=True)
class _NgramExtractor:
    depth: int

    def keys(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return context_tree.extract_ngrams([text.lower() for text in texts], self.depth)

    def shard_keys(self, keys: np.ndarray) -> np.ndarray:
        subtree_ids = keys >> 8 * (self.depth + 1 - SHARD_DEPTH)
        return subtree_ids * 0x9E3779B1 >> 16


class _WordExtractor:
    def keys(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        token_lists = [[*text.lower().split(), b""] for text in texts]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(token_lists)), np.uint64
        )
        return hashes.view(np.int64), np.array([len(tokens) for tokens in token_lists])

    def shard_keys(self, keys: np.ndarray) -> np.ndarray:
        return keys


@dataclass(frozen=True)
class _TreeScorer:
    depth: int
    top_levels: Broadcast
    columns = ("score", "symbols")

    def values(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        levels = _build_subtrees(keys, counts, self.depth)[0] + self.top_levels.value
        known_log_probs = context_tree.log10_probabilities(keys, levels)

        def score_ngrams(ngrams: np.ndarray) -> np.ndarray:
            result, (is_known, indices) = np.empty(len(ngrams)), lookup_keys(
                keys, ngrams
            )
            result[is_known] = known_log_probs[indices]
            result[~is_known] = context_tree.log10_probabilities(
                ngrams[~is_known], levels
            )
            return result

        return score_ngrams

    def terms(self, values: np.ndarray) -> list[np.ndarray]:
        return [values, np.ones(len(values), bool)]


@dataclass(frozen=True)
class _WordScorer:
    denominator: int
    columns = ("n_tokens", "n_known", "base_score")

    def values(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        def lookup_counts(word_hashes: np.ndarray) -> np.ndarray:
            result, (is_known, indices) = np.zeros(len(word_hashes)), lookup_keys(
                keys, word_hashes
            )
            result[is_known] = counts[indices]
            return result

        return lookup_counts

    def terms(self, values: np.ndarray) -> list[np.ndarray]:
        return [
            np.ones(len(values), bool),
            values > 0,
            np.log10((values + 1) / self.denominator),
        ]


def _build_subtrees(
    keys: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[list[TreeLevel], LevelStatistics]:
    return context_tree.build_levels(
        LevelStatistics(keys, counts), depth - SHARD_DEPTH + 1
    )


def _build_top_levels(ngram_counts: ShardedCounts, depth: int) -> list[TreeLevel]:
    """Aggregate subtree statistics across all shards and build the top tree levels from them."""

    def summarize_shards(shards: Iterator[dict]) -> Iterator[dict]:
        for shard in shards:
            _, stats = _build_subtrees(*unpacked(shard), depth)
            yield {"is_node": False, "key": stats.grams, "value": stats.counts}
            yield {
                "is_node": True,
                "key": stats.children[0],
                "value": stats.children[1],
            }

    shard_stats = map_rows(
        ngram_counts.rows,
        summarize_shards,
        "is_node boolean, key array<bigint>, value array<double>",
    )
    totals = (
        shard_stats.select("is_node", inline(arrays_zip("key", "value")))
        .groupBy("is_node", "key")
        .sum("value")
    )
    is_node, keys, values = (
        column.to_numpy() for column in totals.toArrow().sort_by("key").columns
    )
    stats = LevelStatistics(
        keys[~is_node], values[~is_node], (keys[is_node], values[is_node])
    )
    return context_tree.build_levels(stats, SHARD_DEPTH)[0]
