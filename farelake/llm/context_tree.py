"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) computed from byte n-gram counts.

Each byte is decomposed into eight binary decisions, identified by the preceding bits. Every decision has its own
tree of byte contexts. A node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's
probabilities. These probabilities depend only on counts, so the corpus can be counted in any order.

An n-gram is packed into an integer: the predicted byte is least significant, with the context above it and the
most recent context byte most significant. A node key has the same layout, but replaces the predicted byte with
a leading 1 followed by the bits decided so far.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from farelake.llm.sharded_counts import lookup_keys, sum_by_key

# This byte never occurs in valid UTF-8, so it serves as both start padding and the end-of-text marker.
BOUNDARY = b"\xff"

_BITS_LEFT = np.arange(8, 0, -1)


class TreeLevel(NamedTuple):
    """Sorted nodes at one depth, their P(bit = 1) estimates, and their mixing weights against deeper levels."""

    nodes: np.ndarray
    estimate: np.ndarray
    weight: np.ndarray


class LevelStatistics(NamedTuple):
    """Inputs for building a level: sorted n-grams, their counts, and the log probability of each node's children."""

    grams: np.ndarray
    counts: np.ndarray
    children: tuple[np.ndarray, np.ndarray] | None = None


def extract_ngrams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte and end-of-text marker, and the n-gram count of each text."""
    lengths = np.array([len(text) + 1 for text in texts])
    padded = b"".join(BOUNDARY * depth + text + BOUNDARY for text in texts) + bytes(8)
    windows = np.ndarray(len(padded) - 8 - depth, "<i8", padded, strides=(1,)).copy()
    ngrams = (windows & (256**depth - 1)) << 8 | (windows >> 8 * depth) & 255
    padding_indices = (
        np.cumsum(lengths + depth)[:-1, None] - np.arange(1, depth + 1)
    ).ravel()
    return np.delete(ngrams, padding_indices), lengths


def build_levels(
    stats: LevelStatistics, num_levels: int
) -> tuple[list[TreeLevel], LevelStatistics]:
    """Build `num_levels` levels bottom-up from `stats`, and return them with the statistics for the next level."""
    levels = []
    for _ in range(num_levels):
        nodes, bits = _to_bit_decisions(stats.grams)
        nodes, inverse = np.unique(nodes.ravel(), return_inverse=True)
        zeros, ones = (
            np.bincount(
                2 * inverse + bits.ravel(), stats.counts.repeat(8), 2 * len(nodes)
            )
            .reshape(-1, 2)
            .T
        )
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        log_weighted, weight = log_kt, np.ones(len(nodes))
        if stats.children is not None:
            log_weighted = np.logaddexp(log_kt, stats.children[1]) - math.log(2)
            weight = (1 + np.tanh((log_kt - stats.children[1]) / 2)) / 2
        levels.append(TreeLevel(nodes, (ones + 0.5) / (zeros + ones + 1), weight))
        lower_order_counts = sum_by_key(_drop_oldest_byte(stats.grams), stats.counts)
        stats = LevelStatistics(
            *lower_order_counts, sum_by_key(_drop_oldest_byte(nodes), log_weighted)
        )
    return levels, stats


def log10_probabilities(ngrams: np.ndarray, levels: Iterable[TreeLevel]) -> np.ndarray:
    """Return log10 P(byte | context) for each n-gram, mixing all levels from the deepest to the root."""
    nodes, bits = _to_bit_decisions(ngrams)
    prob_one = np.full(nodes.shape, 0.5)
    for level in levels:
        is_seen, indices = lookup_keys(level.nodes, nodes)
        prob_one[is_seen] += level.weight[indices] * (
            level.estimate[indices] - prob_one[is_seen]
        )
        nodes = _drop_oldest_byte(nodes)
    return np.log10(np.where(bits, prob_one, 1 - prob_one).prod(axis=1))


def _to_bit_decisions(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    context = ngrams[:, None] & ~255
    byte = ngrams[:, None] & 255
    return context | (256 | byte) >> _BITS_LEFT, byte >> (_BITS_LEFT - 1) & 1


def _drop_oldest_byte(keys: np.ndarray) -> np.ndarray:
    return keys >> 16 << 8 | keys & 255


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values = np.unique(values)
    return np.fromiter(map(math.lgamma, unique_values), float)[
        np.searchsorted(unique_values, values)
    ]
