"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and banded alignment of word sequences."""

import string

import numpy as np
from xxhash import xxh3_64_intdigest

_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# The odd multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_POSITION_MASK = np.uint64(2**32 - 1)
_RANK_BATCH_SIZE = 4096
_SLIDE_OFFSETS = np.arange(64)


def tokenize(text: str) -> list[bytes]:
    """Lowercase the text and split it on ASCII whitespace and punctuation. A text with no words becomes one token."""
    return text.lower().encode().translate(_SEPARATORS).split() or [
        text.strip().encode()
    ]


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def labelled_kmers(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash each word k-mer together with its occurrence index. Fewer than `k` words form a single k-mer."""
    num_kmers = max(1, len(word_hashes) - k + 1)
    kmers = word_hashes[:num_kmers]
    for offset in range(1, min(k, len(word_hashes))):
        kmers = kmers * _FIRST_MIX + word_hashes[offset : offset + num_kmers]
    ordered = np.sort(kmers)
    if (ordered[1:] == ordered[:-1]).any():
        occurrence = np.empty(num_kmers, np.uint64)
        occurrence[np.argsort(kmers, kind="stable")] = np.arange(
            num_kmers
        ) - np.searchsorted(ordered, ordered)
        kmers = kmers + occurrence * _STEP
    return _mix_hash(kmers)


class Sketcher:
    """Takes the `picks` smallest k-mers under each of `tables` random permutations and hashes them in text order."""

    def __init__(self, tables: int, picks: int):
        self._picks = picks
        self._orders = (
            _mix_hash(np.arange(1, tables + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
        )[:, None]
        self._places = _mix_hash(
            self._orders + np.arange(picks, dtype=np.uint64)
        ) | np.uint64(1)

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        """Return one int64 signature per hash table."""
        min_ranks = None
        for start in range(0, len(kmers), _RANK_BATCH_SIZE):
            ranks = self._orders * kmers[start : start + _RANK_BATCH_SIZE]
            ranks &= ~_POSITION_MASK
            ranks |= np.arange(start, start + ranks.shape[1], dtype=np.uint64)
            ranks = ranks if min_ranks is None else np.hstack([min_ranks, ranks])
            ranks.partition(min(self._picks, ranks.shape[1]) - 1, axis=1)
            min_ranks = ranks[:, : self._picks]
        selected_kmers = kmers[np.sort(min_ranks & _POSITION_MASK, axis=1)]
        return (
            (selected_kmers * self._places[:, : selected_kmers.shape[1]])
            .sum(axis=1)
            .view(np.int64)
        )


def parity_bits(kmers: np.ndarray, parity_words: int) -> np.ndarray:
    """Return a bitmap of 64 * `parity_words` bits in which each k-mer flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of k-mers in which the sets differ.
    """
    counts = np.bincount(
        (kmers % np.uint64(64 * parity_words)).view(np.int64),
        minlength=64 * parity_words,
    )
    return np.packbits(counts & 1).view(np.int64)


def jaccard(first: np.ndarray, second: np.ndarray) -> float:
    """Return the Jaccard similarity of two sets of labelled k-mers."""
    intersection_size = len(np.intersect1d(first, second, assume_unique=True))
    return intersection_size / (len(first) + len(second) - intersection_size)


def banded_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> int | None:
    """Return the edit distance between two hash sequences, or None if it exceeds `max_edits`.

    The band widens by one diagonal on each side per edit, and only the furthest row on each diagonal is stored
    (Ukkonen, 1985). Memory is linear in the band width, and the search terminates early for similar texts.
    """
    rows, columns = len(first), len(second)
    if abs(rows - columns) > max_edits:
        return None
    # Pad with different sentinels so that match extension stops at the end of either sequence.
    first = np.concatenate([first, np.zeros(len(_SLIDE_OFFSETS), np.uint64)])
    second = np.concatenate([second, np.full(len(_SLIDE_OFFSETS), _STEP)])
    frontier = np.zeros(1, int)
    padding = np.full(2, -1)
    for edits in range(max_edits + 1):
        diagonals = np.arange(-edits, edits + 1)
        frontier = np.minimum(frontier, np.minimum(rows, columns - diagonals))
        active = np.flatnonzero((diagonals >= -rows) & (diagonals <= columns))
        while len(
            active := active[
                first[frontier[active]] == second[frontier[active] + diagonals[active]]
            ]
        ):
            lookahead = frontier[active, None] + _SLIDE_OFFSETS
            is_equal = first[lookahead] == second[lookahead + diagonals[active, None]]
            frontier[active] += np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
        if abs(columns - rows) <= edits and frontier[edits + columns - rows] == rows:
            return edits
        padded = np.concatenate([padding, frontier, padding])
        frontier = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
    return None


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _FIRST_MIX
    values = (values ^ values >> np.uint64(27)) * _SECOND_MIX
    return values ^ values >> np.uint64(31)
