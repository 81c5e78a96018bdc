"""Byte-level BPE encoding and decoding using a tokenization automaton.

The merges are compiled into a deterministic automaton over tokens that accepts exactly the sequences BPE can
produce (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Encoding finds the
unique accepted path whose arc labels form the word; decoding concatenates the arc labels along a path.

Token ids are stored in a binary column as little-endian uint32, the format training data loaders memory-map.
"""

import json
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Regex, pre_tokenizers

from farelake.llm.corpus import select_texts
from farelake.llm.tasks import WordCache, broadcast_object, iter_chunks

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace character classes.
PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# A space before non-whitespace always starts a word, so the segments between matches can be cached independently.
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
# Unicode planes from this code point onwards contain no letters, numbers or whitespace.
SCRIPT_PLANES_END = 0x40000
ID_BYTES = 4

_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, token_ids binary"

Merge = tuple[bytes, bytes]


class TokenAutomaton:
    """A tokenization DFA compiled from a list of BPE merges.

    Construction starts from one state with a self-loop for every byte. The gadget for a merge (u, v) adds an
    arc uv alongside every path u, v, and redirects the u arcs to a copy of their target with no v arc. All arcs
    with the same label therefore share a target, and a state is identified by the labels it disallows. Label
    ids are assigned so that each gadget removes one contiguous range, which lets a row of the transition table
    be stored as a short list of range bounds.
    """

    def __init__(self, merges: Sequence[Merge]):
        label_ids, removed_counts = _assign_label_ids(merges)
        self.labels = sorted(label_ids, key=label_ids.get)
        self.start = array("H" if len(label_ids) < 2**16 else "I")
        self.target = {label_ids[bytes([byte])]: self.start for byte in range(256)}
        for (left, right), num_removed in zip(merges, removed_counts, strict=True):
            self._add_gadget(
                label_ids[left], label_ids[right], label_ids[left + right], num_removed
            )
        self._index_prefixes()

    def step(self, state: array, arc: int) -> array | None:
        """Return the next state for the given arc id, or None if `state` has no such transition."""
        return None if bisect_right(state, arc) % 2 else self.target.get(arc)

    def path(self, word: bytes) -> list[int]:
        """Return the arc ids of the accepted path for `word`.

        Longer labels are tried first. Each prefix has only one accepted path, so backtracking never visits a
        position twice and the running time is linear in the word length.
        """
        labels = self.labels
        target = self.target
        longest = self._longest
        shorter = self._shorter
        arcs, state, position = [], self.start, 0
        while position < len(word):
            end = position + 1
            while end < len(word) and word[position : end + 1] in longest:
                end += 1
            arc = longest[word[position:end]]
            while arc is None or bisect_right(state, arc) % 2:
                if arc is None:
                    arc = arcs.pop()
                    state = target[arcs[-1]] if arcs else self.start
                    position = position - len(labels[arc])
                arc = shorter[arc]
            arcs.append(arc)
            state = target[arc]
            position = position + len(labels[arc])
        return arcs

    def _add_gadget(self, left: int, right: int, merged: int, num_removed: int) -> None:
        mid_state = self.target.get(left)
        if mid_state is None or (end_state := self.step(mid_state, right)) is None:
            return
        self.target[merged] = end_state
        low = bisect_left(mid_state, right)
        high = bisect_right(mid_state, right + num_removed)
        bounds = [
            bound
            for bound, index in ((right, low), (right + num_removed, high))
            if index % 2 == 0
        ]
        self.target[left] = (
            mid_state[:low] + array(mid_state.typecode, bounds) + mid_state[high:]
        )

    def _index_prefixes(self) -> None:
        arcs = {self.labels[arc]: arc for arc in self.target}
        self._longest = {}
        for prefix in sorted(
            {label[:end] for label in arcs for end in range(1, len(label) + 1)}, key=len
        ):
            self._longest[prefix] = arcs.get(prefix, self._longest.get(prefix[:-1]))
        self._shorter = [self._longest.get(label[:-1]) for label in self.labels]


def _assign_label_ids(merges: Sequence[Merge]) -> tuple[dict[bytes, int], list[int]]:
    """Assign ids in preorder: each label directly precedes its right extensions, latest merge first.

    A state that loses arc v never gains the arcs that later merges build on v, and this ordering places them
    directly after v. Returns the label ids and the number of labels removed by each merge's gadget.
    """
    byte_tokens = [bytes([byte]) for byte in range(256)]
    subtree_sizes = dict.fromkeys(byte_tokens, 1)
    for left, right in merges:
        if (
            left not in subtree_sizes
            or right not in subtree_sizes
            or left + right in subtree_sizes
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} must make a new token of two earlier ones."
            )
        subtree_sizes[left + right] = 1
    offsets, removed_counts = {}, []
    for left, right in reversed(merges):
        offsets[left + right] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[left + right]
        removed_counts.append(subtree_sizes[right])
    label_ids = dict(
        zip(
            byte_tokens,
            accumulate((subtree_sizes[token] for token in byte_tokens[:-1]), initial=0),
            strict=True,
        )
    )
    for left, right in merges:
        label_ids[left + right] = label_ids[left] + offsets[left + right]
    return label_ids, removed_counts[::-1]


class ByteBpe:
    """A byte-level BPE tokenizer built from a vocabulary, merge rules and optional special tokens."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[Merge],
        special_tokens: dict[str, int] | None = None,
    ):
        special_tokens = special_tokens or {}
        self.automaton = TokenAutomaton(merges)
        self._arc_ids = [
            ids[label].to_bytes(ID_BYTES, "little") for label in self.automaton.labels
        ]
        self._special_ids = {
            text: token_id.to_bytes(ID_BYTES, "little")
            for text, token_id in special_tokens.items()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern})") if special_tokens else None
        self._word = re.compile(
            PRETOKENIZE_PATTERN.format(
                L=_expand_character_class(r"\p{L}"),
                N=_expand_character_class(r"\p{N}"),
                S=_expand_character_class(r"\s"),
            )
        )
        self._after_space = WordCache(self._encode_after_space)

        vocab = [
            *ids.items(),
            *((text.encode(), token_id) for text, token_id in special_tokens.items()),
        ]
        # Out-of-range ids are clipped to an extra empty entry after the highest id.
        self._labels = np.full(max(token_id for _, token_id in vocab) + 2, b"", object)
        for label, token_id in vocab:
            self._labels[token_id] = label

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a tokenizer from a `tokenizers` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalisation or affixes."
            )
        unicode_to_byte = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = {
            to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs],
            special_tokens,
        )

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids. Special token strings in the text map to their special ids."""
        parts = self._special.split(text) if self._special else [text]
        parts[::2] = [self._encode_ordinary(part) for part in parts[::2]]
        parts[1::2] = [self._special_ids[part] for part in parts[1::2]]
        return b"".join(parts)

    def decode(self, token_ids: bytes) -> str:
        """Decode packed token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        labels = self._labels.take(np.frombuffer(token_ids, "<u4"), mode="clip")
        return b"".join(labels.tolist()).decode(errors="replace")

    def _encode_ordinary(self, text: str) -> bytes:
        first, *rest = SPACE_BEFORE_WORD.split(text)
        return self._encode_words(first) + b"".join(
            map(self._after_space.__getitem__, rest)
        )

    def _encode_after_space(self, text: str) -> bytes:
        return self._encode_words(" " + text)

    def _encode_words(self, text: str) -> bytes:
        find_path = self.automaton.path
        return b"".join(
            [
                self._arc_ids[arc]
                for word in self._word.findall(text)
                for arc in find_path(word.encode())
            ]
        )


def _expand_character_class(character_class: str) -> str:
    """Expand a character class to explicit ranges using `tokenizers`, whose Unicode version differs from Python's."""
    characters = (
        np.r_[:0xD800, 0xE000:SCRIPT_PLANES_END]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    runs = pre_tokenizers.Split(
        Regex(f"{character_class}+"), "removed", invert=True
    ).pre_tokenize_str(characters)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from 256 onwards to non-printable bytes. Printable bytes represent themselves."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(non_printable, start=256))


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning `doc_id`, `n_tokens` and packed `token_ids`.

    Null or empty text yields no tokens. Duplicate rows are preserved, and other columns are dropped.
    """
    broadcast = broadcast_object(docs.sparkSession, tokenizer)
    return select_texts(docs).mapInArrow(
        lambda batches: _encode_batches(batches, broadcast.value), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing one. Null `token_ids` decode to ''."""
    broadcast = broadcast_object(encoded.sparkSession, tokenizer)
    df = encoded.drop("text")
    schema = df.withColumn("text", lit(None).cast("string")).schema
    return df.mapInArrow(
        lambda batches: _decode_batches(batches, broadcast.value), schema
    )


def encode_and_decode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Compute `decode(encode(docs))` with one Python worker per task instead of two."""
    broadcast = broadcast_object(docs.sparkSession, tokenizer)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(
            _encode_batches(batches, broadcast.value), broadcast.value
        )

    return select_texts(docs).mapInArrow(round_trip, f"{_ENCODED_SCHEMA}, text string")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        token_ids = [tokenizer.encode(text) for text in chunk["text"].to_pylist()]
        n_tokens = [len(packed_ids) // ID_BYTES for packed_ids in token_ids]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": n_tokens, "token_ids": token_ids}
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "token_ids"):
        decoded = [
            tokenizer.decode(token_ids or b"")
            for token_ids in chunk["token_ids"].to_pylist()
        ]
        yield chunk.append_column("text", pa.array(decoded, pa.string()))
