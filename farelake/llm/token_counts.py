"""Count tokens under a unigram vocabulary without materializing them.

Aho-Corasick finds every piece that occurs in a word. A Viterbi pass over these matches tracks only the best
score and its piece count, so no lattice or backtracking is needed. Behavior matches the `tokenizers` Unigram
model with the Metaspace pre-tokenizer: every space starts a word, scores are summed as doubles, and ties are
broken in favor of the segmentation whose last piece starts earliest.
"""

from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from farelake.llm.corpus import select_texts
from farelake.llm.tasks import WordCache, broadcast_object, iter_chunks

WORD_START = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Count the pieces in the best segmentation, given each piece's score.

    With `byte_fallback`, an unknown character is one token per UTF-8 byte. Otherwise, a run of them is one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = True):
        self.byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._words = WordCache(self._count_word)

    @classmethod
    def from_file(cls, path: str) -> "UnigramCounter":
        """Load text pieces and scores from a SentencePiece model. Control and byte pieces never match text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        text_piece_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in text_piece_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, piece_ids)))

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        words = text.replace(WORD_START, " ").removeprefix(" ").split(" ")
        return sum(map(self._words.__getitem__, words)) if text else 0

    def _count_word(self, word: str) -> int:
        word = WORD_START + word
        scores, counts, was_unknown = [0.0], [0], False
        # Matches are ordered by end position, then longest first, so keep the first match on a tie.
        matches = self._pieces.iter(word)
        match = next(matches, None)
        for position, character in enumerate(word):
            best_score, count = float("-inf"), 0
            while match and match[0] == position:
                length, score = match[1]
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                character not in self._characters
                and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + (
                    len(character.encode()) if self.byte_fallback else not was_unknown
                )
            scores.append(best_score)
            counts.append(count)
            was_unknown = is_unknown
        return counts[-1]


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row's full text, without a shuffle.

    Null and empty texts have 0 tokens. Duplicate rows are preserved, and other columns are dropped.
    """
    broadcast_counter = broadcast_object(docs.sparkSession, counter)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            counts = [
                broadcast_counter.value.count(text)
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_tokens": pa.array(counts, pa.int64())}
            )

    return select_texts(docs).mapInArrow(
        count_batches, "doc_id bigint, n_tokens bigint"
    )
