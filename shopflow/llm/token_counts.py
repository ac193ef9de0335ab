"""Token counts of texts under a unigram vocabulary, without building the tokens.

The vocabulary's pieces are found in a text with an Aho-Corasick automaton, and
a Viterbi pass carries only the best score and its number of pieces to each
position. Ties go to the piece that starts first, as unigram tokenizers decide
them, so the counts equal the length of the real tokenisation.

Spaces become ``▁`` and open a new chunk, a text that begins with none gets one
put before it, and no piece crosses chunks. So each distinct chunk is counted once per task. A
character outside the vocabulary counts one token per UTF-8 byte. Null and
empty texts have no tokens.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopflow.llm.words import split_words, sums_by_row, text_bytes, text_slices

SPACE = "▁"
_ONLY_SPACE = np.zeros(256, dtype=bool)
_ONLY_SPACE[32] = True
# How far a character outside the vocabulary scores below its worst piece.
UNKNOWN_PENALTY = 10.0
_REMEMBERED = 500_000


def ranked_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with log probabilities by Zipf's law of their rank.

    A model trained by merging pairs holds ranks instead of probabilities.
    Control, unknown and byte pieces stand for no text and are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    best_first = sorted(ids, key=lambda i: -model.get_score(i))
    return {model.id_to_piece(i): -math.log(rank + 2.7) for rank, i in enumerate(best_first)}


class PieceCounter:
    """Counts the pieces of the best segmentation of short strings."""

    def __init__(self, vocabulary: dict[str, float]):
        import ahocorasick

        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.characters = {piece for piece in vocabulary if len(piece) == 1}
        self.known: dict[bytes, int] = {}

    def count(self, text: str) -> int:
        # The best score up to each position, and its number of pieces.
        score, pieces = array("d", [0.0]), array("q", [0])
        found = self.found.iter(text)  # by end, longest first for each
        last, match = next(found, (-1, None))
        for at, letter in enumerate(text):
            best, number = None, 0
            while last == at:
                length, value = match
                reached = score[at + 1 - length] + value
                if best is None or reached > best:
                    best, number = reached, pieces[at + 1 - length] + 1
                last, match = next(found, (-1, None))
            if letter not in self.characters:
                reached = score[at] + self.unknown
                if best is None or reached > best:
                    best, number = reached, pieces[at] + len(letter.encode())
            score.append(best)
            pieces.append(number)
        return pieces[-1]

    def of_chunk(self, chunk: bytes) -> int:
        """Pieces of a chunk without spaces, a ``▁`` put before it."""
        number = self.known.get(chunk)
        if number is None:
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            number = sum(self.count(SPACE + part) for part in chunk.decode().split(SPACE))
            self.known[chunk] = number
        return number


def count_tokens(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points) and ``n_tokens`` of every text, one row per input row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in text_slices(batches):
            chunks = split_words(batch.column("text"), lower=False, white=_ONLY_SPACE)
            each = np.array([counter.of_chunk(c) for c in chunks.distinct.to_pylist()], dtype=np.int64)
            data, bounds = text_bytes(batch.column("text"))
            # Each space opens a chunk, and so does a text that begins without one; those not followed by text stand alone.
            opened = sums_by_row(data == 32, bounds) + pc.invert(pc.match_substring_regex(pc.fill_null(batch.column("text"), ""), f"^( |{SPACE}|$)")).to_numpy(zero_copy_only=False)
            lone = opened - np.diff(chunks.row_starts)
            tokens = sums_by_row(each[chunks.codes], chunks.row_starts) + lone * counter.of_chunk(b"")
            chars = sums_by_row((data & 0xC0) != 0x80, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chars, type=pa.int64()), pa.array(tokens, type=pa.int64())], names=["doc_id", "n_chars", "n_tokens"]
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_chars long, n_tokens long")
