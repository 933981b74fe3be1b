"""Token counts under a unigram tokenizer, without building the tokens.

A unigram tokenizer splits a text into the vocabulary pieces with the best total score.
An Aho-Corasick automaton lists every piece that ends at each character, and dynamic
programming carries the best score and its number of pieces up to there. Only the count is
kept, so no path is stored.

Ties go the way of the ``tokenizers`` library's Unigram model: among equal totals the
longest last piece wins. A character that no piece covers costs ten below the lowest score
and counts as its UTF-8 bytes, as byte fallback writes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_MEMO = 300_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, in id order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter(dict):
    """Piece counts of text chunks, remembered for up to ``_MEMO`` chunks at a time."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.unknown = min(score for _, score in pieces) - _UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # Where no piece holds a space mark after another character, the best split of a
        # text is the best split of each word, its leading space marks included.
        by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$" if by_word else "(?s).+").findall

    def __missing__(self, chunk: str) -> int:
        if len(self) >= _MEMO:
            self.clear()
        ending: dict[int, list[tuple[int, float]]] = {}
        for last, found in self.automaton.iter(chunk):
            ending.setdefault(last + 1, []).append(found)
        scores, counts = [0.0], [0]
        for end, letter in enumerate(chunk, 1):
            best, count, covered = float("-inf"), 0, False
            for length, score in ending.get(end, ()):  # longest first
                covered |= length == 1
                if scores[end - length] + score > best:
                    best, count = scores[end - length] + score, counts[end - length] + 1
            if not covered and scores[-1] + self.unknown > best:
                best, count = scores[-1] + self.unknown, counts[-1] + len(letter.encode())
            scores.append(best)
            counts.append(count)
        self[chunk] = counts[-1]
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.chunks(SPACE + text.replace(" ", SPACE))))


def count_tokens(df: DataFrame, pieces: list[tuple[str, float]], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of pieces of each whole text.

    A null or empty text has none. A column that is already called ``n_tokens`` is replaced.
    """
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(pieces)
        for batch in batches:
            yield pa.array([counter.count(x) for x in batch.to_pylist()], pa.int64())

    return df.withColumn("n_tokens", F.arrow_udf(counts, "long")(F.col(text)))
