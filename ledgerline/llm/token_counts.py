"""Counting the pieces of unigram tokenization without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word.  The best
score up to each position, and how many pieces it took, are carried from left
to right, so only two numbers per position are kept.  Of equally good ways the
one whose last piece starts first wins, as in the usual tokenizer.  Pieces
never run across the start of a word, so every distinct word is counted once
per cache life.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

CACHE_WORDS = 400_000
WORD_START = "▁"
#: Pieces without a learned score have one below this; they count as just worse than all others.
PLACEHOLDER_SCORE = -1e8
#: How much worse an unknown character scores than the worst piece.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Piece counts under the scores of a vocabulary file."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        model = self.processor
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in ids}
        worst = min(s for s in scores.values() if s > PLACEHOLDER_SCORE)
        self.automaton = ahocorasick.Automaton()
        for i in ids:
            piece = model.id_to_piece(i)
            self.automaton.add_word(piece, (len(piece), max(scores[i], worst - 1)))
        self.automaton.make_automaton()
        self.letters = {p for i in ids if len(p := model.id_to_piece(i)) == 1}
        self.unknown = min(worst, *(max(s, worst - 1) for s in scores.values())) - UNKNOWN_PENALTY
        self.bytes_for_unknown = any(map(model.is_byte, range(len(model))))
        crossing = any(WORD_START in model.id_to_piece(i).lstrip(WORD_START) for i in ids)
        self.words = re.compile("(?s).+" if crossing else f"{WORD_START}+[^{WORD_START}]*|[^{WORD_START}]+")
        self.cache: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best way through a word."""
        size = len(word)
        best, count = [0.0] + [-math.inf] * size, [0] * (size + 1)
        after_unknown = [False] * (size + 1)
        strange = [i + 1 for i, letter in enumerate(word) if letter not in self.letters]
        # Matches come by their end, and of those the one that starts first comes first.
        for last, (length, score) in chain(self.automaton.iter(word), [(size, (0, 0.0))]):
            end = last + 1
            while strange and strange[0] < end:
                self.pass_unknown(word, strange.pop(0), best, count, after_unknown)
            if length and (total := best[end - length] + score) > best[end]:
                best[end], count[end] = total, count[end - length] + 1
        return count[size]

    def pass_unknown(self, word: str, end: int, best: list[float], count: list[int], after_unknown: list[bool]) -> None:
        """Let a character that is no piece count as unknown where that is the best way to its end."""
        if best[end - 1] + self.unknown > best[end]:
            best[end] = best[end - 1] + self.unknown
            after_unknown[end] = True
            if self.bytes_for_unknown:
                count[end] = count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
            else:
                count[end] = count[end - 1] + (not after_unknown[end - 1])

    def count(self, text: str) -> int:
        """Pieces of a whole text."""
        words = self.words.findall(self.processor.normalize(text))
        counts = list(map(self.cache.get, words))
        for i, n in enumerate(counts):
            if n is None:
                if (n := self.cache.get(words[i])) is None:
                    if len(self.cache) >= CACHE_WORDS:
                        self.cache.clear()
                    n = self.cache[words[i]] = self.count_word(words[i])
                counts[i] = n
        return sum(counts)


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The worker's counter for a vocabulary file, kept between tasks."""
    return PieceCounter(path)


def count_pieces(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``n_pieces`` of every document's whole text.

    Null and empty texts have no pieces.  Scores are added exactly; a tokenizer
    that adds them in single precision can differ in texts of many thousand
    words.  Other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary_path)
        for batch in batches:
            counts = [counter.count(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_pieces"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_pieces long")
