"""Packing documents into fixed-size training sequences without reordering them.

Each task lays the tokens of its documents end to end and chooses where to cut
the stream.  A cut may fall at the end of a document, at the end of a sentence
or, at a higher penalty, inside a long sentence.  Dynamic programming finds the
cuts with the least padding plus penalties: a sequence that ends at token p and
began at token q costs ``window - (p - q)``, so the best start for every end is
the minimum of ``best(q) + q`` over a sliding range, which a monotone queue
yields in constant time.  Lengths that are a power of two need no padding.
No rows are shuffled.
"""

from __future__ import annotations

import re
import unicodedata
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.byte_bpe import in_runs
from ledgerline.llm.pair_merging import cached, merger_of_tokenizer
from ledgerline.llm.pretokenize import WHITE_SPACE, cut_pieces

SENTENCE_CUT = 3
INNER_CUT = 16
SEQUENCE_COST = 12
#: Inside long sentences, a cut is possible after every so many tokens.
INNER_STEP = 48
#: Tokens planned at once; the last sequences of a plan are planned again with what follows.
PLAN_TOKENS = 400_000

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_RUN = re.compile("[" + "".join(map(chr, WHITE_SPACE)) + "]+")


class WordTokenizer:
    """Token ids of lower-cased texts whose white space is dropped."""

    def __init__(self, path: str):
        self.merger, vocabulary = merger_of_tokenizer(path)
        self.words: dict[str, bytes] = {}
        self.enders = np.zeros(max(vocabulary.values()) + 1, bool)  # ids of runs of sentence-ending marks
        for token, i in vocabulary.items():
            core = token.removesuffix("</w>")
            self.enders[i] = core not in ("", token) and not core.strip(".!?")

    def encode_words(self, words: list[str]) -> list[bytes]:
        # Lower-casing goes letter by letter, so a last capital sigma becomes a plain one.
        plain = unicodedata.normalize("NFC", "\n".join(words)).replace("\u03a3", "\u03c3").lower()
        pieces, ends = cut_pieces(plain.split("\n"), keep_space=False)
        return self.merger.encode(pieces, ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # Python also splits at the separators, which are marks to the tokenizer.
        words = [WHITE_RUN.split(t) if SEPARATORS.search(t) else t.split() for t in texts]
        ids = cached(self.words, [w for ws in words for w in ws], self.encode_words)
        stops = list(accumulate(map(len, words)))
        return [b"".join(ids[a:b]) for a, b in zip([0, *stops], stops)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, kept between tasks."""
    return WordTokenizer(path)


def possible_cuts(ends: np.ndarray, sentences: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, with the penalty of each.

    ``ends`` are the positions after documents, ``sentences`` those after
    sentences; positions start at 0 and the last document end closes the plan.
    """
    known = np.unique(np.concatenate([[0], sentences, ends]))
    step = min(INNER_STEP, window)
    gaps = np.diff(known)
    extra = np.maximum(0, (gaps - 1) // step)
    first = np.repeat(known[:-1], extra)
    nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    inner = first + nth * step
    positions = np.concatenate([known, inner])
    penalty = np.full(len(positions), SENTENCE_CUT)
    penalty[len(known) :] = INNER_CUT
    penalty[: len(known)][np.isin(known, ends)] = 0
    order = np.argsort(positions, kind="stable")
    return positions[order], penalty[order]


def best_cuts(positions: np.ndarray, penalty: np.ndarray, window: int) -> list[int]:
    """Cut positions, first and last included, of least padding plus penalties."""
    exact = []
    size = window // 2
    while size >= max(1, window // 8):
        at = np.searchsorted(positions, positions - size)
        exact.append(np.where(positions[at] == positions - size, at, -1).tolist())
        size //= 2
    pos, extra = positions.tolist(), (penalty + SEQUENCE_COST).tolist()
    best, came = [0] * len(pos), [0] * len(pos)
    queue: deque[tuple[int, int]] = deque()
    for j in range(1, len(pos)):
        key = best[j - 1] + pos[j - 1]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j - 1))
        end = pos[j]
        while pos[queue[0][1]] < end - window:
            queue.popleft()
        cost, start = queue[0][0] + window - end, queue[0][1]
        for starts in exact:
            i = starts[j]
            if i >= 0 and best[i] < cost:
                cost, start = best[i], i
        best[j], came[j] = cost + extra[j], start
    cuts, j = [pos[-1]], len(pos) - 1
    while j:
        j = came[j]
        cuts.append(pos[j])
    return cuts[::-1]


def split_tail(cuts: list[int], window: int) -> list[int]:
    """Split a short last sequence into powers of two when that costs less than padding it."""
    start, end = cuts[-2], cuts[-1]
    parts = [1 << b for b in range((end - start).bit_length() - 1, -1, -1) if (end - start) >> b & 1]
    if (len(parts) - 1) * (INNER_CUT + SEQUENCE_COST) >= window - (end - start):
        return cuts
    return cuts[:-2] + (start + np.cumsum([0, *parts])).tolist()


class SequencePacker:
    """Packs one task's stream of tokenized documents."""

    def __init__(self, window: int, enders: np.ndarray, first_sequence: int):
        self.window = window
        self.enders = enders
        self.sequence = first_sequence
        self.docs: list[tuple[int, int, np.ndarray, int]] = []  # doc_id, start, ids from there, all its tokens
        self.waiting = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[dict]:
        self.docs.append((doc_id, 0, ids, len(ids)))
        self.waiting += len(ids)
        if self.waiting >= PLAN_TOKENS:
            yield from self.plan(last=False)

    def plan(self, last: bool) -> Iterator[dict]:
        if not self.docs:
            return
        stream = np.concatenate([ids for _, _, ids, _ in self.docs])
        ends = np.cumsum([len(ids) for _, _, ids, _ in self.docs])
        cuts = best_cuts(*possible_cuts(ends, np.flatnonzero(self.enders[stream]) + 1, self.window), self.window)
        if last:
            cuts = split_tail(cuts, self.window)
        else:
            cuts = [c for c in cuts if c <= len(stream) - 2 * self.window]
        done = cuts[-1]
        began, rest = 0, []
        bounds = iter(zip(cuts, cuts[1:]))
        left, right = next(bounds, (0, 0))
        for doc_id, start, ids, total in self.docs:
            at, end = began, began + len(ids)
            while at < min(end, done):
                if at >= right:
                    left, right = next(bounds)
                    self.sequence += 1
                stop = min(end, right)
                yield {
                    "doc_id": doc_id,
                    "start": start + at - began,
                    "length": stop - at,
                    "ids": ids[at - began : stop - began].tobytes(),
                    "doc_tokens": total,
                    "sequence_id": self.sequence,
                    "offset": at - left,
                }
                at = stop
            if at < end:
                rest.append((doc_id, start + at - began, ids[at - began :], total))
            began = end
        self.sequence += 1
        self.docs, self.waiting = rest, sum(len(r[2]) for r in rest)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``length``; ``ids``, the piece's tokens as little-endian unsigned 32-bit
    integers; ``doc_tokens``; ``sequence_id``; ``offset`` of the piece in its
    sequence.  ``end_id`` closes every document, so a null or empty text is one
    token long.  Texts longer than a sequence continue in the next one.  Equal
    texts are packed like any others, other columns are not read, and an empty
    table gives no pieces.
    """
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in (p.split()[0] for p in SCHEMA.split(", "))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        packer = SequencePacker(window, tokenizer.enders, TaskContext.get().partitionId() << 36)
        close = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for run in in_runs([t or "" for t in batch.column(1).to_pylist()]):
                for ids, doc_id in zip(tokenizer.encode(run), doc_ids):
                    if rows := list(packer.add(doc_id, np.frombuffer(ids + close, "<u4"))):
                        yield pa.RecordBatch.from_pylist(rows, schema)
        if rows := list(packer.plan(last=True)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
