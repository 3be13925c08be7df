"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded from the pairs of
neighbouring character kinds in it, a gated attention network weighs the
passages, and the weighted mean of their codes gives the document's score.
Labels are known for documents only; the attention learns which passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.byte_bpe import in_runs
from ledgerline.llm.calibration import chances, fit_chances
from ledgerline.llm.labelled import labelled_texts

PASSAGE_BYTES = 512

#: Kinds of bytes; those in no group, which are parts of letters beyond ASCII, form the last kind.
GROUPS = [
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t",
    "\r\n\v\f",
    ".",
    ",",
    "!?",
    "|",
    "#$%&*",
    "\"'`",
    "()[]{}<>",
    "+-/:;=@\\^_~",
]


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, len(GROUPS), np.int32)
    for kind, members in enumerate(GROUPS):
        kinds[[ord(c) for c in members]] = kind
    return kinds


KINDS = byte_kinds()
N_KINDS = len(GROUPS) + 1
FEATURES = N_KINDS**2


def passage_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of pair frequencies for every passage, and the first passage of each text.

    The last passage of a text may be shorter; an empty text has one passage of zeros.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    kinds = KINDS[np.frombuffer(b"".join(data), np.uint8)]
    filled = np.full(counts.sum(), PASSAGE_BYTES)
    filled[first + counts - 1] = sizes - (counts - 1) * PASSAGE_BYTES
    passage = np.repeat(np.arange(len(filled), dtype=np.int32), filled)
    pairs = (passage[:-1] * N_KINDS + kinds[:-1]) * N_KINDS + kinds[1:]
    rows = np.bincount(pairs[passage[:-1] == passage[1:]], minlength=counts.sum() * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(rows / np.maximum(rows.sum(1, keepdims=True), 1)).astype(np.float32), first


class QualityModel(NamedTuple):
    """Weights of encoder, attention and output, and the curve from margins to chances."""

    weights: list[np.ndarray]
    slope: float
    shift: float


def attend(weights: list[np.ndarray], features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Margins of the documents, and what the gradient needs."""
    encoder, offset, content, gate, focus, out = weights
    codes = np.tanh(features @ encoder + offset)
    seen, opened = np.tanh(codes @ content), 1 / (1 + np.exp(-codes @ gate))
    pull = (seen * opened) @ focus
    owner = np.repeat(np.arange(len(first)), np.diff(first, append=len(features)))
    force = np.exp(pull - np.maximum.reduceat(pull, first)[owner])
    share = force / np.add.reduceat(force, first)[owner]
    bags = np.add.reduceat(codes * share[:, None], first)
    return bags @ out[:-1] + out[-1], bags, codes, seen, opened, share, owner


def gradient(weights: list[np.ndarray], features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean logistic loss."""
    _, _, content, gate, focus, out = weights
    margin, bags, codes, seen, opened, share, owner = attend(weights, features, first)
    error = (1 / (1 + np.exp(-margin)) - labels) / len(labels)
    by_bag = np.outer(error, out[:-1])[owner]
    worth = (codes * by_bag).sum(1)
    by_pull = share * (worth - np.add.reduceat(worth * share, first)[owner])
    by_seen = np.outer(by_pull, focus) * opened * (1 - seen**2)
    by_gate = np.outer(by_pull, focus) * seen * opened * (1 - opened)
    by_codes = (by_bag * share[:, None] + by_seen @ content.T + by_gate @ gate.T) * (1 - codes**2)
    return [
        features.T @ by_codes,
        by_codes.sum(0),
        codes.T @ by_seen,
        codes.T @ by_gate,
        (seen * opened).T @ by_pull,
        np.append(bags.T @ error, error.sum()),
    ]


def train(texts: list[str], labels: list[int], share: float, width: int = 24, depth: int = 12, epochs: int = 30, rate: float = 0.01, seed: int = 3) -> QualityModel:
    """Fit the network by mini-batches on three quarters of the texts, and its curve on the rest.

    ``share`` is the share of label 1 where the model will be used.  With one
    class only, every document scores ``share``.
    """
    random = np.random.default_rng(seed)
    shapes = [(FEATURES, width), (width,), (width, depth), (width, depth), (depth,), (width + 1,)]
    weights = [random.normal(0, s[0] ** -0.5 if len(s) > 1 else 0.1, s).astype(np.float32) for s in shapes]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    learned = np.array([i for i in range(len(texts)) if i % 4], int)
    y, step = np.array(labels, np.float32), 0
    features, first = passage_features(texts) if texts else (np.zeros((0, FEATURES), np.float32), np.zeros(0, int))
    bounds = np.append(first, len(features))
    for _ in range(epochs if len(set(labels)) > 1 else 0):
        random.shuffle(learned)
        for batch in np.array_split(learned, max(1, len(learned) // 64)):
            rows = [np.arange(bounds[i], bounds[i + 1]) for i in batch]
            sizes = np.array([len(r) for r in rows])
            step += 1
            for value, (mean, square), slope in zip(
                weights, moments, gradient(weights, features[np.concatenate(rows)], np.cumsum(sizes) - sizes, y[batch])
            ):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    margins = attend(weights, features, first)[0][::4] if texts else np.zeros(0)
    return QualityModel(weights, *fit_chances(margins, y[::4], share))


def scores(model: QualityModel, texts: list[str]) -> np.ndarray:
    """The chance that each text is good."""
    return chances(attend(model.weights, *passage_features(texts))[0], model.slope, model.shift)


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1_500) -> DataFrame:
    """``doc_id`` and ``score``, the chance that each document's whole text is good.

    ``labels`` (``doc_id, quality``) holds the labels to learn from; at most
    ``per_class`` documents of each class are used.  A null or empty text is a
    single empty passage.  Without labels every score is 0.5.  Equal texts get
    equal scores, and other columns are not read.
    """
    model = train(*labelled_texts(docs, labels, "quality", per_class))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores(shared.value, run) for run in in_runs([t or "" for t in batch.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [[]]), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
