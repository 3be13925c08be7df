"""Toxicity scores from averaged subword embeddings.

A word's vector is the mean of the embeddings of its character n-grams, a
document's vector the mean over its words, and a linear softmax turns it into a
score.  Embeddings and softmax are trained together on labelled documents, so
misspellings and inflections that no label ever showed share most n-grams with
words that are known.  Scores are linear in the n-grams, so each distinct word
needs to be looked up only once when documents are scored.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.byte_bpe import in_runs
from ledgerline.llm.calibration import chances, fit_chances
from ledgerline.llm.labelled import labelled_texts
from ledgerline.llm.pair_merging import cached

BUCKETS = 1 << 17
SHORTEST_GRAM, LONGEST_GRAM = 3, 5
#: Marks that don't belong to a word at its ends.
MARKS = string.punctuation + "«»„“”‘’…¡¿–—"
#: Words in fewer labelled passages than this teach nothing.
LEAST_PASSAGES = 3
PASSAGE_WORDS = 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class ToxicityModel(NamedTuple):
    """What n-grams add to the margin between the classes, and the curve from margins to chances."""

    weights: np.ndarray
    slope: float
    shift: float


class Rows(NamedTuple):
    """Sparse rows: the columns of each row end to end, where rows start, and each entry's share."""

    columns: np.ndarray
    starts: np.ndarray
    shares: np.ndarray

    def average(self, values: np.ndarray) -> np.ndarray:
        """Each row's weighted sum of the rows of ``values``."""
        return np.add.reduceat(values[self.columns] * self.shares[:, None], self.starts)

    def spread(self, gradient: np.ndarray, size: int) -> np.ndarray:
        """The gradient of what :meth:`average` was given."""
        row = np.repeat(np.arange(len(self.starts)), np.diff(self.starts, append=len(self.columns)))
        return np.stack([np.bincount(self.columns, g[row] * self.shares, size) for g in gradient.T], 1).astype(np.float32)


def gram_rows(words: list[str]) -> Rows:
    """For each word the buckets of its n-grams and of the word itself, its ends marked."""
    marked = [f"<{w.strip(MARKS)}>" for w in words]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(words)), sizes)
    powers = np.cumprod(np.full(sizes.max(), FACTOR))
    hashes, owners = [np.add.reduceat(points * powers[np.arange(len(points)) - first[word]], first)], [np.arange(len(words))]
    gram = points
    for size in range(2, min(LONGEST_GRAM, len(points)) + 1):
        gram = gram[:-1] * FACTOR + points[size - 1 :]
        inside = word[: len(gram)] == word[size - 1 :]
        if size >= SHORTEST_GRAM:
            hashes.append(gram[inside])
            owners.append(word[: len(gram)][inside])
    owner = np.concatenate(owners)
    columns = (np.concatenate(hashes) * FACTOR >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)
    counts = np.bincount(owner)
    return Rows(columns[np.argsort(owner, kind="stable")], np.cumsum(counts) - counts, np.repeat(1 / counts, counts).astype(np.float32))


def train(texts: list[str], labels: list[int], share: float, dims: int = 2, steps: int = 100, rate: float = 0.3, floor: float = 0.1, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax by full-batch gradient steps.

    ``share`` is the share of toxic documents where the model will be used; the
    labelled sample may hold more.  With labels of one class only, or without
    words in common, every document scores ``share``.
    """
    checked = slice(0, None, 4)  # every fourth text fits the curve, the others the embeddings
    learned = [(t, label) for i, (t, label) in enumerate(zip(texts, labels)) if i % 4]
    weights = train_weights(*zip(*learned), dims, steps, rate, floor, seed) if learned else np.zeros(BUCKETS, np.float32)
    margins = Scorer(ToxicityModel(weights, 1, 0)).margins(texts[checked])
    return ToxicityModel(weights, *fit_chances(margins, np.array(labels[checked]), share))


def train_weights(texts: Sequence[str], labels: Sequence[int], dims: int, steps: int, rate: float, floor: float, seed: int) -> np.ndarray:
    """Each bucket's part in the margin; zeros if passages of one class only have words in common."""
    passages = [(ws, size, label) for t, label in zip(texts, labels) for ws, size in passages_of(t)]
    spread = Counter(w for ws, _, _ in passages for w in ws)
    number = {w: i for i, w in enumerate(w for w, n in spread.items() if n >= LEAST_PASSAGES)}
    rows = [([number[w] for w in ws if w in number], size, label) for ws, size, label in passages]
    rows = [r for r in rows if r[0]]
    y = np.array([r[2] for r in rows], np.float32)
    if not rows or y.min() == y.max():
        return np.zeros(BUCKETS, np.float32)
    sizes = np.array([len(r[0]) for r in rows])
    bags = Rows(np.concatenate([r[0] for r in rows]).astype(np.int32), np.cumsum(sizes) - sizes, np.repeat([1 / r[1] for r in rows], sizes).astype(np.float32))
    words = gram_rows(list(number))
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    softmax = random.normal(0, 1, (dims, 2)).astype(np.float32)
    bias = np.array([0, np.log(y.mean() / (1 - y.mean()))], np.float32)
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (table, softmax, bias)]
    wanted = np.stack([1 - y, y], 1)
    for step in range(1, steps + 1):
        vectors = bags.average(words.average(table))
        logits = vectors @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - wanted) / len(y)
        slopes = (words.spread(bags.spread(error @ softmax.T, len(number)), BUCKETS), vectors.T @ error, error.sum(0))
        for (value, mean, square), slope in zip(state, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            size = np.sqrt(square / (1 - 0.99**step))
            # The common floor lets rare n-grams, which say little, move little.
            value -= rate * (mean / (1 - 0.9**step)) / (size + floor * size.max() + 1e-12)
    weights = table @ (softmax[:, 1] - softmax[:, 0])
    weights[np.bincount(words.columns, minlength=BUCKETS) == 0] = 0
    return weights


def passages_of(text: str) -> list[tuple[list[str], int]]:
    """The distinct words of every run of PASSAGE_WORDS words, and the number that their sum is divided by.

    Repeating a word adds nothing, and a few words alone count as part of a half-filled passage.
    """
    words = text.lower().split()
    runs = [words[i : i + PASSAGE_WORDS] for i in range(0, max(1, len(words)), PASSAGE_WORDS)]
    return [(list(dict.fromkeys(run)), max(len(run), PASSAGE_WORDS // 2)) for run in runs]


class Scorer:
    """Scores whole texts, each distinct word once per cache life."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.words: dict[str, float] = {}

    def word_margins(self, words: list[str]) -> list[float]:
        rows = gram_rows(words)
        return np.add.reduceat(self.model.weights[rows.columns] * rows.shares, rows.starts).tolist()

    def margins(self, texts: list[str]) -> np.ndarray:
        """Each text's margin, which is that of its most toxic passage; 0 without words."""
        if not texts:
            return np.zeros(0)
        passages = [passages_of(t) for t in texts]
        found = cached(self.words, [w for ps in passages for ws, _ in ps for w in ws], self.word_margins)
        stops = np.cumsum([len(ws) for ps in passages for ws, _ in ps])
        sums = np.concatenate([[0], np.cumsum(found)])[np.concatenate([[0], stops])]
        means = np.diff(sums) / np.array([size for ps in passages for _, size in ps])
        counts = np.array([len(ps) for ps in passages])
        return np.maximum.reduceat(means, np.cumsum(counts) - counts)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The chance that each text is toxic."""
        return chances(self.margins(texts), self.model.slope, self.model.shift)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2_000) -> DataFrame:
    """``doc_id`` and ``score``, the chance that each document's whole text is toxic.

    ``labels`` (``doc_id, toxic``) holds the labels to learn from; at most
    ``per_class`` documents of each class are used.  A null or empty text gets
    the score of a text without known words.  Without labels every score is
    0.5.  Equal texts get equal scores, and other columns are not read.
    """
    model = train(*labelled_texts(docs, labels, "toxic", per_class))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.scores(run) for run in in_runs([t or "" for t in batch.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [[]]), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
