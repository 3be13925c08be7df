"""Scoring documents by masked pseudo-likelihood.

A small network sees the words on both sides of a position and predicts the
word there.  A document's score is the sum of the log-probabilities that its
words get, each predicted with itself hidden.  Word counts come from the whole
corpus.  Every task trains the network on masked positions of its own documents
and the results are averaged, weighted by positions, in a tree.

The network predicts the word's class and then, from the same hidden layer, the
word among the members of its class.  Words beyond the vocabulary are predicted
in groups by checksum, so that the network's size is bounded; a word's share of
its group comes from a table of all counts that is joined to the documents' words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import RUN_CHARS, in_parts, in_runs
from ledgerline.llm.stored import stored

#: Words on each side that the network sees.
SIDE = 2
CLASSES = 128
#: Groups of the words beyond the vocabulary.
GROUPS = 4096
WORD_DIMS, HIDDEN = 12, 24
#: Positions per gradient step, and per scoring step.
STEP, SCORE_STEP = 4096, 1 << 14
#: Models averaged by one task.
FAN_IN = 16
#: A step moves a word's vector by the mean of its gradients, or by less if there are fewer than this.
LEAST_SHARED = 32
#: Distinct words that a task counts before it hands them on.
COUNT_WORDS = 200_000


class Vocabulary(NamedTuple):
    """Entries that the network tells apart: the most frequent words, then groups of all others.

    Entries of one class follow each other; ``first`` has the first entry of each class.
    """

    number: dict[str, int]
    groups: list[int]
    counts: np.ndarray
    classes: np.ndarray
    first: np.ndarray

    def entries(self, words: list[str]) -> list[int]:
        get, groups = self.number.get, self.groups
        return [groups[crc32(w.encode()) % GROUPS] if (n := get(w)) is None else n for w in words]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all documents, lower-cased and split at white space."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        out = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                words = iter((text.as_py() or "").lower().split())
                while part := list(islice(words, COUNT_WORDS)):
                    counts.update(part)
                    if len(counts) >= COUNT_WORDS:
                        yield out()
                        counts.clear()
        yield out()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, size: int) -> Vocabulary:
    """The ``size`` most frequent words and the groups of all others, in classes of about equal weight."""
    top = counts.orderBy(F.desc("n"), "word").limit(size).toPandas()
    group = F.crc32(F.col("word").cast("binary")) % GROUPS
    others = np.zeros(GROUPS, np.int64)
    for at, n in counts.groupBy(group).agg(F.sum("n")).collect():
        others[at] = n
    for word, n in zip(top["word"], top["n"]):
        others[crc32(word.encode()) % GROUPS] -= n
    used = np.flatnonzero(others)
    groups = np.zeros(GROUPS, np.int64)
    groups[used] = len(top) + np.arange(len(used))
    n = np.append(top["n"].to_numpy(np.float64), others[used])
    classes = np.minimum((np.cumsum(n) - n) / max(n.sum(), 1) * CLASSES, CLASSES - 1).astype(np.int64)
    return Vocabulary({w: i for i, w in enumerate(top["word"])}, groups.tolist(), n, classes, np.searchsorted(classes, np.arange(CLASSES + 1)))


def initial_network(vocabulary: Vocabulary, seed: int = 11) -> list[np.ndarray]:
    """Entry vectors (and one for the ends of a text), hidden layer, and output layers of classes and of their members.

    The output layers start with the shares that the counts give.
    """
    random = np.random.default_rng(seed)
    n, classes = vocabulary.counts, vocabulary.classes
    weights = np.bincount(classes, n, CLASSES)
    vectors = random.normal(0, 0.3, (len(n) + 1, WORD_DIMS))
    inner = random.normal(0, (2 * SIDE * WORD_DIMS + 1) ** -0.5, (2 * SIDE * WORD_DIMS + 1, HIDDEN))
    outer = np.vstack([np.zeros((HIDDEN, CLASSES)), np.log(np.maximum(weights, 0.1) / max(n.sum(), 1))])
    members = np.column_stack([np.zeros((len(n), HIDDEN)), np.log(n / weights[classes])])
    return [w.astype(np.float32) for w in (vectors, inner, outer, members)]


def word_windows(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' entries with SIDE end marks around each text, positions of the words, and words per text."""
    end = len(vocabulary.counts)
    ids: list[int] = [end] * SIDE
    sizes = []
    for text in texts:
        words = text.lower().split()
        ids += vocabulary.entries(words)
        ids += [end] * SIDE
        sizes.append(len(words))
    line = np.array(ids, np.int32)
    return line, np.flatnonzero(line != end), np.array(sizes)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(1, keepdims=True))
    return logits


def softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def look_around(network: list[np.ndarray], line: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hidden layer at some positions, and the vectors and entries around them that it comes from."""
    vectors, inner = network[:2]
    around = line[at[:, None] + np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])]
    seen = vectors[around].reshape(len(at), -1)
    return np.tanh(seen @ inner[:-1] + inner[-1]), seen, around


def by_class(vocabulary: Vocabulary, line: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """An order of the positions by class, and for each class with several members its places in that order and its members."""
    classes = vocabulary.classes[line[at]]
    stops = np.cumsum(np.bincount(classes, minlength=CLASSES)).tolist()
    first = vocabulary.first.tolist()
    parts = zip([0, *stops], stops, first, first[1:])
    return np.argsort(classes.astype(np.uint8), kind="stable"), [(slice(a, b), slice(c, d)) for a, b, c, d in parts if a < b and c + 1 < d]


def log_chances(network: list[np.ndarray], vocabulary: Vocabulary, line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probabilities of the entries at some positions, given the words around them."""
    order, parts = by_class(vocabulary, line, at)
    at = at[order]
    outer, members = network[2:]
    hidden = look_around(network, line, at)[0]
    found = log_softmax(hidden @ outer[:-1] + outer[-1])[np.arange(len(at)), vocabulary.classes[line[at]]]
    for rows, own in parts:
        chances = log_softmax(hidden[rows] @ members[own, :-1].T + members[own, -1])
        found[rows] += chances[np.arange(len(chances)), line[at[rows]] - own.start]
    back = np.empty_like(found)
    back[order] = found
    return back


def train_step(network: list[np.ndarray], vocabulary: Vocabulary, line: np.ndarray, at: np.ndarray, rate: float) -> None:
    """One gradient step on masked positions."""
    vectors, inner, outer, members = network
    order, parts = by_class(vocabulary, line, at)
    at = at[order]
    hidden, seen, around = look_around(network, line, at)
    error = softmax(hidden @ outer[:-1] + outer[-1])
    error[np.arange(len(at)), vocabulary.classes[line[at]]] -= 1
    back = error @ outer[:-1].T
    for rows, own in parts:
        miss = softmax(hidden[rows] @ members[own, :-1].T + members[own, -1])
        miss[np.arange(len(miss)), line[at[rows]] - own.start] -= 1
        back[rows] += miss @ members[own, :-1]
        miss *= rate / max(len(miss), STEP // CLASSES)
        members[own, :-1] -= miss.T @ hidden[rows]
        members[own, -1] -= miss.sum(0)
    error *= rate / len(at)
    back *= 1 - hidden**2
    into = (back @ inner[:-1].T).reshape(-1, WORD_DIMS)
    back *= rate / len(at)
    outer[:-1] -= hidden.T @ error
    outer[-1] -= error.sum(0)
    inner[:-1] -= seen.T @ back
    inner[-1] -= back.sum(0)
    near = around.ravel()
    into *= (rate / np.maximum(np.bincount(near), LEAST_SHARED)[near, None]).astype(np.float32)
    np.subtract.at(vectors.reshape(-1), (near[:, None] * WORD_DIMS + np.arange(WORD_DIMS)).ravel(), into.ravel())


def train_network(docs: DataFrame, vocabulary: Vocabulary, rate: float = 1.0) -> list[np.ndarray]:
    """A network trained on every position of all documents, each masked once."""
    start = initial_network(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((start, vocabulary))
    schema = "task long, positions double, network binary"

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, words = shared.value
        network, positions, task = [w.copy() for w in first], 0, TaskContext.get().partitionId()
        for batch in batches:
            for run in in_runs(t.as_py() or "" for t in batch.column(0)):
                line, places, _ = word_windows(run, words)
                masked = np.random.default_rng([task, positions]).permutation(places)
                for at in np.array_split(masked, -(-len(masked) // STEP)) if len(masked) else ():
                    train_step(network, words, line, at, rate)
                positions += len(places)
        if positions:
            data = np.concatenate([w.ravel() for w in network]).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([float(positions)]), pa.array([data], pa.binary())], ["task", "positions", "network"])

    def average(models: pa.Table) -> pa.Table:
        total, weight = 0.0, 0.0
        for batch in models.to_batches():
            for positions, data in zip(batch["positions"].to_pylist(), batch["network"]):
                total = total + positions * np.frombuffer(data.as_py(), np.float32).astype(np.float64)
                weight += positions
        mean = (total / weight).astype(np.float32).tobytes()
        return pa.table({"task": models["task"].slice(0, 1), "positions": [weight], "network": pa.array([mean], pa.binary())})

    models = stored(docs.select("text").mapInArrow(train, schema), "lm-models")
    span = 1
    while models.count() > 1:
        span *= FAN_IN
        models = stored(models.groupBy(F.floor(F.col("task") / span)).applyInArrow(average, schema), "lm-models")
    found = models.first()
    if found is None:
        return start
    weights = np.frombuffer(found["network"], np.float32)
    return [w.reshape(s.shape) for w, s in zip(np.split(weights, np.cumsum([s.size for s in start])[:-1]), start)]


def other_words(texts: list[str], vocabulary: Vocabulary) -> list[Counter[str]]:
    """Each text's words beyond the vocabulary."""
    return [Counter(w for w in text.lower().split() if w not in vocabulary.number) for text in texts]


def score_batches(batches: Iterable[pa.RecordBatch], network: list[np.ndarray], words: Vocabulary, row: int) -> Iterator[pa.RecordBatch]:
    """Each document's words, their log-probabilities' sum without the shares of words beyond the vocabulary, and those words.

    Rows are numbered from ``row``.
    """
    log_totals = np.where(np.arange(len(words.counts)) < len(words.number), 0, np.log(words.counts))
    # Texts and their words take far more memory in Python than in a batch, so few are unpacked at once.
    for part in (part for batch in batches for part in in_parts(batch, 1, RUN_CHARS)):
        texts = [t or "" for t in part.column(1).to_pylist()]
        line, places, counts = word_windows(texts, words)
        found = np.zeros(len(places) + 1)
        for i in range(0, len(places), SCORE_STEP):
            at = places[i : i + SCORE_STEP]
            found[i + 1 : i + 1 + len(at)] = log_chances(network, words, line, at) - log_totals[line[at]]
        stops = np.cumsum(counts)
        total = np.cumsum(found)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range(row, row + len(part)), pa.int64()),
                part.column(0),
                pa.array(counts, pa.int64()),
                pa.array(total[stops] - total[stops - counts], pa.float64()),
                pa.array([list(o.items()) for o in other_words(texts, words)], pa.map_(pa.string(), pa.int64())),
            ],
            ["row", "doc_id", "n_words", "predicted", "others"],
        )
        row += len(part)


def score_documents(docs: DataFrame, vocabulary_size: int = 4096) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every document's whole text.

    A null or empty text has no words, a likelihood of 0 and no mean.  Repeated
    documents count as often as they occur, and other columns are not read.
    """
    counts_of_all = stored(word_counts(docs), "lm-words")
    vocabulary = build_vocabulary(counts_of_all, vocabulary_size)
    shared = docs.sparkSession.sparkContext.broadcast((train_network(docs, vocabulary), vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        yield from score_batches(batches, *shared.value, TaskContext.get().partitionId() << 40)

    schema = "row long, doc_id long, n_words long, predicted double, others map<string, long>"
    scored = stored(docs.select("doc_id", "text").mapInArrow(score, schema), "lm-scores")
    others = scored.select("row", F.explode("others").alias("word", "times")).join(counts_of_all, "word")
    shares = others.groupBy("row").agg(F.sum(F.col("times") * F.log("n")).alias("shares"))
    likelihood = F.col("predicted") + F.coalesce("shares", F.lit(0.0))
    whole = scored.drop("others").join(shares, "row", "left").select("doc_id", "n_words", likelihood.alias("log_likelihood"))
    return whole.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
