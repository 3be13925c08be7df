"""Classifiers and language-model scores: held-out accuracy on made-up texts, gradients, odd rows."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import lm_score, quality, toxicity

DOCS = "doc_id long, text string, score string, label int"
LABELS = "doc_id long, quality int, toxic int"


def made_up_texts(count: int, spoil) -> tuple[list[str], list[int]]:
    """Random sentences, every third one spoiled."""
    pick = random.Random(8)
    words = ["".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(20, 200))) + "." for _ in range(count)]
    return [spoil(t, pick) if i % 3 == 0 else t for i, t in enumerate(texts)], [int(i % 3 == 0) for i in range(count)]


def insult(text: str, pick: random.Random) -> str:
    """Every 15th word gives way to a made-up insult with a changing end."""
    words = text.split()
    for i in range(0, len(words), 15):
        words[i] = "grumblox" + pick.choice(["", "s", "er", "ish", "ing"])
    return " ".join(words)


def test_toxicity_of_unseen_forms():
    texts, labels = made_up_texts(600, insult)
    model = toxicity.train(texts[:450], labels[:450], 0.33)
    found = toxicity.Scorer(model).scores(texts[450:] + ["you Grumbloxette! go away", ""])
    assert np.mean((found[:-2] >= 0.3) == np.array(labels[450:])) > 0.95
    assert found[-2] > 0.3 > found[-1]


def test_quality_of_shouted_text():
    texts, labels = made_up_texts(600, lambda t, pick: t[:200] + t[200:].upper().replace(" ", "!! ") + "### $$$ ###")
    good = [1 - x for x in labels]
    model = quality.train(texts[:450], good[:450], 0.67)
    assert np.mean((quality.scores(model, texts[450:]) >= 0.3) == np.array(good[450:])) > 0.95


def test_attention_gradient():
    random_ = np.random.default_rng(1)
    weights = [random_.normal(0, 0.5, s) for s in ((7, 4), (4,), (4, 3), (4, 3), (3,), (5,))]
    features, first, labels = random_.random((9, 7)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        margin = quality.attend(weights, features, first)[0]
        return np.mean(np.log1p(np.exp(margin)) - labels * margin)

    for value, slope in zip(weights, quality.gradient(weights, features, first, labels)):
        for at in np.ndindex(value.shape):
            value[at] += 1e-5
            up = loss()
            value[at] -= 2e-5
            down = loss()
            value[at] += 1e-5
            assert slope[at] == pytest.approx((up - down) / 2e-5, abs=1e-7)


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_classifier_tables(spark, score):
    docs = spark.createDataFrame([(1, "fine words", "x", 0), (2, None, "x", 0), (3, "", "x", 0), (4, "fine words", None, 0), (5, "bad!! " * 9000, "x", 0)], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (2, None, None), (9, 1, 1)], LABELS)
    found = {r["doc_id"]: r["score"] for r in score(docs, labels).collect()}
    assert found.keys() == {1, 2, 3, 4, 5} and all(0 <= s <= 1 for s in found.values())
    assert found[1] == found[4] and found[2] == found[3]
    assert {r["score"] for r in score(docs, labels.limit(0)).collect()} == {0.5}
    assert score(docs.limit(0), labels).count() == 0


def test_language_model_prefers_known_order(spark):
    pick = random.Random(5)
    follow = {f"w{i}": [f"w{(i * 7 + k) % 40}" for k in (1, 2)] for i in range(40)}

    def sentence(size):
        words = ["w0"]
        while len(words) < size:
            words.append(pick.choice(follow[words[-1]]))
        return words

    rows = [(i, " ".join(sentence(600)), "x", 0) for i in range(300)]
    plain = sentence(300)
    mixed = pick.sample(plain, len(plain))
    rows += [(1000, " ".join(plain), "x", 0), (1001, " ".join(mixed), "x", 0), (1002, None, "x", 0), (1003, "", "x", 0)]
    found = {r["doc_id"]: r for r in lm_score.score_documents(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert found[1000]["log_likelihood"] > found[1001]["log_likelihood"] + 30
    assert tuple(found[1002])[1:] == tuple(found[1003])[1:] == (0, 0.0, None)
    assert lm_score.score_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_words_beyond_the_vocabulary_keep_their_counts(spark):
    once = "acjd"
    assert crc32(once.encode()) % lm_score.GROUPS == crc32(b"often") % lm_score.GROUPS
    texts = ["common " * 50, "often " * 20, once, "common often", None]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(2, "often", "x", 0)]
    found = lm_score.score_documents(spark.createDataFrame(rows, DOCS), vocabulary_size=1).collect()
    alone = sorted(r["log_likelihood"] for r in found if r["doc_id"] == 2)
    assert len(found) == 6 and alone[1] - alone[0] == pytest.approx(np.log(22), abs=1e-4)


def test_large_batches_are_scored_in_small_parts():
    words = lm_score.Vocabulary({"a": 0, "b": 1}, [2] * lm_score.GROUPS, np.array([6.0, 3.0, 1.0]), np.zeros(3, np.int64), np.array([0] + [3] * lm_score.CLASSES))
    network = lm_score.initial_network(words)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": ["a b " * 30_000, "c a", None, ""] * 10})
    parts = list(lm_score.score_batches([batch], network, words, row=7))
    assert len(parts) > 1 and max(sum(part["n_words"].to_pylist()) for part in parts) < 10 * 60_000
    rows = [row for part in parts for row in part.to_pylist()]
    assert [r["row"] for r in rows] == list(range(7, 47)) and [r["doc_id"] for r in rows] == list(range(40))
    assert [r["n_words"] for r in rows] == [60_000, 2, 0, 0] * 10
    # An untrained network predicts the shares of the counts; classes without words have a hundredth each.
    pair = -2 * np.log(1 + 0.01 * (lm_score.CLASSES - 1))
    assert [r["predicted"] for r in rows[:4]] == pytest.approx([30_000 * (np.log(0.18) + pair), np.log(0.06) + pair, 0, 0], rel=1e-4)
    assert [dict(r["others"]) for r in rows[:4]] == [{}, {"c": 1}, {}, {}]


def test_every_position_is_a_target(spark):
    rows = [(i, "start" + " next" * 31, "x", 0) for i in range(4000)]
    found = lm_score.score_documents(spark.createDataFrame(rows, DOCS).coalesce(1)).first()
    assert found["mean_log_likelihood"] > -0.3


def test_context_tells_words_of_one_class_apart(spark):
    texts = ["x " * 50 + "a " + "x " * 50, "y " * 50 + "b " + "y " * 50]
    odd = ["x " * 50 + "b " + "x " * 50, "y " * 50 + "a " + "y " * 50]
    rows = [(i % 2, texts[i % 2], "x", 0) for i in range(6000)] + [(2, odd[0], "x", 0), (3, odd[1], "x", 0)]
    found = {r["doc_id"]: r["log_likelihood"] for r in lm_score.score_documents(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()}
    assert found[0] > found[2] + 1 and found[1] > found[3] + 1
