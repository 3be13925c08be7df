"""Every stage of the corpus pipeline on small tables with nulls, repeated texts, clashing columns and no rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept int"
STAGES = dict(corpus_pipeline.STAGES)


def made_up_docs():
    """Plain sentences, insults, runs of one word, copies with other white space, and missing texts."""
    pick = random.Random(2)
    words = [f"word{i}" for i in range(60)]
    plain = {i: " ".join(pick.choices(words, k=80)) for i in range(1, 61)}
    toxic = {i: " ".join(pick.choices(words, k=70) + ["idiot", "moron"] * 5) for i in range(101, 141)}
    poor = {i: "buy now " * 40 for i in range(201, 241)}
    copies = {301: plain[1].replace(" ", "\n"), 302: plain[2] + " end", 303: None, 304: "", 305: plain[3]}
    return plain, toxic, poor, copies


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    plain, toxic, poor, copies = made_up_docs()
    rows = [(i, text, "en", "x", 0, "clash", 7) for part in (plain, toxic, poor, copies) for i, text in part.items()]
    folder = str(tmp_path_factory.mktemp("labels"))
    labels = [(i, int(i in plain), int(i in toxic)) for part in (plain, toxic, poor) for i in part]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return spark.createDataFrame(rows, DOCS).repartition(3).cache(), folder


def kept(spark, stage, docs, folder):
    found = STAGES[stage](spark, docs, folder)
    if stage != "packing":
        assert sorted(found.columns) == sorted(docs.columns)
    return [r["doc_id"] for r in found.collect()]


def test_toxic_documents_go(spark, corpus):
    plain, toxic, _, _ = made_up_docs()
    left = set(kept(spark, "toxicity", *corpus))
    assert not left & toxic.keys() and plain.keys() <= left


def test_poor_documents_go(spark, corpus):
    plain, _, poor, _ = made_up_docs()
    left = set(kept(spark, "quality", *corpus))
    assert not left & poor.keys() and plain.keys() <= left


def test_one_of_equal_texts_stays(spark, corpus):
    left = kept(spark, "exact copies", *corpus)
    plain, toxic, _, _ = made_up_docs()
    assert sorted(left) == sorted([*plain, *toxic, 201, 302, 303])


def test_one_of_near_copies_stays(spark, corpus):
    left = set(kept(spark, "near copies", *corpus))
    assert {1, 2, 3, 303, 304} <= left and not left & {301, 302, 305}


def test_all_documents_are_packed(spark, corpus):
    docs, folder = corpus
    assert set(kept(spark, "packing", docs, folder)) == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_without_labels_nothing_is_dropped_as_toxic_or_poor(spark, corpus, tmp_path):
    docs, folder = corpus
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    for name, rows in (("none", labels.limit(0)), ("one", labels.where("toxic = 0 AND quality = 1"))):
        rows.write.parquet(str(tmp_path / name / "labels.parquet"))
        for stage in ("toxicity", "quality"):
            assert len(kept(spark, stage, docs, str(tmp_path / name))) == docs.count()


@pytest.mark.parametrize("stage", STAGES)
def test_empty_tables(spark, corpus, stage):
    docs, folder = corpus
    assert kept(spark, stage, docs.limit(0), folder) == []
