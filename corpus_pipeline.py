"""Cleaning a document collection and packing it for training.

Each stage reads what the one before kept: toxic documents go, then poor ones,
then exact copies, then near copies, and the rest is packed into sequences.
Every stage's rows are written to the cluster's shared folder, so a lost
executor never sends the run back to its start.

Null texts count as empty, texts may be of any length, and other columns pass
through unread. Of repeated rows and equal texts one document stays, that with
the smallest id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, near_dedup, packing, quality, toxicity
from ledgerline.llm.queries import DECISION, tokenizer_file
from ledgerline.llm.stored import stored
from ledgerline.sources import read_table


def has_both_classes(labels: DataFrame, label: str) -> bool:
    """Whether a classifier can learn anything from the labels."""
    zeros, ones = labels.agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).first()
    return zeros > 0 and ones > 0


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the decision threshold; all, if the labels lack toxic or other documents."""
    labels = read_table(spark, sf_dir, "labels")
    if not has_both_classes(labels, "toxic"):
        return docs
    scores = toxicity.score_toxicity(docs, labels)
    return docs.join(scores.where(f"score < {DECISION}").select("doc_id"), "doc_id", "left_semi")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the decision threshold; all, if the labels lack good or poor documents."""
    labels = read_table(spark, sf_dir, "labels")
    if not has_both_classes(labels, "quality"):
        return docs
    scores = quality.score_quality(docs, labels)
    return docs.join(scores.where(f"score >= {DECISION}").select("doc_id"), "doc_id", "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return docs.join(exact_dedup.exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by runs of five words."""
    return docs.join(near_dedup.near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of packed training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
