"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], list[int], float]:
    """Texts and labels of up to ``per_class`` documents of each class, and the share of label 1 among all labels.

    The sample holds the documents whose ids have the smallest hashes, so it is
    the same in every run.  Labels other than 0 and 1 are left out; a null text
    counts as empty.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    order = F.xxhash64("doc_id")
    ids = known.where("label = 0").orderBy(order).limit(per_class).union(known.where("label = 1").orderBy(order).limit(per_class))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(ids), "doc_id").orderBy(order)
    rows = found.select("text", "label").toPandas()
    share = known.agg(F.avg("label")).first()[0]
    return rows["text"].tolist(), rows["label"].tolist(), 0.5 if share is None else share
