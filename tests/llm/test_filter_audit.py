"""The audit of document filters against applying them one after another."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from ledgerline.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(120))
DOCS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG, "de"), (4, "short", "en"), (5, "SHOUT LOUD", "en"), (6, "a a a a a", "en"),
    (7, LONG + " 5%", "de"), (8, None, "en"), (9, "", None), (10, LONG.upper(), "en"), (11, "the end\x0b\x0cthe end " * 80, "de"),
    (12, LONG + " x | y", None), (13, LONG.upper(), "en"), (14, "é" * 90 + "ABCDEFGHIJ", "en"), (15, LONG * 300, "fr"), (16, "short", "en"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (4, None, 1), (5, 1, None), (10, 1, 1), (99, 1, 1), (13, 0, 0), (13, 1, 0)]


def failures(doc_id, text, docs):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(other < doc_id and (t or "") == text for other, t, _ in docs),
    }


def audit_by_hand(docs, labels):
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, bad in labels if bad == 1}
    rows = {}
    for part in {lang or "" for _, _, lang in docs}:
        fails = {d: failures(d, text or "", docs) for d, text, lang in docs if (lang or "") == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(fails)
            for step, name in enumerate(order, 1):
                failing = {d for d in fails if fails[d][name]}
                removed, redundant = failing & left, failing - left
                left -= removed
                total[name] += len(removed)
                only = [d for d in failing if sum(fails[d].values()) == 1]
                rows[part, order, step] = [len(left), len(removed), len(redundant), len(only), len(removed & good), len(removed & toxic)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def test_equals_applying_the_filters(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, lang string").repartition(3)
    docs = docs.withColumn("part", F.lit("clashes")).withColumn("n", F.lit(5)).withColumn("quality", F.lit(1))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").withColumn("text", F.lit("x"))
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert len(got) == 4 * 600
    assert got == audit_by_hand(DOCS, LABELS)


def test_repeated_rows_fail_but_one(spark):
    docs = spark.createDataFrame([(1, LONG, "en")] * 3 + [(None, LONG, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row["kept"], row["removed"]) == (1, 3)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).collect() == []


def test_packed_counters_hold_the_largest_counts():
    largest = (1 << 63) - 1
    codes = (0, 1, 31 | filter_audit.GOOD)
    total = sum((largest // 3) * filter_audit.outcomes(code) for code in codes)
    kept, removed = filter_audit.unpack(total)[:2]
    assert kept.max() == 2 * (largest // 3) and removed.max() == 2 * (largest // 3)
