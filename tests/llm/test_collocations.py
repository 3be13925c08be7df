"""Collocations against counting every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import collocations, sieve


def found_by_hand(docs, least, longest=5, top=2000):
    counts, totals = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts[(lang or "und", *words[at : at + size])] += 1
    common = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    rows = []
    for (lang, *words), a in common.items():
        longer = [k for k, n in common.items() if k[0] == lang and len(k) > len(words) + 1 and n >= a]
        if any(list(k[i : i + len(words)]) == words for k in longer for i in range(1, len(k))):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        rows.append((lang, " ".join(words), a, left, right, totals[lang], score))
    rows.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks, found = Counter(), []
    for lang, *rest in rows:
        ranks[lang] += 1
        if ranks[lang] <= top:
            found.append((lang, ranks[lang], *rest))
    return found


def made_up_docs():
    pick = random.Random(5)
    words = ["New", "york", "city", "of", "the", "é", "Ünder", "x\x00y", "a-b", "\x85", "　"]
    docs = []
    for i in range(120):
        parts = []
        for _ in range(pick.randrange(60)):
            parts.append(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\x0b"]))
            if pick.random() < 0.2:
                parts.append("once Upon a time there ")
        docs.append(("".join(parts), ["en", "de", None][i % 3]))
    return docs + [(None, "en"), ("", "en"), (" .,", "fr"), ("long text of words " * 3000, "en")] + docs[:3]


def test_equals_counting_all_phrases(spark, monkeypatch):
    docs = made_up_docs()
    rows = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    rows = rows.withColumn("n", F.lit(1)).withColumn("prefix", F.lit("clashes"))
    for least, top in ((8, 2000), (20, 5)):
        got = collocations.find_collocations(rows, least=least, top=top).collect()
        assert sorted(map(tuple, got)) == sorted(found_by_hand(docs, least, top=top))


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "RUN_BYTES", 10)
    runs = list(collocations._runs(["one two. three four five six. seven", None, "eight"]))
    assert len(runs) > 2
    assert [w for run in runs for w in run.replace(b"\xff", b" ").split()] == b"one two three four five six seven eight".split()


def test_a_sieve_never_refuses_a_member(spark):
    spots = np.random.default_rng(1).integers(0, sieve.SIEVE_BITS, 500)
    spots[:2] = 0, sieve.SIEVE_BITS - 1
    bits = sieve.build_sieve(spark.createDataFrame([(int(x),) for x in spots], "code long"))
    assert np.unpackbits(bits, bitorder="little").nonzero()[0].tolist() == sorted(set(spots.tolist()))


def test_scores_are_exact_where_products_pass_64_bits(spark):
    counts = [(7_654_321_987_654, 98_765_432_109_876, 8_765_432_198_765, 9_876_543_219_876), (100, 99_999_999_999_999, 100, 100), (3, 7, 3, 5)]
    got = spark.createDataFrame(counts, "a long, n long, l long, r long").select(F.expr(collocations.CUT_SCORE)).collect()
    assert [r[0] for r in got] == [1000 * a * n // (left * right) for a, n, left, right in counts]
