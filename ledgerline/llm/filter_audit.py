"""How document filters interact: what each removes, in every order of applying them.

A document's failures are a mask of bits. What happens to a document with
that mask at every step of every order fits into one wide integer, so a part
of the corpus is audited by adding up one integer per mask.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
ORDERS = tuple("".join(order) for order in permutations(FILTERS))
STEPS = len(ORDERS) * len(FILTERS)
#: Bits of a packed counter: no sum of row counts, which are signed 64-bit integers, reaches the next one.
FIELD_BITS = 64
COUNTERS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
AUDIT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in (*COUNTERS, "shapley"))
GOOD, TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)


def own_failures(text: Column) -> Column:
    """The mask of failures that a text shows by itself, all but the one of repeated texts.

    Bit 0: under 100 words. Bit 1: fewer than 80 % of the words are distinct.
    Bit 2: capitals A to Z are over 10 % of the characters. Bit 3: a symbol of ``#$%&*|``.
    """
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failures = (
        F.size(words) < 100,
        F.size(F.array_distinct(words)).cast("long") * 100 < F.size(words).cast("long") * 80,
        capitals.cast("long") * 100 > F.char_length(text).cast("long") * 10,
        text.rlike("[#$%&*|]"),
    )
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)), F.lit(0))


def count_codes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``code``: failures, and whether labelled good or toxic."""
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), own_failures(text).alias("mask"))
    known = labels.groupBy("doc_id").agg(
        (F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("label")
    )
    coded = own.join(known, "doc_id", "left").select("doc_id", "part", "digest", (F.col("mask") + F.coalesce("label", F.lit(0))).alias("code"))
    # Copies of a text collapse before the shuffle, so a text that fills a third of the table is a few rows here.
    alike = coded.groupBy("digest", "part", "code").agg(F.count("*").alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
    order = Window.partitionBy("digest").orderBy("first", "part", "code")
    alike = alike.withColumn("passing", F.when(F.row_number().over(order) == 1, 1).otherwise(0).cast("long"))
    repeated = 1 << FILTERS.index("E")
    passing = F.struct(F.col("code").alias("code"), F.col("passing").alias("n"))
    failing = F.struct((F.col("code") + repeated).alias("code"), (F.col("n") - F.col("passing")).alias("n"))
    split = alike.select("part", F.inline(F.array(passing, failing)))
    return split.groupBy("part", "code").agg(F.sum("n").alias("n")).where("n > 0")


@lru_cache(maxsize=256)
def outcomes(code: int) -> int:
    """One document's share in every counter at every step of every order, as fields of a wide integer."""
    fields = np.zeros((len(COUNTERS), STEPS), "<u8")
    failed = {name for bit, name in enumerate(FILTERS) if code >> bit & 1}
    for at, order in enumerate(ORDERS):
        gone = False
        for step, name in enumerate(order, at * len(FILTERS)):
            removed = name in failed and not gone
            redundant = name in failed and gone
            gone = gone or removed
            fields[:, step] = not gone, removed, redundant, failed == {name}, removed and bool(code & GOOD), removed and bool(code & TOXIC)
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The counters of a sum of :func:`outcomes`: one row per counter, one column per step."""
    data = total.to_bytes(len(COUNTERS) * STEPS * FIELD_BITS // 8, "little")
    return np.frombuffer(data, "<u8").astype(np.int64).reshape(len(COUNTERS), STEPS)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """The audit of one part from its document counts per code, of which there are at most 128."""
    counters = unpack(sum(int(n) * outcomes(int(code)) for code, n in zip(counts["code"], counts["n"])))
    names = np.array([name for order in ORDERS for name in order])
    removed = counters[COUNTERS.index("removed")]
    shapley = {name: removed[names == name].sum() for name in FILTERS}
    found = pd.DataFrame(dict(zip(COUNTERS, counters)))
    found["part"] = counts["part"].iloc[0]
    found["filter_order"] = np.repeat(ORDERS, len(FILTERS))
    found["step"] = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))
    found["shapley"] = [shapley[name] for name in names]
    return found[["part", "filter_order", "step", *COUNTERS, "shapley"]]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each language, in each of their 120 orders.

    The filters are those of :func:`own_failures`, named A to D, and E, which
    fails a text identical to that of a smaller ``doc_id`` anywhere in the table.

    Returns one row per ``part`` (the language; null: empty string),
    ``filter_order`` and ``step``, with document counts: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    earlier), ``unique_fails`` (failing its filter only), ``good_lost`` and
    ``toxic_lost`` (removed here, labelled so), and ``shapley``, the filter's
    ``removed`` summed over all orders. Null texts count as empty, and texts
    may be of any length. Of rows that repeat a ``doc_id`` and its text, all but
    one fail E. Documents without a label are neither good nor toxic; with
    several, one is enough. An empty table gives no rows. Other columns are not read.
    """
    return count_codes(docs, labels).groupBy("part").applyInPandas(audit_part, AUDIT_SCHEMA)
