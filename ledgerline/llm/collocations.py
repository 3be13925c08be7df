"""Phrases whose words go together far more often than chance.

Every prefix of words keys a stripe: a counter of the words that follow it.
Stripes are merged entry by entry, so even the stripe of a very common prefix
is spread over all tasks. The counts of phrases, of their parts and of the
longer phrases that contain them are all read from these entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.sieve import build_sieve, has
from ledgerline.llm.stored import stored

#: Ends a piece; no UTF-8 text holds this byte.
PIECE_END = b"\xff"
#: Lower-cases A to Z, ends pieces at punctuation and line breaks, and makes tabs blanks.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + PIECE_END * 10)
#: Bytes of text whose phrases are counted together.
RUN_BYTES = 1 << 22
#: 1000 a n / (l r), rounded down; products of counts up to 17 digits stay exact.
CUT_SCORE = "(CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0)) * 1000BD) div (CAST(l AS DECIMAL(17, 0)) * CAST(r AS DECIMAL(17, 0)))"
STRIPES = "lang string, prefix string, next string, n long"

Links = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _pair_code(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 40-bit code of two words, given by their checksums."""
    return (first * 1_000_003 + second) % (1 << 40)


def _runs(texts: list[str | None]) -> Iterator[bytes]:
    """Lower-cased pieces in runs of about RUN_BYTES; a long text is cut between pieces."""
    run, size = [], 0
    for text in texts:
        data, at = (text or "").encode("utf-8", "replace").translate(LETTERS), 0
        while at < len(data):
            cut = data.find(PIECE_END, at + RUN_BYTES)
            part = data[at : cut if cut >= 0 else len(data)]
            run.append(part)
            size += len(part)
            at += len(part)
            if size >= RUN_BYTES:
                yield PIECE_END.join(run)
                run, size = [], 0
    yield PIECE_END.join(run)


def _split_run(run: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Word numbers, the words they stand for, which are words at all, and each word's checksum."""
    tokens = pa.array(run.replace(PIECE_END, b" " + PIECE_END + b" ").split(), pa.binary()).dictionary_encode()
    ids, words = tokens.indices.to_numpy(), tokens.dictionary
    sums = np.fromiter(map(crc32, words.to_pylist()), np.int64, len(words))
    return ids, words, ids != words.index(PIECE_END).as_py(), sums[ids]


def _linked(inside: np.ndarray, sums: np.ndarray, links: Links) -> np.ndarray:
    """Where a word and the next one are neighbours in a piece that ``links`` lets through."""
    return inside[:-1] & inside[1:] & links(sums[:-1], sums[1:])


def _count_run(run: bytes, links: Links | None, shortest: int, longest: int) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Prefixes, next words and counts of the run's phrases, one block per length."""
    ids, words, inside, sums = _split_run(run)
    if links:
        linked = np.append(_linked(inside, sums, links), False)
    starts = np.flatnonzero(inside)
    codes = ids[starts].astype(np.int64)
    for length in range(1, longest + 1):
        if length > 1:
            kept = linked[starts + length - 2]
            starts, codes = starts[kept], codes[kept]
            codes = codes * len(words) + ids[starts + length - 1]
        _, first, codes, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
        if length >= shortest and len(first):
            parts = [words.take(pa.array(ids[starts[first] + i])).cast(pa.string()) for i in range(length)]
            prefix = pc.binary_join_element_wise(*parts[:-1], " ") if length > 1 else pa.array([""] * len(first))
            yield prefix, parts[-1], counts


def count_stripes(docs: DataFrame, links: Links | None, shortest: int, longest: int) -> DataFrame:
    """How often each next word follows each prefix, for phrases of the given lengths whose neighbours ``links`` lets through."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique():
                for run in _runs(batch.column(1).filter(pc.equal(langs, lang)).to_pylist()):
                    for prefix, following, counts in _count_run(run, links, shortest, longest):
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(counts)), prefix, following, pa.array(counts, pa.int64())], ["lang", "prefix", "next", "n"]
                        )

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(count, STRIPES).groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n"))


def count_pair_codes(docs: DataFrame, links: Links) -> DataFrame:
    """How often the pairs of each ``code`` occur, in all languages together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(batch.column(0).to_pylist()):
                _, _, inside, sums = _split_run(run)
                at = np.flatnonzero(_linked(inside, sums, links))
                codes, counts = np.unique(_pair_code(sums[at], sums[at + 1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts, pa.int64())], ["code", "n"])

    return docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def common_stripes(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """The stripe entries that occur ``least`` times or more, and each language's number of words.

    A phrase is never more common than its words and its pairs. So pairs are
    counted where both words are common, first by short codes, and phrases
    where all their pairs may be. Sieves of a fixed size tell which.
    """
    context = docs.sparkSession.sparkContext
    words = stored(count_stripes(docs, None, 1, 1), "collocation-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common = words.where(F.col("n") >= least)
    word_code = (F.crc32(F.col("next").cast("binary")) * 1_000_003) % (1 << 40)
    word_sieve = context.broadcast(build_sieve(common.select(word_code.alias("code"))))

    def both_common(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return has(word_sieve.value, _pair_code(first, 0)) & has(word_sieve.value, _pair_code(second, 0))

    pair_sieve = context.broadcast(build_sieve(count_pair_codes(docs, both_common).where(F.col("n") >= least)))

    def common_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return both_common(first, second) & has(pair_sieve.value, _pair_code(first, second))

    phrases = stored(count_stripes(docs, common_pair, 2, longest).where(F.col("n") >= least), "collocation-phrases")
    return common.unionByName(phrases), totals


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language.

    Texts are lower-cased (A to Z) and cut into pieces at punctuation and line
    breaks, and pieces into words at blanks and tabs. Candidates are phrases of
    2 to ``longest`` words that occur ``least`` times or more within pieces. A
    candidate's score is 1000 times the ratio of its count ``a`` to that
    expected from the counts ``l`` and ``r`` of its two parts among ``n`` words,
    rounded down, at the cut where that is lowest (ties: the first). Candidates
    that only occur inside one longer candidate are left out.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``; ties go to the larger ``a``, then to the lower phrase.
    Null and empty texts hold no words, an empty table gives no rows, and repeated
    rows count again. Long texts are counted piece by piece. Other columns are not read.
    """
    stripes, totals = common_stripes(docs, least, longest)
    entries = stripes.select("lang", "prefix", "n", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase"))
    counts = entries.select("lang", "phrase", "n")
    candidates = entries.where("prefix <> ''").select("lang", "phrase", "prefix", F.col("n").alias("a"))
    # A longer candidate as common as a phrase implies one that is longer by a single word.
    suffix = F.regexp_replace("phrase", "^[^ ]+ ", "")
    inside = candidates.select("lang", F.explode(F.array("prefix", suffix)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    alone = candidates.join(inside, ["lang", "phrase"], "left").where("most IS NULL OR most < a")
    words = F.split("phrase", " ")
    cuts = alone.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(CUT_SCORE).alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
