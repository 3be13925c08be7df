"""Near-duplicate documents by MinHash over word shingles.

One hash of every shingle fills all bins of a signature at once (one-permutation
hashing); empty bins copy a filled one chosen at random, the same for every
document (optimal densification).  Documents that agree on a band of bins share
a bucket.  Each bucket proposes a star, its smallest document with every other
member, instead of all pairs; proposals that sizes and sketches allow are
confirmed on the full shingle sets.
Members of a bucket that are still unconnected then meet again by their rarest
shingles, where every two that could be linked are compared or connected, so no
link is lost to the star shape.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import in_runs
from ledgerline.llm.components import connected_components
from ledgerline.llm.sieve import build_sieve, has
from ledgerline.llm.stored import stored

#: Sets with a similarity of 0.8 share a band with a probability of 0.99999; those of 0.4 with one of 0.08.
BANDS, ROWS = 48, 7
BINS = BANDS * ROWS
#: A document's sketch has the last byte of every bin.  Pairs whose sketches agree in fewer than
#: LEAST_AGREEING bytes are over four and a half standard deviations below a similarity of 0.8.
LEAST_AGREEING = 236
#: About so many members of a bucket of rare shingles meet all others in the first round; each round takes four times as many.
CENTRES = 512

BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * ~BLANK
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """A 64-bit hash of every word of each text; words end at ASCII white space, and A-Z count as a-z."""
    data = [t.encode("utf-8", "replace").lower() for t in texts]
    letters = np.frombuffer(b"\n" + b"\n".join(data) + b"\n", np.uint8)
    blank = BLANK[letters]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    sizes = np.diff(starts, append=len(letters))
    place = np.arange(starts[0], len(letters)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(sizes.max(), FACTOR))
    hashes = mixed(np.add.reduceat(CODES[letters[starts[0] :]] * powers[place], np.cumsum(sizes) - sizes))
    stops = np.searchsorted(starts, np.cumsum([len(d) + 1 for d in data]))
    return np.split(hashes, stops[:-1])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; of all words together if there are fewer."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    hashes = np.full(count, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        hashes = mixed(hashes * FACTOR + words[i : i + count])
    return np.unique(hashes)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of BINS values per non-empty set."""
    found = np.zeros((len(sets), BINS), np.uint64)
    empty = np.ones((len(sets), BINS), bool)
    for i, values in enumerate(sets):
        bins = ((values >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        found[i, bins[first]] = values[first]
        empty[i, bins[first]] = False
    row, column = np.nonzero(empty)
    attempt = 0
    while len(row):
        attempt += 1
        source = (mixed(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)[column]
        filled = ~empty[row, source]
        found[row[filled], column[filled]] = found[row[filled], source[filled]]
        row, column = row[~filled], column[~filled]
    return found


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band, different between bands."""
    bands = signature.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(ROWS):
        keys = mixed(keys * FACTOR + bands[:, :, i])
    return keys.view(np.int64)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys, sketch``: size, identity, band keys and sketch of the shingle set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in in_runs([t or "" for t in batch.column(1).to_pylist()]):
                sets = [shingle_set(words, shingle_words) for words in word_hashes(run)]
                sizes = np.array([len(s) for s in sets])
                found = signatures([s for s in sets if len(s)])
                keys, sketches = iter(band_keys(found).tolist()), iter(found.astype(np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(run)),
                        pa.array(sizes, pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([next(keys) if n else [] for n in sizes], pa.list_(pa.int64())),
                        pa.array([next(sketches).tobytes() if n else b"" for n in sizes], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "keys", "sketch"],
                )
                at += len(run)

    schema = "doc_id long, n_shingles long, set_id binary, keys array<long>, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def shingles_of(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node, shingles``: the full shingle sets of the documents in ``nodes`` (``node``).

    A sieve of the wanted ids goes to the texts, so no text travels.
    """
    codes = nodes.select(F.crc32(F.col("node").cast("string").cast("binary")).alias("code"))
    wanted = docs.sparkSession.sparkContext.broadcast(build_sieve(codes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.fromiter((crc32(str(i).encode()) for i in batch.column(0).to_pylist()), np.int64, len(batch))
            batch, at = batch.filter(pa.array(has(wanted.value, ids))), 0
            for run in in_runs([t or "" for t in batch.column(1).to_pylist()]):
                sets = [shingle_set(words, shingle_words).view(np.int64) for words in word_hashes(run)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(run)), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])
                at += len(run)

    found = docs.select("doc_id", "text").mapInArrow(read, "node long, shingles array<long>")
    return found.join(nodes, "node", "left_semi")


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets have ``percent`` or more of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(c.values.to_numpy(), c.offsets.to_numpy()) for c in (batch.column("set_a"), batch.column("set_b"))]
            near = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                own, other = (values[at[i] : at[i + 1]] for values, at in sets)
                common = len(np.intersect1d(own, other, assume_unique=True))
                near[i] = 100 * common >= percent * (len(own) + len(other) - common)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    pairs = stored(pairs, "near-pairs")
    sets = shingles_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), shingle_words)
    both = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b").join(
        sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a"
    )
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def likely(pairs: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a, b`` whose sizes and sketches allow a link.

    Sketches are fetched for distinct pairs only, however many buckets propose one.
    """

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS) for c in ("sketch_a", "sketch_b"))
            near = pa.array((left == right).sum(1) >= LEAST_AGREEING)
            yield batch.select(["a", "b"]).filter(near)

    pairs = stored(pairs.distinct(), "near-proposals")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    known = stored(prints.select("doc_id", "n_shingles", "sketch").join(nodes, "doc_id"), "near-sketches")
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(agree, "a long, b long")


def rare_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Buckets ``key, node, n, rest`` of documents that share one of their rarest shingles.

    Order every set from its rarest shingle to its most frequent one; ``rest``
    counts the shingles from ``key`` on.  The first shingle that two sets share
    has all that they share in the rest of both, so linked documents meet in a
    bucket where both rests are as large as a link needs.
    """
    entries = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("frequency")).where("frequency > 1")
    order = Window.partitionBy("node").orderBy(F.desc("frequency"), F.desc("key"))
    ranked = entries.join(shared, "key").withColumn("rest", F.row_number().over(order))
    return ranked.where(F.col("rest") * 100 >= F.col("n") * percent).select("key", "node", "n", "rest")


def remaining_links(buckets: DataFrame, links: DataFrame, groups: DataFrame, prints: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node, component`` after comparing all members of ``rare_buckets`` that no links connect yet.

    Each round compares about ``centres`` members of every bucket, chosen by a
    hash, with all that are left.  Buckets are only counted and joined, never
    ranked, so a very large one can be split over tasks.
    """
    # Of two linked documents, the smaller one has so many shingles in common with the other.
    leads = F.col("rest") * (100 + percent) >= F.col("n") * 2 * percent
    waiting, centres = buckets.withColumn("leads", leads), CENTRES
    while True:
        named = waiting.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
        counts = named.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most"), F.count_if("leads").alias("leaders"))
        apart = counts.where("least < most and leaders > 0").select("key", F.ceil(F.col("leaders") / centres).alias("turns"))
        turn = F.pmod(F.xxhash64(F.lit(centres), "key", "node"), "turns")
        named = stored(named.join(apart, "key").withColumn("first", F.col("leads") & (turn == 0)).drop("turns"), "near-waiting")
        if named.isEmpty():
            return groups
        first = named.where("first").select("key", *(F.col(c).alias(f"{c}_a") for c in ("node", "part", "n", "rest")))
        enough = F.least("rest", "rest_a") * (100 + percent) >= (F.col("n") + F.col("n_a")) * percent
        once = ~F.col("first") | (F.col("node") > F.col("node_a"))
        pairs = named.join(first, "key").where(once & (F.col("part") != F.col("part_a")) & enough)
        pairs = pairs.select(F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b"))
        more = stored(confirmed(likely(pairs, prints, percent), docs, shingle_words, percent), "near-links")
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_components(links)
        waiting, centres = named.where("not first").drop("first", "part"), centres * 4


def linked_components(buckets: DataFrame, prints: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node, component`` of the linked documents among those that share buckets (``key, node``)."""
    shared = buckets.groupBy("key").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "key").select("key", "node", "low"), "near-buckets")
    stars = members.where("node > low").select(F.col("low").alias("a"), F.col("node").alias("b"))
    links = stored(confirmed(likely(stars, prints, percent), docs, shingle_words, percent), "near-links")
    groups = connected_components(links)
    # Each bucket's smallest member has met all others; those may still have links among themselves.
    others = members.where("node > low").select("key", "node").join(groups, "node", "left").withColumn("part", F.coalesce("component", "node"))
    apart = others.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    nodes = stored(others.join(apart, "key", "left_semi").select("node").distinct(), "near-apart")
    rare = stored(rare_buckets(shingles_of(docs, nodes, shingle_words), percent), "near-rare")
    return remaining_links(rare, links, groups, prints, docs, shingle_words, percent)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For every document, the group of near-duplicates that it belongs to.

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles have at least ``percent`` of their union in common.  Words end at
    ASCII white space and A-Z count as a-z; a text with fewer words is one
    shingle, and a null or empty text has none and is linked with nothing.
    Returns ``doc_id``; ``n_shingles``; ``component_id``, the smallest document
    that links lead to; ``kept``, whether that is the document itself.  Other
    columns are not read, and an empty table gives no rows.  The signatures find
    links from 80 percent on, so lower values are refused.
    """
    if percent < 80:
        raise ValueError(f"percent must be 80 or more, not {percent}")
    prints = stored(fingerprints(docs, shingle_words), "near-prints")
    sets = prints.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    sets = stored(sets, "near-sets")
    buckets = prints.join(sets.select(F.col("node").alias("doc_id")), "doc_id").select(F.explode("keys").alias("key"), F.col("doc_id").alias("node"))
    groups = linked_components(buckets, prints, docs, shingle_words, percent)
    copies = sets.where("n > 1").select("set_id", "node")
    found = prints.select("doc_id", "n_shingles", "set_id").join(copies, "set_id", "left")
    found = found.withColumn("node", F.coalesce("node", "doc_id")).join(groups, "node", "left")
    component = F.coalesce("component", "node")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
