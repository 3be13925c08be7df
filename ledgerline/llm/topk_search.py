"""Exact nearest rows by integer inner product.

Queries and candidates are dealt into fragments, and every query fragment meets
every candidate fragment once, each meeting in a task of its own.  There, the
candidates' components form a posting list per dimension, and each dimension of
the queries scatters its weighted postings into dense score arrays.  The best
few of every meeting are merged afterwards, so no task sees all scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Every vector travels once per fragment of the other side, so both are as large as a task can hold.
QUERY_FRAGMENT = 16_384
CANDIDATE_FRAGMENT = 16_384

LONG = np.iinfo(np.int64)


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``terms``, the components as ``floor(scale * x)``, of complete finite vectors."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")) & ~F.isnan(v))
    terms = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return embeddings.where(x.isNotNull() & finite).select("vec_id", terms.alias("terms"))


def term_matrix(lists: pa.ListArray, dims: int) -> np.ndarray:
    """Rows of terms, short ones filled up with zeros."""
    sizes = np.array(lists.value_lengths())
    found = np.zeros((len(sizes), dims), np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found[rows, columns] = np.array(lists.flatten())
    return found


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, added up one dimension at a time."""
    largest = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(candidates.astype(float)).max(initial=0))
    # Sums of whole numbers are exact in floats below 2 ** 53; beyond that Python's integers take over.
    exact = float if largest * queries.shape[1] < 2**53 else object
    total = np.zeros((len(queries), len(candidates)), exact)
    for dim in range(queries.shape[1]):
        rows = np.flatnonzero(queries[:, dim])
        postings = np.flatnonzero(candidates[:, dim])
        if len(rows) and len(postings):
            added = np.multiply.outer(queries[rows, dim].astype(exact), candidates[postings, dim].astype(exact))
            if len(rows) == len(queries) and len(postings) == len(candidates):
                total += added
            else:
                total[np.ix_(rows, postings)] += added
    return total if exact is float else np.clip(total, LONG.min, LONG.max)


def best_of(total: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """``query_id, vec_id, score`` of each query's k best candidates, ties to the smaller id; ``ids`` ascend."""
    for query_id, row in zip(query_ids.tolist(), total):
        others = ids != query_id
        count = int(others.sum())
        if not count:
            continue
        own = row[others]
        least = np.partition(own, count - k)[count - k] if count > k else own.min()
        at = np.flatnonzero(own >= least)
        at = at[np.argsort(-own[at], kind="stable")][:k]
        yield from ((query_id, v, int(s)) for v, s in zip(ids[others][at].tolist(), own[at].tolist()))


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest scores of every query among all vectors but itself.

    Both tables have ``vec_id`` and ``terms`` (array of long).  Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``, and a
    query with fewer than k candidates gets them all.  Shorter vectors count as
    filled up with zeros.  Scores beyond a long are cut to its range.
    """

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            dims = max(np.array(t["terms"].combine_chunks().value_lengths()).max() for t in (left, right))
            asked, against = (term_matrix(t["terms"].combine_chunks(), dims) for t in (left, right))
            ids, query_ids = np.array(right["vec_id"]), np.array(left["vec_id"])
            for i in range(0, len(asked), 64):
                found += best_of(scores(asked[i : i + 64], against), query_ids[i : i + 64], ids, k)
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    n_query = max(1, -(-queries.count() // QUERY_FRAGMENT))
    n_vector = max(1, -(-vectors.count() // CANDIDATE_FRAGMENT))
    part = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("vec_id", "terms", part(n_query, 1).alias("q"), every(n_vector).alias("v"))
    against = vectors.select("vec_id", "terms", every(n_query).alias("q"), part(n_vector, 2).alias("v"))
    near = (
        asked.groupBy("q", "v")
        .cogroup(against.groupBy("q", "v"))
        .applyInArrow(meet, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
