"""Approximate answers from mergeable sketches, in one pass with bounded state.

Each sketch is built per task and merged, so the shuffle carries sketches,
not rows, and a hot key cannot concentrate rows in one task.  The most frequent
items are counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_daily_unique_customers(fact: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct customers per order day from HyperLogLog sketches.

    With ``lg_config_k = 16`` the relative standard error is about 0.4%, and
    small days stay in the sketch's exact list mode, so counts up to a few
    hundred are exact.
    """
    return fact.groupBy("order_date").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), lg_config_k)), F.lit(0)
        ).cast("bigint").alias("unique_customers_est")
    )


def approx_quantiles(df: DataFrame, col: str = "sales", qs: Sequence[float] = DEFAULT_QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles from Spark's Greenwald-Khanna summaries (rank error 1/accuracy).

    Every returned value is an input value.  No rows when there are no values.
    """
    dtype = dict(df.dtypes)[col]
    got = df.agg(
        F.percentile_approx(F.col(col), F.array(*[F.lit(q) for q in qs]), accuracy).alias("vals")
    ).where(F.col("vals").isNotNull())
    return got.select(F.posexplode("vals").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast(dtype).alias("value"),
    )


def approx_top_items(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values with their counts, ranked by count.

    Every value is counted, since summaries of bounded size can't name the top
    of a large catalogue that sells evenly.  Tasks count before the shuffle.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("lines_est"))
    return counts.orderBy(F.desc("lines_est"), col).limit(k)
