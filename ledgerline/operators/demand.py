"""How many orders will include each product in the coming weeks."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEMAND_SCHEMA = "product_id string, orders_last bigint, expected_last double, expected_next double"
#: How many past periods an estimate looks at, and from how many past estimates it learns.
PERIODS, SNAPSHOTS = 4, 4
COUNT = "decimal(18,0)"  # products of two counts and their sums stay exact


def fit_weights(squares: np.ndarray, targets: np.ndarray, penalty: float = 10.0) -> np.ndarray:
    """Least-squares weights of the past periods, from the sums of x x' and of x y.

    The penalty pulls them towards the plain mean of the periods, which is
    what they are when nothing can be learned.
    """
    size = len(targets)
    return np.linalg.solve(squares + penalty * np.eye(size), targets + penalty * np.full(size, 1 / size))


def _learned(counts: DataFrame, starts: tuple[int, ...]) -> list[list[float]]:
    """For each start, the weights learned from the periods before it alone.

    Only sums over all products reach the driver.
    """
    names = [f"x{i}" for i in range(PERIODS)]
    snapshots = F.array(*[
        F.struct(F.lit(start).alias("start"), F.col(f"p{k}").alias("y"), *[F.col(f"p{k + 1 + i}").alias(x) for i, x in enumerate(names)])
        for start in starts
        for k in range(start, start + SNAPSHOTS)
    ])
    pairs = [F.sum(F.col(a).cast(COUNT) * F.col(b).cast(COUNT)) for a in names for b in (*names, "y")]
    sums = {start: values for start, *values in counts.select(F.inline(snapshots)).groupBy("start").agg(*pairs).collect()}
    tables = [np.array(sums[start], float).reshape(PERIODS, PERIODS + 1) for start in starts]
    return [fit_weights(table[:, :-1], table[:, -1]).tolist() for table in tables]


def _expected(weights: list[float], start: int) -> Column:
    total = F.lit(0.0)
    for i, weight in enumerate(weights):
        total = total + F.lit(weight) * F.col(f"p{start + i}")
    return F.greatest(total, F.lit(0.0))


def product_demand_forecast(raw: DataFrame, horizon: int = 90) -> DataFrame:
    """Orders of every product in the last ``horizon`` days, as expected before, and as expected for the next ones.

    Time is cut into periods of ``horizon`` days, counted back from the last
    order date.  An estimate weighs a product's last four periods; the weights
    are those that would have served best in the periods before.
    ``expected_last`` reads nothing of the last period and is NULL for products
    first sold in it.

    The clean lines have one row per order and product, so a period's lines
    are its orders.  They are counted before the shuffle, which then carries a
    few numbers per product and task, however often a product is sold.
    """
    last: dt.date | None = raw.agg(F.max("order_date")).first()[0]
    if last is None:
        return raw.sparkSession.createDataFrame([], DEMAND_SCHEMA)
    period = F.floor(F.datediff(F.lit(last), "order_date") / horizon)
    counts = raw.select("product_id", period.alias("period")).groupBy("product_id").agg(
        *[F.count_if(F.col("period") == k).alias(f"p{k}") for k in range(1 + SNAPSHOTS + PERIODS)],
        F.max("period").alias("oldest"),
    )
    weights_next, weights_last = _learned(counts, (0, 1))
    return counts.select(
        "product_id",
        F.col("p0").alias("orders_last"),
        F.when(F.col("oldest") > 0, _expected(weights_last, 1)).alias("expected_last"),
        _expected(weights_next, 0).alias("expected_next"),
    )
