"""Bootstrap intervals of group totals, resampled where the rows are.

Drawing n rows with replacement gives each row a weight that is nearly Poisson
distributed with mean 1.  Weights come from a hash of the row and the number of
the resample, so a resample needs no second pass, no order of rows and no
gathering: each task adds up its rows for all resamples at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With so many resamples, the bounds' own sampling error is about 4 % of the standard error.
RESAMPLES = 4000
#: Rows weighted at once, and groups whose sums a task holds before it hands them on.
CHUNK_ROWS, HELD_GROUPS = 256, 500

_CHANCES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
#: The Poisson weight for each of 65,536 equally likely numbers.
WEIGHTS = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def row_weights(seeds: np.ndarray, resamples: int) -> np.ndarray:
    """One row of weights per seed: how often each resample draws it."""
    steps = np.arange(-(-resamples // 4), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = seeds.astype(np.int64).view(np.uint64)[:, None] + steps
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return WEIGHTS[x.view(np.uint16)][:, :resamples]


def resampled_sums(rows: DataFrame, resamples: int) -> DataFrame:
    """Per ``dimension, value`` and task, the weighted sums and the weights of every resample.

    ``rows`` has ``seed``, ``amount`` and one text column per dimension.
    """
    dims = [c for c in rows.columns if c not in ("seed", "amount")]

    def handed_on(held: dict[tuple[str, str], np.ndarray]) -> pd.DataFrame:
        found = pd.DataFrame([(*key, *sums) for key, sums in held.items()], columns=["dimension", "value", "sums", "weights"])
        held.clear()
        return found

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), CHUNK_ROWS):
                part = batch.iloc[at : at + CHUNK_ROWS]
                weights = row_weights(part["seed"].to_numpy(), resamples).astype(np.float64)
                amounts = part["amount"].to_numpy(float)
                for dim in dims:
                    for value, places in part.groupby(dim, sort=False).indices.items():
                        own = weights[places]
                        sums = held.setdefault((dim, value), np.zeros((2, resamples)))
                        sums += np.stack([amounts[places] @ own, own.sum(0)])
                if len(held) >= HELD_GROUPS:
                    yield handed_on(held)
        yield handed_on(held)

    return rows.mapInPandas(add_up, "dimension string, value string, sums array<double>, weights array<double>")


def total_intervals(typed: DataFrame, dims: Sequence[str] = ("category", "region"), col: str = "sales", resamples: int = RESAMPLES) -> DataFrame:
    """Group totals with the 2.5 % and 97.5 % points of the totals of resamples.

    A resample's total is scaled to the group's number of rows.  Rows whose
    group or amount is NULL take no part.  Runs over the same rows agree.
    """
    rows = typed.where(F.col(col).isNotNull()).select(F.xxhash64(*typed.columns).alias("seed"), F.col(col).cast("double").alias("amount"), *dims)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    groups = typed.where(F.col(col).isNotNull()).select(col, F.inline(pairs)).where("value IS NOT NULL")
    groups = groups.groupBy("dimension", "value").agg(F.sum(col).cast("double").alias("total"), F.count(F.lit(1)).alias("n"))
    sums = resampled_sums(rows, resamples).select("dimension", "value", F.posexplode(F.arrays_zip("sums", "weights")))
    drawn = sums.groupBy("dimension", "value", "pos").agg(F.sum("col.sums").alias("sum"), F.sum("col.weights").alias("weight"))
    bounds = drawn.where("weight > 0").groupBy("dimension", "value").agg(F.percentile(F.col("sum") / F.col("weight"), F.array(F.lit(0.025), F.lit(0.975))).alias("means"))
    return groups.join(bounds, ["dimension", "value"], "left").select(
        "dimension", "value", "total", (F.col("n") * F.col("means")[0]).alias("lower"), (F.col("n") * F.col("means")[1]).alias("upper")
    )
