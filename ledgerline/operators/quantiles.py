"""Exact interpolated quantiles without holding a group's values in one task.

The q-quantile of n sorted values x0..x(n-1) is at position (n-1)q, linearly
interpolated between its two neighbours.  Spark's ``percentile`` finds it by
merging every distinct value of a group into one buffer, which one task must
hold; here the neighbours are found by radix selection:

1. every value gets a 64-bit key that sorts as the value does;
2. values are counted per group and leading 16 bits of the key, and the bits
   that hold a wanted rank are chosen;
3. three more rounds count the next 16 bits among values that share the bits
   chosen so far, until the whole key, and so the value, is known.

Four grouped counts find any rank, whatever the values.  What reaches the
driver is one row per group, quantile and round.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

DIGIT_BITS = 16
WANTED = "_group string, q double, upper boolean, rank long, n long, prefix long"


def sort_keys(values: np.ndarray) -> np.ndarray:
    """Signed 64-bit integers in the order of the given doubles; both zeros are equal."""
    bits = (np.asarray(values, np.float64) + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(0x7FFFFFFFFFFFFFFF))


def key_values(keys: np.ndarray) -> np.ndarray:
    """The doubles of :func:`sort_keys`."""
    keys = np.asarray(keys, np.int64)
    return (keys ^ ((keys >> 63) & np.int64(0x7FFFFFFFFFFFFFFF))).view(np.float64)


@pandas_udf(LongType())
def _sort_key(values: pd.Series) -> pd.Series:
    return pd.Series(sort_keys(values.to_numpy()))


def _counted(keyed: DataFrame, digit: Column) -> DataFrame:
    """Values per group, prefix and digit, with how many of the group and prefix come before."""
    counts = keyed.groupBy("_group", "prefix", digit.alias("digit")).agg(F.count(F.lit(1)).alias("count"))
    whole = Window.partitionBy("_group", "prefix")
    before = whole.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).withColumn("total", F.sum("count").over(whole))


def exact_quantiles(df: DataFrame, value_col: str, qs: Sequence[float], group_col: str | None = None) -> DataFrame:
    """Rows (group, q, value) of exact interpolated quantiles of ``value_col`` (as double).

    NULL and NaN values are ignored; groups without values get no rows.
    ``group_col`` may be None for one global group.
    """
    spark = df.sparkSession
    group = F.col(group_col).cast("string") if group_col else F.lit("")
    values = df.select(group.alias("_group"), F.col(value_col).cast("double").alias("_value"))
    values = values.where(F.col("_group").isNotNull() & F.col("_value").isNotNull() & ~F.isnan("_value"))
    keyed = values.select("_group", _sort_key("_value").alias("key"))

    def chosen(counts: DataFrame) -> list[tuple]:
        """The wanted ranks with the digit that holds each, and the rank among the values that have it."""
        here = counts.where((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("count")))
        prefix = F.shiftleft("prefix", DIGIT_BITS).bitwiseOR(F.col("digit"))
        return here.select("_group", "q", "upper", (F.col("rank") - F.col("before")).alias("rank"), "n", prefix.alias("prefix")).collect()

    first = _counted(keyed.withColumn("prefix", F.lit(0).cast("long")), F.shiftright("key", 64 - DIGIT_BITS))
    place = F.floor((F.col("total") - 1) * F.col("q") + F.lit(1e-12))
    first = first.select("*", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")).select(
        "*", F.inline(F.array(
            F.struct(F.lit(False).alias("upper"), place.alias("rank")),
            F.struct(F.lit(True).alias("upper"), F.least(place + 1, F.col("total") - 1).alias("rank")),
        ))
    ).withColumn("n", F.col("total"))
    wanted = chosen(first)
    for left in range(64 - 2 * DIGIT_BITS, -1, -DIGIT_BITS):
        ranks = F.broadcast(spark.createDataFrame(wanted, WANTED))  # two rows per group and quantile
        prefixes = F.broadcast(ranks.select("_group", "prefix").distinct())
        digit = F.shiftright("key", left).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        alike = keyed.withColumn("prefix", F.shiftright("key", left + DIGIT_BITS)).join(prefixes, ["_group", "prefix"])
        wanted = chosen(_counted(alike, digit).join(ranks, ["_group", "prefix"]))

    found = {(r["_group"], r["q"], r["upper"]): float(key_values([r["prefix"]])[0]) for r in wanted}
    rows = []
    for r in wanted:
        if not r["upper"]:
            low, high = found[r["_group"], r["q"], False], found[r["_group"], r["q"], True]
            part = (r["n"] - 1) * r["q"]
            part -= np.floor(part + 1e-12)
            rows.append((r["_group"], r["q"], low + (high - low) * float(part) if part > 1e-12 else low))
    return spark.createDataFrame(rows, "_group string, q double, value double").withColumnRenamed("_group", group_col or "group")
