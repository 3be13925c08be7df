"""Profiling of an order-line export: the numbers behind the exploration charts.

Every profile is one or two aggregates over the whole table.  Per-column
statistics are computed for all columns in a single ``agg`` and then
unpivoted, so the table is scanned once, not once per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import is_missing, parse_day_first_date
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.operators.repeats import split_repeated
from ledgerline.schemas import DATE_FIELDS, KEY, TEXT_FIELDS

NUMERIC_FIELDS = ("row_id", "postal_code", "sales")
QUARTILES = (0.25, 0.5, 0.75)


def _unpivot_structs(df: DataFrame, items: Sequence[tuple[str, Column]], name: str = "column_name") -> DataFrame:
    """One row per (label, struct) pair of a one-row aggregate."""
    arr = F.array(*[F.struct(F.lit(label).alias(name), c.alias("v")) for label, c in items])
    return df.select(F.inline(arr))


def _present(c: str, dtype: str) -> Column:
    if dtype == "string":
        return ~is_missing(c)
    return F.col(c).isNotNull()


def column_info(raw: DataFrame) -> DataFrame:
    """Per column: 1-based position, stored SQL type and non-missing count."""
    fields = raw.schema.fields
    agg = raw.agg(*[F.count_if(_present(f.name, f.dataType.simpleString())).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return agg.select(F.inline(rows))


def missing_counts(raw: DataFrame) -> DataFrame:
    """Columns with missing values (NULL or a missing token) and how many, most first."""
    fields = raw.schema.fields
    agg = raw.agg(*[F.count_if(~_present(f.name, f.dataType.simpleString())).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("missing"))
        for i, f in enumerate(fields)
    ])
    return agg.select(F.inline(rows)).where("missing > 0")


def describe_numeric(typed: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Moments and extremes of all columns come from one aggregate.  Quartiles
    are exact (linear interpolation at position (n-1)q) and found by
    distributed selection over the unpivoted (column, value) pairs, so no
    task ever holds all values of a column.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.count(v).cast("bigint").alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            ).alias(c)
        )
    one = typed.agg(*aggs)
    rows = _unpivot_structs(one, [(c, F.col(c)) for c in columns])
    pairs = typed.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]))
    )
    q = exact_quantiles(pairs, "v", QUARTILES, group_col="column_name")
    quartiles = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == p, F.col("value"))).alias(name) for p, name in zip(QUARTILES, ("p25", "p50", "p75"))]
    )
    return rows.join(quartiles, "column_name", "left").select(
        "column_name",
        F.col("v.count").alias("count"),
        F.col("v.mean").alias("mean"),
        F.when(F.col("v.count") >= 2, F.col("v.std")).alias("std"),
        F.col("v.min").alias("min"),
        "p25",
        "p50",
        "p75",
        F.col("v.max").alias("max"),
    )


def describe_categorical(typed: DataFrame, columns: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Non-NULL count, distinct values, a most frequent value and its count per text column.

    Values of all columns are unpivoted into (column, value) pairs and
    counted once; per column, the counts give the non-NULL count, the number
    of distinct values and the top value.  Each step is partially aggregated.
    """
    pairs = typed.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    ).where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.max_by("value", F.struct(F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )
    names = typed.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        "top",
        "freq",
    )


def duplicate_row_count(raw: DataFrame) -> DataFrame:
    """Rows that are exact copies of an earlier row (NULLs compare equal).

    Only rows whose hash repeats are compared in full.
    """
    alike, _ = split_repeated(raw, raw.columns)
    copies = alike.groupBy(*raw.columns).agg((F.count(F.lit(1)) - 1).alias("_more"))
    return copies.agg(F.coalesce(F.sum("_more"), F.lit(0)).cast("bigint").alias("duplicates"))


def invalid_date_counts(raw: DataFrame, columns: Sequence[str] = DATE_FIELDS) -> DataFrame:
    """Per date column, values that are missing or not a valid day-first date."""
    one = raw.agg(*[F.count_if(parse_day_first_date(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("invalid")) for c in columns])
    return one.select(F.inline(rows))


def _key_cols(keys: Sequence[str]) -> list[Column]:
    return [F.when(~is_missing(k), F.col(k)).alias(f"_k_{k}") for k in keys]


def duplicate_key_rows(raw: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Every export row whose key occurs on two or more rows, first one included.

    Missing key values (NULL or a missing token) count as one value.  Rows
    whose key surely occurs once are left out first, so they never travel.  Key
    counts come from a partially aggregated ``groupBy``; the rows are then
    matched to the repeated keys with a null-safe equi-join, which adaptive
    execution splits when one key holds many rows.
    """
    tagged, _ = split_repeated(raw.select("*", *_key_cols(keys)), [f"_k_{k}" for k in keys])
    kcols = [f"_k_{k}" for k in keys]
    repeated = tagged.groupBy(*kcols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        *[F.col(c).alias(c + "_r") for c in kcols]
    )
    cond = None
    for c in kcols:
        e = tagged[c].eqNullSafe(repeated[c + "_r"])
        cond = e if cond is None else cond & e
    return tagged.join(repeated, cond, "left_semi").select(*raw.columns)


def duplicate_sample(raw: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` repeated-key rows by order id (missing last), then row id.

    They belong to orders up to that of the ``k``-th repeated key, so of the
    other rows only the keys are looked at.
    """
    kcols = [f"_k_{c}" for c in KEY]
    tagged, _ = split_repeated(raw.select("*", *_key_cols(KEY)), kcols)
    repeated = tagged.groupBy(*kcols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    place = F.struct(F.col("_k_order_id").isNull(), F.coalesce("_k_order_id", F.lit("")))
    last = repeated.select(place.alias("_place")).orderBy("_place").limit(k).agg(F.max("_place").alias("_last"))
    near = tagged.join(F.broadcast(last), place <= F.col("_last"))
    found = near.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*kcols))).where("_n > 1")
    return found.orderBy(F.col("_k_order_id").asc_nulls_last(), F.col("row_id").asc()).limit(k).select(*raw.columns)


def preview(raw: DataFrame, n: int = 5, order_by: str = "row_id") -> DataFrame:
    """The first ``n`` rows in file order."""
    return raw.orderBy(F.col(order_by).asc()).limit(n)


def negative_count(typed: DataFrame, col: str = "sales") -> DataFrame:
    """Rows whose amount is below zero; NULLs do not count."""
    return typed.agg(F.count_if(F.col(col) < 0).cast("bigint").alias("negatives"))


def high_value_threshold(typed: DataFrame, col: str = "sales", q: float = 0.99) -> DataFrame:
    """The interpolated ``q`` quantile of the non-NULL amounts (NULL when there are none)."""
    spark = typed.sparkSession
    got = exact_quantiles(typed, col, (q,))
    one = spark.createDataFrame([(1,)], "_one int")
    return one.join(got.withColumn("_one", F.lit(1)), "_one", "left").select(F.col("value").alias("threshold"))


def histogram(typed: DataFrame, col: str = "sales", bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max; the last bin holds the maximum.

    Empty bins are kept.  When all values are equal, bin 1 holds them all and
    every bound equals the value.
    """
    v = typed.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where(F.col("lo").isNotNull())
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    edges = stats.select(
        F.lit(1).alias("_one"), "lo", "hi", width.alias("w"),
    )
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1, F.lit(bins))
    ).cast("int")
    counts = (
        v.withColumn("_one", F.lit(1))
        .join(F.broadcast(edges), "_one")
        .groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )
    all_bins = edges.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density_curve(typed: DataFrame, col: str = "sales", points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max.

    Bandwidth is ``s * n^(-1/5)`` with ``s`` the sample deviation.  Values
    are first reduced to distinct values with counts; each task then adds the
    kernels of its values at every grid point with NumPy and emits one
    partial sum per grid point, and a grouped sum combines the partials.
    The work is spread over the input partitions; only ``points`` numbers per
    task cross the shuffle.
    """
    spark = typed.sparkSession
    v = typed.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s, lo, hi = int(st["n"]), st["s"], st["lo"], st["hi"]
    if n < 2 or s is None or s == 0 or not math.isfinite(s):
        return spark.createDataFrame([], "x double, density double, scaled_count double")
    h = s * n ** (-0.2)
    grid = np.linspace(lo, hi, points)
    weighted = v.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("w"))

    def partial_sums(batches):
        acc = np.zeros(points)
        for pdf in batches:
            vals = pdf["v"].to_numpy(dtype=float)
            ws = pdf["w"].to_numpy(dtype=float)
            for start in range(0, len(vals), 4096):
                z = (grid[None, :] - vals[start:start + 4096, None]) / h
                acc += (np.exp(-0.5 * z * z) * ws[start:start + 4096, None]).sum(axis=0)
        yield pd.DataFrame({"i": np.arange(points, dtype=np.int32), "k": acc})

    partial = weighted.mapInPandas(partial_sums, "i int, k double")
    norm = n * h * math.sqrt(2 * math.pi)
    scale = n * (hi - lo) / bins
    xs = spark.createDataFrame([(int(i), float(x)) for i, x in enumerate(grid)], "i int, x double")
    dens = partial.groupBy("i").agg((F.sum("k") / F.lit(norm)).alias("density"))
    return xs.join(dens, "i").select("x", "density", (F.col("density") * F.lit(scale)).alias("scaled_count"))


def box_stats(typed: DataFrame, by: str = "segment", col: str = "sales") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count per group.

    Exact quartiles come from distributed selection (no group's values are
    gathered in one task); the fences, one small row per group, are joined
    back to the rows and the whiskers and outliers are one more grouped
    aggregate.
    """
    v = typed.select(F.col(by).alias("_g"), F.col(col).cast("double").alias("v")).where(
        F.col("_g").isNotNull() & F.col("v").isNotNull()
    )
    qs = exact_quantiles(v, "v", QUARTILES, group_col="_g")
    q = qs.groupBy("_g").agg(
        *[F.max(F.when(F.col("q") == p, F.col("value"))).alias(name) for p, name in zip(QUARTILES, ("q1", "median", "q3"))]
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    j = v.join(q, "_g")
    out = j.groupBy("_g", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).cast("bigint").alias("outliers"),
    )
    return out.select(F.col("_g").alias(by), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def table_schema(df: DataFrame) -> DataFrame:
    """1-based position, name and lower-case SQL type of each column."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


__all__ = [
    "box_stats",
    "column_info",
    "density_curve",
    "describe_categorical",
    "describe_numeric",
    "duplicate_key_rows",
    "duplicate_row_count",
    "duplicate_sample",
    "high_value_threshold",
    "histogram",
    "invalid_date_counts",
    "missing_counts",
    "negative_count",
    "preview",
    "table_schema",
    "total_intervals",
]
