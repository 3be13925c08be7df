"""Profiling numbers and sketches checked against brute-force NumPy and exact counts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from ledgerline.operators import cleaning, profiling, reports, resampling, sketches, star
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.schemas import TEXT_FIELDS
from ledgerline.sources.files import read_order_lines
from tests.conftest import data_dir


def test_exact_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(11)
    groups = {
        "wide": np.concatenate([rng.normal(0, 100, 3000), np.full(400, 7.25), [-1e6, 1e6]]),
        "ties": np.repeat([1.0, 2.0, 3.0], 500),
        "one": np.array([42.0]),
        "same": np.full(50, -3.5),
        "two": np.array([1.0, 2.0]),
        "skewed": np.exp(rng.normal(0, 12, 2000)) * rng.choice([-1, 1], 2000),
        "zeros": np.array([-0.0, 0.0, -1e-308, 1e-308, 0.0]),
    }
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs] + [("wide", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "v", qs, "g").collect()}
    for g, xs in groups.items():
        for q in qs:
            assert got[(g, q)] == pytest.approx(float(np.quantile(xs, q)), rel=1e-12, abs=1e-9), (g, q)


def test_describe_numeric_without_values_gives_nulls(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, None)], "row_id bigint, postal_code bigint, sales double")
    rows = {r["column_name"]: r for r in profiling.describe_numeric(df).collect()}
    assert rows["sales"]["count"] == 0 and rows["sales"]["p50"] is None and rows["sales"]["mean"] is None
    assert rows["row_id"]["p25"] == 1.25


def test_density_matches_brute_force(spark):
    d = data_dir("sf0.01")
    typed = cleaning.typed_rows(read_order_lines(spark, d))
    got = sorted((r["x"], r["density"], r["scaled_count"]) for r in profiling.density_curve(typed).collect())
    v = np.array([float(r["sales"]) for r in typed.where("sales is not null").select("sales").collect()])
    n, s = len(v), v.std(ddof=1)
    h = s * n ** -0.2
    grid = np.linspace(v.min(), v.max(), 200)
    dens = np.array([np.exp(-0.5 * ((x - v) / h) ** 2).sum() for x in grid]) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert np.allclose([g[0] for g in got], grid, rtol=1e-12)
    assert np.allclose([g[1] for g in got], dens, rtol=1e-9, atol=1e-15)
    assert np.allclose([g[2] for g in got], dens * n * (v.max() - v.min()) / 50, rtol=1e-9, atol=1e-12)


def test_histogram_of_equal_values(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "sales double")
    rows = sorted(profiling.histogram(df).collect())
    assert len(rows) == 50
    assert rows[0]["count"] == 2 and sum(r["count"] for r in rows) == 2
    assert all(r["lower"] == 5.0 and r["upper"] == 5.0 for r in rows)


def test_bootstrap_bounds_agree_with_resampling(spark):
    rng = np.random.default_rng(5)
    vals = rng.gamma(2.0, 40.0, 1500)
    df = spark.createDataFrame([("Kitchen", "West", float(x)) for x in vals], "category string, region string, sales double")
    row = [r for r in resampling.total_intervals(df).collect() if r["dimension"] == "category"][0]
    boots = np.array([rng.choice(vals, len(vals)).sum() for _ in range(1000)])
    se = math.sqrt(len(vals)) * vals.std()
    assert row["total"] == pytest.approx(vals.sum(), rel=1e-12)
    assert abs(row["lower"] - np.quantile(boots, 0.025)) <= 0.25 * se
    assert abs(row["upper"] - np.quantile(boots, 0.975)) <= 0.25 * se


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_meet_their_error_bounds(spark, scale):
    d = data_dir(scale)
    raw = cleaning.clean_orders(read_order_lines(spark, d))
    fact = star.fact_lines(raw)
    est = {r["order_date"]: r["unique_customers_est"] for r in sketches.approx_daily_unique_customers(fact).collect()}
    exact = {r["order_date"]: r["unique_customers"] for r in star.kpi_daily(fact).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert est[day] == n if n <= 100 else abs(est[day] - n) <= 0.05 * n

    sales = sorted(float(r["sales"]) for r in raw.select("sales").collect())
    n = len(sales)
    for r in sketches.approx_quantiles(raw, "sales").collect():
        v = float(r["value"])
        lo = sales.index(v) + 1
        hi = n - sales[::-1].index(v)
        assert lo <= r["q"] * n + 0.01 * n and hi >= r["q"] * n - 0.01 * n

    counts = raw.groupBy("product_id").count().toPandas().set_index("product_id")["count"]
    top = sketches.approx_top_items(raw, "product_id", k=20).collect()
    twentieth = counts.sort_values(ascending=False).iloc[min(19, len(counts) - 1)]
    for r in top:
        assert abs(r["lines_est"] - counts[r["product_id"]]) <= max(0.001 * n, n / 61)
        assert counts[r["product_id"]] >= twentieth - max(0.002 * n, 2 * n / 61)


def test_describe_categorical_top_is_a_most_frequent_value(spark):
    d = data_dir("odd")
    typed = cleaning.typed_rows(read_order_lines(spark, d))
    pdf = typed.select(*TEXT_FIELDS).toPandas()
    got = {r["column_name"]: r for r in profiling.describe_categorical(typed).collect()}
    for c in got:
        col = pdf[c].dropna()
        assert got[c]["count"] == len(col)
        assert got[c]["unique"] == col.nunique()
        vc = col.value_counts()
        assert got[c]["freq"] == vc.max()
        assert vc[got[c]["top"]] == vc.max()


def test_column_info_counts_missing_tokens(spark):
    df = spark.createDataFrame([(1, "a"), (2, "NA"), (3, None), (4, " NA")], "row_id bigint, segment string")
    info = {r["column_name"]: r for r in profiling.column_info(df).collect()}
    assert info["segment"]["non_null"] == 2 and info["row_id"]["data_type"] == "bigint"
    missing = {r["column_name"]: r["missing"] for r in profiling.missing_counts(df).collect()}
    assert missing == {"segment": 2}


def test_rolling_window_matches_pandas(spark):
    d = data_dir("odd")
    fact = star.fact_lines(cleaning.clean_orders(read_order_lines(spark, d)))
    got = {r["day"]: r for r in reports.rolling_28d_revenue(fact).collect()}
    pdf = fact.select("customer_id", "order_date").toPandas()
    days = sorted(got)
    sample = days[:: max(1, len(days) // 60)]
    for day in sample:
        lo = day - pd.Timedelta(days=27)
        window = pdf[(pdf.order_date >= lo) & (pdf.order_date <= day)]
        assert got[day]["active_customers_28d"] == window.customer_id.dropna().nunique()


def test_top_items_of_an_even_catalogue(spark):
    even = spark.range(15_000).selectExpr("concat('P', id % 5000) AS product_id")
    top = sketches.approx_top_items(even, "product_id", k=20).collect()
    assert [r["lines_est"] for r in top] == [3] * 20


def test_top_items_of_a_large_even_catalogue(spark):
    even = spark.range(2_000_000).selectExpr("concat('P', id % 1000000) AS product_id")
    top = sketches.approx_top_items(even, "product_id", k=20).collect()
    assert [r["lines_est"] for r in top] == [2] * 20
