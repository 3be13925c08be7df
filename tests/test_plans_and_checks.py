"""Physical-plan properties, failing inputs for the remaining checks, and cohort properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, star
from ledgerline.plans import batch, checks
from ledgerline.sources.files import read_order_lines
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(batch.kpi_daily(spark, data_dir("sf0.001")))
    assert "customer_name" not in plan and "product_name" not in plan


def test_first_month_cohort_counts_sum_to_distinct_customers(spark):
    fact = star.fact_lines(cleaning.clean_orders(read_order_lines(spark, data_dir("odd"))))
    cohorts = star.cohort_analysis(fact)
    first = cohorts.where("order_month = cohort_month").agg(F.sum("customers")).first()[0]
    distinct = fact.where("customer_id is not null").select("customer_id").distinct().count()
    assert first == distinct
    assert cohorts.where("order_month > cohort_month AND retained_customers != customers").count() == 0
    assert cohorts.where("order_month = cohort_month AND retained_customers != 0").count() == 0


def test_results_do_not_depend_on_partition_count(spark):
    d = data_dir("sf0.001")
    base = sorted(tuple(r) for r in batch.kpi_daily(spark, d).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in batch.kpi_daily(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
