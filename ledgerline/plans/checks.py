"""Quality and reconciliation queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import forecast_runs, quality, star, versions
from ledgerline.plans.batch import clean_lines, clean_lines_once
from ledgerline.plans.pipeline import fresh_warehouse, store_quality_history
from ledgerline.sources.files import read_delivery_lines, read_domain_values, read_forecast_runs


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen checks over clean lines, KPIs, cohorts, customers and the stored forecast."""
    raw = clean_lines_once(spark, data_dir)
    fact = star.fact_lines(raw, merged=True)
    return quality.quality_report(
        raw,
        star.kpi_daily(fact),
        star.cohort_analysis(fact),
        star.dim_customer(raw),
        forecast_runs.stored_forecast(read_forecast_runs(spark, data_dir)),
        read_domain_values(spark, data_dir),
    )


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and region values of the customer dimension outside the allowed lists."""
    raw = clean_lines(spark, data_dir)
    return quality.unexpected_values(star.dim_customer(raw), read_domain_values(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the clean lines, facts, KPIs, stored forecast and cohorts."""
    raw = clean_lines_once(spark, data_dir)
    fact = star.fact_lines(raw, merged=True)
    return quality.row_count_report([
        ("raw_sales", raw),
        ("fact_sales", fact),
        ("kpi_daily", star.kpi_daily(fact)),
        ("forecast_revenue", forecast_runs.stored_forecast(read_forecast_runs(spark, data_dir))),
        ("cohort_analysis", star.cohort_analysis(fact)),
    ])


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue totals of the clean lines, the facts and the KPIs."""
    raw = clean_lines_once(spark, data_dir)
    fact = star.fact_lines(raw, merged=True)
    return quality.revenue_totals(raw, fact, star.kpi_daily(fact))


def check_revenue_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether clean-line and KPI revenue agree within one millionth."""
    raw = clean_lines(spark, data_dir)
    return quality.revenue_reconciliation(raw, star.kpi_daily(star.fact_lines(raw, merged=True)))


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen checks as every daily run saw them, kept by run date."""
    report = versions.quality_report_history(
        clean_lines_once(spark, data_dir),
        read_delivery_lines(spark, data_dir),
        read_forecast_runs(spark, data_dir),
        read_domain_values(spark, data_dir),
    )
    return store_quality_history(fresh_warehouse(spark, "quality-history"), report)
