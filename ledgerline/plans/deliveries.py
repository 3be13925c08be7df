"""Delivered-file queries over a data folder: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import deliveries, star, versions
from ledgerline.plans.batch import clean_lines, clean_lines_once
from ledgerline.session import checkpoint_root
from ledgerline.sources.files import read_delivery_lines


def parse_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered data lines split into the export's named text fields by each file's header."""
    return deliveries.parse_delivery_files(read_delivery_lines(spark, data_dir))


def quarantine_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered data lines that cannot be loaded, with the first reason."""
    return deliveries.quarantine_delivery_lines(read_delivery_lines(spark, data_dir))


def delivery_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file copy: missing, extra and reordered header columns."""
    return deliveries.delivery_header_report(read_delivery_lines(spark, data_dir))


def delivery_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file copy: data, accepted and rejected lines, re-send flag, pairs."""
    return deliveries.delivery_file_audit(read_delivery_lines(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered lines that arrived more than 30 days after their order date."""
    return deliveries.late_line_report(read_delivery_lines(spark, data_dir))


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file copy, how old the orders it carries were on arrival."""
    return deliveries.delivery_lag_profile(read_delivery_lines(spark, data_dir))


def upsert_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_sales after merging every first-arrived delivered file into the clean lines."""
    return deliveries.upsert_deliveries(clean_lines(spark, data_dir), read_delivery_lines(spark, data_dir))


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines the deliveries inserted or changed, with old and new amount."""
    return deliveries.upsert_change_log(clean_lines(spark, data_dir), read_delivery_lines(spark, data_dir))


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs after the deliveries, recomputing only the days whose lines changed.

    The clean lines feed three branches (old KPIs, the merge, the changed
    days); they are computed once and cut from their lineage with a reliable
    checkpoint in the shared checkpoint folder, as the stored raw_sales table
    would be in the warehouse job.
    """
    checkpoint_root(spark)
    raw = clean_lines(spark, data_dir).checkpoint(eager=True)
    lines = read_delivery_lines(spark, data_dir)
    old_kpi = star.kpi_daily(star.fact_lines(raw, merged=True))
    new_fact = star.fact_lines(deliveries.upsert_deliveries(raw, lines), merged=True)
    return star.refresh_kpi_days(old_kpi, new_fact, deliveries.changed_days(raw, lines))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a day's revenue by delivered files, with the amount before and after."""
    return versions.revenue_restatements(clean_lines_once(spark, data_dir), read_delivery_lines(spark, data_dir))
