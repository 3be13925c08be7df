"""Queries that write a warehouse table and return what was stored: ``query(spark, data_dir) -> DataFrame``.

Each runs its part of the daily job into a warehouse of its own under the
shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import deliveries as delivered
from ledgerline.operators import forecast_runs, profiling, withdrawals
from ledgerline.plans import batch, pipeline
from ledgerline.schemas import FORECAST_SCHEMA
from ledgerline.sources.files import read_delivery_lines, read_domain_values, read_forecast_runs, read_order_lines
from ledgerline.sources.warehouse import Warehouse


def _stored(spark: SparkSession, data_dir: str, table: str, rows: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    wh = pipeline.fresh_warehouse(spark, "table")
    wh.replace(rows(spark, data_dir), table)
    return wh.read(table)


def _loaded(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = pipeline.fresh_warehouse(spark, "table")
    pipeline.load_raw_sales(wh, read_order_lines(spark, data_dir))
    return wh


def load_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export and replace table ``raw_sales``; bad input fails before anything is written."""
    return pipeline.read_raw_sales(_loaded(spark, data_dir))


def typed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row, typed, in the landing table."""
    wh = pipeline.fresh_warehouse(spark, "table")
    pipeline.land_export(wh, read_order_lines(spark, data_dir))
    return wh.read("landing_sales")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``dim_customer``: distinct customer and address combinations."""
    return _stored(spark, data_dir, "dim_customer", batch.dim_customer)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``dim_product``: distinct product attribute combinations."""
    return _stored(spark, data_dir, "dim_product", batch.dim_product)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``fact_sales``: one row per order and product."""
    return _stored(spark, data_dir, "fact_sales", batch.fact_sales)


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``kpi_daily``: orders, customers, revenue and average order value per day."""
    return _stored(spark, data_dir, "kpi_daily", batch.kpi_daily)


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``cohort_analysis``: active and returning customers per cohort and month."""
    return _stored(spark, data_dir, "cohort_analysis", batch.cohort_analysis)


def cohort_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types that table ``cohort_analysis`` was stored with, in order."""
    return profiling.table_schema(cohort_analysis(spark, data_dir))


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forecast on the stored KPIs and refresh table ``forecast_revenue``, which stays as it was without a series."""
    wh = pipeline.fresh_warehouse(spark, "table")
    wh.replace(pipeline.stored_kpi_rows(batch.kpi_daily(spark, data_dir)), "kpi_daily", partition_by=[pipeline.RAW_PARTITION])
    wh.refresh(spark.createDataFrame([], FORECAST_SCHEMA), "forecast_revenue", FORECAST_SCHEMA)
    pipeline.refresh_forecast(wh)
    return wh.read("forecast_revenue")


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish view ``actual_vs_forecast`` over the stored KPIs and the latest stored forecast."""
    wh = pipeline.fresh_warehouse(spark, "table")
    wh.replace(batch.kpi_daily(spark, data_dir), "kpi_daily")
    wh.refresh(forecast_runs.stored_forecast(read_forecast_runs(spark, data_dir)), "forecast_revenue", FORECAST_SCHEMA)
    pipeline.publish_report_view(wh)
    return wh.read(pipeline.REPORT_VIEW)


def quarantine_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected delivered lines in the side table ``delivery_quarantine``."""
    rows = lambda spark, data_dir: delivered.quarantine_delivery_lines(read_delivery_lines(spark, data_dir))
    return _stored(spark, data_dir, "delivery_quarantine", rows)


def upsert_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into table ``raw_sales`` in place, recording which were applied."""
    return pipeline.apply_deliveries(_loaded(spark, data_dir), read_delivery_lines(spark, data_dir))


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log of merging the delivered files, in table ``delivery_changes``."""
    wh = _loaded(spark, data_dir)
    lines = read_delivery_lines(spark, data_dir)
    wh.replace(delivered.delivered_pairs(lines), pipeline.PAIRS)
    wh.replace(delivered.upsert_change_log(pipeline.read_raw_sales(wh), lines, wh.read(pipeline.PAIRS)), "delivery_changes")
    return wh.read("delivery_changes")


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files and rewrite only the changed days of table ``kpi_daily``."""
    wh = _loaded(spark, data_dir)
    pipeline.rebuild_kpi_daily(wh)
    pipeline.apply_deliveries(wh, read_delivery_lines(spark, data_dir), refresh_kpi=True)
    return pipeline.read_kpi_daily(wh)


def withdraw_delivery_file(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """What taking back each delivered file would change, in table ``withdrawal_effects``.

    Then takes ``file_name`` back from the stored tables; by default the file
    received last.
    """
    wh = _loaded(spark, data_dir)
    order_lines, lines = read_order_lines(spark, data_dir), read_delivery_lines(spark, data_dir)
    wh.replace(delivered.delivered_versions(lines), "delivery_versions")
    effects = withdrawals.withdrawal_effects(pipeline.read_raw_sales(wh), lines, wh.read("delivery_versions"))
    wh.replace(effects, "withdrawal_effects")
    pipeline.apply_deliveries(wh, lines)
    if file_name is None:
        file_name = lines.agg(F.max_by("file_name", F.struct("received_at", "file_name"))).first()[0]
    if file_name is not None:
        pipeline.withdraw_delivery(wh, order_lines, lines, file_name)
    return wh.read("withdrawal_effects")


def repair_segments_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the segment and region of each sale were repaired, from table ``repaired_sales``; ``raw_sales`` stays as exported."""
    wh = _loaded(spark, data_dir)
    pipeline.repair_sales(wh, read_domain_values(spark, data_dir))
    return wh.read("repaired_sales").select("order_id", "product_id", "segment", "segment_repair", "region", "region_repair")
