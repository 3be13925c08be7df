"""Streaming queries over a data folder: run the stream to completion, return its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.pipeline import fresh_warehouse, load_raw_sales, read_raw_sales
from ledgerline.session import fresh_dir
from ledgerline.sources.files import read_order_lines, table_path
from ledgerline.streaming import ingest, quarantine


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, stream the delivered lines into raw_sales, return the final table."""
    wh = fresh_warehouse(spark, "stream-ingest")
    load_raw_sales(wh, read_order_lines(spark, data_dir))
    stream = ingest.read_delivery_table(spark, table_path(data_dir, "delivery_lines"))
    q = ingest.ingest_deliveries(wh, stream, fresh_dir(spark, "stream-ingest-progress"))
    q.awaitTermination()
    ingest.flush_deliveries(wh)
    return read_raw_sales(wh)


def stream_kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered lines into running daily totals, return them."""
    wh = fresh_warehouse(spark, "stream-kpi")
    stream = ingest.read_delivery_table(spark, table_path(data_dir, "delivery_lines"))
    q = ingest.stream_kpi(wh, stream, fresh_dir(spark, "stream-kpi-progress"))
    q.awaitTermination()
    ingest.flush_kpi(wh)
    return ingest.kpi_result(wh)


def stream_quarantine_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered lines into the quarantine's side table, return every rejected line."""
    wh = fresh_warehouse(spark, "stream-quarantine")
    stream = ingest.read_delivery_table(spark, table_path(data_dir, "delivery_lines"))
    quarantine.quarantine_deliveries(wh, stream, fresh_dir(spark, "stream-quarantine-progress")).awaitTermination()
    return quarantine.quarantined_lines(wh)
