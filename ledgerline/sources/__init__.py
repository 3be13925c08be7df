"""Readers of the order system's tables and the warehouse sinks."""

from ledgerline.sources.files import (
    read_delivery_lines,
    read_domain_values,
    read_forecast_runs,
    read_order_lines,
    read_orders_csv,
    read_table,
    table_path,
)
from ledgerline.sources.warehouse import Warehouse

__all__ = [
    "Warehouse",
    "read_delivery_lines",
    "read_domain_values",
    "read_forecast_runs",
    "read_order_lines",
    "read_orders_csv",
    "read_table",
    "table_path",
]
