"""Readers for the order system's exports.

The data folder holds one Parquet dataset per table (``<name>.parquet``).
Readers return lazy DataFrames; column pruning and filters reach the Parquet
scan through Catalyst, so callers select only what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.csv_fields import split_csv_line
from ledgerline.schemas import EXPORT_COLUMNS


FILE_ORDER = "_file_order"
#: Holds the text of rows whose number of fields is not the header's.
BROKEN = "_broken_row"


def table_path(data_dir: str, name: str) -> str:
    """Where a table of the data folder is stored."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the data folder by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk order-line export: row_id plus 17 text columns, as exported."""
    return read_table(spark, data_dir, "order_lines")


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, one row per text line."""
    return read_table(spark, data_dir, "delivery_lines")


def read_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previously published forecast runs."""
    return read_table(spark, data_dir, "forecast_runs")


def read_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed segment and region values."""
    return read_table(spark, data_dir, "domain_values")


def read_orders_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headered order-line CSV file, folder or glob as text columns.

    Fields are read as strings and bound by header name, never by position,
    so a file whose columns come in another order still lands correctly.
    Doubled quotes escape a quote.  Header names of the export are renamed to
    their snake-case column names; other columns keep their header name.
    When the file has no ``Row ID``, a ``_file_order`` column records each
    line's place in the files, so "first in file order" stays defined.
    ``multi_line`` allows quoted line breaks at the cost of file splitting.
    In a row with fewer fields than the header the last ones are NULL; a row
    with more makes the query fail, and so do files with different headers.
    A missing or unreadable path raises.
    """
    # Rows are split into all their fields, whatever is selected: else no row would be too long.
    options = {
        "header": True, "escape": '"', "multiLine": multi_line, "enforceSchema": False,
        "columnPruning": False, "columnNameOfCorruptRecord": BROKEN,
    }
    names = spark.read.options(**options).csv(path).columns
    schema = StructType([StructField(name, StringType()) for name in (*names, BROKEN)])
    df = spark.read.options(**options).schema(schema).csv(path)
    too_long = F.size(split_csv_line(F.col(BROKEN))) > len(names)
    said = F.concat(F.lit("A row has more fields than the header; it starts with "), F.coalesce(F.col(f"`{names[0]}`"), F.lit("an empty field")))
    df = df.where(F.when(too_long, F.raise_error(said)).otherwise(F.lit(True)))
    rename = dict(EXPORT_COLUMNS)
    cols = [F.col(f"`{c}`").alias(rename.get(c, c)) for c in names]
    if "Row ID" not in names:
        # Without a line number, file order is captured at the scan, before
        # any shuffle: file, split start, then position within the split.
        cols.append(
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("start"),
                F.monotonically_increasing_id().alias("pos"),
            ).alias(FILE_ORDER)
        )
    out = df.select(cols)
    if "row_id" in out.columns:
        out = out.withColumn("row_id", F.col("row_id").try_cast("bigint"))
    return out
