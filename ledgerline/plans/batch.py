"""Batch queries over a data folder: ``query(spark, data_dir) -> DataFrame``.

Each function reads the order system's tables from ``data_dir`` (one
Parquet dataset per table) and composes the operators; nothing is collected
to the driver except a few scalars where an operator needs them.  The shared stages are:

* ``clean_lines``: the merged clean lines (the ``raw_sales`` table);
* ``fact``: one row per order and product (``fact_sales`` without its id);
* ``kpi``: the daily KPIs;
* ``typed``: every export row, typed, for profiling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import baskets, cleaning, customers, demand, profiling, reports, resampling, sketches, star
from ledgerline.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from ledgerline.session import checkpoint_root
from ledgerline.sources.files import read_order_lines


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines for reading: guards run inside the query's own pass."""
    return cleaning.clean_orders(read_order_lines(spark, data_dir), check="lazy")


def clean_lines_once(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Columns of the clean lines, written to the shared checkpoint folder.

    For queries that read the clean lines several times: the export is parsed
    and merged once.
    """
    checkpoint_root(spark)
    lines = clean_lines(spark, data_dir)
    return (lines.select(*columns) if columns else lines).checkpoint(eager=True)


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per order and product (without the surrogate id), from the clean lines."""
    return star.fact_lines(clean_lines(spark, data_dir), merged=True)


def kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs from the facts."""
    return star.kpi_daily(fact(spark, data_dir))


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row, typed; the input of the profiling queries."""
    return cleaning.typed_rows(read_order_lines(spark, data_dir))


def cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention cohorts from the facts."""
    return star.cohort_analysis(fact(spark, data_dir))


# Load and landing ---------------------------------------------------------

def load_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the export: parsed, complete, checked and merged per order line.

    The guards run first, as a load's do: a missing required column, a kept
    negative amount or an empty result raise before any row is returned.
    """
    return cleaning.clean_orders(read_order_lines(spark, data_dir), check=True)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, columns read, rows dropped, rows merged and rows loaded by the load."""
    return cleaning.load_audit(read_order_lines(spark, data_dir))


def typed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row typed into the 18-column landing layout."""
    return typed(spark, data_dir)


# Star schema ----------------------------------------------------------------

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer and address combinations of the clean lines."""
    return star.dim_customer(clean_lines(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product attribute combinations of the clean lines."""
    return star.dim_product(clean_lines(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order and product with dates, ship mode, customer, amount and a dense row id."""
    return star.fact_sales(clean_lines(spark, data_dir))


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and customers, revenue and average order value per order date."""
    return kpi(spark, data_dir)


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and returning customers per first-purchase month and activity month."""
    return cohorts(spark, data_dir)


# Business reports -------------------------------------------------------------

def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per first-purchase month and activity month."""
    return star.cohort_revenue(fact(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last order date, orders, lines, revenue and active months."""
    return reports.customer_summary(fact(spark, data_dir))


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort activity as a share of each cohort's size, by months since the first purchase."""
    return reports.retention_rates(cohorts(spark, data_dir))


def monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers, revenue and average order value per calendar month."""
    return reports.monthly_kpi(fact(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the most revenue in each category."""
    return reports.top_products_per_category(clean_lines(spark, data_dir))


def ship_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment per ship mode, with lines shipped before their order."""
    return reports.ship_delay_profile(fact(spark, data_dir))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product ids with more than one dimension row."""
    raw = clean_lines_once(spark, data_dir, *CUSTOMER_COLUMNS, *PRODUCT_COLUMNS)
    return reports.dimension_conflicts(star.dim_customer(raw), star.dim_product(raw))


def segment_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per segment and region, per segment, and overall."""
    return reports.segment_region_rollup(clean_lines(spark, data_dir))


def weekday_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with orders, total and average daily revenue per ISO weekday."""
    return reports.weekday_revenue_profile(kpi(spark, data_dir))


def yoy_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue next to the same month a year earlier, and the growth rate."""
    return reports.yoy_monthly_growth(fact(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest customers with their share and cumulative share of revenue."""
    return reports.customer_concentration(fact(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the five products most often bought in the same order."""
    return baskets.bought_together(clean_lines_once(spark, data_dir, "order_id", "product_id"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names, segments and addresses with the periods in which they held."""
    return customers.customer_history(clean_lines(spark, data_dir))


def customer_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's chance of ordering again within 90 days, and whether they did."""
    return customers.customer_return_forecast(clean_lines_once(spark, data_dir, "customer_id", "order_date"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of every product in the last 90 days, next to what was expected, and those expected in the next 90."""
    return demand.product_demand_forecast(clean_lines_once(spark, data_dir, "product_id", "order_date"))


def rolling_28d_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: revenue, trailing 28-day revenue and active customers."""
    return reports.rolling_28d_revenue(clean_lines_once(spark, data_dir, "customer_id", "order_date", "sales"))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per category over every export row."""
    return reports.sales_by_category(typed(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per region over every export row (exact text)."""
    return reports.sales_by_region(typed(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per month of order date over every export row."""
    return reports.monthly_sales(typed(spark, data_dir))


def customers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per order year over every export row."""
    return reports.customers_per_year(typed(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with the highest total amount."""
    return reports.top_cities(typed(spark, data_dir))


# Sketches -------------------------------------------------------------------------

def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per order day estimated from HyperLogLog sketches."""
    return sketches.approx_daily_unique_customers(fact(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of clean line amounts from quantile summaries (1% rank error)."""
    return sketches.approx_quantiles(clean_lines(spark, data_dir), "sales")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products on the most clean lines."""
    top = sketches.approx_top_items(clean_lines(spark, data_dir), "product_id", k=20)
    rank = F.row_number().over(Window.orderBy(F.col("lines_est").desc(), F.col("product_id").asc()))
    return top.select("product_id", "lines_est", rank.cast("int").alias("rank"))


# Profiling ----------------------------------------------------------------------------

def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the numeric export columns."""
    return profiling.describe_numeric(typed(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL count, distinct values and most frequent value of each text column."""
    return profiling.describe_categorical(typed(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, stored type and non-missing count of each export column."""
    return profiling.column_info(read_order_lines(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export columns with missing values and how many."""
    return profiling.missing_counts(read_order_lines(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that exactly copy an earlier row."""
    return profiling.duplicate_row_count(read_order_lines(spark, data_dir))


def invalid_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or unparseable day-first dates per date column."""
    return profiling.invalid_date_counts(read_order_lines(spark, data_dir))


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row whose order-product key repeats."""
    return profiling.duplicate_key_rows(read_order_lines(spark, data_dir))


def duplicate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten repeated-key rows by order number."""
    return profiling.duplicate_sample(read_order_lines(spark, data_dir))


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five export rows in file order."""
    return profiling.preview(read_order_lines(spark, data_dir))


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of line amounts from the smallest to the largest."""
    return profiling.histogram(typed(spark, data_dir))


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of line amounts on a 200-point grid."""
    return profiling.density_curve(typed(spark, data_dir))


def negative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with a negative amount."""
    return profiling.negative_count(typed(spark, data_dir))


def high_value_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 99th percentile of line amounts."""
    return profiling.high_value_threshold(typed(spark, data_dir))


def box_stats_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of line amounts per segment."""
    return profiling.box_stats(typed(spark, data_dir), "segment", "sales")


def bootstrap_total_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and region totals with 95% intervals for resampled totals."""
    return resampling.total_intervals(typed(spark, data_dir))
