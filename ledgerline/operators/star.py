"""Star schema, daily KPIs and retention cohorts built from the clean lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import AMOUNT_TYPE, month_start
from ledgerline.schemas import CUSTOMER_COLUMNS, KEY, PRODUCT_COLUMNS

DEFAULT_ID_BUCKETS = 1024


def dim_customer(raw: DataFrame) -> DataFrame:
    """Every distinct customer and address tuple (NULLs equal, text verbatim).

    A customer with two addresses has two rows, so ``customer_id`` is not a
    unique key; joining facts to this table can multiply revenue.
    """
    return raw.select(*CUSTOMER_COLUMNS).distinct()


def dim_product(raw: DataFrame) -> DataFrame:
    """Every distinct product attribute tuple; ``product_id`` is not unique."""
    return raw.select(*PRODUCT_COLUMNS).distinct()


def id_buckets_for(df: DataFrame) -> int:
    """Buckets for dense numbering: four per shuffle partition, at least 1,024.

    Each bucket is sorted by one task, so the count grows with the cluster's
    configured parallelism; the offset table (one row per bucket) stays a
    few megabytes even at hundreds of thousands of buckets.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(DEFAULT_ID_BUCKETS, 4 * partitions)


def with_dense_id(df: DataFrame, keys: Sequence[str], id_col: str = "row_id",
                  buckets: int | None = None) -> DataFrame:
    """Number the rows 1..N without gaps, deterministically and in parallel.

    Rows go to ``buckets`` hash buckets of their key; rows are numbered
    inside each bucket in key order and shifted by the total size of all
    lower buckets.  The bucket-size table has exactly ``buckets`` rows, so
    broadcasting it is bounded by the parameter, not by the data.  No step
    sorts the whole table in one partition.
    """
    buckets = buckets or id_buckets_for(df)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    numbered = tagged.withColumn("_pos", within)
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_bucket", "_pos", "_offset")
    )


FACT_COLUMNS = (*KEY, "order_date", "ship_date", "ship_mode", "customer_id", "sales")


def fact_lines(raw: DataFrame, merged: bool = False) -> DataFrame:
    """One row per order and product: minimum dates, ship mode and customer, summed amount.

    ``merged`` says that ``raw`` has one row per pair, as clean lines and the
    stored ``raw_sales`` have.  Each row then is its pair's fact, so nothing is
    sorted or shuffled.
    """
    if merged:
        return raw.select(*FACT_COLUMNS)
    return raw.groupBy(*KEY).agg(
        F.min("order_date").cast("date").alias("order_date"),
        F.min("ship_date").cast("date").alias("ship_date"),
        F.min("ship_mode").alias("ship_mode"),
        F.min("customer_id").alias("customer_id"),
        F.sum("sales").cast(AMOUNT_TYPE).alias("sales"),
    )


def fact_sales(raw: DataFrame, id_buckets: int | None = None) -> DataFrame:
    """The sales fact table of merged lines: ``fact_lines`` with a dense surrogate ``row_id``."""
    return with_dense_id(fact_lines(raw, merged=True), KEY, "row_id", id_buckets).select(
        "row_id", "order_id", "product_id", "order_date", "ship_date", "ship_mode", "customer_id", "sales"
    )


def kpi_daily(fact: DataFrame) -> DataFrame:
    """Per order date: distinct orders and customers, revenue, average order value.

    The average is revenue divided by distinct orders as decimal(38,14),
    rounded half-up, and 0 on a day whose order ids are all NULL.
    """
    g = fact.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("sales").alias("total_revenue"),
    )
    avg = F.when(F.col("total_orders") == 0, F.lit(0)).otherwise(F.col("total_revenue") / F.col("total_orders"))
    return g.select(
        "order_date",
        F.col("total_orders").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        F.col("total_revenue").cast("decimal(28,4)"),
        avg.cast("decimal(38,14)").alias("avg_order_value"),
    )


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_month) of facts with a customer.

    The distinct is partially aggregated before its shuffle, so a customer
    with a large share of all rows sends at most one row per month and split.
    """
    return (
        fact.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("order_date").alias("order_month"))
        .distinct()
    )


def first_purchase(fact: DataFrame) -> DataFrame:
    """Each customer's cohort: the first day of the month of their first order."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(month_start(F.min("order_date")).alias("cohort_month"))
    )


def cohort_analysis(fact: DataFrame) -> DataFrame:
    """Active customers per (cohort month, activity month), and those retained.

    Computed without a self-join: distinct customer months first, then each
    customer's smallest month by a window over that customer's months (at most
    one row per calendar month), then a plain count, since every
    (customer, month) row is already distinct.
    """
    cm = customer_months(fact)
    tagged = cm.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    return tagged.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("order_month") > F.col("cohort_month")).cast("bigint").alias("retained_customers"),
    ).select("cohort_month", "order_month", "customers", "retained_customers")


def cohort_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per (cohort month, activity month): the money view of retention.

    Revenue is first summed per customer and month (partially aggregated, so
    a hot customer sends one row per month and split); each customer's
    cohort is the smallest of their months, found by a window over those
    months only.
    """
    per = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("sales").alias("revenue"))
    )
    tagged = per.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    g = tagged.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
    )
    return g.select(
        "cohort_month", "order_month", "customers", "revenue",
        (F.col("revenue").cast("double") / F.col("customers")).alias("revenue_per_customer"),
    )


def order_periods(fact: DataFrame) -> DataFrame:
    """Fact rows tagged with their customer's cohort; NULL customers drop out."""
    return fact.join(first_purchase(fact), "customer_id", "inner").select(
        "customer_id", month_start("order_date").alias("order_month"), "cohort_month"
    )


def refresh_kpi_days(old_kpi: DataFrame, new_fact: DataFrame, days: DataFrame) -> DataFrame:
    """Daily KPIs after a change: ``days`` recomputed from ``new_fact``, the rest kept.

    Only facts of the changed days are aggregated (a semi-join on the day);
    untouched days keep their stored rows, and a changed day without facts
    disappears.  The result equals a full rebuild.
    """
    d = days.select(F.col("order_date")).distinct()
    recomputed = kpi_daily(new_fact.join(d, "order_date", "left_semi"))
    kept = old_kpi.join(d, "order_date", "left_anti")
    return kept.unionByName(recomputed)
