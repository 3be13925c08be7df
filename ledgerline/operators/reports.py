"""Business reports over the fact table, the KPIs and the typed export.

Reports that sum or count per group rely on Spark's partial aggregation, so
a customer or category holding a large share of all rows is pre-aggregated
on every executor before its single shuffle.  Reports over days or months
work on the daily or monthly aggregate, whose size is bounded by the
calendar, never by the number of order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import iso_weekday, month_start


def _revenue(c: str = "sales", precision: int = 28) -> F.Column:
    return F.sum(c).cast(f"decimal({precision},4)")


def customer_summary(fact: DataFrame) -> DataFrame:
    """Per customer: first and last order date, orders, lines, revenue, active months."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            _revenue().alias("revenue"),
            F.count_distinct(month_start("order_date")).cast("bigint").alias("active_months"),
        )
    )


def retention_rates(cohorts: DataFrame) -> DataFrame:
    """Cohort counts as shares of each cohort's size in its own month."""
    size = cohorts.where(F.col("order_month") == F.col("cohort_month")).select(
        "cohort_month", F.col("customers").alias("cohort_size")
    )
    months = (F.year("order_month") - F.year("cohort_month")) * 12 + F.month("order_month") - F.month("cohort_month")
    return cohorts.join(size, "cohort_month", "left").select(
        "cohort_month",
        "order_month",
        months.cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint"),
        F.col("customers").cast("bigint").alias("active"),
        (F.col("customers").cast("double") / F.col("cohort_size")).alias("retention_rate"),
    )


def monthly_kpi(fact: DataFrame) -> DataFrame:
    """Orders, customers, revenue and average order value per calendar month."""
    g = fact.groupBy(month_start("order_date").alias("month")).agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        _revenue().alias("revenue"),
    )
    return g.select(
        "month", "orders", "customers", "revenue",
        F.when(F.col("orders") == 0, F.lit(0.0))
        .otherwise(F.col("revenue").cast("double") / F.col("orders"))
        .alias("avg_order_value"),
    )


def top_products_per_category(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most revenue in each category.

    Revenue is aggregated per (category, product) first; the ranking window
    then sees one row per product of a category, which the product catalog
    bounds, not the number of lines.
    """
    rev = (
        raw.where(F.col("category").isNotNull())
        .groupBy("category", "product_id")
        .agg(_revenue().alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        rev.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "revenue")
    )


def ship_delay_profile(fact: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode (NULL mode is its own group)."""
    delay = F.datediff("ship_date", "order_date")
    return (
        fact.select("ship_mode", delay.alias("delay"))
        .groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.avg("delay").cast("double").alias("avg_delay"),
            F.min("delay").cast("int").alias("min_delay"),
            F.max("delay").cast("int").alias("max_delay"),
            F.count_if(F.col("delay") < 0).cast("bigint").alias("shipped_before_order"),
        )
    )


def dimension_conflicts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Ids with more than one dimension row, which would inflate joined revenue."""
    c = (
        customers.groupBy(F.col("customer_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("variants"))
        .where("variants > 1")
        .select(F.lit("customer").alias("entity"), "id", F.col("variants").cast("bigint"))
    )
    p = (
        products.groupBy(F.col("product_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("variants"))
        .where("variants > 1")
        .select(F.lit("product").alias("entity"), "id", F.col("variants").cast("bigint"))
    )
    return c.unionByName(p)


def segment_region_rollup(raw: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (segment, region), per segment, and overall.

    ``rollup`` computes the three levels in one aggregation; the grouping id
    tells a subtotal apart from a real NULL segment or region.
    """
    g = raw.rollup("segment", "region").agg(
        F.grouping_id().alias("_gid"),
        _revenue().alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("segment_region"))
        .when(F.col("_gid") == 1, F.lit("segment"))
        .otherwise(F.lit("total"))
    )
    return g.select(level.alias("level"), "segment", "region", "revenue", "orders")


def weekday_revenue_profile(kpi: DataFrame) -> DataFrame:
    """Days with orders, total and average daily revenue per ISO weekday."""
    g = kpi.groupBy(iso_weekday("order_date").alias("weekday")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.sum("total_revenue").cast("decimal(38,4)").alias("revenue"),
    )
    return g.select(
        "weekday", "days", "revenue", (F.col("revenue").cast("double") / F.col("days")).alias("avg_daily_revenue")
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month of order date."""
    return fact.groupBy(month_start("order_date").alias("month")).agg(_revenue().alias("revenue"))


def yoy_monthly_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue next to the same month a year earlier, and the growth."""
    m = monthly_revenue(fact)
    prev = m.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("prev_year_revenue"))
    j = m.join(prev, "month", "left")
    growth = F.when(
        F.col("prev_year_revenue").isNull() | (F.col("prev_year_revenue") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("revenue").cast("double") / F.col("prev_year_revenue").cast("double") - 1.0)
    return j.select("month", "revenue", "prev_year_revenue", growth.alias("growth"))


def customer_concentration(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest customers with their share and cumulative share of revenue.

    The total is one global aggregate; the ranking is a top-k
    (``TakeOrderedAndProject``), and the cumulative window runs over those k
    rows only.
    """
    total = fact.agg(F.sum("sales").alias("_total")).withColumn("_one", F.lit(1))
    per = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(_revenue().alias("revenue"))
    top = per.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    ranked = top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.lit(1).alias("_one"),
    )
    return ranked.join(F.broadcast(total), "_one").select(
        "rank", "customer_id", "revenue", _share("revenue").alias("share"), _share("_cum").alias("cumulative_share")
    )


def _share(c: str) -> F.Column:
    return F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(
        F.col(c).cast("double") / F.col("_total").cast("double")
    )


def calendar(first: str, last: str) -> F.Column:
    """Every day from ``first`` to ``last`` inclusive, one per exploded row."""
    return F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 DAY")))


def rolling_28d_revenue(fact: DataFrame, window_days: int = 28) -> DataFrame:
    """Per calendar day: revenue, trailing-window revenue and active customers.

    Active customers are counted without expanding every customer over every
    window day: for each customer's active days (distinct, so at most one row
    per customer and day), a day ``d`` covers ``d .. d+27`` up to the
    customer's next active day.  Coverage starts add 1 and ends subtract 1,
    and a running sum over the calendar gives the distinct count.  The only
    global windows run over the day calendar, whose size is the date span.
    """
    days = fact.select("customer_id", "order_date", "sales")
    daily = days.groupBy("order_date").agg(F.sum("sales").alias("revenue"))
    bounds = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    cal = bounds.select(calendar("first", "last").alias("day"))

    active = days.where(F.col("customer_id").isNotNull()).select("customer_id", "order_date").distinct()
    nxt = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    ends = F.date_add("order_date", window_days)
    seg = active.select(
        F.col("order_date").alias("start"),
        F.when(nxt.isNull(), ends).otherwise(F.least(ends, nxt)).alias("stop"),
    )
    deltas = (
        seg.select(F.col("start").alias("day"), F.lit(1).alias("d"))
        .unionByName(seg.select(F.col("stop").alias("day"), F.lit(-1).alias("d")))
        .groupBy("day")
        .agg(F.sum("d").alias("delta"))
    )

    w_all = Window.orderBy("day")
    joined = (
        cal.join(daily.withColumnRenamed("order_date", "day"), "day", "left")
        .join(deltas, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,4)").alias("revenue"),
            F.coalesce(F.col("delta"), F.lit(0)).alias("delta"),
        )
    )
    return joined.select(
        "day",
        "revenue",
        F.sum("revenue").over(w_all.rowsBetween(-(window_days - 1), 0)).cast("decimal(28,4)").alias("revenue_28d"),
        F.sum("delta").over(w_all.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(
            "active_customers_28d"
        ),
    )


def ordered_report(df: DataFrame, *cols: str) -> DataFrame:
    """Rows in ascending order of ``cols`` with NULLs last, for reading reports in date order."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def _typed_group_sum(typed: DataFrame, col: str) -> DataFrame:
    return (
        typed.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("sales"))
    )


def sales_by_category(typed: DataFrame) -> DataFrame:
    """Total amount per non-NULL category of the typed export."""
    return _typed_group_sum(typed, "category")


def sales_by_region(typed: DataFrame) -> DataFrame:
    """Total amount per non-NULL region of the typed export (exact text)."""
    return _typed_group_sum(typed, "region")


def monthly_sales(typed: DataFrame) -> DataFrame:
    """Total amount per calendar month of order date; months without rows absent."""
    return (
        typed.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("sales"))
    )


def customers_per_year(typed: DataFrame) -> DataFrame:
    """Distinct non-NULL customers per order year."""
    return (
        typed.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").cast("int").alias("year"))
        .agg(F.count_distinct("customer_id").cast("bigint").alias("customers"))
    )


def top_cities(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most sales; same-named cities merge."""
    return (
        typed.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("sales"))
        .orderBy(F.col("sales").desc(), F.col("city").asc())
        .limit(k)
    )
