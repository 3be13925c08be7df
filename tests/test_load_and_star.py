"""Load, star schema, KPIs and cohorts on a small hand-made export with odd rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, profiling, reports, star
from ledgerline.sources.files import read_orders_csv

# A made-up export: a split line (rows 1-2), a zero sale, an impossible date
# with a negative sale (row 8), junk amount (row 9), a missing-token customer
# (row 10), quoted commas and doubled quotes in a product name.
GOLDEN_CSV = '''Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales
1,O1,05/01/2021,08/01/2021,,C1,Ana,Consumer,US,Burlington,Vermont,05401,East,P1,Office,Binders,"Ring, 1"", blue",10.50
2,O1,05/01/2021,07/01/2021,Standard,C1,Ana,Consumer,US,Burlington,Vermont,05401,East,P1,Office,Binders,"Ring, 1"", blue",4.50
3,O1,05/01/2021,08/01/2021,Standard,C1,Ana,Consumer,US,Burlington,Vermont,05401,East,P2,Furniture,Chairs,Stool,100
4,O2,05/01/2021,06/01/2021,Express,C2,Bo,Corporate,US,Austin,Texas,,Central,P2,Furniture,Chairs,Stool,85
5,O3,13/02/2021,15/02/2021,Standard,C1,Ana,Consumer,US,Seattle,Washington,98101,West,P2,Furniture,Chairs,Tall Stool,50
6,O4,01/03/2021,02/03/2021,Express,C3,Cy,Home Office,US,Miami,Florida,33101,South,P3,Technology,Phones,Handset,0
7,O5,10/01/2022,12/01/2022,Standard,C2,Bo,Corporate,US,Austin,Texas,,Central,P3,Technology,Phones,Handset,30.25
8,O6,31/02/2021,02/03/2021,Standard,C3,Cy,Home Office,US,Miami,Florida,33101,South,P3,Technology,Phones,Handset,-5
9,O7,02/03/2021,04/03/2021,Standard,C3,Cy,Home Office,US,Miami,Florida,33101,South,P3,Technology,Phones,Handset,abc
10,O8,03/03/2021,05/03/2021,Standard,NA,Cy,Home Office,US,Miami,Florida,33101,South,P3,Technology,Phones,Handset,7
'''


@pytest.fixture()
def golden(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    return read_orders_csv(spark, path)


def test_csv_reader_binds_by_header_and_keeps_quotes(golden):
    assert golden.columns[:3] == ["row_id", "order_id", "order_date"]
    names = {r["product_name"] for r in golden.collect()}
    assert 'Ring, 1", blue' in names


def test_load_drops_merges_and_keeps_first_values(golden):
    raw = cleaning.clean_orders(golden)
    rows = {(r["order_id"], r["product_id"]): r for r in raw.collect()}
    assert len(rows) == 6
    o1 = rows[("O1", "P1")]
    assert o1["sales"] == Decimal("15.0000")
    assert o1["ship_date"] == dt.date(2021, 1, 8)  # first in file order, not the earliest
    assert o1["ship_mode"] == "Standard"  # first non-missing
    assert o1["postal_code"] == 5401
    assert rows[("O2", "P2")]["postal_code"] is None
    assert sum(r["sales"] for r in rows.values()) == Decimal("280.2500")


def test_load_audit_counts(golden):
    a = cleaning.load_audit(golden).first().asDict()
    assert a == {"rows_read": 10, "columns_read": 18, "rows_dropped": 3, "rows_merged": 1, "rows_loaded": 6}


def test_missing_required_column_fails_naming_it(golden):
    with pytest.raises(cleaning.LoadError, match="Customer ID"):
        cleaning.clean_orders(golden.drop("customer_id"))


def test_negative_kept_row_aborts_even_if_merged_total_positive(golden):
    bad = golden.withColumn("sales", F.when(F.col("row_id") == 2, F.lit("-1")).otherwise(F.col("sales")))
    with pytest.raises(cleaning.LoadError, match="1 complete lines"):
        cleaning.clean_orders(bad)


def test_only_incomplete_rows_aborts(golden):
    with pytest.raises(cleaning.LoadError, match="no complete line"):
        cleaning.clean_orders(golden.where(F.col("row_id") >= 8))


def test_star_kpi_and_cohorts(golden):
    raw = cleaning.clean_orders(golden)
    assert star.dim_customer(raw).count() == 4
    assert star.dim_product(raw).count() == 4
    fact = star.fact_sales(raw, id_buckets=7)
    ids = sorted(r["row_id"] for r in fact.collect())
    assert ids == list(range(1, 7))
    kpi = {r["order_date"]: r for r in star.kpi_daily(fact).collect()}
    assert kpi[dt.date(2021, 1, 5)]["total_orders"] == 2
    assert kpi[dt.date(2021, 1, 5)]["total_revenue"] == Decimal("200.0000")
    assert kpi[dt.date(2021, 1, 5)]["avg_order_value"] == Decimal("100.00000000000000")
    assert kpi[dt.date(2021, 3, 1)]["avg_order_value"] == Decimal("0E-14")
    cohorts = sorted(tuple(r) for r in star.cohort_analysis(fact).collect())
    assert cohorts == [
        (dt.date(2021, 1, 1), dt.date(2021, 1, 1), 2, 0),
        (dt.date(2021, 1, 1), dt.date(2021, 2, 1), 1, 1),
        (dt.date(2021, 1, 1), dt.date(2022, 1, 1), 1, 1),
        (dt.date(2021, 3, 1), dt.date(2021, 3, 1), 1, 0),
    ]


def test_fact_takes_minimum_of_unmerged_lines(golden):
    # Lines 1 and 2 handed to the fact step unmerged: the earliest ship date wins.
    parsed = cleaning.drop_incomplete(cleaning.parsed_fields(golden.where(F.col("row_id") <= 2)))
    fact = star.fact_lines(parsed.drop("_negative", "row_id"))
    assert fact.first()["ship_date"] == dt.date(2021, 1, 7)


def test_kpi_day_with_only_null_orders_has_zero_average(spark):
    fact = spark.createDataFrame(
        [(None, "P1", dt.date(2021, 1, 1), "C1", Decimal("5.0000"))],
        "order_id string, product_id string, order_date date, customer_id string, sales decimal(18,4)",
    )
    r = star.kpi_daily(fact).first()
    assert r["total_orders"] == 0 and r["avg_order_value"] == 0


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).select(F.concat(F.lit("O"), F.col("id").cast("string")).alias("order_id"),
                                  F.lit("P").alias("product_id"))
    a = {r["order_id"]: r["row_id"] for r in star.with_dense_id(df.repartition(3), ["order_id", "product_id"]).collect()}
    b = {r["order_id"]: r["row_id"] for r in star.with_dense_id(df.repartition(11), ["order_id", "product_id"]).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))


def test_duplicate_profiles_treat_missing_keys_as_one(golden):
    extra = golden.union(golden.where(F.col("row_id") == 10))
    assert profiling.duplicate_row_count(extra).first()["duplicates"] == 1
    dup = profiling.duplicate_key_rows(extra)
    assert sorted(r["row_id"] for r in dup.collect()) == [1, 2, 10, 10]


def test_lazy_guard_fails_when_the_query_runs(golden):
    bad = golden.withColumn("sales", F.when(F.col("row_id") == 2, F.lit("-1")).otherwise(F.col("sales")))
    lazy = cleaning.clean_orders(bad, check="lazy")
    with pytest.raises(Exception, match="below zero"):
        lazy.collect()
    assert cleaning.clean_orders(golden, check="lazy").count() == 6


def test_csv_reader_binds_reordered_columns_by_name(spark, scratch_dir):
    # Made-up export with columns in another order and an extra column.
    text = (
        "Sales,Discount,Order ID,Product ID,Order Date,Ship Date,Customer ID\n"
        "7.5,0.1,O1,P1,02/03/2021,04/03/2021,C1\n"
        "2.5,0,O1,P1,02/03/2021,05/03/2021,C1\n"
    )
    path = os.path.join(scratch_dir, "reordered.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    df = read_orders_csv(spark, path)
    assert "Discount" in df.columns
    row = cleaning.clean_orders(df).first()
    assert (row["order_id"], row["sales"], row["ship_date"]) == ("O1", Decimal("10.0000"), dt.date(2021, 3, 4))
    assert row["segment"] is None


def test_file_order_survives_many_splits_without_row_id(spark, scratch_dir):
    # Made-up export of one repeated order line: the first non-missing ship
    # mode appears only on line 2001, so any split reordering would show.
    header = "Order ID,Product ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Sales\n"
    body = []
    for i in range(1, 3001):
        mode = "" if i <= 2000 else ("Express" if i == 2001 else "Standard")
        name = "First" if i == 1 else "Later"
        body.append(f"O1,P1,02/03/2021,04/03/2021,{mode},C1,{name},1\n")
    path = os.path.join(scratch_dir, "split.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "".join(body))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_orders_csv(spark, path)
        assert df.rdd.getNumPartitions() > 5
        row = cleaning.clean_orders(df).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (row["ship_mode"], row["customer_name"], row["sales"]) == ("Express", "First", Decimal("3000.0000"))


@pytest.mark.parametrize("multi_line", [False, True])
def test_a_row_with_too_many_fields_fails_the_load(spark, scratch_dir, multi_line):
    head, rows = GOLDEN_CSV.split("\n", 1)
    path = os.path.join(scratch_dir, "short.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(f"{head}\n{rows}11,O9,05/01/2021,06/01/2021\n")
    short = {r["row_id"]: r for r in read_orders_csv(spark, path, multi_line).collect()}
    assert len(short) == 11 and short[11]["ship_date"] == "06/01/2021" and short[11]["sales"] is None
    with open(path, "a", encoding="utf-8") as f:
        f.write("12" + rows.split("\n")[0][1:] + ',"one, more"\n')
    with pytest.raises(Exception, match="more fields than the header"):
        cleaning.clean_orders(read_orders_csv(spark, path, multi_line))
    with pytest.raises(Exception, match="more fields than the header"):
        read_orders_csv(spark, path, multi_line).count()


def test_order_periods_and_ordered_reports(golden):
    fact = star.fact_lines(cleaning.clean_orders(golden))
    periods = {tuple(r) for r in star.order_periods(fact).collect()}
    months = {r["customer_id"]: r["cohort_month"] for r in star.first_purchase(fact).collect()}
    assert months == {"C1": dt.date(2021, 1, 1), "C2": dt.date(2021, 1, 1), "C3": dt.date(2021, 3, 1)}
    assert {(c, m) for c, _, m in periods} == set(months.items())
    assert ("C1", dt.date(2021, 2, 1), dt.date(2021, 1, 1)) in periods
    undated = star.kpi_daily(fact).unionByName(star.kpi_daily(fact.withColumn("order_date", F.lit(None).cast("date"))))
    dates = [r["order_date"] for r in reports.ordered_report(undated, "order_date").collect()]
    assert dates[-1] is None and dates[:-1] == sorted(dates[:-1])
