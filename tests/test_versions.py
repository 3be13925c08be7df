"""The version log's reports against rebuilding every day's tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, deliveries, star, versions
from ledgerline.plans import pipeline
from ledgerline.sources.warehouse import Warehouse

HEADER = "Order ID,Order Date,Ship Date,Customer ID,Segment,Region,Product ID,Sales"
# Made-up files: corrections, a moved order date, an order from a day without lines, a re-sent file, a bad line.
FILES = [
    ("a.csv", "2024-02-01 08:00:00", ["O1,01/01/2024,02/01/2024,C1,Consumer,East,P1,15", "O9,05/01/2024,05/01/2024,C2,Wholesale,East,P1,3"]),
    ("b.csv", "2024-02-01 23:30:00", ["O1,01/01/2024,02/01/2024,C1,Consumer,East,P1,12", "O2,x,02/01/2024,C1,Consumer,East,P1,1"]),
    ("c.csv", "2024-02-04 00:00:00", ["O9,06/01/2024,06/01/2024,C2,Consumer,East,P1,3", "O3,20/03/2024,21/03/2024,C1,,North,P2,7"]),
    ("a.csv", "2024-02-05 08:00:00", ["O1,01/01/2024,02/01/2024,C1,Consumer,East,P1,99"]),
    ("d.csv", "2024-02-06 08:00:00", ["O1,01/01/2024,02/01/2024,C3,Consumer,East,P1,12"]),
]
EXPORT = [("O1", "P1", "01/01/2024", "C1", "Consumer", "East", "10"), ("O2", "P1", "01/01/2024", "C1", "Corporate", "West", "5")]
RUNS = [(1, "2024-01-15", "2024-02-10", 5.0, 4.0, 6.0), (2, "2024-02-04", "2024-03-25", 5.0, None, 6.0), (2, "2024-02-04", "2024-04-25", 9.0, 4.0, 6.0)]


@pytest.fixture(scope="module")
def tables(spark):
    columns = "order_id string, product_id string, order_date string, customer_id string, segment string, region string, sales string"
    export = spark.createDataFrame(EXPORT, columns).withColumn("ship_date", F.col("order_date")).withColumn("row_id", F.monotonically_increasing_id())
    lines = [(name, at, n, text) for name, at, body in FILES for n, text in enumerate([HEADER, *body], 1)]
    lines = spark.createDataFrame(lines + lines[:2], "file_name string, received_at string, line_no long, line string")
    runs = spark.createDataFrame(RUNS, "run_id long, run_date string, ds string, yhat double, yhat_lower double, yhat_upper double")
    allowed = spark.createDataFrame([("segment", "Consumer"), ("segment", "Corporate"), ("region", "East"), ("region", "West")], "domain string, value string")
    return (
        cleaning.clean_orders(export).cache(), lines.withColumn("received_at", F.col("received_at").cast("timestamp")).cache(),
        runs.withColumn("run_date", F.col("run_date").cast("date")).withColumn("ds", F.col("ds").cast("date")).cache(), allowed,
    )


def until(lines, day):
    return lines.where(F.to_date("received_at") <= F.lit(day))


def days_of(first, last):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


COLUMN_CHECKS = {"cohort_columns", "forecast_columns"}  # these don't read rows
DAYS = days_of(dt.date(2024, 2, 1), dt.date(2024, 2, 6))


def test_restatements_equal_daily_rebuilds(spark, tables):
    raw, lines, _, _ = tables
    known, expected = {r["order_date"]: r["total_revenue"] for r in star.kpi_daily(star.fact_lines(raw)).collect()}, set()
    for day in DAYS:
        kpi = star.kpi_daily(star.fact_lines(deliveries.upsert_deliveries(raw, until(lines, day))))
        now = {r["order_date"]: r["total_revenue"] for r in kpi.collect()}
        expected |= {(d, day, known.get(d), now.get(d)) for d in known.keys() | now.keys() if known.get(d) != now.get(d)}
        known = now
    got = [tuple(r) for r in versions.revenue_restatements(raw, lines).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(got) >= 5


def test_history_of_an_empty_export_fails_every_check_of_rows(spark, tables):
    raw, lines, runs, allowed = tables
    rows = versions.quality_report_history(raw.limit(0), lines.where("line_no = 1"), runs.limit(0), allowed).collect()
    assert len(rows) == 17 * len(DAYS) and {r["check_name"] for r in rows if r["passed"]} == COLUMN_CHECKS
    assert {r["failing_since"] for r in rows if not r["passed"]} == {DAYS[0]}
    assert versions.quality_report_history(raw, lines.limit(0), runs, allowed).collect() == []
    assert versions.revenue_restatements(raw, lines.limit(0)).collect() == []


def test_a_repeated_run_replaces_its_own_report(spark, tables, scratch_dir):
    wh = Warehouse(spark, "history_" + scratch_dir[-6:].lower().replace("-", "_"), scratch_dir)
    report = spark.createDataFrame([(day, "a", 1, False, day) for day in DAYS[:2]], "run_date date, check_name string, violations long, passed boolean, failing_since date")
    pipeline.store_quality_history(wh, report)
    again = report.where(F.col("run_date") == F.lit(DAYS[1])).withColumn("violations", F.lit(0).cast("long"))
    got = {r["run_date"]: r["violations"] for r in pipeline.store_quality_history(wh, again).collect()}
    assert got == {DAYS[0]: 1, DAYS[1]: 0}
