"""Taking back delivered files, against merging all the others anew."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, deliveries, star
from ledgerline.plans import pipeline
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import ingest

HEADER = "Order ID,Order Date,Ship Date,Customer ID,Region,Product ID,Sales"
# Made-up files: corrections of corrections, equal rewrites, a re-sent file with other lines, a file without valid lines.
FILES = [
    ("a.csv", "2024-02-01", ["O1,01/01/2024,02/01/2024,C1,East,P1,15", "O9,05/03/2024,05/03/2024,C2,East,P1,3", "O9,05/03/2024,05/03/2024,C2,East,P1,4"]),
    ("b.csv", "2024-02-01", ["O1,01/01/2024,02/01/2024,C1,East,P1,12", "O2,01/01/2024,01/01/2024,C1,West,P1,5"]),
    ("c.csv", "2024-02-04", ["O9,06/04/2024,06/04/2024,C2,,P1,3", "O3,20/05/2024,21/05/2024,C1,North,P2,7"]),
    ("a.csv", "2024-02-05", ["O4,01/01/2024,02/01/2024,C1,East,P1,99"]),
    ("d.csv", "2024-02-06", ["O1,x,02/01/2024,C3,East,P1,12"]),
]


@pytest.fixture(scope="module")
def tables(spark):
    columns = "row_id long, order_id string, product_id string, order_date string, ship_date string, customer_id string, region string, sales string"
    day = "01/01/2024"
    export = spark.createDataFrame([(1, "O1", "P1", day, day, "C1", "East", "10"), (2, "O2", "P1", day, day, "C1", "West", "5")], columns)
    lines = [(name, at, n, text) for name, at, body in FILES for n, text in enumerate([HEADER, *body], 1)]
    lines = spark.createDataFrame(lines + lines[:2], "file_name string, received_at string, line_no long, line string")
    return export.cache(), lines.withColumn("received_at", F.col("received_at").cast("timestamp")).cache()


def _by_pair(df):
    return {(r["order_id"], r["product_id"]): tuple(r) for r in df.collect()}


def test_a_withdrawn_file_leaves_the_stored_tables(spark, tables, scratch_dir):
    export, lines = tables
    wh = Warehouse(spark, f"withdraw_{uuid.uuid4().hex[:8]}", scratch_dir)
    pipeline.load_raw_sales(wh, export)
    pipeline.apply_deliveries(wh, lines)
    raw, gone = cleaning.clean_orders(export), []
    for name in ("c.csv", "c.csv", "b.csv", "d.csv"):
        gone.append(name)
        pipeline.withdraw_delivery(wh, export, lines, name)
        expected = deliveries.upsert_deliveries(raw, lines.where(~F.col("file_name").isin(gone)))
        assert _by_pair(pipeline.read_raw_sales(wh)) == _by_pair(expected)
        kpi = star.kpi_daily(star.fact_lines(expected))
        assert sorted(map(tuple, pipeline.read_kpi_daily(wh).collect())) == sorted(map(tuple, kpi.collect()))
    before = _by_pair(pipeline.read_raw_sales(wh))
    pipeline.apply_deliveries(wh, lines)
    assert _by_pair(pipeline.read_raw_sales(wh)) == before


def test_a_file_withdrawn_before_it_arrives_stays_out_of_the_stream(spark, tables, scratch_dir):
    export, lines = tables
    wh = Warehouse(spark, f"withdraw_{uuid.uuid4().hex[:8]}", scratch_dir)
    pipeline.load_raw_sales(wh, export)
    pipeline.withdraw_delivery(wh, export, lines, "c.csv")
    ingest.apply_delivery_batch(wh, lines, 0, final=True)
    expected = deliveries.upsert_deliveries(cleaning.clean_orders(export), lines.where("file_name <> 'c.csv'"))
    assert _by_pair(pipeline.read_raw_sales(wh)) == _by_pair(expected)


def test_rejected_lines_of_a_file_are_stored_as_one_file(spark, scratch_dir, tables):
    export, _ = tables
    # Made-up deliveries: every line has an impossible date.
    lines = [(f"{name}.csv", n, text) for name in "abcde" for n, text in enumerate([HEADER, *[f"O{i},x,02/01/2024,C3,East,P1,12" for i in range(40)]], 1)]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    wh = Warehouse(spark, f"q_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/wh")
    pipeline.load_raw_sales(wh, export)
    pipeline.apply_deliveries(wh, lines.withColumn("received_at", F.lit("2024-02-01").cast("timestamp")))
    assert wh.row_count("delivery_quarantine") == 200
    assert len(wh.read("delivery_quarantine").inputFiles()) == 5
