"""Sinks: catalog tables and views, the typed landing table, and JDBC tables (embedded Derby)."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.plans import pipeline
from ledgerline.schemas import FORECAST_SCHEMA
from ledgerline.session import checkpoint_root
from ledgerline.sources.files import read_order_lines
from ledgerline.sources.jdbc import read_jdbc, refresh_jdbc, replace_jdbc
from ledgerline.sources.warehouse import Warehouse
from tests.conftest import data_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_view_survives_table_replacement_and_refresh(spark, scratch_dir):
    wh = Warehouse(spark, f"v_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    kpi = spark.createDataFrame([("2024-01-01", 5.0)], "order_date string, total_revenue double").select(
        F.to_date("order_date").alias("order_date"), "total_revenue"
    )
    wh.replace(kpi, "kpi_daily")
    fc = spark.createDataFrame([("2024-01-02", 1.0, 0.5, 1.5)], "ds string, yhat double, yhat_lower double, yhat_upper double")
    wh.refresh(fc.select(F.to_date("ds").alias("ds"), "yhat", "yhat_lower", "yhat_upper"), "forecast_revenue", FORECAST_SCHEMA)
    pipeline.publish_report_view(wh)
    assert wh.row_count("actual_vs_forecast") == 2
    wh.replace(kpi.union(kpi.select(F.date_add("order_date", 1), "total_revenue")), "kpi_daily")
    wh.refresh(fc.select(F.to_date("ds").alias("ds"), "yhat", "yhat_lower", "yhat_upper").where(F.lit(False)),
               "forecast_revenue", FORECAST_SCHEMA)
    assert wh.row_count("actual_vs_forecast") == 2
    assert wh.read("forecast_revenue").schema.simpleString() == "struct<ds:date,yhat:double,yhat_lower:double,yhat_upper:double>"


def test_landing_table_holds_every_row_typed(spark, scratch_dir):
    d = data_dir("sf0.001")
    wh = Warehouse(spark, f"l_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    n = pipeline.land_export(wh, read_order_lines(spark, d))
    assert n == read_order_lines(spark, d).count()
    assert len(wh.read("landing_sales").columns) == 18


def test_jdbc_replace_and_refresh_with_embedded_derby(spark, scratch_dir):
    # Embedded Derby runs inside the Spark JVM (no server); keep its log in the scratch folder.
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", os.path.join(scratch_dir, "derby.log"))
    url = f"jdbc:derby:{os.path.join(scratch_dir, 'derby')};create=true"
    raw = cleaning.clean_orders(read_order_lines(spark, data_dir("sf0.001"))).select("order_id", "product_id", "sales")
    replace_jdbc(raw, url, "RAW_SALES", DERBY)
    back = read_jdbc(spark, url, "RAW_SALES", DERBY)
    assert back.count() == raw.count()
    refresh_jdbc(raw.limit(10), url, "RAW_SALES", DERBY)
    assert read_jdbc(spark, url, "RAW_SALES", DERBY).count() == 10
    parted = read_jdbc(spark, url, "RAW_SALES", DERBY, "sales", 0, 1000, 3)
    assert parted.count() == 10


def test_partitioned_upsert_rewrites_only_touched_months_and_drops_emptied_ones(spark, scratch_dir):
    wh = Warehouse(spark, f"u_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    schema = "order_id string, product_id string, order_date date, sales double, order_month date"
    rows = [("O1", "P1", "2024-01-05", 1.0), ("O2", "P1", "2024-02-05", 2.0), ("O3", "P1", "2024-03-05", 3.0)]

    def frame(rs):
        df = spark.createDataFrame([(a, b, c, d) for a, b, c, d in rs], "order_id string, product_id string, d string, sales double")
        return df.select("order_id", "product_id", F.to_date("d").alias("order_date"), "sales",
                         F.trunc(F.to_date("d"), "month").alias("order_month"))

    wh.replace(frame(rows), "t", partition_by=["order_month"])
    # O1 moves from January to March; O4 is new in April; February is untouched.
    wh.upsert(frame([("O1", "P1", "2024-03-09", 10.0), ("O4", "P1", "2024-04-01", 4.0)]), "t", ["order_id", "product_id"])
    got = sorted((r["order_id"], str(r["order_date"]), r["sales"]) for r in wh.read("t").collect())
    assert got == [("O1", "2024-03-09", 10.0), ("O2", "2024-02-05", 2.0), ("O3", "2024-03-05", 3.0), ("O4", "2024-04-01", 4.0)]
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.name('t')}").collect())
    assert parts == ["order_month=2024-02-01", "order_month=2024-03-01", "order_month=2024-04-01"]
    assert wh.read("t").schema.simpleString().startswith("struct<order_id:string") and schema


def test_partitioned_upsert_writes_no_checkpoint_of_the_rows(spark, scratch_dir):
    kept = checkpoint_root(spark).removeprefix("file:")
    stored = lambda: sorted(name for name in os.listdir(kept) if name.startswith("rdd-"))
    wh = Warehouse(spark, f"c_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    rows = spark.range(40).select("id", F.lit("old").alias("v"), (F.col("id") % 2).alias("part"))
    wh.replace(rows, "t", partition_by=["part"])
    before = stored()
    wh.upsert(rows.where("id < 3").withColumn("v", F.lit("new")), "t", ["id"])
    assert stored() == before
    assert sorted((r["id"], r["v"]) for r in wh.read("t").collect()) == [(i, "new" if i < 3 else "old") for i in range(40)]


def test_partitioned_upsert_writes_touched_partitions_once(spark, scratch_dir):
    wh = Warehouse(spark, f"o_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "w h"))
    rows = spark.range(60).select("id", F.lit("old").alias("v"), F.concat(F.lit("x y%20="), F.col("id") % 3).alias("part"))
    wh.replace(rows, "t", partition_by=["part"])
    for version in ("new", "newer"):
        stored = lambda: {os.path.join(at, f) for at, _, files in os.walk(wh.location) for f in files if f.endswith(".parquet")}
        before = stored()
        wh.upsert(rows.where("id IN (0, 3)").withColumn("v", F.lit(version)), "t", ["id"])
        written = spark.read.parquet(*[f"file:{f}" for f in stored() - before])
        assert written.count() == 20
        assert sorted((r["id"], r["v"]) for r in wh.read("t").collect()) == [(i, version if i in (0, 3) else "old") for i in range(60)]


def test_failed_replacement_leaves_the_old_table(spark, scratch_dir):
    wh = Warehouse(spark, f"f_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    wh.replace(spark.range(5), "kept")
    broken = spark.range(100).withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        wh.replace(broken, "kept")
    assert wh.row_count("kept") == 5
    wh.replace(wh.read("kept").where("id > 2"), "kept")  # rows computed from the table itself
    assert wh.row_count("kept") == 2


def test_a_replacement_stopped_at_any_step_leaves_the_old_or_the_new_table(spark, scratch_dir, monkeypatch):
    database, folder = f"r_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh")
    wh = Warehouse(spark, database, folder)
    rows = lambda n: spark.range(n).withColumn("part", F.col("id") % 2)
    for step in range(3):
        wh.replace(rows(5), "t", partition_by=["part"])
        rename, done = wh._rename, []

        def stop(table, to):
            if len(done) == step:
                raise RuntimeError("stopped")
            done.append(table)
            rename(table, to)

        monkeypatch.setattr(wh, "_rename", stop)
        if step < 2:
            with pytest.raises(RuntimeError, match="stopped"):
                wh.replace(rows(7), "t", partition_by=["part"])
        else:
            wh.replace(rows(7), "t", partition_by=["part"])
        wh = Warehouse(spark, database, folder)
        assert wh.row_count("t") == (5 if step < 2 else 7)
        assert wh.read("t").where("part = 1").count() == (2 if step < 2 else 3)
