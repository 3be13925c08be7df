"""Streaming ingest (any batching, stop and restart) and the warehouse jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, deliveries, repeats, star
from ledgerline.plans import pipeline
from ledgerline.schemas import RAW_SALES_SCHEMA
from ledgerline.sources import warehouse
from ledgerline.sources.files import read_delivery_lines, read_domain_values, read_forecast_runs, read_order_lines
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import ingest, quarantine
from tests.conftest import data_dir

SCALE = "sf0.001"


def _warehouse(spark, scratch_dir, name="wh"):
    return Warehouse(spark, f"{name}_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, name))


def _land_in_arrival_order(spark, lines, folder, pieces, only=None):
    """Write delivered lines as ``pieces`` Parquet files in arrival order, whole copies per file."""
    copies = sorted(lines.select(*deliveries.COPY).distinct().collect(), key=lambda r: (r["received_at"], r["file_name"]))
    for i in range(pieces):
        if only is not None and i not in only:
            continue
        chunk = copies[i * len(copies) // pieces:(i + 1) * len(copies) // pieces]
        if not chunk:
            continue
        keys = spark.createDataFrame(chunk, "file_name string, received_at timestamp")
        part = lines.join(keys, list(deliveries.COPY), "left_semi")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"_tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"_tmp{i}", src), os.path.join(folder, f"part-{i:03d}.parquet"))


def _table(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("pieces,stop_after", [(1, None), (4, 2)])
def test_stream_ingest_equals_batch_upsert(spark, scratch_dir, pieces, stop_after):
    d = data_dir(SCALE)
    lines = read_delivery_lines(spark, d)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    wh = _warehouse(spark, scratch_dir)
    raw = cleaning.clean_orders(read_order_lines(spark, d))
    pipeline.load_raw_sales(wh, read_order_lines(spark, d))  # stored partitioned by order month
    progress = os.path.join(scratch_dir, "progress")
    if stop_after:
        # The first run sees only the first files and stops; more files land,
        # and a second run resumes from the same progress folder.
        _land_in_arrival_order(spark, lines, landing, pieces, only=range(stop_after))
        stream = ingest.read_delivery_stream(spark, landing, "*.parquet", 1)
        ingest.ingest_deliveries(wh, stream, progress).awaitTermination()
        _land_in_arrival_order(spark, lines, landing, pieces, only=range(stop_after, pieces))
        stream = ingest.read_delivery_stream(spark, landing, "*.parquet", 1)
        ingest.ingest_deliveries(wh, stream, progress).awaitTermination()
    else:
        _land_in_arrival_order(spark, lines, landing, pieces)
        stream = ingest.read_delivery_stream(spark, landing, "*.parquet")
        ingest.ingest_deliveries(wh, stream, progress).awaitTermination()
    ingest.flush_deliveries(wh)
    expected = deliveries.upsert_deliveries(raw, lines)
    assert _table(pipeline.read_raw_sales(wh)) == _table(expected)
    applied = wh.read("delivery_files").select("file_name").distinct().count()
    assert applied == lines.select("file_name").distinct().count()


def _land_cut_inside_copies(spark, lines, folder, pieces):
    """Write delivered lines in arrival order as ``pieces`` files cut at arbitrary lines."""
    ordered = lines.orderBy("received_at", "file_name", "line_no").collect()
    size = -(-len(ordered) // pieces)
    for i in range(pieces):
        chunk = ordered[i * size:(i + 1) * size]
        if not chunk:
            continue
        part = spark.createDataFrame(chunk, lines.schema)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"_tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"_tmp{i}", src), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_streams_cut_inside_copies_equal_the_batch_results(spark, scratch_dir):
    d = data_dir(SCALE)
    lines = read_delivery_lines(spark, d)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land_cut_inside_copies(spark, lines, landing, 5)
    wh = _warehouse(spark, scratch_dir)
    raw = cleaning.clean_orders(read_order_lines(spark, d))
    pipeline.load_raw_sales(wh, read_order_lines(spark, d))
    stream = ingest.read_delivery_stream(spark, landing, "*.parquet", 1)
    ingest.ingest_deliveries(wh, stream, os.path.join(scratch_dir, "p1")).awaitTermination()
    ingest.flush_deliveries(wh)
    assert _table(pipeline.read_raw_sales(wh)) == _table(deliveries.upsert_deliveries(raw, lines))
    kpi_wh = _warehouse(spark, scratch_dir, "kpi")
    stream = ingest.read_delivery_stream(spark, landing, "*.parquet", 1)
    ingest.stream_kpi(kpi_wh, stream, os.path.join(scratch_dir, "p2")).awaitTermination()
    ingest.flush_kpi(kpi_wh)
    valid = deliveries.valid_lines(lines).join(deliveries.applied_copies(lines), list(deliveries.COPY), "left_semi")
    expected = valid.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("sales").cast("decimal(28,4)").alias("revenue"),
    )
    assert _table(ingest.kpi_result(kpi_wh)) == _table(expected.select("order_date", "lines", "orders", "revenue"))


def test_stream_restart_does_not_reapply(spark, scratch_dir):
    d = data_dir(SCALE)
    lines = read_delivery_lines(spark, d)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land_in_arrival_order(spark, lines, landing, 3)
    wh = _warehouse(spark, scratch_dir)
    raw = cleaning.clean_orders(read_order_lines(spark, d))
    wh.replace(raw, "raw_sales")
    progress = os.path.join(scratch_dir, "progress")
    stream = ingest.read_delivery_stream(spark, landing, "*.parquet", 1)
    ingest.ingest_deliveries(wh, stream, progress).awaitTermination()
    ingest.flush_deliveries(wh)
    first = _table(wh.read("raw_sales"))
    # Replaying a batch that was already applied changes nothing.
    batch = spark.read.parquet(os.path.join(landing, "part-000.parquet"))
    ingest.apply_delivery_batch(wh, batch, 0)
    ingest.ingest_deliveries(wh, ingest.read_delivery_stream(spark, landing, "*.parquet", 1), progress).awaitTermination()
    ingest.flush_deliveries(wh)
    assert _table(wh.read("raw_sales")) == first


def test_stream_kpi_counts_first_copies_late_lines_included(spark, scratch_dir):
    d = data_dir(SCALE)
    lines = read_delivery_lines(spark, d)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land_in_arrival_order(spark, lines, landing, 3)
    wh = _warehouse(spark, scratch_dir)
    progress = os.path.join(scratch_dir, "progress")
    ingest.stream_kpi(wh, ingest.read_delivery_stream(spark, landing, "*.parquet", 1), progress).awaitTermination()
    ingest.flush_kpi(wh)
    valid = deliveries.valid_lines(lines).join(deliveries.applied_copies(lines), list(deliveries.COPY), "left_semi")
    expected = valid.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("sales").cast("decimal(28,4)").alias("revenue"),
    )
    assert _table(ingest.kpi_result(wh)) == _table(expected.select("order_date", "lines", "orders", "revenue"))


def test_daily_refresh_is_repeatable_and_keeps_the_view(spark, scratch_dir):
    d = data_dir(SCALE)
    wh = _warehouse(spark, scratch_dir)
    args = (read_order_lines(spark, d), read_forecast_runs(spark, d), read_domain_values(spark, d))
    first = {r["relation"]: r["row_count"] for r in pipeline.daily_refresh(wh, *args).collect()}
    assert first["forecast_revenue"] == 90
    assert first["actual_vs_forecast"] == first["kpi_daily"] + 90
    tables = {t: _table(wh.read(t)) for t in ("raw_sales", "kpi_daily", "cohort_analysis", "dim_customer")}
    second = {r["relation"]: r["row_count"] for r in pipeline.daily_refresh(wh, *args).collect()}
    assert first == second
    assert {t: _table(wh.read(t)) for t in tables} == tables
    assert wh.read("quality_report").count() == 17


def test_failed_load_leaves_raw_sales_untouched(spark, scratch_dir):
    d = data_dir(SCALE)
    wh = _warehouse(spark, scratch_dir)
    pipeline.load_raw_sales(wh, read_order_lines(spark, d))
    before = wh.row_count("raw_sales")
    bad = read_order_lines(spark, d).where(F.lit(False))
    with pytest.raises(cleaning.LoadError):
        pipeline.load_raw_sales(wh, bad)
    assert wh.row_count("raw_sales") == before


def test_empty_kpis_keep_the_old_forecast(spark, scratch_dir):
    d = data_dir(SCALE)
    wh = _warehouse(spark, scratch_dir)
    pipeline.seed_forecast(wh, read_forecast_runs(spark, d))
    before = _table(wh.read("forecast_revenue"))
    wh.replace(spark.createDataFrame(
        [], "order_date date, total_orders bigint, unique_customers bigint, total_revenue decimal(28,4), "
            "avg_order_value decimal(38,14)"), "kpi_daily")
    assert pipeline.refresh_forecast(wh) is False
    assert _table(wh.read("forecast_revenue")) == before


def test_apply_deliveries_in_place_and_rerun(spark, scratch_dir):
    d = data_dir(SCALE)
    wh = _warehouse(spark, scratch_dir)
    pipeline.load_raw_sales(wh, read_order_lines(spark, d))
    raw = cleaning.clean_orders(read_order_lines(spark, d))
    lines = read_delivery_lines(spark, d)
    once = _table(pipeline.apply_deliveries(wh, lines))
    assert once == _table(deliveries.upsert_deliveries(raw, lines))
    assert _table(pipeline.apply_deliveries(wh, lines)) == once


def test_stored_kpi_refresh_after_deliveries_equals_full_rebuild(spark, scratch_dir):
    d = data_dir("odd")
    wh = _warehouse(spark, scratch_dir)
    pipeline.load_raw_sales(wh, read_order_lines(spark, d))
    pipeline.refresh_warehouse(wh)
    before_parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.name('kpi_daily')}").collect()}
    pipeline.apply_deliveries(wh, read_delivery_lines(spark, d), refresh_kpi=True)
    rebuilt = star.kpi_daily(star.fact_lines(pipeline.read_raw_sales(wh)))
    assert _table(pipeline.read_kpi_daily(wh)) == _table(rebuilt)
    assert before_parts


def test_incremental_kpi_equals_full_rebuild(spark, scratch_dir):
    d = data_dir("odd")
    raw = cleaning.clean_orders(read_order_lines(spark, d))
    lines = read_delivery_lines(spark, d)
    old = star.kpi_daily(star.fact_lines(raw))
    new_fact = star.fact_lines(deliveries.upsert_deliveries(raw, lines))
    incremental = star.refresh_kpi_days(old, new_fact, deliveries.changed_days(raw, lines))
    assert _table(incremental) == _table(star.kpi_daily(new_fact))


def _copy(name, day, amount):
    """A made-up delivered file with one order line."""
    at = dt.datetime(2024, 10, day)
    return [(name, at, 1, "Order ID,Order Date,Ship Date,Customer ID,Product ID,Sales"),
            (name, at, 2, f"SO-1,01/10/2024,02/10/2024,CU-1,P-{name},{amount}")]


def test_repeated_batch_finds_what_earlier_batches_left_waiting(spark, scratch_dir):
    wh = _warehouse(spark, scratch_dir)
    batch = lambda *copies: spark.createDataFrame([line for c in copies for line in c], ingest.DELIVERY_SCHEMA)
    ingest.apply_kpi_batch(wh, batch(_copy("a", 1, 10)), 0)
    for _ in range(2):  # the second time as after a stop before the batch was committed
        ingest.apply_kpi_batch(wh, batch(_copy("b", 2, 5)), 1)
        assert [float(r["revenue"]) for r in ingest.kpi_result(wh).collect()] == [10]
    ingest.apply_kpi_batch(wh, batch(_copy("a", 3, 99)), 2)  # a file sent again counts once
    ingest.flush_kpi(wh)
    assert [float(r["revenue"]) for r in ingest.kpi_result(wh).collect()] == [15]


def test_a_flush_that_stopped_half_way_counts_nothing_twice(spark, scratch_dir, monkeypatch):
    wh = _warehouse(spark, scratch_dir)
    ingest.apply_kpi_batch(wh, spark.createDataFrame(_copy("a", 1, 10), ingest.DELIVERY_SCHEMA), 0)
    write = wh.overwrite_partitions

    def stop(rows, table, by):
        if table == ingest.KPI_FILES_TABLE:
            raise RuntimeError("stopped")
        write(rows, table, by)

    monkeypatch.setattr(wh, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.flush_kpi(wh)
    monkeypatch.undo()
    for _ in range(2):
        ingest.flush_kpi(wh)
        assert [float(r["revenue"]) for r in ingest.kpi_result(wh).collect()] == [10]


def test_a_flush_after_a_stopped_batch_counts_nothing_twice(spark, scratch_dir, monkeypatch):
    wh = _warehouse(spark, scratch_dir)
    first = spark.createDataFrame(_copy("a", 1, 10), ingest.DELIVERY_SCHEMA)
    # The second file's order is of another month, so that the two never share a partition.
    other = [(*line[:3], line[3].replace("01/10/2024", "01/09/2024")) for line in _copy("b", 2, 5)]
    second = spark.createDataFrame(other + _copy("c", 3, 1), ingest.DELIVERY_SCHEMA)
    revenue = lambda: sum(float(r["revenue"]) for r in ingest.kpi_result(wh).collect())
    ingest.apply_kpi_batch(wh, first, 0)
    write = wh.overwrite_partitions

    def stop(rows, table, by):
        if table == ingest.KPI_FILES_TABLE:
            raise RuntimeError("stopped")
        write(rows, table, by)

    monkeypatch.setattr(wh, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.apply_kpi_batch(wh, second, 1)
    monkeypatch.undo()
    ingest.flush_kpi(wh)
    ingest.apply_kpi_batch(wh, second, 1)  # the stream starts again with the batch that it hadn't finished
    assert revenue() == 15
    ingest.flush_kpi(wh)
    assert revenue() == 16


def test_quarantine_stream_is_the_same_however_it_is_cut(spark, scratch_dir):
    # Made-up files: a header after its lines, lines stored twice, a file without header, one without a required column.
    head = "Order ID,Order Date,Ship Date,Customer ID,Product ID,Sales"
    good, bad, short = "SO-1,01/10/2024,02/10/2024,CU-1,P-1,5", "SO-1,32/10/2024,02/10/2024,CU-1,P-1,5", "SO-1"
    files = {"a": {1: head, 2: good, 3: bad, 4: short}, "b": {2: good, 3: bad}, "c": {1: "Order ID,Sales", 2: "SO-1,5"}, "d": {1: head, 2: good}}
    lines = [(name, dt.datetime(2024, 10, 1), n, text) for name, body in files.items() for n, text in body.items()]
    late = sorted(lines, key=lambda line: (line[2] == 1, line[0]))
    expected = sorted(map(tuple, deliveries.quarantine_delivery_lines(spark.createDataFrame(lines, ingest.DELIVERY_SCHEMA)).collect()))
    assert len(expected) == 5
    for case, (rows, size) in enumerate([(lines, 100), (late + lines[:4], 3), (lines + late, 4)]):
        wh = _warehouse(spark, scratch_dir, f"q{case}")
        for batch_id, at in enumerate(range(0, len(rows), size)):
            batch = spark.createDataFrame(rows[at : at + size], ingest.DELIVERY_SCHEMA)
            for _ in range(1 + batch_id % 2):  # every other batch runs again, as after a stop
                quarantine.judge_batch(wh, batch, batch_id)
        assert sorted(map(tuple, quarantine.quarantined_lines(wh).collect())) == expected, case


def _odd_files(spark):
    """Made-up files: rejected and missing lines, a line stored twice, a pair on two lines, a null id, a file sent again."""
    head = "Order ID,Order Date,Ship Date,Customer ID,Product ID,Sales"
    line = lambda order, sales, day="01/10/2024": f"{order},{day},02/10/2024,CU-1,P-1,{sales}"
    files = {
        "a": {1: head, 2: line("SO-1", 5), 3: line("SO-1", 2), 4: line("SO-2", 5, "32/10/2024"), 5: None, 6: line("", 5), 7: "SO-1"},
        "b": {1: head, 2: line("SO-3", 4, "01/09/2024"), 3: line("SO-4", -1)},
        "c": {2: line("SO-5", 5)},
    }
    rows = [(name, dt.datetime(2024, 10, 1), n, text) for name, body in files.items() for n, text in body.items()]
    again = [("b", dt.datetime(2024, 10, 2), n, text) for n, text in {1: head, 2: line("SO-3", 99)}.items()]
    return spark.createDataFrame(rows + rows[1:4] + again, ingest.DELIVERY_SCHEMA)


def _old_sales(spark):
    """Made-up clean lines: SO-1 and SO-3 are delivered again, the others aren't."""
    rows = [(f"SO-{i}", "P-1", dt.date(2024, month, 3), "CU-1", i) for i, month in ((1, 8), (3, 9), (6, 9), (7, 7))]
    found = spark.createDataFrame(rows, "order_id string, product_id string, order_date date, customer_id string, sales int")
    return found.select(*[(F.col(c) if c in found.columns else F.lit(None)).cast(kind).alias(c)
                          for c, kind in (field.split() for field in RAW_SALES_SCHEMA.split(", "))])


@pytest.mark.parametrize("streamed", [True, False])
def test_a_merge_parses_its_lines_once(spark, scratch_dir, monkeypatch, streamed):
    wh, lines, old = _warehouse(spark, scratch_dir), _odd_files(spark), _old_sales(spark)
    first = lines.join(deliveries.applied_copies(lines), list(deliveries.COPY), "left_semi")
    rejected, merged = _table(deliveries.quarantine_delivery_lines(first)), _table(deliveries.upsert_deliveries(old, lines))
    assert len(rejected) == 6 and len(merged) == 4
    wh.replace(pipeline.stored_raw_rows(old), "raw_sales", partition_by=[pipeline.RAW_PARTITION])
    parsed, split = [], deliveries.split_lines
    monkeypatch.setattr(deliveries, "split_lines", lambda rows: parsed.append(1) or split(rows))
    if streamed:
        ingest.apply_delivery_batch(wh, lines, 0, final=True)
    else:
        pipeline.apply_deliveries(wh, lines)
    assert len(parsed) == 1
    assert _table(wh.read(ingest.QUARANTINE_TABLE).select(*deliveries.LINE, "reason")) == rejected
    assert _table(pipeline.read_raw_sales(wh)) == merged


@pytest.mark.parametrize("bits", [repeats.SIEVE_BITS, 3])  # with 3 bits, most keys look as if they were delivered
def test_a_merge_looks_up_replaced_rows_once(spark, scratch_dir, monkeypatch, bits):
    monkeypatch.setattr(repeats, "SIEVE_BITS", bits)
    wh, lines, old = _warehouse(spark, scratch_dir), _odd_files(spark), _old_sales(spark)
    wh.replace(pipeline.stored_raw_rows(old), "raw_sales", partition_by=[pipeline.RAW_PARTITION])
    pipeline.rebuild_kpi_daily(wh)
    merged, days = _table(deliveries.upsert_deliveries(old, lines)), _table(deliveries.changed_days(old, lines))
    log = _table(deliveries.upsert_change_log(old, lines))
    looked_up, split = [], repeats.split_members

    def watched(rows, members, keys):
        looked_up.extend(file for file in rows.inputFiles() if "/raw_sales-" in file)
        return split(rows, members, keys)

    for module in (deliveries, pipeline, warehouse):
        monkeypatch.setattr(module, "split_members", watched)
    pipeline.apply_deliveries(wh, lines, refresh_kpi=True)
    assert max(Counter(looked_up).values()) == 2  # once to find replaced rows, once to write the others
    assert _table(pipeline.read_raw_sales(wh)) == merged
    assert (_table(wh.read("delivery_days")), _table(wh.read("delivery_changes"))) == (days, log)
    assert _table(pipeline.read_kpi_daily(wh)) == _table(star.kpi_daily(star.fact_lines(pipeline.read_raw_sales(wh))))


def test_delivery_table_streams_from_a_file_and_from_a_folder(spark, scratch_dir):
    lines = spark.createDataFrame(_copy("a", 1, 10), ingest.DELIVERY_SCHEMA)
    folder = os.path.join(scratch_dir, "lines.parquet")
    lines.coalesce(1).write.parquet(folder)
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    single = os.path.join(scratch_dir, "single")
    os.makedirs(single)
    shutil.copy(os.path.join(folder, part), os.path.join(single, "lines.parquet"))
    for path in (folder, os.path.join(single, "lines.parquet")):
        wh = _warehouse(spark, scratch_dir, f"s{len(path)}")
        ingest.stream_kpi(wh, ingest.read_delivery_table(spark, path), os.path.join(scratch_dir, uuid.uuid4().hex)).awaitTermination()
        ingest.flush_kpi(wh)
        assert [float(r["revenue"]) for r in ingest.kpi_result(wh).collect()] == [10]


def test_a_merge_that_stopped_half_way_keeps_its_log(spark, scratch_dir, monkeypatch):
    d = data_dir("sf0.001")
    logs = []
    for stops in (False, True):
        wh = _warehouse(spark, scratch_dir, f"m{stops}")
        pipeline.load_raw_sales(wh, read_order_lines(spark, d))
        pipeline.rebuild_kpi_daily(wh)
        if stops:
            monkeypatch.setattr(pipeline, "refresh_kpi_days", lambda *_: 1 / 0)  # after the merge, before it is recorded
            with pytest.raises(ZeroDivisionError):
                pipeline.apply_deliveries(wh, read_delivery_lines(spark, d), refresh_kpi=True)
            monkeypatch.undo()
        pipeline.apply_deliveries(wh, read_delivery_lines(spark, d), refresh_kpi=True)
        logs.append([_table(wh.read("delivery_changes")), _table(pipeline.read_kpi_daily(wh)), _table(pipeline.read_raw_sales(wh))])
    assert logs[0] == logs[1] and logs[0][0]
