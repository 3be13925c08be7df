"""Delivered files: parsing, quarantine and upsert checked against plain-Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.csv_fields import split_csv_line
from ledgerline.functions.parsing import MISSING_TOKENS
from ledgerline.operators import cleaning, deliveries
from ledgerline.schemas import EXPORT_COLUMNS, RAW_SALES_SCHEMA, REQUIRED_NAMES
from ledgerline.sources.files import read_delivery_lines, read_order_lines
from tests.conftest import data_dir

NAME_TO_FIELD = dict(EXPORT_COLUMNS)


def _split(line: str) -> list[str]:
    return next(csv.reader([re.sub(r"[ \t\r]+$", "", line)]))


def _date(s):
    if s is None or s in MISSING_TOKENS:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
        return None
    d, m, y = (int(x) for x in t.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _amount(s):
    if s is None or s in MISSING_TOKENS:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return None
    return Decimal(t)


def brute_force_lines(pdf: pd.DataFrame):
    """Parse every data line with Python's csv module; yield (line key, fields, reason)."""
    pdf = pdf.drop_duplicates(["file_name", "received_at", "line_no"])
    out = {}
    for (fname, rec), grp in pdf.groupby(["file_name", "received_at"]):
        head = grp[grp.line_no == 1]
        header = _split(head.line.iloc[0]) if len(head) else []
        req_ok = all(n in header for n in REQUIRED_NAMES)
        for _, r in grp[grp.line_no > 1].iterrows():
            fields = _split(r.line)
            rec_fields = {}
            for name, field in EXPORT_COLUMNS:
                if name in header and header.index(name) < len(fields):
                    v = fields[header.index(name)]
                    rec_fields[field] = v if v != "" else None
                else:
                    rec_fields[field] = None
            if not req_ok:
                reason = "missing_column"
            elif len(fields) != len(header):
                reason = "field_count"
            elif any(rec_fields[f] is None or rec_fields[f] in MISSING_TOKENS
                     for f in ("order_id", "product_id", "order_date", "ship_date", "customer_id", "sales")):
                reason = "missing_value"
            elif _date(rec_fields["order_date"]) is None or _date(rec_fields["ship_date"]) is None:
                reason = "bad_date"
            elif _amount(rec_fields["sales"]) is None:
                reason = "bad_amount"
            elif _amount(rec_fields["sales"]) < 0:
                reason = "negative_amount"
            else:
                reason = None
            out[(fname, pd.Timestamp(rec).tz_localize(None) if pd.Timestamp(rec).tzinfo else pd.Timestamp(rec),
                 int(r.line_no))] = (rec_fields, reason)
    return out


def _key(r):
    ts = pd.Timestamp(r["received_at"])
    return (r["file_name"], ts.tz_localize(None) if ts.tzinfo else ts, int(r["line_no"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_quarantine_match_python_csv(spark, scale):
    lines = read_delivery_lines(spark, data_dir(scale))
    expected = brute_force_lines(lines.toPandas())
    parsed = {_key(r): r.asDict() for r in deliveries.parse_delivery_files(lines).collect()}
    quarantined = {_key(r): r["reason"] for r in deliveries.quarantine_delivery_lines(lines).collect()}
    well_formed = {k for k, (_, reason) in expected.items() if reason not in ("missing_column", "field_count")}
    assert set(parsed) == well_formed
    for k in well_formed:
        fields, _ = expected[k]
        assert {f: parsed[k][f] for f in fields} == fields, k
    assert quarantined == {k: reason for k, (_, reason) in expected.items() if reason is not None}


def test_odd_lines_made_up_for_the_test(spark):
    # Made-up delivery lines: reordered header with an extra column, a quoted
    # comma, a trailing carriage return, a short line and a second copy.
    head = "Sales,Order ID,Product ID,Order Date,Ship Date,Customer ID,Discount,Product Name"
    rows = [
        ("a.csv", dt.datetime(2024, 10, 1, 3), 1, head),
        ("a.csv", dt.datetime(2024, 10, 1, 3), 2, '10.5,O1,P1,01/10/2024,02/10/2024,C1,0,"Desk, oak ""XL"""  \r'),
        ("a.csv", dt.datetime(2024, 10, 1, 3), 3, "7,O1,P1,01/10/2024,03/10/2024,C1,0,Desk"),
        ("a.csv", dt.datetime(2024, 10, 1, 3), 4, "5,O2,P2,01/10/2024"),
        ("a.csv", dt.datetime(2024, 10, 1, 3), 5, "-1,O3,P3,01/10/2024,02/10/2024,C1,0,Lamp"),
        ("a.csv", dt.datetime(2024, 10, 3, 3), 1, head),
        ("a.csv", dt.datetime(2024, 10, 3, 3), 2, "99,O1,P1,01/10/2024,02/10/2024,C1,0,Desk"),
        ("b.csv", dt.datetime(2024, 10, 2, 3), 1, "Order ID,Product ID,Sales"),
        ("b.csv", dt.datetime(2024, 10, 2, 3), 2, "O9,P9,1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no bigint, line string")
    parsed = {r["line_no"]: r for r in deliveries.parse_delivery_files(lines).where("file_name = 'a.csv'").collect()
              if r["received_at"] == dt.datetime(2024, 10, 1, 3)}
    assert parsed[2]["product_name"] == 'Desk, oak "XL"'
    assert parsed[2]["sales"] == "10.5"
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in deliveries.quarantine_delivery_lines(lines).collect()}
    assert reasons[("a.csv", 4)] == "field_count"
    assert reasons[("a.csv", 5)] == "negative_amount"
    assert reasons[("b.csv", 2)] == "missing_column"
    report = {r["file_name"]: r for r in deliveries.delivery_header_report(lines).collect()}
    assert report["a.csv"]["extra"] == ["Discount"]
    assert report["a.csv"]["reordered"] is True
    assert report["b.csv"]["required_ok"] is False
    audit = {(r["file_name"], r["received_at"]): r for r in deliveries.delivery_file_audit(lines).collect()}
    assert audit[("a.csv", dt.datetime(2024, 10, 3, 3))]["resent"] is True
    assert audit[("a.csv", dt.datetime(2024, 10, 1, 3))]["accepted"] == 2
    raw = spark.createDataFrame([], RAW_SALES_SCHEMA)
    merged = deliveries.upsert_deliveries(raw, lines).collect()
    # The re-sent copy of a.csv is skipped; lines 2 and 3 of the first copy merge.
    assert len(merged) == 1
    assert merged[0]["sales"] == Decimal("17.5000")
    assert merged[0]["ship_date"] == dt.date(2024, 10, 2)
    assert merged[0]["product_name"] == 'Desk, oak "XL"'


def brute_force_upsert(raw_rows: dict, valid: pd.DataFrame) -> dict:
    """Apply first copies in (received_at, file_name) order, merging each copy per pair."""
    first = valid.groupby("file_name").received_at.min().reset_index()
    copies = first.sort_values(["received_at", "file_name"])
    table = dict(raw_rows)
    for _, c in copies.iterrows():
        lines = valid[(valid.file_name == c.file_name) & (valid.received_at == c.received_at)].sort_values("line_no")
        for key, grp in lines.groupby(["order_id", "product_id"]):
            table[key] = Decimal(sum(grp.sales)).quantize(Decimal("0.0001"))
    return table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_matches_replaying_copies(spark, scale):
    d = data_dir(scale)
    raw = cleaning.clean_orders(read_order_lines(spark, d))
    lines = read_delivery_lines(spark, d)
    before = {(r["order_id"], r["product_id"]): r["sales"] for r in raw.collect()}
    valid = deliveries.valid_lines(lines).toPandas()
    # Only copies whose file was seen first count; valid_lines holds every copy.
    firsts = deliveries.applied_copies(lines).toPandas()
    valid = valid.merge(firsts, on=["file_name", "received_at"])
    expected = brute_force_upsert(before, valid)
    got = {(r["order_id"], r["product_id"]): r["sales"] for r in deliveries.upsert_deliveries(raw, lines).collect()}
    assert got == expected
    log = deliveries.upsert_change_log(raw, lines).collect()
    inserts = {(r["order_id"], r["product_id"]) for r in log if r["change"] == "insert"}
    assert inserts == set(expected) - set(before)


def test_lag_profile_agrees_with_late_lines(spark):
    lines = read_delivery_lines(spark, data_dir("sf0.01"))
    prof = {(r["file_name"], r["received_at"]): r for r in deliveries.delivery_lag_profile(lines).collect()}
    late = deliveries.late_line_report(lines).groupBy("file_name", "received_at").count().collect()
    for r in late:
        assert prof[(r["file_name"], r["received_at"])]["late_lines"] == r["count"]
    valid = deliveries.valid_lines(lines).groupBy("file_name", "received_at").count().collect()
    for r in valid:
        p = prof[(r["file_name"], r["received_at"])]
        assert p["lines"] == r["count"] and p["min_lag_days"] <= p["avg_lag_days"] <= p["max_lag_days"]


def test_very_long_quoted_field(spark):
    long = 'x""y,' * 25_000
    df = spark.createDataFrame([(f'1,"{long}",2',)], "line string").select(split_csv_line(F.col("line")).alias("f"))
    assert df.first()["f"] == ["1", long.replace('""', '"'), "2"]
