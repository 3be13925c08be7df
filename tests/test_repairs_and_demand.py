"""Repaired segments and regions, and expected orders per product."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, demand, domain_repair
from ledgerline.schemas import RAW_SALES_SCHEMA
from ledgerline.sources.files import read_order_lines
from tests.conftest import data_dir

ALLOWED = [("segment", "Consumer"), ("segment", "Corporate"), ("segment", "corporate"), ("region", "East"), ("region", "West")]


def sales(spark, rows):
    """Clean lines with the given (customer, segment, state, region) and made-up other values."""
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame(
        [(f"O{i}", "P1", day, day, None, c, None, seg, None, None, state, None, reg, None, None, None, 1) for i, (c, seg, state, reg) in enumerate(rows)],
        RAW_SALES_SCHEMA.replace("sales decimal(18,4)", "sales int"),
    )


def test_each_repair_rule(spark):
    # Made-up spellings: other case, surrounding spaces, unknown words, ties between inferred values.
    raw = sales(spark, [
        ("C1", "Consumer", "S1", "East"), ("C1", " CONSUMER ", "S1", "west"), ("C1", "Home", "S1", None), ("C2", "CORPORATE", None, "North"),
        ("C2", "corporate", "S2", "North"), ("C2", None, None, "West"), ("C3", "", "S3", "West "), ("C3", "\tConsumer", "S3", "Wes"),
    ])
    allowed = spark.createDataFrame(ALLOWED, "domain string, value string")
    fixed = domain_repair.repair_domains(raw, allowed)
    assert fixed.columns == [*raw.columns, "segment_repair", "region_repair"]
    got = [tuple(r) for r in fixed.orderBy("order_id").select("segment", "segment_repair", "region", "region_repair").collect()]
    assert got == [
        ("Consumer", "kept", "East", "kept"), ("Consumer", "respelled", "West", "respelled"), ("Consumer", "inferred", "East", "inferred"),
        ("Corporate", "respelled", None, "open"), ("corporate", "kept", None, "open"), ("Corporate", "inferred", "West", "kept"),
        (None, "open", "West", "respelled"), (None, "open", "West", "inferred"),
    ]
    again = domain_repair.repair_domains(fixed.select(*raw.columns), allowed)
    values = ["order_id", "segment", "region"]
    assert sorted(map(tuple, again.select(*values).collect()), key=repr) == sorted(map(tuple, fixed.select(*values).collect()), key=repr)


def test_without_allowed_values_everything_is_open(spark):
    raw = sales(spark, [("C1", "Consumer", "S1", "East")])
    (row,) = domain_repair.repair_domains(raw, spark.createDataFrame([], "domain string, value string")).collect()
    assert (row["segment"], row["segment_repair"], row["region"], row["region_repair"]) == (None, "open", None, "open")


@pytest.fixture(scope="module")
def orders(spark):
    return cleaning.clean_orders(read_order_lines(spark, data_dir("sf0.01"))).select("product_id", "order_date").cache()


def test_expected_demand_beats_the_last_period(orders):
    last = orders.agg(F.max("order_date")).first()[0]
    ago = F.datediff(F.lit(last), "order_date")
    counts = {r[0]: r[1:] for r in orders.groupBy("product_id").agg(F.count_if(ago < 90), F.count_if((ago >= 90) & (ago < 180)), F.count_if(ago >= 90)).collect()}
    rows = demand.product_demand_forecast(orders).collect()
    assert {r["product_id"]: r["orders_last"] for r in rows} == {p: c[0] for p, c in counts.items()}
    assert all((r["expected_last"] is None) == (counts[r["product_id"]][2] == 0) for r in rows)
    assert all(r["expected_next"] >= 0 for r in rows)
    known = [(r["expected_last"], *counts[r["product_id"]]) for r in rows if r["expected_last"] is not None]
    assert sum((e - now) ** 2 for e, now, _, _ in known) < 0.8 * sum((before - now) ** 2 for _, now, before, _ in known)


def test_expectations_read_nothing_later(spark, orders):
    cutoff = orders.agg(F.max("order_date")).first()[0] - dt.timedelta(days=90)
    until = orders.where(F.col("order_date") <= F.lit(cutoff))
    later = spark.createDataFrame([("P-new", cutoff + dt.timedelta(days=90))] * 50, orders.schema)
    known, fewer = ({r["product_id"]: r["expected_last"] for r in demand.product_demand_forecast(x).collect()} for x in (orders, until.unionByName(later)))
    assert fewer.pop("P-new") is None
    assert {p: e for p, e in known.items() if e is not None} == fewer
    edge = until.unionByName(spark.createDataFrame([("P-edge", cutoff)], orders.schema))
    both = edge.unionByName(later)
    as_next = {r["product_id"]: r["expected_next"] for r in demand.product_demand_forecast(edge).collect()}
    as_last = {r["product_id"]: r["expected_last"] for r in demand.product_demand_forecast(both).collect() if r["expected_last"] is not None}
    assert as_next == as_last


def test_demand_of_few_or_no_lines(spark):
    schema = "product_id string, order_date date"
    assert demand.product_demand_forecast(spark.createDataFrame([], schema)).collect() == []
    (row,) = demand.product_demand_forecast(spark.createDataFrame([("P1", dt.date(2024, 1, 1))], schema)).collect()
    assert row["orders_last"] == 1 and row["expected_last"] is None and row["expected_next"] == pytest.approx(0.25)
