"""Product pairs of large orders, customer periods and return chances."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerline.operators import baskets, cleaning, customers
from ledgerline.schemas import RAW_SALES_SCHEMA
from ledgerline.sources.files import read_order_lines
from tests.conftest import data_dir


def raw_lines(spark, rows):
    """Clean lines with the given (order, product, date, customer, city) and made-up other values."""
    return spark.createDataFrame(
        [(o, p, d, d, None, c, "Ana", "Consumer", "US", city, None, None, "East", None, None, None, 1) for o, p, d, c, city in rows],
        RAW_SALES_SCHEMA.replace("sales decimal(18,4)", "sales int"),
    )


def test_pairs_of_large_orders_are_counted_once(spark):
    pick = random.Random(3)
    orders = {f"O{i}": {f"P{pick.randrange(60):02}" for _ in range(pick.choice([1, 2, 5, 50]))} for i in range(40)}
    lines = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_id string, product_id string")
    expected = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    got = {(r["first"], r["second"]): r["orders"] for r in baskets.pair_counts(lines, block_lines=4).collect()}
    assert got == expected


def test_a_very_large_order_is_spread_over_many_keys(spark):
    lines = spark.range(5000).selectExpr("'O1' AS order_id", "format_string('P%05d', id) AS product_id")
    counts = baskets.pair_counts(lines)
    assert counts.count() == 5000 * 4999 // 2
    plan = baskets.bought_together(lines)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan


def test_a_customer_who_moves_back_gets_a_new_period(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 9)]
    raw = raw_lines(spark, [
        ("O1", "P1", day[0], "C1", "Oslo"), ("O2", "P1", day[1], "C1", None), ("O3", "P1", day[2], "C1", "Bergen"),
        ("O4", "P2", day[4], "C1", "Bergen"), ("O4", "P1", day[4], "C1", "Oslo"), ("O5", "P1", day[6], "C1", "Oslo"), ("O9", "P1", day[3], "C2", None),
    ])
    got = sorted((r["customer_id"], r["valid_from"], r["valid_to"], r["city"]) for r in customers.customer_history(raw).collect())
    assert got == [
        ("C1", day[0], day[1], "Oslo"), ("C1", day[2], day[5], "Bergen"), ("C1", day[6], None, "Oslo"), ("C2", day[3], None, None),
    ]


def test_every_line_falls_into_one_period(spark):
    raw = cleaning.clean_orders(read_order_lines(spark, data_dir("odd"))).cache()
    history = customers.customer_history(raw).selectExpr("customer_id AS c", "valid_from", "valid_to")
    joined = raw.join(history, raw["customer_id"].eqNullSafe(history["c"]) & (raw["order_date"] >= history["valid_from"]))
    joined = joined.where("valid_to IS NULL OR order_date <= valid_to")
    assert joined.count() == raw.count()
    assert joined.agg({"sales": "sum"}).first()[0] == raw.agg({"sales": "sum"}).first()[0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_return_chances_beat_the_average(spark, scale):
    raw = cleaning.clean_orders(read_order_lines(spark, data_dir(scale))).select("customer_id", "order_date").cache()
    rows = customers.customer_return_forecast(raw).collect()
    last = raw.agg({"order_date": "max"}).first()[0]
    cutoff = last - dt.timedelta(days=90)
    assert {r["customer_id"] for r in rows} == {r[0] for r in raw.where(raw["order_date"] <= cutoff).distinct().collect()}
    share = sum(r["returned"] for r in rows) / len(rows)

    def loss(chance):
        return -sum(math.log(chance(r) if r["returned"] else 1 - chance(r)) for r in rows) / len(rows)

    assert loss(lambda r: r["return_probability"]) < 0.95 * loss(lambda r: share)


def test_later_lines_never_change_a_return_chance(spark):
    raw = cleaning.clean_orders(read_order_lines(spark, data_dir("sf0.001"))).select("customer_id", "order_date").cache()
    last = raw.agg({"order_date": "max"}).first()[0]
    after = raw["order_date"] > last - dt.timedelta(days=90)
    fewer = raw.where(~after).unionByName(spark.createDataFrame([("C-new", last)], raw.schema))
    chances = [{r["customer_id"]: r["return_probability"] for r in customers.customer_return_forecast(x).collect()} for x in (raw, fewer)]
    assert chances[0] == chances[1]


def test_return_chances_of_few_or_no_lines(spark):
    schema = "customer_id string, order_date date"
    assert customers.customer_return_forecast(spark.createDataFrame([], schema)).collect() == []
    few = spark.createDataFrame([("C1", dt.date(2024, 1, 1)), ("C2", dt.date(2024, 6, 1))], schema)
    (row,) = customers.customer_return_forecast(few).collect()
    assert row["customer_id"] == "C1" and 0 < row["return_probability"] < 1 and not row["returned"]
