"""Rows whose key occurs once stay where they are; only repeated ones are shuffled."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, profiling, repeats, star
from ledgerline.schemas import EXPORT_FIELDS
from tests.shuffles import shuffled_bytes

LINES, REPEATED = 20_000, 40


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Spark joins as it does with tables that are too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, usual)


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    """Made-up export lines with long, random product names; the first 40 come twice."""
    text = {
        "order_date": F.lit("3/1/2024"), "ship_date": F.lit("5/1/2024"), "sales": F.lit("2.5"), "postal_code": F.lit("05401"),
        "product_name": F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(4)]),
    }
    once = spark.range(LINES).select(
        *[F.col("id").alias("row_id") if c == "row_id" else text.get(c, F.concat(F.lit(c), F.col("id") % 5000 if c == "customer_id" else F.col("id"))).alias(c) for c in EXPORT_FIELDS]
    )
    path = str(tmp_path_factory.mktemp("export") / "lines")
    once.unionByName(once.where(F.col("row_id") < REPEATED)).write.parquet(path)
    return spark.read.parquet(path)


def test_all_rows_of_a_repeated_key_are_on_one_side(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "d"), (None, None)], "x string, y string")
    alike, single = repeats.split_repeated(rows, ["x", "y"])
    found = [tuple(r) for r in alike.collect()]
    assert found.count(("a", None)) == 2 and found.count(("b", "c")) == 2
    assert ("b", "d") not in found and (None, None) not in found
    assert len(found) + single.count() == 7


def test_groups_stay_dealt_out_however_few_bytes_they_have(spark):
    """Else one task would count all hashes of a large table, whose rows are short."""
    counted = repeats.dealt(spark.range(1000), "id").groupBy("id").count()
    assert counted.rdd.getNumPartitions() >= repeats.LEAST_SHARES
    assert counted.where("count = 1").count() == 1000


def test_repeated_key_rows_are_found_without_shuffling_the_others(export):
    found = profiling.duplicate_key_rows(export)
    assert shuffled_bytes(found) < 40 * LINES
    assert found.count() == 2 * REPEATED and found.where(F.col("row_id") >= REPEATED).isEmpty()
    sample = profiling.duplicate_sample(export)
    assert shuffled_bytes(sample) < 40 * LINES and sample.count() == 10


def test_the_sample_shuffles_keys_and_not_every_repeated_row(export):
    sample = profiling.duplicate_sample(export.unionByName(export))
    assert shuffled_bytes(sample) < 120 * 2 * LINES
    assert [r["row_id"] for r in sample.collect()] == [0] * 4 + [1] * 4 + [10] * 2


def test_exact_copies_are_counted_without_shuffling_the_others(export):
    counted = profiling.duplicate_row_count(export)
    assert shuffled_bytes(counted) < 40 * LINES
    assert counted.first()["duplicates"] == REPEATED


def test_clean_lines_and_their_facts_are_made_without_shuffling_single_rows(export):
    clean = cleaning.clean_orders(export, check="lazy")
    assert shuffled_bytes(clean) < 40 * LINES
    assert clean.count() == LINES
    assert clean.agg(F.sum("sales"), F.min("postal_code"), F.max("postal_code")).first()[:] == (Decimal("2.5") * (LINES + REPEATED), 5401, 5401)
    assert shuffled_bytes(star.fact_sales(clean)) < 120 * LINES
    assert clean.rdd.getNumPartitions() > repeats.LEAST_SHARES  # repeated lines are merged in small shares
