"""Repair the segment and region of sales lines, so revenue isn't split over spellings.

Allowed values are respelled where only case or surrounding spaces differ;
what is still unknown is inferred from the other lines of the same customer
(segment) or state (region).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each repaired column, with the column whose other lines tell its value.
REPAIRED = {"segment": "customer_id", "region": "state"}


def _plain(value: Column) -> Column:
    """A value without the differences that a respelling may have."""
    return F.lower(F.trim(value))


def _respelled(lines: DataFrame, allowed: DataFrame, column: str) -> DataFrame:
    """Lines with ``column`` as an allowed value or NULL, and its repair so far.

    The allowed values are few, so Spark broadcasts them; were they many, the
    join would shuffle.
    """
    spellings = allowed.where((F.col("domain") == column) & F.col("value").isNotNull()).groupBy(_plain(F.col("value")).alias("_plain")).agg(
        F.min("value").alias("_lowest"), F.collect_set("value").alias("_exact")
    )
    kept = F.array_contains("_exact", F.col(column))
    return lines.join(spellings, _plain(F.col(column)) == F.col("_plain"), "left").withColumns({
        f"{column}_repair": F.when(kept, "kept").when(F.col("_lowest").isNotNull(), "respelled"),
        column: F.when(kept, F.col(column)).otherwise(F.col("_lowest")),
    }).drop("_plain", "_lowest", "_exact")


def _usual_values(lines: DataFrame, column: str, by: str) -> DataFrame:
    """The most frequent known value per ``by``; of equally frequent ones the lowest."""
    counts = lines.where(F.col(column).isNotNull() & F.col(by).isNotNull()).groupBy(by, column).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(by).agg(F.min(F.struct(-F.col("n"), column))[column].alias(f"_usual_{column}"))


def repair_domains(raw: DataFrame, allowed: DataFrame) -> DataFrame:
    """The clean lines with repaired segment and region, and how each was repaired.

    ``segment_repair`` and ``region_repair`` say ``kept`` (allowed as written),
    ``respelled``, ``inferred`` (the usual value of the customer or state) or
    ``open`` (nothing tells the value, which becomes NULL).  Repairing the
    result again changes no value.
    """
    lines = raw
    for column in REPAIRED:
        lines = _respelled(lines, allowed, column)
    known = lines
    for column, by in REPAIRED.items():
        usual, repair = F.col(f"_usual_{column}"), F.col(f"{column}_repair")
        lines = lines.join(_usual_values(known, column, by), by, "left").withColumns({
            f"{column}_repair": F.coalesce(repair, F.when(usual.isNotNull(), "inferred").otherwise("open")),
            column: F.coalesce(column, usual),
        })
    return lines.select(*raw.columns, *[f"{column}_repair" for column in REPAIRED])
