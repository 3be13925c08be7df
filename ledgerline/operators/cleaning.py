"""Turn the raw order-line export into clean, merged lines (``raw_sales``).

The load runs as one lazy plan with one guard action:

1. parse every text field (missing tokens, day-first dates, plain amounts);
2. drop rows missing any required value;
3. abort, before anything is written, if a kept row has a negative amount;
4. merge repeated order-product rows: amounts are summed and every other
   attribute takes its first non-missing value in file order;
5. turn integral postal codes into integers.

Merging is a ``groupBy`` on the order-product key of the rows whose key may
repeat; all others are clean lines already, so they are neither sorted nor
shuffled.  A hot customer does not concentrate work, since the key is the order
line and not the customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import (
    AMOUNT_TYPE,
    amount_is_negative,
    clean_text,
    parse_amount,
    parse_day_first_date,
    parse_postal_code,
)
from ledgerline.operators.repeats import dealt, split_repeated
from ledgerline.schemas import (
    EXPORT_FIELDS,
    KEY,
    MERGED_ATTRIBUTES,
    RAW_SALES_COLUMNS,
    REQUIRED_FIELDS,
    REQUIRED_NAMES,
)


class LoadError(ValueError):
    """The load was refused; nothing has been written."""


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> None:
    """Raise naming the first required column the input lacks (case-sensitive)."""
    names = dict(zip(REQUIRED_FIELDS, REQUIRED_NAMES))
    for c in required:
        if c not in df.columns:
            raise LoadError(f"The export has no column {names.get(c, c)!r}")


def parsed_fields(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Text fields with missing tokens as NULL, dates and amount parsed.

    Keeps ``postal_code`` as text (it is converted after merging) and adds
    ``_negative`` computed on the unrounded amount text.  Absent optional
    columns come back as NULL so every later step sees one schema.
    """
    cols: list[Column] = []
    if order_col in df.columns:
        cols.append(F.col(order_col).alias(order_col))
    for c in EXPORT_FIELDS:
        if c == "row_id":
            continue
        if c not in df.columns:
            cols.append(F.lit(None).cast("date" if c in ("order_date", "ship_date") else "string").alias(c)
                        if c != "sales" else F.lit(None).cast(AMOUNT_TYPE).alias(c))
            continue
        if c in ("order_date", "ship_date"):
            cols.append(parse_day_first_date(c).alias(c))
        elif c == "sales":
            cols.append(parse_amount(c).alias(c))
        else:
            cols.append(clean_text(c).alias(c))
    if "sales" in df.columns:
        cols.append(amount_is_negative("sales").alias("_negative"))
    else:
        cols.append(F.lit(False).alias("_negative"))
    return df.select(cols)


def typed_rows(order_lines: DataFrame) -> DataFrame:
    """Typed landing rows: one per export row, nothing dropped or merged.

    Missing tokens become NULL, dates and amounts are parsed, postal codes
    become integers when integral; text keeps its case and blanks.
    """
    p = parsed_fields(order_lines)
    return p.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        *[
            (parse_postal_code("postal_code") if c == "postal_code" else F.col(c)).alias(c)
            for c in EXPORT_FIELDS
            if c != "row_id"
        ],
    )


def drop_incomplete(parsed: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows with every required value present after parsing."""
    return parsed.na.drop(subset=list(required))


def merge_duplicates(
    kept: DataFrame,
    keys: Sequence[str] = KEY,
    order_col: str = "row_id",
    attributes: Sequence[str] = MERGED_ATTRIBUTES,
) -> DataFrame:
    """One row per key: summed amount, first non-missing attribute by ``order_col``.

    ``min_by`` skips rows whose ordering value is NULL, so ordering by
    ``row_id`` only where the attribute is present picks the first
    non-missing value, or NULL when the key has none.
    """
    aggs = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c)
        for c in attributes
    ]
    aggs.append(F.sum("sales").cast(AMOUNT_TYPE).alias("sales"))
    return _clean_columns(kept.groupBy(*keys).agg(*aggs), keys)


def _clean_columns(merged: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    extra = [k for k in keys if k not in RAW_SALES_COLUMNS]
    return merged.withColumn("postal_code", parse_postal_code("postal_code")).select(*extra, *RAW_SALES_COLUMNS)


def load_guard_counts(kept: DataFrame) -> tuple[int, int]:
    """(kept rows, kept rows with a negative amount) in one aggregate."""
    row = kept.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_negative")).alias("neg")).first()
    return int(row["n"]), int(row["neg"])


def file_order_column(df: DataFrame) -> str:
    """The column that orders rows as the export did: ``row_id``, else ``_file_order``."""
    for c in ("row_id", "_file_order"):
        if c in df.columns:
            return c
    raise LoadError("No row order: the export has neither Row ID nor a captured file order")


def clean_orders(order_lines: DataFrame, check: str | bool = True) -> DataFrame:
    """The clean lines (``raw_sales``) of an order-line export.

    ``check`` decides how the guards run:

    * ``True`` (eager): before returning, one aggregate counts kept rows and
      kept negative amounts, and ``LoadError`` is raised for a negative
      amount (with the count) or an empty result.  Loads use this, so a
      refused load never starts writing.
    * ``"lazy"``: no guard pass; a kept row with a negative amount makes the
      query fail when it runs (``raise_error`` inside the plan).  Reports
      that read the clean lines use this.
    * ``False``: no guard.

    A missing required column always raises at once.
    """
    merged, single = clean_parts(order_lines, check)
    return merged.unionByName(single)


def clean_parts(order_lines: DataFrame, check: str | bool = True) -> tuple[DataFrame, DataFrame]:
    """The clean lines in two parts: those whose key may repeat, merged, and all others, which stay where they are read."""
    require_columns(order_lines)
    order_col = file_order_column(order_lines)

    def complete(rows: DataFrame) -> DataFrame:
        kept = drop_incomplete(parsed_fields(rows, order_col))
        if check != "lazy":
            return kept
        return kept.where(
            F.when(F.col("_negative"), F.raise_error(F.lit("A complete line has an amount below zero")))
            .otherwise(F.lit(True))
        )

    if check and check != "lazy":
        n, neg = load_guard_counts(complete(order_lines))
        if neg > 0:
            raise LoadError(f"{neg} complete lines have an amount below zero; nothing was loaded")
        if n == 0:
            raise LoadError("The export holds no complete line; nothing was loaded")
    repeated, single = split_repeated(order_lines, KEY)
    merged = merge_duplicates(dealt(complete(repeated).drop("_negative"), *KEY), order_col=order_col)
    return merged, _clean_columns(complete(single))


def load_audit(order_lines: DataFrame) -> DataFrame:
    """The counts a load reports, computed whether or not it would fail.

    rows_read counts every row, rows_dropped those missing a required value,
    rows_loaded the distinct order-product pairs kept, and rows_merged what
    merging removed.  One aggregate computes all three; Spark plans the
    distinct pair count as a partial aggregation on the pair first.
    """
    parsed = parsed_fields(order_lines)
    complete = F.lit(True)
    for c in REQUIRED_FIELDS:
        complete = complete & F.col(c).isNotNull()
    flagged = parsed.select(*KEY, complete.alias("_kept"))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.col("_kept")).alias("rows_dropped"),
        F.count_distinct(F.when(F.col("_kept"), F.struct(*KEY))).alias("rows_loaded"),
    )
    return totals.select(
        F.col("rows_read").cast("bigint"),
        F.lit(len(order_lines.columns)).cast("bigint").alias("columns_read"),
        F.col("rows_dropped").cast("bigint"),
        (F.col("rows_read") - F.col("rows_dropped") - F.col("rows_loaded")).cast("bigint").alias("rows_merged"),
        F.col("rows_loaded").cast("bigint"),
    )


__all__ = [
    "LoadError",
    "clean_orders",
    "drop_incomplete",
    "load_audit",
    "merge_duplicates",
    "parsed_fields",
    "require_columns",
    "typed_rows",
]
