"""Delivered order files: parse by header, quarantine, audit and merge into raw_sales.

Delivered CSV files are stored one text line per row (``file_name,
received_at, line_no, line``).  A *copy* is one arrival of a file: the rows
sharing ``(file_name, received_at)``.  Line 1 of a copy is its header.

Parsing never leaves the JVM: lines are split by a regular expression, and
every export column is located in its copy's header with ``array_position``,
so files with reordered, extra or missing columns need no Python.  A copy's
header is one small row, and every task gets all of them, so lines are split and
parsed where they are and one large copy is the work of many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.csv_fields import split_csv_line, strip_line_end
from ledgerline.functions.parsing import (
    amount_is_negative,
    clean_text,
    is_missing,
    parse_amount,
    parse_day_first_date,
    utc_date,
)
from ledgerline.operators.cleaning import merge_duplicates
from ledgerline.operators.repeats import dealt, split_members
from ledgerline.schemas import EXPORT_COLUMNS, EXPORT_NAMES, KEY, RAW_SALES_COLUMNS, REQUIRED_NAMES

COPY = ("file_name", "received_at")
LINE = ("file_name", "received_at", "line_no")
MAX_LAG_DAYS = 30


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each stored line once; rows equal in file, arrival and line number are copies.

    Lines are dealt to many tasks, since splitting and parsing them comes next.
    """
    return dealt(lines, *LINE).dropDuplicates(list(LINE))


def copy_headers(lines: DataFrame) -> DataFrame:
    """One row per copy: its header names (empty when line 1 is absent), whether
    the required names are present, and ``positions``, the 1-based position of
    every export column in the header (0 when absent), in export order.

    Positions are computed once per copy, so each data line only indexes its
    fields; this keeps the per-line code small enough for the JIT compiler.
    """
    copies = lines.select(*COPY).distinct()
    heads = distinct_lines(lines.where(F.col("line_no") == 1)).select(*COPY, split_csv_line(strip_line_end(F.col("line"))).alias("header"))
    h = copies.join(heads, list(COPY), "left").select(
        *COPY, F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("header")
    )
    return h.select(
        *COPY,
        "header",
        _required_ok(F.col("header")).alias("header_ok"),
        F.transform(F.array(*[F.lit(n) for n in EXPORT_NAMES]), lambda n: F.array_position(F.col("header"), n).cast("int"))
        .alias("positions"),
    )


def _required_ok(header: Column) -> Column:
    ok = F.lit(True)
    for name in REQUIRED_NAMES:
        ok = ok & F.array_contains(header, F.lit(name))
    return ok


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``header_ok``, ``count_ok`` and the export fields as text.

    ``header_ok`` says the copy's header has all required names, ``count_ok``
    that the line has as many fields as the header has names.  Each export
    field is the line's field under that header name, NULL when the column is
    absent or the field empty.
    """
    d = distinct_lines(lines).where(F.col("line_no") > 1)
    data = d.select(*LINE, split_csv_line(strip_line_end(F.col("line"))).alias("fields"))
    headers = copy_headers(lines).select(*COPY, "header_ok", "positions", F.size("header").alias("names"))
    j = data.join(F.broadcast(headers), list(COPY))
    values = F.transform(
        F.col("positions"),
        lambda p: F.when(p > 0, F.nullif(F.try_element_at(F.col("fields"), F.greatest(p, F.lit(1))), F.lit(""))),
    )
    return j.select(
        *LINE,
        "header_ok",
        (F.size("fields") == F.col("names")).alias("count_ok"),
        values.alias("_values"),
    ).select(
        *LINE, "header_ok", "count_ok",
        *[F.col("_values")[i].alias(field) for i, (_, field) in enumerate(EXPORT_COLUMNS)],
    )


def parse_delivery_files(lines: DataFrame) -> DataFrame:
    """One row of named text fields per well-formed data line of every copy."""
    s = split_lines(lines)
    return s.where(F.col("header_ok") & F.col("count_ok")).select(*LINE, *[c for _, c in EXPORT_COLUMNS])


def _rejection_reason() -> Column:
    required_missing = F.lit(False)
    for c in ("order_id", "product_id", "order_date", "ship_date", "customer_id", "sales"):
        required_missing = required_missing | is_missing(c)
    bad_date = parse_day_first_date("order_date").isNull() | parse_day_first_date("ship_date").isNull()
    return (
        F.when(~F.col("header_ok"), F.lit("missing_column"))
        .when(~F.col("count_ok"), F.lit("field_count"))
        .when(required_missing, F.lit("missing_value"))
        .when(bad_date, F.lit("bad_date"))
        .when(parse_amount("sales").isNull(), F.lit("bad_amount"))
        .when(amount_is_negative("sales"), F.lit("negative_amount"))
    )


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its text fields and rejection reason (NULL when valid)."""
    return split_lines(lines).withColumn("reason", _rejection_reason())


def quarantine_delivery_lines(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Rejected data lines with the first reason that applies.

    ``classified`` are the classified lines of ``lines``, if they are kept already.
    """
    c = classified_lines(lines) if classified is None else classified
    return c.where(F.col("reason").isNotNull()).select(*LINE, "reason")


def valid_lines(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Loadable lines, typed like the clean export (postal code still text); ``classified`` as in ``quarantine_delivery_lines``."""
    c = (classified_lines(lines) if classified is None else classified).where(F.col("reason").isNull())
    typed = []
    for _, field in EXPORT_COLUMNS:
        if field == "row_id":
            continue
        if field in ("order_date", "ship_date"):
            typed.append(parse_day_first_date(field).alias(field))
        elif field == "sales":
            typed.append(parse_amount(field).alias(field))
        else:
            typed.append(clean_text(field).alias(field))
    return c.select(*LINE, *typed)


def delivery_header_report(lines: DataFrame) -> DataFrame:
    """Per copy: export columns missing, unknown columns added, order drift, required present."""
    known = F.array(*[F.lit(n) for n in EXPORT_NAMES])
    h = copy_headers(lines)
    present_in_header_order = F.filter(F.col("header"), lambda x: F.array_contains(known, x))
    present_in_export_order = F.filter(known, lambda x: F.array_contains(F.col("header"), x))
    return h.select(
        *COPY,
        F.filter(known, lambda x: ~F.array_contains(F.col("header"), x)).alias("missing"),
        F.filter(F.col("header"), lambda x: ~F.array_contains(known, x)).alias("extra"),
        (present_in_header_order != present_in_export_order).alias("reordered"),
        _required_ok(F.col("header")).alias("required_ok"),
    )


def copy_arrivals(lines: DataFrame) -> DataFrame:
    """One row per copy, flagged ``resent`` when the file arrived before.

    The window runs over copies (one row per file arrival), not lines.
    """
    copies = lines.select(*COPY).distinct()
    first = F.min("received_at").over(Window.partitionBy("file_name"))
    return copies.select(*COPY, (F.col("received_at") > first).alias("resent"))


def delivery_file_audit(lines: DataFrame) -> DataFrame:
    """Per copy: data lines, accepted and rejected lines, re-send flag, distinct pairs."""
    c = classified_lines(lines)
    per = c.groupBy(*COPY).agg(
        F.count(F.lit(1)).cast("bigint").alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.struct(*KEY))).cast("bigint").alias("pairs"),
    )
    return copy_arrivals(lines).join(per, list(COPY), "left").select(
        *COPY,
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("rejected", F.lit(0))).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "resent",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
    )


def late_line_report(lines: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Valid lines received more than ``max_lag`` days after their order date (UTC)."""
    v = valid_lines(lines)
    received = utc_date(F.col("received_at"))
    out = v.select(
        *LINE, "order_id", "product_id", "order_date", received.alias("received_date"),
        F.datediff(received, F.col("order_date")).cast("int").alias("days_late"),
    )
    return out.where(F.col("days_late") > max_lag)


def delivery_lag_profile(lines: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Per copy: valid lines and the spread of days between order date and arrival (UTC).

    ``late_lines`` counts lines more than ``max_lag`` days old on arrival, so
    a rise shows files carrying ever older orders.
    """
    v = valid_lines(lines)
    lag = F.datediff(utc_date(F.col("received_at")), F.col("order_date"))
    return v.groupBy(*COPY).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min(lag).cast("int").alias("min_lag_days"),
        F.avg(lag).cast("double").alias("avg_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(lag > max_lag).cast("bigint").alias("late_lines"),
    )


def applied_copies(lines: DataFrame) -> DataFrame:
    """The copies a merge applies: the first arrival of each file name."""
    return copy_arrivals(lines).where(~F.col("resent")).select(*COPY)


def delivered_versions(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Every version of an order-product pair that an applied copy carries.

    Within a copy, valid lines are merged per pair as the load merges the
    export (amounts summed, first non-missing attribute by line number).  All
    versions of a pair are in one task, so comparing them needs no shuffle.
    ``classified`` as in ``quarantine_delivery_lines``.
    """
    v = valid_lines(lines, classified).join(F.broadcast(applied_copies(lines)), list(COPY), "left_semi")
    return merge_duplicates(dealt(v, *KEY), keys=(*COPY, *KEY), order_col="line_no")


def delivered_pairs(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Per order-product pair, the merged row of the last applied copy that carries it.

    Across copies, the copy latest in (received_at, file_name) wins.
    ``classified`` as in ``quarantine_delivery_lines``.
    """
    winner = delivered_versions(lines, classified).groupBy(*KEY).agg(
        F.max_by(
            F.struct(*COPY, *[c for c in RAW_SALES_COLUMNS if c not in KEY]),
            F.struct("received_at", "file_name"),
        ).alias("w")
    )
    return winner.select(*KEY, "w.*")


def upsert_deliveries(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """raw_sales after the deliveries: delivered pairs replace or join the clean lines."""
    new = delivered_pairs(lines)
    kept = raw.join(new.select(*KEY), list(KEY), "left_anti")
    return kept.select(*RAW_SALES_COLUMNS).unionByName(new.select(*RAW_SALES_COLUMNS))


def upsert_change_log(raw: DataFrame, lines: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Pairs the deliveries inserted or changed, with old and new amount and the writing copy.

    Only delivered pairs are compared with the clean lines; a pair rewritten
    with identical values (NULLs equal) is not a change.  ``pairs`` are the
    delivered pairs of ``lines``, if they are stored already.
    """
    new = delivered_pairs(lines) if pairs is None else pairs
    old = split_members(raw, new, KEY)[0].select(
        *[F.col(c).alias(f"old_{c}") if c not in KEY else F.col(c) for c in RAW_SALES_COLUMNS],
        F.lit(True).alias("_present"),
    )
    j = new.join(old, list(KEY), "left")
    same = F.lit(True)
    for c in RAW_SALES_COLUMNS:
        if c in KEY:
            continue
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = F.when(F.col("_present").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    return j.select(
        *KEY,
        change.alias("change"),
        F.col("old_sales").alias("old_sales"),
        F.col("sales").alias("new_sales"),
        "file_name",
        "received_at",
    ).where(F.col("change").isNotNull())


def changed_days(raw: DataFrame, lines: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Order dates whose lines the deliveries touch: old and new dates of delivered pairs (``pairs``, if stored already)."""
    new = delivered_pairs(lines) if pairs is None else pairs
    old_days = split_members(raw, new, KEY)[0].join(new.select(*KEY), list(KEY), "left_semi").select(F.col("order_date"))
    return old_days.unionByName(new.select("order_date")).distinct()
