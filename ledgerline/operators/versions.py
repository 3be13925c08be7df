"""What was known when: versions of delivered order lines, and the reports that follow from them.

Delivered files replace order lines.  The version log keeps every version with
the dates between which it was the known one, so any day's state is the bulk
export plus the changes up to that day.  Reports of past days are running sums
of these changes; no day's tables are rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import utc_date
from ledgerline.operators.deliveries import delivered_versions, distinct_lines
from ledgerline.operators.forecast_runs import distinct_runs
from ledgerline.operators.quality import CHECK_ORDER
from ledgerline.schemas import KEY, RAW_SALES_COLUMNS

VALUES = tuple(c for c in RAW_SALES_COLUMNS if c not in KEY)


def version_log(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each order-product pair that deliveries touch.

    ``known_from`` is the (UTC) date on which a version arrived, NULL for the
    bulk export's; ``known_to`` is the date on which the next one replaced it,
    NULL for the last.  Of several files received on one date, the one that a
    merge applies last counts.
    """
    arrived = delivered_versions(lines).groupBy(*KEY, utc_date(F.col("received_at")).alias("known_from")).agg(
        F.max_by(F.struct(*VALUES), F.struct("received_at", "file_name")).alias("line")
    )
    touched = arrived.select(*KEY).distinct()
    exported = raw.join(touched, list(KEY), "left_semi").select(*KEY, F.lit(None).cast("date").alias("known_from"), F.struct(*VALUES).alias("line"))
    order = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("known_from"))
    versions = arrived.unionByName(exported).withColumn("known_to", F.lead("known_from").over(order))
    return versions.select(*KEY, "known_from", "known_to", "line.*")


def changes(versions: DataFrame) -> DataFrame:
    """Each version twice at most: with ``sign`` 1 on the ``day`` it arrives, and -1 on the day it is replaced."""
    arrival = F.struct(F.col("known_from").alias("day"), F.lit(1).alias("sign"))
    end = F.struct(F.col("known_to").alias("day"), F.lit(-1).alias("sign"))
    return versions.select(*RAW_SALES_COLUMNS, F.inline(F.array(arrival, end))).where(F.col("day").isNotNull())


def running_totals(raw: DataFrame, changed: DataFrame, key: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """The sums of ``measures`` per key, at first (``day`` NULL) and after each day that changes them.

    Lines are summed per key and day first, so the running sums pass over at
    most one row per key and day.
    """
    first = raw.groupBy(*key).agg(*[F.sum(m).alias(name) for name, m in measures.items()]).withColumn("day", F.lit(None).cast("date"))
    later = changed.groupBy(*key, "day").agg(*[F.sum(m * F.col("sign")).alias(name) for name, m in measures.items()])
    so_far = Window.partitionBy(*key).orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return first.unionByName(later, allowMissingColumns=True).select(*key, "day", *[F.sum(name).over(so_far).alias(name) for name in measures])


def revenue_restatements(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Every change of an order date's revenue by delivered files: the amount before and after.

    A date without lines has no revenue (NULL).  Days on which lines changed
    but not their total have no row.
    """
    measures = {"revenue": F.col("sales"), "n": F.lit(1)}
    totals = running_totals(raw, changes(version_log(raw, lines)), ["order_date"], measures)
    revenue = F.when(F.col("n") > 0, F.col("revenue").cast("decimal(28,4)"))
    order = Window.partitionBy("order_date").orderBy(F.asc_nulls_first("day"))
    known = totals.select("order_date", "day", revenue.alias("new_revenue"))
    known = known.withColumn("old_revenue", F.lag("new_revenue").over(order)).where(F.col("day").isNotNull())
    return known.where(~F.col("old_revenue").eqNullSafe(F.col("new_revenue"))).select(
        "order_date", F.col("day").alias("received_date"), "old_revenue", "new_revenue"
    )


def _as_of(days: DataFrame, states: DataFrame) -> DataFrame:
    """For each day, the last of ``states`` (``day``, ``state``) up to it.  Both are calendar-sized."""
    marked = days.select("day", F.lit(None).cast(states.schema["state"].dataType).alias("state"), F.lit(True).alias("asked"))
    both = states.select("day", "state", F.lit(False).alias("asked")).unionByName(marked)
    so_far = Window.orderBy(F.asc_nulls_first("day"), "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("asked").select("day", "state")


def _periods(totals: DataFrame, key: Sequence[str]) -> DataFrame:
    """The periods in which a key has lines: from ``start`` (NULL: always) to before ``end`` (NULL: still)."""
    order = Window.partitionBy(*key).orderBy(F.asc_nulls_first("day"))
    return totals.withColumn("end", F.lead("day").over(order)).where("n > 0").select(*key, F.col("day").alias("start"), "end")


def _latest_order_dates(days: DataFrame, periods: DataFrame) -> DataFrame:
    """For each day, the latest order date that had lines then.  Expands order dates over days, both calendar-sized."""
    span = F.broadcast(days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")))
    start, end = F.greatest(F.coalesce("start", "lo"), F.col("lo")), F.coalesce(F.date_sub("end", 1), F.col("hi"))
    alive = periods.join(span).where(start <= end).select("order_date", F.explode(F.sequence(start, end)).alias("day"))
    return alive.groupBy("day").agg(F.max("order_date").alias("latest"))


def _unexpected_counts(raw: DataFrame, changed: DataFrame, allowed: DataFrame, column: str) -> DataFrame:
    """How many distinct values outside the allowed ones ``column`` has, at first and after each change."""
    totals = running_totals(raw, changed, [column], {"n": F.lit(1)})
    listed = allowed.where(F.col("domain") == column).select(F.col("value").alias(column))
    periods = _periods(totals, [column]).join(listed, column, "left_anti")
    steps = periods.select(F.inline(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step"), F.lit(True).alias("real")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("step"), F.col("end").isNotNull().alias("real")),
    ))).where("real")
    per_day = steps.groupBy("day").agg(F.sum("step").alias("step"))
    so_far = Window.orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", F.struct(F.sum("step").over(so_far).alias("n")).alias("state"))


def _run_states(runs: DataFrame) -> DataFrame:
    """What the checks need to know of each day's newest stored forecast."""
    columns = ("ds", "yhat", "yhat_lower", "yhat_upper")
    missing = F.greatest(*[F.col(c).isNull() for c in columns])
    outside = (F.col("yhat") < F.col("yhat_lower")) | (F.col("yhat") > F.col("yhat_upper")) | (F.col("yhat") < 0)
    per_run = distinct_runs(runs).groupBy("run_date", "run_id").agg(
        F.min("ds").alias("first"), F.max("ds").alias("last"), F.count_if(missing).alias("missing"), F.count_if(outside).alias("outside")
    )
    return per_run.groupBy(F.col("run_date").alias("day")).agg(F.max_by(F.struct("first", "last", "missing", "outside"), "run_id").alias("state"))


def quality_report_history(raw: DataFrame, lines: DataFrame, runs: DataFrame, allowed: DataFrame) -> DataFrame:
    """The seventeen checks as every daily run would have reported them.

    There is one run per calendar day (UTC) from the first received file to
    the last.  Each sees the files and forecasts up to its day, so later ones
    never change it.  ``failing_since`` is the first day of the unbroken series
    of failures that a failed check is in.  A check of an empty table fails,
    but for the two that look at column names only.
    """
    received = utc_date(F.col("received_at"))
    span = distinct_lines(lines).agg(F.min(received).alias("lo"), F.max(received).alias("hi")).where("lo IS NOT NULL")
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))

    changed = changes(version_log(raw, lines))
    one = {
        "n": F.lit(1),
        "order_ids": F.col("order_id").isNull().cast("int"),
        "negative": F.coalesce((F.col("sales") < 0).cast("int"), F.lit(0)),
        "dates": (F.col("order_date").isNull() | F.col("ship_date").isNull()).cast("int"),
        "undated": F.col("order_date").isNull().cast("int"),
        "revenue": F.col("sales"),
    }
    whole = raw.withColumn("all", F.lit(1)), changed.withColumn("all", F.lit(1))
    tables = running_totals(*whole, ["all"], one)
    tables = _as_of(days, tables.select("day", F.struct(*one).alias("state"))).select("day", F.col("state").alias("t"))

    per_date = running_totals(raw, changed, ["order_date"], {"n": F.lit(1), "revenue": F.col("sales")})
    latest = _latest_order_dates(days, _periods(per_date.where("order_date IS NOT NULL"), ["order_date"]))
    known = tables.join(latest, "day", "left").join(_as_of(days, _run_states(runs)).select("day", F.col("state").alias("f")), "day", "left")
    for column in ("segment", "region"):
        counts = _as_of(days, _unexpected_counts(raw, changed, allowed, column))
        known = known.join(counts.select("day", F.coalesce("state.n", F.lit(0)).alias(column)), "day", "left")

    filled, forecast = F.coalesce(F.col("t.n") > 0, F.lit(False)), F.col("f").isNotNull()

    def counted(there: Column, violations: Column | int) -> Column:
        return F.when(there, F.lit(violations) if isinstance(violations, int) else violations).otherwise(1).cast("bigint")

    def unless(condition: Column) -> Column:
        return F.when(F.coalesce(condition, F.lit(False)), 0).otherwise(1)

    violations = {
        "raw_not_empty": counted(filled, 0),
        "order_ids": counted(filled, F.col("t.order_ids")),
        "sales_non_negative": counted(filled, F.col("t.negative")),
        "dates_present": counted(filled, F.col("t.dates")),
        "unique_lines": counted(filled, 0),  # a merge leaves one version per pair
        "kpi_not_empty": counted(filled, 0),
        "kpi_no_nulls": counted(filled, F.least(F.col("t.undated"), F.lit(1))),
        "cohort_columns": F.lit(0).cast("bigint"),
        "retention_non_negative": counted(filled, 0),
        "forecast_columns": F.lit(0).cast("bigint"),
        "forecast_extends": counted(forecast, unless(F.col("f.last") > F.col("latest"))),
        "forecast_no_nulls": counted(forecast, F.col("f.missing")),
        "segments": counted(filled, F.col("segment")),
        "regions": counted(filled, F.col("region")),
        "revenue_reconciles": counted(filled, unless(F.col("t.revenue").isNotNull())),
        "forecast_starts_after": counted(forecast, unless(F.col("f.first") > F.col("latest"))),
        "forecast_bounds": counted(forecast, F.col("f.outside")),
    }
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), violations[name].alias("violations")) for name in CHECK_ORDER])
    report = known.select(F.col("day").alias("run_date"), F.inline(rows)).withColumn("passed", F.col("violations") == 0)
    per_check = Window.partitionBy("check_name").orderBy("run_date")
    last_pass = F.max(F.when(F.col("passed"), F.col("run_date"))).over(per_check)
    first_run = F.min("run_date").over(per_check)
    return report.withColumn("failing_since", F.when(~F.col("passed"), F.coalesce(F.date_add(last_pass, 1), first_run)))
