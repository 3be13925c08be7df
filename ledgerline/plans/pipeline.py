"""Warehouse jobs: the daily run and its stages, writing catalog tables.

Stages run in a fixed order, each reading what the previous one wrote, so
later stages never re-parse the export:

1. load: clean the export into ``raw_sales`` (nothing is written on failure);
2. rebuild: ``dim_customer``, ``dim_product``, ``fact_sales``, then
   ``kpi_daily`` and ``cohort_analysis`` from the stored fact table;
3. forecast: refit on ``kpi_daily`` and swap the rows of ``forecast_revenue``
   (its schema and dependent views survive); skipped when there is no usable
   series, keeping the old forecast;
4. view: ``actual_vs_forecast`` over the stored KPIs and forecast;
5. checks: the quality report (strict mode fails the run after reporting);
6. final check: the report view must have rows.

A failure stops the run and rolls nothing back.  Every stage replaces whole
tables, so rerunning after a stop yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, deliveries, domain_repair, forecast, forecast_runs, quality, star, withdrawals
from ledgerline.functions.parsing import month_start
from ledgerline.operators.repeats import dealt, split_members
from ledgerline.schemas import FORECAST_SCHEMA, KEY, KPI_COLUMNS, RAW_SALES_COLUMNS
from ledgerline.session import fresh_dir
from ledgerline.sources.files import read_delivery_lines, read_domain_values, read_forecast_runs, read_order_lines, read_orders_csv
from ledgerline.sources.warehouse import Warehouse

DERIVED_TABLES = ("dim_customer", "dim_product", "fact_sales", "kpi_daily", "cohort_analysis")
REPORT_VIEW = "actual_vs_forecast"

# One row per day that has revenue, a forecast or both.
REPORT_VIEW_SQL = """
WITH actual AS (SELECT order_date AS ds, total_revenue AS actual_revenue FROM {db}.kpi_daily),
     expected AS (SELECT ds, yhat AS forecast, yhat_lower, yhat_upper FROM {db}.forecast_revenue)
SELECT ds, actual_revenue, forecast, yhat_lower, yhat_upper FROM actual FULL JOIN expected USING (ds)
"""


class PipelineError(RuntimeError):
    """A stage refused to continue."""


RAW_PARTITION = "order_month"
APPLIED, UNFINISHED, WITHDRAWN = "delivery_files", "delivery_unfinished", "delivery_withdrawn"
PAIRS, REPLACED = "delivery_pairs", "delivery_replaced"
COPIES_SCHEMA = "file_name string, received_at timestamp"


def stored_raw_rows(df: DataFrame) -> DataFrame:
    """Clean lines in the stored layout: the 17 columns plus the order month they are partitioned by."""
    return df.select(*RAW_SALES_COLUMNS, month_start("order_date").alias(RAW_PARTITION))


def read_raw_sales(wh: Warehouse) -> DataFrame:
    """The stored clean lines with the 17 raw_sales columns."""
    return wh.read("raw_sales").select(*RAW_SALES_COLUMNS)


def load_raw_sales(wh: Warehouse, order_lines: DataFrame) -> None:
    """Clean the export and replace ``raw_sales``; raises before writing on bad input.

    The table is partitioned by order month, so later merges of delivered
    files rewrite only the months they touch.  Merged lines come in many small
    shares of all months, so they are put together by month; the others, nearly
    all lines, are written by the tasks that read them.
    """
    merged, single = map(stored_raw_rows, cleaning.clean_parts(order_lines))
    wh.replace(merged.hint("rebalance", RAW_PARTITION).unionByName(single), "raw_sales", partition_by=[RAW_PARTITION])


def repair_sales(wh: Warehouse, allowed: DataFrame) -> None:
    """Write ``raw_sales`` with repaired segments and regions to ``repaired_sales``."""
    wh.replace(domain_repair.repair_domains(read_raw_sales(wh), allowed), "repaired_sales")


def land_export(wh: Warehouse, order_lines: DataFrame, table: str = "landing_sales") -> int:
    """Recreate the typed landing table and fill it with every export row, typed."""
    wh.create_landing_table(table)
    cleaning.typed_rows(order_lines).write.insertInto(wh.name(table), overwrite=True)
    return wh.row_count(table)


def refresh_warehouse(wh: Warehouse) -> DataFrame:
    """Rebuild the five derived tables from ``raw_sales`` in dependency order."""
    raw = read_raw_sales(wh)
    wh.replace(star.dim_customer(raw), "dim_customer")
    wh.replace(star.dim_product(raw), "dim_product")
    wh.replace(star.fact_sales(raw), "fact_sales")
    fact = wh.read("fact_sales")
    _replace_kpi_daily(wh, fact)
    wh.replace(star.cohort_analysis(fact), "cohort_analysis")
    return table_counts(wh, DERIVED_TABLES, "table_name")


def _replace_kpi_daily(wh: Warehouse, fact: DataFrame) -> None:
    wh.replace(stored_kpi_rows(star.kpi_daily(fact)), "kpi_daily", partition_by=[RAW_PARTITION])


def rebuild_kpi_daily(wh: Warehouse) -> None:
    """Rebuild only the daily KPIs from ``raw_sales``."""
    _replace_kpi_daily(wh, star.fact_lines(read_raw_sales(wh), merged=True))


def seed_forecast(wh: Warehouse, runs: DataFrame) -> None:
    """Create ``forecast_revenue`` from the latest stored run if it does not exist yet."""
    if not wh.exists("forecast_revenue"):
        wh.refresh(forecast_runs.stored_forecast(runs), "forecast_revenue", FORECAST_SCHEMA)


def refresh_forecast(wh: Warehouse, horizon: int = forecast.HORIZON) -> bool:
    """Refit and swap the forecast rows; False (old forecast kept) without a usable series."""
    series = forecast.prepare_series(read_kpi_daily(wh))
    if series.limit(2).count() < 2:
        return False
    predicted = forecast.predict(forecast.fit_forecast(series), horizon)
    wh.refresh(predicted, "forecast_revenue", FORECAST_SCHEMA)
    return True


def publish_report_view(wh: Warehouse) -> None:
    """Create or replace the ``actual_vs_forecast`` view over the stored KPIs and forecast."""
    wh.publish_view(REPORT_VIEW, REPORT_VIEW_SQL)


def run_checks(wh: Warehouse, allowed: DataFrame, strict: bool = False) -> DataFrame:
    """The quality report over the stored tables, stored as ``quality_report``."""
    report = quality.quality_report(
        read_raw_sales(wh), read_kpi_daily(wh), wh.read("cohort_analysis"), wh.read("dim_customer"),
        wh.read("forecast_revenue"), allowed, strict=False,
    )
    wh.replace(report, "quality_report")
    stored = wh.read("quality_report")
    if strict:
        failed = [(r["check_name"], r["violations"]) for r in stored.where(~F.col("passed")).collect()]
        if failed:
            raise quality.QualityError("failed checks: " + ", ".join(f"{n} ({v})" for n, v in failed))
    return stored


def store_quality_history(wh: Warehouse, report: DataFrame) -> DataFrame:
    """Keep each run's checks under its run date; a repeated run replaces its own report only."""
    columns = ["check_name", "violations", "passed", "failing_since", "run_date"]
    wh.overwrite_partitions(report.select(*columns), "quality_history", "run_date")
    return wh.read("quality_history").select("run_date", *columns[:-1])


def check_report_not_empty(wh: Warehouse) -> int:
    """The final check of the daily run: the report view must have rows."""
    n = wh.row_count(REPORT_VIEW)
    if n == 0:
        raise PipelineError(f"{REPORT_VIEW} is empty; the report has nothing to show")
    return n


def table_counts(wh: Warehouse, names, label: str = "relation") -> DataFrame:
    """One labelled row count per stored table or view."""
    return quality.row_count_report([(n, wh.read(n)) for n in names], label=label, count_col="row_count")


def daily_refresh(wh: Warehouse, order_lines: DataFrame, runs: DataFrame, allowed: DataFrame,
                  strict: bool = False) -> DataFrame:
    """The whole daily run; returns the row count of every relation written."""
    load_raw_sales(wh, order_lines)
    refresh_warehouse(wh)
    seed_forecast(wh, runs)
    refresh_forecast(wh)
    publish_report_view(wh)
    run_checks(wh, allowed, strict)
    check_report_not_empty(wh)
    return table_counts(wh, ("raw_sales", *DERIVED_TABLES, "forecast_revenue", REPORT_VIEW))


def daily_run_from_files(wh: Warehouse, export_path: str, lines: DataFrame, allowed: DataFrame, strict: bool = False) -> DataFrame:
    """The whole daily run from the shop's files: the CSV export and the files delivered since.

    Deliveries are merged into the freshly loaded table, all of them, so a
    rerun on the same files gives the same tables.  Returns the report view.
    """
    load_raw_sales(wh, read_orders_csv(wh.spark, export_path, multi_line=True))
    for table in (APPLIED, UNFINISHED):
        wh.replace(wh.spark.createDataFrame([], COPIES_SCHEMA), table)
    apply_deliveries(wh, lines)
    refresh_warehouse(wh)
    if not wh.exists("forecast_revenue"):
        wh.refresh(wh.spark.createDataFrame([], FORECAST_SCHEMA), "forecast_revenue", FORECAST_SCHEMA)
    refresh_forecast(wh)
    publish_report_view(wh)
    run_checks(wh, allowed, strict)
    check_report_not_empty(wh)
    return wh.read(REPORT_VIEW)


def apply_deliveries(wh: Warehouse, lines: DataFrame, refresh_kpi: bool = False) -> DataFrame:
    """Merge delivered files into ``raw_sales`` in place, once per file name.

    Copies whose file name is already recorded in ``delivery_files``, or was
    withdrawn, are skipped; rejected lines go to ``delivery_quarantine`` (one partition per
    copy, so a rerun rewrites rather than repeats them); the change log of
    this run goes to ``delivery_changes``.  With ``refresh_kpi`` the stored
    ``kpi_daily`` is then updated for the changed days only.  Rerunning
    applies nothing new.

    The files are parsed once.  What they bring is stored in ``delivery_pairs``,
    and the rows that it may replace are looked up once, into
    ``delivery_replaced``.  What changes is stored before the merge, with the
    copies it is for.  A run that stopped during the merge is finished from
    there, so its log and its changed days stay whole.
    """
    if wh.exists(UNFINISHED) and not wh.read(UNFINISHED).isEmpty():
        _finish_merge(wh, refresh_kpi)
    todo = deliveries.applied_copies(lines)
    for done in (APPLIED, WITHDRAWN):
        if wh.exists(done):
            todo = todo.join(wh.read(done), "file_name", "left_anti")
    wh.replace(todo, f"{UNFINISHED}_next")
    todo = wh.read(f"{UNFINISHED}_next")
    if todo.isEmpty():
        return read_raw_sales(wh)
    mine = lines.join(todo, list(deliveries.COPY), "left_semi")
    classified = deliveries.classified_lines(mine).cache()  # parsed once for the rejected lines and the merge
    try:
        rejected = deliveries.quarantine_delivery_lines(mine, classified).select("line_no", "reason", *deliveries.COPY)
        wh.overwrite_partitions(dealt(rejected, *deliveries.COPY), "delivery_quarantine", deliveries.COPY)  # a file per copy
        wh.replace(deliveries.delivered_pairs(mine, classified), PAIRS)
    finally:
        classified.unpersist()
    wh.replace(split_members(wh.read("raw_sales"), wh.read(PAIRS), KEY)[0], REPLACED)
    before = wh.read(REPLACED)
    wh.replace(deliveries.upsert_change_log(before, mine, wh.read(PAIRS)), "delivery_changes")
    wh.replace(deliveries.changed_days(before, mine, wh.read(PAIRS)), "delivery_days")
    wh.replace(todo, UNFINISHED)
    _finish_merge(wh, refresh_kpi, before)
    return read_raw_sales(wh)


def _finish_merge(wh: Warehouse, refresh_kpi: bool, before: DataFrame | None = None) -> None:
    """Merge the copies in ``delivery_unfinished`` and record them.

    ``before`` are the rows they may replace.  A run that finishes another's
    merge looks them up anew, since ``raw_sales`` may have changed meanwhile.
    """
    todo = wh.read(UNFINISHED)
    wh.upsert(stored_raw_rows(wh.read(PAIRS)), "raw_sales", KEY, perhaps=before)
    if refresh_kpi:
        refresh_kpi_days(wh, wh.read("delivery_days"))
    wh.append(todo, APPLIED)
    wh.replace(todo.limit(0), UNFINISHED)


def withdraw_delivery(wh: Warehouse, order_lines: DataFrame, lines: DataFrame, file_name: str) -> DataFrame:
    """Take a delivered file back from ``raw_sales``, re-sent copies included, and rebuild the derived tables.

    Lines that the file brought go; lines that it replaced get the version
    that the other merged files or the export give them.  The name is recorded
    in ``delivery_withdrawn`` first, so no later merge brings the file back,
    and a withdrawal that stopped is finished by repeating it.  Repeating a
    finished one changes nothing.  Returns the row counts of the derived tables.
    """
    if wh.exists(UNFINISHED) and not wh.read(UNFINISHED).isEmpty():
        _finish_merge(wh, refresh_kpi=False)
    if not wh.exists(WITHDRAWN) or wh.read(WITHDRAWN).where(F.col("file_name") == file_name).isEmpty():
        wh.append(wh.spark.createDataFrame([(file_name,)], "file_name string"), WITHDRAWN)
    remaining = lines.join(wh.read(WITHDRAWN), "file_name", "left_anti")
    if wh.exists(APPLIED):
        remaining = remaining.join(wh.read(APPLIED), "file_name", "left_semi")
    else:
        remaining = remaining.limit(0)
    wh.replace(withdrawals.pairs_of_file(lines, file_name), "withdrawal_pairs")
    pairs = wh.read("withdrawal_pairs")
    wh.replace(withdrawals.lines_without(cleaning.clean_orders(order_lines, check="lazy"), remaining, pairs), "withdrawal_lines")
    wh.upsert(stored_raw_rows(wh.read("withdrawal_lines")), "raw_sales", KEY, touched=pairs)
    return refresh_warehouse(wh)


def refresh_kpi_days(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Bring the stored ``kpi_daily`` up to date for the order dates in ``days``.

    ``days`` is calendar-sized (one row per changed order date).  Facts of
    those days are read from the months of ``raw_sales`` that hold them
    (partition pruning), re-aggregated, and written with the untouched days
    of the same months over those months' partitions; a day that lost all its
    lines disappears.  The result equals a full rebuild.
    """
    days = days.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    months = sorted({str(r[0]) for r in days.select(month_start("order_date")).distinct().collect()})
    if not months:
        return read_kpi_daily(wh)
    in_months = F.col(RAW_PARTITION).isin([F.lit(m).cast("date") for m in months])
    facts = star.fact_lines(wh.read("raw_sales").where(in_months).select(*RAW_SALES_COLUMNS), merged=True)
    fresh = star.kpi_daily(facts.join(days, "order_date", "left_semi"))
    untouched = wh.read("kpi_daily").where(in_months).join(days, "order_date", "left_anti").select(*KPI_COLUMNS)
    wh.upsert_partitions(stored_kpi_rows(untouched.unionByName(fresh)), "kpi_daily", RAW_PARTITION, months)
    return read_kpi_daily(wh)


def stored_kpi_rows(kpi: DataFrame) -> DataFrame:
    """Daily KPIs in the stored layout, partitioned by order month."""
    return kpi.select(*KPI_COLUMNS, month_start("order_date").alias(RAW_PARTITION))


def read_kpi_daily(wh: Warehouse) -> DataFrame:
    """The stored daily KPIs with their five columns."""
    return wh.read("kpi_daily").select(*KPI_COLUMNS)


# Queries of (spark, data_dir) that run a job into a fresh warehouse -----------

def fresh_warehouse(spark: SparkSession, prefix: str) -> Warehouse:
    """A new catalog database in a new folder under the shared checkpoint folder."""
    location = fresh_dir(spark, prefix)
    return Warehouse(spark, prefix.replace("-", "_") + "_" + location.rsplit("-", 1)[-1][:12], location)


def refresh_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, rebuild the five derived tables, report their row counts."""
    wh = fresh_warehouse(spark, "warehouse")
    load_raw_sales(wh, read_order_lines(spark, data_dir))
    return refresh_warehouse(wh)


def daily_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run into a fresh warehouse; row counts of every relation written."""
    wh = fresh_warehouse(spark, "daily")
    return daily_refresh(
        wh, read_order_lines(spark, data_dir), read_forecast_runs(spark, data_dir), read_domain_values(spark, data_dir)
    )


def apply_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then merge the delivered files into ``raw_sales`` in place."""
    wh = fresh_warehouse(spark, "deliveries")
    load_raw_sales(wh, read_order_lines(spark, data_dir))
    return apply_deliveries(wh, read_delivery_lines(spark, data_dir))
