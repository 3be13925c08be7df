"""Stored forecast runs: the published forecast, its report view and scoring.

Stored runs are small next to the order lines (about 90 rows per run), but
every operator here is still a join or a grouped aggregate, so nothing
depends on the number of runs fitting one machine.  Runs are matched to
actual revenue by equi-joins on the date; no operator pairs every run with
every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_KEY = ("run_id", "ds")


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Each stored (run, day) once; rows sharing run_id and ds are copies."""
    return runs.dropDuplicates(list(RUN_KEY))


def stored_forecast(runs: DataFrame) -> DataFrame:
    """The run with the latest run_date (ties: highest run_id), one row per day."""
    latest = runs.agg(F.max_by("run_id", F.struct("run_date", "run_id")).alias("run_id"))
    return (
        distinct_runs(runs)
        .join(F.broadcast(latest), "run_id")
        .select("ds", "yhat", "yhat_lower", "yhat_upper")
    )


def actual_vs_forecast(kpi: DataFrame, forecast: DataFrame) -> DataFrame:
    """Daily actual revenue and forecast on one timeline (full outer join on the date)."""
    a = kpi.select(F.col("order_date").cast("date").alias("ds"), F.col("total_revenue").alias("actual_revenue"))
    f = forecast.select(
        F.col("ds").cast("date").alias("ds"), F.col("yhat").alias("forecast"), "yhat_lower", "yhat_upper"
    )
    return a.join(f, "ds", "full").select(
        "ds", F.col("actual_revenue").cast("decimal(28,4)"), "forecast", "yhat_lower", "yhat_upper"
    )


def forecast_range(runs: DataFrame) -> DataFrame:
    """Per run: run date, first and last forecast day, distinct days."""
    return runs.groupBy("run_id").agg(
        F.min("run_date").alias("run_date"),
        F.min("ds").alias("forecast_start"),
        F.max("ds").alias("forecast_end"),
        F.count_distinct("ds").cast("bigint").alias("days"),
    )


def check_forecast_bounds(runs: DataFrame) -> DataFrame:
    """Per run: rows outside their bounds, negative forecasts and NULL values."""
    r = distinct_runs(runs)
    g = r.groupBy("run_id").agg(
        F.count_if((F.col("yhat") < F.col("yhat_lower")) | (F.col("yhat") > F.col("yhat_upper"))).cast("bigint").alias(
            "outside_bounds"
        ),
        F.count_if(F.col("yhat") < 0).cast("bigint").alias("negative"),
        F.count_if(F.col("yhat").isNull() | F.col("yhat_lower").isNull() | F.col("yhat_upper").isNull())
        .cast("bigint")
        .alias("null_values"),
    )
    return g.withColumn(
        "passed", (F.col("outside_bounds") == 0) & (F.col("negative") == 0) & (F.col("null_values") == 0)
    )


def _scored(runs: DataFrame, kpi: DataFrame) -> DataFrame:
    actual = kpi.select(F.col("order_date").alias("ds"), F.col("total_revenue").cast("double").alias("actual"))
    return distinct_runs(runs).where(F.col("yhat").isNotNull()).join(actual, "ds")


def _covered() -> Column:
    inside = (F.col("yhat_lower") <= F.col("actual")) & (F.col("actual") <= F.col("yhat_upper"))
    return F.when(F.coalesce(inside, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def forecast_backtest(runs: DataFrame, kpi: DataFrame) -> DataFrame:
    """Per run: days with actuals, mean absolute error, bias, MAPE and band coverage."""
    err = F.col("actual") - F.col("yhat")
    return _scored(runs, kpi).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(-err).alias("bias"),
        F.avg(F.when(F.col("actual") > 0, F.abs(err) / F.col("actual"))).alias("mape"),
        F.avg(_covered()).alias("coverage"),
    )


def forecast_horizon_accuracy(runs: DataFrame, kpi: DataFrame) -> DataFrame:
    """Error and coverage by days ahead (ds - run_date), pooled over runs."""
    return (
        _scored(runs, kpi)
        .groupBy(F.datediff("ds", "run_date").cast("int").alias("horizon"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("pairs"),
            F.avg(F.abs(F.col("actual") - F.col("yhat"))).alias("mae"),
            F.avg(_covered()).alias("coverage"),
        )
    )


def forecast_anomaly_days(runs: DataFrame, kpi: DataFrame) -> DataFrame:
    """Days whose actual revenue fell outside the band of the governing run.

    The governing run of day d is the latest run made on or before d (ties:
    highest run_id) that forecast d with both bounds.  Candidate runs are
    found by an equi-join on the day, so each day meets only the runs that
    forecast it.
    """
    cand = distinct_runs(runs).where(
        F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull() & (F.col("run_date") <= F.col("ds"))
    )
    gov = cand.groupBy("ds").agg(
        F.max_by(F.struct("run_id", "yhat", "yhat_lower", "yhat_upper"), F.struct("run_date", "run_id")).alias("g")
    )
    actual = kpi.select(F.col("order_date").alias("ds"), F.col("total_revenue").alias("actual_revenue"))
    j = actual.join(gov, "ds").select(
        "ds", F.col("g.run_id").alias("run_id"), "actual_revenue",
        F.col("g.yhat").alias("yhat"), F.col("g.yhat_lower").alias("yhat_lower"), F.col("g.yhat_upper").alias("yhat_upper"),
    )
    a = F.col("actual_revenue").cast("double")
    direction = F.when(a < F.col("yhat_lower"), F.lit("below")).when(a > F.col("yhat_upper"), F.lit("above"))
    return j.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        "ds", "run_id", F.col("actual_revenue").cast("decimal(28,4)"), "yhat", "yhat_lower", "yhat_upper", "direction"
    )
