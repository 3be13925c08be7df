"""Customers over time: their attributes with validity periods, and their chance of ordering again."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import CUSTOMER_COLUMNS

ATTRIBUTES = CUSTOMER_COLUMNS[1:]
HISTORY_SCHEMA = "customer_id string, return_probability double, returned boolean"


def customer_history(raw: DataFrame) -> DataFrame:
    """One row per customer and unbroken period with the same name, segment and address.

    A missing value is no change: each attribute keeps its last known value.
    A day counts as its last line, by order and product number.  Every clean
    line falls into exactly one row by customer and order date, so joining the
    two keeps revenue as it is.

    Lines are first reduced to one row per customer and day, so the window
    over a customer's days never holds more rows than the calendar has days.
    """
    place = F.struct("order_id", "product_id")
    days = raw.groupBy("customer_id", "order_date").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in ATTRIBUTES]
    )
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select(
        "customer_id", "order_date", F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ATTRIBUTES]).alias("state")
    )
    starts = known.withColumn("before", F.lag("state").over(by_date)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "customer_id",
        F.col("order_date").alias("valid_from"),
        F.date_sub(F.lead("order_date").over(by_date), 1).alias("valid_to"),
        "state.*",
    )


def _habits(first: Column, last: Column, days: Column, on: Column) -> list[Column]:
    """What a customer's chance depends on: days with orders, age and days since the last order."""
    return [F.log1p(days), F.log(F.datediff(on, first) + 90), F.log(F.datediff(on, last) + 30)]


def _summary(on: Column, horizon: int) -> Column:
    """A customer's order days up to a date, and whether another follows within the horizon."""
    day = F.col("order_date")
    return F.struct(
        on.alias("on"),
        F.min(F.when(day <= on, day)).alias("first"),
        F.max(F.when(day <= on, day)).alias("last"),
        F.count_if(day <= on).alias("days"),
        (F.count_if((day > on) & (day <= F.date_add(on, horizon))) > 0).alias("returned"),
    )


def fit_returns(habits: np.ndarray, customers: np.ndarray, returned: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model of returning: a constant, then one weight per habit.

    Row i stands for ``customers[i]`` customers, of whom ``returned[i]`` came
    back.  The penalty keeps the weights finite when few customers are known.
    """
    x = np.column_stack([np.ones(len(habits)), habits])
    ridge = penalty * np.eye(x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (customers * chance - returned) + ridge @ weights
        bend = (x * (customers * chance * (1 - chance))[:, None]).T @ x + ridge
        weights -= np.linalg.solve(bend, slope)
    return weights


def customer_return_forecast(raw: DataFrame, horizon: int = 90, snapshots: int = 4) -> DataFrame:
    """Every customer's chance of ordering again within ``horizon`` days, and whether they did.

    The cutoff lies ``horizon`` days before the last order date.  The model
    learns from earlier snapshots, each ``horizon`` days before the next, whose
    outcomes were known at the cutoff; nothing later is read for it.  Customers
    are counted per combination of rounded habits, and only these counts, whose
    number doesn't grow with the customers, reach the driver for fitting.
    """
    last: dt.date | None = raw.agg(F.max("order_date")).first()[0]
    if last is None:
        return raw.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    cutoff = last - dt.timedelta(days=horizon)
    dates = [F.lit(cutoff - dt.timedelta(days=horizon * k)) for k in range(snapshots + 1)]
    customers = raw.select("customer_id", "order_date").distinct().groupBy("customer_id")
    now, *earlier = [f"s{k}" for k in range(snapshots + 1)]
    known = customers.agg(*[_summary(on, horizon).alias(name) for name, on in zip((now, *earlier), dates)])

    past = known.select(F.inline(F.array(*earlier))).where("days > 0")
    habits = _habits(F.col("first"), F.col("last"), F.col("days"), F.col("on"))
    rounded = [F.round(h, 1).alias(f"h{i}") for i, h in enumerate(habits)]
    cells = past.groupBy(*rounded).agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("back")).orderBy("h0", "h1", "h2")
    table = np.array([tuple(r) for r in cells.collect()], float).reshape(-1, len(rounded) + 2)
    constant, *weights = fit_returns(table[:, :-2], table[:, -2], table[:, -1]).tolist()

    score = F.lit(constant)
    for weight, habit in zip(weights, _habits(F.col("first"), F.col("last"), F.col("days"), F.col("on"))):
        score = score + F.lit(weight) * habit
    listed = known.select("customer_id", f"{now}.*").where("days > 0")
    return listed.select("customer_id", (1 / (1 + F.exp(-score))).alias("return_probability"), "returned")
