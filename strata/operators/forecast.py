"""Demand forecasts by exponential smoothing with a season of one week."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = 7
#: Days from which a series gets its first level, and how far each error moves level and weekday.
START_DAYS, STEP = 28, 0.1
#: Series are smoothed side by side in tables of at most this many days altogether.
CELLS = 2_000_000

SCHEMA = "days bigint, next_week double, forecast_mse double, repeat_mse double"


def smooth(demand: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Forecast many series at once: ``demand[i, t]`` on day t, for series that start on day ``first[i]``."""
    n, last = demand.shape
    days = last - first
    begin = np.arange(last)[None, :] - first[:, None]  # each series' own count of days
    early = (begin >= 0) & (begin < START_DAYS)
    level = (demand * early).sum(axis=1) / early.sum(axis=1)
    season, errors, repeats = np.zeros((n, SEASON)), np.zeros(n), np.zeros(n)
    for t in range(START_DAYS, last):
        live = begin[:, t] >= START_DAYS
        error = (demand[:, t] - level - season[:, t % SEASON]) * live
        errors += error**2
        repeats += ((demand[:, t] - demand[:, t - SEASON]) * live) ** 2
        level = level + STEP * error
        season[:, t % SEASON] += STEP * error
    tested = np.where(days > START_DAYS, days - START_DAYS, np.nan)
    return {"days": days, "next_week": SEASON * level + season.sum(axis=1), "forecast_mse": errors / tested, "repeat_mse": repeats / tested}


def forecast_demand(sales: DataFrame, key: str, date: str, quantity: str) -> DataFrame:
    """``key, days, next_week, forecast_mse, repeat_mse``: next week's demand, and how well the method did.

    A series runs from its first date to the last date of all; days without rows have no demand, and
    null quantities count as none. The level starts as the mean of the first START_DAYS days. On each
    later day the forecast is the level and the weekday's deviation, and both move by STEP times its
    error. ``forecast_mse`` is the mean squared error on these days, ``repeat_mse`` that of repeating
    the demand of a week before; both are null without such days. Rows without a date are left out.

    Rows are added up by day before they meet, so a series is at most one number per day.
    """
    daily = sales.where(F.col(date).isNotNull()).groupBy(F.col(key).alias("key"), F.unix_date(date).alias("day"))
    daily = daily.agg(F.coalesce(F.sum(quantity), F.lit(0)).cast("double").alias("demand"))
    series = daily.groupBy("key").agg(F.collect_list("day").alias("day"), F.collect_list("demand").alias("demand"))
    ends = sales.agg(F.unix_date(F.min(date)).alias("first"), F.unix_date(F.max(date)).alias("last")).first()
    kind = sales.schema[key].dataType.simpleString()
    if ends["last"] is None:
        return sales.sparkSession.createDataFrame([], f"{key} {kind}, {SCHEMA}")
    begin, length = ends["first"], ends["last"] - ends["first"] + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, max(1, CELLS // length)):
                batch = whole.slice(at, max(1, CELLS // length))
                lists, demand = batch.column("day"), np.zeros((batch.num_rows, length))
                row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
                day = lists.flatten().to_numpy() - begin
                demand[row, day] = batch.column("demand").flatten().to_numpy()
                first = np.full(batch.num_rows, length)
                np.minimum.at(first, row, day)
                out = smooth(demand, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), *(pa.array(c, from_pandas=True) for c in out.values())], ["key", *out]
                )

    return series.mapInArrow(work, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key)
