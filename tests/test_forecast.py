"""The output forecast: its arithmetic on made-up events, and its error on days held out."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from telemetry_rows import telemetry_df, write_tables

from linewatch import schemas as S
from linewatch.plans import forecast
from linewatch.sources import tables as T


def test_means_of_hours(spark, scratch):
    row = (1, "L1", "M", "2024-01-01 08:30:00", "1.00", 48, 0, 1)
    events = [row, row, (2, "L1", "M", "2024-01-02 07:00:00", "1.00", None, 0, None),
              (3, "L2", "M", "2024-01-02 07:59:59", "1.00", -24, 0, 1)]
    root = write_tables(spark, scratch, {"machine_telemetry": telemetry_df(spark, events)})
    got = {(r.line_id, r.hour_bucket.day, r.hour_bucket.hour): r.forecast_units
           for r in forecast.output_forecast(spark, root).collect()}
    assert len(got) == 48 and min(got.values()) == 0
    # 24 hours with 48 units: 2 an hour; 8 o'clock was seen once, as 48, this hour of the week never
    of_day = (48 + 10 * 2) / 11
    assert got["L1", 2, 8] == pytest.approx(of_day)
    assert got["L1", 3, 7] == pytest.approx(20 / 11)
    empty = write_tables(spark, f"{scratch}/none", {"machine_telemetry": spark.createDataFrame([], S.TELEMETRY)})
    assert forecast.output_forecast(spark, empty).count() == 0


def test_error_on_held_out_days(spark, data_dir, scratch):
    tel = T.telemetry(spark, os.path.join(data_dir, "sf0.01")).distinct()
    units = {(r.line_id, r.hour): r.units for r in tel.groupBy(
        "line_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.coalesce(F.sum("good_units"), F.lit(0)).alias("units")).collect()}
    first, last = min(h for _, h in units), max(h for _, h in units)
    cut = last.replace(hour=0) - dt.timedelta(days=1)
    assert cut - first > dt.timedelta(days=7)
    before = tel.where(F.col("timestamp") < F.lit(cut.isoformat(sep=" ")).cast("timestamp"))
    root = write_tables(spark, scratch, {"machine_telemetry": before})
    hours = (cut - first) // dt.timedelta(hours=1)
    mean = lambda line: sum(u for (name, h), u in units.items() if name == line and h < cut) / hours
    means = {line: mean(line) for line, _ in units}
    rows = forecast.output_forecast(spark, root).collect()
    assert len(rows) == 24 * len(means)
    real = [(r, units.get((r.line_id, r.hour_bucket), 0)) for r in rows]
    error = sum(abs(r.forecast_units - u) for r, u in real)
    assert error <= sum(abs(means[r.line_id] - u) for r, u in real) * 1.1
