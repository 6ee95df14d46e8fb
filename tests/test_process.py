"""What changed a machine's OEE, worked out by hand, and a plant too new for a risk model."""

from __future__ import annotations

import datetime as dt

import pytest
from telemetry_rows import telemetry_df, write_tables

from linewatch.plans import process, risk


def test_effects_add_up_to_the_change(spark, reasons, standards, scratch):
    events = [  # id, line, machine, time, seconds, good, defect, status
        (1, "L1", "CNC_A", "2024-01-01 00:00:00", "60.00", 4, 1, 1),   # Monday: 75 %, 100 %, 80 %
        (2, "L1", "CNC_A", "2024-01-07 23:59:59", "20.00", 0, 0, 3),
        (3, "L1", "CNC_A", "2024-01-08 00:00:00", "100.00", 5, 0, 1),  # 100 %, 60 %, 100 %
        (3, "L1", "CNC_A", "2024-01-08 00:00:00", "100.00", 5, 0, 1),  # a copy
        (4, "L1", "CNC_A", "2024-01-22 00:00:00", "100.00", 5, 0, 1)]  # the week before has no events
    root = write_tables(spark, scratch, {"machine_telemetry": telemetry_df(spark, events),
                                         "downtime_reasons": reasons, "machine_standards": standards})
    row, = process.oee_change_drivers(spark, root).collect()
    assert (row.line_id, row.machine_id, row.week_start) == ("L1", "CNC_A", dt.date(2024, 1, 8))
    assert row[3:] == pytest.approx((0, 17.83333333, -31.66666667, 13.83333333))


def test_no_risk_without_two_hours_running(spark, reasons, scratch):
    events = [(i, "L1", "M", f"2024-01-01 {3 * i:02}:00:00", "1.00", 1, 0, 1) for i in range(1, 4)]
    root = write_tables(spark, scratch, {"machine_telemetry": telemetry_df(spark, events), "downtime_reasons": reasons})
    assert risk.breakdown_risk_model(spark, root).count() == 0
