"""Shift OEE and first-pass yield on hand-worked rows."""

from __future__ import annotations

from decimal import Decimal

from telemetry_rows import telemetry_df, ts, write_tables

from linewatch import schemas as S
from linewatch.plans import shifts


def _tables(spark, scratch, reasons, standards):
    events = [  # id, line, machine, time, seconds, good, defect, status
        (1, "L1", "CNC_A", "2024-01-01 23:00:00", "60.00", 4, 1, 1),
        (2, "L1", "CNC_A", "2024-01-02 01:00:00", "20.00", 0, 0, 3),   # same night shift
        (3, "L1", "CNC_A", "2024-01-02 05:30:00", "30.00", 2, 0, 1),   # overlap: the later shift
        (3, "L1", "CNC_A", "2024-01-02 05:30:00", "30.00", 2, 0, 1),   # a copy
        (4, "L1", "CNC_A", "2024-01-02 15:00:00", "30.00", 2, None, 1),  # after the last shift
        (5, "L2", "CNC_A", "2024-01-02 01:00:00", "30.00", 0, 0, 1),   # a line without a calendar
        # Counts that were corrected afterwards: more good units than were produced.
        (6, "L3", "CNC_A", "2024-01-02 01:00:00", "30.00", 503, -499, 1),
        (7, "L3", "CNC_A", "2024-01-03 01:00:00", "30.00", -3, 5, 1)]
    calendar = [("L1", ts("2024-01-01 22:00:00"), ts("2024-01-02 06:00:00"), "Night"),
                ("L1", ts("2024-01-02 05:00:00"), ts("2024-01-02 15:00:00"), "Early"),
                ("L3", ts("2024-01-02 00:00:00"), ts("2024-01-02 09:00:00"), "Day")]
    rework = [(1, 1, ts("2024-01-03 00:00:00"), 1), (2, 1, ts("2024-01-03 00:00:00"), None),
              (3, 3, ts("2024-01-03 00:00:00"), 9), (4, 77, ts("2024-01-03 00:00:00"), 5),
              (5, 7, ts("2024-01-03 00:00:00"), 2)]
    return write_tables(spark, scratch, {
        "machine_telemetry": telemetry_df(spark, events), "downtime_reasons": reasons,
        "machine_standards": standards, "machine_shift_calendar": spark.createDataFrame(calendar, S.SHIFTS),
        "machine_rework": spark.createDataFrame(rework, S.REWORK)})


def test_shift_oee(spark, reasons, standards, scratch):
    got = {r.shift_name: r for r in shifts.shift_oee(spark, _tables(spark, scratch, reasons, standards)).collect()}
    assert {k: (r.total_cycles, r.total_produced_units) for k, r in got.items()} == {"Night": (2, 5), "Early": (1, 2), "Day": (1, 4)}
    # 60 of 80 s running; 5 units at 12 s each fill the 60 s; 4 of 5 units good
    assert [str(got["Night"][c]) for c in S.MART_PCTS] == ["75.00", "100.00", "80.00", "60.00"]
    # 4 units at 12 s in 30 s count as full speed; 503 of 4 units are good
    assert [str(got["Day"][c]) for c in S.MART_PCTS] == ["100.00", "100.00", "12575.00", "12575.00"]


def test_first_pass_yield(spark, reasons, standards, scratch):
    got = {(r.line_id, f"{r.day}"): tuple(r[2:]) for r in
           shifts.first_pass_yield(spark, _tables(spark, scratch, reasons, standards)).collect()}
    assert got == {("L1", "2024-01-01"): (4, 1, 1, Decimal("60.00")), ("L1", "2024-01-02"): (2, 0, 2, Decimal("0.00")),
                   ("L2", "2024-01-02"): (0, 0, 0, None), ("L3", "2024-01-02"): (503, -499, 0, Decimal("12575.00")),
                   ("L3", "2024-01-03"): (-3, 5, -3, Decimal("0.00"))}
