"""Reports on a few rows whose results are worked out by hand, row order included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from telemetry_rows import telemetry_df, ts
from test_golden import EVENTS, EXPECTED_OEE

from linewatch import schemas as S
from linewatch.operators import oee as O
from linewatch.operators import events as E
from linewatch.plans import mart_reports, reports
from linewatch.sources import tables as T


def test_units_and_states_of_machine_hours(spark, reasons):
    joined = E.enrich(telemetry_df(spark, EVENTS), reasons)
    key = lambda r: (f"{r.hour_bucket:%H}", r.line_id, r.machine_id)
    units = {key(r): (r.total_cycles, r.total_good_units, r.total_defect_units, r.total_produced_units)
             for r in O.hourly_units(joined).collect()}
    assert units == {e[:3]: e[3:7] for e in EXPECTED_OEE}
    states = {key(r): tuple(str(r[c]) for c in ("operating_time_sec", "unplanned_downtime_sec",
                                                "planned_downtime_sec", "idle_time_sec"))
              for r in O.time_in_state(joined).collect()}
    assert states == {e[:3]: e[7:11] for e in EXPECTED_OEE}


def test_losses_add_up_to_operating_time(spark, reasons, standards):
    joined = E.enrich(telemetry_df(spark, EVENTS), reasons)
    rows = {(r.line_id, r.machine_id): r for r in O.loss_breakdown(joined, standards).collect()}
    assert all(r.operating_time_sec == r.speed_loss_sec + r.quality_loss_sec + r.valuable_sec
               for r in rows.values())
    # 12 seconds a unit: hour 8 has 1 defective and 3 good ones in 60 seconds; hour 9 has 3 good ones in 10.
    a = rows["LINE_01", "CNC_A"]
    assert (a.quality_loss_sec, a.valuable_sec, a.speed_loss_sec, a.availability_loss_sec) == (12, 46, 12, 20)


def test_events_after_a_cursor(spark, scratch):
    tel = telemetry_df(spark, EVENTS)
    tel.unionByName(tel.where("event_id = 14")).write.parquet(T.table_path(scratch, "machine_telemetry"))
    ids = lambda after: sorted(r.event_id for r in reports.events_after_cursor(spark, scratch, after).collect())
    assert (ids(13), ids(15), len(ids(0))) == ([14, 15], [], 15)


@pytest.fixture()
def marts(spark, scratch):
    """Three machine-hours and twelve runs."""
    def hour(at, line, machine, produced, oee):
        seconds = [Decimal("10.00")] * len(S.MART_SECONDS)
        return (ts(f"2024-01-01 {at}:00:00"), line, machine, *[produced] * len(S.MART_COUNTS), *seconds,
                Decimal("90.00"), Decimal("80.00"), Decimal("70.00"), Decimal(oee), None)
    rows = [hour("08", "L2", "A", 1, "20.00"), hour("09", "L1", "B", 2, "40.00"),
            hour("08", "L1", "B", 4, "10.01"), hour("09", "L1", "A", 8, "25.00")]
    spark.createDataFrame(rows, S.SUMMARY).write.parquet(T.table_path(scratch, "hourly_production_summary"))
    runs = [(i, "job", ts("2024-01-01 08:00:00"), None, "STARTED", i, None, None) for i in range(1, 13)]
    spark.createDataFrame(runs, S.RUN_LOG).repartition(3).write.parquet(T.table_path(scratch, "etl_run_log"))
    return scratch


def test_summary_reports_keep_their_order(spark, marts):
    newest = [("09", "L1", "A"), ("09", "L1", "B"), ("08", "L1", "B"), ("08", "L2", "A")]
    for report in (mart_reports.oee_trend, mart_reports.mart_overview):
        assert [(f"{r.hour_bucket:%H}", r.line_id, r.machine_id) for r in report(spark, marts).collect()] == newest
    assert [(r.hour, r.line_id, r.machine_id, r.produced) for r in mart_reports.hourly_report(spark, marts).collect()] \
        == [(f"2024-01-01 {h}:00", line, m, n) for (h, line, m), n in zip(newest, [8, 2, 4, 1])]
    first = mart_reports.oee_trend(spark, marts).first()
    assert (first.oee_pct, first.total_good_units, first.unplanned_downtime_sec) == (25, 8, 10)
    first = mart_reports.mart_overview(spark, marts).first()
    assert (first.total_produced_units, first.availability_pct, first.oee_pct) == (8, 90, 25)


def test_rankings_put_the_best_first(spark, marts):
    got = [(r.line_id, r.machine_id, r.hours, r.total_units, str(r.avg_oee))
           for r in mart_reports.machine_benchmark(spark, marts).collect()]
    # (40.00 + 10.01) / 2 = 25.005, rounded away from zero
    assert got == [("L1", "B", 2, 6, "25.01"), ("L1", "A", 1, 8, "25.00"), ("L2", "A", 1, 1, "20.00")]


def test_latest_runs_come_first(spark, marts):
    assert [r.log_id for r in mart_reports.recent_runs(spark, marts).collect()] == list(range(12, 2, -1))
