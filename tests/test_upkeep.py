"""Resumable backfill, idempotent seeding and compaction."""

from __future__ import annotations

from pyspark.sql import functions as F

from telemetry_rows import telemetry_df
from linewatch import schemas as S
from linewatch.operators import alerts as AL
from linewatch.operators import events as E
from linewatch.plans import backfill, maintenance
from test_golden import EVENTS, EXPECTED_ALERTS, alert_telemetry


def test_backfill_matches_alerts_for_any_chunk(spark, reasons, scratch):
    joined = E.enrich(alert_telemetry(spark), reasons)
    for chunk in (1, 4, 100):
        base = f"{scratch}/b{chunk}"
        backfill.backfill_alerts(spark, joined, base, chunk=chunk)
        got = {r.event_id: (r.alert_type, r.streak)
               for r in backfill.read_alerts(spark, base).collect()}
        assert got == EXPECTED_ALERTS
        state = {(r.line_id, r.machine_id): (r.streak, r.last_event_id)
                 for r in backfill.read_state(spark, base).collect()}
        assert state == {("LINE_01", "CNC_A"): (0, 13), ("LINE_02", "CNC_A"): (1, 5)}


def test_backfill_resumes_after_a_stop(spark, reasons, scratch):
    joined = E.enrich(alert_telemetry(spark), reasons)
    base = f"{scratch}/resume"
    # a first run that stopped after the ranges below id 8 (chunk 4: 0-3, 4-7)
    backfill.backfill_alerts(spark, joined.where(F.col("event_id") < 8), base, chunk=4)
    done = backfill.read_alerts(spark, base).count()
    backfill.backfill_alerts(spark, joined, base, chunk=4)
    got = backfill.read_alerts(spark, base).collect()
    assert done == 6
    assert {r.event_id: (r.alert_type, r.streak) for r in got} == EXPECTED_ALERTS
    assert len(got) == len(EXPECTED_ALERTS)


def test_backfill_takes_up_ids_that_arrived_in_the_newest_range(spark, reasons, scratch):
    joined = E.enrich(alert_telemetry(spark), reasons)
    base = f"{scratch}/grown"
    for last in (5, 6, 99):  # a range of 100 ids fills up from run to run
        backfill.backfill_alerts(spark, joined.where(F.col("event_id") <= last), base, chunk=100)
    got = backfill.read_alerts(spark, base).collect()
    assert {r.event_id: (r.alert_type, r.streak) for r in got} == EXPECTED_ALERTS
    assert len(got) == len(EXPECTED_ALERTS)


def test_backfill_of_many_ranges_takes_no_more_jobs(spark, reasons, scratch):
    rows = [(i, "L", f"M{i % 2}", "2024-01-01 08:00:00", "1.00", 1, i % 3, 1) for i in range(24)]
    joined = E.enrich(telemetry_df(spark, rows), reasons)
    jobs = {}
    for chunk in (12, 2):
        group = f"{scratch}/{chunk}"
        spark.sparkContext.setJobGroup(group, "backfill")
        backfill.backfill_alerts(spark, joined, group, chunk=chunk)
        jobs[chunk] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        assert backfill.finished_ranges(spark, group) == list(range(24 // chunk))
        assert {r.last_event_id for r in backfill.read_state(spark, group).collect()} == {22, 23}
    assert 0 < jobs[2] < 1.5 * jobs[12]


def test_scans_leave_status_names_out(spark, reasons, monkeypatch):
    from linewatch.operators import scans
    written = []
    for module in (AL, scans):
        monkeypatch.setattr(module, "materialize", lambda df: written.append(df.columns) or df)
    rows = [(i, "L", "M", "2024-01-01 08:00:00", "1.00", 1, 0, 3) for i in range(4)]
    joined = E.enrich(telemetry_df(spark, rows), reasons)
    assert {r.status_name for r in AL.event_alerts(joined).collect()} == {"Mechanical Jam"}
    assert [(r.events, r.category) for r in AL.downtime_runs(joined).collect()] == [(4, "Unplanned Downtime")]
    assert not any({"event_id", "status_name"} <= set(columns) for columns in written)


def test_seeding_keeps_stored_rows_and_is_idempotent(spark, reasons, scratch):
    # made-up proposals: a stored code renamed (must not win) and a new code twice
    proposed = spark.createDataFrame(
        [(1, "RUNNING", "Production", 0), (7, "Hydraulic Leak", "Unplanned Downtime", 1),
         (7, "Oil Leak", "Unplanned Downtime", 2)],
        "status_code int, status_name string, category string, position int")
    table = f"{scratch}/reasons"
    maintenance.seed_reasons(spark, reasons, proposed, table)
    first = sorted(map(tuple, maintenance.read_reasons_version(spark, table).collect()))
    assert (1, "Running Normal", "Production") in first
    assert (7, "Hydraulic Leak", "Unplanned Downtime") in first and len(first) == 6
    maintenance.seed_reasons(spark, maintenance.read_reasons_version(spark, table), proposed, table)
    assert sorted(map(tuple, maintenance.read_reasons_version(spark, table).collect())) == first


def test_compaction_keeps_one_row_per_event(spark, scratch):
    tel = telemetry_df(spark, EVENTS)
    doubled = tel.unionByName(tel.where("event_id in (2, 9)"))
    table = f"{scratch}/compact"
    maintenance.compact_telemetry(spark, doubled, table)
    out = maintenance.read_compacted(spark, table)
    assert out.count() == len(EVENTS)
    assert sorted(out.drop("event_date").collect()) == sorted(tel.collect())
    # a rerun writes a new version with the same rows
    maintenance.compact_telemetry(spark, doubled, table)
    assert maintenance.read_compacted(spark, table).count() == len(EVENTS)
    assert set(S.TELEMETRY_COLUMNS) <= set(out.columns)


def test_streaks_carry_from_start_state(spark, reasons):
    joined = E.enrich(alert_telemetry(spark), reasons)
    start = spark.createDataFrame([("LINE_01", "CNC_A", 5)],
                                  "line_id string, machine_id string, start long")
    got = {r.event_id: r.streak for r in
           AL.continue_streaks(joined.where("event_id <= 2"), start).collect()}
    assert got == {1: 6, 2: 6}
