"""The summary merge job: idempotent upsert, late events, no deletes, failed runs."""

from __future__ import annotations

import datetime as dt

import pytest

from telemetry_rows import telemetry_df, write_tables
from linewatch import schemas as S
from linewatch.plans import mart
from test_golden import EVENTS, EXPECTED_OEE, _oee_rows


def _log(spark, path):
    return sorted((r.log_id, r.status, r.rows_processed, r.error_message is None)
                  for r in spark.read.schema(S.RUN_LOG).parquet(path).collect())


def test_refresh_cycle(spark, reasons, standards, scratch):
    root = f"{scratch}/tables"
    summary, log = f"{scratch}/summary", f"{scratch}/run_log"
    t1 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)

    def run(events, when):
        write_tables(spark, root, {"machine_telemetry": telemetry_df(spark, events),
                                   "downtime_reasons": reasons,
                                   "machine_standards": standards})
        return mart.refresh_all(spark, root, summary, log, run_time=when)

    # Running twice gives the same rows with a newer created_at.
    assert run(EVENTS, t1).rows_processed == 7
    out = run(EVENTS, t2)
    assert (out.status, out.rows_processed) == ("SUCCESS", 7)
    table = mart.read_summary(spark, summary)
    assert _oee_rows(table) == sorted(EXPECTED_OEE)
    assert {r.created_at.replace(tzinfo=None) for r in table.collect()} == {
        t2.replace(tzinfo=None)}
    assert _log(spark, log) == [(1, "SUCCESS", 7, True), (2, "SUCCESS", 7, True)]

    # A late event updates its old hour.
    late = EVENTS + [(16, "LINE_01", "CNC_B", "2024-01-01 08:30:00", "60.00", 3, 1, 1)]
    run(late, t2)
    row = [r for r in mart.read_summary(spark, summary).collect()
           if (r.line_id, r.machine_id) == ("LINE_01", "CNC_B")][0]
    assert [str(row[c]) for c in S.MART_PCTS] == ["60.00", "100.00", "75.00", "45.00"]
    assert mart.read_summary(spark, summary).count() == 7

    # Nothing is deleted when telemetry disappears.
    run([e for e in late if e[0] != 6], t2)
    assert mart.read_summary(spark, summary).count() == 7

    # A machine whose only event has no unit counts fails the run; nothing changes.
    before = sorted(map(tuple, mart.read_summary(spark, summary).collect()))
    bad = late + [(17, "LINE_03", "NEW_M", "2024-01-01 08:00:00", "10.00", None, None, 1)]
    out = run(bad, t2)
    assert (out.status, out.rows_processed) == ("FAILED", 0)
    assert sorted(map(tuple, mart.read_summary(spark, summary).collect())) == before
    assert _log(spark, log)[-1] == (5, "FAILED", 0, False)


def test_range_refresh_touches_only_range(spark, reasons, standards, scratch):
    root = write_tables(spark, f"{scratch}/tables", {
        "machine_telemetry": telemetry_df(spark, EVENTS), "downtime_reasons": reasons,
        "machine_standards": standards})
    summary, log = f"{scratch}/summary", f"{scratch}/run_log"
    out = mart.refresh_range(spark, root, summary, log, "2024-01-01 09:00:00+00:00",
                             "2024-01-01 10:00:00+00:00")
    assert out.rows_processed == 1
    rows = mart.read_summary(spark, summary).collect()
    assert [(f"{r.hour_bucket:%H}", r.machine_id) for r in rows] == [("09", "CNC_A")]


def test_part_hours_are_never_computed(spark, reasons, standards, scratch):
    root = write_tables(spark, f"{scratch}/tables", {
        "machine_telemetry": telemetry_df(spark, EVENTS), "downtime_reasons": reasons,
        "machine_standards": standards})
    summary, log = f"{scratch}/summary", f"{scratch}/run_log"
    mart.refresh_all(spark, root, summary, log)
    before = _oee_rows(mart.read_summary(spark, summary))
    out = mart.refresh_range(spark, root, summary, log, "2024-01-01 08:15:00+00:00",
                             "2024-01-01 09:00:00+00:00")
    assert (out.status, out.rows_processed) == ("SUCCESS", 0)
    assert _oee_rows(mart.read_summary(spark, summary)) == before


def test_storage_errors_are_logged_and_raised(spark, reasons, standards, scratch, monkeypatch):
    root = write_tables(spark, f"{scratch}/tables", {
        "machine_telemetry": telemetry_df(spark, EVENTS), "downtime_reasons": reasons,
        "machine_standards": standards})

    def full(*_):
        raise OSError("no space left")
    monkeypatch.setattr(mart, "write_summary", full)
    with pytest.raises(OSError):
        mart.refresh_all(spark, root, f"{scratch}/summary", f"{scratch}/run_log")
    assert _log(spark, f"{scratch}/run_log") == [(1, "FAILED", 0, False)]


def test_telemetry_without_a_declared_column_fails(spark, scratch):
    root = write_tables(spark, scratch, {
        "machine_telemetry": telemetry_df(spark, EVENTS).drop("cycle_time_sec")})
    with pytest.raises(ValueError, match="cycle_time_sec"):
        mart.telemetry_read(spark, root)


def test_stale_rows(spark, reasons, standards):
    from linewatch.operators import events as E
    from linewatch.operators import oee as O
    computed = O.hourly_oee(E.joined_events(telemetry_df(spark, EVENTS), reasons), standards)
    stored = computed.where("machine_id != 'PRESS'").withColumn(
        "total_cycles", computed.total_cycles + (computed.machine_id == "CNC_B").cast("long"))
    extra = computed.where("machine_id = 'PRESS'").withColumn("line_id", computed.line_id.substr(1, 4))
    got = {(r.line_id, r.machine_id, r.change)
           for r in mart.stale_rows(stored.unionByName(extra), computed).collect()}
    assert got == {("LINE_02", "PRESS", "missing"), ("LINE", "PRESS", "orphan"),
                   ("LINE_01", "CNC_B", "changed"), ("LINE_02", "CNC_B", "changed")}
