"""Worked examples with hand-computed answers, covering the edge rules."""

from __future__ import annotations

from decimal import Decimal

import pytest

from telemetry_rows import telemetry_df, ts, write_tables
from linewatch.operators import alerts as AL
from linewatch.operators import events as E
from linewatch.operators import mart_reports as M
from linewatch.operators import oee as O
from linewatch.operators import reports as R
from linewatch.operators import status as ST

# Fifteen events on 2024-01-01 exercising every state, the hour edge, a NULL
# status, a NULL defect count and a zero cycle time.
EVENTS = [
    (1, "LINE_01", "CNC_A", "2024-01-01 08:00:00", "30.00", 2, 0, 1),
    (2, "LINE_01", "CNC_A", "2024-01-01 08:10:00", "30.00", 1, 1, 1),
    (3, "LINE_01", "CNC_A", "2024-01-01 08:20:00", "20.00", 0, 0, 3),
    (4, "LINE_01", "CNC_A", "2024-01-01 08:30:00", "15.00", 0, 0, 2),
    (5, "LINE_01", "CNC_A", "2024-01-01 08:59:59.999999", "25.00", 0, 0, 5),
    (6, "LINE_01", "CNC_A", "2024-01-01 09:00:00", "10.00", 3, 0, 1),
    (7, "LINE_01", "CNC_B", "2024-01-01 08:05:00", "40.00", 0, 0, 4),
    (8, "LINE_02", "ROBOT_ARM", "2024-01-01 08:02:00", "10.00", 1, 0, 1),
    (9, "LINE_02", "ROBOT_ARM", "2024-01-01 08:01:00", "310.00", 0, 0, 3),
    (10, "LINE_02", "PRESS", "2024-01-01 08:03:00", "30.00", 2, 0, 1),
    (11, "LINE_02", "PRESS", "2024-01-01 08:04:00", "15.00", 0, 0, 4),
    (12, "LINE_02", "PRESS", "2024-01-01 08:06:00", "50.00", 5, 5, None),
    (13, "LINE_02", "CNC_B", "2024-01-01 08:07:00", "20.00", 1, 0, 1),
    (14, "LINE_02", "CNC_B", "2024-01-01 08:08:00", "20.00", 2, None, 1),
    (15, "LINE_02", "CNC_A", "2024-01-01 08:09:00", "0.00", 1, 0, 1),
]

# hour, line, machine, cycles, good, defect, produced, op, unplanned, planned,
# idle, availability, performance, quality, oee
EXPECTED_OEE = [
    ("08", "LINE_01", "CNC_A", 5, 3, 1, 4, "60.00", "20.00", "15.00", "25.00",
     "75.00", "80.00", "75.00", "45.00"),
    ("09", "LINE_01", "CNC_A", 1, 3, 0, 3, "10.00", "0.00", "0.00", "0.00",
     "100.00", "100.00", "100.00", "100.00"),
    ("08", "LINE_01", "CNC_B", 1, 0, 0, 0, "0.00", "40.00", "0.00", "0.00",
     "0.00", "100.00", "0.00", "0.00"),
    ("08", "LINE_02", "CNC_A", 1, 1, 0, 1, "0.00", "0.00", "0.00", "0.00",
     "0.00", "100.00", "100.00", "0.00"),
    ("08", "LINE_02", "CNC_B", 2, 3, 0, 1, "40.00", "0.00", "0.00", "0.00",
     "100.00", "37.50", "300.00", "112.50"),
    ("08", "LINE_02", "PRESS", 2, 2, 0, 2, "30.00", "15.00", "0.00", "0.00",
     "66.67", "66.67", "100.00", "44.45"),
    ("08", "LINE_02", "ROBOT_ARM", 2, 1, 0, 1, "10.00", "310.00", "0.00", "0.00",
     "3.13", "80.00", "100.00", "2.50"),
]


@pytest.fixture()
def tel(spark):
    return telemetry_df(spark, EVENTS)


def _oee_rows(df):
    out = []
    for r in df.collect():
        out.append((f"{r.hour_bucket:%H}", r.line_id, r.machine_id, r.total_cycles,
                    r.total_good_units, r.total_defect_units, r.total_produced_units,
                    *[str(getattr(r, c)) for c in [
                        "operating_time_sec", "unplanned_downtime_sec", "planned_downtime_sec",
                        "idle_time_sec", "availability_pct", "performance_pct", "quality_pct",
                        "oee_pct"]]))
    return sorted(out)


def test_hourly_oee(tel, reasons, standards):
    got = O.hourly_oee(E.joined_events(tel, reasons), standards)
    assert _oee_rows(got) == sorted(EXPECTED_OEE)


def test_copies_count_once(tel, reasons, standards):
    doubled = tel.unionByName(tel.where("event_id in (1, 2, 14)"))
    got = O.hourly_oee(E.joined_events(doubled, reasons), standards)
    assert _oee_rows(got) == sorted(EXPECTED_OEE)


def test_line_defect_rate(tel):
    got = {r.line_id: (r.total_cycles, r.total_good_units, r.total_defect_units,
                       str(r.defect_rate_pct))
           for r in R.line_defect_rate(E.distinct_events(tel)).collect()}
    assert got == {"LINE_01": (7, 6, 1, "14.29"), "LINE_02": (8, 12, 5, "33.33")}


def test_line_benchmark_from_mart(tel, reasons, standards):
    mart = O.hourly_oee(E.joined_events(tel, reasons), standards)
    got = [(r.line_id, r.total_units, str(r.avg_availability), str(r.avg_performance),
            str(r.avg_quality), str(r.avg_oee)) for r in M.line_benchmark(mart).collect()]
    assert got == [("LINE_01", 7, "58.33", "93.33", "58.33", "48.33"),
                   ("LINE_02", 5, "42.45", "71.04", "150.00", "39.86")]


def test_downtime_losses_order(tel, reasons):
    got = [r for r in R.downtime_losses(E.joined_events(tel, reasons)).collect()]
    assert [(r.line_id, r.machine_id, str(r.total_lost_time_seconds)) for r in got] == [
        ("LINE_02", "ROBOT_ARM", "310.00"), ("LINE_01", "CNC_B", "40.00"),
        ("LINE_01", "CNC_A", "25.00"), ("LINE_01", "CNC_A", "20.00"),
        ("LINE_01", "CNC_A", "15.00"), ("LINE_02", "PRESS", "15.00")]
    assert all(r.incident_count == 1 for r in got)


def test_latest_status_and_health(tel, reasons):
    latest = ST.latest_status(E.enrich(tel, reasons))
    health = {(r.line_id, r.machine_id): (r.event_id, r.health, r.delta)
              for r in ST.machine_health(latest).collect()}
    assert {k: v[0] for k, v in health.items()} == {
        ("LINE_01", "CNC_A"): 6, ("LINE_01", "CNC_B"): 7, ("LINE_02", "CNC_A"): 15,
        ("LINE_02", "CNC_B"): 14, ("LINE_02", "PRESS"): 11, ("LINE_02", "ROBOT_ARM"): 9}
    assert sorted(v[0] for v in health.values() if v[1] == "red") == [7, 9, 11]
    assert health[("LINE_02", "CNC_B")][2] == "+2 Good"


def test_recent_events_and_cursor(tel, reasons):
    feed = ST.newest_distinct(E.enrich(tel, reasons), 10)
    assert [r.event_id for r in feed.collect()] == [15, 14, 13, 11, 10, 9, 8, 7, 6, 5]
    assert E.high_water_mark(tel).first()[0] == 15
    assert E.high_water_mark(tel.limit(0)).first()[0] == 0


# Alerts on one machine: (event_id, line, cycle, defect, status) and the
# expected (alert type, streak); event 6 has no status and yields no row.
ALERT_EVENTS = [
    (1, "LINE_01", "10.00", 1, 1, "DEFECT_DETECTED", 1),
    (2, "LINE_01", "20.00", 1, 3, "CRITICAL_BREAKDOWN", 1),
    (3, "LINE_01", "0.00", 0, 1, "DATA_QUALITY_ERROR", 1),
    (4, "LINE_01", "10.00", 2, 1, "QUALITY_SPIKE", 2),
    (5, "LINE_02", "10.00", 1, 1, "DEFECT_DETECTED", 1),
    (6, "LINE_01", "10.00", 0, None, None, None),
    (7, "LINE_01", "10.00", 1, 1, "QUALITY_SPIKE", 3),
    (8, "LINE_01", "30.00", 0, 5, "HEALTHY", 0),
    (9, "LINE_01", "30.00", 1, 2, "DEFECT_DETECTED", 1),
    (10, "LINE_01", "-1.00", 0, 3, "DATA_QUALITY_ERROR", 1),
    (11, "LINE_01", "10.00", None, 1, "DATA_QUALITY_ERROR", 1),
    (12, "LINE_01", "10.00", 1, 1, "QUALITY_SPIKE", 2),
    (13, "LINE_01", "10.00", 0, 1, "HEALTHY", 0),
]


def alert_telemetry(spark):
    return telemetry_df(spark, [
        (e, line, "CNC_A", f"2024-01-01 08:{e:02d}:00", c, 1, d, s)
        for e, line, c, d, s, _, _ in ALERT_EVENTS])


EXPECTED_ALERTS = {e: (t, k) for e, _, _, _, _, t, k in ALERT_EVENTS if t}


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_event_alerts(spark, reasons, width):
    got = AL.event_alerts(E.enrich(alert_telemetry(spark), reasons), range_width=width)
    assert {r.event_id: (r.alert_type, r.streak) for r in got.collect()} == EXPECTED_ALERTS


def test_alert_severity_and_message(spark, reasons):
    got = {r.event_id: r for r in
           AL.event_alerts(E.enrich(alert_telemetry(spark), reasons)).collect()}
    assert got[4].severity == "ERROR" and got[1].severity == "WARNING"
    assert got[8].severity == "INFO" and got[2].severity == "WARNING"
    assert all("CNC_A" in r.message for r in got.values())


def test_streak_derivatives(spark, reasons):
    streaked = AL.with_streaks(E.enrich(alert_telemetry(spark), reasons), range_width=2)
    longest = {(r.line_id, r.machine_id): (r.longest, r.peak_event_id, r.events)
               for r in AL.longest_streaks(streaked).collect()}
    assert longest[("LINE_01", "CNC_A")] == (3, 7, 11)
    assert longest[("LINE_02", "CNC_A")] == (1, 5, 1)
    episodes = [(r.first_event_id, r.last_event_id, r.events, r.peak_streak)
                for r in AL.spike_episodes(streaked).collect()]
    assert sorted(episodes) == [(1, 7, 5, 3), (9, 12, 4, 2)]


def test_downtime_runs(spark, reasons):
    tel = telemetry_df(spark, [
        (1, "L", "M", "2024-01-01 08:00:00", "5.00", 0, 0, 3),
        (2, "L", "M", "2024-01-01 08:01:00", "6.00", 0, 0, 3),
        (3, "L", "M", "2024-01-01 08:02:00", "7.00", 0, 0, None),
        (4, "L", "M", "2024-01-01 08:03:00", "8.00", 0, 0, 3),
        (5, "L", "M", "2024-01-01 08:04:00", "1.00", 1, 0, 1),
        (6, "L", "M", "2024-01-01 08:05:00", "2.00", 0, 0, 3),
        (7, "L", "M", "2024-01-01 08:06:00", "3.00", 0, 0, 4),
        (7, "L", "M", "2024-01-01 08:06:00", "3.00", 0, 0, 4),
    ])
    for width in (1, 2, 100):
        got = sorted((r.first_event_id, r.last_event_id, r.events, str(r.lost_seconds))
                     for r in AL.downtime_runs(E.enrich(tel, reasons), width).collect())
        assert got == [(1, 4, 3, "19.00"), (6, 6, 1, "2.00"), (7, 7, 1, "3.00")]


def test_silent_hours_and_late_arrivals(spark):
    tel = telemetry_df(spark, [
        (1, "L", "M", "2024-01-01 08:10:00", "1.00", 1, 0, 1),
        (2, "L", "M", "2024-01-01 11:00:00", "1.00", 1, 0, 1),
        (3, "L", "M", "2024-01-01 09:30:00", "1.00", 1, 0, 1),
        (4, "L", "M", "2024-01-01 11:30:00", "1.00", 1, 0, 1),
    ])
    silent = sorted(r.hour_bucket for r in R.silent_hours(tel).collect())
    assert silent == [ts("2024-01-01 10:00:00").replace(tzinfo=None)]
    late = {r.event_id: r.lateness_us for r in R.late_arrivals(tel, range_width=2).collect()}
    assert late == {3: 90 * 60 * 1_000_000}


def test_run_from_table_folder(spark, tel, reasons, standards, scratch):
    from linewatch.plans import oee
    root = write_tables(spark, scratch, {"machine_telemetry": tel,
                                         "downtime_reasons": reasons,
                                         "machine_standards": standards})
    assert _oee_rows(oee.hourly_oee(spark, root)) == sorted(EXPECTED_OEE)


def test_decimal_types(tel, reasons, standards):
    got = O.hourly_oee(E.joined_events(tel, reasons), standards)
    types = dict(got.dtypes)
    assert types["oee_pct"] == "decimal(5,2)"
    assert types["operating_time_sec"] == "decimal(10,2)"
    assert types["total_produced_units"] == "bigint"
    assert all(isinstance(r.oee_pct, Decimal) for r in got.collect())


def test_paging_visits_every_event_once(tel, reasons):
    joined = E.enrich(tel, reasons)
    seen, cursor = [], 0
    while True:
        page = [r.event_id for r in ST.page_after(joined, cursor, 4, first_window=2).collect()]
        if not page:
            break
        seen += page
        cursor = page[-1]
    assert seen == [e[0] for e in EVENTS if e[7] is not None]
