"""Range-split scans agree with a plain sequential loop for any range width."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linewatch.operators import scans

# One step per event: (machine index, op) with op 0 = hold, 1 = increment, 2 = reset.
steps = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2)), min_size=1, max_size=40)


def sequential(events, start):
    counters = dict(start)
    out = {}
    for eid, machine, op in events:
        c = counters.get(machine, 0)
        c = c + 1 if op == 1 else 0 if op == 2 else c
        counters[machine] = c
        out[eid] = c
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps, st.integers(1, 7), st.dictionaries(st.integers(0, 2), st.integers(0, 5)))
def test_reset_counter_matches_loop(spark, ops, width, start):
    events = [(i + 1, f"M{m}", op) for i, (m, op) in enumerate(ops)]
    rows = [(eid, "L", m, op) for eid, m, op in events]
    # one verbatim copy of the first event must not count twice
    df = spark.createDataFrame(rows + rows[:1], "event_id long, line_id string, machine_id string, op int")
    start_df = spark.createDataFrame([("L", f"M{m}", v) for m, v in start.items()],
                                     "line_id string, machine_id string, start long")
    got = scans.reset_counter(df, F.col("op") == 1, F.col("op") == 2, "c", range_width=width,
                              start=start_df if start else None)
    want = sequential(events, {f"M{m}": v for m, v in start.items()})
    assert sorted((r.event_id, r.c) for r in got.collect()) == sorted(want.items())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 100)), min_size=1, max_size=30),
       st.integers(1, 5))
def test_max_before_matches_loop(spark, values, width):
    rows = [(i + 1, "L", f"M{m}", v) for i, (m, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "event_id long, line_id string, machine_id string, v int")
    got = {r.event_id: r.m for r in scans.max_before(df, "v", "m", range_width=width).collect()}
    seen, want = {}, {}
    for eid, _, machine, v in rows:
        want[eid] = seen.get(machine)
        seen[machine] = max(seen.get(machine, v), v)
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.integers(1, 10_000), min_size=1, max_size=50), st.integers(1, 2000))
def test_sequence_numbers_are_ranks(spark, ids, width):
    df = spark.createDataFrame([(i,) for i in ids], "inbox_id long")
    got = {r.inbox_id: r.n for r in scans.sequence_numbers(df, "inbox_id", "n", width).collect()}
    assert got == {i: k + 1 for k, i in enumerate(sorted(ids))}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(1, 3)), min_size=1, max_size=30),
       st.integers(1, 5))
def test_downtime_runs_match_loop(spark, events, width):
    import datetime as dt
    from decimal import Decimal
    from linewatch.operators import alerts as AL
    rows = [(i + 1, "L", f"M{m}", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
             Decimal("1.00"), code, "s", "c") for i, (m, code) in enumerate(events)]
    df = spark.createDataFrame(rows, "event_id long, line_id string, machine_id string, "
                                     "timestamp timestamp, cycle_time_sec decimal(6,2), "
                                     "status_code int, status_name string, category string")
    got = sorted((r.machine_id, r.first_event_id, r.last_event_id, r.events, r.status_code)
                 for r in AL.downtime_runs(df, width).collect())
    want, open_run, last = [], {}, {}
    for eid, _, machine, _, _, code, _, _ in rows:
        if last.get(machine) != code:
            if machine in open_run and open_run[machine][4] != 1:
                want.append(open_run[machine])
            open_run[machine] = [machine, eid, eid, 0, code]
        run = open_run[machine]
        run[2], run[3] = eid, run[3] + 1
        last[machine] = code
    want += [r for r in open_run.values() if r[4] != 1]
    want = sorted((m, a, b, n, c) for m, a, b, n, c in want)
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(1, 9), st.integers(1, 4))
def test_results_ignore_input_partitioning(spark, partitions, width):
    from telemetry_rows import REASON_ROWS, STANDARD_ROWS, telemetry_df
    from linewatch import schemas as S
    from linewatch.operators import alerts as AL
    from linewatch.operators import events as E
    from linewatch.operators import oee as O
    from test_golden import EVENTS
    reasons = spark.createDataFrame(REASON_ROWS, S.REASONS)
    standards = spark.createDataFrame(STANDARD_ROWS, S.STANDARDS)
    tel = telemetry_df(spark, EVENTS)
    spread = tel.unionByName(tel.where("event_id % 3 = 0")).repartition(partitions)

    def oee_rows(df):
        return sorted(map(tuple, O.hourly_oee(E.joined_events(df, reasons), standards).collect()))

    def streaks(df):
        return sorted((r.event_id, r.streak) for r in
                      AL.with_streaks(E.enrich(df, reasons), range_width=width).collect())
    assert oee_rows(spread) == oee_rows(tel.coalesce(1))
    assert streaks(spread) == streaks(tel.coalesce(1))
