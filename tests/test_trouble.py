"""Inbox jobs and live alerts in several steps, with stops between and within them."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from telemetry_rows import telemetry_df, ts

from linewatch import schemas as S
from linewatch.plans.message_log import MessageLog
from linewatch.streaming import io, trouble

START = dt.datetime(2024, 6, 15, 12, 0, tzinfo=dt.timezone.utc)


def message(inbox_id, status=1, defects=0, machine="M1", msg_id=None, minutes=None, **extra):
    """A made-up gateway message."""
    when = START + dt.timedelta(minutes=inbox_id if minutes is None else minutes)
    body = {"line_id": "L1", "machine_id": machine, "timestamp": when.strftime("%Y-%m-%dT%H:%M:%SZ"),
            "cycle_time_sec": 10, "good_units": 2, "defect_units": defects, "status_code": status, **extra}
    return inbox_id, when, "gw", msg_id or f"m{inbox_id}", json.dumps(body)


def finish(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop(*_, **__):
    raise OSError("made-up storage error")


def test_inbox_alerts_survive_stops(spark, reasons, scratch, monkeypatch):
    telemetry_df(spark, [(7, "L1", "M1", "2024-01-01 08:00:00", "1.00", 0, 9, 1)]).write.parquet(f"{scratch}/tel")
    files = [[message(1, defects=1), message(2, machine="M2", defects=3)],
             [message(3, defects=1, msg_id="m1"), message(4, defects=2), message(5, status=3, defects=4)],
             [message(6, defects=1), message(7, machine="M2"), message(8, status=None), message(9, status=77)],
             [message(10), message(11, defects=1)]]
    args = (f"{scratch}/in/*", reasons, f"{scratch}/tel", f"{scratch}/messages", f"{scratch}/out", f"{scratch}/chk")
    go = lambda: finish(trouble.start_inbox_alerts(spark, *args, available_now=True, max_files_per_trigger=1))
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, S.INBOX).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        if i in (1, 2):  # stop after the messages are stored, or after the alerts are
            with monkeypatch.context() as m:
                m.setattr(io.BatchTable if i == 1 else io.Snapshots, "write", stop)
                with pytest.raises(StreamingQueryException):
                    go()
        if i != 2:
            go()
    got = {r.inbox_id: (r.machine_id, r.alert_type, r.streak)
           for r in trouble.read_message_alerts(spark, f"{scratch}/out").collect()}
    assert got == {1: ("M1", "DEFECT_DETECTED", 1), 2: ("M2", "DEFECT_DETECTED", 1), 4: ("M1", "QUALITY_SPIKE", 2),
                   5: ("M1", "CRITICAL_BREAKDOWN", 2), 6: ("M1", "QUALITY_SPIKE", 3), 7: ("M2", "HEALTHY", 0),
                   10: ("M1", "HEALTHY", 0), 11: ("M1", "DEFECT_DETECTED", 1)}
    assert spark.read.parquet(f"{scratch}/tel").select("event_id").distinct().count() == 1 + 9
    log = MessageLog(spark, f"{scratch}/messages", f"{scratch}/tel")
    assert [(r.inbox_id, r.field) for r in log.rejected().collect()] == [(9, "status_code")]


def test_silences_open_and_end(spark, scratch, monkeypatch):
    event = lambda i, machine, time: (i, "L", machine, f"2024-01-01 {time}", "1.00", 1, 0, None)
    files = [[event(1, "A", "08:00:00"), event(2, "B", "08:10:00")],
             [event(3, "B", "09:10:00"), event(4, "A", "07:00:00"), event(1, "A", "08:00:00")],  # late, and a copy
             [event(5, "A", "09:30:00"), event(6, "B", "10:10:01")],
             [event(7, "C", "12:00:00"), event(8, "A", "09:00:00")]]
    seen = []
    for i, rows in enumerate(files):
        telemetry_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        go = lambda: finish(trouble.start_silence_alerts(
            spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/chk", available_now=True))
        if i == 2:
            with monkeypatch.context() as m:
                m.setattr(io.Snapshots, "write", stop)
                with pytest.raises(StreamingQueryException):
                    go()
        go()
        clock = lambda t: t and t.replace(tzinfo=dt.timezone.utc).strftime("%H:%M:%S")
        seen.append({(r.machine_id, clock(r.silent_from), clock(r.resumed_at))
                     for r in trouble.read_silences(spark, f"{scratch}/out").collect()})
    ended = {("A", "08:00:00", "09:30:00"), ("B", "09:10:00", "10:10:01")}
    assert seen == [set(), {("A", "08:00:00", None)}, ended,
                    ended | {("A", "09:30:00", None), ("B", "10:10:01", None)}]
