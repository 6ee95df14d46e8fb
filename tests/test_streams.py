"""Streams fed in several micro-batches, with restarts, equal their batch jobs."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from telemetry_rows import telemetry_df
from linewatch import schemas as S
from linewatch.operators import alerts as AL
from linewatch.operators import events as E
from linewatch.operators import status as ST
from linewatch.plans import mart
from linewatch.plans.message_log import MessageLog
from linewatch.streaming import feeds, io, maintenance, monitor
from test_golden import EVENTS, EXPECTED_ALERTS, alert_telemetry


def _drain(q):
    q.awaitTermination()
    assert q.exception() is None


def _land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def _shuffled(df, seed):
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    return df.sparkSession.createDataFrame(rows, df.schema)


def test_monitor_batches_and_restart(spark, reasons, scratch):
    tel = alert_telemetry(spark)
    land, out, chk = f"{scratch}/land", f"{scratch}/alerts", f"{scratch}/chk"
    parts = [(1, 3), (4, 9), (10, 13)]
    for i, (lo, hi) in enumerate(parts):
        _land(_shuffled(tel.where(F.col("event_id").between(lo, hi)), i), land, f"b{i}")
        if i == 1:
            # a copy of an already handled event arrives again
            _land(tel.where("event_id = 2"), land, "copy")
        # every micro-batch runs in a new query from the same checkpoint (a restart)
        _drain(monitor.start_monitor(spark, f"{land}/*", reasons, out, chk, start_after=0,
                                     available_now=True, max_files_per_trigger=1))
    got = monitor.read_alerts(spark, out).collect()
    assert {r.event_id: (r.alert_type, r.streak) for r in got} == EXPECTED_ALERTS
    assert len(got) == len(EXPECTED_ALERTS)


def test_monitor_ignores_landing_order(spark, reasons, scratch):
    tel = alert_telemetry(spark)
    land, out = f"{scratch}/land", f"{scratch}/alerts"
    for i, (lo, hi) in enumerate([(7, 13), (4, 6), (1, 3)]):  # later events land first
        _land(tel.where(F.col("event_id").between(lo, hi)), land, f"b{i}")
        _drain(monitor.start_monitor(spark, f"{land}/*", reasons, out, f"{scratch}/chk",
                                     start_after=0, available_now=True, range_ids=4))
    got = monitor.read_alerts(spark, out).collect()
    assert {r.event_id: (r.alert_type, r.streak) for r in got} == EXPECTED_ALERTS
    assert len(got) == len(EXPECTED_ALERTS)


def test_monitor_start_after(spark, reasons, scratch):
    tel = alert_telemetry(spark)
    land = f"{scratch}/land"
    _land(tel, land, "all")
    _drain(monitor.start_monitor(spark, f"{land}/*", reasons, f"{scratch}/out",
                                 f"{scratch}/chk", start_after=7, available_now=True))
    got = {r.event_id: (r.alert_type, r.streak)
           for r in monitor.read_alerts(spark, f"{scratch}/out").collect()}
    batch = AL.event_alerts(E.enrich(tel.where("event_id > 7"), reasons))
    assert got == {r.event_id: (r.alert_type, r.streak) for r in batch.collect()}


def test_quality_gate_and_breakdowns(spark, reasons, scratch):
    tel = telemetry_df(spark, EVENTS)
    land = f"{scratch}/land"
    _land(tel.where("event_id <= 8"), land, "a")
    _land(tel.where("event_id > 8").unionByName(tel.where("event_id in (3, 7)")), land, "b")
    src = f"{land}/*"
    _drain(feeds.start_quality_gate(spark, src, reasons, f"{scratch}/ok", f"{scratch}/q",
                                    f"{scratch}/chk1", available_now=True, max_files_per_trigger=1))
    _drain(feeds.start_breakdown_alerts(spark, src, reasons, f"{scratch}/bd", f"{scratch}/chk2",
                                        available_now=True, max_files_per_trigger=1))
    ok = io.BatchTable(f"{scratch}/ok", feeds.ENRICHED_SCHEMA, key="event_id").read(spark)
    q = io.BatchTable(f"{scratch}/q", feeds.ENRICHED_SCHEMA, key="event_id").read(spark)
    bd = io.BatchTable(f"{scratch}/bd", feeds.BREAKDOWN_SCHEMA, key="event_id").read(spark)
    assert sorted(r.event_id for r in ok.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14]
    assert [r.event_id for r in q.collect()] == [15]
    assert sorted(r.event_id for r in bd.collect()) == [3, 7, 9, 11]


def test_known_events_once_without_names(spark, reasons):
    from linewatch.streaming import feeds
    rows = [(i, "L", "M", "2024-01-01 08:00:00", "1.00", 1, 0, s) for i, s in [(1, 1), (1, 1), (2, None), (3, 99)]]
    once = feeds.known_once(telemetry_df(spark, rows), reasons)
    assert once.columns == S.TELEMETRY_COLUMNS and [r.event_id for r in once.collect()] == [1]


def test_live_status_and_recent_feed(spark, reasons, scratch):
    tel = telemetry_df(spark, EVENTS)
    land = f"{scratch}/land"
    _land(tel.where("event_id >= 9"), land, "a")
    _land(tel.where("event_id < 9"), land, "b")   # lower ids arrive later
    src = f"{land}/*"
    _drain(feeds.start_live_status(spark, src, reasons, f"{scratch}/st", f"{scratch}/c1",
                                   available_now=True, max_files_per_trigger=1))
    _drain(feeds.start_recent_feed(spark, src, reasons, f"{scratch}/feed", f"{scratch}/c2",
                                   n=5, available_now=True, max_files_per_trigger=1))
    status = io.Snapshots(f"{scratch}/st", feeds.LIVE_STATUS_SCHEMA).latest(spark)
    want = ST.latest_status(E.enrich(tel, reasons))
    assert sorted((r.line_id, r.machine_id, r.event_id) for r in status.collect()) == \
        sorted((r.line_id, r.machine_id, r.event_id) for r in want.collect())
    feed = io.Snapshots(f"{scratch}/feed", feeds.STATUS_SCHEMA).latest(spark)
    assert sorted(r.event_id for r in feed.collect()) == [10, 11, 13, 14, 15]


def test_start_after_keeps_cursor(spark, scratch):
    tel = telemetry_df(spark, EVENTS)
    land, out, chk = f"{scratch}/land", f"{scratch}/out", f"{scratch}/chk"
    _land(tel.where("event_id <= 10"), land, "a")
    _drain(feeds.start_after_history(spark, f"{land}/*", out, chk, available_now=True))
    _land(tel.where("event_id > 10").unionByName(tel.where("event_id = 4")), land, "b")
    _drain(feeds.start_after_history(spark, f"{land}/*", out, chk, available_now=True))
    got = io.BatchTable(out, S.TELEMETRY, key="event_id").read(spark)
    assert sorted(r.event_id for r in got.collect()) == [11, 12, 13, 14, 15]


def test_maintenance_equals_refresh(spark, reasons, standards, scratch):
    tel = telemetry_df(spark, EVENTS)
    land = f"{scratch}/land"
    _land(tel.where("event_id % 2 = 0"), land, "a")
    _land(tel.where("event_id % 2 = 1"), land, "b")
    summary, log = f"{scratch}/summary", f"{scratch}/log"
    _drain(maintenance.start_maintenance(spark, f"{land}/*", reasons, standards, summary, log,
                                         f"{scratch}/chk", available_now=True,
                                         max_files_per_trigger=1))
    streamed = mart.read_summary(spark, summary).drop("created_at")
    batch = mart.computed_hours(spark, tel, reasons, standards)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    runs = spark.read.schema(S.RUN_LOG).parquet(log).collect()
    assert len(runs) == 2 and all(r.status == "SUCCESS" for r in runs)


def test_ingest_stream_drops_repeats_across_batches(spark, reasons, scratch):
    import datetime as dt
    from linewatch.streaming import ingest
    when = dt.datetime(2024, 6, 15, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up gateway messages: "a" is delivered twice in one micro-batch with
    # changed content (the smaller inbox_id wins), "b" again in a later one.
    msg = '{{"line_id":"L1","machine_id":"M1","cycle_time_sec":{c},"status_code":1}}'
    first = [(1, when, "gw", "a", msg.format(c=1)), (2, when, "gw", "b", msg.format(c=2)),
             (3, when, "gw", "a", msg.format(c=9)), (4, when, "gw", "c", '{"line_id":1}')]
    later = [(5, when, "gw", "b", msg.format(c=7)), (6, when, "gw", "d", msg.format(c=4))]
    land = f"{scratch}/inbox"
    spark.createDataFrame(first, S.INBOX).coalesce(1).write.parquet(f"{land}/a")
    table = f"{scratch}/telemetry"
    telemetry_df(spark, [(100, "L", "M", "2024-01-01 08:00:00", "1.00", 1, 0, 1)]).write.parquet(table)
    args = dict(telemetry_path=table, log_path=f"{scratch}/messages", checkpoint=f"{scratch}/chk",
                available_now=True)
    _drain(ingest.start_ingest(spark, f"{land}/*", reasons, **args))
    spark.createDataFrame(later, S.INBOX).coalesce(1).write.parquet(f"{land}/b")
    _drain(ingest.start_ingest(spark, f"{land}/*", reasons, **args))
    got = spark.read.schema(S.TELEMETRY).parquet(table).collect()
    assert sorted((r.event_id, str(r.cycle_time_sec)) for r in got) == [
        (100, "1.00"), (101, "1.00"), (102, "2.00"), (103, "4.00")]
    rejected = MessageLog(spark, f"{scratch}/messages", table).rejected().collect()
    assert [(r.inbox_id, r.field) for r in rejected] == [(4, "line_id")]


def test_first_deliveries_of_many_messages_in_one_step():
    import pyarrow as pa
    from linewatch.streaming import ingest
    # Made-up messages: 5,000 ids delivered three times, the latest delivery first.
    ids = list(range(15_000, 0, -1))
    rows = pa.table({"inbox_id": ids, "device_msg_id": [f"m{i % 5_000}" for i in ids]})
    first = ingest._earliest(rows).to_pydict()
    assert sorted(first["inbox_id"]) == list(range(1, 5_001))
    assert all(f"m{i % 5_000}" == m for i, m in zip(first["inbox_id"], first["device_msg_id"]))


def test_table_of_micro_batches_merges_itself(spark, scratch):
    schema = feeds.BREAKDOWN_SCHEMA
    table = io.BatchTable(f"{scratch}/t", schema, key="event_id", range_width=7, merge_every=4)
    rows = lambda *ids: spark.createDataFrame([(i, "L", "M", None, 3, "Jam", None) for i in ids], schema)
    ids = lambda df: sorted(r.event_id for r in df.collect())
    early = None
    for batch in range(19):
        # each micro-batch brings a new event and copies of the last one and of the first
        fresh = table.unseen(rows(*{batch, max(batch - 1, 0), 0}), "event_id", batch)
        assert ids(fresh) == [batch]
        table.write(fresh, batch)
        early = early or table.read(spark)
    assert ids(early) == [0]  # planned before any merge
    merged, rest = table._live(spark)
    assert len(merged) + len(rest) <= 8 and ids(table.read(spark)) == list(range(19))
    table.write(table.unseen(rows(18, 3), "event_id", 18), 18)  # repeated after a stop
    assert ids(table.read(spark)) == list(range(19))
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write(rows(1), 1)
    # A merge that stopped halfway leaves rows without the mark of a finished write.
    os.makedirs(f"{scratch}/t/merged/0-17-stopped")
    table.merge(spark)
    merged, rest = table._live(spark)
    assert merged[-1][1] == 17 and rest == [18] and ids(table.read(spark)) == list(range(19))
    assert len(table.superseded(spark)) >= 18
    assert not {m[2] for m in merged} & set(table.superseded(spark))
