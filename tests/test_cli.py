"""Live and scheduled jobs started from the command line on small tables."""

from __future__ import annotations

import datetime as dt

from linewatch import schemas as S
from linewatch.__main__ import main
from linewatch.plans import mart
from linewatch.sources import tables as T
from linewatch.streaming import feeds, io, monitor
from telemetry_rows import telemetry_df


def test_jobs_share_one_warehouse(spark, reasons, standards, scratch):
    root = f"{scratch}/wh"
    when = dt.datetime(2024, 6, 15, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up readings: a breakdown is stored, a run of a machine comes through the inbox.
    telemetry_df(spark, [(1, "L1", "M1", "2024-06-15 11:00:00", "30.00", 0, 0, 3)]).write.parquet(
        T.table_path(root, "machine_telemetry"))
    reasons.write.parquet(T.table_path(root, "downtime_reasons"))
    standards.write.parquet(T.table_path(root, "machine_standards"))
    spark.createDataFrame([(1, when, "gw", "a", '{"line_id":"L1","machine_id":"M2","cycle_time_sec":9,'
                                                '"good_units":1,"status_code":1}')],
                          S.INBOX).write.parquet(T.table_path(root, "telemetry_inbox"))
    live = lambda job, *options: main([job, "--root", root, *options, "--checkpoint",
                                       f"{scratch}/chk-{job}", "--once"])

    assert main(["ingest", "--root", root, "--messages", f"{scratch}/messages"]) == 0
    assert main(["ingest", "--root", root, "--messages", f"{scratch}/messages"]) == 0
    assert sorted(r.event_id for r in T.telemetry(spark, root).collect()) == [1, 2]
    assert live("live-status", "--out", f"{scratch}/status") == 0
    status = io.Snapshots(f"{scratch}/status", feeds.LIVE_STATUS_SCHEMA).latest(spark)
    assert sorted((r.machine_id, r.event_id) for r in status.collect()) == [("M1", 1), ("M2", 2)]
    assert live("maintain", "--summary", f"{scratch}/summary", "--log", f"{scratch}/log") == 0
    assert sorted(r.machine_id for r in mart.read_summary(spark, f"{scratch}/summary").collect()) == ["M1", "M2"]

    # The monitor starts after the events stored by then.
    assert live("monitor", "--out", f"{scratch}/alerts") == 0
    telemetry_df(spark, [(3, "L1", "M1", "2024-06-15 13:00:00", "60.00", 0, 0, 3)]).write.mode("append").parquet(
        T.table_path(root, "machine_telemetry"))
    assert live("monitor", "--out", f"{scratch}/alerts") == 0
    assert [r.event_id for r in monitor.read_alerts(spark, f"{scratch}/alerts").collect()] == [3]
