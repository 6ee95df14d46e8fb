"""The reporting run over made-up events: what it counts, and what a failed run leaves."""

from __future__ import annotations

import pytest
from telemetry_rows import telemetry_df

from linewatch.plans import kpi_run, mart
from linewatch.sources import storage


def test_reports_share_one_state_and_survive_failures(spark, reasons, standards, scratch, monkeypatch):
    land, paths = f"{scratch}/land", [f"{scratch}/{p}" for p in ("events", "summary", "log", "reports")]
    run = lambda: {r.line_id: tuple(r)[1:] for r in kpi_run.run_reports(
        spark, f"{land}/*", reasons, standards, *paths).collect()}
    add = lambda name, *rows: telemetry_df(spark, rows).coalesce(1).write.parquet(f"{land}/{name}")
    cycles = lambda: {r.line_id: r.total_cycles for r in kpi_run.read_report(
        spark, paths[3], "line_defect_rate").collect()}
    stop = (3, "L1", "M2", "2024-06-15 10:00:00", "50.00", 0, 0, 3)
    add("a", (1, "L1", "M1", "2024-06-15 10:00:00", "12.00", 3, 1, 1), stop, stop,
        (2, "L1", "M1", "2024-06-15 10:01:00", "50.00", 0, 0, 4),
        (4, "L2", "M1", "2024-06-15 10:00:00", "12.00", 1, 0, None))  # in no report that needs a status
    assert kpi_run.read_report(spark, paths[3], "line_defect_rate") is None
    first = run()
    text = {line: tuple(None if v is None else str(v) for v in row) for line, row in first.items()}
    # two causes of equal length: the smaller machine_id is named
    assert text["L1"][:6] == ("3", "25.00", "100.00", "M1", "Sensor Fault", "4")
    assert text["L2"] == ("1", "0.00", None, None, None, None, None)
    assert run() == first and cycles() == {"L1": 3, "L2": 1}

    # Good units without defect counts break the summary's constraints: it stays, the reports go on.
    add("b", stop, (5, "L2", "M1", "2024-06-15 12:00:00", "12.00", 1, None, 1))
    with monkeypatch.context() as m:  # a run that ends before its set is complete replaces nothing
        def broken(*_):
            raise OSError("made-up storage error")
        m.setattr(storage, "touch", broken)
        with pytest.raises(OSError):
            run()
    assert cycles() == {"L1": 3, "L2": 1}
    assert run()["L2"][0] == 2 and cycles() == {"L1": 3, "L2": 2}
    assert mart.read_summary(spark, paths[1]).count() == 2
    log = spark.read.parquet(paths[2]).orderBy("log_id").collect()
    assert [r.status for r in log] == ["SUCCESS", "SUCCESS", "FAILED", "FAILED"]
