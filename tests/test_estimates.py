"""Approximate answers checked against exact ones, and the risk model by held-out AUC."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from linewatch.plans import reports, risk


def _ranks_ok(values: list, got, q: float) -> bool:
    """``got`` is one of the values whose rank lies within 1% of n of rank ceil(q*n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cycle_time_quantiles(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT line_id, machine_id, list(cycle_time_sec ORDER BY cycle_time_sec) FROM "
        f"(SELECT DISTINCT * FROM '{sf}/machine_telemetry.parquet') "
        f"WHERE status_code = 1 AND cycle_time_sec > 0 GROUP BY ALL").fetchall()
    exact = {(a, b): v for a, b, v in rows}
    got = reports.cycle_time_quantiles(spark, sf).collect()
    assert {(r.line_id, r.machine_id) for r in got} == set(exact)
    for r in got:
        values = exact[(r.line_id, r.machine_id)]
        assert r.events == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _ranks_ok(values, v, q), (r.line_id, r.machine_id, q)


def test_downtime_duration_quantiles(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT status_code, list(cycle_time_sec ORDER BY cycle_time_sec) FROM "
        f"(SELECT DISTINCT * FROM '{sf001}/machine_telemetry.parquet') t "
        f"JOIN '{sf001}/downtime_reasons.parquet' USING (status_code) "
        f"WHERE status_code <> 1 AND cycle_time_sec > 0 GROUP BY ALL").fetchall()
    exact = dict(rows)
    got = reports.downtime_duration_quantiles(spark, sf001).collect()
    assert {r.status_code for r in got} == set(exact)
    for r in got:
        values = exact[r.status_code]
        assert r.events == len(values)
        assert _ranks_ok(values, r.p50, 0.5) and _ranks_ok(values, r.p90, 0.9)


def test_risk_model_beats_chance_on_later_hours(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    scored = risk.breakdown_risk_model(spark, sf).collect()
    assert scored and all(0.0 <= r.breakdown_risk <= 1.0 for r in scored)
    # area under ROC on held-out later hours; 0.5 is chance
    assert scored[0].model_test_auc > 0.55
    machines = {(r.line_id, r.machine_id) for r in scored}
    assert len(machines) == len(scored)


def test_standards_drift_median(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT machine_id, list(round(cycle_time_sec / (good_units + defect_units), 4) "
        f"ORDER BY cycle_time_sec / (good_units + defect_units)) FROM "
        f"(SELECT DISTINCT * FROM '{sf}/machine_telemetry.parquet') WHERE status_code = 1 "
        f"AND cycle_time_sec > 0 AND good_units + defect_units > 0 GROUP BY ALL").fetchall()
    exact = dict(rows)
    got = reports.standards_drift(spark, sf).collect()
    assert {r.machine_id for r in got} == set(exact)
    for r in got:
        values = exact[r.machine_id]
        assert r.events == len(values)
        # the engines round the per-unit division at the 4th place differently
        n, target = len(values), math.ceil(0.5 * len(values))
        ranks = [i + 1 for i, v in enumerate(values)
                 if abs(v - float(r.median_sec_per_unit)) <= 0.0001 + 1e-9]
        assert any(abs(k - target) <= 0.01 * n for k in ranks), r.machine_id
        ideal = float(r.ideal_cycle_time_sec)
        want = 100 * (float(r.median_sec_per_unit) - ideal) / ideal
        assert abs(float(r.drift_pct) - want) <= 0.005 + 1e-9
        assert r.drifted == (abs(want) > 10.0)
