"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os

from linewatch.plans import alerts, live, oee, reports
from linewatch.sources import tables as T


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_oee_plan(spark, sf001):
    plan = _plan(oee.hourly_oee(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # one shuffle for the dedupe and one for the machine-hour aggregate, each
    # after a map-side partial aggregate; dimensions are broadcast
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("HashAggregate") == 4
    assert "PushedFilters: [IsNotNull(status_code)]" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(reports.line_defect_rate(spark, sf001))
    # only the id (for the dedupe) and the three reported columns are read
    assert "ReadSchema: struct<event_id:bigint,line_id:string,good_units:int,defect_units:int>" in plan


def test_cursor_reaches_scan(spark, sf001):
    plan = _plan(reports.events_after_cursor(spark, sf001, last_id=100))
    assert "GreaterThan(event_id,100)" in plan


def test_range_read_prunes(spark, sf001):
    from linewatch.plans import mart_reports
    plan = _plan(mart_reports.mart_range_read(spark, sf001))
    assert "GreaterThanOrEqual(hour_bucket" in plan and "LessThan(hour_bucket" in plan


def test_streaks_split_by_range(spark, sf001):
    plan = _plan(alerts.defect_streaks(spark, sf001))
    # windows are partitioned by machine *and* event-id range, never machine alone
    assert "Window" in plan
    assert "hashpartitioning(line_id" in plan and "_range" in plan
    assert "PythonUDF" not in plan


def test_latest_status_aggregates_map_side(spark, sf001):
    plan = _plan(live.latest_status(spark, sf001))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_declared_schema_is_enforced(spark, scratch, sf001):
    from pyspark.sql import functions as F
    bad = spark.read.parquet(os.path.join(sf001, "machine_telemetry.parquet")) \
        .withColumn("event_id", F.col("event_id").cast("string"))
    bad.write.parquet(f"{scratch}/machine_telemetry.parquet")
    import pytest
    with pytest.raises(Exception):
        T.telemetry(spark, scratch).collect()


def test_dedupe_combines_map_side(spark, sf001):
    # every shuffle that feeds a dedupe or a per-machine scan is preceded by a
    # map-side aggregate, so a hot group of copies is collapsed before it
    for df in (oee.hourly_oee(spark, sf001), alerts.defect_streaks(spark, sf001)):
        plan = _plan(df)
        first_exchange = plan.rindex("Exchange hashpartitioning")
        assert "HashAggregate" in plan[first_exchange:]


def test_scale_settings():
    from linewatch.session import scale_settings
    conf = scale_settings(20 * (1 << 40))
    assert int(conf["spark.sql.shuffle.partitions"]) == 81920
    assert int(scale_settings(1)["spark.sql.shuffle.partitions"]) == 8


def test_distinct_machine_counts_without_expand(spark, sf001):
    for df in (reports.line_hourly_output(spark, sf001), reports.missing_standards(spark, sf001),
               alerts.hourly_alert_counts(spark, sf001)):
        assert "Expand" not in _plan(df)


def test_constraint_check_keeps_one_mask_per_event(spark, sf001):
    from linewatch.plans import mart
    plan = _plan(mart.telemetry_constraint_violations(spark, sf001))
    assert "partial_bit_or" in plan and "partial_max" not in plan


def test_downtime_runs_sum_up_ranges_without_sorting(spark, sf001):
    assert "SortAggregate" not in _plan(alerts.downtime_runs(spark, sf001))


def test_alerts_scan_without_reset_ids(spark, sf001):
    assert "_rid" not in _plan(alerts.event_alerts(spark, sf001))
    assert "_rid" in _plan(alerts.quality_spike_episodes(spark, sf001))
