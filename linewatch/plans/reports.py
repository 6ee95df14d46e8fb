"""Telemetry report jobs: defects, losses, activity, coverage, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewatch.functions.timecols import MICROS_PER_HOUR
from linewatch.operators import alerts as AL
from linewatch.operators import events as E
from linewatch.operators import reports as R
from linewatch.operators import scans
from linewatch.plans.alerts import DOWNTIME_RUNS_SQL
from linewatch.sources import tables as T


def line_defect_rate(spark: SparkSession, root: str) -> DataFrame:
    """Defect rate per production line over all telemetry."""
    ev = E.distinct_events(T.telemetry(spark, root),
                           ["line_id", "good_units", "defect_units"])
    return R.line_defect_rate(ev)


def machine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and good/defective unit totals per machine."""
    ev = E.distinct_events(T.telemetry(spark, root),
                           ["line_id", "machine_id", "good_units", "defect_units"])
    return R.machine_counts(ev)


def downtime_losses(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and lost seconds per machine and non-running status, worst first."""
    tel = E.non_running(T.telemetry(spark, root))
    j = E.joined_events(tel, T.reasons(spark, root),
                        ["line_id", "machine_id", "cycle_time_sec", "status_code"])
    return R.downtime_losses(j)


def line_hourly_output(spark: SparkSession, root: str) -> DataFrame:
    """Cycles, machines and units per production line and UTC hour."""
    j = E.joined_events(T.telemetry(spark, root), T.reasons(spark, root),
                        ["line_id", "machine_id", "timestamp", "good_units", "defect_units"])
    return R.line_hourly_output(j)


def non_running_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events in a known state other than running."""
    return E.distinct_events(E.non_running(T.telemetry(spark, root)))


def quality_gate_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events whose cycle time is missing, zero or negative."""
    return E.distinct_events(E.gate_rejects(T.telemetry(spark, root)))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The largest stored event_id (0 when empty): the monitor's first cursor."""
    return E.high_water_mark(T.telemetry(spark, root))


def events_after_cursor(spark: SparkSession, root: str, last_id: int = 0) -> DataFrame:
    """Distinct events with an id above the cursor, whatever their time."""
    return E.distinct_events(E.after_cursor(T.telemetry(spark, root), last_id))


def machine_activity(spark: SparkSession, root: str) -> DataFrame:
    """When, by which ids and how much each machine reported."""
    ev = E.distinct_events(T.telemetry(spark, root),
                           ["event_id", "line_id", "machine_id", "timestamp"])
    return R.machine_activity(ev)


def silent_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours with no telemetry between a machine's first and last reported hour."""
    return R.silent_hours(T.telemetry(spark, root))


def late_arrivals(spark: SparkSession, root: str, threshold_us: int = MICROS_PER_HOUR,
                  range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Events far behind what their machine had already reported."""
    return R.late_arrivals(T.telemetry(spark, root), threshold_us, range_width)


def missing_standards(spark: SparkSession, root: str) -> DataFrame:
    """Machine ids falling back to the default ideal cycle time."""
    ev = T.telemetry(spark, root).select("event_id", "machine_id", "line_id")
    return R.missing_standards(ev, T.standards(spark, root))


def unjoined_events(spark: SparkSession, root: str) -> DataFrame:
    """Per machine, events lost to status-joined reports (NULL or unknown status)."""
    ev = T.telemetry(spark, root).select("event_id", "line_id", "machine_id", "status_code",
                                         "good_units", "defect_units")
    return R.unjoined_events(ev, T.reasons(spark, root))


def cycle_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 running cycle time per machine."""
    ev = E.distinct_events(T.telemetry(spark, root),
                           ["line_id", "machine_id", "status_code", "cycle_time_sec"])
    return R.cycle_time_quantiles(ev)


def downtime_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90 stop duration per downtime reason."""
    tel = E.non_running(T.telemetry(spark, root))
    j = E.joined_events(tel, T.reasons(spark, root), ["cycle_time_sec", "status_code"])
    return R.downtime_duration_quantiles(j)


def stop_frequency(spark: SparkSession, root: str,
                   range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Per machine: operating time, unplanned stops, MTBF and MTTR."""
    reasons = T.reasons(spark, root)
    tagged = AL.tag_runs(E.enrich(T.telemetry(spark, root), reasons), range_width)
    return R.stop_frequency(tagged, AL.collapse_runs(tagged, reasons))


def standards_drift(spark: SparkSession, root: str) -> DataFrame:
    """Machines whose median running seconds per unit drift from their standard."""
    ev = E.distinct_events(T.telemetry(spark, root),
                           ["machine_id", "status_code", "cycle_time_sec", "good_units",
                            "defect_units"])
    return R.standards_drift(ev, T.standards(spark, root))


# Reference SQL (DuckDB). Integer hundredths keep the rounding exact.
LINE_DEFECT_RATE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM machine_telemetry),
a AS (
  SELECT line_id, count(*) AS total_cycles, sum(good_units)::BIGINT AS total_good_units,
    sum(defect_units)::BIGINT AS total_defect_units,
    sum(good_units::BIGINT + defect_units::BIGINT)::HUGEINT AS produced
  FROM ev GROUP BY line_id)
SELECT line_id, total_cycles, total_good_units, total_defect_units,
  CASE WHEN coalesce(produced, 0) = 0 THEN NULL ELSE
    ((sign(total_defect_units) * sign(produced) * ((2 * 10000 * abs(total_defect_units::HUGEINT)
      + abs(produced)) // (2 * abs(produced)))) / 100)::DECIMAL(12,2) END AS defect_rate_pct
FROM a
"""

MACHINE_COUNTS_SQL = """
SELECT line_id, machine_id, count(*) AS event_count, sum(good_units)::BIGINT AS good,
  sum(defect_units)::BIGINT AS defect
FROM (SELECT DISTINCT * FROM machine_telemetry) GROUP BY ALL
"""

DOWNTIME_LOSSES_SQL = """
SELECT line_id, machine_id, status_name, category, count(*) AS incident_count,
  sum(cycle_time_sec)::DECIMAL(16,2) AS total_lost_time_seconds
FROM (SELECT DISTINCT * FROM machine_telemetry) t JOIN downtime_reasons r USING (status_code)
WHERE status_code <> 1 GROUP BY ALL
"""

LINE_HOURLY_OUTPUT_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_bucket, line_id, count(*) AS cycles,
  count(DISTINCT machine_id) AS machines, sum(good_units)::BIGINT AS good,
  sum(defect_units)::BIGINT AS defect
FROM (SELECT DISTINCT * FROM machine_telemetry) t JOIN downtime_reasons r USING (status_code)
GROUP BY ALL
"""

NON_RUNNING_EVENTS_SQL = """
SELECT DISTINCT * FROM machine_telemetry WHERE status_code <> 1
"""

QUALITY_GATE_REJECTS_SQL = """
SELECT DISTINCT * FROM machine_telemetry WHERE cycle_time_sec IS NULL OR cycle_time_sec <= 0
"""

HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(event_id), 0)::BIGINT AS max_event_id FROM machine_telemetry
"""

EVENTS_AFTER_CURSOR_SQL = """
SELECT DISTINCT * FROM machine_telemetry WHERE event_id > 0
"""

MACHINE_ACTIVITY_SQL = """
SELECT line_id, machine_id, count(*) AS events, min(event_id) AS first_event_id,
  max(event_id) AS last_event_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT DISTINCT * FROM machine_telemetry) GROUP BY ALL
"""

SILENT_HOURS_SQL = """
WITH h AS (
  SELECT DISTINCT line_id, machine_id, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_bucket
  FROM machine_telemetry),
s AS (SELECT line_id, machine_id, min(hour_bucket) AS lo, max(hour_bucket) AS hi FROM h GROUP BY ALL),
e AS (
  SELECT line_id, machine_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_bucket FROM s)
SELECT * FROM e EXCEPT SELECT * FROM h
"""

LATE_ARRIVALS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, line_id, machine_id, "timestamp" FROM machine_telemetry),
m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY line_id, machine_id ORDER BY event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM ev)
SELECT event_id, line_id, machine_id, "timestamp",
  (epoch_us(seen) - epoch_us("timestamp"))::BIGINT AS lateness_us
FROM m WHERE epoch_us(seen) - epoch_us("timestamp") > 3600000000
"""

MISSING_STANDARDS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, machine_id, line_id FROM machine_telemetry)
SELECT ev.machine_id, CASE WHEN any_value(s.machine_id) IS NULL THEN 'no_row' ELSE 'null_value' END AS reason,
  count(*) AS events, count(DISTINCT line_id) AS lines
FROM ev LEFT JOIN machine_standards s ON s.machine_id = ev.machine_id
WHERE s.ideal_cycle_time_sec IS NULL GROUP BY ev.machine_id
"""

UNJOINED_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM machine_telemetry)
SELECT line_id, machine_id, count(*) FILTER (WHERE ev.status_code IS NULL) AS null_status,
  count(*) FILTER (WHERE ev.status_code IS NOT NULL) AS unknown_status,
  sum(good_units)::BIGINT AS good, sum(defect_units)::BIGINT AS defect
FROM ev LEFT JOIN downtime_reasons r ON r.status_code = ev.status_code
WHERE r.status_code IS NULL GROUP BY ALL
"""

STOP_FREQUENCY_SQL = f"""
WITH runs AS ({DOWNTIME_RUNS_SQL}),
ev AS (SELECT DISTINCT t.*, r.category FROM machine_telemetry t JOIN downtime_reasons r USING (status_code)),
m AS (SELECT DISTINCT line_id, machine_id FROM ev),
op AS (SELECT line_id, machine_id, sum(cycle_time_sec) AS op FROM ev WHERE status_code = 1 GROUP BY ALL),
u AS (SELECT line_id, machine_id, count(*) AS n, sum(lost_seconds) AS lost FROM runs
      WHERE category = 'Unplanned Downtime' GROUP BY ALL)
SELECT m.line_id, m.machine_id, coalesce(op, 0)::DECIMAL(18,2) AS operating_sec,
  coalesce(n, 0)::BIGINT AS unplanned_stops, coalesce(lost, 0)::DECIMAL(18,2) AS unplanned_lost_sec,
  CASE WHEN n > 0 THEN ((sign(coalesce(op, 0)) * ((2 * abs(round(coalesce(op, 0) * 100)::HUGEINT) + n)
    // (2 * n))) / 100)::DECIMAL(18,2) END AS mtbf_sec,
  CASE WHEN n > 0 THEN ((sign(lost) * ((2 * abs(round(lost * 100)::HUGEINT) + n) // (2 * n))) / 100)::DECIMAL(18,2) END AS mttr_sec
FROM m LEFT JOIN op USING (line_id, machine_id) LEFT JOIN u USING (line_id, machine_id)
"""
