"""OEE jobs over a warehouse folder: hourly OEE and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewatch.operators import events as E
from linewatch.operators import oee as O
from linewatch.sources import tables as T

OEE_INPUT = ["event_id", "line_id", "machine_id", "timestamp", "cycle_time_sec",
             "good_units", "defect_units", "status_code"]


def _joined(spark: SparkSession, root: str) -> DataFrame:
    return E.joined_events(T.telemetry(spark, root), T.reasons(spark, root), OEE_INPUT)


def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events with a known status, with status name and category."""
    return E.enriched_columns(_joined(spark, root))


def hourly_units(spark: SparkSession, root: str) -> DataFrame:
    """Cycles and good/defect/produced units per machine and UTC hour."""
    return O.hourly_units(_joined(spark, root))


def time_in_state(spark: SparkSession, root: str) -> DataFrame:
    """Seconds operating, in unplanned/planned downtime and idle per machine-hour."""
    return O.time_in_state(_joined(spark, root))


def hourly_oee(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OEE per machine with counts, time in state and pillars."""
    return O.hourly_oee(_joined(spark, root), T.standards(spark, root))


def gated_hourly_oee(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OEE from events whose cycle time passes the quality gate."""
    return O.hourly_oee(E.gate_passes(_joined(spark, root)), T.standards(spark, root))


def ideal_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """The ideal seconds per unit used for every machine_id in telemetry."""
    ids = T.telemetry(spark, root).select("machine_id").distinct()
    return O.ideal_times(ids, T.standards(spark, root))


def touched_hours(spark: SparkSession, root: str, last_id: int = 0) -> DataFrame:
    """Machine-hours holding joined events newer than ``last_id``."""
    tel = E.after_cursor(T.telemetry(spark, root), last_id)
    return O.touched_hours(E.joined_events(tel, T.reasons(spark, root), OEE_INPUT))


def oee_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and UTC day: availability, speed and quality losses in seconds."""
    return O.loss_breakdown(_joined(spark, root), T.standards(spark, root))


# Reference SQL (DuckDB) for hourly_oee. Percentages are integer hundredths
# rounded half away from zero, because DuckDB divides decimals as doubles.
HOURLY_OEE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM machine_telemetry),
j AS (
  SELECT ev.*, r.category FROM ev JOIN downtime_reasons r USING (status_code)),
m AS (
  SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_bucket, line_id, machine_id,
    count(*) AS total_cycles,
    sum(good_units)::BIGINT AS total_good_units,
    sum(defect_units)::BIGINT AS total_defect_units,
    sum(good_units::BIGINT + defect_units::BIGINT)::BIGINT AS total_produced_units,
    sum(CASE WHEN status_code = 1 THEN cycle_time_sec ELSE 0 END)::DECIMAL(10,2) AS operating_time_sec,
    sum(CASE WHEN category = 'Unplanned Downtime' THEN cycle_time_sec ELSE 0 END)::DECIMAL(10,2) AS unplanned_downtime_sec,
    sum(CASE WHEN category = 'Planned Maintenance' THEN cycle_time_sec ELSE 0 END)::DECIMAL(10,2) AS planned_downtime_sec,
    sum(CASE WHEN category = 'Idle' THEN cycle_time_sec ELSE 0 END)::DECIMAL(10,2) AS idle_time_sec
  FROM j GROUP BY ALL),
c AS (
  SELECT m.*,
    (round(operating_time_sec * 100)::HUGEINT) AS op_c,
    (round((operating_time_sec + unplanned_downtime_sec) * 100)::HUGEINT) AS au_c,
    (round(coalesce(s.ideal_cycle_time_sec, 10.00) * 100)::HUGEINT) AS ideal_c
  FROM m LEFT JOIN (SELECT * FROM machine_standards WHERE ideal_cycle_time_sec IS NOT NULL) s
    USING (machine_id)),
h AS (
  SELECT *,
    CASE WHEN au_c = 0 THEN 0 ELSE
      sign(op_c) * sign(au_c) * ((2 * 10000 * abs(op_c) + abs(au_c)) // (2 * abs(au_c))) END AS a_h,
    CASE WHEN op_c = 0 OR total_produced_units IS NULL THEN 10000 ELSE
      least(sign(ideal_c * total_produced_units) * sign(op_c) *
        ((2 * 10000 * abs(ideal_c * total_produced_units) + abs(op_c)) // (2 * abs(op_c))), 10000) END AS p_h,
    CASE WHEN coalesce(total_produced_units, 0) = 0 THEN 0 ELSE
      sign(total_good_units) * sign(total_produced_units) *
        ((2 * 10000 * abs(total_good_units::HUGEINT) + abs(total_produced_units)) // (2 * abs(total_produced_units))) END AS q_h
  FROM c)
SELECT hour_bucket, line_id, machine_id, total_cycles, total_good_units, total_defect_units,
  total_produced_units, operating_time_sec, unplanned_downtime_sec, planned_downtime_sec, idle_time_sec,
  (a_h / 100)::DECIMAL(5,2) AS availability_pct,
  (p_h / 100)::DECIMAL(5,2) AS performance_pct,
  (q_h / 100)::DECIMAL(5,2) AS quality_pct,
  ((sign(a_h * p_h * q_h) * ((2 * abs(a_h * p_h * q_h) + 100000000) // 200000000)) / 100)::DECIMAL(5,2) AS oee_pct
FROM h
"""

ENRICHED_EVENTS_SQL = """
SELECT DISTINCT t.*, r.status_name, r.category
FROM machine_telemetry t JOIN downtime_reasons r USING (status_code)
"""

HOURLY_UNITS_SQL = f"""
SELECT hour_bucket, line_id, machine_id, total_cycles, total_good_units, total_defect_units,
  total_produced_units FROM ({HOURLY_OEE_SQL})
"""

TIME_IN_STATE_SQL = f"""
SELECT hour_bucket, line_id, machine_id, operating_time_sec, unplanned_downtime_sec,
  planned_downtime_sec, idle_time_sec FROM ({HOURLY_OEE_SQL})
"""

GATED_HOURLY_OEE_SQL = HOURLY_OEE_SQL.replace(
    "WITH ev AS (SELECT DISTINCT * FROM machine_telemetry)",
    "WITH ev AS (SELECT DISTINCT * FROM machine_telemetry WHERE cycle_time_sec > 0)")

IDEAL_CYCLE_TIMES_SQL = """
SELECT t.machine_id, coalesce(s.ideal_cycle_time_sec, 10.00)::DECIMAL(6,2) AS ideal_cycle_time_sec,
  s.ideal_cycle_time_sec IS NOT NULL AS has_standard
FROM (SELECT DISTINCT machine_id FROM machine_telemetry) t
LEFT JOIN (SELECT * FROM machine_standards WHERE ideal_cycle_time_sec IS NOT NULL) s USING (machine_id)
"""

TOUCHED_HOURS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_bucket, line_id, machine_id, count(*) AS new_events
FROM (SELECT DISTINCT * FROM machine_telemetry WHERE event_id > 0) t
JOIN downtime_reasons r USING (status_code) GROUP BY ALL
"""

OEE_LOSSES_SQL = """
WITH j AS (
  SELECT DISTINCT t.*, r.category FROM machine_telemetry t JOIN downtime_reasons r USING (status_code)),
h AS (
  SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_bucket, line_id, machine_id,
    sum(good_units)::BIGINT AS good, sum(defect_units)::BIGINT AS defect,
    sum(good_units::BIGINT + defect_units::BIGINT)::BIGINT AS produced,
    sum(CASE WHEN status_code = 1 THEN cycle_time_sec ELSE 0 END) AS op,
    sum(CASE WHEN category = 'Unplanned Downtime' THEN cycle_time_sec ELSE 0 END) AS unplanned,
    sum(CASE WHEN category = 'Planned Maintenance' THEN cycle_time_sec ELSE 0 END) AS planned,
    sum(CASE WHEN category = 'Idle' THEN cycle_time_sec ELSE 0 END) AS idle
  FROM j GROUP BY ALL),
x AS (
  SELECT h.*, coalesce(s.ideal_cycle_time_sec, 10.00) AS ideal
  FROM h LEFT JOIN (SELECT * FROM machine_standards WHERE ideal_cycle_time_sec IS NOT NULL) s
    USING (machine_id))
SELECT CAST(hour_bucket AS DATE) AS day, line_id, machine_id,
  sum(op)::DECIMAL(18,2) AS operating_time_sec, sum(planned)::DECIMAL(18,2) AS planned_downtime_sec,
  sum(idle)::DECIMAL(18,2) AS idle_time_sec, sum(unplanned)::DECIMAL(18,2) AS availability_loss_sec,
  sum(run - lost - least(ideal * coalesce(good, 0), run - lost))::DECIMAL(18,2) AS speed_loss_sec,
  sum(lost)::DECIMAL(18,2) AS quality_loss_sec,
  sum(least(ideal * coalesce(good, 0), run - lost))::DECIMAL(18,2) AS valuable_sec
FROM (SELECT *, greatest(op, 0) AS run, least(ideal * coalesce(defect, 0), greatest(op, 0)) AS lost FROM x)
GROUP BY ALL
"""
