"""Live-view jobs: latest machine state, health cards and the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewatch.operators import events as E
from linewatch.operators import status as ST
from linewatch.sources import tables as T


def _joined(spark: SparkSession, root: str) -> DataFrame:
    return E.enrich(T.telemetry(spark, root), T.reasons(spark, root))


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's joined event with the highest event_id."""
    return ST.latest_status(_joined(spark, root))


def machine_health(spark: SparkSession, root: str) -> DataFrame:
    """Health colour and delta text per machine from its latest joined event."""
    return ST.machine_health(latest_status(spark, root))


def line_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per line, machines currently red, orange and green."""
    return ST.line_health_summary(machine_health(spark, root))


def recent_events(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest ``n`` joined events by event_id."""
    return ST.newest_distinct(_joined(spark, root), n).select(*ST.STATUS_COLUMNS)


def events_page(spark: SparkSession, root: str, last_id: int = 0, n: int = 50) -> DataFrame:
    """Keyset page: the next ``n`` joined events after ``last_id``, ascending."""
    joined = E.enrich(T.telemetry(spark, root), T.reasons(spark, root))
    return ST.page_after(joined, last_id, n).select(*ST.PAGE_COLUMNS)


LATEST_STATUS_SQL = """
SELECT DISTINCT ON (line_id, machine_id) event_id, "timestamp", line_id, machine_id, status_name,
  category, good_units, defect_units, cycle_time_sec
FROM machine_telemetry t JOIN downtime_reasons r USING (status_code)
ORDER BY line_id, machine_id, event_id DESC
"""

MACHINE_HEALTH_SQL = f"""
SELECT line_id, machine_id, event_id, status_name, category,
  CASE WHEN category = 'Unplanned Downtime' THEN 'red' WHEN defect_units > 0 THEN 'orange'
       ELSE 'green' END AS health,
  CASE WHEN defect_units > 0 THEN '-' || defect_units::VARCHAR || ' Defect'
       ELSE '+' || good_units::VARCHAR || ' Good' END AS delta
FROM ({LATEST_STATUS_SQL})
"""

LINE_HEALTH_SUMMARY_SQL = f"""
SELECT line_id, count(*) AS machines, count(*) FILTER (WHERE health = 'red') AS red,
  count(*) FILTER (WHERE health = 'orange') AS orange, count(*) FILTER (WHERE health = 'green') AS green
FROM ({MACHINE_HEALTH_SQL}) GROUP BY line_id
"""

RECENT_EVENTS_SQL = """
SELECT DISTINCT event_id, "timestamp", line_id, machine_id, status_name, category, good_units,
  defect_units, cycle_time_sec
FROM machine_telemetry t JOIN downtime_reasons r USING (status_code)
ORDER BY event_id DESC LIMIT 10
"""

EVENTS_PAGE_SQL = """
SELECT DISTINCT event_id, "timestamp", line_id, machine_id, status_code, category, status_name,
  good_units, defect_units, cycle_time_sec
FROM machine_telemetry t JOIN downtime_reasons r USING (status_code)
WHERE event_id > 0 ORDER BY event_id LIMIT 50
"""
