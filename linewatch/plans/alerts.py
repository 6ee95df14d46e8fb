"""Alert-history jobs: classification, streaks and what derives from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewatch import schemas as S
from linewatch.functions import alerts as A
from linewatch.operators import alerts as AL
from linewatch.operators import events as E
from linewatch.operators import scans
from linewatch.sources import tables as T


def _joined(spark: SparkSession, root: str) -> DataFrame:
    return E.enrich(T.telemetry(spark, root), T.reasons(spark, root))


def _streaked(spark: SparkSession, root: str, range_width: int = scans.DEFAULT_RANGE_WIDTH,
              *more: str) -> DataFrame:
    # Copies are removed inside the range-split scan, on its own partitioning.
    return AL.with_streaks(_joined(spark, root), range_width, ["event_id", *S.KEY, *more])


def _typed(spark: SparkSession, root: str) -> DataFrame:
    """Every joined event with its alert type, without the columns of the message."""
    return _streaked(spark, root, scans.DEFAULT_RANGE_WIDTH, "timestamp").withColumn(
        "alert_type", A.alert_type())


def event_alerts(spark: SparkSession, root: str, threshold: int = A.DEFAULT_SPIKE_THRESHOLD,
                 range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Every joined event classified, with its machine's defect streak."""
    return AL.event_alerts(_joined(spark, root), threshold, range_width)


def defect_streaks(spark: SparkSession, root: str,
                   range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """The consecutive-defect counter of each machine after every joined event."""
    return _streaked(spark, root, range_width).select("event_id", *S.KEY, "streak")


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of each type per machine over history."""
    return AL.alert_counts(_typed(spark, root))


def hourly_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per line, UTC hour and type, with the machines raising them."""
    return AL.hourly_alert_counts(_typed(spark, root))


def longest_defect_streaks(spark: SparkSession, root: str,
                           range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Each machine's longest defect streak and the first event reaching it."""
    return AL.longest_streaks(_streaked(spark, root, range_width))


def quality_spike_episodes(spark: SparkSession, root: str,
                           range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Runs of consecutive defect events that escalated to a quality spike."""
    return AL.spike_episodes(_streaked(spark, root, range_width, "timestamp"))


def downtime_runs(spark: SparkSession, root: str,
                  range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Consecutive stop events of one status collapsed into stoppages."""
    return AL.downtime_runs(_joined(spark, root), range_width)


# Reference SQL (DuckDB) for the streak: with n the running count of
# increments, the streak is n minus n at the latest reset.
DEFECT_STREAKS_SQL = """
WITH j AS (
  SELECT DISTINCT t.*, r.category FROM machine_telemetry t JOIN downtime_reasons r USING (status_code)),
f AS (
  SELECT *,
    CASE WHEN cycle_time_sec <= 0 OR category = 'Unplanned Downtime' OR defect_units IS NULL THEN 0
         WHEN defect_units > 0 THEN 1 ELSE 0 END AS inc,
    NOT (cycle_time_sec <= 0 OR category = 'Unplanned Downtime' OR defect_units IS NULL
         OR defect_units > 0) AS rst
  FROM j),
n AS (
  SELECT *, sum(inc) OVER w AS n FROM f
  WINDOW w AS (PARTITION BY line_id, machine_id ORDER BY event_id ROWS UNBOUNDED PRECEDING)),
s AS (
  SELECT *, (n - coalesce(max(CASE WHEN rst THEN n END) OVER (PARTITION BY line_id, machine_id
     ORDER BY event_id ROWS UNBOUNDED PRECEDING), 0))::BIGINT AS streak FROM n)
SELECT event_id, line_id, machine_id, streak FROM s
"""

ALERT_TYPES_SQL = """
WITH j AS (
  SELECT DISTINCT t.*, r.category, r.status_name FROM machine_telemetry t
  JOIN downtime_reasons r USING (status_code)),
f AS (
  SELECT *,
    CASE WHEN cycle_time_sec <= 0 THEN 1 WHEN category = 'Unplanned Downtime' THEN 2
         WHEN defect_units IS NULL THEN 3 WHEN defect_units > 0 THEN 4 ELSE 5 END AS rule
  FROM j),
n AS (
  SELECT *, sum(CASE WHEN rule = 4 THEN 1 ELSE 0 END) OVER w AS n FROM f
  WINDOW w AS (PARTITION BY line_id, machine_id ORDER BY event_id ROWS UNBOUNDED PRECEDING)),
s AS (
  SELECT *, (n - coalesce(max(CASE WHEN rule = 5 THEN n END) OVER (PARTITION BY line_id, machine_id
     ORDER BY event_id ROWS UNBOUNDED PRECEDING), 0))::BIGINT AS streak FROM n)
SELECT *,
  CASE WHEN rule IN (1, 3) THEN 'DATA_QUALITY_ERROR' WHEN rule = 2 THEN 'CRITICAL_BREAKDOWN'
       WHEN rule = 4 AND streak >= 2 THEN 'QUALITY_SPIKE' WHEN rule = 4 THEN 'DEFECT_DETECTED'
       ELSE 'HEALTHY' END AS alert_type
FROM s
"""

EVENT_ALERTS_SQL = f"""
SELECT event_id, line_id, machine_id, "timestamp", status_name, category, alert_type,
  CASE WHEN alert_type IN ('DATA_QUALITY_ERROR', 'QUALITY_SPIKE') THEN 'ERROR'
       WHEN alert_type IN ('CRITICAL_BREAKDOWN', 'DEFECT_DETECTED') THEN 'WARNING'
       ELSE 'INFO' END AS severity, streak
FROM ({ALERT_TYPES_SQL})
"""

ALERT_COUNTS_SQL = f"""
SELECT line_id, machine_id, alert_type, count(*) AS alerts FROM ({ALERT_TYPES_SQL}) GROUP BY ALL
"""

HOURLY_ALERT_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_bucket, line_id, alert_type,
  count(*) AS alerts, count(DISTINCT machine_id) AS machines
FROM ({ALERT_TYPES_SQL}) GROUP BY ALL
"""

LONGEST_DEFECT_STREAKS_SQL = f"""
SELECT line_id, machine_id, max(streak)::BIGINT AS longest,
  CASE WHEN max(streak) > 0 THEN arg_min(event_id, (-streak, event_id)) END AS peak_event_id,
  count(*) AS events
FROM ({DEFECT_STREAKS_SQL}) GROUP BY ALL
"""

QUALITY_SPIKE_EPISODES_SQL = f"""
WITH s AS (
  SELECT d.*, t."timestamp" FROM ({DEFECT_STREAKS_SQL}) d
  JOIN (SELECT DISTINCT event_id, "timestamp" FROM machine_telemetry) t USING (event_id)),
g AS (
  SELECT *, max(CASE WHEN streak = 0 THEN event_id END) OVER (PARTITION BY line_id, machine_id
    ORDER BY event_id ROWS UNBOUNDED PRECEDING) AS ep FROM s)
SELECT line_id, machine_id, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
  count(*) AS events, max(streak)::BIGINT AS peak_streak, min("timestamp") AS start_time,
  max("timestamp") AS end_time
FROM g WHERE streak >= 1 GROUP BY line_id, machine_id, ep HAVING max(streak) >= 2
"""

DOWNTIME_RUNS_SQL = """
WITH j AS (
  SELECT DISTINCT t.*, r.category, r.status_name FROM machine_telemetry t
  JOIN downtime_reasons r USING (status_code)),
b AS (
  SELECT *, CASE WHEN lag(status_code) OVER w IS DISTINCT FROM status_code THEN 1 ELSE 0 END AS brk
  FROM j WINDOW w AS (PARTITION BY line_id, machine_id ORDER BY event_id)),
r AS (
  SELECT *, sum(brk) OVER (PARTITION BY line_id, machine_id ORDER BY event_id
    ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT line_id, machine_id, any_value(status_code) AS status_code, any_value(status_name) AS status_name,
  any_value(category) AS category, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
  count(*) AS events, sum(cycle_time_sec)::DECIMAL(18,2) AS lost_seconds,
  min("timestamp") AS start_time, max("timestamp") AS end_time
FROM r WHERE status_code <> 1 GROUP BY line_id, machine_id, run
"""
