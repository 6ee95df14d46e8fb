"""Run a streaming job over a table folder to completion and read its sink.

Each function streams the folder's tables with ``trigger(availableNow=True)``
into a fresh work folder under the session's checkpoint folder, waits for
the stream to drain, and returns the sink as a batch DataFrame. This is how
a stream is backfilled over history, and how its result is compared with the
batch job computing the same thing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewatch.session import work_dir
from linewatch.sources import tables as T
from linewatch.streaming import feeds, io, monitor, trouble


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def alert_monitor(spark: SparkSession, root: str, start_after: int = 0) -> DataFrame:
    """Live monitor alerts over the whole telemetry table."""
    base = work_dir(spark, "alert_monitor")
    _drain(monitor.start_monitor(
        spark, io.table_glob(root, "machine_telemetry"), T.reasons(spark, root),
        f"{base}/alerts", f"{base}/checkpoint", start_after=start_after, available_now=True))
    return monitor.read_alerts(spark, f"{base}/alerts")


def breakdown_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One breakdown alert per unplanned-downtime event in the telemetry table."""
    base = work_dir(spark, "breakdown_alerts")
    _drain(feeds.start_breakdown_alerts(
        spark, io.table_glob(root, "machine_telemetry"), T.reasons(spark, root),
        f"{base}/alerts", f"{base}/checkpoint", available_now=True))
    return io.BatchTable(f"{base}/alerts", feeds.BREAKDOWN_SCHEMA, key="event_id").read(spark)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Joined events passing the cycle-time gate (rejects go to a quarantine sink)."""
    base = work_dir(spark, "quality_gate")
    _drain(feeds.start_quality_gate(
        spark, io.table_glob(root, "machine_telemetry"), T.reasons(spark, root),
        f"{base}/passed", f"{base}/quarantine", f"{base}/checkpoint", available_now=True))
    return io.BatchTable(f"{base}/passed", feeds.ENRICHED_SCHEMA, key="event_id").read(spark)


def recent_feed(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The live feed of the newest joined events after streaming the table."""
    base = work_dir(spark, "recent_feed")
    _drain(feeds.start_recent_feed(
        spark, io.table_glob(root, "machine_telemetry"), T.reasons(spark, root),
        f"{base}/feed", f"{base}/checkpoint", n=n, available_now=True))
    return io.Snapshots(f"{base}/feed", feeds.STATUS_SCHEMA).latest(spark) \
        .orderBy("event_id", ascending=False)


def live_status(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's latest state and health colour after streaming the table."""
    base = work_dir(spark, "live_status")
    _drain(feeds.start_live_status(
        spark, io.table_glob(root, "machine_telemetry"), T.reasons(spark, root),
        f"{base}/status", f"{base}/checkpoint", available_now=True))
    return io.Snapshots(f"{base}/status", feeds.LIVE_STATUS_SCHEMA).latest(spark)


def silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Silences of machines over the telemetry table, open ones with a null ``resumed_at``."""
    base = work_dir(spark, "silence_alerts")
    _drain(trouble.start_silence_alerts(spark, io.table_glob(root, "machine_telemetry"), f"{base}/alerts",
                                        f"{base}/checkpoint", available_now=True))
    return trouble.read_silences(spark, f"{base}/alerts")


BREAKDOWN_ALERTS_SQL = """
SELECT DISTINCT event_id, line_id, machine_id, "timestamp", status_code, status_name,
  cycle_time_sec AS lost_seconds
FROM machine_telemetry t JOIN downtime_reasons r USING (status_code)
WHERE category = 'Unplanned Downtime' AND cycle_time_sec > 0
"""

QUALITY_GATE_SQL = """
SELECT DISTINCT t.*, r.status_name, r.category
FROM machine_telemetry t JOIN downtime_reasons r USING (status_code) WHERE cycle_time_sec > 0
"""

LIVE_STATUS_SQL = """
SELECT line_id, machine_id, event_id, "timestamp", status_name, category, good_units, defect_units,
  cycle_time_sec,
  CASE WHEN category = 'Unplanned Downtime' THEN 'red' WHEN defect_units > 0 THEN 'orange'
       ELSE 'green' END AS health
FROM (
  SELECT DISTINCT ON (line_id, machine_id) * FROM machine_telemetry t
  JOIN downtime_reasons r USING (status_code) ORDER BY line_id, machine_id, event_id DESC)
"""

RECENT_FEED_SQL = """
SELECT DISTINCT event_id, "timestamp", line_id, machine_id, status_name, category, good_units,
  defect_units, cycle_time_sec
FROM machine_telemetry t JOIN downtime_reasons r USING (status_code)
ORDER BY event_id DESC LIMIT 10
"""

SILENCE_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, line_id, machine_id, "timestamp" AS t FROM machine_telemetry),
m AS (SELECT *, max(t) OVER (PARTITION BY line_id, machine_id ORDER BY event_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS silent_from FROM e)
SELECT line_id, machine_id, silent_from, t AS resumed_at FROM m WHERE t > silent_from + INTERVAL 1 hour
UNION ALL SELECT line_id, machine_id, max(t), NULL FROM e GROUP BY line_id, machine_id
HAVING max(t) + INTERVAL 1 hour < (SELECT max(t) FROM e)
"""
