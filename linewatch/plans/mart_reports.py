"""Report jobs over the stored hourly summary and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewatch.operators import audit as AU
from linewatch.operators import mart_reports as M
from linewatch.sources import tables as T

DEFAULT_FROM_HOUR = "2024-06-10 00:00:00+00:00"
DEFAULT_TO_HOUR = "2024-06-12 00:00:00+00:00"


def line_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Lines ranked by the plain average of stored hourly OEE and pillars."""
    return M.line_benchmark(T.summary(spark, root))


def machine_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Machines ranked by the plain average of stored hourly OEE and pillars."""
    return M.machine_benchmark(T.summary(spark, root))


def daily_line_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Per line and UTC day, the plain average of stored hourly OEE and pillars."""
    return M.daily_line_benchmark(T.summary(spark, root))


def hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """The printed hourly OEE report, newest hour first."""
    return M.hourly_report(T.summary(spark, root))


def oee_trend(spark: SparkSession, root: str) -> DataFrame:
    """OEE time series per machine (both key columns), newest hour first."""
    return M.oee_trend(T.summary(spark, root))


def mart_overview(spark: SparkSession, root: str) -> DataFrame:
    """Produced units and the four percentages per stored machine-hour."""
    return M.mart_overview(T.summary(spark, root))


def machine_type_oee(spark: SparkSession, root: str) -> DataFrame:
    """Machine types compared by the plain average of their stored hourly OEE."""
    return M.machine_type_oee(T.summary(spark, root), T.standards(spark, root))


def worst_oee_hours(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` worst stored machine-hours by OEE on each line."""
    return M.worst_oee_hours(T.summary(spark, root), k)


def mart_range_read(spark: SparkSession, root: str, from_hour: str = DEFAULT_FROM_HOUR,
                    to_hour: str = DEFAULT_TO_HOUR) -> DataFrame:
    """Stored summary rows of ``from_hour <= hour_bucket < to_hour`` only."""
    return T.summary_between(spark, T.table_path(root, "hourly_production_summary"),
                             from_hour, to_hour)


def recent_runs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The latest ``n`` runs of the hourly job."""
    return AU.recent_runs(T.run_log(spark, root), n)


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Duration of every run in microseconds; NULL for a crashed run."""
    return AU.run_durations(T.run_log(spark, root))


def daily_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs, failures, crashes, rows upserted and slowest run per job and day."""
    return AU.daily_run_summary(T.run_log(spark, root))


def _mean(c: str) -> str:
    # Exact mean in hundredths, rounded half away from zero.
    return (f"((sign(sum({c})) * ((2 * abs(sum(({c} * 100)::HUGEINT)) + count(*)) // (2 * count(*))))"
            f" / 100)::DECIMAL(5,2)")


_MEANS = ", ".join(f"{_mean(c)} AS {a}" for c, a in [
    ("availability_pct", "avg_availability"), ("performance_pct", "avg_performance"),
    ("quality_pct", "avg_quality"), ("oee_pct", "avg_oee")])

LINE_BENCHMARK_SQL = f"""
SELECT line_id, sum(total_produced_units)::BIGINT AS total_units, {_MEANS}
FROM hourly_production_summary GROUP BY line_id
"""

MACHINE_BENCHMARK_SQL = f"""
SELECT line_id, machine_id, count(*) AS hours, sum(total_produced_units)::BIGINT AS total_units, {_MEANS}
FROM hourly_production_summary GROUP BY line_id, machine_id
"""

DAILY_LINE_BENCHMARK_SQL = f"""
SELECT CAST(hour_bucket AS DATE) AS day, line_id, count(*) AS hours,
  sum(total_produced_units)::BIGINT AS total_units, {_MEANS}
FROM hourly_production_summary GROUP BY ALL
"""

HOURLY_REPORT_SQL = """
SELECT strftime(hour_bucket, '%Y-%m-%d %H:%M') AS hour, line_id, machine_id,
  total_produced_units AS produced, total_good_units AS good, total_defect_units AS defect,
  availability_pct AS avail_pct, performance_pct AS perf_pct, quality_pct AS qual_pct, oee_pct
FROM hourly_production_summary
"""

OEE_TREND_SQL = """
SELECT hour_bucket, line_id, machine_id, availability_pct, performance_pct, quality_pct, oee_pct,
  total_good_units, total_defect_units, unplanned_downtime_sec
FROM hourly_production_summary
"""

MART_OVERVIEW_SQL = """
SELECT hour_bucket, line_id, machine_id, total_produced_units, availability_pct, performance_pct,
  quality_pct, oee_pct
FROM hourly_production_summary
"""

MACHINE_TYPE_OEE_SQL = f"""
SELECT coalesce(s.machine_type, 'UNKNOWN') AS machine_type, count(*) AS hours,
  count(DISTINCT (m.line_id, m.machine_id)) AS machines, {_mean('oee_pct')} AS avg_oee
FROM hourly_production_summary m LEFT JOIN machine_standards s USING (machine_id) GROUP BY 1
"""

WORST_OEE_HOURS_SQL = """
SELECT * FROM (
  SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY oee_pct, hour_bucket, machine_id))::INT AS rank,
    hour_bucket, machine_id, oee_pct, availability_pct, performance_pct, quality_pct
  FROM hourly_production_summary) WHERE rank <= 10
"""

MART_RANGE_READ_SQL = """
SELECT * FROM hourly_production_summary
WHERE hour_bucket >= TIMESTAMPTZ '2024-06-10 00:00:00+00' AND hour_bucket < TIMESTAMPTZ '2024-06-12 00:00:00+00'
"""

RECENT_RUNS_SQL = """
SELECT log_id, job_name, start_time, end_time, status, rows_processed, error_message
FROM etl_run_log ORDER BY log_id DESC LIMIT 10
"""

RUN_DURATIONS_SQL = """
SELECT log_id, job_name, status, start_time, (epoch_us(end_time) - epoch_us(start_time))::BIGINT AS duration_us
FROM etl_run_log
"""

DAILY_RUN_SUMMARY_SQL = """
SELECT job_name, CAST(start_time AS DATE) AS day, count(*) AS runs,
  count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded, count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(*) FILTER (WHERE end_time IS NULL) AS crashed, coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
  max(epoch_us(end_time) - epoch_us(start_time))::BIGINT AS max_duration_us
FROM etl_run_log GROUP BY ALL
"""
