"""Maintaining the hourly OEE summary table and its audit log.

The summary is a Parquet table partitioned by ``day`` (the UTC date of
``hour_bucket``). A refresh merges freshly computed machine-hours into it
by key: computed rows replace the stored measures and get the run time as
``created_at``, new keys are inserted, nothing is deleted. Only the day
partitions that computed rows fall into are rewritten (dynamic partition
overwrite); the merged partitions are first staged in the checkpoint folder
so the write never reads the files it replaces.

Before anything is written, computed rows are checked against the summary
constraints; a failing run leaves the table untouched. Each run appends
one row to the run log: SUCCESS with the number of computed rows, or
FAILED with 0 and the error text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from linewatch import schemas as S
from linewatch.functions.oee import STORED, Widths
from linewatch.functions.timecols import MICROS_PER_HOUR, utc_date
from linewatch.operators import constraints as C
from linewatch.operators import events as E
from linewatch.operators import oee as O
from linewatch.plans.oee import OEE_INPUT
from linewatch.session import checkpoint_root
from linewatch.sources import storage
from linewatch.sources import tables as T

JOB_NAME = "hourly_oee_batch_aggregation"
DAY = "day"


class SummaryConstraintError(ValueError):
    """Computed rows would break the summary constraints."""


@dataclass
class RunOutcome:
    status: str
    rows_processed: int
    error: str | None
    start_time: dt.datetime
    end_time: dt.datetime


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_summary(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """The managed summary table (declared columns), empty if it does not exist.

    ``days`` limits the read to the partitions of these days.
    """
    if not storage.exists(spark, path):
        return spark.createDataFrame([], S.SUMMARY)
    schema = T_.StructType(S.SUMMARY.fields + [T_.StructField(DAY, T_.DateType())])
    rows = spark.read.schema(schema).parquet(path)
    if days is not None:
        rows = rows.where(F.col(DAY).isin(days))
    return rows.select(*S.SUMMARY_COLUMNS)


def write_summary(rows: DataFrame, path: str) -> None:
    """Overwrite the day partitions present in ``rows``; other days stay."""
    (rows.select(*S.SUMMARY_COLUMNS).withColumn(DAY, utc_date("hour_bucket"))
     .repartition(DAY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))


def append_run(spark: SparkSession, log_path: str, job_name: str, start: dt.datetime,
               end: dt.datetime | None, status: str, rows: int | None,
               error: str | None) -> None:
    """Append one run-log row with the next log_id."""
    last = 0
    if storage.exists(spark, log_path):
        got = spark.read.schema(S.RUN_LOG).parquet(log_path).agg(F.max("log_id")).first()[0]
        last = int(got or 0)
    row = [(last + 1, job_name, start, end, status, rows, error, end)]
    spark.createDataFrame(row, S.RUN_LOG).coalesce(1).write.mode("append").parquet(log_path)


def merge_rows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows whose key is not fresh, plus the fresh rows."""
    kept = stored.join(fresh.select(*S.MART_KEY), S.MART_KEY, "left_anti")
    return kept.select(*S.SUMMARY_COLUMNS).unionByName(fresh.select(*S.SUMMARY_COLUMNS))


def refresh_summary(spark: SparkSession, computed: DataFrame, summary_path: str,
                    log_path: str, job_name: str = JOB_NAME,
                    run_time: dt.datetime | None = None) -> RunOutcome:
    """Check ``computed`` mart rows, merge them into the summary and audit the run.

    Rows that break the constraints end in a FAILED outcome; any other error
    is logged as FAILED and raised again, so that a scheduler or stream retries.
    """
    start = run_time or _now()
    stage_root = checkpoint_root(spark)
    staged_paths: list[str] = []
    try:
        fresh_path = storage.staging_path(stage_root, "fresh")
        staged_paths.append(fresh_path)
        stored_types = [F.col(c).try_cast(S.SUMMARY[c].dataType).alias(c) for c in S.OEE_COLUMNS]
        computed.select(*stored_types).withColumn("created_at", F.lit(start).cast("timestamp")) \
            .write.parquet(fresh_path)
        fresh = spark.read.schema(S.SUMMARY).parquet(fresh_path)
        tally = fresh.agg(F.count(F.lit(1)).alias("rows"),
                          F.count(F.when(C.breaks_constraints(), 1)).alias("bad")).first()
        rows, bad = int(tally["rows"]), int(tally["bad"])
        if bad:
            raise SummaryConstraintError(
                f"{bad} computed rows have a NULL measure or an out-of-range value")
        merged_path = storage.staging_path(stage_root, "merged")
        staged_paths.append(merged_path)
        days = [r[0] for r in fresh.select(utc_date("hour_bucket")).distinct().collect()]
        merge_rows(read_summary(spark, summary_path, days), fresh).write.parquet(merged_path)
        write_summary(spark.read.schema(S.SUMMARY).parquet(merged_path), summary_path)
    except SummaryConstraintError as e:
        end = _now()
        append_run(spark, log_path, job_name, start, end, "FAILED", 0, str(e))
        return RunOutcome("FAILED", 0, str(e), start, end)
    except Exception as e:  # e.g. storage: the caller retries, and the log tells
        append_run(spark, log_path, job_name, start, _now(), "FAILED", 0, str(e))
        raise
    finally:
        for p in staged_paths:
            storage.remove_own(spark, p)
    end = _now()
    append_run(spark, log_path, job_name, start, end, "SUCCESS", rows, None)
    return RunOutcome("SUCCESS", rows, None, start, end)


def computed_hours(spark: SparkSession, tel: DataFrame, reasons: DataFrame,
                   standards: DataFrame) -> DataFrame:
    return O.hourly_oee(E.joined_events(tel, reasons, OEE_INPUT), standards)


def recompute_touched(stored: DataFrame, reasons: DataFrame, standards: DataFrame,
                      touched: DataFrame, widths: Widths = STORED) -> DataFrame:
    """Hourly OEE rows of the ``touched`` machine-hours from stored telemetry.

    Only the touched hours are read, as time ranges that reach the scan, and
    only their machines kept, before copies are removed.
    """
    hours = sorted(r[0] for r in touched.select(F.unix_micros("hour_bucket")).distinct().collect())
    spans: list[list[int]] = []
    for h in hours:
        if spans and h == spans[-1][1]:
            spans[-1][1] = h + MICROS_PER_HOUR
        else:
            spans.append([h, h + MICROS_PER_HOUR])
    ts, inside = F.col("timestamp"), F.lit(False)
    for lo, hi in spans:
        inside = inside | ((ts >= F.timestamp_micros(F.lit(lo))) & (ts < F.timestamp_micros(F.lit(hi))))
    keys = touched.select(*S.MART_KEY).distinct()
    wanted = O.with_hour(stored.where(inside)).join(keys, S.MART_KEY, "left_semi").drop("hour_bucket")
    return O.hourly_oee(E.joined_events(wanted, reasons, OEE_INPUT), standards, widths)


def hours_between(tel: DataFrame, from_hour, to_hour) -> DataFrame:
    """Telemetry of the whole hours h with from_hour <= h < to_hour.

    A bound within an hour is raised to the next one, so no hour is computed
    from part of its events; the range reaches the Parquet scan.
    """
    ts, us = F.col("timestamp"), lambda t: F.unix_micros(F.lit(t).cast("timestamp"))
    hour = lambda t: F.timestamp_micros(
        (F.ceil(us(t) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)).cast("long"))
    return tel.where((ts >= hour(from_hour)) & (ts < hour(to_hour)))


def refresh_all(spark: SparkSession, root: str, summary_path: str, log_path: str,
                run_time: dt.datetime | None = None) -> RunOutcome:
    """The hourly job: all telemetry -> hourly OEE -> merge -> audit."""
    computed = computed_hours(spark, T.telemetry(spark, root), T.reasons(spark, root),
                              T.standards(spark, root))
    return refresh_summary(spark, computed, summary_path, log_path, run_time=run_time)


def refresh_range(spark: SparkSession, root: str, summary_path: str, log_path: str,
                  from_hour, to_hour, run_time: dt.datetime | None = None) -> RunOutcome:
    """Recompute and merge only the hours in [from_hour, to_hour)."""
    tel = hours_between(T.telemetry(spark, root), from_hour, to_hour)
    computed = computed_hours(spark, tel, T.reasons(spark, root), T.standards(spark, root))
    return refresh_summary(spark, computed, summary_path, log_path, run_time=run_time)


def stale_rows(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Keys where the stored summary and a fresh computation disagree."""
    s = stored.select(*S.MART_KEY, *[F.col(c).alias(f"s_{c}") for c in S.MART_MEASURES],
                      F.lit(True).alias("_s"))
    c = computed.select(*S.MART_KEY, *[F.col(m).alias(f"c_{m}") for m in S.MART_MEASURES],
                        F.lit(True).alias("_c"))
    j = s.join(c, S.MART_KEY, "full_outer")
    differs = F.lit(False)
    for m in S.MART_MEASURES:
        differs = differs | ~F.col(f"s_{m}").eqNullSafe(F.col(f"c_{m}"))
    change = (F.when(F.col("_s").isNull(), "missing")
              .when(F.col("_c").isNull(), "orphan")
              .when(differs, "changed"))
    return j.select(*S.MART_KEY, change.alias("change")).where(F.col("change").isNotNull())


def stale_mart_hours(spark: SparkSession, root: str) -> DataFrame:
    """Stored summary rows that differ from, are missing in, or are absent from
    a fresh hourly OEE computation."""
    computed = computed_hours(spark, T.telemetry(spark, root), T.reasons(spark, root),
                              T.standards(spark, root))
    return stale_rows(T.summary(spark, root), computed)


def telemetry_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored telemetry checked against its declared constraints."""
    return C.telemetry_violations(T.telemetry(spark, root), T.reasons(spark, root))


def mart_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """The stored hourly summary checked against its constraints."""
    return C.summary_violations(T.summary(spark, root))


def telemetry_read(spark: SparkSession, root: str) -> DataFrame:
    """Stored telemetry, copies included, with the declared schema; fails if a
    file lacks a declared column, which would otherwise read as NULL."""
    path = T.table_path(root, "machine_telemetry")
    T.require_columns(spark, path, S.TELEMETRY)
    return T.telemetry(spark, root)


STALE_MART_HOURS_SQL_TEMPLATE = """
WITH c AS ({computed}),
j AS (
  SELECT coalesce(s.hour_bucket, c.hour_bucket) AS hour_bucket, coalesce(s.line_id, c.line_id) AS line_id,
    coalesce(s.machine_id, c.machine_id) AS machine_id,
    CASE WHEN s.line_id IS NULL THEN 'missing' WHEN c.line_id IS NULL THEN 'orphan'
      WHEN (s.total_cycles, s.total_good_units, s.total_defect_units, s.total_produced_units,
            s.operating_time_sec, s.unplanned_downtime_sec, s.planned_downtime_sec, s.idle_time_sec,
            s.availability_pct, s.performance_pct, s.quality_pct, s.oee_pct)
        IS DISTINCT FROM (c.total_cycles, c.total_good_units, c.total_defect_units, c.total_produced_units,
            c.operating_time_sec, c.unplanned_downtime_sec, c.planned_downtime_sec, c.idle_time_sec,
            c.availability_pct, c.performance_pct, c.quality_pct, c.oee_pct) THEN 'changed' END AS change
  FROM hourly_production_summary s FULL OUTER JOIN c
    ON s.hour_bucket = c.hour_bucket AND s.line_id = c.line_id AND s.machine_id = c.machine_id)
SELECT * FROM j WHERE change IS NOT NULL
"""

TELEMETRY_CONSTRAINT_VIOLATIONS_SQL = """
WITH f AS (
  SELECT t.event_id,
    t.line_id IS NULL OR length(t.line_id) > 20 AS line_id,
    t.machine_id IS NULL OR length(t.machine_id) > 20 AS machine_id,
    t."timestamp" IS NULL AS "timestamp", t.cycle_time_sec IS NULL AS cycle_time_sec,
    t.status_code IS NOT NULL AND r.status_code IS NULL AS status_code
  FROM machine_telemetry t LEFT JOIN downtime_reasons r ON r.status_code = t.status_code),
g AS (
  SELECT event_id, count(*) AS rows, bool_or(line_id) AS line_id, bool_or(machine_id) AS machine_id,
    bool_or("timestamp") AS ts, bool_or(cycle_time_sec) AS cyc, bool_or(status_code) AS st
  FROM f GROUP BY event_id)
SELECT event_id, 'duplicate_event_id' AS rule, rows FROM g WHERE rows > 1
UNION ALL SELECT event_id, 'line_id', rows FROM g WHERE line_id
UNION ALL SELECT event_id, 'machine_id', rows FROM g WHERE machine_id
UNION ALL SELECT event_id, 'timestamp', rows FROM g WHERE ts
UNION ALL SELECT event_id, 'cycle_time_sec', rows FROM g WHERE cyc
UNION ALL SELECT event_id, 'status_code', rows FROM g WHERE st
"""

MART_CONSTRAINT_CHECK_SQL = """
WITH g AS (
  SELECT hour_bucket, line_id, machine_id, count(*) AS rows,
    bool_or(hour_bucket IS NULL OR line_id IS NULL OR machine_id IS NULL OR total_cycles IS NULL
      OR total_good_units IS NULL OR total_defect_units IS NULL OR total_produced_units IS NULL
      OR operating_time_sec IS NULL OR unplanned_downtime_sec IS NULL OR planned_downtime_sec IS NULL
      OR idle_time_sec IS NULL OR availability_pct IS NULL OR performance_pct IS NULL
      OR quality_pct IS NULL OR oee_pct IS NULL) AS null_measure,
    bool_or(length(line_id) > 50 OR length(machine_id) > 50) AS id_length,
    bool_or(abs(availability_pct) >= 1000 OR abs(performance_pct) >= 1000 OR abs(quality_pct) >= 1000
      OR abs(oee_pct) >= 1000) AS pct_range,
    bool_or(abs(operating_time_sec) >= 100000000 OR abs(unplanned_downtime_sec) >= 100000000
      OR abs(planned_downtime_sec) >= 100000000 OR abs(idle_time_sec) >= 100000000) AS seconds_range
  FROM hourly_production_summary GROUP BY ALL)
SELECT hour_bucket, line_id, machine_id, 'duplicate_key' AS rule, rows FROM g WHERE rows > 1
UNION ALL SELECT hour_bucket, line_id, machine_id, 'null_measure', rows FROM g WHERE null_measure
UNION ALL SELECT hour_bucket, line_id, machine_id, 'id_length', rows FROM g WHERE id_length
UNION ALL SELECT hour_bucket, line_id, machine_id, 'pct_range', rows FROM g WHERE pct_range
UNION ALL SELECT hour_bucket, line_id, machine_id, 'seconds_range', rows FROM g WHERE seconds_range
"""

TELEMETRY_READ_SQL = """
SELECT * FROM machine_telemetry
"""


def _stale_sql() -> str:
    from linewatch.plans.oee import HOURLY_OEE_SQL
    return STALE_MART_HOURS_SQL_TEMPLATE.format(computed=HOURLY_OEE_SQL)


STALE_MART_HOURS_SQL = _stale_sql()
