"""Declared schemas of the telemetry warehouse tables.

Readers apply these instead of inferring types, so a file whose columns
cannot be read as declared fails at the scan rather than yielding wrong
types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["line_id", "machine_id"]
"""A machine is the pair (line_id, machine_id); ids compare exactly."""

MART_KEY = ["hour_bucket", "line_id", "machine_id"]

TELEMETRY = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("line_id", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("cycle_time_sec", T.DecimalType(6, 2)),
    T.StructField("good_units", T.IntegerType()),
    T.StructField("defect_units", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
])
TELEMETRY_COLUMNS = [f.name for f in TELEMETRY.fields]

REASONS = T.StructType([
    T.StructField("status_code", T.IntegerType()),
    T.StructField("status_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

STANDARDS = T.StructType([
    T.StructField("machine_id", T.StringType()),
    T.StructField("machine_type", T.StringType()),
    T.StructField("ideal_cycle_time_sec", T.DecimalType(6, 2)),
])

INBOX = T.StructType([
    T.StructField("inbox_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("gateway_id", T.StringType()),
    T.StructField("device_msg_id", T.StringType()),
    T.StructField("payload", T.StringType()),
])

MART_COUNTS = ["total_cycles", "total_good_units", "total_defect_units",
               "total_produced_units"]
MART_SECONDS = ["operating_time_sec", "unplanned_downtime_sec",
                "planned_downtime_sec", "idle_time_sec"]
MART_PCTS = ["availability_pct", "performance_pct", "quality_pct", "oee_pct"]
MART_MEASURES = MART_COUNTS + MART_SECONDS + MART_PCTS

SUMMARY = T.StructType(
    [T.StructField("hour_bucket", T.TimestampType()),
     T.StructField("line_id", T.StringType()),
     T.StructField("machine_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in MART_COUNTS]
    + [T.StructField(c, T.DecimalType(10, 2)) for c in MART_SECONDS]
    + [T.StructField(c, T.DecimalType(5, 2)) for c in MART_PCTS]
    + [T.StructField("created_at", T.TimestampType())]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]
OEE_COLUMNS = SUMMARY_COLUMNS[:-1]

RUN_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_processed", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SHIFTS = T.StructType([
    T.StructField("line_id", T.StringType()), T.StructField("shift_start", T.TimestampType()),
    T.StructField("shift_end", T.TimestampType()), T.StructField("shift_name", T.StringType())])
REWORK = T.StructType([
    T.StructField("rework_id", T.LongType()), T.StructField("event_id", T.LongType()),
    T.StructField("reworked_at", T.TimestampType()), T.StructField("reworked_units", T.IntegerType())])

TABLES = {
    "machine_shift_calendar": SHIFTS,
    "machine_rework": REWORK,
    "machine_telemetry": TELEMETRY,
    "downtime_reasons": REASONS,
    "machine_standards": STANDARDS,
    "telemetry_inbox": INBOX,
    "hourly_production_summary": SUMMARY,
    "etl_run_log": RUN_LOG,
}

# Column limits of the stored tables.
ID_MAX_CHARS = 20
MART_ID_MAX_CHARS = 50
PCT_LIMIT = 1000
SECONDS_LIMIT = 100_000_000
CYCLE_LIMIT = 10_000

RUNNING_CODE = 1
UNPLANNED = "Unplanned Downtime"
PLANNED = "Planned Maintenance"
IDLE = "Idle"
DEFAULT_IDEAL_SEC = "10.00"
