"""Reports over the run log of the hourly job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewatch.functions.timecols import micros_between, utc_date

RUN_COLUMNS = ["log_id", "job_name", "start_time", "end_time", "status", "rows_processed",
               "error_message"]


def recent_runs(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` runs with the highest log_id, newest first (a top-k, no shuffle)."""
    return log.select(*RUN_COLUMNS).orderBy(F.col("log_id").desc()).limit(int(n))


def run_durations(log: DataFrame) -> DataFrame:
    """Each run with its duration in microseconds (NULL for a crashed run)."""
    return log.select("log_id", "job_name", "status", "start_time",
                      micros_between("end_time", "start_time").alias("duration_us"))


def daily_run_summary(log: DataFrame) -> DataFrame:
    """Per job and UTC start day: runs, successes, failures, crashes, rows, slowest."""
    status = F.col("status")
    return (log.withColumn("day", utc_date("start_time"))
            .groupBy("job_name", "day")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(status == "SUCCESS", 1)).alias("succeeded"),
                 F.count(F.when(status == "FAILED", 1)).alias("failed"),
                 F.count(F.when(F.col("end_time").isNull(), 1)).alias("crashed"),
                 F.coalesce(F.sum("rows_processed"), F.lit(0).cast("long")).alias("rows_processed"),
                 F.max(micros_between("end_time", "start_time")).alias("max_duration_us")))
