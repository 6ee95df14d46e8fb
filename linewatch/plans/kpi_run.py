"""The reporting run: one state of telemetry behind the summary and all KPI reports.

Reports read a telemetry table without copies, to which every run adds the files
that arrived since the last one, so no report has to remove copies itself. The
run fixes the rows it reads when it starts; events that arrive later are left to
the next run.

Reports are written as a set under a new version folder, which counts only once
all of them are complete. Until then readers keep the set before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.operators import events as E
from linewatch.operators import mart_reports as M
from linewatch.operators import oee as O
from linewatch.operators import reports as R
from linewatch.plans import maintenance, mart
from linewatch.plans.oee import OEE_INPUT
from linewatch.sources import storage
from linewatch.streaming import feeds


def read_report(spark: SparkSession, reports_dir: str, name: str) -> DataFrame | None:
    """A report of the newest complete set, None before the first."""
    path = maintenance.latest_version_path(spark, reports_dir)
    return spark.read.parquet(f"{path}/{name}") if path else None


def publish(spark: SparkSession, reports: dict[str, DataFrame], reports_dir: str) -> str:
    """Write ``reports`` as one set that replaces the one before it when complete."""
    path = maintenance.next_version_path(spark, reports_dir)
    for name, rows in reports.items():
        rows.write.parquet(f"{path}/{name}")
    storage.touch(spark, f"{path}/_SUCCESS")
    return path


def line_overview(defects: DataFrame, losses: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per line of any report: output, defects, lost time and its worst single cause."""
    lost = F.col("total_lost_time_seconds")
    cause = F.struct("machine_id", "status_name")
    worst = F.min_by(cause, F.struct(lost.isNull(), -lost, cause))  # the longest, then the first by name
    per_line = losses.groupBy("line_id").agg(F.sum(lost).cast("decimal(18,2)").alias("lost_seconds"),
                                             worst.alias("_worst"))
    return (defects.select("line_id", "total_cycles", "defect_rate_pct")
            .join(per_line, "line_id", "full").join(benchmark, "line_id", "full")
            .select("line_id", "total_cycles", "defect_rate_pct", "lost_seconds",
                    F.col("_worst.machine_id").alias("worst_machine_id"),
                    F.col("_worst.status_name").alias("worst_status_name"), "total_units", "avg_oee"))


def run_reports(spark: SparkSession, telemetry_source: str, reasons: DataFrame, standards: DataFrame,
                events_dir: str, summary_path: str, log_path: str, reports_dir: str) -> DataFrame:
    """Refresh the summary, publish the KPI reports and return the overview of lines.

    Computed hours that break the summary's constraints leave it as stored, with a
    FAILED row in the run log, and the reports go on. Any other error, such as one
    of storage, ends the run before reports are replaced, so that it is repeated.
    """
    query = feeds.start_distinct_events(spark, telemetry_source, f"{events_dir}/events",
                                        f"{events_dir}/checkpoint", available_now=True)
    query.awaitTermination()
    events = feeds.distinct_events_table(f"{events_dir}/events").read(spark)
    joined = E.enrich(events.select(*OEE_INPUT), reasons)
    mart.refresh_summary(spark, O.hourly_oee(joined, standards), summary_path, log_path)
    summary = mart.read_summary(spark, summary_path)
    path = publish(spark, {
        "line_defect_rate": R.line_defect_rate(events),
        "downtime_losses": R.downtime_losses(E.enrich(E.non_running(events), reasons)),
        "hourly_report": M.hourly_report(summary),
        "line_benchmark": M.line_benchmark(summary)}, reports_dir)
    return line_overview(*[spark.read.parquet(f"{path}/{name}")
                           for name in ("line_defect_rate", "downtime_losses", "line_benchmark")])
