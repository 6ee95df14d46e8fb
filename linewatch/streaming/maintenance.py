"""Keeping the hourly OEE summary current as telemetry streams in.

Each micro-batch finds the machine-hours its events fall into and
recomputes exactly those from all telemetry stored so far, however late an
event is, then merges them into the summary with the batch job's merge and
audit. Recomputing whole machine-hours from stored telemetry (rather than
adding the micro-batch to stored sums) makes a replayed micro-batch
harmless and needs no watermark, which would drop late events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewatch import schemas as S
from linewatch.operators import events as E
from linewatch.operators import oee as O
from linewatch.plans import mart
from linewatch.streaming import io

JOB_NAME = "hourly_oee_stream_maintenance"


def start_maintenance(spark: SparkSession, source: str, reasons: DataFrame,
                      standards: DataFrame, summary_path: str, log_path: str, checkpoint: str,
                      available_now: bool = False, processing_time: str = "60 seconds",
                      max_files_per_trigger: int | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        touched = O.touched_hours(E.enrich(batch, reasons)).persist()
        stored = spark.read.schema(S.TELEMETRY).parquet(source)
        computed = mart.recompute_touched(stored, reasons, standards, touched)
        mart.refresh_summary(spark, computed, summary_path, log_path, job_name=JOB_NAME)
        touched.unpersist()
    stream = io.telemetry_stream(spark, source, max_files_per_trigger)
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()
