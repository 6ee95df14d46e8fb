"""The live alert monitor: an alert history that grows with every micro-batch.

Alerts are kept in ranges of event ids, each with the per-machine streaks
after it (see ``plans.backfill``). A micro-batch says from which event on the
history is to be continued: usually within the newest range. Where files land
out of order, the ranges from the earliest new event on are classified again
from the streaks before them, so every order of arrival ends in the same
alerts. Work is done range by range, which bounds what a task sees of one
machine, and a micro-batch replayed after a crash overwrites its own ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions import alerts as A
from linewatch.operators import events as E
from linewatch.plans import backfill
from linewatch.streaming import io

RANGE_IDS = 1_000_000


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts raised so far."""
    return backfill.read_alerts(spark, path)


def start_monitor(spark: SparkSession, source: str, reasons: DataFrame, alerts_path: str,
                  checkpoint: str, start_after: int | None = None,
                  threshold: int = A.DEFAULT_SPIKE_THRESHOLD,
                  max_files_per_trigger: int | None = None, available_now: bool = False,
                  processing_time: str = "2 seconds", range_ids: int = RANGE_IDS):
    """Start the monitor; returns the StreamingQuery.

    ``start_after`` None means: begin after the largest event_id stored at
    the first start, kept with the checkpoint so restarts resume, not skip.
    ``range_ids`` is the width of the id ranges; keep it over restarts.
    """
    def initial():
        stored = spark.read.schema(S.TELEMETRY).parquet(source)
        return E.high_water_mark(stored).first()[0]
    cursor = io.stored_cursor(spark, checkpoint, initial if start_after is None
                              else (lambda: start_after))

    def extend(batch: DataFrame, batch_id: int) -> None:
        earliest = E.after_cursor(batch, cursor).agg(F.min("event_id")).first()[0]
        if earliest is None:
            return
        stored = batch.sparkSession.read.schema(S.TELEMETRY).parquet(source)
        backfill.backfill_alerts(spark, E.enrich(E.after_cursor(stored, cursor), reasons),
                                 alerts_path, range_ids, threshold, from_event=earliest)

    writer = io.telemetry_stream(spark, source, max_files_per_trigger).writeStream \
        .option("checkpointLocation", f"{checkpoint}/query").foreachBatch(extend)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()
