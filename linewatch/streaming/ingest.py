"""Continuous inbox ingest into telemetry.

Repeat deliveries are removed in two steps. Within a micro-batch the delivery
with the smallest inbox_id is kept, worked out for many message ids at a time.
Across micro-batches ``dropDuplicates`` remembers every device_msg_id in the
state store (checkpointed with the query), so the cost per micro-batch follows
the micro-batch, not the history; on large inboxes use the RocksDB state store
provider.

First deliveries are then validated with the batch rules, numbered after the
largest event_id so far, and appended to the telemetry table that the reports
read. ``linewatch.plans.message_log`` records each micro-batch before its
append, so a replayed one stores only what is missing. The inbox is assumed to
land in inbox_id order, its landing sequence.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.operators import events as E
from linewatch.plans.message_log import MessageLog
from linewatch.session import ship_package
from linewatch.streaming import io

BUCKETS = 2_000  # groups of message ids, each a small share of even a long backlog


def _earliest(messages: pa.Table) -> pa.Table:
    """Of each device_msg_id the row with the smallest inbox_id."""
    rows = messages.sort_by("inbox_id")
    numbers = pa.table({"id": rows["device_msg_id"], "row": pa.array(range(rows.num_rows), pa.int64())})
    return rows.take(numbers.group_by("id").aggregate([("row", "min")])["row_min"])


def first_deliveries(inbox: DataFrame) -> DataFrame:
    """Each device_msg_id's first delivery, once, across all micro-batches."""
    ship_package(inbox.sparkSession)
    bucket = F.pmod(F.xxhash64("device_msg_id"), F.lit(BUCKETS))
    return inbox.groupBy(bucket).applyInArrow(_earliest, S.INBOX).dropDuplicates(["device_msg_id"])


def start_ingest(spark: SparkSession, inbox_source: str, reasons: DataFrame,
                 telemetry_path: str, log_path: str, checkpoint: str, available_now: bool = False,
                 processing_time: str = "5 seconds", max_files_per_trigger: int | None = None,
                 then: Callable[[DataFrame, int], None] | None = None):
    """Append accepted messages to ``telemetry_path``; rejects stay in ``log_path``.

    ``then`` gets the stored rows of each micro-batch, with their inbox_id, and
    its number. It is called again with the same rows if the stream stops in it.
    """
    log = MessageLog(spark, log_path, telemetry_path)
    stored = spark.read.schema(S.TELEMETRY).parquet(telemetry_path)
    before = io.stored_cursor(spark, checkpoint, lambda: E.high_water_mark(stored).first()[0])
    last = max(before, log.last_event_id())

    def write(firsts: DataFrame, batch_id: int) -> None:
        nonlocal last
        replayed = log.decided(batch_id)
        if replayed:  # its messages are known, but the ids that the stream remembers must be kept again
            firsts.write.format("noop").mode("overwrite").save()
        else:
            log.take(firsts, reasons, last, batch_id)
        log.store(batch_id, resumed=replayed)
        last = max(last, log.accepted(batch_id).agg(F.max("event_id")).first()[0] or 0)
        if then:
            then(log.accepted(batch_id, also=("inbox_id",)), batch_id)
    stream = first_deliveries(io.inbox_stream(spark, inbox_source, max_files_per_trigger))
    w = stream.writeStream.option("checkpointLocation", f"{checkpoint}/query").foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()
