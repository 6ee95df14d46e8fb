"""Event-level operators: dedupe, the status join, gates and cursors.

Telemetry is append-only and may hold verbatim copies of a row (same
event_id, same values). ``distinct_events`` keeps one of each with a
whole-row hash-aggregate ``distinct``: every map task first drops the copies
it holds, so even an event copied into a large share of all rows crosses
the shuffle at most once per map task and lands in no single task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions.sizing import small_side


def distinct_events(tel: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id, projected to ``columns`` (event_id is kept).

    Projecting first keeps the dedupe shuffle as narrow as the job needs.
    """
    cols = list(columns) if columns else list(S.TELEMETRY_COLUMNS)
    if "event_id" not in cols:
        cols = ["event_id"] + cols
    return tel.select(*cols).distinct()


def enrich(events: DataFrame, reasons: DataFrame) -> DataFrame:
    """Inner join on status_code adding status_name and category.

    Events with a NULL or unknown status_code drop out. The status
    dimension is broadcast after a size check, so the event side is never
    shuffled for this join.
    """
    dim = reasons.select("status_code", "status_name", "category")
    return events.join(small_side(dim), "status_code", "inner")


def joined_events(tel: DataFrame, reasons: DataFrame,
                  columns: list[str] | None = None) -> DataFrame:
    """Distinct events with a known status, plus status_name and category."""
    cols = list(columns) if columns else list(S.TELEMETRY_COLUMNS)
    if "status_code" not in cols:
        cols = cols + ["status_code"]
    ev = distinct_events(tel, cols)
    return enrich(ev, reasons)


def enriched_columns(df: DataFrame) -> DataFrame:
    return df.select(*S.TELEMETRY_COLUMNS, "status_name", "category")


def passes_gate(cycle_col: str = "cycle_time_sec"):
    """The physical quality gate: a cycle time that is present and positive."""
    c = F.col(cycle_col)
    return c.isNotNull() & (c > 0)


def gate_rejects(events: DataFrame) -> DataFrame:
    """Events whose cycle time is missing, zero or negative."""
    return events.where(~F.coalesce(passes_gate(), F.lit(False)))


def gate_passes(events: DataFrame) -> DataFrame:
    return events.where(passes_gate())


def non_running(events: DataFrame) -> DataFrame:
    """Events in a known non-running state (NULL status is excluded)."""
    return events.where(F.col("status_code") != S.RUNNING_CODE)


def after_cursor(events: DataFrame, last_id: int) -> DataFrame:
    """Events with ``event_id > last_id``; the predicate reaches the scan."""
    return events.where(F.col("event_id") > F.lit(int(last_id)))


def high_water_mark(tel: DataFrame) -> DataFrame:
    """One row: the largest event_id, 0 for an empty table."""
    return tel.agg(F.coalesce(F.max("event_id"), F.lit(0).cast("long"))
                   .alias("max_event_id"))
