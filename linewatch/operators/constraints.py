"""Declared-constraint checks for stored telemetry and the hourly summary.

Parquet enforces no keys, NOT NULL or lengths, so these jobs restate them:
per-row rules are flags in one projection, key uniqueness is a count per
key, and the broken rules are exploded into one row per (key, rule).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions.sizing import small_side


def _too_long(c: str, limit: int) -> Column:
    return F.col(c).isNull() | (F.length(c) > limit)


def _broken(rules: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def telemetry_violations(tel: DataFrame, reasons: DataFrame) -> DataFrame:
    """One row per event_id and broken rule; ``rows`` counts rows with that id."""
    known = reasons.select("status_code", F.lit(True).alias("_known"))
    rules = {"line_id": _too_long("line_id", S.ID_MAX_CHARS),
             "machine_id": _too_long("machine_id", S.ID_MAX_CHARS),
             "timestamp": F.col("timestamp").isNull(),
             "cycle_time_sec": F.col("cycle_time_sec").isNull(),
             "status_code": F.col("status_code").isNotNull() & F.col("_known").isNull()}
    # One bit per rule: the aggregate holds a row for nearly every event, so it is kept short.
    bits = {name: 1 << i for i, name in enumerate(rules)}
    mask = sum((F.when(rules[name], bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    per_id = tel.join(small_side(known), "status_code", "left").select("event_id", mask.alias("_mask")) \
        .groupBy("event_id").agg(F.count(F.lit(1)).alias("rows"), F.bit_or("_mask").alias("_mask"))
    broken = _broken({"duplicate_event_id": F.col("rows") > 1,
                      **{name: F.col("_mask").bitwiseAND(F.lit(bit)) != 0 for name, bit in bits.items()}})
    return per_id.where((F.col("rows") > 1) | (F.col("_mask") != 0)).select(
        "event_id", F.explode(broken).alias("rule"), "rows")


def summary_violations(mart: DataFrame) -> DataFrame:
    """One row per summary key and broken rule; ``rows`` counts rows with that key."""
    id_length = (F.length("line_id") > S.MART_ID_MAX_CHARS) \
        | (F.length("machine_id") > S.MART_ID_MAX_CHARS)
    flagged = mart.select(
        *S.MART_KEY,
        F.greatest(*[F.col(c).isNull() for c in S.OEE_COLUMNS]).alias("null_measure"),
        id_length.alias("id_length"),
        F.greatest(*[F.abs(c) >= S.PCT_LIMIT for c in S.MART_PCTS]).alias("pct_range"),
        F.greatest(*[F.abs(c) >= S.SECONDS_LIMIT for c in S.MART_SECONDS]).alias("seconds_range"))
    rules = ["null_measure", "id_length", "pct_range", "seconds_range"]
    per_key = flagged.groupBy(*S.MART_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.max(r), F.lit(False)).alias(r) for r in rules])
    broken = _broken({"duplicate_key": F.col("rows") > 1, **{r: F.col(r) for r in rules}})
    return per_key.select(*S.MART_KEY, F.explode(broken).alias("rule"), "rows")


def breaks_constraints() -> Column:
    """True for a mart row with a NULL measure or an out-of-range value."""
    null_measure = F.greatest(*[F.col(c).isNull() for c in S.OEE_COLUMNS])
    pct = F.greatest(*[F.abs(c) >= S.PCT_LIMIT for c in S.MART_PCTS])
    sec = F.greatest(*[F.abs(c) >= S.SECONDS_LIMIT for c in S.MART_SECONDS])
    return null_measure | F.coalesce(pct, F.lit(False)) | F.coalesce(sec, F.lit(False))


def bad_rows(rows: DataFrame) -> DataFrame:
    """Computed mart rows that would break the summary constraints."""
    return rows.where(breaks_constraints())
