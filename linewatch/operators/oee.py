"""Hourly production, time in state and OEE per machine.

One aggregate computes every measure of a machine-hour in a single pass
(partial aggregation before the shuffle, so the shuffle carries one row per
machine-hour per input partition); the pillars are a projection on top.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions import oee as X
from linewatch.functions.sizing import small_side
from linewatch.functions.timecols import utc_date, utc_hour

def _seconds_where(cond: Column) -> Column:
    # An event failing the condition contributes an exact 0.00.
    return F.sum(F.when(cond, F.col("cycle_time_sec")).otherwise(F.lit(Decimal("0.00"))))


def unit_aggregates() -> list[Column]:
    good = F.col("good_units").cast("long")
    defect = F.col("defect_units").cast("long")
    return [
        F.count(F.lit(1)).alias("total_cycles"),
        F.sum(good).alias("total_good_units"),
        F.sum(defect).alias("total_defect_units"),
        # NULL when either count is NULL, so such an event is skipped here
        # while still counting in the good/defect totals.
        F.sum(good + defect).alias("total_produced_units"),
    ]


def state_aggregates(widths: X.Widths = X.STORED) -> list[Column]:
    cat = F.col("category")
    states = {"operating_time_sec": F.col("status_code") == S.RUNNING_CODE,
              "unplanned_downtime_sec": cat == S.UNPLANNED, "planned_downtime_sec": cat == S.PLANNED,
              "idle_time_sec": cat == S.IDLE}
    return [_seconds_where(state).try_cast(widths.seconds).alias(name) for name, state in states.items()]


def with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour_bucket", utc_hour("timestamp"))


def hourly_units(joined: DataFrame) -> DataFrame:
    """Cycles and units per machine-hour over joined events of every state."""
    return with_hour(joined).groupBy(*S.MART_KEY).agg(*unit_aggregates())


def time_in_state(joined: DataFrame) -> DataFrame:
    """Seconds operating, in unplanned/planned downtime and idle per machine-hour."""
    return with_hour(joined).groupBy(*S.MART_KEY).agg(*state_aggregates())


def ideal_times(machine_ids: DataFrame, standards: DataFrame) -> DataFrame:
    """Ideal seconds per unit per machine_id (10.00 without a usable standard).

    ``machine_ids`` has one column, machine_id. Standards hold at most one
    row per machine_id and are broadcast after a size check.
    """
    std = standards.select("machine_id", "ideal_cycle_time_sec").where(
        F.col("ideal_cycle_time_sec").isNotNull())
    joined = machine_ids.join(small_side(std), "machine_id", "left")
    return joined.select(
        "machine_id",
        F.coalesce(F.col("ideal_cycle_time_sec"), F.lit(Decimal(S.DEFAULT_IDEAL_SEC)))
        .cast("decimal(6,2)").alias("ideal_cycle_time_sec"),
        F.col("ideal_cycle_time_sec").isNotNull().alias("has_standard"))


def score(measures: DataFrame, standards: DataFrame, key: list[str] = S.MART_KEY,
          widths: X.Widths = X.STORED) -> DataFrame:
    """Add the four pillars to measures per ``key`` (machine-hours by default).

    The ideal time is joined after aggregation, so the standards lookup
    touches one row per machine-hour rather than one per event.
    """
    std = standards.select("machine_id", "ideal_cycle_time_sec").where(
        F.col("ideal_cycle_time_sec").isNotNull())
    m = measures.join(small_side(std), "machine_id", "left").withColumn(
        "ideal", F.coalesce(F.col("ideal_cycle_time_sec"),
                            F.lit(Decimal(S.DEFAULT_IDEAL_SEC))))
    a = X.availability("operating_time_sec", "unplanned_downtime_sec")
    p = X.performance("ideal", "total_produced_units", "operating_time_sec")
    q = X.quality("total_good_units", "total_produced_units")
    m = m.withColumn("_a", a).withColumn("_p", p).withColumn("_q", q)
    return m.select(
        *key, *S.MART_COUNTS, *S.MART_SECONDS,
        F.col("_a").try_cast(widths.pillar).alias("availability_pct"),
        F.col("_p").try_cast(widths.pillar).alias("performance_pct"),
        F.col("_q").try_cast(widths.pillar).alias("quality_pct"),
        X.oee("_a", "_p", "_q").try_cast(widths.oee).alias("oee_pct"))


def hourly_oee(joined: DataFrame, standards: DataFrame, widths: X.Widths = X.STORED) -> DataFrame:
    """The hourly OEE mart rows from joined events (15 columns)."""
    measures = with_hour(joined).groupBy(*S.MART_KEY).agg(
        *unit_aggregates(), *state_aggregates(widths))
    return score(measures, standards, widths=widths)


def touched_hours(joined_new: DataFrame) -> DataFrame:
    """Machine-hours that the given (new) joined events fall into."""
    return (with_hour(joined_new).groupBy(*S.MART_KEY)
            .agg(F.count(F.lit(1)).alias("new_events")))


def loss_breakdown(joined: DataFrame, standards: DataFrame) -> DataFrame:
    """Per machine and UTC day, where the scheduled time went (seconds).

    From each machine-hour: availability loss is unplanned downtime; quality
    loss is the ideal time of defective units and valuable time that of good
    ones, together at most the operating time; speed loss is the rest of it. Planned and idle time are
    reported apart, as they are excluded from availability. Exact decimals.
    """
    hours = with_hour(joined).groupBy(*S.MART_KEY).agg(*unit_aggregates(), *state_aggregates())
    std = standards.select("machine_id", "ideal_cycle_time_sec").where(
        F.col("ideal_cycle_time_sec").isNotNull())
    ideal = F.coalesce(F.col("ideal_cycle_time_sec"), F.lit(Decimal(S.DEFAULT_IDEAL_SEC)))
    h = hours.join(small_side(std), "machine_id", "left").withColumn("_ideal", ideal)
    zero, operating = F.lit(Decimal("0.00")), F.greatest("operating_time_sec", F.lit(Decimal("0.00")))
    spent = lambda units: F.greatest(F.col("_ideal") * F.coalesce(F.col(units), F.lit(0)), zero)
    quality = F.least(spent("total_defect_units"), operating)
    valuable = F.least(spent("total_good_units"), operating - quality)
    per_hour = h.select(
        utc_date("hour_bucket").alias("day"), *S.KEY,
        "operating_time_sec", "planned_downtime_sec", "idle_time_sec",
        F.col("unplanned_downtime_sec").alias("availability_loss_sec"),
        (operating - quality - valuable).alias("speed_loss_sec"), quality.alias("quality_loss_sec"),
        valuable.alias("valuable_sec"))
    sums = ["operating_time_sec", "planned_downtime_sec", "idle_time_sec", "availability_loss_sec",
            "speed_loss_sec", "quality_loss_sec", "valuable_sec"]
    return per_hour.groupBy("day", *S.KEY).agg(
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in sums])
