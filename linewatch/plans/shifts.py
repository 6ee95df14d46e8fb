"""Reports for plant managers: OEE per shift and units that were good at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewatch.functions.oee import WIDE, ratio_pct
from linewatch.functions.timecols import utc_date
from linewatch.operators import events as E
from linewatch.operators import oee as O
from linewatch.plans.oee import OEE_INPUT
from linewatch.sources import tables as T

SHIFT_KEY = ["line_id", "shift_start", "machine_id"]


def with_shift(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Events within a shift of their line, with its start, end and name.

    Where shifts overlap, the one that started last counts. The calendar is
    joined by line and UTC day, as one list of shifts each, so an event stays
    one row however many shifts its day has.
    """
    days = F.explode(F.sequence(utc_date("shift_start"), utc_date("shift_end")))
    shifts = (calendar.where("shift_start < shift_end").withColumn("_day", days)
              .groupBy("line_id", "_day").agg(F.collect_list(
                  F.struct("shift_start", "shift_end", "shift_name")).alias("_shifts")))
    fits = lambda s: (s.shift_start <= F.col("timestamp")) & (F.col("timestamp") < s.shift_end)
    found = events.withColumn("_day", utc_date("timestamp")).join(shifts, ["line_id", "_day"]) \
        .withColumn("_shift", F.array_max(F.filter("_shifts", fits)))
    return found.where("_shift is not null").select(*events.columns, "_shift.*")


def shift_oee(spark: SparkSession, root: str) -> DataFrame:
    """OEE per machine and shift, from the shift's summed units and seconds."""
    joined = E.joined_events(T.telemetry(spark, root), T.reasons(spark, root), OEE_INPUT)
    measures = with_shift(joined, T.read_table(spark, root, "machine_shift_calendar")).groupBy(
        *SHIFT_KEY, "shift_end", "shift_name").agg(*O.unit_aggregates(), *O.state_aggregates(WIDE))
    return O.score(measures, T.standards(spark, root), [*SHIFT_KEY, "shift_end", "shift_name"], WIDE)


def first_pass_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per line and UTC day, the share of produced units that needed no rework."""
    events = T.telemetry(spark, root).where("good_units is not null and defect_units is not null") \
        .select("event_id", "line_id", "timestamp", "good_units", "defect_units").distinct()
    again = T.read_table(spark, root, "machine_rework").where("reworked_units > 0").groupBy("event_id") \
        .agg(F.sum("reworked_units").alias("_again"))
    reworked = F.least(F.coalesce("_again", F.lit(0)), "good_units").cast("long")
    daily = (events.join(again, "event_id", "left").withColumn("reworked_units", reworked)
             .groupBy("line_id", utc_date("timestamp").alias("day"))
             .agg(*[F.sum(c).alias(c) for c in ("good_units", "defect_units", "reworked_units")]))
    share = ratio_pct(F.col("good_units") - F.col("reworked_units"), F.col("good_units") + F.col("defect_units"))
    return daily.withColumn("first_pass_yield_pct", share.cast("decimal(12,2)"))


FIRST_PASS_YIELD_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, line_id, "timestamp", good_units, defect_units FROM machine_telemetry
  WHERE good_units IS NOT NULL AND defect_units IS NOT NULL),
r AS (SELECT event_id, sum(greatest(coalesce(reworked_units, 0), 0)) AS again FROM machine_rework GROUP BY event_id),
s AS (
  SELECT line_id, CAST("timestamp" AS DATE) AS day, sum(good_units)::BIGINT AS good_units,
    sum(defect_units)::BIGINT AS defect_units, sum(least(coalesce(again, 0), good_units))::BIGINT AS reworked_units
  FROM e LEFT JOIN r USING (event_id) GROUP BY ALL)
SELECT *, CASE WHEN good_units + defect_units <> 0 THEN
  round((100 * (good_units - reworked_units))::DECIMAL(30,10) / (good_units + defect_units), 2)::DECIMAL(12,2) END
  AS first_pass_yield_pct FROM s
"""
