"""Expected output of each line in the coming hours, learned from its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewatch.functions.timecols import MICROS_PER_HOUR
from linewatch.operators import events as E
from linewatch.sources import tables as T

HOURS_AHEAD = 24
HOURS_OF_DAY, HOURS_OF_WEEK = 24, 168
# An hour of the day or week counts for itself as much as this many hours of the coarser mean.
PRIOR_HOURS = 10.0


def _toward(total: Column, hours: Column, coarser: Column) -> Column:
    return (F.coalesce(total, F.lit(0)) + PRIOR_HOURS * coarser) / (hours + PRIOR_HOURS)


def _times_seen(hour: Column, first: Column, last: Column, cycle: int) -> Column:
    """How many hours from ``first`` to ``last`` share the place of ``hour``, a later one, in a cycle."""
    return F.floor((hour - first) / cycle) - F.floor((hour - last - 1) / cycle)


def output_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Good units each line should make in each of the 24 UTC hours after the newest event.

    The mean of the same hour of the week is drawn toward that of the same hour of
    the day, and this toward the line's overall mean, so few weeks of history do
    not mislead. Hours without events count as no output.
    """
    events = E.distinct_events(T.telemetry(spark, root), ["line_id", "timestamp", "good_units"])
    number = F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_HOUR)).cast("long")
    made = events.groupBy("line_id", number.alias("hour")).agg(
        F.coalesce(F.sum("good_units"), F.lit(0)).alias("units"))
    span = T.telemetry(spark, root).agg(F.min(number).alias("first"), F.max(number).alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], "line_id string, hour_bucket timestamp, forecast_units double")
    first, last = F.lit(span["first"]), F.lit(span["last"])
    # One row per line: its total, and totals by hour of the week (at most 168).
    place = F.pmod("hour", F.lit(HOURS_OF_WEEK))
    lines = (made.groupBy("line_id", place.alias("place")).agg(F.sum("units").alias("units"))
             .groupBy("line_id").agg(F.sum("units").alias("total"),
                                     F.collect_list(F.struct("place", "units")).alias("places")))
    hour = F.col("hour")

    def total(cycle: int) -> Column:
        same = F.filter("places", lambda p: F.pmod(p["place"], F.lit(cycle)) == F.pmod(hour, F.lit(cycle)))
        return F.aggregate(same, F.lit(0).cast("long"), lambda units, p: units + p["units"])

    overall = F.col("total") / (last - first + 1)
    of_day = _toward(total(HOURS_OF_DAY), _times_seen(hour, first, last, HOURS_OF_DAY), overall)
    of_week = _toward(total(HOURS_OF_WEEK), _times_seen(hour, first, last, HOURS_OF_WEEK), of_day)
    ahead = lines.withColumn("hour", F.explode(F.sequence(last + 1, last + HOURS_AHEAD)))
    return ahead.select("line_id", F.timestamp_micros(hour * MICROS_PER_HOUR).alias("hour_bucket"),
                        F.greatest(of_week, F.lit(0.0)).alias("forecast_units"))
