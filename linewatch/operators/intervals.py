"""Time that events cover, and how many machines are in a state at once.

An event lasts from its timestamp, included, for its cycle time. Events are cut
at the borders of fixed time slices, so every step works on a (machine, slice)
or a (line, slice) and no machine's or line's history lies in one task. Results
that reach over borders are put together from one small row per slice.

Covered time does not change when an event is repeated, so copies need no
separate step: those of equal start are combined before the first shuffle.
"""

from __future__ import annotations

import heapq
from collections import Counter
from itertools import pairwise
from operator import neg

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions.timecols import MICROS_PER_HOUR

SLICE = "_slice"


def cut_at_slices(spans: DataFrame, width: int = MICROS_PER_HOUR) -> DataFrame:
    """``spans`` (first, last: microseconds, last excluded) with a row per time slice they touch."""
    number = lambda micros: F.floor(micros / F.lit(width)).cast("long")
    rows = spans.where("first < last").withColumn(
        SLICE, F.explode(F.sequence(number(F.col("first")), number(F.col("last") - 1))))
    return rows.withColumns({"first": F.greatest("first", F.col(SLICE) * width),
                             "last": F.least("last", (F.col(SLICE) + 1) * width)})


def covered_time(events: DataFrame, width: int = MICROS_PER_HOUR) -> DataFrame:
    """Spans ``first`` to ``last`` that each machine's events cover within a slice.

    Overlapping and touching events are one span; events without a positive
    cycle time cover nothing.
    """
    start = F.unix_micros("timestamp")
    seconds = F.col("cycle_time_sec")
    spans = events.where(seconds > 0).select(
        *S.KEY, start.alias("first"), (start + (seconds * 1_000_000).cast("long")).alias("last"))
    key = [*S.KEY, SLICE]
    parts = cut_at_slices(spans, width).groupBy(*key, "first").agg(F.max("last").alias("last"))
    order = Window.partitionBy(*key).orderBy("first")
    so_far = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(so_far.isNull() | (F.col("first") > so_far), F.col("first"))
    return (parts.withColumn("_opens", opens).withColumn("_opens", F.max("_opens").over(order))
            .groupBy(*key, F.col("_opens").alias("first")).agg(F.max("last").alias("last")))


def _runs(rows: DataFrame, order: Window, at: str, opens: Column) -> DataFrame:
    """``rows`` with ``start``: the value of ``at`` in the last row up to each one where ``opens`` holds."""
    return rows.withColumn("_opens", F.when(opens, F.col(at))).withColumn("start", F.max("_opens").over(order))


def times_together(covered: DataFrame, least: int, width: int = MICROS_PER_HOUR) -> DataFrame:
    """Periods in which at least ``least`` machines of a line are covered at once.

    ``covered`` is as ``covered_time`` returns it. One row per ``line_id`` and
    longest possible period: ``start``, ``end`` (microseconds), ``machines``
    that took part and ``peak``, the most at one instant.
    """
    key = ["line_id", SLICE]
    steps = covered.select(*key, F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("last").alias("at"), F.lit(-1).alias("step")))))
    order = Window.partitionBy(*key).orderBy("at")
    level = (steps.groupBy(*key, "at").agg(F.sum("step").alias("step"))
             .withColumn("level", F.sum("step").over(order))
             .withColumns({"until": F.lead("at").over(order), "before": F.lag("level", 1, 0).over(order)}))
    pieces = _runs(level.where(F.col("level") >= least), order, "at", F.col("before") < least) \
        .groupBy(*key, F.col("start").alias("from")).agg(F.max("until").alias("to"), F.max("level").alias("peak"))
    # Only pieces at a border can go on in the next slice: at most two of each.
    at_border = (F.col("from") == F.col(SLICE) * width) | (F.col("to") == (F.col(SLICE) + 1) * width)
    chain = Window.partitionBy("line_id", F.when(~at_border, F.col(SLICE))).orderBy("from")
    periods = _runs(pieces, chain, "from", ~F.lag("to").over(chain).eqNullSafe(F.col("from")))
    down = covered.select(*key, "machine_id", "first", "last")
    return (periods.join(down, key).where("first < to and last > from")
            .groupBy("line_id", "start", "machine_id").agg(F.max("to").alias("end"), F.max("peak").alias("peak"))
            .groupBy("line_id", "start").agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("machines"),
                                             F.max("peak").alias("peak")))


def whole_periods(covered: DataFrame, width: int = MICROS_PER_HOUR) -> DataFrame:
    """``covered`` with ``length``: that of the whole period a span belongs to, across slices."""
    # A period within a slice is one span. Only those at a border can go on: at most two a slice.
    at_border = (F.col("first") == F.col(SLICE) * width) | (F.col("last") == (F.col(SLICE) + 1) * width)
    key = [F.col(c) for c in S.KEY] + [F.when(~at_border, F.col(SLICE))]
    chain = Window.partitionBy(*key).orderBy("first")
    rows = _runs(covered, chain, "first", ~F.lag("last").over(chain).eqNullSafe(F.col("first")))
    period = Window.partitionBy(*key, "start")
    return rows.withColumn("length", F.max("last").over(period) - F.col("start")).drop("_opens", "start")


def _time_in_lead(spans: pa.Table) -> pa.Table:
    """Of the machines of one line and slice: time covered, and time with the longest period of all."""
    rows = spans.to_pydict()
    names = [m.encode("utf-8") for m in rows["machine_id"]]  # compared by bytes
    waiting = sorted(zip(rows["first"], map(neg, rows["length"]), names, rows["last"]), reverse=True)
    active, lead = Counter(), Counter()
    for first, _, name, last in waiting:
        active[name] += last - first
    running: list[tuple] = []
    for now, later in pairwise(sorted({*rows["first"], *rows["last"]})):
        while waiting and waiting[-1][0] == now:
            heapq.heappush(running, waiting.pop()[1:])
        while running and running[0][2] <= now:
            heapq.heappop(running)
        if running:
            lead[running[0][1]] += later - now
    same = lambda name: rows[name][:1] * len(active)
    return pa.table({"line_id": same("line_id"), SLICE: same(SLICE), "machine_id": [m.decode("utf-8") for m in active],
                     "active": list(active.values()), "lead": [lead[m] for m in active]})


def time_in_lead(periods: DataFrame) -> DataFrame:
    """Per line, slice and machine: microseconds ``active`` and ``lead``.

    A machine leads while its period is the longest of its line, the smallest
    machine_id among equals. ``periods`` is as ``whole_periods`` returns it. A
    group holds the spans of one line within one slice, never a longer history.
    """
    return periods.select("line_id", SLICE, "machine_id", "first", "last", "length").groupBy(
        "line_id", SLICE).applyInArrow(
        _time_in_lead, f"line_id string, {SLICE} long, machine_id string, active long, lead long")
