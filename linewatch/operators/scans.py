"""Per-machine ordered scans that do not put a machine's history in one task.

A machine (``line_id``, ``machine_id``) may carry a large share of all
telemetry, so ``Window.partitionBy(machine).orderBy(event_id)`` would sort
that share inside a single task. Instead every scan here splits each
machine's events into *ranges* of ``range_width`` consecutive event ids:

1. a window partitioned by (machine, range) computes the scan inside each
   range, starting from the identity;
2. each range is summarised to one row, and a window over those small
   summaries, partitioned by machine and ordered by range, yields the carry
   each range starts from;
3. the carry (one row per machine and range) is joined back on
   (machine, range), broadcast when its size is bounded, so the events are
   not shuffled again.

Because the events feed both the summary and the join, they are written
once to the shared checkpoint folder (``materialize``) rather than scanned,
deduped and shuffled twice.

A range holds at most ``range_width`` events of all machines together, so a
task's share is bounded whatever the skew between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.session import materialize

DEFAULT_RANGE_WIDTH = 1_000_000
RANGE = "_range"


def with_range(df: DataFrame, range_width: int) -> DataFrame:
    """Drop verbatim copies, tag rows with their event-id range and cluster
    them by (machine, range).

    The dedupe is a map-side-combined aggregate before its own shuffle, so
    copies of one event, however many, never reach a single task whole;
    after it a (machine, range) holds at most ``range_width`` events.
    """
    width = int(range_width)
    if width <= 0:
        raise ValueError("range_width must be positive")
    ranged = df.distinct().withColumn(
        RANGE, F.floor(F.col("event_id") / F.lit(width)).cast("long"))
    return ranged.repartition(*S.KEY, RANGE)


def _in_range(frame_end: int | None = 0):
    w = Window.partitionBy(*S.KEY, RANGE).orderBy("event_id")
    if frame_end is None:
        return w
    return w.rowsBetween(Window.unboundedPreceding, frame_end)


def _over_ranges(frame_end: int):
    return (Window.partitionBy(*S.KEY).orderBy(RANGE)
            .rowsBetween(Window.unboundedPreceding, frame_end))


def max_before(df: DataFrame, value: str, out: str,
               range_width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Add ``out``: the largest ``value`` among the machine's smaller event ids.

    Rows sharing an event_id must be verbatim copies; they count once.
    NULL for a machine's first event. With ``value`` a struct led by
    event_id this is the machine's previous event.
    """
    # the windowed rows feed the per-range summary and the final join
    local = materialize(with_range(df, range_width)
                        .withColumn("_local", F.max(value).over(_in_range(-1))))
    per_range = local.groupBy(*S.KEY, RANGE).agg(F.max(value).alias("_range_max"))
    carry = per_range.select(
        *S.KEY, RANGE, F.max("_range_max").over(_over_ranges(-1)).alias("_carry"))
    joined = local.join(carry, [*S.KEY, RANGE], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_local", "_carry", RANGE)


def reset_counter(df: DataFrame, increment: Column, reset: Column, out: str,
                  range_width: int = DEFAULT_RANGE_WIDTH,
                  start: DataFrame | None = None,
                  reset_id_out: str | None = None) -> DataFrame:
    """Add ``out``: a per-machine counter after each event, in event_id order.

    Each event adds one when ``increment`` holds, sets the counter to zero
    when ``reset`` holds, and otherwise keeps it. Rows sharing an event_id
    must be verbatim copies; they count once. ``start`` (optional; columns line_id, machine_id and
    ``start``) gives counters carried in from earlier history, else 0.

    ``reset_id_out`` optionally names a column receiving the event_id of the
    machine's latest reset up to each event (NULL before the first), which
    delimits runs of the counter without a second scan.

    Inside a range, with n the running count of increments, the counter is
    n minus n at the last reset (a running max, since n never falls); with
    no reset yet it is the range's carry plus n. Ranges compose the same
    way, so the carry is that formula applied over range summaries.
    """
    ranged = with_range(df, range_width) \
        .withColumn("_inc", F.when(increment, 1).otherwise(0).cast("long")) \
        .withColumn("_rst", F.coalesce(reset, F.lit(False)))
    w = _in_range(0)
    local = (ranged
             .withColumn("_n", F.sum("_inc").over(w))
             .withColumn("_n_at_reset", F.max(F.when(F.col("_rst"), F.col("_n"))).over(w)))
    if reset_id_out:
        local = local.withColumn("_rid", F.max(F.when(F.col("_rst"), F.col("event_id"))).over(w))
    # the windowed rows feed the per-range summary and the final join
    local = materialize(local.drop("_inc", "_rst"))

    # One row per (machine, range): increments after its last reset, and
    # whether it resets at all.
    per_range = local.groupBy(*S.KEY, RANGE).agg(
        F.max("_n").alias("_total"),
        F.max("_n_at_reset").alias("_last_reset_n"),
        F.max("_rid" if reset_id_out else F.lit(None).cast("long")).alias("_range_rid"))
    per_range = per_range.select(
        *S.KEY, RANGE, "_range_rid",
        F.col("_last_reset_n").isNotNull().alias("_has_reset"),
        (F.col("_total") - F.coalesce(F.col("_last_reset_n"), F.lit(0))).alias("_trail"))
    before = _over_ranges(-1)
    carry = (per_range
             .withColumn("_cum", F.sum("_trail").over(_over_ranges(0)))
             .withColumn("_s", F.sum("_trail").over(before))
             # increments before the latest earlier range that resets
             .withColumn("_base", F.max(F.when(F.col("_has_reset"),
                                                F.col("_cum") - F.col("_trail"))).over(before))
             .withColumn("_carry_rid", F.max("_range_rid").over(before)))
    start_value = F.lit(0).cast("long")
    if start is not None:
        carry = carry.join(start.select(*S.KEY, F.col("start").alias("_start")), S.KEY, "left")
        start_value = F.coalesce(F.col("_start"), start_value)
    carry_value = F.when(F.col("_base").isNull(),
                         start_value + F.coalesce(F.col("_s"), F.lit(0))) \
                   .otherwise(F.col("_s") - F.col("_base"))
    carry = carry.select(*S.KEY, RANGE, carry_value.cast("long").alias("_carry"), "_carry_rid")

    joined = local.join(carry, [*S.KEY, RANGE], "left")
    value = F.when(F.col("_n_at_reset").isNotNull(), F.col("_n") - F.col("_n_at_reset")) \
             .otherwise(F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_n"))
    result = joined.withColumn(out, value.cast("long"))
    if reset_id_out:
        result = result.withColumn(reset_id_out, F.coalesce("_rid", "_carry_rid"))
    return result.drop("_n", "_n_at_reset", "_rid", "_carry", "_carry_rid",
                       RANGE)


def sequence_numbers(df: DataFrame, order_col: str, out: str,
                     range_width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... in ascending ``order_col`` (a unique long).

    Rows are numbered inside fixed-width ranges of ``order_col`` in
    parallel; the offset of each range is a running sum over per-range
    counts, a table with one row per range, so no task ever sees more than
    one range.
    """
    width = int(range_width)
    ranged = df.withColumn(RANGE, F.floor(F.col(order_col) / F.lit(width)).cast("long")) \
               .repartition(RANGE)
    local = materialize(ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(RANGE).orderBy(order_col))))
    counts = local.groupBy(RANGE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(RANGE, F.coalesce(F.sum("_n").over(
        Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    joined = local.join(offsets, RANGE, "left")
    return joined.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long")).drop(
        RANGE, "_rn", "_offset")
