"""Live views: each machine's latest state, health cards and the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions import alerts as A

STATUS_COLUMNS = ["event_id", "timestamp", "line_id", "machine_id", "status_name", "category",
                  "good_units", "defect_units", "cycle_time_sec"]
PAGE_COLUMNS = ["event_id", "timestamp", "line_id", "machine_id", "status_code", "category",
                "status_name", "good_units", "defect_units", "cycle_time_sec"]


def latest_status(joined: DataFrame) -> DataFrame:
    """Per machine, its joined event with the highest event_id.

    ``max`` over a struct led by event_id is a partially aggregated group-by,
    so each input partition sends at most one row per machine to the
    shuffle, however many events a machine has. Copies are identical, so
    they need no dedupe here.
    """
    rest = [c for c in STATUS_COLUMNS if c not in ("event_id", "line_id", "machine_id")]
    latest = F.max(F.struct("event_id", *rest)).alias("_latest")
    agg = joined.groupBy(*S.KEY).agg(latest)
    cols = {c: F.col(f"_latest.{c}") for c in STATUS_COLUMNS if c not in S.KEY}
    return agg.select(*[(cols[c].alias(c) if c in cols else F.col(c)) for c in STATUS_COLUMNS])


def machine_health(latest: DataFrame) -> DataFrame:
    """Health colour (red/orange/green) and delta text from each latest event."""
    return latest.select(*S.KEY, "event_id", "status_name", "category",
                         A.health().alias("health"), A.health_delta().alias("delta"))


def line_health_summary(health: DataFrame) -> DataFrame:
    """Per line: machines and how many are red, orange and green."""
    h = F.col("health")
    return health.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("machines"),
        F.count(F.when(h == "red", 1)).alias("red"),
        F.count(F.when(h == "orange", 1)).alias("orange"),
        F.count(F.when(h == "green", 1)).alias("green"))


def newest_distinct(events: DataFrame, n: int, ascending: bool = False) -> DataFrame:
    """The ``n`` rows with the highest (or lowest) distinct event_ids, ordered.

    A top-k keeps 2n ids per partition and merges them, with no shuffle of
    the table. Copies of an event may fill places, so the search goes on
    beyond the last id found until there are n or the input is exhausted: no
    step collects more than 2n ids. Then only rows up to the n-th id are read
    again, a range that prunes Parquet row groups by their event_id statistics.
    """
    n = int(n)
    if n <= 0:
        return events.limit(0)
    order = F.col("event_id").asc() if ascending else F.col("event_id").desc()
    ids, left = [], events.select("event_id")
    while len(ids) < n:
        rows = left.orderBy(order).limit(2 * n).collect()
        ids += sorted({r.event_id for r in rows}, reverse=not ascending)
        if len(rows) < 2 * n:
            break
        left = left.where(F.col("event_id") > ids[-1] if ascending else F.col("event_id") < ids[-1])
    if not ids:
        return events.limit(0)
    if len(ids) < n:
        bound = events
    else:
        edge = ids[n - 1]
        bound = events.where(F.col("event_id") <= edge) if ascending else \
            events.where(F.col("event_id") >= edge)
    return bound.distinct().orderBy(order).limit(n)


def page_after(events: DataFrame, last_id: int, n: int, first_window: int = 4096) -> DataFrame:
    """The ``n`` rows with the smallest distinct event_ids above ``last_id``.

    Probes id windows (last_id, last_id + w] with w growing fourfold until n
    distinct ids are found or no event lies beyond the window. Each probe is
    a range predicate pushed into the Parquet scan, so on a table appended
    (or compacted) in id order only the row groups near the cursor are read.
    """
    n, last_id = int(n), int(last_id)
    if n <= 0:
        return events.limit(0)
    eid = F.col("event_id")
    w = max(int(first_window), 4 * n)
    while True:
        hi = last_id + w
        window = events.where((eid > last_id) & (eid <= hi))
        ids = [r.event_id for r in
               window.select("event_id").distinct().orderBy("event_id").limit(n).collect()]
        if len(ids) >= n:
            return window.where(eid <= ids[n - 1]).distinct().orderBy("event_id").limit(n)
        if events.where(eid > hi).limit(1).count() == 0:
            return window.distinct().orderBy("event_id").limit(n)
        w *= 4
