"""Size-checked broadcast of small dimension tables.

A dimension is broadcast only when its size is bounded: either the
optimizer's size estimate (for a file scan, the bytes on disk, the same
figure Spark's automatic broadcast uses) is at most ``ESTIMATE_MAX_BYTES``,
or counting shows at most ``max_rows`` rows. Otherwise it is joined with a
regular shuffle join, which adaptive execution may still turn into a
broadcast at run time once it has measured the side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_MAX_ROWS = 100_000
ESTIMATE_MAX_BYTES = 1 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, if it has one."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # no estimate available (e.g. a plan without statistics)
        return None


def small_side(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is bounded, else ``df``."""
    size = estimated_bytes(df)
    if size is not None and size <= ESTIMATE_MAX_BYTES:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
