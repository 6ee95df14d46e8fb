"""Reading telemetry from a relational database in parallel event-id slices.

Spark's JDBC source splits ``[lower, upper]`` of a numeric column into
``num_slices`` ranges and reads each in its own task. The bounds are read
from the database first (one small aggregate query), so every row falls in
a slice, and the rows are cast to the declared telemetry schema. Slices
only decide how the read is split, never which rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewatch import schemas as S


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int] | None:
    query = f"(SELECT MIN(event_id) AS lo, MAX(event_id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_telemetry_slices(spark: SparkSession, url: str, table: str = "machine_telemetry",
                          num_slices: int = 8, properties: dict | None = None) -> DataFrame:
    """The whole telemetry table, read in ``num_slices`` parallel event-id slices."""
    props = dict(properties or {})
    bounds = id_bounds(spark, url, table, props)
    if bounds is None:
        return spark.createDataFrame([], S.TELEMETRY)
    lo, hi = bounds
    df = spark.read.jdbc(url, table, column="event_id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, int(num_slices)), properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.TELEMETRY.fields])
