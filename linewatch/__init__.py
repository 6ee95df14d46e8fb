"""linewatch: factory machine telemetry analytics on Spark.

The package turns raw machine-cycle telemetry into hourly Overall Equipment
Effectiveness (OEE), loss and defect reports, live machine health and
alerts, both in batch over history and as Structured Streaming jobs.

Layout:

- ``sources``    table readers with declared schemas, inbox parsing, JDBC.
- ``functions``  column expressions (OEE pillars, alert rules, UTC time).
- ``operators``  DataFrame -> DataFrame transforms (joins, aggregates,
                 windows, streak scans).
- ``plans``      end-to-end jobs over a table folder, taking
                 ``(spark, root)``; these are what a scheduler runs.
- ``streaming``  Structured Streaming jobs over the same expressions.
"""

__all__ = ["session"]
