"""Runnable jobs. Each takes a SparkSession and the input table directory, and returns its main result.

Jobs that write take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Rerunning a
job with the same output is always safe, and streams resume from their checkpoint. Each ``*_sql`` module holds DuckDB
reference queries for the corresponding jobs, which the tests use to verify their results.
"""

from datetime import UTC, datetime

# End of the reporting period, used by jobs as the default as-of time.
PERIOD_END = datetime(2026, 4, 12, tzinfo=UTC)
