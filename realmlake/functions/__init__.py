"""Spark SQL expression builders.

Each takes SQL expression strings (such as a column name) and returns one, so results can be nested and passed to
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. They use built-in functions only.
"""
