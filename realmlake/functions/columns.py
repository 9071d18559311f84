"""Helpers for aliasing SQL expressions and adding them to DataFrames as columns."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmlake.functions.times import epoch_micros


def to_aliased_columns(**expressions: str) -> list[Column]:
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_evaluated_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed text, evaluating each only once per row.

    Predicate pushdown inlines a column's expression into every filter that references it. Generator output is not
    inlined, so these columns are produced by a single-row generator.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the key columns and compute the named aggregates."""
    return df.groupBy(*keys).agg(*to_aliased_columns(**aggregates))


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Arguments and data must enter expressions only through this function."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, str):
        # The dollar sign is escaped so that Spark does not substitute ${...} variables in the string.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        return f"timestamp_micros({epoch_micros(value)})"
    if isinstance(value, Iterable):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array_or_empty(array: str) -> str:
    """Coalesce a null array to an empty array."""
    return f"coalesce({array}, array())"


def known(*values: str) -> str:
    """Return a predicate that is true when all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"
