"""Select the first, last or top N rows per key. Map-side reduction shrinks hot groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.numbers import INT32_MAX
from realmlake.plans.ordered import group_and_order, row_number, sort_key


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group in sort order."""
    return _select_per_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each group in sort order."""
    return _select_per_key(df, keys, order, "max_by")


def _select_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    return aggregate_by(
        df, keys, _row=f"{agg_func}(struct({value_columns}), {sort_key(order)})"
    ).select(*keys, "_row.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit before the shuffle only up to a threshold; larger limits use a bucketed window instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
        ranked_df = derive(
            df,
            **{
                rank_column: f"row_number() OVER ({partition_clause} ORDER BY {', '.join(order)})"
            },
        )
    else:
        ranked_df = (
            group_and_order(df, keys, order).scan(**{rank_column: row_number()}).rows
        )
    rank_type = "int" if n <= INT32_MAX else "bigint"
    return derive(
        ranked_df.where(f"{rank_column} <= {int(n)}"),
        **{rank_column: f"{rank_type}({rank_column})"},
    )
