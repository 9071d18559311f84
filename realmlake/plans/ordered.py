"""Skew-aware window functions over ordered groups, which avoid processing a hot group in a single task.

``group_and_order`` estimates the group sizes. Oversized groups are range-partitioned by sort key into *buckets* (also
called bands). A window then runs per bucket, and a second, small window over one summary row per bucket carries values
across buckets. The estimate affects only the bucket boundaries; results are always exact. Without a hot group the
plan is a plain window with one shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake import settings
from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    aggregate_by,
)
from realmlake.functions.numbers import with_count_below
from realmlake.plans.scratch import checkpoint, materialize_as_parquet
from realmlake.plans.sizes import estimate_input_bytes

BAND = "_band"
# Bucket IDs start at 0 within each hot group. Rows in all other groups have bucket ID -1.
IN_HOT_GROUP = f"{BAND} >= 0"
# Caps the size of the sample, bucket boundaries and bucket summaries, and so everything this module broadcasts.
MAX_BANDS = 16_384

_WHOLE_TABLE = "_whole_table"
_SAMPLES_PER_BAND = 16
_BANDS_PER_PARTITION = 4
# Assumed row size. An input that fits in one bucket at this size is too small to be worth sampling.
_BYTES_PER_ROW = 64
_SEED = 7

_UP_TO_HERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_BEFORE_HERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_EVERYWHERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be computed per bucket and merged across buckets.

    The templates may use ``{value}``, the window specs ``{forward}`` and ``{backward}``, and the sort key ``{key}``.
    """

    value: str
    within_band: str
    band_summary: str
    across_bands: str
    merged: str = "coalesce({within}, {across})"


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return replace(
        running_sum("1"), within_band="bigint(row_number() OVER ({forward}))"
    )


def running_sum(value: str) -> WindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    within_sql = f"sum({{value}}) OVER ({{forward}} {_UP_TO_HERE})"
    across_sql = f"sum({{value}}) OVER ({{forward}} {_BEFORE_HERE})"
    return WindowFunction(
        value,
        within_sql,
        "sum({value})",
        across_sql,
        "{within} + coalesce({across}, 0)",
    )


def group_aggregate(agg_func: str, value: str) -> WindowFunction:
    """Return the ``sum``, ``min`` or ``max`` of a value over the entire group."""
    window = f"{agg_func}({{value}}) OVER ({{forward}} {_EVERYWHERE})"
    return WindowFunction(
        value, window, f"{agg_func}({{value}})", window, "coalesce({across}, {within})"
    )


def preceding_max(value: str) -> WindowFunction:
    """Return the maximum value over all preceding rows, or null on the first row."""
    window = f"max({{value}}) OVER ({{forward}} {_BEFORE_HERE})"
    return WindowFunction(
        value, window, "max({value})", window, "greatest({within}, {across})"
    )


def lag(value: str) -> WindowFunction:
    """Return the previous row's value, or null on the first row. Nullable values must be wrapped in a struct."""
    window = "lag({value}) OVER ({forward})"
    return WindowFunction(value, window, "max_by({value}, {key})", window)


def following(value: str) -> WindowFunction:
    """Return the next row's value (SQL ``lead``), or null on the last row. The value must be non-null."""
    window = "lead({value}) OVER ({forward})"
    return WindowFunction(value, window, "min_by({value}, {key})", window)


def last_non_null(value: str, *, here: bool = True) -> WindowFunction:
    """Return the latest non-null value (forward fill). The current row is included only if ``here`` is set."""
    window = "last({value}, true) OVER ({forward} %s)"
    summary = "max_by({value}, {key}) FILTER (WHERE ({value}) IS NOT NULL)"
    return WindowFunction(
        value,
        window % (_UP_TO_HERE if here else _BEFORE_HERE),
        summary,
        window % _BEFORE_HERE,
    )


def next_non_null(value: str) -> WindowFunction:
    """Return the first non-null value after the current row.

    Uses a reversed window, because frames ending at UNBOUNDED FOLLOWING take quadratic time.
    """
    window = f"last({{value}}, true) OVER ({{backward}} {_BEFORE_HERE})"
    return WindowFunction(
        value,
        window,
        "min_by({value}, {key}) FILTER (WHERE ({value}) IS NOT NULL)",
        window,
    )


@dataclass(frozen=True)
class Ordered:
    """A DataFrame with grouping keys and a sort order.

    If any groups are hot, ``cuts`` holds their bucket boundaries and ``banded`` includes each row's bucket ID.
    """

    banded: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    scanned: bool = False

    @property
    def has_bands(self) -> bool:
        return self.cuts is not None

    @property
    def rows(self) -> DataFrame:
        return self.banded.drop(BAND, _WHOLE_TABLE)

    @property
    def task_keys(self) -> tuple[str, ...]:
        """The partitioning columns: rows with the same values are processed by the same task."""
        return (*self.keys, BAND) if self.has_bands else self.keys

    def apply(self, step: Callable[[DataFrame], DataFrame]) -> "Ordered":
        """Apply a transformation, which must not add rows or change their keys or order."""
        return replace(self, banded=step(self.banded))

    def derive(self, **expressions: str) -> "Ordered":
        return self.apply(lambda df: derive(df, **expressions))

    def where(self, condition: str) -> "Ordered":
        return self.apply(lambda df: df.where(condition))

    def keep(self, *columns: str) -> "Ordered":
        return self.apply(
            lambda df: df.select(*dict.fromkeys([*columns, *self.task_keys]))
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> "Ordered":
        """Join a lookup table with one row per group. A hot group's row is replicated for each of its buckets."""
        if self.has_bands:
            bucket_expr = f"explode(if(_cuts IS NULL, array(-1), sequence(0, size(_cuts)))) AS {BAND}"
            lookup_df = lookup_df.join(
                F.broadcast(self.cuts), list(self.keys), "left"
            ).selectExpr(*lookup_df.columns, bucket_expr)
        return self.apply(lambda df: df.join(lookup_df, list(self.task_keys), how))

    def refine(self, keys: Sequence[str] = (), order: Sequence[str] = ()) -> "Ordered":
        """Add grouping keys or replace the sort order."""
        keys = (*self.keys, *keys)
        order = tuple(order or self.order)
        if self.has_bands:
            return group_and_order(
                materialize_as_parquet(self.banded.drop(BAND)), keys, order
            )
        return replace(self, keys=keys, order=order)

    def scan(self, **window_funcs: WindowFunction) -> "Ordered":
        """Add one column per window function."""
        df = (
            materialize_as_parquet(self.banded)
            if self.has_bands and self.scanned
            else self.banded
        )
        window_specs = _build_window_specs(self.task_keys, self.order)
        result_df = derive(
            df,
            **{
                name: func.within_band.format(value=func.value, **window_specs)
                for name, func in window_funcs.items()
            },
        )
        if self.has_bands:
            cross_bucket_df = F.broadcast(self._across_bands(df, window_funcs))
            merge_exprs = {
                name: func.merged.format(within=name, across=f"_across_{name}")
                for name, func in window_funcs.items()
            }
            result_df = derive(
                result_df.join(cross_bucket_df, list(self.task_keys), "left"),
                **merge_exprs,
            ).select(*result_df.columns)
        return replace(self, banded=result_df, scanned=True)

    def _across_bands(
        self, df: DataFrame, window_funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        window_funcs = {f"_across_{name}": func for name, func in window_funcs.items()}
        summary_exprs = {
            name: func.band_summary.format(value=func.value, key=sort_key(self.order))
            for name, func in window_funcs.items()
        }
        summaries_df = aggregate_by(
            df.where(IN_HOT_GROUP), self.task_keys, **summary_exprs
        )
        window_specs = _build_window_specs(self.keys, [BAND])
        return derive(
            summaries_df,
            **{
                name: func.across_bands.format(value=name, **window_specs)
                for name, func in window_funcs.items()
            },
        )


def group_and_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    distinct: bool = False,
    sized_like: DataFrame | None = None,
) -> Ordered:
    """Group rows by non-null key columns and order each group.

    ``order`` lists expressions that sort ascending with nulls first and must have no ties within a group. Empty
    ``keys`` means a single group. ``distinct`` drops duplicate rows. Unless the input is tiny, this runs a sampling
    job. It reads ``sized_like`` if given: a DataFrame that is cheaper to compute and whose groups are at least as large.
    """
    if not keys:
        # Always 0, but the optimizer cannot constant-fold it, so joins on this key remain hash joins.
        df = derive(df, **{_WHOLE_TABLE: f"pmod(hash({order[-1]}), 1)"})
        keys = [_WHOLE_TABLE]
    bucket_size = _estimate_bucket_size(df if sized_like is None else sized_like, keys)
    boundaries_df = (
        None
        if bucket_size is None
        else _compute_bucket_boundaries(df, keys, order, bucket_size)
    )
    if boundaries_df is not None:
        if distinct and not boundaries_df.where("_many_copies").isEmpty():
            # Duplicates of one row cannot be split across buckets, so deduplicate before repartitioning.
            df = df.distinct()
        joined_df = derive(
            df.join(F.broadcast(boundaries_df), list(keys), "left"),
            _key=sort_key(order),
        )
        joined_df = with_count_below(
            joined_df, "_passed", "_cuts", "_key", _most_bands(df)
        )
        df = with_columns_evaluated_once(
            joined_df, **{BAND: "if(_cuts IS NULL, -1, _passed)"}
        ).select(*df.columns, BAND)
    groups = Ordered(df, tuple(keys), tuple(order), boundaries_df)
    # Deduplication reuses the shuffle that the window functions already need.
    return (
        replace(groups, banded=df.repartition(*groups.task_keys).distinct())
        if distinct
        else groups
    )


def sort_key(order: Sequence[str]) -> str:
    """Combine sort expressions into a single struct with the same ordering."""
    return (
        "struct("
        + ", ".join(f"{expression} AS by_{i}" for i, expression in enumerate(order))
        + ")"
    )


def descending(int_expr: str) -> str:
    """Reverse an integer expression's sort order with bitwise NOT, which unlike negation cannot overflow."""
    return f"~({int_expr})"


def _build_window_specs(keys: Sequence[str], order: Sequence[str]) -> dict[str, str]:
    prefix = f"PARTITION BY {', '.join(keys)} ORDER BY "
    return {
        "forward": prefix + ", ".join(order),
        "backward": prefix + ", ".join(f"{expression} DESC" for expression in order),
    }


def _most_bands(df: DataFrame) -> int:
    return min(
        MAX_BANDS,
        _BANDS_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _estimate_bucket_size(df: DataFrame, keys: Sequence[str]) -> float | None:
    """Return the target number of rows per bucket, or None if no group is large enough for two buckets."""
    min_bucket_size = settings.BUCKET_ROWS.of(df.sparkSession)
    if estimate_input_bytes(df) <= min_bucket_size * _BYTES_PER_ROW:
        return None
    fraction = min(1.0, _SAMPLES_PER_BAND / min_bucket_size)
    counts_df = df.select(*keys).sample(fraction, _SEED).groupBy(*keys).count()
    total_count, max_count = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    bucket_size = max(min_bucket_size, total_count / fraction / _most_bands(df))
    return bucket_size if max_count / fraction >= 2 * bucket_size else None


def _compute_bucket_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_size: float
) -> DataFrame:
    """Compute each hot group's sorted bucket boundaries, checkpointed so all readers and retries see the same values."""
    fraction = min(1.0, _SAMPLES_PER_BAND / bucket_size)
    stride = max(1, round(fraction * bucket_size))
    sample_df = df.selectExpr(*keys, f"{sort_key(order)} AS _key").sample(
        fraction, _SEED
    )
    boundaries_df = aggregate_by(
        sample_df,
        keys,
        _cuts=f"filter(sort_array(collect_set(_key)), (cut, i) -> (i + 1) % {stride} = 0)",
        _many_copies=f"count(*) - size(collect_set(_key)) >= {stride}",
    )
    return checkpoint(boundaries_df.where("size(_cuts) > 0 OR _many_copies"))
