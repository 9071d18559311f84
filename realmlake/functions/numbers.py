"""Integer arithmetic, tier lookups and binary search in sorted arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, literal

INT32_MAX = 2**31 - 1


def clamp(value: str, low: str | int, high: str | int) -> str:
    """Clamp a non-null value to the range [low, high]."""
    return f"least(greatest({value}, {low}), {high})"


def percent_of(value: str, percent: str) -> str:
    """Compute ``value * percent div 100`` without intermediate overflow."""
    return f"({value} div 100 * ({percent}) + {value} % 100 * ({percent}) div 100)"


def span(first: str | int, last: str | int) -> str:
    """Return the integers in [first, last]. Unlike with ``sequence``, a reversed range is empty."""
    return f"if({first} <= {last}, sequence({first}, {last}), array())"


def lookup_tier(
    value: str, tiers: Mapping[int, str | int], default: str | int = "NULL"
) -> str:
    """Return the result for the highest threshold at or below ``value``, or ``default`` if there is none."""
    if not tiers:
        return str(default)
    thresholds = sorted(tiers, key=int, reverse=True)
    branches = " ".join(
        f"WHEN {value} >= {int(threshold)} THEN {tiers[threshold]}"
        for threshold in thresholds
    )
    return f"CASE {branches} ELSE {default} END"


def lookup_by_index(values: Sequence, index: str) -> str:
    """Return the element at a zero-based index, or null if it is out of bounds."""
    return f"get({literal(values)}, int({index}))"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity, so one comparison suffices."""
    return f"(abs({value}) < double('inf'))"


def whole_part(value: str) -> str:
    """Truncate to bigint, rounding to six decimals first so that 2.9999999999 becomes 3. Return null on overflow."""
    return f"try_cast(round({value}, 6) AS bigint)"


def with_count_below(
    df: DataFrame,
    output_col: str,
    sorted_array: str,
    value: str,
    max_length: int,
    or_equal: bool = False,
) -> DataFrame:
    """Add a column counting the elements of a sorted array below ``value``, inclusive if ``or_equal`` is set.

    The binary search is unrolled into one projection per bit of ``max_length``, the maximum array length, so that it
    stays within whole-stage codegen. A null array is treated as empty.
    """
    df = derive(df, **{output_col: "0"})
    op = "<=" if or_equal else "<"
    for bit in reversed(range(max_length.bit_length())):
        probe = f"{output_col} + {1 << bit}"
        df = derive(
            df,
            **{
                output_col: f"if(try_element_at({sorted_array}, {probe}) {op} {value}, {probe}, {output_col})"
            },
        )
    return df
