"""Join strategies for cases that Spark does not optimize well by itself."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from realmlake import settings
from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.numbers import span, with_count_below
from realmlake.plans.lookups import materialize_lookup

_SAMPLES_PER_SALT = 16
_SEED = 7


def skew_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts that may have a hot key, or many null keys, to a lookup that is an aggregate or feeds one.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A redundant join key ensures both, as no adjacent operator is
    partitioned by it. The join keys must have the same types on both sides.
    """
    hash_key = {"_key_hash": f"hash({', '.join(keys)})"}
    return (
        derive(facts_df, **hash_key)
        .join(derive(lookup_df, **hash_key), [*keys, *hash_key], how)
        .drop(*hash_key)
    )


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    These keys have small inputs but large outputs, so AQE does not detect the skew. Their right rows are distributed
    across several salts and their left rows are replicated for each salt, which spreads the output over many tasks.
    """
    hot_key_rows = settings.HOT_KEY_ROWS.of(right_df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SALT / hot_key_rows)
    salt_counts_df = aggregate_by(
        right_df.select(*keys).sample(fraction, _SEED),
        keys,
        _salts=f"int(count(*) / {fraction * hot_key_rows}D)",
    )
    hot_keys_df = salt_counts_df.where("_salts > 1")
    if not hot_keys_df.count():
        return left_df.join(right_df, list(keys))
    num_partitions = int(right_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = materialize_lookup(
        derive(hot_keys_df, _salts=f"least(_salts, {4 * num_partitions})")
    )

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        df = derive(df.join(hot_keys_df, list(keys), "left"), _salt=salt_expr).drop(
            "_salts"
        )
        return df.repartition(num_partitions, *keys, "_salt")

    replicated_left_df = salt_and_repartition(
        left_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    salted_right_df = salt_and_repartition(
        right_df, f"pmod(hash({', '.join(right_df.columns)}), coalesce(_salts, 1))"
    )
    return replicated_left_df.join(salted_right_df, [*keys, "_salt"]).drop("_salt")


def bounding_box_join(
    boxes_df: DataFrame, points_df: DataFrame, keys: Sequence[str], cell_size: int
) -> DataFrame:
    """Join boxes (``x_low``, ``x_high``, ``y_low``, ``y_high``) to the points (``x``, ``y``) inside them.

    Bounds are inclusive and point coordinates must be non-negative. Each box is exploded into the grid cells that it
    overlaps, which turns the range condition into an equi-join.
    """
    cell_ranges = {
        axis: span(
            f"greatest({axis}_low, 0) div {cell_size}", f"{axis}_high div {cell_size}"
        )
        for axis in "xy"
    }
    boxes_df = derive(
        derive(boxes_df, _cell_x=f"explode({cell_ranges['x']})"),
        _cell_y=f"explode({cell_ranges['y']})",
    )
    points_df = derive(
        points_df, _cell_x=f"x div {cell_size}", _cell_y=f"y div {cell_size}"
    )
    return (
        salted_join(boxes_df, points_df, [*keys, "_cell_x", "_cell_y"])
        .where("x >= x_low AND x <= x_high AND y >= y_low AND y <= y_high")
        .drop("_cell_x", "_cell_y", "x_low", "x_high", "y_low", "y_high")
    )


def weighted_choice_join(
    df: DataFrame,
    choices_df: DataFrame,
    keys: Sequence[str],
    random_expr: str,
    normalize: bool = False,
) -> DataFrame:
    """Sample one ``choice`` per row, in proportion to ``weight``, from the small set of choices matching its keys.

    ``random_expr`` must evaluate to a value in [0, 1). Unless ``normalize`` is set, weights are treated as
    probabilities, so a ``total_weight`` below 1 may yield a null choice.
    """
    cumulative_weight = (
        f"sum(weight) OVER (PARTITION BY {', '.join(keys)} ORDER BY choice)"
    )
    distributions_df = aggregate_by(
        derive(choices_df, reach=cumulative_weight),
        keys,
        _wheel="sort_array(collect_list(struct(choice, reach)))",
        total_weight="max_by(reach, choice)",
    )
    predicate = (
        f"slot.reach > {random_expr} * total_weight"
        if normalize
        else f"slot.reach >= {random_expr} * greatest(1, total_weight)"
    )
    return derive(
        df.join(materialize_lookup(distributions_df), list(keys), "left"),
        choice=f"get(filter(_wheel, slot -> {predicate}), 0).choice",
        total_weight="coalesce(total_weight, 0)",
    ).drop("_wheel")


def tier_join(
    facts_df: DataFrame, tiers_df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of the tier with the highest ``threshold`` at or below ``value``, or nulls if none matches."""
    tier_columns = [
        "threshold",
        *(column for column in tiers_df.columns if column not in (*by, "threshold")),
    ]
    # Without keys, all facts share one tier list. The dummy key is always 0 but keeps the join an equi-join.
    join_keys = [*by, "_shared"]
    dummy_key_template = "pmod(hash({}), 1)"
    tier_arrays_df = aggregate_by(
        derive(
            tiers_df.where("threshold IS NOT NULL"),
            _shared=dummy_key_template.format("threshold"),
        ),
        join_keys,
        _tiers=f"sort_array(collect_list(struct({', '.join(tier_columns)})))",
    )
    tier_arrays_df = materialize_lookup(
        derive(tier_arrays_df, _thresholds="_tiers.threshold")
    )
    joined_df = derive(facts_df, _shared=dummy_key_template.format(value)).join(
        tier_arrays_df, join_keys, "left"
    )
    indexed_df = with_count_below(
        joined_df, "_reached", "_thresholds", value, tiers_df.count(), or_equal=True
    )
    return derive(indexed_df, _tier="get(_tiers, _reached - 1)").select(
        *facts_df.columns, "_tier.*"
    )
