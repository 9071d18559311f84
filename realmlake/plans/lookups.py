"""Broadcast or inline small lookup tables, always guarded by a size check."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from realmlake import settings
from realmlake.functions.columns import derive, array_or_empty, literal, aggregate_by
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.plans.sizes import estimate_input_bytes


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its source files are small.

    Spark overestimates sizes after joins and would first shuffle the large side. Lookups over the limit, or of unknown
    size, get no hint and use a shuffle join, where adaptive query execution splits the hot keys.
    """
    return F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


def fits_broadcast(lookup_df: DataFrame) -> bool:
    return estimate_input_bytes(lookup_df) <= settings.BROADCAST_BYTES.of(
        lookup_df.sparkSession
    )


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup derived from large tables, so that its actual size determines whether it is broadcast."""
    return broadcast_if_small(materialize_as_parquet(lookup_df))


def filter_to_range(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Filter to the min/max range of ``column`` in ``reference_df``. Parquet statistics let the scan skip the rest."""
    min_value, max_value = (
        reference_df.select(agg_func(column)).scalar() for agg_func in (F.min, F.max)
    )
    return df.where(F.col(column).between(min_value, max_value))


def semi_join(df: DataFrame, reference_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``reference_df``. A small key set is broadcast to avoid shuffling ``df``."""
    return df.join(
        materialize_lookup(reference_df.select(*keys).distinct()),
        list(keys),
        "left_semi",
    ).select(*df.columns)


def _try_collect_json(df: DataFrame, limit: int) -> list[str] | None:
    """Collect the rows as JSON strings, or return None if the row count exceeds ``limit``."""
    json_df = df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS rule"
    )
    rows = json_df.orderBy("rule").limit(limit + 1).collect()
    return None if len(rows) > limit else [row.rule for row in rows]


def _collect_rules_json(rules_df: DataFrame) -> list[str]:
    limit = settings.MAX_RULE_ROWS.of(rules_df.sparkSession)
    if (json_rows := _try_collect_json(rules_df, limit)) is None:
        raise ValueError(
            f"the rule table has over {limit} rows; raise {settings.MAX_RULE_ROWS.key} if that is intended"
        )
    return json_rows


def _to_array_literal(json_rows: list[str], source_df: DataFrame) -> Column:
    return F.from_json(F.lit(f"[{','.join(json_rows)}]"), ArrayType(source_df.schema))


def collect_rules(rules_df: DataFrame) -> list[dict]:
    """Collect a rule table used to build a query plan. An oversized table raises rather than being truncated."""
    return [json.loads(json_row) for json_row in _collect_rules_json(rules_df)]


def rules_to_array(rules_df: DataFrame) -> Column:
    """Convert a rule table to an array literal, sorted by its columns, for rules that are evaluated on every row."""
    return F.sort_array(_to_array_literal(_collect_rules_json(rules_df), rules_df))


def _build_flag_lookup_sql(entries_df: DataFrame) -> str | None:
    """Build SQL that looks up ``key`` in a small string-to-boolean table, or return None for any other table.

    Spark searches maps linearly, but compiles the literals of an IN list into a hash set.
    """
    if entries_df.dtypes != [
        ("key", "string"),
        ("value", "boolean"),
    ] or not fits_broadcast(entries_df):
        return None
    if (
        json_rows := _try_collect_json(
            entries_df, settings.MAX_FLAG_ROWS.of(entries_df.sparkSession)
        )
    ) is None:
        return None
    # An IN list cannot be empty, so start with NULL, which matches nothing.
    keys_by_flag = {True: ["NULL"], False: ["NULL"]}
    for entry in map(json.loads, json_rows):
        keys_by_flag[entry["value"]].append(literal(entry["key"]))
    return f"CASE WHEN key IN ({', '.join(keys_by_flag[True])}) THEN true WHEN key IN ({', '.join(keys_by_flag[False])}) THEN false END"


def lookup_array_values(
    df: DataFrame, keys_expr: str, lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Add an array column with the lookup value for each element of ``keys_expr``, or null where there is no match.

    ``lookup_df`` holds (key, value) rows with unique keys. A small table is inlined. A larger one, of any size, is
    joined to the distinct key arrays.
    """
    entries_df = lookup_df.toDF("key", "value").dropna()
    df = derive(df, _keys=array_or_empty(keys_expr))
    if flag_sql := _build_flag_lookup_sql(entries_df):
        return derive(
            df, **{output_column: f"transform(_keys, key -> {flag_sql})"}
        ).drop("_keys")
    json_rows = _try_collect_json(
        entries_df, settings.MAX_INLINE_ROWS.of(df.sparkSession)
    )
    if json_rows is not None:
        inlined_df = df.withColumn(
            "_table", F.map_from_entries(_to_array_literal(json_rows, entries_df))
        )
        return derive(
            inlined_df, **{output_column: "transform(_keys, key -> _table[key])"}
        ).drop("_keys", "_table")
    exploded_df = (
        df.select("_keys")
        .distinct()
        .selectExpr("_keys", "posexplode(_keys) AS (place, key)")
    )
    values_df = exploded_df.join(broadcast_if_small(entries_df), "key", "left")
    arrays_df = aggregate_by(
        values_df,
        ["_keys"],
        **{output_column: "sort_array(collect_list(struct(place, value))).value"},
    )
    return derive(
        df.join(materialize_lookup(arrays_df), "_keys", "left"),
        **{output_column: array_or_empty(output_column)},
    ).drop("_keys")
