"""Ordered rules that adjust a value or veto an event: the extension point for an operator's custom logic."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, with_columns_evaluated_once, literal
from realmlake.functions.numbers import percent_of
from realmlake.plans.lookups import rules_to_array
from realmlake.sources.catalog import definitions

# SQL expression for the updated value, by configured operation.
OPERATIONS = {
    "add": "chain.value + hook.operand",
    "percent": percent_of("chain.value", "hook.operand"),
    "cap": "least(chain.value, hook.operand)",
}

_HOOK_CONDITION = """chain.vetoed_by IS NULL AND (hook.map_key IS NULL OR map_key = hook.map_key)
    AND (hook.min_level IS NULL OR char_level >= hook.min_level)
    AND (hook.max_level IS NULL OR char_level <= hook.max_level)"""


class Hook(NamedTuple):
    """A rule defined in SQL over the row and its current ``value``. A hook without a ``result`` vetoes the event."""

    name: str
    condition: str
    result: str | None = None


def apply_hooks(
    df: DataFrame, value_sql: str, config: DataFrame, extra_hooks: Sequence[Hook] = ()
) -> DataFrame:
    """Apply the configured hooks to a value, ordered by number and key, followed by ``extra_hooks``.

    Adds the final ``value``, ``vetoed_by`` and ``hooks_applied``. A veto short-circuits the chain, and invalid hooks
    are skipped. Configured hooks are passed as data, so the query plan is the same regardless of their number.
    """
    valid_hooks = definitions(config, "hook").where(
        f"op = 'veto' OR op IN {tuple(OPERATIONS)} AND operand IS NOT NULL"
    )
    hooks = valid_hooks.selectExpr(
        "config_no IS NULL AS last",
        "config_no",
        "hook_key",
        "map_key",
        "min_level",
        "max_level",
        "op",
        "operand",
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {result}" for name, result in OPERATIONS.items()
    )
    next_state = f"""struct(CASE hook.op {when_clauses} ELSE chain.value END AS value,
        if(hook.op = 'veto', hook.hook_key, NULL) AS vetoed_by, chain.hooks_applied + 1 AS hooks_applied)"""
    initial_state = f"struct(bigint({value_sql}) AS value, string(NULL) AS vetoed_by, 0 AS hooks_applied)"
    chain_sql = f"aggregate(_hooks, {initial_state}, (chain, hook) -> if({_HOOK_CONDITION}, {next_state}, chain))"
    df = with_columns_evaluated_once(
        df.withColumn("_hooks", rules_to_array(hooks)), _chain=chain_sql
    ).select(*df.columns, "_chain.*")
    for name, condition, result in (Hook(*hook) for hook in extra_hooks):
        df = derive(df, _applies=f"vetoed_by IS NULL AND ({condition}) IS TRUE")
        if result is None:
            column_updates = {"vetoed_by": f"if(_applies, {literal(name)}, vetoed_by)"}
        else:
            column_updates = {"value": f"if(_applies, {result}, value)"}
        df = derive(df, hooks_applied="hooks_applied + int(_applies)", **column_updates)
    return df.drop("_applies")
