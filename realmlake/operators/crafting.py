"""Validate crafting baskets against their recipes."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, array_or_empty
from realmlake.functions.numbers import clamp
from realmlake.plans.ordered import descending
from realmlake.sources.activity import select_distinct_events
from realmlake.sources.catalog import with_definition

_NUMERIC_FIELDS = ("min_level", "max_level", "min_pieces", "max_pieces", "add_rate")


def match_recipes(activity: DataFrame, config: DataFrame) -> DataFrame:
    """Classify each basket as lacking, too_many, leftover or valid, and compute the success rate of valid baskets.

    Requirements are evaluated in descending ``min_pieces`` order, and each basket entry is assigned to the first
    requirement it matches.
    """
    requirements = f"""sort_array(transform(array_compact({array_or_empty('needs')}), (need, i) -> struct(
        {descending('coalesce(need.min_pieces, 0)')} AS priority, i AS listed_at,
        array_compact({array_or_empty('need.item_keys')}) AS item_keys,
        {', '.join(f'coalesce(need.{field}, 0) AS {field}' for field in _NUMERIC_FIELDS)})))"""
    crafts = with_definition(
        select_distinct_events(
            activity, "kind = 'craft'", "config_key AS recipe_key", "basket"
        ),
        config,
        "recipe",
        "coalesce(base_rate, 0) AS base_rate",
        "if(max_rate > 0, least(max_rate, 100), 100) AS top_rate",
        f"{requirements} AS needs",
    )
    is_match = """coalesce(entry.item_level, 0) >= need.min_level AND coalesce(entry.item_level, 0) <= need.max_level
        AND (size(need.item_keys) = 0 OR array_contains(need.item_keys, entry.item_key))"""
    assignments = f"""transform(array_compact({array_or_empty('basket')}), entry -> struct(
        array_position(transform(needs, need -> {is_match}), true) AS turn, coalesce(entry.pieces, 0) AS pieces))"""
    supplied_quantities = """transform(needs, (need, i) -> struct(need AS need,
        aggregate(claims, 0L, (total, claim) -> total + if(claim.turn = i + 1, claim.pieces, 0)) AS pieces))"""
    failures = """array_compact(transform(supplies, supply -> CASE
        WHEN supply.pieces < supply.need.min_pieces THEN 'lacking'
        WHEN supply.need.max_pieces > 0 AND supply.pieces > supply.need.max_pieces THEN 'too_many' END))"""
    classified = derive(
        derive(derive(crafts, claims=assignments), supplies=supplied_quantities),
        outcome=f"coalesce(get({failures}, 0), if(array_contains(claims.turn, 0), 'leftover', 'valid'))",
        rate="""aggregate(supplies, bigint(base_rate),
            (rate, supply) -> rate + supply.need.add_rate * (supply.pieces - supply.need.min_pieces))""",
    )
    success_rate = f"if(outcome = 'valid', int({clamp('rate', 0, 'top_rate')}), NULL) AS success_rate"
    return classified.selectExpr("event_id", "recipe_key", "outcome", success_rate)
