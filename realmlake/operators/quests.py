"""Quest progress tracking and completion checks."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, known, array_or_empty, aggregate_by
from realmlake.plans.lookups import broadcast_if_small
from realmlake.plans.ordered import last_non_null
from realmlake.sources.activity import select_timestamped_events, build_timeline
from realmlake.sources.catalog import definitions, with_definition


def compute_kill_progress(activity: DataFrame, config: DataFrame) -> DataFrame:
    """Count the kills made during each quest run, per kill requirement.

    Each kill is joined to the few quests that require its monster, then sorted together with their start and end
    events. This avoids a range join between all runs and all kills of a highly active character.
    """
    quests = definitions(config, "quest")
    quest_lookup = quests.selectExpr(
        "quest_key", "'quest' AS kind", "quest_key AS config_key"
    ).union(
        quests.selectExpr(
            "quest_key", "'kill'", "explode(array_distinct(kills.monster_key))"
        )
    )
    events = select_timestamped_events(
        activity,
        "kind IN ('quest', 'kill')",
        "character_id",
        "kind",
        "config_key",
        "active IS TRUE AS active",
    )
    run_key = ["character_id", "quest_key", "start_event_id"]
    run_events = (
        build_timeline(
            events.join(broadcast_if_small(quest_lookup), ["kind", "config_key"]),
            run_key[:2],
        )
        .scan(was_running=last_non_null("if(kind = 'quest', active, NULL)", here=False))
        .where("if(kind = 'quest', active AND was_running IS NOT TRUE, was_running)")
        .scan(start_event_id=last_non_null("if(kind = 'quest', event_id, NULL)"))
    )
    kills_by_monster = aggregate_by(
        run_events.rows, [*run_key, "config_key"], slain="count_if(kind = 'kill')"
    )
    runs = aggregate_by(
        kills_by_monster,
        run_key,
        slain="map_from_entries(collect_list(struct(config_key, slain)))",
    )
    requirements = with_definition(
        runs, config, "quest", "posexplode(kills) AS (index, need)"
    )
    requirements = derive(
        requirements.where(known("need.monster_key", "need.needed")),
        kills="coalesce(slain[need.monster_key], 0)",
    )
    return requirements.selectExpr(
        "start_event_id",
        "index + 1 AS need_no",
        "character_id",
        "quest_key",
        "need.*",
        "kills",
        "kills >= need.needed AS met",
    )


def check_quest_completion(
    characters: DataFrame, items: DataFrame, config: DataFrame
) -> DataFrame:
    """Count the unmet kill and item requirements of each character's active quest."""
    required_items = definitions(config, "quest").selectExpr(
        "explode(finds.item_key) AS item_key"
    )
    item_counts = aggregate_by(
        items.where("character_id IS NOT NULL").join(
            broadcast_if_small(required_items), "item_key", "left_semi"
        ),
        ["character_id", "item_key", "item_level"],
        held="count(*)",
    )
    # The array is bounded to one entry per required item and level, however many item rows a character has.
    inventories = aggregate_by(
        item_counts,
        ["character_id"],
        inventory="collect_list(struct(item_key, item_level, held))",
    )
    active_quests = with_definition(
        characters.select("character_id", "quest_key", "quest_kills"),
        config,
        "quest",
        f"filter({array_or_empty('kills')}, need -> {known('need.monster_key', 'need.needed')}) AS kills",
        f"filter({array_or_empty('finds')}, need -> {known('need.item_key', 'need.needed')}) AS finds",
    )
    kill_count_sql = f"""aggregate({array_or_empty('quest_kills')}, 0L,
        (total, done) -> total + if(done.monster_key = need.monster_key, coalesce(done.kills, 0), 0))"""
    item_count_sql = f"""aggregate({array_or_empty('inventory')}, 0L, (total, item) -> total
        + if(item.item_key = need.item_key
            AND item.item_level = coalesce(need.item_level, item.item_level), item.held, 0))"""
    requirement_counts = active_quests.join(
        inventories, "character_id", "left"
    ).selectExpr(
        "character_id",
        "quest_key",
        "size(kills) + size(finds) AS requirements",
        f"""size(filter(kills, need -> {kill_count_sql} < need.needed))
            + size(filter(finds, need -> {item_count_sql} < need.needed)) AS unmet""",
    )
    return derive(requirement_counts, completable="unmet = 0")
