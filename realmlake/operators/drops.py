"""Monster drops and drop rates. All figures are exact expected values; nothing is simulated."""

from functools import reduce

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, array_or_empty, aggregate_by
from realmlake.plans.joins import weighted_choice_join
from realmlake.sources.activity import select_distinct_events
from realmlake.sources.catalog import definitions, with_definition

# An item remains eligible for monsters up to this many levels above its drop level, exclusive.
DROP_LEVEL_RANGE = 12
# Monster levels above an item's drop level that add one item level to a random drop.
LEVELS_PER_ITEM_LEVEL = 3

_SPAWN_KEY = ["map_key", "monster_key"]
_MONSTER_COLUMNS = (
    "bigint(coalesce(monster_level, 0)) AS level",
    "coalesce(max_drops, 0) AS slots",
    "destructible IS TRUE AS destructible",
    f"array_compact({array_or_empty('drop_groups')}) AS own_groups",
)
_GROUP_LIMITS = ("min_level", "max_level", "monster_key AS only_monster")
_GROUP_ELIGIBILITY_FILTER = "(level < min_level OR level > max_level OR monster_key != only_monster) IS NOT TRUE"


def get_spawns(config: DataFrame) -> DataFrame:
    """Return the distinct (map, monster) pairs listed in the map definitions."""
    return definitions(config, "map").selectExpr(
        "map_key", "explode(array_distinct(monsters)) AS monster_key"
    )


def get_drop_sources(spawns: DataFrame, config: DataFrame, *fields: str) -> DataFrame:
    """Return the distinct drop groups of known monsters on known maps, with the given fields of each group.

    A monster has its own groups and, unless it is destructible, the map groups it is eligible for.
    """
    monsters = with_definition(spawns, config, "monster", *_MONSTER_COLUMNS)
    with_map_groups = with_definition(
        monsters, config, "map", f"{array_or_empty('drop_groups')} AS map_groups"
    )
    candidates = derive(
        with_map_groups,
        drop_key="explode(array_union(own_groups, if(destructible, array(), map_groups)))",
    )
    candidates = derive(candidates, own="array_contains(own_groups, drop_key)")
    return with_definition(candidates, config, "drop", *_GROUP_LIMITS, *fields).where(
        f"own OR {_GROUP_ELIGIBILITY_FILTER}"
    )


def compute_drop_rates(config: DataFrame) -> DataFrame:
    """Compute the group count, no-drop probability and expected drops per kill for each map and monster.

    Guaranteed groups take the monster's drop slots first; each remaining slot rolls once among the others.
    """
    chances = aggregate_by(
        get_drop_sources(get_spawns(config), config, "chance"),
        _SPAWN_KEY,
        group_count="int(count(chance))",
        guaranteed="int(count_if(chance >= 1))",
        total_chance="sum(if(chance < 1, chance, 0))",
    )
    monsters = with_definition(get_spawns(config), config, "monster", *_MONSTER_COLUMNS)
    return (
        monsters.join(chances, _SPAWN_KEY, "left")
        .fillna(0)
        .selectExpr(
            *chances.columns,
            "greatest(0, 1 - total_chance) AS no_drop",
            "least(guaranteed, slots) + (slots - least(guaranteed, slots)) * least(1, total_chance) AS expected_drops",
        )
    )


def find_droppable_items(config: DataFrame) -> DataFrame:
    """Return the items each monster can drop: at random by level range, from its own groups and from map groups."""
    monsters = definitions(config, "monster").selectExpr(
        "monster_key", *_MONSTER_COLUMNS
    )
    items = definitions(config, "item")
    level_filter = (
        "drop_level <= level AND (max_drop_level IS NULL OR max_drop_level >= level)"
    )

    # Explode each item over its few eligible levels to turn the range join into an equi-join.
    items_by_level = derive(
        items.where("from_monsters AND max_level IS NOT NULL"),
        level=f"explode(sequence(bigint(drop_level), drop_level + {DROP_LEVEL_RANGE - 1}L))",
    )
    random_drops = derive(
        monsters.join(items_by_level, "level").where(level_filter),
        drop_key="'random'",
        origin="'random'",
        item_level=f"int(least((level - drop_level) div {LEVELS_PER_ITEM_LEVEL}, max_level))",
    )

    def explode_group_items(groups: DataFrame, origin: str) -> DataFrame:
        group_items = derive(
            groups,
            item_key="explode(item_keys)",
            origin=f"'{origin}'",
            item_level="int(NULL)",
        )
        return with_definition(
            group_items, config, "item", "drop_level", "max_drop_level"
        )

    monster_groups = with_definition(
        derive(monsters, drop_key="explode(own_groups)"), config, "drop", "item_keys"
    )
    map_groups = get_drop_sources(
        get_spawns(config), config, "item_keys", "item_type"
    ).where("NOT own")
    map_drops = explode_group_items(map_groups, "map").where(
        f"{level_filter} AND (drop_level > level - {DROP_LEVEL_RANGE} OR drop_level = 0 OR item_type = 'jewel')"
    )
    columns = ["monster_key", "drop_key", "item_key", "origin", "item_level"]
    sources = (random_drops, explode_group_items(monster_groups, "own"), map_drops)
    return reduce(
        DataFrame.union, (source.select(*columns) for source in sources)
    ).distinct()


def expected_drops(
    activity: DataFrame, characters: DataFrame, config: DataFrame
) -> DataFrame:
    """Compute the expected number of drops over all kills, by drop group and origin.

    Kills are pre-aggregated by map, monster, character groups and quest, so each such context is evaluated once.
    """
    kills = select_distinct_events(
        activity,
        "kind = 'kill'",
        "character_id",
        "config_key AS monster_key",
        "map_key",
    )
    killers = characters.selectExpr(
        "character_id", "drop_groups AS character_groups", "quest_key"
    )
    context_key = [*_SPAWN_KEY, "character_groups", "quest_key"]
    contexts = aggregate_by(
        aggregate_by(kills, ["character_id", *_SPAWN_KEY], kills="count(*)").join(
            killers, "character_id", "left"
        ),
        context_key,
        kills="sum(kills)",
    )
    contexts = with_definition(contexts, config, "monster", *_MONSTER_COLUMNS)
    for kind in ("map", "quest"):
        contexts = with_definition(
            contexts, config, kind, f"drop_groups AS {kind}_groups", how="left"
        )
    origin_columns = {
        "monster": "own_groups",
        "character": "character_groups",
        "map": "map_groups",
        "quest": "quest_groups",
    }
    ordered_groups_sql = ", ".join(
        f"transform({array_or_empty(column)}, drop_key -> named_struct('drop_key', drop_key, 'origin', '{origin}'))"
        for origin, column in origin_columns.items()
    )
    candidates = contexts.selectExpr(
        "*", f"posexplode(concat({ordered_groups_sql})) AS (turn, offer)"
    ).select("*", "offer.*")
    candidates = with_definition(
        candidates, config, "drop", "chance", *_GROUP_LIMITS
    ).where(
        f"chance IS NOT NULL AND (origin = 'monster' OR NOT destructible AND {_GROUP_ELIGIBILITY_FILTER})"
    )
    # Each window partition holds the candidate groups of a single kill context.
    window = f"PARTITION BY {', '.join(context_key)}"
    expectation_sql = f"""if(chance >= 1,
        int(count_if(chance >= 1) OVER ({window} ORDER BY turn) <= slots),
        greatest(slots - count_if(chance >= 1) OVER ({window}), 0) * chance
            / greatest(1, sum(if(chance < 1, chance, 0)) OVER ({window})))"""
    return aggregate_by(
        derive(candidates, expectation=expectation_sql),
        ["drop_key", "origin"],
        offers="sum(kills)",
        expected_drops="sum(kills * expectation)",
    )


def uniform_draw(key: str, seed: int) -> str:
    """Return SQL that hashes the key and seed to a number in [0, 1), deterministic across retries and reordering."""
    return f"bigint(conv(left(sha2(concat('{int(seed)}:', {key}), 256), 8), 16, 10)) / {2**32}D"


def assign_drops(activity: DataFrame, config: DataFrame, seed: int = 42) -> DataFrame:
    """Sample a non-guaranteed group for each kill, weighted by chance. A total chance below 1 may select no group."""
    kill_events = activity.where("kind = 'kill'").selectExpr(
        "event_id", "config_key AS monster_key", "map_key"
    )
    groups = get_drop_sources(
        kill_events.select(*_SPAWN_KEY).distinct(), config, "chance"
    ).where("chance < 1")
    choices = groups.selectExpr(*_SPAWN_KEY, "drop_key AS choice", "chance AS weight")
    valid_kills = with_definition(
        with_definition(kill_events.distinct(), config, "monster"), config, "map"
    )
    sampled = weighted_choice_join(
        derive(valid_kills, u=uniform_draw("event_id", seed)), choices, _SPAWN_KEY, "u"
    )
    return sampled.selectExpr(
        "event_id", "total_weight AS total_chance", "u", "choice AS drop_key"
    )
