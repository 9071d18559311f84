"""Skill lineage, prerequisite checks and formula evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake.functions.columns import derive, array_or_empty, literal, aggregate_by
from realmlake.functions.formulas import formula_to_sql
from realmlake.functions.numbers import is_finite
from realmlake.plans.lookups import broadcast_if_small, collect_rules, rules_to_array
from realmlake.plans.scratch import checkpoint
from realmlake.sources.catalog import definitions, with_definition

# The level at which a master skill unlocks its dependent skills.
UNLOCK_LEVEL = 10

# Map of a character's skill keys to levels, deduplicated by keeping the highest level.
_LEARNED_SKILLS_SQL = f"""map_from_entries(transform(
    array_distinct(array_compact({array_or_empty('skills.skill_key')})), key -> struct(key,
    array_max(transform(filter(skills, skill -> skill.skill_key = key), skill -> coalesce(skill.skill_level, 0))))))"""


def resolve_skill_lineage(config: DataFrame) -> DataFrame:
    """Follow each skill's ``replaces`` links to its root. Skills on or leading into a cycle are flagged ``in_cycle``.

    Uses pointer jumping: each iteration appends the furthest ancestor's known ancestors, doubling the depth covered.
    """
    skills = definitions(config, "skill")
    parents = skills.selectExpr(
        "skill_key AS replaces", "array(skill_key) AS ancestors"
    )
    chains = skills.join(broadcast_if_small(parents), "replaces", "left").selectExpr(
        "skill_key",
        f"{array_or_empty('ancestors')} AS ancestors",
        "ancestors IS NULL AS ended",
    )
    in_cycle = "size(array_distinct(ancestors)) < size(ancestors)"
    while True:
        ancestor_chains = chains.selectExpr(
            "skill_key AS furthest", "ancestors AS beyond", "ended AS beyond_ended"
        )
        with_furthest = derive(
            chains, furthest=f"if(ended OR {in_cycle}, NULL, element_at(ancestors, -1))"
        )
        chains = checkpoint(
            with_furthest.join(ancestor_chains, "furthest", "left").selectExpr(
                "skill_key",
                f"concat(ancestors, {array_or_empty('beyond')}) AS ancestors",
                "coalesce(beyond_ended, ended) AS ended",
            )
        )
        if chains.where(f"NOT (ended OR {in_cycle})").isEmpty():
            return chains.selectExpr(
                "skill_key",
                "if(ended, coalesce(try_element_at(ancestors, -1), skill_key), NULL) AS root_key",
                "if(ended, size(ancestors), NULL) AS depth",
                "if(ended, ancestors, NULL) AS ancestors",
                "NOT ended AS in_cycle",
            )


def check_master_prerequisites(characters: DataFrame, config: DataFrame) -> DataFrame:
    """Check whether each master-class character can learn each master skill.

    The character must have all required skills, with required master skills at ``UNLOCK_LEVEL`` or higher. Skills
    above the first tier also require a skill at that level from the previous tier of the same tree.
    """
    master_skills = definitions(config, "skill").where("tier IS NOT NULL")
    previous_tier = aggregate_by(
        derive(master_skills, tier="tier + 1L"),
        ["tree", "tier"],
        tier_below="collect_list(skill_key)",
    )
    rules = master_skills.join(previous_tier, ["tree", "tier"], "left").selectExpr(
        "skill_key",
        "tier",
        f"array_compact({array_or_empty('requires')}) AS requires",
        f"{array_or_empty('tier_below')} AS tier_below",
    )
    master_characters = derive(
        with_definition(characters, config, "class", "master").where("master"),
        learned=_LEARNED_SKILLS_SQL,
    )
    master_characters = derive(
        master_characters.withColumn("rules", rules_to_array(rules)),
        unlocked=f"map_keys(map_filter(learned, (key, level) -> level >= {UNLOCK_LEVEL}))",
    )
    master_characters = derive(
        master_characters,
        usable="concat(unlocked, array_except(map_keys(learned), rules.skill_key))",
    )
    checks = master_characters.selectExpr(
        "character_id", "learned", "unlocked", "usable", "inline(rules)"
    ).selectExpr(
        "character_id",
        "skill_key",
        "learned[skill_key] AS learned_level",
        "size(array_except(requires, usable)) = 0 AS requires_met",
        "tier <= 1 OR arrays_overlap(tier_below, unlocked) AS tier_met",
    )
    return derive(checks, learnable="requires_met AND tier_met")


def compile_skill_formulas(config: DataFrame) -> dict[str, str | None]:
    """Map each distinct skill formula to a SQL expression over ``skill_level``, or None if it cannot be parsed."""
    formulas = (
        definitions(config, "skill")
        .where("formula IS NOT NULL")
        .select("formula")
        .distinct()
    )
    return {
        rule["formula"]: formula_to_sql(rule["formula"], "skill_level")
        for rule in collect_rules(formulas)
    }


def unreadable_formulas(
    config: DataFrame, formulas: dict[str, str | None]
) -> DataFrame:
    """Return the skills whose formula ``compile_skill_formulas`` could not translate to SQL."""
    invalid_formulas = [formula for formula, sql in formulas.items() if sql is None]
    return (
        definitions(config, "skill")
        .where(F.col("formula").isin(invalid_formulas))
        .select("skill_key", "formula")
    )


def evaluate_skill_formulas(
    characters: DataFrame, config: DataFrame, formulas: dict[str, str | None]
) -> DataFrame:
    """Evaluate ``compile_skill_formulas`` output at each learned skill's level. Levels outside 1..max_level yield 0."""
    valid_formulas = {
        formula: sql for formula, sql in formulas.items() if sql is not None
    }
    formula_no = f"array_position(cast({literal(valid_formulas)} AS array<string>), formula) AS formula_no"
    when_clauses = " ".join(
        f"WHEN {position} THEN {sql}"
        for position, sql in enumerate(valid_formulas.values(), start=1)
    )
    learned_skills = characters.selectExpr(
        "character_id", f"explode({_LEARNED_SKILLS_SQL}) AS (skill_key, skill_level)"
    )
    evaluated = derive(
        with_definition(learned_skills, config, "skill", "max_level", formula_no).where(
            "formula_no IS NOT NULL"
        ),
        result=f"CASE formula_no WHEN 0 THEN double(NULL) {when_clauses} END",
    )
    return evaluated.where("max_level IS NOT NULL").selectExpr(
        "character_id",
        "skill_key",
        "skill_level",
        "formula_no > 0 AS readable",
        f"""CASE WHEN formula_no = 0 THEN NULL WHEN skill_level < 1 OR skill_level > max_level THEN 0
            WHEN {is_finite('result')} THEN result END AS skill_value""",
    )
