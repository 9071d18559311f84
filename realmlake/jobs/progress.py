"""Character progression jobs: experience, levels, quests and skills."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.curves import LEVEL_CURVE, MASTER_CURVE, MAX_LEVEL, Curve
from realmlake.operators import hooks, parties, progression, quests, settlement, skills
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.plans.sizes import spread
from realmlake.sources.activity import select_distinct_events
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table, read_tables

# Default target curves for a migration, with steeper growth and lower level caps.
PROPOSED_CURVE = Curve(
    "if(level < 200, 12*(level+8)*(level-1)^2, 12*(level+8)*(level-1)^2 + 500*(level-190)*(level-200)^2)",
    380,
)
PROPOSED_MASTER_CURVE = Curve("600*level^3 + 200000*level^2 + 30000000.5*level", 150)


def party_experience_shares(
    spark: SparkSession,
    tables: str,
    server_rate: float = 1.0,
    master_rate: float | None = None,
) -> DataFrame:
    """Split the experience from each party kill among the members, weighted by level."""
    activity, config = read_tables(spark, tables, "activity_log", "game_config")
    return parties.share_experience(activity, config, server_rate, master_rate)


def experience_rule_hooks(
    spark: SparkSession, tables: str, extra_hooks: Sequence[hooks.Hook] = ()
) -> DataFrame:
    """Apply the configured hooks, then any ``extra_hooks``, to each experience gain. Vetoed gains are set to 0."""
    activity, config = read_tables(spark, tables, "activity_log", "game_config")
    hook_columns = (
        "amount",
        "map_key",
        "char_level",
        "config_key AS monster_key",
        "character_id",
        "server_id",
    )
    gains = select_distinct_events(
        activity, "kind = 'kill' AND amount IS NOT NULL", *hook_columns
    )
    return hooks.apply_hooks(gains, "amount", config, extra_hooks).selectExpr(
        "event_id",
        "if(vetoed_by IS NULL, bigint(value), 0) AS experience",
        "vetoed_by",
        "hooks_applied",
    )


def level_progress(
    spark: SparkSession, tables: str, curve: Curve = LEVEL_CURVE
) -> DataFrame:
    """Replay experience gains to find when each character reached each level."""
    return progression.find_level_ups(
        *read_tables(spark, tables, "activity_log", "player_characters"), curve
    )


def capped_level_progress(
    spark: SparkSession, tables: str, curve: Curve = LEVEL_CURVE
) -> DataFrame:
    """Replay experience gains without carry-over to measure what each character would lose under that setting."""
    return progression.capped_progress(
        *read_tables(spark, tables, "activity_log", "player_characters"), curve
    )


def master_level_progress(
    spark: SparkSession,
    tables: str,
    master_curve: Curve = MASTER_CURVE,
    top_level: int = MAX_LEVEL,
) -> DataFrame:
    """Replay master experience to compute each master character's level and the experience lost at level-ups."""
    inputs = read_tables(
        spark, tables, "activity_log", "player_characters", "game_config"
    )
    return progression.compute_master_progress(*inputs, master_curve, top_level)


def experience_settlement(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    rate: float = 2.0,
    master_rate: float = 0.5,
    curve: Curve = LEVEL_CURVE,
    master_curve: Curve = MASTER_CURVE,
) -> DataFrame:
    """Apply all solo and party experience at the server's rates. Writes ``characters`` with the updated levels.

    The job is idempotent: each run recomputes from the log and the source characters, so no gain is double-counted.
    """
    activity, characters, config = read_tables(
        spark, tables, "activity_log", "player_characters", "game_config"
    )
    settled = materialize_as_parquet(
        settlement.settle_experience(
            activity, characters, config, rate, master_rate, curve, master_curve
        )
    )
    JobOutput(spark, output).publish(
        "characters", settlement.with_settled_levels(characters, settled)
    )
    return settled


def experience_curve_migration(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    curve: Curve = PROPOSED_CURVE,
    master_curve: Curve = PROPOSED_MASTER_CURVE,
) -> DataFrame:
    """Compute each character's levels under alternative experience curves. Writes the level ``thresholds``."""
    levels = JobOutput(spark, output).publish(
        "thresholds", progression.build_level_table(spark, curve, master_curve)
    )
    return progression.lookup_levels(
        read_table(spark, tables, "player_characters"), levels
    )


def reset_progress(
    spark: SparkSession,
    tables: str,
    points: Mapping[int, int] = progression.RESET_POINTS,
    item_costs: Mapping[int, int] = progression.RESET_ITEMS,
    base_money: int = 1,
) -> DataFrame:
    """Compute the cost and points of each character's next prestige reset, tiered by reset number."""
    return progression.compute_reset_progress(
        read_table(spark, tables, "player_characters"), points, item_costs, base_money
    )


def death_penalties(
    spark: SparkSession,
    tables: str,
    curve: Curve = LEVEL_CURVE,
    master_curve: Curve = MASTER_CURVE,
    experience_loss: Mapping[int, Sequence[int]] = progression.EXPERIENCE_LOSS,
    money_loss: Mapping[int, int] = progression.MONEY_LOSS,
) -> DataFrame:
    """Compute the experience and money lost for each death caused by a monster, tiered by level."""
    activity = read_table(spark, tables, "activity_log")
    return progression.compute_death_penalties(
        activity, curve, master_curve, experience_loss, money_loss
    )


def quest_kill_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Count kills toward quest requirements while the quest is active."""
    return quests.compute_kill_progress(
        *read_tables(spark, tables, "activity_log", "game_config")
    )


def quest_completion_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each character meets every requirement of its active quest."""
    return quests.check_quest_completion(
        *read_tables(spark, tables, "player_characters", "stored_items", "game_config")
    )


def master_skill_prerequisites(spark: SparkSession, tables: str) -> DataFrame:
    """Check which master skills each master character is eligible for, including skills already learned."""
    characters, config = read_tables(spark, tables, "player_characters", "game_config")
    return skills.check_master_prerequisites(spread(characters), config)


def skill_lineage(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resolve each skill's ancestors and base skill. Writes skills with a cyclic lineage to ``errors``."""
    lineage = skills.resolve_skill_lineage(read_table(spark, tables, "game_config"))
    JobOutput(spark, output).publish(
        "errors",
        lineage.where("in_cycle").selectExpr("skill_key", "'replaces_cycle' AS error"),
    )
    return lineage


def skill_formula_values(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Evaluate the configured formula of every learned skill. Writes the ``unreadable_formulas``."""
    characters, config = read_tables(spark, tables, "player_characters", "game_config")
    formulas = skills.compile_skill_formulas(config)
    JobOutput(spark, output).publish(
        "unreadable_formulas", skills.unreadable_formulas(config, formulas)
    )
    return skills.evaluate_skill_formulas(characters, config, formulas)
