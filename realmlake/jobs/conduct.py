"""Jobs that analyze client behavior: cheat detection, protocol audits and combat patterns."""

from pyspark.sql import DataFrame, SparkSession

from realmlake.operators import anticheat, combat, connections, skills
from realmlake.operators.anticheat import SpeedLimits
from realmlake.sources.tables import read_table, read_tables


def attack_rate_violations(
    spark: SparkSession, tables: str, limits: SpeedLimits = SpeedLimits()
) -> DataFrame:
    """Detect attacks that exceed the rate allowed by the character's attack speed."""
    return anticheat.detect_attack_rate_violations(
        read_table(spark, tables, "activity_log"), limits
    )


def movement_violations(
    spark: SparkSession, tables: str, limits: SpeedLimits = SpeedLimits()
) -> DataFrame:
    """Detect movements that exceed the maximum distance for the elapsed time."""
    return anticheat.movement_violations(
        read_table(spark, tables, "activity_log"), limits
    )


def skill_counter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Detect replayed or forged skill packets using their wraparound sequence counter."""
    return anticheat.find_counter_rejections(read_table(spark, tables, "activity_log"))


def state_transition_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each connection's requested state changes against the allowed transitions."""
    return connections.audit_transitions(
        *read_tables(spark, tables, "activity_log", "game_config")
    )


def address_connection_limit(
    spark: SparkSession, tables: str, limit: int = 3
) -> DataFrame:
    """Determine which connections are accepted under a limit per IP address and server."""
    return connections.apply_ip_connection_limit(
        read_table(spark, tables, "activity_log"), limit
    )


def combo_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Detect completed skill combos."""
    activity, characters, config = read_tables(
        spark, tables, "activity_log", "player_characters", "game_config"
    )
    return combat.detect_combos(
        activity, characters, config, skills.resolve_skill_lineage(config)
    )


def effect_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each effect's active intervals from its application events."""
    return combat.effect_intervals(
        *read_tables(spark, tables, "activity_log", "game_config")
    )
