"""Jobs for matches, wars, sieges and their schedules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from realmlake.operators import matches, schedules, sieges
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.scratch import checkpoint
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table, read_tables


def match_settlement(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    highest_first: bool = True,
) -> DataFrame:
    """Rank the players of every finished match and apply the reward rules.

    Upserts into ``ranking_entries``, so reprocessing a match replaces all of its entries. Invalid finish events are
    written to ``quarantine``.
    """
    out = JobOutput(spark, output)
    activity, config = read_tables(spark, tables, "activity_log", "game_config")
    entries = out.table("ranking_entries", key=["group_id"])
    settlements, _ = run_concurrently(
        spark,
        [
            lambda: entries.upsert(
                matches.settle_matches(activity, config, highest_first)
            ),
            lambda: out.publish("quarantine", matches.find_invalid_results(activity)),
        ],
    )
    return settlements


def match_leaderboard(spark: SparkSession, tables: str, size: int = 10) -> DataFrame:
    """Return the all-time top ``size`` players for each match definition."""
    activity, config, characters = read_tables(
        spark, tables, "activity_log", "game_config", "player_characters"
    )
    return matches.build_match_leaderboard(
        matches.settle_matches(activity, config), characters, size
    )


def match_brackets(
    spark: SparkSession, tables: str, requested_bracket: int = 1
) -> DataFrame:
    """Find each character's eligible bracket for every match type."""
    return matches.assign_match_brackets(
        *read_tables(spark, tables, "player_characters", "game_config"),
        requested_bracket
    )


def race_to_score(spark: SparkSession, tables: str) -> DataFrame:
    """Determine the outcomes of guild wars and duels."""
    return matches.resolve_wars_and_duels(read_table(spark, tables, "activity_log"))


def siege_contender_selection(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Select the defenders and attackers of every castle. Replaces each castle's rows in ``final_guilds``."""
    guilds, characters = read_tables(spark, tables, "guilds", "player_characters")
    castles = guilds.where("castle_id IS NOT NULL").select("castle_id").distinct()
    final_guilds = JobOutput(spark, output).table("final_guilds", key=["castle_id"])
    return final_guilds.upsert(
        sieges.select_contenders(guilds, characters), deleting=castles
    )


def siege_participation_rewards(
    spark: SparkSession, tables: str, output: str | None = None, min_seconds: float = 60
) -> DataFrame:
    """Sum participation time per character and siege. Appends newly rewarded participants to ``pending_rewards``."""
    participation = checkpoint(
        sieges.compute_participation_time(
            read_table(spark, tables, "activity_log"), min_seconds
        )
    )
    key = ["group_id", "character_id"]
    JobOutput(spark, output).table("pending_rewards").append_missing(
        participation.where("rewarded").select(*key), key
    )
    return participation


def castle_tax_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each castle owner's tax revenue over its ownership period."""
    return sieges.compute_tax_revenue(
        *read_tables(spark, tables, "activity_log", "guilds")
    )


def siege_phase_activity(
    spark: SparkSession,
    tables: str,
    schedule: Sequence[schedules.Phase] = schedules.SIEGE_CYCLE,
) -> DataFrame:
    """Aggregate activity for each period of the weekly siege cycle."""
    return schedules.summarize_phase_activity(
        read_table(spark, tables, "activity_log"), schedule
    )


def timetable_activity(
    spark: SparkSession,
    tables: str,
    times: Sequence[str] = ("02:30", "09:00", "18:00", "20:00", "23:58"),
    zone: str = "Europe/Berlin",
    task_minutes: int = 5,
) -> DataFrame:
    """Aggregate activity per server for each run of a daily task scheduled in a local time zone."""
    return schedules.summarize_scheduled_activity(
        read_table(spark, tables, "activity_log"), times, zone, task_minutes
    )
