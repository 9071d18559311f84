"""Apply experience from solo and party kills to characters."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, literal, aggregate_by
from realmlake.functions.curves import Curve
from realmlake.functions.numbers import whole_part, with_count_below
from realmlake.operators.hooks import apply_hooks
from realmlake.operators.parties import experience_share_sql, compute_experience_shares
from realmlake.operators.progression import (
    MIN_MASTER_MONSTER_LEVEL,
    get_master_baselines,
    get_normal_baselines,
    replay_gains_without_carryover,
)
from realmlake.plans.joins import skew_join
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.sources.activity import EVENT_ORDER, select_distinct_events
from realmlake.sources.catalog import with_definition


def settle_experience(
    activity: DataFrame,
    characters: DataFrame,
    config: DataFrame,
    rate: float,
    master_rate: float,
    curve: Curve,
    master_curve: Curve,
) -> DataFrame:
    """Return the track, solo and party experience, and resulting level and experience of each character with a gain.

    Characters never switch tracks. Excess experience carries over up to the level cap on the normal track, and is
    discarded on the master track.
    """
    spark = activity.sparkSession
    top_level = int(curve.top_level)
    thresholds = curve.starts(spark, 1)
    master_thresholds = master_curve.starts(spark, 0)
    master_baselines = get_master_baselines(characters, config, top_level)
    baselines = derive(
        get_normal_baselines(characters, top_level), track="'normal'"
    ).union(derive(master_baselines, track="'master'"))
    rate_sql = (
        f"if(track = 'master', {literal(float(master_rate))}, {literal(float(rate))})"
    )
    gains = materialize_as_parquet(
        _select_eligible_gains(
            activity,
            baselines.select("character_id", "track"),
            config,
            rate_sql,
            top_level,
        )
    )
    aggregations = {
        "solo_experience": "sum(if(solo, amount, 0))",
        "party_experience": "sum(if(solo, 0, amount))",
    }
    totals = derive(
        aggregate_by(gains, ["character_id"], **aggregations).join(
            baselines, "character_id"
        ),
        starts=literal(thresholds[1:]),
        total="stored_experience + solo_experience + party_experience",
    )
    master_progress = replay_gains_without_carryover(
        gains.where("track = 'master'"), master_baselines, master_thresholds
    )
    totals_with_levels = with_count_below(
        totals, "reached", "starts", "total", top_level
    ).drop("starts")
    return totals_with_levels.join(master_progress, "character_id", "left").selectExpr(
        "character_id",
        "track",
        *aggregations,
        "stored_level AS old_level",
        "coalesce(level, greatest(reached, stored_level)) AS new_level",
        f"coalesce(experience, if(reached = {top_level}, {thresholds[-1]}, total)) AS new_experience",
    )


def _select_eligible_gains(
    activity: DataFrame,
    tracks: DataFrame,
    config: DataFrame,
    rate_sql: str,
    top_level: int,
) -> DataFrame:
    common_columns = ["character_id", *EVENT_ORDER, "track", "monster_key"]
    kill_columns = (
        "ts",
        "character_id",
        "amount",
        "map_key",
        "char_level",
        "config_key AS monster_key",
    )
    kills = select_distinct_events(
        activity,
        "kind = 'kill' AND group_id IS NULL AND amount IS NOT NULL",
        *kill_columns,
    )
    kills = with_definition(
        skew_join(kills, tracks, ["character_id"]),
        config,
        "map",
        "exp_rate",
        how="left",
    )
    scaled_gains = derive(
        kills, rated=whole_part(f"amount * {rate_sql} * coalesce(exp_rate, 1)")
    ).where("rated IS NOT NULL")
    solo_gains = apply_hooks(scaled_gains, "rated", config).where("vetoed_by IS NULL")
    party_shares = skew_join(
        compute_experience_shares(activity, config, top_level), tracks, ["character_id"]
    )
    gains = solo_gains.selectExpr(
        *common_columns, "value AS amount", "true AS solo"
    ).union(
        party_shares.selectExpr(
            *common_columns, experience_share_sql(rate_sql), "false"
        )
    )
    eligibility_filter = f"amount > 0 AND (track = 'normal' OR monster_level >= {MIN_MASTER_MONSTER_LEVEL})"
    enriched_gains = with_definition(
        gains, config, "monster", "monster_level", how="left"
    )
    return enriched_gains.where(eligibility_filter).drop("monster_key", "monster_level")


def with_settled_levels(characters: DataFrame, updates: DataFrame) -> DataFrame:
    """Update character levels and experience with the output of ``settle_experience``."""
    return derive(
        characters.join(updates, "character_id", "left"),
        char_level="if(track = 'normal', new_level, char_level)",
        experience="if(track = 'normal', new_experience, experience)",
        master_level="if(track = 'master', new_level, master_level)",
        master_experience="if(track = 'master', new_experience, master_experience)",
    ).select(*characters.columns)
