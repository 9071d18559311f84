"""Character progression: levels, master levels, prestige resets and death penalties."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import derive, literal, aggregate_by
from realmlake.functions.curves import LEVEL_CURVE, MASTER_CURVE, MAX_LEVEL, Curve
from realmlake.functions.numbers import (
    INT32_MAX,
    percent_of,
    span,
    lookup_by_index,
    lookup_tier,
    with_count_below,
)
from realmlake.plans.folds import TransitionSummary, StateMachine, fold
from realmlake.plans.joins import tier_join
from realmlake.plans.ordered import running_sum
from realmlake.sources.activity import (
    select_distinct_events,
    select_timestamped_events,
    build_timeline,
)
from realmlake.sources.catalog import with_definition

MIN_MASTER_MONSTER_LEVEL = 95
# Stat points awarded and item cost per reset, keyed by the first reset number of each tier.
RESET_POINTS = {1: 800, 11: 600, 21: 400, 31: 200}
RESET_ITEMS = {1: 2, 2: 4, 3: 8, 4: 16, 5: 32, 6: 64}
# Experience lost on death, in thousandths of the level's experience range, by minimum level and outlaw stage (0-3).
EXPERIENCE_LOSS = {10: (10, 50, 60, 70), 150: (10, 40, 50, 60), 220: (10, 30, 40, 50)}
MASTER_EXPERIENCE_LOSS = (7, 20, 30, 40)
# Percentage of money lost on death, keyed by minimum level.
MONEY_LOSS = {10: 1, 150: 2, 220: 3}
MASTER_MONEY_LOSS = 4

_SOLO_GAIN_FILTER = "kind = 'kill' AND group_id IS NULL AND amount > 0"


def get_normal_baselines(characters: DataFrame, top_level: int) -> DataFrame:
    """Return ``stored_level`` and ``stored_experience`` for characters below the level cap."""
    below_cap = characters.where(f"char_level >= 1 AND char_level < {int(top_level)}")
    return below_cap.selectExpr(
        "character_id", "char_level AS stored_level", "experience AS stored_experience"
    )


def get_master_baselines(
    characters: DataFrame, config: DataFrame, top_level: int
) -> DataFrame:
    """Return the stored master level and experience for master-class characters at the level cap."""
    masters = with_definition(characters, config, "class", "master").where(
        f"master AND char_level = {int(top_level)}"
    )
    return masters.selectExpr(
        "character_id",
        "coalesce(master_level, 0) AS stored_level",
        "master_experience AS stored_experience",
    )


def find_level_ups(
    activity: DataFrame, characters: DataFrame, curve: Curve = LEVEL_CURVE
) -> DataFrame:
    """Return one row per character and level gained, with the event that triggered the level-up.

    The curve must be increasing, and a level requires experience strictly above its threshold. Excess experience
    carries over, so levels can be derived from a running sum.
    """
    thresholds = curve.starts(activity.sparkSession, 1)
    gains = build_timeline(
        select_timestamped_events(
            activity, _SOLO_GAIN_FILTER, "character_id", "amount"
        ),
        ["character_id"],
    )
    totals = gains.scan(gained=running_sum("cast(amount AS decimal(28, 0))"))
    totals = totals.join(get_normal_baselines(characters, curve.top_level)).rows
    experience_cap = thresholds[-1] + 1
    totals = derive(
        totals,
        starts=literal(thresholds[1:]),
        after=f"bigint(least(stored_experience + gained, {experience_cap}))",
        # Levels that the stored experience already covers are only granted with the first gain.
        before=f"if(gained = amount, 0, bigint(least(stored_experience + gained - amount, {experience_cap})))",
    )
    for column in ("before", "after"):
        totals = with_count_below(
            totals, f"level_{column}", "starts", column, curve.top_level
        )
    new_levels_sql = span("greatest(level_before, stored_level) + 1", "level_after")
    return totals.selectExpr(
        "character_id", f"explode({new_levels_sql}) AS new_level", "event_id", "ts"
    )


def replay_gains_without_carryover(
    gains: DataFrame, baselines: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Replay gains from ``stored_level`` and ``stored_experience``, discarding the excess at each level-up."""
    top_level = len(thresholds) - 1

    def get_threshold(level):
        return thresholds[max(level, 0)]

    def apply_gain(state, stored_level, stored_experience, amount):
        level, experience = state or (stored_level, stored_experience)
        total = experience + amount
        if level < top_level:
            experience = min(total, get_threshold(level + 1))
            level += total > experience
        return (level, experience), (level, experience)

    def accumulate_gain(summary, stored_level, stored_experience, amount):
        return (
            stored_level,
            stored_experience,
            amount + (summary[2] if summary else 0),
        ), ()

    def apply_unless_level_up(summary, state):
        level, experience = state or summary[:2]
        if level >= top_level:
            return level, experience
        return (
            (level, experience + summary[2])
            if experience + summary[2] <= get_threshold(level + 1)
            else NotImplemented
        )

    input_columns = ["stored_level", "stored_experience", "amount"]
    state_machine = StateMachine(
        apply_gain,
        input_columns,
        "level int, experience bigint",
        TransitionSummary(accumulate_gain, apply_unless_level_up),
    )
    totals = aggregate_by(
        fold(
            build_timeline(gains, ["character_id"]).join(baselines), state_machine
        ).rows,
        ["character_id"],
        gains="count(*)",
        final="max(struct(level, experience))",
        offered="max(stored_experience) + sum(amount)",
    )
    return totals.selectExpr(
        "character_id",
        "gains",
        "final.*",
        "offered - final.experience AS lost_experience",
    )


def capped_progress(
    activity: DataFrame, characters: DataFrame, curve: Curve = LEVEL_CURVE
) -> DataFrame:
    """Compute final level and experience when each gain grants at most one level and the excess is discarded."""
    baselines = characters.where("char_level >= 1").selectExpr(
        "character_id", "char_level AS stored_level", "experience AS stored_experience"
    )
    gains = select_timestamped_events(
        activity, _SOLO_GAIN_FILTER, "character_id", "amount"
    )
    progress = replay_gains_without_carryover(
        gains, baselines, curve.starts(activity.sparkSession, 1)
    )
    return progress.withColumnRenamed("level", "char_level")


def compute_master_progress(
    activity: DataFrame,
    characters: DataFrame,
    config: DataFrame,
    master_curve: Curve = MASTER_CURVE,
    top_level: int = MAX_LEVEL,
) -> DataFrame:
    """Replay master experience for master-class characters at the level cap, discarding the excess at each level-up."""
    master_baselines = get_master_baselines(characters, config, top_level)
    kills = select_timestamped_events(
        activity,
        _SOLO_GAIN_FILTER,
        "character_id",
        "amount",
        "config_key AS monster_key",
    )
    kills = with_definition(kills, config, "monster", "monster_level").where(
        f"monster_level >= {MIN_MASTER_MONSTER_LEVEL}"
    )
    gains = kills.drop("monster_key", "monster_level")
    progress = replay_gains_without_carryover(
        gains, master_baselines, master_curve.starts(activity.sparkSession, 0)
    )
    return progress.withColumnsRenamed(
        {"level": "master_level", "experience": "master_experience"}
    )


def compute_reset_progress(
    characters: DataFrame,
    points: Mapping[int, int] = RESET_POINTS,
    item_costs: Mapping[int, int] = RESET_ITEMS,
    base_money: int = 1,
) -> DataFrame:
    """Compute the cost and stat points of each character's next reset, and the cumulative points including it."""
    tiers = sorted((int(start), int(value)) for start, value in points.items())
    # Each tier contributes its delta from the previous tier for every reset at or after its start.
    total_points_sql = " + ".join(
        f"{value - previous_value}L * greatest(next_reset - {max(start, 1) - 1}, 0)"
        for (start, value), previous_value in zip(
            tiers, [0, *(value for _, value in tiers)]
        )
    )
    next_resets = derive(characters, next_reset="greatest(resets, 0) + 1L")
    return derive(next_resets, money_cost=f"{int(base_money)} * next_reset").selectExpr(
        "character_id",
        "next_reset",
        f"{lookup_tier('next_reset', dict(tiers), 0)} AS points",
        f"least({total_points_sql or '0L'}, {INT32_MAX}) AS total_points",
        f"{lookup_tier('next_reset', {int(start): int(cost) for start, cost in item_costs.items()}, 0)} AS item_cost",
        "money_cost",
        f"(char_level >= {MAX_LEVEL} AND money >= money_cost) IS TRUE AS qualifies",
    )


def compute_death_penalties(
    activity: DataFrame,
    curve: Curve = LEVEL_CURVE,
    master_curve: Curve = MASTER_CURVE,
    experience_loss: Mapping[int, Sequence[int]] = EXPERIENCE_LOSS,
    money_loss: Mapping[int, int] = MONEY_LOSS,
) -> DataFrame:
    """Compute the experience and money lost per death to a monster outside matches. A death never lowers the level."""
    deaths = select_distinct_events(
        activity,
        """kind = 'death' AND death.by_monster AND death.in_match IS NOT TRUE
            AND char_level IS NOT NULL AND death.experience IS NOT NULL""",
        "character_id",
        "death.master_level IS NOT NULL AS master",
        "coalesce(death.master_level, char_level) AS level",
        "coalesce(death.outlaw, 0) AS outlaw",
        "death.experience",
        "coalesce(death.money, 0) AS money",
        "coalesce(death.vault_money, 0) AS vault_money",
    )
    loss_rate_sql = lookup_tier(
        "level",
        {
            level: lookup_by_index(rates, "outlaw")
            for level, rates in experience_loss.items()
        },
    )
    spark = activity.sparkSession
    deaths_with_rates = derive(
        deaths,
        curve=f"if(master, {literal(master_curve.starts(spark, 0))}, {literal(curve.starts(spark, 1))})",
        thousandths=f"if(master, {lookup_by_index(MASTER_EXPERIENCE_LOSS, 'outlaw')}, {loss_rate_sql})",
        percent=f"if(master, {MASTER_MONEY_LOSS}, {lookup_tier('level', money_loss, 0)})",
    )
    # There is no next threshold at the level cap, so no experience is lost there.
    penalty_sql = "coalesce((get(curve, least(level, size(curve)) + 1) - get(curve, level)) * thousandths div 1000, 0)"
    return deaths_with_rates.selectExpr(
        "event_id",
        "character_id",
        f"greatest(least({penalty_sql}, experience - get(curve, level)), 0) AS experience_lost",
        f"{percent_of('money', 'percent')} AS money_lost",
        f"{percent_of('vault_money', 'percent')} AS vault_lost",
    )


def build_level_table(
    spark: SparkSession, curve: Curve, master_curve: Curve
) -> DataFrame:
    """Build a lookup table of the experience ``threshold`` per ``level`` on the ``normal`` and ``master`` tracks."""
    map_entries_sql = f"'normal', {literal(curve.starts(spark, 1))}, 'master', {literal(master_curve.starts(spark, 0))}"
    track_thresholds = spark.range(1).selectExpr(
        f"explode(map({map_entries_sql})) AS (track, starts)"
    )
    levels = track_thresholds.selectExpr(
        "track", "posexplode(cast(starts AS array<bigint>)) AS (level, threshold)"
    )
    return levels.where("track = 'master' OR level > 0")


def lookup_levels(characters: DataFrame, levels: DataFrame) -> DataFrame:
    """Look up the highest level each character's experience reaches per track, using ``build_level_table`` output."""
    character_tracks = characters.selectExpr(
        "character_id",
        """stack(2, char_level IS NOT NULL, 'normal', char_level, experience,
            master_level > 0 OR master_experience > 0, 'master', coalesce(master_level, 0), master_experience
        ) AS (on_track, track, old_level, experience)""",
    )
    level_window = "OVER (PARTITION BY track ORDER BY level)"
    # The lowest level has no lower bound. On a non-monotonic curve, reaching a level also passes all lower levels.
    suffix_min_sql = "min(threshold) OVER (PARTITION BY track ORDER BY level DESC)"
    tiers = levels.selectExpr(
        "track",
        "level AS new_level",
        "threshold AS start",
        f"lead(threshold) {level_window} AS next_start",
        f"if(row_number() {level_window} = 1, {-(2**63)}L, {suffix_min_sql}) AS threshold",
    )
    return tier_join(
        character_tracks.where("on_track"), tiers, "experience", by=["track"]
    ).selectExpr(
        "character_id",
        "track",
        "old_level",
        "new_level",
        "next_start - experience AS to_next",
        "if(next_start IS NULL, experience - start, 0) AS surplus",
    )
