"""Analyze combat event sequences: kill streaks, self-defense periods, skill combos and effect intervals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, known, array_or_empty, aggregate_by
from realmlake.functions.numbers import lookup_tier
from realmlake.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    micros_between,
    plus_micros,
)
from realmlake.plans.folds import StateMachine, fold
from realmlake.plans.lookups import broadcast_if_small, materialize_lookup
from realmlake.plans.ordered import (
    following,
    last_non_null,
    next_non_null,
    row_number,
    lag,
    running_sum,
)
from realmlake.sources.activity import select_timestamped_events, build_timeline
from realmlake.sources.catalog import definitions, with_definition

OPPONENT_KEY = ("character_id", "target_id")

# A kill streak on one victim resets after a gap longer than this. Long streaks get a warning, then earn no points.
STREAK_TIMEOUT = 60 * MINUTE
WARNED_FROM, BLOCKED_FROM = 3, 6
# Minimum level difference -> (killer's gain, victim's loss). UNDERDOG_POINTS applies below the lowest tier.
KILL_POINTS = {-50: (6, 3), -10: (5, 3), 11: (3, 3), 31: (2, 1), 51: (1, 1)}
UNDERDOG_POINTS = (7, 3)
# Killing a higher-ranked victim earns one point per rank of difference (max 3), plus 2 if the killer ranks above this.
FIRST_COMMON_RANK = 9

SELF_DEFENSE_TIME = 60 * SECOND
NULL_PERIOD = "cast(NULL AS struct<started_at timestamp, hits bigint, damage bigint>)"


def select_faction_kills(activity: DataFrame) -> DataFrame:
    """Select faction PvP kills that have all the fields required for scoring."""
    scoring_columns = (
        "char_level",
        "pvp.victim_level",
        "pvp.killer_rank",
        "pvp.victim_rank",
        "pvp.victim_points",
    )
    condition = f"kind = 'pvp_kill' AND pvp.arena = 'faction' AND target_id != character_id AND {known(*scoring_columns)}"
    return select_timestamped_events(
        activity, condition, *OPPONENT_KEY, *scoring_columns
    )


def with_kill_numbers(kills: DataFrame, first_number: str = "1") -> DataFrame:
    """Add ``kill_no``, the position of each kill within its streak.

    Each killer-victim pair starts at ``first_number``, so an existing streak can be resumed.
    """
    offset_expr = f"""CASE WHEN turn = 1 THEN 1 - {first_number}
        WHEN {micros_between('last_kill_at', 'ts')} > {STREAK_TIMEOUT} THEN turn - 1 END"""
    streaks = (
        build_timeline(kills, OPPONENT_KEY)
        .scan(turn=row_number(), last_kill_at=lag("ts"))
        .scan(origin=last_non_null(offset_expr))
    )
    return derive(streaks.rows, kill_no="int(turn - origin)").drop(
        "turn", "last_kill_at", "origin"
    )


def score_kills(
    numbered: DataFrame, kill_points: Mapping[int, Sequence[int]] = KILL_POINTS
) -> DataFrame:
    """Compute the points gained and lost per kill. Both are zero if the kill is blocked or the victim has no points."""

    def build_points_expr(index: int) -> str:
        tiers = {
            level_diff: points[index] for level_diff, points in kill_points.items()
        }
        return lookup_tier(
            "bigint(char_level) - victim_level", tiers, UNDERDOG_POINTS[index]
        )

    rank_bonus = f"int(least(bigint(killer_rank) - victim_rank, 3)) + if(killer_rank < {FIRST_COMMON_RANK}, 2, 0)"
    is_eligible = f"kill_no < {BLOCKED_FROM} AND victim_points >= 1"
    return numbered.selectExpr(
        "event_id",
        *OPPONENT_KEY,
        "kill_no",
        lookup_tier(
            "kill_no", {WARNED_FROM: "'warned'", BLOCKED_FROM: "'blocked'"}, "'ok'"
        )
        + " AS verdict",
        f"if({is_eligible}, {build_points_expr(0)} + if(killer_rank > victim_rank, {rank_bonus}, 0), 0) AS gain",
        f"if({is_eligible}, least({build_points_expr(1)}, victim_points), 0) AS loss",
    )


def select_aggression_hits(activity: DataFrame) -> DataFrame:
    """Select hits on another character that entitle the target to self-defense."""
    condition = """kind = 'hit' AND amount > 0 AND target_id != character_id
        AND hit.reflected IS NOT TRUE AND hit.exempt IS NOT TRUE"""
    return select_timestamped_events(activity, condition, *OPPONENT_KEY, "amount")


def with_periods(hits: DataFrame, first_period: str = NULL_PERIOD) -> DataFrame:
    """Add a ``period`` struct with the self-defense period's start time, running hit count and cumulative damage.

    Each attacker-target pair starts from ``first_period`` if it is not null, so an existing period can be resumed.
    """
    initial_period = f"coalesce(if(turn = 1, {first_period}, NULL), struct(ts AS started_at, 1L AS hits, amount AS damage))"
    running_totals = (
        build_timeline(hits, OPPONENT_KEY)
        .scan(last_hit_at=lag("ts"), turn=row_number(), dealt=running_sum("amount"))
        .derive(
            so_far=f"if({micros_between('last_hit_at', 'ts')} <= {SELF_DEFENSE_TIME}, NULL, {initial_period})"
        )
        .scan(origin=last_non_null("nvl2(so_far, struct(so_far, turn, dealt), NULL)"))
    )
    period_expr = """struct(origin.so_far.started_at AS started_at, origin.so_far.hits + turn - origin.turn AS hits,
        origin.so_far.damage + dealt - origin.dealt AS damage)"""
    return derive(running_totals.rows, period=period_expr).drop(
        "last_hit_at", "turn", "dealt", "so_far", "origin"
    )


def defense_periods(hits: DataFrame) -> DataFrame:
    """Aggregate ``with_periods`` output to one row per self-defense period."""
    return aggregate_by(
        hits.selectExpr(
            "character_id AS attacker_id", "target_id AS defender_id", "ts", "period.*"
        ),
        ["attacker_id", "defender_id", "started_at"],
        ended_at=plus_micros("max(ts)", SELF_DEFENSE_TIME),
        hits="max(hits)",
        damage="max(damage)",
    )


def _advance_combo(attempt, at, event_id, skill, fits, time_limit):
    """Advance a combo attempt by one attack. ``fits`` has one flag per step: 'y' if the step accepts the skill."""
    if attempt is None or at - attempt[2] > time_limit:
        attempt = (0, None, at, event_id)
    completed_steps, last_skill, started_at, first_event_id = attempt
    if fits[completed_steps] != "y" or skill == last_skill:
        return None, (None, None)
    if completed_steps + 1 == len(fits):
        return None, (first_event_id, started_at)
    return (completed_steps + 1, skill, started_at, first_event_id), (None, None)


COMBO_RULE = StateMachine(
    _advance_combo,
    ["unix_micros(ts)", "event_id", "root_key", "coalesce(fits, no_fit)", "time_limit"],
    "first_event_id bigint, started_at bigint",
)


def detect_combos(
    activity: DataFrame, characters: DataFrame, config: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Find class combos completed in order, within the time limit and without using a base skill twice in a row.

    A non-matching skill ends the attempt without starting a new one. ``lineage`` is the output of
    ``resolve_skill_lineage``.
    """
    combos = definitions(config, "class").where(
        "combo_ms IS NOT NULL AND size(combo_steps) > 0"
    )
    time_limits = combos.selectExpr(
        "class_key",
        f"combo_ms * {MILLISECOND}L AS time_limit",
        "repeat('n', size(combo_steps)) AS no_fit",
    )
    combo_characters = characters.select("character_id", "class_key").join(
        broadcast_if_small(time_limits), "class_key"
    )
    root_keys_expr = f"array_distinct(flatten(transform(combo_steps, step -> {array_or_empty('step')})))"
    skill_lookup = (
        derive(combos, root_key=f"explode({root_keys_expr})")
        .join(lineage.select("skill_key", "root_key"), "root_key")
        .selectExpr(
            "class_key",
            "skill_key",
            "root_key",
            "concat_ws('', transform(combo_steps, step -> if(array_contains(step, root_key), 'y', 'n'))) AS fits",
        )
    )
    attacks = select_timestamped_events(
        activity,
        "kind = 'attack' AND config_key IS NOT NULL",
        "character_id",
        "config_key AS skill_key",
    )
    skill_lookup = materialize_lookup(skill_lookup)
    attacks = build_timeline(attacks, ["character_id"]).join(combo_characters)
    attacks = attacks.apply(
        lambda df: df.join(skill_lookup, ["class_key", "skill_key"], "left")
    )
    return (
        fold(attacks, COMBO_RULE)
        .rows.where("first_event_id IS NOT NULL")
        .selectExpr(
            "event_id AS last_event_id",
            "character_id",
            "first_event_id",
            "timestamp_micros(started_at) AS started_at",
            "ts AS ended_at",
        )
    )


def _apply_effect(in_force, at, strength, expires_at, next_death):
    """Accept an effect application unless a stronger one is still active.

    Applications with the same ``next_death`` have no death between them. It is null for effects that survive death.
    """
    if (
        in_force
        and strength < in_force[0]
        and at < in_force[1]
        and next_death == in_force[2]
    ):
        return in_force, (False,)
    return (strength, expires_at, next_death), (True,)


EFFECT_RULE = StateMachine(
    _apply_effect,
    ["unix_micros(ts)", "strength", "unix_micros(expires_at)", "death.event_id"],
    "accepted boolean",
)


def effect_intervals(activity: DataFrame, config: DataFrame) -> DataFrame:
    """Return the active interval and end reason (expiry, replacement or death) of each accepted effect application.

    While an effect is active, a weaker application is ignored and an equal or stronger one replaces it.
    """
    events = select_timestamped_events(
        activity,
        f"kind = 'death' OR kind = 'effect' AND {known('config_key', 'amount')} AND duration_s > 0",
        "character_id",
        "kind = 'death' AS died",
        "config_key AS effect_key",
        "amount AS strength",
        f"{plus_micros('ts', f'duration_s * {SECOND}L')} AS expires_at",
    )
    applications = (
        build_timeline(
            with_definition(events, config, "effect", "ends_on_death", how="left"),
            ["character_id"],
        )
        .scan(death=next_non_null("if(died, struct(ts, event_id), NULL)"))
        .where("NOT died")
        .derive(death="if(ends_on_death, death, NULL)")
        .refine(keys=["effect_key"])
    )
    accepted = (
        fold(applications, EFFECT_RULE)
        .where("accepted")
        .scan(successor=following("struct(ts, event_id)"))
        .derive(cut="least(death, successor)")
    )
    return accepted.rows.selectExpr(
        "event_id",
        "character_id",
        "effect_key",
        "strength",
        "ts AS started_at",
        "least(cut.ts, expires_at) AS ended_at",
        "if(cut.ts < expires_at, if(cut <=> death, 'death', 'replacement'), 'expiry') AS ended_by",
    )
