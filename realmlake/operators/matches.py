"""Eligibility, results and rewards for matches and contests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from realmlake.functions.columns import (
    derive,
    known,
    array_or_empty,
    literal,
    aggregate_by,
)
from realmlake.plans.groups import last_per_key, top_n_per_key
from realmlake.plans.lookups import broadcast_if_small, rules_to_array
from realmlake.plans.ordered import descending, group_and_order, row_number, running_sum
from realmlake.sources.activity import (
    EVENT_ORDER,
    select_timestamped_events,
    build_timeline,
)
from realmlake.sources.catalog import definitions, with_definition

# Score required to win each type of contest.
WINNING_SCORES = {"war": 20, "duel": 10}

# SQL predicates that a reward rule can require, evaluated against a participant's row.
REWARD_CONDITIONS = {
    "alive": "alive",
    "dead": "NOT alive",
    "winner": "won",
    "winning_party": "in_winning_party",
    "winner_or_party": "won OR in_winning_party",
    "loser": "NOT (won OR in_winning_party)",
    "has_winner": "winner IS NOT NULL",
    "no_winner": "winner IS NULL",
}

_HAS_SCORE = known("group_id", "amount", "finish")


def find_invalid_results(activity: DataFrame) -> DataFrame:
    """Return the finish events that cannot be settled, each with a rejection reason."""
    reason_sql = "CASE WHEN group_id IS NULL THEN 'no_match' WHEN amount IS NULL THEN 'no_score' ELSE 'no_outcome' END"
    condition = f"kind = 'finish' AND NOT {_HAS_SCORE}"
    return select_timestamped_events(
        activity,
        condition,
        "character_id",
        "group_id",
        "amount",
        f"{reason_sql} AS reason",
    ).distinct()


def settle_matches(
    activity: DataFrame, config: DataFrame, highest_first: bool = True
) -> DataFrame:
    """Rank the players in each match by their latest reported score and apply the reward rules.

    Bonus points are added after ranking and do not affect ``place``.
    """
    finish_events = select_timestamped_events(
        activity,
        f"kind = 'finish' AND {_HAS_SCORE}",
        "group_id",
        "character_id",
        "config_key AS match_key",
        "amount",
        "finish",
    )
    results = last_per_key(finish_events, ["group_id", "character_id"], EVENT_ORDER)
    # Collect only monsters referenced by a reward rule, so each match's array is bounded by the catalog size.
    reward_monsters = definitions(config, "match").selectExpr(
        "explode(rewards.monster_key) AS monster_key", "true AS asked"
    )
    kills = derive(results, monster_key="explode_outer(finish.slain)")
    outcomes = aggregate_by(
        kills.join(
            broadcast_if_small(reward_monsters.distinct()), "monster_key", "left"
        ),
        ["group_id"],
        winner="min(struct(character_id, finish.party_no)) FILTER (WHERE finish.winner)",
        slain="collect_set(monster_key) FILTER (WHERE asked)",
    )
    order = [descending("amount") if highest_first else "amount", "character_id"]
    ranked = group_and_order(
        results, ["group_id"], order, sized_like=finish_events
    ).scan(place=row_number())
    players = derive(
        with_definition(
            ranked.join(outcomes).rows, config, "match", "rewards", how="left"
        ),
        alive="finish.alive IS TRUE",
        won="winner.character_id <=> character_id",
        in_winning_party="(winner.party_no = finish.party_no) IS TRUE",
    )
    condition_cases = " ".join(
        f"WHEN '{name}' THEN {condition}"
        for name, condition in REWARD_CONDITIONS.items()
    )
    earned_rewards_sql = f"""filter({array_or_empty('rewards')}, rule ->
        (rule.place IS NULL OR rule.place = place)
        AND (rule.monster_key IS NULL OR array_contains(slain, rule.monster_key))
        AND forall(array_compact({array_or_empty('rule.needs')}), need -> CASE need {condition_cases} ELSE false END))"""
    total_template = "aggregate(earned, 0L, (total, rule) -> total + if(rule.reward = '{}', coalesce(rule.amount, 0), 0))"
    rewarded = derive(
        derive(players, earned=earned_rewards_sql),
        bonus_score=total_template.format("score"),
        money=total_template.format("money"),
    )
    return rewarded.selectExpr(
        "group_id",
        "character_id",
        "match_key",
        "int(place) AS place",
        "bonus_score",
        "money",
        "amount + bonus_score AS final_score",
    )


def build_match_leaderboard(
    settlements: DataFrame, characters: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the all-time top players per match definition. Deleted characters are retained with a null name."""
    player_stats = aggregate_by(
        settlements.where("match_key IS NOT NULL"),
        ["match_key", "character_id"],
        best_score="max(final_score)",
        matches="count(*)",
        first_places="count_if(place = 1)",
        money="sum(money)",
    )
    order = [descending("best_score"), descending("first_places"), "character_id"]
    return (
        top_n_per_key(player_stats, ["match_key"], order, limit, "place")
        .join(characters.select("character_id", "char_name"), "character_id", "left")
        .select(
            "match_key", "place", "character_id", "char_name", *player_stats.columns[2:]
        )
    )


def assign_match_brackets(
    characters: DataFrame, config: DataFrame, requested_bracket: int = 1
) -> DataFrame:
    """Assign each character its highest eligible bracket per match type, falling back to ``requested_bracket``."""
    brackets_by_type = aggregate_by(
        definitions(config, "match").where("match_type IS NOT NULL"),
        ["match_type"],
        ladder=f"""sort_array(collect_list(struct({descending('bracket')} AS height, match_key, bracket, min_level,
            max_level, special_min, special_max, needs_master)) FILTER (WHERE bracket IS NOT NULL))""",
    )
    players = with_definition(
        characters, config, "class", "master", "special", how="left"
    )
    is_eligible = """if(special, char_level >= rung.special_min AND char_level <= rung.special_max,
            char_level >= rung.min_level AND char_level <= rung.max_level)
        AND (rung.needs_master IS NOT TRUE OR master)"""
    candidates = players.withColumn(
        "ladders", rules_to_array(brackets_by_type)
    ).selectExpr("*", "inline(ladders)")
    candidates = derive(
        candidates, best=f"get(filter(ladder, rung -> {is_eligible}), 0)"
    )
    fallback_sql = (
        f"get(filter(ladder, rung -> rung.bracket = {int(requested_bracket)}), 0)"
    )
    return derive(candidates, chosen=f"coalesce(best, {fallback_sql})").selectExpr(
        "character_id",
        "match_type",
        "chosen.match_key",
        "chosen.bracket",
        "best IS NOT NULL AS fits",
    )


def resolve_wars_and_duels(
    activity: DataFrame, winning_scores: Mapping[str, int] = WINNING_SCORES
) -> DataFrame:
    """Resolve wars and duels: the first team to reach the winning score wins, and later kills are ignored.

    Killing an opponent scores 1 point, or 2 in a war if the victim is a guild leader.
    """
    target_cases = " ".join(
        f"WHEN {literal(arena)} THEN {int(score)}"
        for arena, score in winning_scores.items()
    )
    kills = select_timestamped_events(
        activity,
        f"""kind = 'pvp_kill' AND group_id IS NOT NULL AND pvp.arena IN ({', '.join(map(literal, winning_scores))})
            AND pvp.team IN (1, 2) AND pvp.victim_team IN (1, 2) AND pvp.team != pvp.victim_team""",
        "group_id",
        "pvp.arena",
        "pvp.team",
        "if(pvp.arena = 'war' AND pvp.victim_leads, 2, 1) AS points",
    )
    scored = (
        build_timeline(kills, ["group_id", "arena"])
        .derive(
            target=f"CASE arena {target_cases} END",
            points_1="if(team = 1, points, 0)",
            points_2="if(team = 2, points, 0)",
        )
        .scan(total_1=running_sum("points_1"), total_2=running_sum("points_2"))
        .derive(counts="greatest(total_1 - points_1, total_2 - points_2) < target")
        .derive(decides="counts AND greatest(total_1, total_2) >= target")
    )
    return aggregate_by(
        scored.rows,
        ["group_id", "arena"],
        score_1="int(sum(if(counts, points_1, 0)))",
        score_2="int(sum(if(counts, points_2, 0)))",
        winner="max(team) FILTER (WHERE decides)",
        decided_at="max(ts) FILTER (WHERE decides)",
        ignored_kills="count_if(NOT counts)",
    )
