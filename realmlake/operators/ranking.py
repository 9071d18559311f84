"""The faction leaderboard."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive
from realmlake.plans.ordered import descending, group_and_order, row_number


class RankTier(NamedTuple):
    """A rank with its minimum points and, for the top ranks, an inclusive cutoff on leaderboard position."""

    rank: int
    min_points: int
    max_place: int | None = None


# The game's ranks, best first.
RANK_TIERS = (
    RankTier(1, 10_000, 1),
    RankTier(2, 10_000, 5),
    RankTier(3, 10_000, 10),
    RankTier(4, 10_000, 30),
    RankTier(5, 10_000, 50),
    RankTier(6, 10_000, 100),
    RankTier(7, 10_000, 200),
    RankTier(8, 10_000, 300),
    RankTier(9, 10_000),
    RankTier(10, 6_000),
    RankTier(11, 3_000),
    RankTier(12, 1_500),
    RankTier(13, 500),
    RankTier(14, 0),
)


def build_faction_leaderboard(
    characters: DataFrame, tiers: Sequence[RankTier] = RANK_TIERS
) -> DataFrame:
    """Compute each faction member's leaderboard position, rank and points needed for the next rank.

    Members are ordered by points descending, then by earliest join time. Faction is a low-cardinality key, so row
    numbers are computed over range buckets within each faction.
    """
    members = characters.where("faction != 0").selectExpr(
        "character_id",
        "faction",
        "coalesce(contribution, 0) AS contribution",
        "joined_at",
    )
    sort_keys = [descending("contribution"), "joined_at", "character_id"]
    numbered = (
        group_and_order(members, ["faction"], sort_keys).scan(place=row_number()).rows
    )
    return with_rank(numbered.drop("joined_at"), tiers)


def with_rank(members: DataFrame, tiers: Sequence[RankTier] = RANK_TIERS) -> DataFrame:
    """Add the best rank that ``contribution`` and ``place`` qualify for, defaulting to the worst rank.

    ``points_to_next`` is 0 when the next rank cannot be reached with points alone.
    """
    tiers = sorted(RankTier(*tier) for tier in tiers)
    if not tiers:
        raise ValueError("at least one rank tier is needed")
    rank_cases = " ".join(
        f"WHEN {_tier_condition_sql(tier)} THEN {int(tier.rank)}" for tier in tiers
    )
    points_cases = " ".join(
        f"WHEN {int(tier.rank)} THEN {int(next_tier.min_points)}L - contribution"
        for next_tier, tier in zip(tiers, tiers[1:])
        if next_tier.max_place is None
    )
    ranked = derive(
        members, faction_rank=f"CASE {rank_cases} ELSE {int(tiers[-1].rank)} END"
    )
    return derive(
        ranked,
        points_to_next=f"CASE faction_rank WHEN {int(tiers[0].rank)} THEN 0L {points_cases} ELSE 0L END",
    )


def _tier_condition_sql(tier: RankTier) -> str:
    points_condition = f"contribution >= {int(tier.min_points)}"
    return (
        points_condition
        if tier.max_place is None
        else f"{points_condition} AND place <= {int(tier.max_place)}"
    )
