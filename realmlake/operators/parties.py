"""Experience sharing, money allocation and visibility among party members."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, literal, aggregate_by
from realmlake.functions.curves import MAX_LEVEL
from realmlake.functions.numbers import span, whole_part
from realmlake.operators.proximity import VIEW_RANGE, cell_range_sql
from realmlake.operators.terrain import CELL_SIZE
from realmlake.plans.groups import first_per_key
from realmlake.plans.joins import skew_join
from realmlake.plans.ordered import (
    Ordered,
    group_aggregate,
    group_and_order,
    row_number,
)
from realmlake.sources.activity import EVENT_ORDER, select_timestamped_events
from realmlake.sources.catalog import with_definition

# Each additional member multiplies the experience per member by this factor.
BONUS_PER_MEMBER = 1.05

_MEMBER_KEY = ["group_id", "character_id"]


def share_experience(
    activity: DataFrame,
    config: DataFrame,
    server_rate: float = 1.0,
    master_rate: float | None = None,
) -> DataFrame:
    """Apply ``server_rate`` to ``compute_experience_shares`` output. Max-level members use ``master_rate`` if set."""
    rates = (
        literal(float(rate))
        for rate in (server_rate if master_rate is None else master_rate, server_rate)
    )
    experience_sql = experience_share_sql(
        f"if(char_level = {MAX_LEVEL}, {', '.join(rates)})"
    )
    shares = compute_experience_shares(activity, config)
    return shares.selectExpr(
        *_MEMBER_KEY,
        "int(members) AS members",
        "pool",
        f"{experience_sql} AS experience",
    )


def experience_share_sql(server_rate: str) -> str:
    """Return the SQL expression for the experience earned by a ``compute_experience_shares`` row at ``server_rate``."""
    return whole_part(f"pool / party_level * level * {server_rate} * own_rate")


def compute_experience_shares(
    activity: DataFrame, config: DataFrame, max_level: int = MAX_LEVEL
) -> DataFrame:
    """Return one row per party kill and member, with the kill's columns, experience pool and level-based weight.

    Master levels always count toward the party total, but toward a member's own share only at ``max_level``.
    """
    condition = "kind = 'kill' AND group_id IS NOT NULL AND amount IS NOT NULL"
    kills = select_timestamped_events(
        activity,
        condition,
        "group_id",
        "amount",
        "map_key",
        "config_key AS monster_key",
    )
    kills = with_definition(
        first_per_key(kills, ["group_id"], EVENT_ORDER),
        config,
        "map",
        "exp_rate",
        how="left",
    )
    share_events = select_timestamped_events(
        activity,
        "kind = 'share' AND group_id IS NOT NULL AND party IS NOT NULL AND char_level >= 1",
        *_MEMBER_KEY,
        "char_level",
        "bigint(char_level) + greatest(party.master_level, 0) AS total_level",
        "coalesce(party.exp_rate, 1) AS own_rate",
    )
    deduplicated = first_per_key(share_events, _MEMBER_KEY, EVENT_ORDER).drop(
        *EVENT_ORDER
    )
    members = group_and_order(
        deduplicated, ["group_id"], ["character_id"], sized_like=share_events
    )
    members = members.scan(
        members=group_aggregate("sum", "1"),
        party_level=group_aggregate("sum", "total_level"),
    )
    return derive(
        members.join(kills).rows,
        pool=whole_part(
            f"double(amount) * members * pow({BONUS_PER_MEMBER}D, members - 1) * coalesce(exp_rate, 1)"
        ),
        level=f"if(char_level = {int(max_level)}, total_level, char_level)",
    )


def apportion(
    groups: Ordered, output_column: str, amount: str, weight: str, among: str = "true"
) -> Ordered:
    """Allocate each group's full amount by weight as integer shares in ``output_column`` (largest remainder method).

    Only rows matching the ``among`` predicate receive a share. Weights must be non-negative; if all are 0, they are
    treated as equal. Ties go to the earlier row.
    """
    weighted = (
        groups.derive(
            _weight=f"cast(if({among}, {weight}, 0) AS decimal(19, 0))",
            _takes=f"int({among})",
        )
        .scan(
            _weights=group_aggregate("sum", "_weight"),
            _takers=group_aggregate("sum", "_takes"),
        )
        .derive(
            _claim=f"cast({amount} AS decimal(19, 0)) * if(_weights = 0, _takes, _weight)",
            _whole="if(_weights = 0, greatest(_takers, 1), _weights)",
        )
        .derive(_floor="_claim div _whole", _remainder="_claim % _whole")
    )
    by_remainder = weighted.refine(order=["-_remainder", *groups.order])
    ranked = by_remainder.scan(
        _turn=row_number(), _dealt=group_aggregate("sum", "_floor")
    )
    shares = ranked.derive(
        **{output_column: f"_floor + int(_takes = 1 AND _turn <= {amount} - _dealt)"}
    )
    return shares.keep(*groups.rows.columns, output_column).refine(order=groups.order)


def split_money(activity: DataFrame) -> DataFrame:
    """Split each money drop by weight, then redistribute ineligible members' shares among the eligible members."""
    share_events = select_timestamped_events(
        activity,
        "kind = 'share' AND group_id IS NOT NULL AND party.money >= 0",
        *_MEMBER_KEY,
        "party.money",
        "greatest(party.weight, 0) AS weight",
        "party.eligible IS TRUE AS eligible",
    )
    members = group_and_order(
        first_per_key(share_events, _MEMBER_KEY, EVENT_ORDER),
        ["group_id"],
        EVENT_ORDER,
        sized_like=share_events,
    )
    members = members.scan(
        first_member=group_aggregate("min", "struct(ts, event_id, money)")
    )
    members = apportion(members, "first_share", "first_member.money", "weight")
    members = members.scan(
        forfeited=group_aggregate("sum", "if(eligible, 0, first_share)")
    )
    members = apportion(members, "extra", "forfeited", "first_share", among="eligible")
    return members.rows.selectExpr(
        *_MEMBER_KEY, "first_share", "if(eligible, first_share + extra, 0) AS paid"
    )


def count_nearby_members(characters: DataFrame, radius: int = VIEW_RANGE) -> DataFrame:
    """Return each member's party size and the number of party members that can see it, including itself.

    Observers are aggregated per map cell to avoid a pairwise self-join of members.
    """
    party_keys = ["server_key", "party_leader"]
    cell_keys = [*party_keys, "map_key", "cell_x", "cell_y"]
    members = derive(
        characters.where("server_key IS NOT NULL AND party_leader IS NOT NULL"),
        seen_x=span(*cell_range_sql("x", radius)),
        seen_y=span(*cell_range_sql("y", radius)),
    )
    visible_cells = derive(
        derive(members, cell_x="explode(seen_x)"), cell_y="explode(seen_y)"
    )
    self_count_sql = (
        "int(array_contains(seen_x, cell_x) AND array_contains(seen_y, cell_y))"
    )
    member_cells = derive(
        members, cell_x=f"x div {CELL_SIZE}", cell_y=f"y div {CELL_SIZE}"
    )
    with_observers = skew_join(
        member_cells,
        aggregate_by(visible_cells, cell_keys, observers="count(*)"),
        cell_keys,
        "left",
    )
    return skew_join(
        with_observers,
        aggregate_by(members, party_keys, party_size="count(*)"),
        party_keys,
    ).selectExpr(
        "character_id",
        "party_leader",
        "party_size",
        f"1 + coalesce(observers - {self_count_sql}, 0) AS nearby",
    )
