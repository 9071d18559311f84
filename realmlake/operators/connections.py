"""Connection lifecycle: admission, state transitions, heartbeat timeouts, and time-based billing and rewards."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, literal, aggregate_by
from realmlake.functions.numbers import INT32_MAX
from realmlake.functions.times import HOUR, MINUTE, micros_between, seconds_between
from realmlake.plans.folds import StateMachine, fold
from realmlake.plans.lookups import broadcast_if_small
from realmlake.plans.ordered import (
    following,
    group_aggregate,
    preceding_max,
    group_and_order,
    last_non_null,
    next_non_null,
    lag,
)
from realmlake.sources.activity import (
    EVENT_ORDER,
    select_timestamped_events,
    build_timeline,
)
from realmlake.sources.catalog import definitions

INITIAL_STATE = "state-initial"
PLAYING_STATE = "state-world"
POINTS_PER_HOUR = 10
# The auto-play helper is billed at a fixed interval, at a per-level rate that increases with each stage of a session.
HELPER_CHARGE_MINUTES = 5
HELPER_STAGE_MINUTES = 200
HELPER_STAGE_COSTS = (20, 50, 80, 100, 120)

_PLAYER_KEY = ("connection_id", "account_id")


def login_events(activity: DataFrame) -> DataFrame:
    """Select login and logoff events with their account and server ids."""
    return select_timestamped_events(
        activity,
        "kind IN ('login', 'logoff')",
        "account_id",
        "server_id",
        "kind = 'login' AS is_login",
    )


def _update_login_session(session, is_login, server, event_id, at):
    active_server, login_id, login_at = session or (None, None, None)
    if is_login:
        return session or (server, event_id, at), (active_server, None, None)
    return (
        (None, (active_server, login_id, login_at))
        if active_server == server
        else (session, (active_server, None, None))
    )


# Evaluated per account. ``held_by`` is the server that owned the session before the event. Only a logoff from that
# server ends the session, and its output references the login that opened it.
LOGIN_RULE = StateMachine(
    _update_login_session,
    ["is_login", "server_id", "event_id", "unix_micros(ts)"],
    "held_by bigint, login_id bigint, login_at bigint",
)


def login_sessions(judged: DataFrame) -> DataFrame:
    """Return one row per login that ``LOGIN_RULE`` evaluated or closed.

    Admitted logins include their logoff time, if any. Rejected logins include the server that owned the session.
    """
    session_events = judged.where("is_login OR login_id IS NOT NULL").selectExpr(
        "coalesce(login_id, event_id) AS event_id",
        "account_id",
        "server_id",
        "coalesce(timestamp_micros(login_at), ts) AS ts",
        "NOT is_login OR held_by IS NULL AS admitted",
        "if(is_login, held_by, NULL) AS held_by",
        "if(is_login, NULL, ts) AS logged_off_at",
    )
    return aggregate_by(
        session_events, session_events.columns[:-1], logged_off_at="max(logged_off_at)"
    )


def apply_ip_connection_limit(activity: DataFrame, limit: int = 3) -> DataFrame:
    """Admit a connection only if its IP address has fewer than ``limit`` open connections on the same server."""
    events = select_timestamped_events(
        activity,
        "kind IN ('login', 'logoff')",
        "connection_id",
        "server_id",
        "detail AS address",
        "kind = 'login' AS is_login",
    )
    connections = (
        build_timeline(events, ["connection_id"])
        .scan(
            opened_before=last_non_null("if(is_login, true, NULL)", here=False),
            closed=next_non_null(
                "if(is_login, NULL, struct(unix_micros(ts) AS at, event_id))"
            ),
        )
        .rows.where("is_login AND opened_before IS NULL")
    )

    def update_open_connections(
        close_events, opened_at, event_id, closed_at, close_event_id
    ):
        still_open = [
            close_event
            for close_event in close_events or ()
            if tuple(close_event) > (opened_at, event_id)
        ]
        admitted = [(closed_at, close_event_id)] if len(still_open) < limit else []
        return still_open + admitted, (len(still_open),)

    max_timestamp = 2**63 - 1
    inputs = [
        "unix_micros(ts)",
        "event_id",
        f"coalesce(closed.at, {max_timestamp})",
        "coalesce(closed.event_id, 0)",
    ]
    # Connections without an address are exempt from the limit, so each gets its own group.
    group_keys = {
        "pool": "coalesce(address, '')",
        "loner": "if(address != '', 0, connection_id)",
    }
    grouped = group_and_order(
        derive(connections, **group_keys),
        ["server_id", *group_keys],
        EVENT_ORDER,
        sized_like=derive(events.where("is_login"), **group_keys),
    )
    return fold(
        grouped, StateMachine(update_open_connections, inputs, "open_before int")
    ).rows.selectExpr(
        "connection_id",
        "server_id",
        "address",
        "open_before",
        f"pool = '' OR open_before < {int(limit)} AS admitted",
    )


def _change_state(current, wanted, allowed_from):
    current = INITIAL_STATE if current is None else current
    accepted = current in (allowed_from or ())
    return wanted if accepted else current, (current, accepted)


# Evaluated per connection. Transition to ``to_state`` if the current state allows it; otherwise keep the current state.
TRANSITION_RULE = StateMachine(
    _change_state, ["to_state", "allowed_from"], "from_state string, accepted boolean"
)


def audit_transitions(activity: DataFrame, config: DataFrame) -> DataFrame:
    """Return each requested state transition with its prior state and whether it was accepted."""
    requests = select_timestamped_events(
        activity,
        "kind = 'state' AND config_key IS NOT NULL",
        "connection_id",
        "config_key AS to_state",
    )
    transitions = definitions(config, "state").selectExpr(
        "state_key", "explode(allows) AS to_state"
    )
    source_states = broadcast_if_small(
        aggregate_by(
            transitions, ["to_state"], allowed_from="sort_array(collect_set(state_key))"
        )
    )
    evaluated = fold(
        build_timeline(
            requests.join(source_states, "to_state", "left"), ["connection_id"]
        ),
        TRANSITION_RULE,
    )
    return evaluated.rows.select(
        "event_id", "connection_id", "from_state", "to_state", "accepted"
    )


def select_liveness_events(activity: DataFrame) -> DataFrame:
    """Select the heartbeat and logoff events used for timeout detection."""
    return select_timestamped_events(
        activity, "kind IN ('heartbeat', 'logoff')", "connection_id", "kind"
    )


def with_next_sign(signs: DataFrame) -> DataFrame:
    """Add ``next_sign`` to each distinct row from ``select_liveness_events``.

    The column holds the timestamp and kind of the connection's next liveness event.
    """
    return (
        build_timeline(signs, ["connection_id"])
        .scan(next_sign=following("struct(ts, kind)"))
        .rows
    )


def long_or_open_silences(linked: DataFrame, max_seconds: float) -> DataFrame:
    """Return the heartbeat gaps in ``with_next_sign`` output that exceed ``max_seconds`` or are still open."""
    gaps = linked.where("kind = 'heartbeat'").selectExpr(
        "event_id",
        "connection_id",
        "ts AS last_seen_at",
        f"{seconds_between('ts', 'next_sign.ts')} AS silent_s",
        "coalesce(next_sign.kind, 'nothing') AS ended_by",
    )
    return gaps.where(f"(silent_s <= {float(max_seconds)}D) IS NOT TRUE")


def find_timed_out_connections(
    gaps: DataFrame, as_of: datetime, max_seconds: float
) -> DataFrame:
    """Return the heartbeat gaps longer than ``max_seconds``, measuring open gaps up to ``as_of``."""
    measured = derive(
        gaps,
        silent_s=f"coalesce(silent_s, {seconds_between('last_seen_at', literal(as_of))})",
    )
    return measured.where(f"silent_s > {float(max_seconds)}D")


def _sessionize(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row of each run of consecutive ``running`` rows, with ``ended_at`` and the key's ``last_seen_at``."""
    timeline = build_timeline(events, keys).scan(
        was_running=lag("running"),
        ended_at=next_non_null("if(running, NULL, ts)"),
        last_seen_at=group_aggregate("max", "ts"),
    )
    return timeline.rows.where("running AND was_running IS NOT TRUE")


def build_play_sessions(activity: DataFrame) -> DataFrame:
    """Build the in-world sessions (``started_at`` to ``ended_at``) for each connection and account."""
    events = select_timestamped_events(
        activity,
        "kind = 'logoff' OR kind = 'state' AND config_key IS NOT NULL",
        *_PLAYER_KEY,
        f"kind = 'state' AND config_key = '{PLAYING_STATE}' AND NOT server_run AS running",
    )
    ended_at = "coalesce(ended_at, last_seen_at) AS ended_at"
    return _sessionize(events, _PLAYER_KEY).selectExpr(
        *_PLAYER_KEY, "ts AS started_at", ended_at
    )


def compute_play_time_points(
    sessions: DataFrame, accounts: DataFrame, points_per_hour: int = POINTS_PER_HOUR
) -> DataFrame:
    """Compute the points earned per account for the full hours in each session from ``build_play_sessions``."""
    full_hours = f"sum({micros_between('started_at', 'ended_at')} div {HOUR})"
    play_time = aggregate_by(
        sessions, ["account_id"], stretches="count(*)", full_hours=full_hours
    )
    rewards = derive(play_time, points=f"{int(points_per_hour)} * full_hours")
    return rewards.join(
        accounts.select("account_id", "coins_2"), "account_id"
    ).selectExpr(
        *rewards.columns, f"least(coins_2 + points, {INT32_MAX}) AS new_balance"
    )


def with_points_awarded(accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Credit each account with the play time points not yet included in ``awarded_points``.

    Overlapping sessions are merged because different logs may contain different parts of the same session.
    """
    ordered = group_and_order(sessions, _PLAYER_KEY, ["started_at", "ended_at"]).scan(
        covered_until=preceding_max("ended_at")
    )
    labeled = ordered.scan(
        first_start=last_non_null("if(started_at < covered_until, NULL, started_at)")
    ).rows
    merged_sessions = aggregate_by(
        derive(labeled, started_at="first_start"),
        [*_PLAYER_KEY, "started_at"],
        ended_at="max(ended_at)",
    )
    updated_accounts = derive(
        accounts.join(
            compute_play_time_points(merged_sessions, accounts).select(
                "account_id", "points"
            ),
            "account_id",
            "left",
        ),
        coins_2=f"int(least(coins_2 + greatest(points - awarded_points, 0), {INT32_MAX}))",
        awarded_points="greatest(points, awarded_points)",
    )
    return updated_accounts.select(*accounts.columns)


def compute_helper_charges(
    activity: DataFrame,
    characters: DataFrame,
    as_of: datetime,
    stage_costs: Sequence[int] = HELPER_STAGE_COSTS,
) -> DataFrame:
    """Compute the cost of each auto-play helper session. Open sessions are billed up to ``as_of``."""
    events = select_timestamped_events(
        activity,
        "kind IN ('helper', 'logoff')",
        "connection_id",
        "character_id",
        "char_level",
        "kind = 'helper' AND active IS TRUE AS running",
    )
    sessions = derive(
        _sessionize(events, ["connection_id"]),
        ended_at=f"coalesce(ended_at, {literal(as_of)})",
    )
    sessions = derive(
        sessions.join(
            characters.select("character_id", "master_level"), "character_id", "left"
        ),
        charges=f"1 + greatest({micros_between('ts', 'ended_at')} - 1, 0) div {HELPER_CHARGE_MINUTES * MINUTE}",
    )
    # Each stage's rate increase over the previous stage applies to every charge from that stage onward.
    charges_per_stage = HELPER_STAGE_MINUTES // HELPER_CHARGE_MINUTES
    cost_per_level = " + ".join(
        f"{int(cost - previous_cost)} * greatest(charges - {stage * charges_per_stage}, 0)"
        for stage, (cost, previous_cost) in enumerate(
            zip(stage_costs, [0, *stage_costs])
        )
    )
    cost = f"({cost_per_level}) * (bigint(coalesce(char_level, 0)) + coalesce(master_level, 0)) AS cost"
    return sessions.selectExpr(
        "event_id", "character_id", "ts AS started_at", "ended_at", "charges", cost
    )
