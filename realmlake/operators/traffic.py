"""Traffic archive analysis: packet search, session tails, retention planning and movement auditing."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from realmlake.functions.binary import decode_text_field
from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    literal,
    aggregate_by,
)
from realmlake.functions.times import MILLISECOND
from realmlake.operators.packets import with_integer_fields
from realmlake.plans.folds import StateMachine, fold
from realmlake.plans.ordered import (
    group_aggregate,
    group_and_order,
    last_non_null,
    row_number,
    running_sum,
)
from realmlake.plans.scratch import checkpoint
from realmlake.sources.catalog import with_definition
from realmlake.sources.traffic import PACKET_KEY

WALK_PACKET = "packet-walk"
MAX_WALK_CREDIT = 2000 * MILLISECOND
TILE_COST = 250 * MILLISECOND


class PacketSearch(NamedTuple):
    """A literal search term and a direction filter: to the server (True), to the client (False) or both (None)."""

    term: str
    to_server: bool | None = None


def search_packets(
    classified_packets: DataFrame, config: DataFrame, searches: Sequence[PacketSearch]
) -> DataFrame:
    """Return each search's case-insensitive matches and where they occur: hex bytes, packet name or a text field."""
    search_structs = ", ".join(
        f"struct({search_no} AS search_no, {literal(term.lower())} AS term, boolean({literal(to_server)}) AS direction)"
        for search_no, (term, to_server) in enumerate(
            (PacketSearch(*search) for search in searches), start=1
        )
    )
    decoded = with_columns_evaluated_once(
        with_definition(classified_packets, config, "packet", "layout", how="left"),
        hex_text="lower(data_hex)",
        texts=f"transform(layout, field -> lower({decode_text_field('data', 'field')}))",
    )
    found_in = """CASE WHEN contains(hex_text, term) THEN 'bytes' WHEN contains(lower(packet_key), term) THEN 'name'
        WHEN exists(texts, text -> contains(text, term)) THEN 'field' END"""
    candidates = decoded.selectExpr("*", f"inline(array({search_structs}))").where(
        "direction IS NULL OR direction = to_server"
    )
    return candidates.selectExpr(
        "search_no", *PACKET_KEY, "packet_key", f"{found_in} AS found_in"
    ).where("found_in IS NOT NULL")


def get_session_tails(packets: DataFrame, limit: int = 5000) -> DataFrame:
    """Return the last ``limit`` packets per session, each with the size of the sequence number gap before it."""
    projected = checkpoint(packets.select(*PACKET_KEY, "ts", "sequence_no"))
    numbered = group_and_order(
        projected, ["session_name"], ["part_name", "line_no"]
    ).scan(
        turn=row_number(),
        total=group_aggregate("sum", "1"),
        last_no=last_non_null("sequence_no", here=False),
    )
    return numbered.rows.where(f"total - turn < {int(limit)}").selectExpr(
        *PACKET_KEY,
        "int(total - turn + 1) AS from_end",
        "ts",
        "if(sequence_no <= last_no, 0, try_subtract(sequence_no - 1, last_no)) AS lost_before",
    )


def build_retention_plan(
    sessions: DataFrame,
    as_of: datetime,
    retention_days: int,
    budgets: Mapping[str, int | float],
) -> DataFrame:
    """Classify each session as running, expired, evicted or kept under each named storage budget. Nothing is deleted.

    An integer budget is in bytes, and a float is a fraction of the total archive size. Old sessions expire first; then
    the oldest finished sessions are evicted until the remainder, including running sessions, fits the budget.
    """
    cutoff = literal(as_of - timedelta(days=retention_days))
    initial_status = f"CASE WHEN running THEN 'running' WHEN started_at < {cutoff} THEN 'expired' END"
    sessions_by_age = group_and_order(
        derive(sessions, fate=initial_status), [], ["started_at", "session_name"]
    ).scan(
        all_bytes=group_aggregate("sum", "size_bytes"),
        unexpired_bytes=group_aggregate("sum", "if(fate = 'expired', 0, size_bytes)"),
        freed_bytes=running_sum("if(fate IS NULL, size_bytes, 0)"),
    )
    budget_entries = ", ".join(
        f"{literal(name)}, "
        + (
            f"floor(all_bytes * {size}BD)"
            if isinstance(size, float)
            else f"{int(size)}BD"
        )
        for name, size in budgets.items()
    )
    final_status = "coalesce(fate, if(unexpired_bytes - (freed_bytes - size_bytes) > budget_bytes, 'evicted', 'kept'))"
    with_budgets = sessions_by_age.rows.selectExpr(
        "*", f"explode(map({budget_entries})) AS (budget, budget_bytes)"
    )
    return with_budgets.selectExpr(
        "budget",
        "session_name",
        "started_at",
        "size_bytes",
        f"{final_status} AS verdict",
    )


def _check_walk_speed(stride, at, x, y):
    credit, last_at, last_x, last_y = stride or (MAX_WALK_CREDIT, at, x, y)
    distance = max(abs(x - last_x), abs(y - last_y))
    credit = min(MAX_WALK_CREDIT, credit + at - last_at) - distance * TILE_COST
    return (max(credit, 0), at, x, y), (distance, credit < 0)


WALK_SPEED_RULE = StateMachine(
    _check_walk_speed, ["unix_micros(ts)", "x", "y"], "tiles bigint, violation boolean"
)


def extract_walk_packets(classified_packets: DataFrame, config: DataFrame) -> DataFrame:
    """Extract the timestamp and start coordinates of each decodable walk packet."""
    return with_integer_fields(
        classified_packets, config, WALK_PACKET, "x", "y"
    ).select(*PACKET_KEY, "ts", "x", "y")


def audit_movement(walk_packets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate ``extract_walk_packets`` rows per session: walk count, distance in tiles and speed violations."""
    movement_stats = aggregate_by(
        fold(
            group_and_order(
                walk_packets, ["session_name"], ["ts", "part_name", "line_no"]
            ),
            WALK_SPEED_RULE,
        ).rows,
        ["session_name"],
        walks="count(*)",
        tiles="sum(tiles)",
        violations="count_if(violation)",
        first_violation_at="min(ts) FILTER (WHERE violation)",
    )
    return sessions.select("session_name", "account_name").join(
        movement_stats, "session_name"
    )
