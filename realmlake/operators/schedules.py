"""Match events to recurring schedules: a weekly cycle of phases, or a daily timetable in a local time zone."""

from collections.abc import Sequence
from datetime import time
from typing import NamedTuple

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, literal, aggregate_by
from realmlake.functions.numbers import lookup_by_index, lookup_tier, with_count_below
from realmlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    WEEK,
    truncate_timestamp,
    plus_micros,
    to_local_time,
)
from realmlake.plans.lookups import materialize_lookup
from realmlake.sources.activity import select_distinct_events

# Starts on Thursday, the weekday of the Unix epoch.
_WEEKDAYS = (
    "thursday",
    "friday",
    "saturday",
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
)
# Local days, relative to a UTC day, whose runs are needed to cover that day for any time zone offset.
_LOCAL_DAY_OFFSETS = range(-3, 2)


class Phase(NamedTuple):
    """A phase of a weekly cycle and its start, in UTC. It lasts until the next phase starts."""

    name: str
    weekday: str
    start: str


# The weekly cycle of a castle siege.
SIEGE_CYCLE = (
    Phase("idle2", "tuesday", "00:00"),
    Phase("register_mark", "wednesday", "00:00"),
    Phase("idle3", "thursday", "00:00"),
    Phase("notify", "friday", "00:00"),
    Phase("ready", "saturday", "18:00"),
    Phase("start", "saturday", "20:00"),
    Phase("end", "saturday", "22:00"),
    Phase("register_guild", "saturday", "22:05"),
)


def _micros_of_day(iso_time: str) -> int:
    parsed = time.fromisoformat(iso_time)
    return parsed.hour * HOUR + parsed.minute * MINUTE + parsed.second * SECOND


def with_phase(events: DataFrame, schedule: Sequence[Phase]) -> DataFrame:
    """Add the ``phase`` active at each event's ``ts``, with its ``period_start`` and ``period_end``."""
    phase_starts = sorted(
        (_WEEKDAYS.index(day.lower()) * DAY + _micros_of_day(start_time), name)
        for name, day, start_time in schedule
    )
    if len(phase_starts) < 2:
        raise ValueError("a schedule needs at least two phases")
    if any(len(set(values)) < len(phase_starts) for values in zip(*phase_starts)):
        raise ValueError("a schedule must not repeat a phase or a start time")
    offsets = [start - phase_starts[0][0] for start, _ in phase_starts]
    indexed_events = derive(
        events, _into=f"pmod(unix_micros(ts) - {phase_starts[0][0]}, {WEEK})"
    )
    indexed_events = derive(
        indexed_events,
        _index=lookup_tier(
            "_into", {offset: index for index, offset in enumerate(offsets)}
        ),
    )
    return derive(
        indexed_events,
        period_start=plus_micros("ts", f"{lookup_by_index(offsets, '_index')} - _into"),
        period_end=plus_micros(
            "ts", f"{lookup_by_index([*offsets[1:], WEEK], '_index')} - _into"
        ),
        phase=lookup_by_index([name for _, name in phase_starts], "_index"),
    ).drop("_into", "_index")


def summarize_phase_activity(
    activity: DataFrame, schedule: Sequence[Phase] = SIEGE_CYCLE
) -> DataFrame:
    """Count events, active characters and PvP kills in each period of a weekly cycle."""
    events = select_distinct_events(
        activity, "true", "ts", "character_id", "kind = 'pvp_kill' AS pvp_kill"
    )
    return aggregate_by(
        with_phase(events, schedule),
        ["period_start", "period_end", "phase"],
        events="count(*)",
        active_characters="count(DISTINCT character_id)",
        pvp_kills="count_if(pvp_kill)",
    )


def compute_scheduled_runs(
    events: DataFrame, start_times: Sequence[str], timezone: str
) -> DataFrame:
    """Return the sorted start times of all runs around each UTC ``day`` with events, in epoch microseconds.

    Each local time is converted with the UTC offsets of the previous and next day, and kept only if it round-trips to
    the same wall-clock time. A time in a DST gap therefore yields no run, and one in a DST overlap yields two.
    """
    if not start_times:
        raise ValueError("a timetable needs at least one time")
    to_local_template = (
        "unix_micros(from_utc_timestamp(timestamp_micros({}), "
        + literal(timezone)
        + "))"
    )
    start_offsets_sql = literal(
        [
            day * DAY + _micros_of_day(start_time)
            for day in _LOCAL_DAY_OFFSETS
            for start_time in start_times
        ]
    )
    runs_sql = f"""transform(transform({start_offsets_sql}, at -> unix_micros(day) + at), clock -> filter(
        transform(array(clock - {DAY}, clock + {DAY}), near -> clock - ({to_local_template.format('near')} - near)),
        instant -> {to_local_template.format('instant')} = clock))"""
    days = events.selectExpr(f"{truncate_timestamp('ts', DAY)} AS day").distinct()
    return derive(days, runs=f"sort_array(array_distinct(flatten({runs_sql})))")


def summarize_scheduled_activity(
    activity: DataFrame, start_times: Sequence[str], timezone: str, task_minutes: int
) -> DataFrame:
    """Count events per server and daily task run, assigning each event to the latest run started at or before it."""
    runs = materialize_lookup(compute_scheduled_runs(activity, start_times, timezone))
    events = select_distinct_events(activity, "true", "ts", "server_id", "character_id")
    events = derive(events, day=truncate_timestamp("ts", DAY)).join(runs, "day")
    events = with_count_below(
        events,
        "begun",
        "runs",
        "unix_micros(ts) + 1",
        2 * len(_LOCAL_DAY_OFFSETS) * len(start_times),
    )
    counts = aggregate_by(
        derive(events, run_start="timestamp_micros(get(runs, begun - 1))"),
        ["server_id", "run_start"],
        events="count(*)",
        during_task=f"count_if(ts < {plus_micros('run_start', int(task_minutes) * MINUTE)})",
        active_characters="count(DISTINCT character_id)",
    )
    local_start_sql = f"left(string({to_local_time('run_start', literal(timezone))}), 16) AS local_start"
    return counts.selectExpr(
        "server_id", "run_start", local_start_sql, *counts.columns[2:]
    )
