"""Server telemetry: game events, invasions and metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake.functions.columns import derive, to_aliased_columns, aggregate_by
from realmlake.functions.times import (
    HOUR,
    truncate_timestamp,
    format_iso,
    micros_between,
    seconds_between,
)
from realmlake.plans.ordered import following, group_and_order
from realmlake.sources.activity import select_timestamped_events
from realmlake.sources.bus import parse_typed_events
from realmlake.sources.catalog import with_definition

DROP_EVENT = "MonsterItemDroppedEvent"
NOTICE_EVENT = "GlobalNoticeEvent"

INVASION_KEY = ("server_id", "invasion_key")
INVASION_ORDER = ("ts", "message_id")
MAX_INVASION_DURATION = HOUR

WINDOW_KEY = ("window_start", "server_id", "metric")
BUCKET_KEY = ("hour_start", "server_id", "bucket_no")
# Upper bounds of the duration histogram buckets, in milliseconds.
BUCKET_BOUNDS = (
    0,
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)
# Aggregations that merge partial results for the same window or bucket.
WINDOW_MERGE = {"samples": "sum(samples)", "total": "sum(total)", "peak": "max(peak)"}
BUCKET_MERGE = {"samples": "sum(samples)", "total_ms": "sum(total_ms)"}


def select_publishable_activity(activity: DataFrame) -> DataFrame:
    """Select the activity to publish: drops of excellent or ancient items, and global notices."""
    return select_timestamped_events(
        activity,
        """kind = 'loot' AND (loot.excellent OR loot.ancient)
            OR kind = 'chat' AND to_name IS NULL AND startswith(detail, '!')""",
        "received_at",
        f"if(kind = 'loot', '{DROP_EVENT}', '{NOTICE_EVENT}') AS event_type",
        "server_id",
        "character_id",
        "config_key AS item_key",
        "map_key",
        "loot.*",
        "detail",
    )


def build_event_payloads(
    publishable_activity: DataFrame, characters: DataFrame, config: DataFrame
) -> DataFrame:
    """Enrich ``select_publishable_activity`` rows with display names and serialize each as a JSON event ``payload``."""
    enriched = publishable_activity.join(
        characters.select("character_id", "char_name"), "character_id", "left"
    )
    for kind in ("item", "monster", "map"):
        enriched = with_definition(
            enriched, config, kind, f"caption AS {kind}_name", how="left"
        )
    is_drop = f"event_type = '{DROP_EVENT}'"
    events = derive(
        enriched,
        **{
            name: f"if({is_drop}, coalesce({name}, ''), NULL)"
            for name in ("item_name", "monster_name", "map_name")
        },
        item_level=f"if({is_drop}, item_level, NULL)",
        message=f"if({is_drop}, NULL, trim(LEADING '!' FROM detail))",
    )

    def build_payload_sql(event_fields: str) -> str:
        common_fields = f"'$type', event_type, 'ServerId', server_id, 'TimestampUtc', {format_iso('ts')}"
        return f"to_json(named_struct({common_fields}, {event_fields}), map('ignoreNullFields', 'false'))"

    drop_payload = build_payload_sql(
        """'KillerName', char_name, 'MonsterName', monster_name, 'MapName', map_name, 'ItemName', item_name,
        'ItemLevel', item_level, 'IsExcellent', excellent IS TRUE, 'IsAncient', ancient IS TRUE"""
    )
    notice_payload = build_payload_sql("'SenderName', char_name, 'Message', message")
    return events.selectExpr(
        *("event_id", "event_type", "server_id", "ts", "char_name"),
        *("item_name", "monster_name", "map_name", "item_level", "message"),
        f"if({is_drop}, {drop_payload}, {notice_payload}) AS payload",
        "received_at",
    )


def select_invasion_boundaries(events: DataFrame) -> DataFrame:
    """Select the invasion start and end events from ``game_events``."""
    boundaries = parse_typed_events(
        events, "InvasionStartedEvent", "InvasionEndedEvent"
    ).where("invasion_id IS NOT NULL")
    return boundaries.selectExpr(
        *INVASION_ORDER,
        "server_id",
        "invasion_id AS invasion_key",
        "event_type = 'InvasionStartedEvent' AS starts",
    )


def with_next_mark(marks: DataFrame) -> DataFrame:
    """Deduplicate ``select_invasion_boundaries`` rows and add the same invasion's next boundary as ``next_mark``."""
    return (
        group_and_order(marks, INVASION_KEY, INVASION_ORDER, distinct=True)
        .scan(next_mark=following("struct(ts, starts)"))
        .rows
    )


def invasions(linked: DataFrame) -> DataFrame:
    """Return one row per invasion start in the output of ``with_next_mark``.

    ``ended_at`` is null unless the next boundary is an end event within ``MAX_INVASION_DURATION``.
    """
    within_max_duration = (
        f"{micros_between('ts', 'next_mark.ts')} <= {MAX_INVASION_DURATION}"
    )
    ended_at = f"if(NOT next_mark.starts AND {within_max_duration}, next_mark.ts, NULL)"
    starts = linked.where("starts").selectExpr(
        "message_id", *INVASION_KEY, "ts AS started_at", f"{ended_at} AS ended_at"
    )
    return derive(starts, duration_s=seconds_between("started_at", "ended_at"))


def metric_windows(
    measurements: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
) -> DataFrame:
    """Compute count, sum and max per server and metric over sliding windows. Also supports watermarked streams."""
    windows = measurements.where("readable").groupBy(
        F.window("ts", window_duration, slide_duration), "server_id", "metric"
    )
    totals = windows.agg(
        *to_aliased_columns(samples="count(*)", total="sum(value)", peak="max(value)")
    )
    return totals.selectExpr("window.start AS window_start", *totals.columns[1:])


def build_duration_histogram(
    measurements: DataFrame,
    metric: str = "PathMs",
    bounds: Sequence[float] = BUCKET_BOUNDS,
) -> DataFrame:
    """Build an hourly histogram of a duration metric per server. Bucket upper bounds are inclusive."""
    bucketed = derive(
        measurements.where(F.col("readable") & (F.col("metric") == metric)),
        hour_start=truncate_timestamp("ts", HOUR),
        bucket_no=" + ".join(f"int(value > {float(bound)}D)" for bound in bounds),
    )
    return aggregate_by(bucketed, BUCKET_KEY, samples="count(*)", total_ms="sum(value)")


def with_cumulative_samples(buckets: DataFrame) -> DataFrame:
    """Add each bucket's cumulative sample count. Window partitions stay small, as each holds a single histogram."""
    return derive(
        buckets,
        cumulative="sum(samples) OVER (PARTITION BY hour_start, server_id ORDER BY bucket_no)",
    )
