"""Activity log helpers. The log has one row per action; rows can arrive late or as exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from realmlake.plans.ordered import Ordered, group_and_order

# Timestamps are not unique, so the event ID breaks ties.
EVENT_ORDER = ("ts", "event_id")


def select_distinct_events(
    activity_df: DataFrame, condition: str, *columns: str
) -> DataFrame:
    """Select ``event_id`` and the given columns or expressions from matching events, dropping duplicates."""
    return activity_df.where(condition).selectExpr("event_id", *columns).distinct()


def select_timestamped_events(
    activity_df: DataFrame, condition: str, *columns: str
) -> DataFrame:
    """Select ``event_id``, ``ts`` and the given columns from matching events, keeping duplicates."""
    return activity_df.where(condition).selectExpr("event_id", "ts", *columns)


def build_timeline(events_df: DataFrame, keys: Sequence[str]) -> Ordered:
    """Deduplicate events, group them by key and order each group by event time."""
    return group_and_order(events_df, keys, EVENT_ORDER, distinct=True)
