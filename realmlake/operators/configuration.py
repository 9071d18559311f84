"""Apply inserts, updates and deletes to a replica of the game configuration."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import aggregate_by
from realmlake.plans.groups import last_per_key
from realmlake.sources.bus import MESSAGE_ORDER

RECORD_KEY = ("kind", "config_key")

_CONTENT_COLUMNS = (*RECORD_KEY, "config_no", "caption")


def build_baseline_records(config: DataFrame) -> DataFrame:
    """Build the initial configuration records. Their null message fields sort before any change message."""
    return config.selectExpr(
        *_CONTENT_COLUMNS,
        "timestamp(NULL) AS received_at",
        "bigint(NULL) AS message_id",
        "false AS removed"
    )


def build_change_records(changes: DataFrame) -> DataFrame:
    """Convert the readable rows from ``parse_config_changes`` into upsert or tombstone records."""
    return changes.where("readable").selectExpr(
        *_CONTENT_COLUMNS, *MESSAGE_ORDER, "action = 'Removed' AS removed"
    )


def apply_changes(records: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Keep the latest record per key. Tombstones are retained so an older change cannot restore a deleted record."""
    return last_per_key(
        changes if records is None else records.unionByName(changes),
        RECORD_KEY,
        MESSAGE_ORDER,
    )


def get_active_records(records: DataFrame) -> DataFrame:
    """Return the non-deleted records, each with the id of the message that last changed it."""
    return records.where("NOT removed").selectExpr(
        *_CONTENT_COLUMNS, "message_id AS last_message_id"
    )


def get_installed_versions(updates: DataFrame) -> DataFrame:
    """Return the highest version and latest install time per installation and update.

    Reinstalling an older version advances the timestamp but does not lower the version.
    """
    return aggregate_by(
        updates.where("update_key IS NOT NULL AND installed_at IS NOT NULL"),
        ["install_id", "update_key"],
        installed_version="max(coalesce(update_version, 1))",
        last_installed_at="max(installed_at)",
    )
