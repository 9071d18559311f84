"""Database snapshots, stored as Parquet tables with a manifest used to validate them before a restore."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from realmlake.sources.schemas import SCHEMAS
from realmlake.sources.storage import Location
from realmlake.sources.tables import read_table, write_tables

FORMAT_VERSION = 2
MANIFEST = "manifest.json"
# Schema migrations, oldest first, with the columns each one added.
MIGRATIONS = {
    "0001_initial": {},
    "0002_chat_ban": {"player_accounts": ["chat_ban_until"]},
}


class SnapshotRestoreError(Exception):
    """Raised when a snapshot is incompatible or incomplete. The restore target is left unchanged."""

    def __init__(self, reasons: Sequence[str]):
        super().__init__("; ".join(reasons))
        self.reasons = list(reasons)


def write_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    snapshot_dir: str,
    migrations: Sequence[str] = tuple(MIGRATIONS),
) -> None:
    """Validate table columns against the applied ``migrations``, then atomically write a new snapshot directory."""
    for name, df in tables.items():
        pending_columns = {
            c
            for migration, added_columns in MIGRATIONS.items()
            if migration not in migrations
            for c in added_columns.get(name, ())
        }
        if (
            set(df.columns)
            != set(StructType.fromDDL(SCHEMAS[name]).names) - pending_columns
        ):
            raise ValueError(
                f"the columns of {name} do not fit the migrations {', '.join(migrations)}"
            )
    with Location(spark, snapshot_dir).staged() as staging:
        write_tables(tables, staging)
        sizes = {
            name: {"bytes": (staging / f"{name}.parquet").size()} for name in tables
        }
        (staging / MANIFEST).write_json(
            {
                "format_version": FORMAT_VERSION,
                "migrations": list(migrations),
                "tables": sizes,
            }
        )


def find_restore_errors(spark: SparkSession, snapshot_dir: str) -> list[str]:
    """Return the errors that prevent restoring the snapshot, or an empty list if it is valid."""
    snapshot = Location(spark, snapshot_dir)
    if not (snapshot / MANIFEST).exists():
        return ["the snapshot has no manifest"]
    try:
        manifest = (snapshot / MANIFEST).read_json()
        if manifest["format_version"] != FORMAT_VERSION:
            return [
                f"format version {manifest['format_version']} is not the supported version {FORMAT_VERSION}"
            ]
        errors = [
            f"migration {name} is unknown"
            for name in manifest["migrations"]
            if name not in MIGRATIONS
        ]
        expected_sizes = {
            name: table["bytes"] for name, table in manifest["tables"].items()
        }
    except (ValueError, KeyError, TypeError, AttributeError):
        return ["the manifest is unreadable"]
    for name, expected_size in expected_sizes.items():
        table_path = snapshot / f"{name}.parquet"
        if name not in SCHEMAS:
            errors.append(f"table {name} is unknown")
        elif not table_path.exists() or table_path.size() != expected_size:
            errors.append(f"the data of table {name} is missing or incomplete")
    return errors


def restore_snapshot(
    spark: SparkSession, snapshot_dir: str, target_dir: str
) -> dict[str, DataFrame]:
    """Atomically restore all snapshot tables to a new ``target_dir`` and return them read back from there.

    Tables are read with the current schemas, so columns added by later migrations are null.
    """
    if errors := find_restore_errors(spark, snapshot_dir):
        raise SnapshotRestoreError(errors)
    table_names = (Location(spark, snapshot_dir) / MANIFEST).read_json()["tables"]
    with Location(spark, target_dir).staged() as staging:
        write_tables(
            {name: read_table(spark, snapshot_dir, name) for name in table_names},
            staging,
        )
    return {name: read_table(spark, target_dir, name) for name in table_names}
