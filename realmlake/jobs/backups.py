"""Jobs for account backups, database snapshots and configuration export."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import aggregate_by
from realmlake.operators import documents
from realmlake.operators import server_backup as entries_of
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.scratch import checkpoint, materialize_as_parquet
from realmlake.plans.sizes import spread
from realmlake.sources import config_document, snapshots
from realmlake.sources.results import JobOutput
from realmlake.sources.schemas import DATABASE_TABLES
from realmlake.sources.tables import read_table, read_tables, write_tables
from realmlake.sources.zip_archives import read_archives, write_archives

_ACCOUNT_TABLES = ("player_accounts", "player_characters", "stored_items")


def account_backup_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Back up each account as a nested JSON document in zip ``archives`` and return a summary of their contents.

    The staged archives are committed only after a read-back check confirms that each account appears exactly once.
    """
    accounts, characters, items = read_tables(spark, tables, *_ACCOUNT_TABLES)
    with JobOutput(spark, output).next_folder("archives").staged() as staging:
        write_archives(
            documents.serialize_account_fragments(accounts, characters, spread(items)),
            staging,
        )
        contents = checkpoint(
            documents.count_document_contents(read_archives(spark, staging.path))
        )
        count_deltas = contents.selectExpr("account_id", "1 AS copies").union(
            accounts.selectExpr("account_id", "-1")
        )
        if (
            mismatch_count := aggregate_by(
                count_deltas, ["account_id"], surplus="sum(copies)"
            )
            .where("surplus != 0")
            .count()
        ):
            raise OSError(
                f"{mismatch_count} accounts are not exactly once in the archives in {staging.path}"
            )
    return contents


def _read_backup_entries(
    spark: SparkSession, tables: str, archives: str | None
) -> DataFrame:
    return (
        spread(read_table(spark, tables, "backup_entries"))
        if archives is None
        else read_archives(spark, archives)
    )


def account_backup_restore(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    archives: str | None = None,
) -> DataFrame:
    """Restore flat tables from the ``backup_entries`` table or from the zip files in the ``archives`` directory.

    Writes ``accounts``, ``characters``, ``items``, ``dangling_references`` and a ``quarantine`` table of malformed
    entries. Each table is written in full, so rerunning the restore does not duplicate rows.
    """
    entries = _read_backup_entries(spark, tables, archives)
    parsed_entries = documents.parse_entry_objects(entries)
    objects = checkpoint(
        documents.flatten_accounts(
            parsed_entries, read_table(spark, tables, "game_config")
        )
    )
    JobOutput(spark, output).publish_all(
        **documents.build_entity_tables(objects),
        dangling_references=objects.selectExpr(
            *documents.OBJECT_KEY, "explode(dangling_keys) AS config_key"
        ),
        quarantine=documents.find_malformed_entries(entries, parsed_entries),
    )
    return objects.selectExpr(
        *documents.OBJECT_COLUMNS, "size(dangling_keys) AS dangling"
    )


def backup_diff(
    spark: SparkSession, tables: str, archives: str | None = None
) -> DataFrame:
    """Show which accounts, characters and items were added, removed or changed since a backup."""
    config = read_table(spark, tables, "game_config")
    live_objects = documents.flatten_live_tables(
        *read_tables(spark, tables, *_ACCOUNT_TABLES), config
    )
    backup_objects = documents.flatten_accounts(
        documents.parse_entry_objects(_read_backup_entries(spark, tables, archives)),
        config,
    )
    return documents.diff_objects(backup_objects, live_objects)


def server_backup(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    with_accounts: bool = True,
) -> DataFrame:
    """Back up the configuration, update log, castles and optionally accounts to a new version of zip ``archives``."""
    fragments = entries_of.serialize_server_fragments(
        *read_tables(spark, tables, "game_config", "config_updates", "guilds")
    )
    if with_accounts:
        fragments = fragments.union(
            entries_of.serialize_player_fragments(
                *read_tables(spark, tables, *_ACCOUNT_TABLES)
            )
        )
    archive_dir = JobOutput(spark, output).next_folder("archives")
    with archive_dir.staged() as staging:
        write_archives(fragments, staging)
    return read_archives(spark, archive_dir.path).select("archive_name", "entry_name")


def server_restore(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Restore the zip archives in the ``tables`` directory to a new ``database`` version without using live tables."""
    restored_tables = entries_of.restore_entity_tables(
        materialize_as_parquet(read_archives(spark, tables))
    )
    if all(df.isEmpty() for df in restored_tables.values()):
        raise snapshots.SnapshotRestoreError(
            [f"{tables} holds no entry that can be restored"]
        )
    database_dir = JobOutput(spark, output).next_folder("database")
    with database_dir.staged() as staging:
        write_tables(restored_tables, staging)
    return entries_of.list_restored_objects(
        {
            name: spark.read.parquet(f"{database_dir.path}/{name}.parquet")
            for name in restored_tables
        }
    )


def server_backup_restore(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Verify server recovery by backing up and restoring the ``full`` and ``without_accounts`` scenarios."""
    out = JobOutput(spark, output)

    def run_round_trip(scenario: str) -> DataFrame:
        scenario_out = JobOutput(spark, f"{out.path}/{scenario}")
        archives = scenario_out.next_folder("archives").path
        server_backup(
            spark, tables, scenario_out.path, with_accounts=scenario == "full"
        )
        return server_restore(spark, archives, scenario_out.path).selectExpr(
            f"'{scenario}' AS scenario", "*"
        )

    tasks = [
        partial(run_round_trip, scenario) for scenario in ("full", "without_accounts")
    ]
    return reduce(DataFrame.union, run_concurrently(spark, tasks))


def _count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def database_snapshot(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all database tables and a manifest to a new ``snapshot`` version and return per-table row counts."""
    snapshot_path = JobOutput(spark, output).next_folder("snapshot").path
    snapshots.write_snapshot(
        spark,
        {name: read_table(spark, tables, name) for name in DATABASE_TABLES},
        snapshot_path,
    )
    return _count_table_rows(
        {name: read_table(spark, snapshot_path, name) for name in DATABASE_TABLES}
    )


def database_restore(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Restore the snapshot in the ``tables`` directory to a new ``database`` version or fail with validation errors."""
    return _count_table_rows(
        snapshots.restore_snapshot(
            spark, tables, JobOutput(spark, output).next_folder("database").path
        )
    )


def config_document_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the game configuration as a single nested ``document`` and read it back.

    Returns each record's JSON, its number of ``$ref`` references, and whether it round-tripped unchanged.
    """
    config = read_table(spark, tables, "game_config")
    document_dir = JobOutput(spark, output).next_folder("document")
    records = checkpoint(config_document.serialize_config_records(config))
    config_document.write_config_document(records, document_dir)
    reloaded_config = checkpoint(
        config_document.read_config_document(spark, document_dir.path)
    )
    return (
        records.join(
            config.selectExpr("config_key", "struct(*) AS source"), "config_key"
        )
        .join(
            reloaded_config.selectExpr("config_key", "struct(*) AS loaded"),
            "config_key",
            "left",
        )
        .selectExpr(
            *records.columns,
            r"""regexp_count(document, r'\{"\$ref":') AS links""",
            "source <=> loaded AS restored",
        )
    )
