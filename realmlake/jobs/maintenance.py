"""Game database maintenance jobs: account bans, bot purges and configuration update status."""

from pyspark.sql import DataFrame, SparkSession

from realmlake.operators import configuration, moderation
from realmlake.operators.anticheat import SpeedLimits
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table, read_tables, write_tables

_OWNED_TABLES = ("player_accounts", "player_characters", "stored_items", "coin_grants")


def cheater_account_bans(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    limits: SpeedLimits = SpeedLimits(),
) -> DataFrame:
    """Ban accounts whose characters receive too many speed warnings. Writes ``accounts`` and ``refused_logins``."""
    activity, accounts = read_tables(spark, tables, "activity_log", "player_accounts")
    bans = materialize_as_parquet(
        moderation.find_speed_bans(activity, accounts, limits)
    )
    refused_logins, _ = JobOutput(spark, output).publish_all(
        refused_logins=moderation.refused_logins(activity, bans),
        accounts=moderation.with_bans(accounts, bans),
    )
    return moderation.with_rejected_login_counts(bans, refused_logins)


def bot_account_purge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Remove every bot account with its characters, items and coin grants, and list the removed rows.

    The remaining rows of all four tables are published atomically as one version of ``database``.
    """
    owned_tables = dict(zip(_OWNED_TABLES, read_tables(spark, tables, *_OWNED_TABLES)))
    bot_rows = materialize_as_parquet(moderation.find_bot_rows(*owned_tables.values()))
    with JobOutput(spark, output).next_folder("database").staged() as staging:
        write_tables(
            {
                name: moderation.exclude_rows(df, name, bot_rows)
                for name, df in owned_tables.items()
            },
            staging,
        )
    return bot_rows


def installed_update_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the highest installed version and most recent install of each configuration update per installation."""
    return configuration.get_installed_versions(
        read_table(spark, tables, "config_updates")
    )
