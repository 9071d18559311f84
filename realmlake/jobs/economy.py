"""Jobs for the in-game economy: coins, money, the shop, crafting and monster drops."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import derive, literal
from realmlake.jobs import PERIOD_END
from realmlake.operators import connections, crafting, drops, ledgers, parties, shop
from realmlake.plans.scratch import checkpoint, materialize_as_parquet
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table, read_tables, write_tables


def coin_grant_apply(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    applied_at: datetime = PERIOD_END,
) -> DataFrame:
    """Post all pending coin grants to the account balances.

    Writes a new version of ``database`` with the updated account and grant tables and the remaining pending grants.
    All three are committed atomically, so a balance never includes a grant that is not marked as applied.
    """
    grants, accounts = read_tables(spark, tables, "coin_grants", "player_accounts")
    postings = checkpoint(ledgers.post_grants(grants, accounts))
    updated_grants = ledgers.with_grants_applied(grants, accounts, literal(applied_at))
    output_tables = {
        "player_accounts": ledgers.with_closing_balances(accounts, postings),
        "coin_grants": updated_grants,
        "pending_grants": updated_grants.where("applied_at IS NULL"),
    }
    with JobOutput(spark, output).next_folder("database").staged() as staging:
        write_tables(output_tables, staging)
    return postings


def coin_account_summary(
    spark: SparkSession, tables: str, count: int = 50
) -> DataFrame:
    """Return each account's coin balances and latest grants."""
    return ledgers.get_latest_grants(
        *read_tables(spark, tables, "player_accounts", "coin_grants"), count
    )


def play_time_points(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Award points for each full hour of play time.

    Each run appends new play sessions to ``stretches``. Hours not awarded by a previous run are credited in
    ``accounts``, a replica of the account table, whether the log contains the full history or only recent events.
    """
    activity, accounts = read_tables(spark, tables, "activity_log", "player_accounts")
    out = JobOutput(spark, output)
    sessions = materialize_as_parquet(connections.build_play_sessions(activity))
    sessions_table = out.table("stretches")
    accounts_table = out.table("accounts")
    sessions_table.append_missing(
        sessions.where("ended_at > started_at"), sessions.columns
    )
    stored_accounts = accounts_table.read()
    all_accounts = derive(accounts, awarded_points="0L")
    if stored_accounts is not None:
        all_accounts = stored_accounts.unionByName(
            all_accounts.join(stored_accounts, "account_id", "left_anti")
        )
    accounts_table.publish(
        connections.with_points_awarded(all_accounts, sessions_table.read())
    )
    return connections.compute_play_time_points(sessions, accounts)


def helper_usage_charges(
    spark: SparkSession, tables: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Compute the charges for each auto-play helper session."""
    return connections.compute_helper_charges(
        *read_tables(spark, tables, "activity_log", "player_characters"), as_of
    )


def money_ledger_replay(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay each character's money transactions. Writes rejected ones, with the balance, to ``refused_changes``."""
    ledger = checkpoint(
        ledgers.replay_money(
            *read_tables(spark, tables, "activity_log", "player_characters")
        )
    )
    JobOutput(spark, output).publish(
        "refused_changes", ledger.where("outcome != 'accepted'").drop("opening")
    )
    return ledgers.summarize_money_balances(ledger)


def party_money_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split each money drop among party members with no rounding loss."""
    return parties.split_money(read_table(spark, tables, "activity_log"))


def shop_catalog_audit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Check every shop package for configuration errors. Writes ``issue_report``."""
    return JobOutput(spark, output).publish(
        "issue_report", shop.audit_packages(read_table(spark, tables, "game_config"))
    )


def recipe_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the ingredients of each crafting attempt against its recipe and compute the success rate."""
    return crafting.match_recipes(
        *read_tables(spark, tables, "activity_log", "game_config")
    )


def drop_rate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the drop probability per monster and map."""
    return drops.compute_drop_rates(read_table(spark, tables, "game_config"))


def drop_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """List the items that each monster can drop."""
    return drops.find_droppable_items(read_table(spark, tables, "game_config"))


def kill_drop_expectation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the expected number of drops per drop group over all logged kills."""
    return drops.expected_drops(
        *read_tables(spark, tables, "activity_log", "player_characters", "game_config")
    )


def weighted_drop_assignment(
    spark: SparkSession, tables: str, seed: int = 42
) -> DataFrame:
    """Assign each kill a drop group by weighted sampling. Deterministic for a given ``seed``."""
    return drops.assign_drops(
        *read_tables(spark, tables, "activity_log", "game_config"), seed
    )
