"""Account-level moderation: bans for speed cheating and bot removal."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.operators.anticheat import (
    SpeedLimits,
    build_enforcement_rule,
    select_speed_events,
)
from realmlake.plans.folds import fold
from realmlake.plans.groups import first_per_key
from realmlake.plans.joins import skew_join
from realmlake.sources.activity import (
    EVENT_ORDER,
    select_distinct_events,
    build_timeline,
)


def find_speed_bans(
    activity: DataFrame, accounts: DataFrame, limits: SpeedLimits
) -> DataFrame:
    """Return each account's permanent ban: the first alert that puts one of its characters over the warning limit."""
    enforced = fold(
        build_timeline(select_speed_events(activity, "account_id"), ["character_id"]),
        build_enforcement_rule(limits),
    ).rows
    over_limit = enforced.where(f"alerts_in_hour > {int(limits.warnings)}")
    ban_events = first_per_key(
        over_limit.select("account_id", "character_id", *EVENT_ORDER),
        ["account_id"],
        EVENT_ORDER,
    )
    return ban_events.join(accounts, "account_id").selectExpr(
        "account_id",
        "character_id",
        "event_id",
        "ts AS banned_at",
        "account_state AS previous_state",
    )


def refused_logins(activity: DataFrame, bans: DataFrame) -> DataFrame:
    """Return the logins that occurred after the account was banned."""
    logins = select_distinct_events(
        activity, "kind = 'login'", "ts", "account_id", "character_id", "server_id"
    )
    ban_cutoffs = bans.selectExpr(
        "account_id", "struct(banned_at AS ts, event_id) AS ban"
    )
    return (
        skew_join(logins, ban_cutoffs, ["account_id"])
        .where("struct(ts, event_id) > ban")
        .drop("ban")
    )


def with_rejected_login_counts(
    bans: DataFrame, rejected_logins: DataFrame
) -> DataFrame:
    counts = aggregate_by(rejected_logins, ["account_id"], refused_logins="count(*)")
    return derive(
        bans.join(counts, "account_id", "left"),
        refused_logins="coalesce(refused_logins, 0)",
    )


def with_bans(accounts: DataFrame, bans: DataFrame) -> DataFrame:
    """Return the account table with ``account_state`` updated for banned accounts."""
    joined = accounts.join(
        bans.selectExpr("account_id", "'banned' AS new_state"), "account_id", "left"
    )
    return derive(joined, account_state="coalesce(new_state, account_state)").select(
        *accounts.columns
    )


def find_bot_rows(
    accounts: DataFrame, characters: DataFrame, items: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``account_id`` for each bot account and every row it owns."""
    bots = accounts.where("is_bot").select("account_id")
    bot_characters = characters.select("character_id", "account_id").join(
        bots, "account_id", "left_semi"
    )
    vault_items = items.where("character_id IS NULL").join(
        bots, "account_id", "left_semi"
    )
    inventory_items = items.select("item_id", "character_id").join(
        bot_characters, "character_id"
    )

    def select_row_refs(df: DataFrame, table_name: str, id_column: str) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS table_name", f"{id_column} AS row_id", "account_id"
        )

    return (
        select_row_refs(bots, "player_accounts", "account_id")
        .union(select_row_refs(bot_characters, "player_characters", "character_id"))
        .union(select_row_refs(vault_items, "stored_items", "item_id"))
        .union(select_row_refs(inventory_items, "stored_items", "item_id"))
        .union(
            select_row_refs(
                grants.join(bots, "account_id", "left_semi"), "coin_grants", "grant_id"
            )
        )
    )


def exclude_rows(df: DataFrame, table_name: str, exclusions: DataFrame) -> DataFrame:
    """Remove the rows that ``find_bot_rows`` lists for this table, using an anti join on its first column."""
    excluded_ids = (
        exclusions.where(exclusions.table_name == table_name)
        .select("row_id")
        .toDF(df.columns[0])
    )
    return df.join(excluded_ids, df.columns[0], "left_anti")
