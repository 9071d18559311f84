"""Search, list and paginate accounts, characters and guilds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, literal, aggregate_by
from realmlake.plans.groups import first_per_key, top_n_per_key
from realmlake.plans.joins import skew_join
from realmlake.plans.ordered import group_and_order, row_number
from realmlake.plans.scratch import checkpoint
from realmlake.sources.activity import select_distinct_events
from realmlake.sources.catalog import definitions, with_definition

# Sort party members first, grouped by party.
ONLINE_ORDER = (
    "party_leader IS NULL",
    "party_leader",
    "upper(login_name)",
    "upper(char_name)",
    "character_id",
)


def lookup(entities: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Semi-join entities to ``keys``, e.g. on name, id or payment reference. Duplicate keys do not duplicate rows."""
    return entities.join(keys, on if isinstance(on, str) else list(on), "left_semi")


def filter_parents_by_child(
    parents: DataFrame, children: DataFrame, on: str, condition: str
) -> DataFrame:
    """Return the parent rows that have at least one child matching ``condition``."""
    return lookup(parents, children.where(condition).select(on).distinct(), on)


def paginate(
    df: DataFrame, order_by: Sequence[str], skip: int, count: int
) -> DataFrame:
    """Return up to ``count`` rows after the first ``skip``, with their overall row number in ``list_no``."""
    if skip < 0 or count < 0:
        raise ValueError("skip and count must not be negative")
    top_rows = top_n_per_key(df, [], order_by, skip + count, "list_no")
    return derive(top_rows.where(f"list_no > {int(skip)}"), list_no="bigint(list_no)")


def get_online_characters(characters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return all online characters, including invisible ones, with their login names."""
    online = characters.where("server_key IS NOT NULL").join(
        accounts.select("account_id", "login_name"), "account_id"
    )
    return online.select("character_id", "party_leader", "login_name", "char_name")


def paginate_online_characters(
    characters: DataFrame, accounts: DataFrame, page_size: int = 20
) -> DataFrame:
    """Assign row and page numbers to all online characters in ``ONLINE_ORDER``."""
    numbered = (
        group_and_order(get_online_characters(characters, accounts), [], ONLINE_ORDER)
        .scan(list_no=row_number())
        .rows
    )
    page_no = f"(list_no - 1) div {int(page_size)} + 1 AS page_no"
    return numbered.selectExpr(
        "character_id", "list_no", page_no, "party_leader", "login_name", "char_name"
    )


def compute_server_load(characters: DataFrame, config: DataFrame) -> DataFrame:
    """Compute the player count and load of each configured server, plus a total row with the key 'all'."""
    player_counts = aggregate_by(
        characters.where("server_key IS NOT NULL"), ["server_key"], players="count(*)"
    )
    servers = definitions(config, "server").join(player_counts, "server_key", "left")
    # A placeholder ensures the total row exists even if no servers are configured.
    total_placeholder = config.sparkSession.sql(
        "SELECT true AS is_total, 'all' AS server_key"
    )
    rollup_rows = servers.selectExpr(
        "stack(2, false, server_key, true, 'all') AS (is_total, server_key)",
        "players",
        "max_players",
    ).unionByName(total_placeholder, allowMissingColumns=True)
    load = aggregate_by(
        rollup_rows,
        ["is_total", "server_key"],
        players="coalesce(sum(players), 0)",
        max_players="coalesce(sum(max_players), 0)",
    )
    return derive(
        load, load_percent="if(max_players > 0, 100 * players div max_players, NULL)"
    )


def online_names(characters: DataFrame, config: DataFrame) -> DataFrame:
    """Return the server key and name of each character counted by ``compute_server_load``."""
    return with_definition(characters, config, "server").select(
        "server_key", "char_name"
    )


def search_names(
    accounts: DataFrame, characters: DataFrame, guilds: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Search accounts by login or character name, and guilds by name, using case-insensitive substring matching.

    Terms are matched literally, and all of them are evaluated in a single pass over each table.
    """

    def match_terms(df: DataFrame, name_column: str) -> DataFrame:
        candidates = derive(
            derive(df, _name=f"lower({name_column})"),
            term=f"explode({literal(dict.fromkeys(terms))})",
        )
        return candidates.where("contains(_name, lower(term))")

    login_hits = match_terms(accounts, "login_name").selectExpr(
        "term", "account_id", "true AS own_name"
    )
    character_hits = match_terms(characters, "char_name").selectExpr(
        "term", "account_id", "false AS own_name"
    )
    account_hits = (
        aggregate_by(
            login_hits.union(character_hits),
            ["term", "account_id"],
            own_name="bool_or(own_name)",
        )
        .join(accounts, "account_id")
        .selectExpr(
            "term",
            "'account' AS entity",
            "account_id AS entity_id",
            "login_name AS entity_name",
            "own_name",
        )
    )
    guild_hits = match_terms(guilds, "guild_name").selectExpr(
        "term", "'guild'", "guild_id", "guild_name", "true"
    )
    hits = checkpoint(account_hits.union(guild_hits))
    return (
        group_and_order(hits, ["term", "entity"], ["entity_name", "entity_id"])
        .scan(hit_no=row_number())
        .rows
    )


def count_whispers_by_recipient(activity: DataFrame) -> DataFrame:
    """Count whispers per recipient name, exactly as typed."""
    whispers = select_distinct_events(
        activity, "kind = 'chat' AND to_name IS NOT NULL", "to_name"
    )
    return aggregate_by(whispers, ["to_name"], whispers="count(*)")


def resolve_recipients(
    names: DataFrame,
    characters: DataFrame,
    accounts: DataFrame,
    grants: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Enrich each ``to_name``, by exact match, with its character, account, and pending grant and carried item counts."""
    pending_grant_counts = aggregate_by(
        grants.where("applied_at IS NULL"), ["account_id"], pending_grants="count(*)"
    )
    item_counts = aggregate_by(items, ["character_id"], carried_items="count(*)")
    account_details = accounts.select("account_id", "login_name").join(
        pending_grant_counts, "account_id", "left"
    )
    matched = lookup(
        characters.selectExpr("char_name AS to_name", "character_id", "account_id"),
        names,
        "to_name",
    )
    matched = first_per_key(matched, ["to_name"], ["character_id"])
    recipients = derive(
        skew_join(matched, account_details, ["account_id"], "left").join(
            item_counts, "character_id", "left"
        ),
        account_id="if(login_name IS NULL, NULL, account_id)",
    )
    return (
        names.join(recipients, "to_name", "left")
        .select(
            *names.columns,
            "character_id",
            "account_id",
            "login_name",
            "pending_grants",
            "carried_items",
        )
        .fillna(0, ["pending_grants", "carried_items"])
    )
