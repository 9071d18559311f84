"""Jobs for factions, guilds, friends, and admin listings and searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from realmlake.operators import directory, friends, guilds, messages, prices, ranking
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.sizes import spread
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table, read_tables
from realmlake.sources.text_files import server_files


def faction_ranking(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tiers: Sequence[ranking.RankTier] = ranking.RANK_TIERS,
) -> DataFrame:
    """Compute each faction member's leaderboard position and rank tier.

    Publishes the full ``ranking`` as one version, and upserts position and rank into ``standings``, deleting the rows
    of former members.
    """
    out = JobOutput(spark, output)
    leaderboard = out.publish(
        "ranking",
        ranking.build_faction_leaderboard(
            read_table(spark, tables, "player_characters"), tiers
        ),
    )
    standings = out.table("standings", key=["character_id"])
    existing = standings.read()
    former_members = (
        None
        if existing is None
        else existing.join(leaderboard, "character_id", "left_anti")
    )
    standings.upsert(
        leaderboard.select("character_id", "faction", "place", "faction_rank"),
        deleting=former_members,
    )
    return leaderboard


def guild_rosters(spark: SparkSession, tables: str) -> DataFrame:
    """List the members of every guild in display order."""
    return guilds.build_guild_rosters(
        *read_tables(
            spark,
            tables,
            "guilds",
            "player_characters",
            "player_accounts",
            "game_config",
        )
    )


def alliance_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each guild's member count, alliance and alliance size."""
    return guilds.summarize_alliances(
        *read_tables(spark, tables, "guilds", "player_characters")
    )


def rival_guild_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """List the pairs of guilds that are at war, either directly or through their alliances."""
    return guilds.expand_rival_pairs(read_table(spark, tables, "guilds"))


def alliance_wealth(spark: SparkSession, tables: str) -> DataFrame:
    """Rank alliances by their members' total money and inventory value."""
    valuations = prices.value_storages(
        *read_tables(spark, tables, "stored_items", "game_config")
    )
    return guilds.rank_alliances_by_wealth(
        *read_tables(spark, tables, "guilds", "player_characters"), valuations
    )


def friend_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Build every character's messenger list of friends and pending requests."""
    return friends.build_friend_lists(
        *read_tables(spark, tables, "friend_links", "player_characters")
    )


def friend_circles(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return friends.find_friend_components(
        *read_tables(spark, tables, "friend_links", "player_characters")
    )


def online_list(spark: SparkSession, tables: str, page_size: int = 20) -> DataFrame:
    """Assign row and page numbers to all online characters, sorting party members first."""
    return directory.paginate_online_characters(
        *read_tables(spark, tables, "player_characters", "player_accounts"), page_size
    )


def online_page(
    spark: SparkSession, tables: str, skip: int = 0, count: int = 20
) -> DataFrame:
    """Return one page of the online list."""
    online = directory.get_online_characters(
        *read_tables(spark, tables, "player_characters", "player_accounts")
    )
    return directory.paginate(online, directory.ONLINE_ORDER, skip, count).orderBy(
        "list_no"
    )


def server_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report player count and load per server and in total. Writes ``status`` (JSON Lines) and ``online_names``."""
    out = JobOutput(spark, output)
    characters, config = read_tables(spark, tables, "player_characters", "game_config")
    load = directory.compute_server_load(characters, config)
    status_dir = out.next_folder("status")
    with status_dir.staged() as staging:
        run_concurrently(
            spark,
            [
                lambda: load.write.mode("append").json(
                    staging.path, ignoreNullFields=False
                ),
                lambda: out.publish(
                    "online_names", directory.online_names(characters, config)
                ),
            ],
        )
    return spark.read.schema(load.schema).json(status_dir.path)


def name_search(
    spark: SparkSession, tables: str, terms: Sequence[str] = ("ka", "ÖR", "_")
) -> DataFrame:
    """Search accounts by login or character name, and guilds by guild name, using substring matching."""
    return directory.search_names(
        *read_tables(spark, tables, "player_accounts", "player_characters", "guilds"),
        terms
    )


def receiver_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve whisper recipients to their accounts, with counts of pending grants and inventory items."""
    whisper_counts = directory.count_whispers_by_recipient(
        read_table(spark, tables, "activity_log")
    )
    lookup_tables = read_tables(
        spark,
        tables,
        "player_characters",
        "player_accounts",
        "coin_grants",
        "stored_items",
    )
    return directory.resolve_recipients(whisper_counts, *lookup_tables)


def guild_master_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """List the distinct accounts that own at least one guild master."""
    accounts, characters = read_tables(
        spark, tables, "player_accounts", "player_characters"
    )
    owners = directory.filter_parents_by_child(
        accounts,
        characters,
        "account_id",
        "guild_id IS NOT NULL AND guild_role = 'master'",
    )
    return owners.select("account_id", "login_name", "account_state")


def chat_classification(spark: SparkSession, tables: str) -> DataFrame:
    """Classify chat messages by channel and flag those blocked by a chat ban."""
    return messages.classify_chat(
        *read_tables(spark, tables, "activity_log", "player_accounts")
    )


def server_log_search(
    spark: SparkSession, tables: str, term: str = "timeout", logs: str | None = None
) -> DataFrame:
    """Search the server logs, read from the table or the ``logs`` directory, and tag each match with its severity."""
    return messages.search_logs(spread(server_files(spark, tables, "logs", logs)), term)
