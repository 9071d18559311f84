"""Guild rosters, alliances and hostilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake.functions.captions import neutral_text
from realmlake.functions.columns import derive, literal, aggregate_by
from realmlake.plans.joins import salted_join, skew_join
from realmlake.plans.ordered import (
    descending,
    group_aggregate,
    group_and_order,
    row_number,
)
from realmlake.plans.scratch import checkpoint
from realmlake.sources.catalog import with_definition

# Sort order of roles in a roster. Any other role sorts last.
ROLE_ORDER = ("master", "assistant", "battle_master", "member")
# A guild without an alliance falls back to its own id.
ALLIANCE_ID_SQL = "coalesce(alliance_id, guild_id)"


def build_guild_rosters(
    guilds: DataFrame, characters: DataFrame, accounts: DataFrame, config: DataFrame
) -> DataFrame:
    """List each guild's members with class and account, numbered by role and then by case-insensitive name."""
    members = characters.where("guild_id IS NOT NULL").select(
        "character_id",
        "guild_id",
        "guild_role",
        "char_name",
        "account_id",
        "class_key",
        "char_level",
        "master_level",
    )
    role_rank = f"coalesce(nullif(array_position({literal(ROLE_ORDER)}, guild_role), 0), {len(ROLE_ORDER) + 1})"
    numbered = group_and_order(
        members, ["guild_id"], [role_rank, "upper(char_name)", "character_id"]
    ).scan(roster_no=row_number())
    rosters = numbered.join(guilds.select("guild_id", "guild_name")).rows
    return (
        with_definition(
            rosters,
            config,
            "class",
            f"{neutral_text('caption')} AS class_name",
            how="left",
        )
        .join(accounts.select("account_id", "login_name"), "account_id", "left")
        .selectExpr(
            "character_id",
            "guild_id",
            "guild_name",
            "int(roster_no) AS roster_no",
            "guild_role",
            "char_name",
            "login_name",
            "class_name",
            "coalesce(char_level, 0) AS char_level",
            "coalesce(master_level, 0) AS master_level",
        )
    )


def summarize_alliances(guilds: DataFrame, characters: DataFrame) -> DataFrame:
    """Return each guild with its member count, alliance master and alliance size.

    A master's ``alliance_id`` may be null: a guild referenced by others is the master of its own alliance.
    """
    member_counts = aggregate_by(characters, ["guild_id"], members="count(*)")
    masters = guilds.selectExpr(
        "alliance_id AS guild_id", "alliance_id AS followed"
    ).distinct()
    guild_summaries = (
        guilds.join(member_counts, "guild_id", "left")
        .join(masters, "guild_id", "left")
        .selectExpr(
            "guild_id",
            "guild_name",
            "coalesce(members, 0) AS members",
            "coalesce(alliance_id, followed) AS master_id",
        )
    )
    alliances = aggregate_by(
        guild_summaries,
        ["master_id"],
        alliance_guilds="count(*)",
        alliance_members="sum(members)",
    )
    master_names = guilds.selectExpr(
        "guild_id AS master_id", "guild_name AS master_name"
    )
    return skew_join(
        guild_summaries,
        alliances.join(master_names, "master_id", "left"),
        ["master_id"],
        "left",
    ).select(
        "guild_id",
        "guild_name",
        "members",
        "master_id",
        "master_name",
        "alliance_guilds",
        "alliance_members",
    )


def expand_rival_pairs(guilds: DataFrame) -> DataFrame:
    """Expand each declared hostility to all guild pairs across the two alliances, smaller id first.

    Declarations are first deduplicated by alliance pair, so no guild pair is generated twice.
    """
    guild_alliances = guilds.selectExpr(
        "guild_id", "hostile_id", f"{ALLIANCE_ID_SQL} AS side"
    )
    targets = guild_alliances.selectExpr("guild_id AS hostile_id", "side AS other_side")
    alliance_pairs = (
        guild_alliances.join(targets, "hostile_id")
        .where("side != other_side")
        .selectExpr(
            "least(side, other_side) AS side",
            "greatest(side, other_side) AS other_side",
        )
        .distinct()
    )
    other_guilds = guild_alliances.selectExpr(
        "guild_id AS other_id", "hostile_id AS other_hostile_id", "side AS other_side"
    )
    return salted_join(
        salted_join(alliance_pairs, guild_alliances, ["side"]),
        other_guilds,
        ["other_side"],
    ).selectExpr(
        "least(guild_id, other_id) AS guild_a",
        "greatest(guild_id, other_id) AS guild_b",
        "hostile_id <=> other_id OR other_hostile_id <=> guild_id AS declared",
    )


def rank_alliances_by_wealth(
    guilds: DataFrame, characters: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Rank alliances by their members' money plus the sell value of their inventories (see ``value_storages``)."""
    inventories = valuations.where("storage = 'inventory'").selectExpr(
        "owner_id AS character_id", "sell_value"
    )
    members = (
        characters.where("guild_id IS NOT NULL")
        .join(inventories, "character_id", "left")
        .selectExpr(
            "guild_id",
            "character_id",
            "coalesce(money, 0) AS money",
            "coalesce(sell_value, 0) AS item_value",
        )
    )
    guild_totals = aggregate_by(
        members,
        ["guild_id"],
        members="count(*)",
        money="sum(money)",
        item_value="sum(item_value)",
        richest=f"min(struct({descending('money + item_value')} AS wealth, character_id))",
    )
    alliance_totals = aggregate_by(
        guilds.selectExpr("guild_id", f"{ALLIANCE_ID_SQL} AS alliance_id").join(
            guild_totals, "guild_id", "left"
        ),
        ["alliance_id"],
        guild_count="count(*)",
        members="coalesce(sum(members), 0)",
        money="coalesce(sum(money), 0)",
        item_value="coalesce(sum(item_value), 0)",
        richest_id="min(richest).character_id",
    )
    ranked = group_and_order(
        checkpoint(derive(alliance_totals, wealth="money + item_value")),
        [],
        [descending("wealth"), "alliance_id"],
    )
    ranked = ranked.scan(
        place=row_number(),
        total=group_aggregate("sum", "cast(wealth AS decimal(28, 0))"),
    )
    return ranked.rows.select(
        "alliance_id",
        "place",
        *alliance_totals.columns[1:],
        F.expr("try_divide(double(wealth), double(total)) AS wealth_share"),
    )
