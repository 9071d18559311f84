"""Castle sieges: side assignment, participation time and tax revenue."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.numbers import clamp, percent_of
from realmlake.functions.times import SECOND, micros_between
from realmlake.operators.guilds import ALLIANCE_ID_SQL
from realmlake.plans.groups import first_per_key, top_n_per_key
from realmlake.plans.joins import salted_join
from realmlake.plans.ordered import descending, last_non_null, lag, running_sum
from realmlake.sources.activity import select_timestamped_events, build_timeline

POINTS_PER_MARK = 5
MAX_TAX_PERCENT = 3
MAX_HUNTING_FEE = 300_000


def select_contenders(
    guilds: DataFrame, characters: DataFrame, max_attackers: int = 3
) -> DataFrame:
    """Assign guilds to siege sides per castle: the owner's alliance defends as side 0, the top challengers attack.

    A registered guild needs marks and members to qualify, and is scored on both plus its master's level. Each
    alliance gets at most one side, which its other guilds join with score 0.
    """
    guilds_with_alliance = derive(guilds, alliance=ALLIANCE_ID_SQL)
    registered = guilds_with_alliance.where("castle_id IS NOT NULL")
    owners = first_per_key(
        registered.where("owns_castle").select("castle_id", "alliance", "guild_id"),
        ["castle_id"],
        ["guild_id"],
    )
    total_level = "bigint(coalesce(char_level, 0)) + coalesce(master_level, 0)"
    guild_strengths = aggregate_by(
        characters.where("guild_id IS NOT NULL"),
        ["guild_id"],
        strength=f"count(*) + coalesce(min_by({total_level}, character_id) FILTER (WHERE guild_role = 'master'), 0) div 4",
    )
    candidates = (
        registered.where("marks > 0")
        .join(guild_strengths, "guild_id")
        .selectExpr(
            "castle_id",
            "alliance",
            "guild_id",
            "registration_order",
            f"{POINTS_PER_MARK}L * marks + strength AS score",
        )
    )
    order_by = [
        descending("score"),
        "registration_order IS NULL",
        "registration_order",
        "guild_id",
    ]
    alliance_keys = ["castle_id", "alliance"]
    challengers = first_per_key(candidates, alliance_keys, order_by).join(
        owners, alliance_keys, "left_anti"
    )
    leaders = (
        top_n_per_key(challengers, ["castle_id"], order_by, max_attackers, "side")
        .drop("registration_order")
        .unionByName(derive(owners, score="0L", side="0"))
        .withColumnRenamed("guild_id", "leader_id")
    )
    return salted_join(
        leaders, guilds_with_alliance.select("alliance", "guild_id"), ["alliance"]
    ).selectExpr(
        "castle_id",
        "guild_id",
        "side",
        "if(guild_id = leader_id, score, 0) AS score",
        "guild_id = leader_id AS leads",
    )


def compute_participation_time(
    activity: DataFrame, min_seconds: float = 60
) -> DataFrame:
    """Compute participation time per siege and character by summing the intervals that follow active updates."""
    keys = ["group_id", "character_id"]
    updates = select_timestamped_events(
        activity, "kind = 'siege' AND group_id IS NOT NULL", *keys, "active"
    )
    with_previous = (
        build_timeline(updates, keys).scan(before=lag("struct(ts, active)")).rows
    )
    active_seconds = (
        f"sum(if(before.active, {micros_between('before.ts', 'ts')}, 0)) / {SECOND}D"
    )
    totals = aggregate_by(
        with_previous, keys, updates="count(*)", seconds=active_seconds
    )
    return derive(totals, rewarded=f"seconds >= {float(min_seconds)}D")


def compute_tax_revenue(activity: DataFrame, guilds: DataFrame) -> DataFrame:
    """Compute tax revenue per castle and ownership period, using the rates in effect at each purchase.

    The owner's alliance is exempt, and a castle without an owner charges nothing.
    """
    events = select_timestamped_events(
        activity,
        """kind IN ('castle', 'purchase') AND castle_id IS NOT NULL
            AND (kind = 'castle' OR amount >= 0 AND detail IN ('store', 'craft', 'hunt'))""",
        "castle_id",
        "kind = 'purchase' AS bought",
        "guild_id",
        "amount",
        "detail",
        "tax",
    )
    ownership_timeline = (
        build_timeline(events, ["castle_id"])
        .scan(
            rule=last_non_null(
                "if(bought, NULL, struct(guild_id AS owner_id, tax))", here=False
            )
        )
        .derive(
            crowned="NOT bought AND guild_id IS NOT NULL AND NOT guild_id <=> rule.owner_id"
        )
        .where("crowned OR bought AND rule.owner_id IS NOT NULL")
        .scan(reign_no=running_sum("int(crowned)"))
    )
    tax_percent = clamp(
        "coalesce(if(detail = 'store', rule.tax.store, rule.tax.craft), 0)",
        0,
        MAX_TAX_PERCENT,
    )
    hunting_fee = clamp("coalesce(rule.tax.hunt, 0)", 0, MAX_HUNTING_FEE)
    events_with_tax = derive(
        ownership_timeline.rows.join(
            guilds.select("guild_id", "alliance_id"), "guild_id", "left"
        ),
        reign_no="int(reign_no)",
        exempt="bought AND (guild_id <=> rule.owner_id OR alliance_id <=> rule.owner_id)",
        due=f"if(detail = 'hunt', {hunting_fee}, {percent_of('amount', tax_percent)})",
    )
    return aggregate_by(
        events_with_tax,
        ["castle_id", "reign_no"],
        owner_id="max(guild_id) FILTER (WHERE crowned)",
        started_at="max(ts) FILTER (WHERE crowned)",
        purchases="count_if(bought)",
        exempt_purchases="count_if(exempt)",
        revenue="sum(if(bought AND NOT exempt, due, 0))",
    )
