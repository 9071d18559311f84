"""The friend graph: friend lists, connected components, and link event replay."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.plans.components import connected_components
from realmlake.plans.folds import StateMachine
from realmlake.plans.groups import first_per_key, last_per_key
from realmlake.plans.joins import skew_join
from realmlake.plans.lookups import semi_join
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.sources.activity import EVENT_ORDER, select_timestamped_events

PAIR_KEY = ("low_id", "high_id")
LINK_KEY = ("character_id", "friend_id")

# Bit flags for the state of a directed link; 0 means that there is no link.
_EXISTS, _ACCEPTED, _OPEN = 1, 2, 4


def build_friend_lists(links: DataFrame, characters: DataFrame) -> DataFrame:
    """Build each character's friend list from its outgoing links and pending incoming requests.

    The server is shown only for accepted, visible friends, so an invisible friend appears offline.
    """
    owners = characters.selectExpr("character_id", "char_name AS own_name")
    friends = characters.selectExpr(
        "character_id AS friend_id",
        "char_name AS friend_name",
        "if(invisible, NULL, server_key) AS shown_server",
    )
    entries_sql = """stack(2,
        true, character_id, 'friend', friend_id, own_name, friend_name, accepted, if(accepted, shown_server, NULL),
        request_open, friend_id, 'request', character_id, friend_name, own_name, accepted, NULL
    ) AS (shown, owner_id, entry, other_id, owner_name, other_name, accepted, other_server)"""
    return (
        links.join(owners, "character_id")
        .join(friends, "friend_id")
        .selectExpr(entries_sql)
        .where("shown")
        .drop("shown")
    )


def find_friend_components(links: DataFrame, characters: DataFrame) -> DataFrame:
    """Assign each character to a connected component of accepted links, identified by its smallest character id."""
    character_ids = characters.select("character_id")
    edges = materialize_as_parquet(
        links.where("accepted AND character_id != friend_id")
        .join(character_ids, "character_id", "left_semi")
        .join(character_ids.toDF("friend_id"), "friend_id", "left_semi")
        .selectExpr(
            "least(character_id, friend_id) AS a",
            "greatest(character_id, friend_id) AS b",
        )
        .distinct()
    )
    degrees = aggregate_by(
        edges.selectExpr("explode(array(a, b)) AS node"), ["node"], friends="count(*)"
    )
    labelled_nodes = materialize_as_parquet(
        connected_components(edges).join(degrees, "node")
    )
    components = aggregate_by(
        labelled_nodes, ["component"], circle_id="min(node)", circle_size="count(*)"
    )
    members = skew_join(labelled_nodes, components, ["component"]).withColumnRenamed(
        "node", "character_id"
    )
    return character_ids.join(members, "character_id", "left").selectExpr(
        "character_id",
        "coalesce(circle_id, character_id) AS circle_id",
        "coalesce(circle_size, 1) AS circle_size",
        "coalesce(friends, 0) AS friends",
    )


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Deduplicate links by ordered pair, keeping the oldest."""
    return first_per_key(links, LINK_KEY, ["link_id"]).drop("link_id")


def select_link_events(activity: DataFrame) -> DataFrame:
    """Select friend events, keyed by unordered character pair."""
    return select_timestamped_events(
        activity,
        "kind = 'friend' AND target_id != character_id AND detail IN ('request', 'accept', 'refuse', 'delete')",
        "least(character_id, target_id) AS low_id",
        "greatest(character_id, target_id) AS high_id",
        "character_id < target_id AS by_low",
        "detail AS action",
    )


def with_stored_links(events: DataFrame, links: DataFrame) -> DataFrame:
    """Join each pair's two stored links to ``select_link_events`` output as the initial state for replay."""
    keyed_links = derive(
        links,
        low_id="least(character_id, friend_id)",
        high_id="greatest(character_id, friend_id)",
    )
    flags_sql = (
        f"{_EXISTS} + if(accepted, {_ACCEPTED}, 0) + if(request_open, {_OPEN}, 0)"
    )
    initial_states = aggregate_by(
        semi_join(keyed_links, events, PAIR_KEY),
        PAIR_KEY,
        stored_up=f"max({flags_sql}) FILTER (WHERE character_id = low_id)",
        stored_down=f"max({flags_sql}) FILTER (WHERE character_id = high_id)",
    )
    return skew_join(events, initial_states, PAIR_KEY, "left").fillna(
        0, ["stored_up", "stored_down"]
    )


def _apply_link_event(links, action, by_low, stored_up, stored_down):
    low_to_high, high_to_low = links or (stored_up, stored_down)
    outgoing, incoming = (
        (low_to_high, high_to_low) if by_low else (high_to_low, low_to_high)
    )
    if action == "request":
        outgoing = outgoing or _EXISTS | _OPEN
    elif action == "accept" and incoming:
        outgoing = incoming = _EXISTS | _ACCEPTED
    elif action == "refuse" and incoming:
        incoming = _EXISTS
    elif action == "delete":
        outgoing = incoming = 0
    links = (outgoing, incoming) if by_low else (incoming, outgoing)
    return links, links


# Per pair: a request creates a link if missing, accept and refuse require an incoming link, and delete removes both.
LINK_RULE = StateMachine(
    _apply_link_event,
    ["action", "by_low", "stored_up", "stored_down"],
    "up int, down int",
)


def get_final_links(replayed: DataFrame) -> DataFrame:
    """Return both directions of each pair after its last ``LINK_RULE`` event; ``linked`` is false if no link exists."""
    final_states = last_per_key(
        replayed.select(*PAIR_KEY, *EVENT_ORDER, "up", "down"), PAIR_KEY, EVENT_ORDER
    )
    directed_links = final_states.selectExpr(
        "stack(2, low_id, high_id, up, high_id, low_id, down) AS (character_id, friend_id, flags)"
    )
    return directed_links.selectExpr(
        "character_id",
        "friend_id",
        f"(flags & {_ACCEPTED}) != 0 AS accepted",
        f"(flags & {_OPEN}) != 0 AS request_open",
        "flags != 0 AS linked",
    )
