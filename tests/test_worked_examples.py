"""Hand-computed test cases covering boundaries, ties and nulls for jobs that also have reference SQL."""

import hashlib
import json

from realmlake.jobs import (
    activity_streams,
    bus_streams,
    community,
    contests,
    economy,
    progress,
    world,
)
from realmlake.jobs.translations import config_search
from realmlake.sources.results import read_result
from tests.support import assert_rows, at, collect_column, definition, make_event

DROP_CATALOG = [
    definition("drop", "sure", chance=1.0),
    definition("drop", "half", chance=0.5, min_level=10, max_level=10),
    definition("drop", "often", chance=0.75),
    definition("drop", "high", chance=0.5, min_level=11),
    definition("drop", "broken"),
    definition(
        "monster",
        "wolf",
        monster_level=10,
        max_drops=3,
        drop_groups=["sure", "often", "broken"],
    ),
    definition("monster", "gate", destructible=True, drop_groups=["often"]),
    definition(
        "map",
        "wood",
        monsters=["wolf", "wolf", "gate", "gone"],
        drop_groups=["half", "high", "often"],
    ),
]


def make_walk_event(character_id, x, y, seconds=0, **overrides):
    return make_event(
        "walk",
        seconds,
        **{"character_id": character_id, "map_key": "m", "x": x, "y": y, **overrides},
    )


def message(topic, seconds=0, **payload):
    return {"topic": topic, "received_at": at(seconds), "payload": json.dumps(payload)}


def make_metric_message(seconds, value, name="PathMs"):
    return message(
        "metric",
        Name=name,
        ServerId=1,
        TimestampUtc=at(seconds).isoformat(),
        Value=value,
    )


def make_equipped_item(item_key, slot=0, **overrides):
    return {"character_id": 1, "item_key": item_key, "slot": slot, **overrides}


def test_guild_roster_order_and_master_accounts(spark, folder):
    members = [
        ("b", "member"),
        ("B", "member"),
        ("a", None),
        ("z", "master"),
        ("y", "master"),
    ]
    tables = folder(
        guilds=[{}],
        player_accounts=[{"login_name": "ann"}, {}],
        player_characters=[
            {"char_name": name, "guild_role": role, "guild_id": 1, "account_id": 1}
            for name, role in members
        ]
        + [{"guild_role": "master", "account_id": 2}],
        game_config=[definition("class", "class", caption="Elf||de=Elfe")],
    )
    expected = [
        (character_id, roster_no, "ann", "Elf", 0)
        for roster_no, character_id in enumerate((5, 4, 1, 2, 3), 1)
    ]
    columns = ("character_id", "roster_no", "login_name", "class_name", "char_level")
    assert_rows(community.guild_rosters(spark, tables), expected, *columns)
    assert_rows(community.guild_master_accounts(spark, tables), [(1, "ann", "normal")])


def test_alliance_summary_and_wealth_ranking(spark, folder):
    tables = folder(
        guilds=[{"guild_name": "lead"}, {"alliance_id": 1}, {}, {"alliance_id": 9}],
        player_characters=[
            {"guild_id": 1, "money": 100},
            {"guild_id": 2},
            {"guild_id": 3, "money": 200},
        ],
        stored_items=[
            {"character_id": 2, "item_key": "gem"},
            {"account_id": 2, "item_key": "gem"},
        ],
        game_config=[definition("item", "gem", fixed_price=300)],
    )
    expected_summary = [
        (1, 1, 1, "lead", 2, 2),
        (2, 1, 1, "lead", 2, 2),
        (3, 1, None, None, None, None),
        (4, 0, 9, None, 1, 0),
    ]
    assert_rows(
        community.alliance_summary(spark, tables).drop("guild_name"), expected_summary
    )
    expected_wealth = [
        (1, 1, 2, 2, 100, 100, 1, 0.5),
        (3, 2, 1, 1, 200, 0, 3, 0.5),
        (9, 3, 1, 0, 0, 0, None, 0.0),
    ]
    assert_rows(community.alliance_wealth(spark, tables), expected_wealth)


def test_invisible_friend_appears_offline(spark, folder):
    characters = [
        {"server_key": "s"},
        {"server_key": "s", "invisible": True},
        {"server_key": "s"},
    ]
    links = [
        {},
        {"character_id": 2, "friend_id": 1},
        {"friend_id": 3, "accepted": False, "request_open": True},
    ]
    friends_df = community.friend_lists(
        spark,
        folder(player_characters=characters, friend_links=[*links, {"friend_id": 9}]),
    )
    expected = [
        (1, "friend", 2, None),
        (2, "friend", 1, "s"),
        (1, "friend", 3, None),
        (3, "request", 1, None),
    ]
    assert_rows(friends_df, expected, "owner_id", "entry", "other_id", "other_server")


def test_online_list_pagination_and_server_load(spark, folder, tmp_path):
    characters = [
        ("b", None, "s"),
        ("B", None, "s"),
        ("c", "a", "s"),
        ("d", "Z", "unknown"),
        ("e", "A", None),
    ]
    tables = folder(
        player_accounts=[{}],
        player_characters=[
            {
                "account_id": 1,
                "char_name": name,
                "party_leader": leader,
                "server_key": server,
            }
            for name, leader, server in characters
        ],
        game_config=[
            definition("server", "s", max_players=2),
            definition("server", "idle"),
        ],
    )
    online_df = community.online_list(spark, tables, page_size=3)
    assert_rows(
        online_df,
        [(4, 1, 1), (3, 2, 1), (1, 3, 1), (2, 4, 2)],
        "character_id",
        "list_no",
        "page_no",
    )
    expected_load = [
        (False, "s", 3, 2, 150),
        (False, "idle", 0, 0, None),
        (True, "all", 3, 2, 150),
    ]
    assert_rows(community.server_load(spark, tables, str(tmp_path)), expected_load)
    names_df = read_result(spark, f"{tmp_path}/online_names")
    assert_rows(
        names_df, [("s", "b"), ("s", "B"), ("s", "c")], "server_key", "char_name"
    )


def test_receiver_lookup_matches_exact_name(spark, folder):
    chats = [
        make_event("chat", to_name=name)
        for name in ("Ann", "Ann", "ann", "Orphan", None)
    ]
    tables = folder(
        activity_log=[*chats, {**chats[0], "event_id": 1}],
        player_accounts=[{}],
        player_characters=[
            {"char_name": "Ann", "account_id": 1},
            {"char_name": "Orphan", "account_id": 7},
        ],
        coin_grants=[{}, {"applied_at": at(0)}, {"account_id": 7}],
        stored_items=[{"character_id": 2}],
    )
    expected = [
        ("Ann", 2, 1, 1, "login", 1, 0),
        ("ann", 1, None, None, None, 0, 0),
        ("Orphan", 1, 2, None, None, 0, 1),
    ]
    assert_rows(community.receiver_lookup(spark, tables), expected)


def test_latest_grants_break_ties_by_id(spark, folder):
    grants = [{"created_at": at(1), "applied_at": at(2)}, {}, {}, {"account_id": 9}]
    summary_df = economy.coin_account_summary(
        spark, folder(player_accounts=[{}, {}], coin_grants=grants), count=2
    )
    expected = [(1, 1, 1, False), (1, 2, 3, True), (2, 0, None, None)]
    assert_rows(summary_df, expected, "account_id", "recency", "grant_id", "pending")


def test_shop_catalog_audit_reports_validation_issues(spark, folder):
    valid_product = (1, 0, 1, "axe", 0)
    time_limited_product = (2, 5, 1, "axe", 1)
    invalid_product = (None, -1, None, None, 9)
    config = [
        definition("item", "axe"),
        definition(
            "package",
            "choice",
            1,
            for_sale=True,
            products=[valid_product, time_limited_product],
        ),
        definition(
            "package",
            "bundle",
            1,
            for_sale=True,
            bundle=True,
            price=-1,
            products=[valid_product, valid_product],
        ),
        definition("package", "odd", for_sale=True, products=[invalid_product]),
        definition("package", "empty", for_sale=True),
    ]
    expected = [
        ("choice", True, ["duplicate_package_number", "time_limited:2"]),
        (
            "bundle",
            False,
            [
                "duplicate_package_number",
                "duplicate_price_number:1",
                "negative_bundle_price",
            ],
        ),
        ("odd", False, ["invalid_quantity:0", "missing_item:0", "negative_price:0"]),
        ("empty", False, ["no_products"]),
    ]
    assert_rows(economy.shop_catalog_audit(spark, folder(game_config=config)), expected)


def test_drop_rates_expected_counts_and_weighted_assignment(spark, folder):
    kills = [make_event("kill", config_key="wolf", map_key="wood")] * 8 + [
        make_event("kill", config_key="gone", map_key="wood")
    ]
    tables = folder(game_config=DROP_CATALOG, activity_log=kills)
    expected_rates = [
        ("wood", "wolf", 3, 1, 1.25, 0.0, 3.0),
        ("wood", "gate", 1, 0, 0.75, 0.25, 0.0),
    ]
    assert_rows(economy.drop_rate_report(spark, tables), expected_rates)
    # Two drop slots remain for probabilities that sum to 2, because both the monster and the map list "often".
    expected_counts = [
        ("sure", "monster", 8, 8),
        ("often", "monster", 8, 6),
        ("often", "map", 8, 6),
        ("half", "map", 8, 4),
    ]
    assert_rows(economy.kill_drop_expectation(spark, tables), expected_counts)
    draws = {
        event_id: int(hashlib.sha256(b"42:%d" % event_id).hexdigest()[:8], 16) / 2**32
        for event_id in range(1, 9)
    }
    expected_assignments = [
        (event_id, 1.25, u, "half" if u <= 0.4 else "often")
        for event_id, u in draws.items()
    ]
    assert_rows(economy.weighted_drop_assignment(spark, tables), expected_assignments)


def test_party_experience_is_split_by_level_with_optional_master_rate(spark, folder):
    def make_share_event(character_id, level, **party):
        return make_event(
            "share",
            group_id=1,
            character_id=character_id,
            char_level=level,
            party=party,
        )

    rows = [make_event("kill", group_id=1, amount=amount) for amount in (None, 1000, 5)]
    rows += [
        make_share_event(1, 400, master_level=100),
        make_share_event(2, 100, master_level=100, exp_rate=2.0),
        make_share_event(2, 1),
        make_share_event(3, 0),
    ]
    tables = folder(activity_log=rows)
    assert_rows(
        progress.party_experience_shares(spark, tables),
        [(1, 1, 2, 2100, 1500), (1, 2, 2, 2100, 600)],
    )
    custom_rate_df = progress.party_experience_shares(
        spark, tables, server_rate=3, master_rate=0.5
    )
    assert collect_column(custom_rate_df, "experience", "character_id") == [750, 1800]


def test_quest_is_complete_when_all_requirements_are_met(spark, folder):
    quest = definition(
        "quest",
        "q",
        kills=[("wolf", 3), (None, 1)],
        finds=[("gem", None, 2), ("gem", 1, 1)],
    )
    characters = [
        {"quest_key": "q", "quest_kills": [("wolf", 1), ("wolf", 2)]},
        {"quest_key": "q"},
        {"quest_key": "free"},
    ]
    items = [
        make_equipped_item("gem"),
        make_equipped_item("gem", item_level=1),
        make_equipped_item("gem", character_id=2, item_level=1, durability=9),
    ]
    tables = folder(
        game_config=[quest, definition("quest", "free")],
        player_characters=characters,
        stored_items=items,
    )
    expected = [(1, "q", 3, 0, True), (2, "q", 3, 2, False), (3, "free", 0, 0, True)]
    assert_rows(progress.quest_completion_check(spark, tables), expected)


def test_master_skills_require_level_ten_prerequisites(spark, folder):
    config = [
        definition("class", "class", master=True),
        definition("skill", "plain"),
        definition("skill", "first", tree=1, tier=1, requires=["plain"]),
        definition("skill", "second", tree=1, tier=2, requires=["first"]),
        definition("skill", "third", tree=1, tier=3, requires=["second"]),
        definition("skill", "apart", tree=2, tier=2),
    ]
    character = {
        "skills": [("plain", None), ("first", 3), ("first", 10), ("second", 9)]
    }
    result_df = progress.master_skill_prerequisites(
        spark, folder(game_config=config, player_characters=[character])
    )
    expected = [
        ("first", 10, True, True),
        ("second", 9, True, True),
        ("third", None, False, False),
    ]
    assert_rows(
        result_df, [*expected, ("apart", None, True, False)], *result_df.columns[1:5]
    )


def test_leaderboard_breaks_ties_by_first_place_count(spark, folder):
    results = [(1, 1, 5), (1, 2, 5), (2, 3, 5), (3, 3, 4), (3, 4, None)]
    rows = [
        make_event(
            "finish",
            group_id=group_id,
            character_id=character_id,
            amount=score,
            config_key="m",
            finish={},
        )
        for group_id, character_id, score in results
    ]
    leaderboard_df = contests.match_leaderboard(
        spark, folder(activity_log=rows, player_characters=[{}]), size=2
    )
    assert_rows(
        leaderboard_df, [("m", 1, 3, None, 5, 2, 2, 0), ("m", 2, 1, "name", 5, 1, 1, 0)]
    )


def test_assigns_highest_eligible_bracket_or_falls_back_to_first(spark, folder):
    def make_bracket(key, number, min_level, max_level, **fields):
        return definition(
            "match",
            key,
            match_type="t",
            bracket=number,
            min_level=min_level,
            max_level=max_level,
            **fields,
        )

    config = [
        make_bracket("b", 1, 10, 20),
        make_bracket("a", 1, 10, 20),
        make_bracket("c", 2, 20, 30, special_min=5, special_max=5),
    ]
    config += [
        make_bracket("d", 3, 1, 99, needs_master=True),
        definition("class", "rare", special=True),
    ]
    characters = [{"char_level": level} for level in (10, 20, 31, None)] + [
        {"char_level": 5, "class_key": "rare"}
    ]
    brackets_df = contests.match_brackets(
        spark, folder(game_config=config, player_characters=characters)
    )
    expected = [
        (1, "a", True),
        (2, "c", True),
        (3, "a", False),
        (4, "a", False),
        (5, "c", True),
    ]
    assert_rows(brackets_df, expected, "character_id", "match_key", "fits")


def test_proximity_uses_chebyshev_distance_from_latest_position(spark, folder):
    rows = [
        make_walk_event(1, 99, 99),
        make_walk_event(1, 0, 0),
        make_walk_event(1, None, 5),
        make_walk_event(2, 12, 12),
        make_walk_event(3, 13, 0),
    ]
    rows += [make_walk_event(4, 0, 0, server_id=2), make_walk_event(5, 0, 0, 60)]
    pairs_df = world.proximity_pairs(spark, folder(activity_log=rows))
    assert_rows(
        pairs_df, [(1, 2, 12), (2, 3, 12)], "character_a", "character_b", "distance"
    )


def test_scopes_cover_whole_grid_cells_and_can_be_asymmetric(spark, folder):
    rows = [
        make_walk_event(1, 4, 0),
        make_walk_event(2, 23, 0),
        make_walk_event(1, 4, 0, 600),
        make_walk_event(2, 24, 0, 600),
    ]
    changes_df = world.scope_changes(
        spark, folder(activity_log=[*rows, make_walk_event(3, None, 0)])
    )
    assert_rows(changes_df, [(1, at(0), 2, "enter"), (1, at(600), 2, "leave")])
    positions = [(4, "m"), (23, "m"), (4, None), (4, None)]
    characters = [
        {"server_key": "s", "party_leader": "a", "x": x, "map_key": key}
        for x, key in positions
    ]
    nearby_df = world.nearby_party_members(
        spark, folder(player_characters=[*characters, {"party_leader": "a"}])
    )
    assert_rows(
        nearby_df, [(1, "a", 4, 1), (2, "a", 4, 2), (3, "a", 4, 1), (4, "a", 4, 1)]
    )


def test_cone_targets_include_boundary_points(spark, folder):
    inside_offsets = [(0, 0), (0, -7), (4, -7), (1, 0)]
    outside_offsets = [(5, -7), (0, -8), (0, 1), (2, 0)]
    rows = [
        make_walk_event(character_id, 50 + dx, 50 + dy)
        for character_id, (dx, dy) in enumerate(inside_offsets + outside_offsets, 2)
    ]
    attacks = [
        make_event("attack", map_key="m", x=50, y=50, attack={"rotation": rotation})
        for rotation in (0, None)
    ]
    assert_rows(
        world.cone_targets(spark, folder(activity_log=rows + attacks)),
        inside_offsets,
        "dx",
        "dy",
    )


def test_search_ranks_prefix_then_substring_then_path_matches(spark, folder):
    texts = ["Old iron", "Iron||de=Eisen", "Iron", "Axe", None, "||de=iron"]
    rows = [
        {"owner_key": str(i), "caption": text, "owner_type": "iron" * (i > 2)}
        for i, text in enumerate(texts)
    ]
    matches_df = config_search(spark, folder(captions=rows), queries=[" IRON ", "i"])
    assert_rows(
        matches_df,
        [(1, 2, 20), (2, 3, 20), (3, 1, 55), (4, 4, 100)],
        "place",
        "caption_id",
        "score",
    )


def test_heartbeat_gap_must_exceed_two_minutes(spark, folder):
    rows = [make_event("heartbeat", second) for second in (0, 120, 120)] + [
        make_event("walk", 200),
        make_event("logoff", 240.5),
    ]
    tables = folder(
        activity_log=[
            *rows,
            make_event("heartbeat", 9, connection_id=2),
            make_event("logoff", connection_id=3),
        ]
    )
    gaps_df = activity_streams.heartbeat_gaps_stream(spark, tables, as_of=at(309))
    assert_rows(
        gaps_df, [(3, 1, at(120), 120.5, "logoff"), (6, 2, at(9), 300.0, "nothing")]
    )


def test_invasion_duration_requires_adjacent_end_event_within_one_hour(spark, folder):
    transitions = [
        ("Started", 0),
        ("Started", 0),
        ("Ended", 3600),
        ("Ended", 3601),
        ("Started", 4000),
        ("Ended", 7601),
    ]
    payloads = [
        {"$type": f"Invasion{status}Event", "TimestampUtc": at(second).isoformat()}
        for status, second in transitions
    ]
    messages = [
        message("game_event", ServerId=1, InvasionId="i", InvasionName="n", **payload)
        for payload in payloads
    ]
    tables = folder(
        bus_messages=[
            *messages,
            message("game_event", ServerId=1, InvasionId=None, **payloads[0]),
        ]
    )
    durations_df = bus_streams.invasion_durations_stream(spark, tables)
    assert_rows(
        durations_df, [(1, None), (2, 3600.0), (5, None)], "message_id", "duration_s"
    )


def test_window_start_is_inclusive_and_malformed_messages_are_counted(
    spark, folder, tmp_path
):
    tables = folder(
        bus_messages=[
            make_metric_message(0, -2),
            make_metric_message(299, 5),
            make_metric_message(300, 5),
            make_metric_message(0, "7"),
            {},
        ]
    )
    windows_df = bus_streams.metric_windows_stream(spark, tables, str(tmp_path))
    expected = [(at(60 * minute), 1, -2, -2) for minute in range(-4, 0)] + [
        (at(0), 2, 3, 5),
        (at(300), 1, 5, 5),
    ]
    expected += [(at(60 * minute), 2, 10, 5) for minute in range(1, 5)]
    assert_rows(windows_df, expected, "window_start", "samples", "total", "peak")
    assert_rows(read_result(spark, f"{tmp_path}/unreadable"), [(2, at(0))])


def test_histogram_bucket_upper_bound_is_inclusive(spark, folder):
    messages = [
        make_metric_message(3599, value) for value in (0, 5, 5, 5.5, 10_001, None)
    ]
    messages += [make_metric_message(3600, 1), make_metric_message(0, 1, "x")]
    expected = [
        (at(0), 1, *row)
        for row in [(0, 1, 0, 1), (1, 2, 10, 3), (2, 1, 5.5, 4), (15, 1, 10_001, 5)]
    ]
    histogram_df = bus_streams.duration_histogram_stream(
        spark, folder(bus_messages=messages)
    )
    assert_rows(histogram_df, [*expected, (at(3600), 1, 1, 1, 1, 1)])


def test_config_merge_applies_latest_change_and_quarantines_malformed_messages(
    spark, folder, tmp_path
):
    changes = [
        (5, "Added", "a"),
        (0, "Removed", "a"),
        (0, "Changed", "b"),
        (0, "Removed", "b"),
        (0, "removed", "c"),
    ]
    messages = [
        message("config_change", second, Action=action, Type="item", Id=key)
        for second, action, key in changes
    ]
    tables = folder(
        game_config=[definition("item", key, 7, "Old") for key in "abc"],
        bus_messages=messages,
    )
    merged_df = bus_streams.config_change_merge_stream(spark, tables, str(tmp_path))
    assert_rows(
        merged_df, [("item", "a", None, None, 1), ("item", "c", 7, "Old", None)]
    )
    assert_rows(
        read_result(spark, f"{tmp_path}/quarantine"),
        [(5, at(0), messages[4]["payload"])],
    )
