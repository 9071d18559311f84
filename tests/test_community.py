import pytest

from realmlake.jobs import community
from realmlake.operators import directory, guilds, messages, ranking
from realmlake.operators.ranking import RankTier
from realmlake.sources.results import read_result
from tests.support import assert_rows, at, collect_column, make_event


def test_assigns_ranks_at_tier_boundaries(spark):
    cases = [
        (-5, 1, 14, 505),
        (499, 1, 14, 1),
        (500, 1, 13, 1000),
        (5999, 1, 11, 1),
        (9999, 1, 10, 1),
        (10000, 301, 9, 0),
        (10000, 300, 8, 0),
        (10000, 6, 3, 0),
        (10000, 2, 2, 0),
        (10000, 1, 1, 0),
    ]
    assert_rows(
        ranking.with_rank(
            spark.createDataFrame(
                [case[:2] for case in cases], "contribution int, place int"
            )
        ),
        cases,
    )


def test_leaderboard_ranks_per_faction_and_breaks_ties_by_earliest_join_time(frame):
    members = [
        {"faction": 1, "contribution": 600, "joined_at": at(5)},
        {"faction": 1, "contribution": 600, "joined_at": at(1)},
        {"faction": 1, "contribution": 600},
        {"faction": 1, "contribution": -(2**31)},
        {"faction": 2},
        {"faction": 0, "contribution": 900},
    ]
    assert collect_column(
        ranking.build_faction_leaderboard(frame("player_characters", members)),
        "place",
        "character_id",
    ) == [3, 2, 1, 4, 1]


def test_ranking_rerun_overwrites_standings_and_drops_former_members(
    spark, folder, tmp_path
):
    tiers = [RankTier(1, 0, max_place=1), RankTier(2, 0)]
    community.faction_ranking(
        spark,
        folder(player_characters=[{"faction": 1}, {"faction": 1}]),
        str(tmp_path),
        tiers,
    )
    community.faction_ranking(
        spark,
        folder(player_characters=[{"faction": 0}, {"faction": 1}]),
        str(tmp_path),
        tiers,
    )
    assert_rows(read_result(spark, f"{tmp_path}/standings"), [(2, 1, 1, 1)])
    assert read_result(spark, f"{tmp_path}/ranking").count() == 1


def test_hostility_expands_to_both_alliances_but_is_not_transitive(frame):
    rows = [
        {"hostile_id": 3},
        {"alliance_id": 1, "hostile_id": 1},
        {"hostile_id": 1},
        {"hostile_id": 3},
        {"hostile_id": 99},
    ]
    assert_rows(
        guilds.expand_rival_pairs(frame("guilds", rows)),
        [(1, 3, True), (2, 3, False), (3, 4, True)],
    )


def test_online_page_returns_slice_of_online_list(spark, tiny_tables):
    online_ids = collect_column(
        community.online_list(spark, tiny_tables), "character_id", "list_no"
    )
    assert (
        collect_column(
            community.online_page(spark, tiny_tables, skip=3, count=4),
            "character_id",
            "list_no",
        )
        == online_ids[3:7]
    )
    assert community.online_page(spark, tiny_tables, skip=len(online_ids)).count() == 0
    with pytest.raises(ValueError, match="negative"):
        community.online_page(spark, tiny_tables, skip=-1)


def test_lookup_with_duplicate_keys_returns_each_entity_once(spark, frame):
    keys_df = spark.createDataFrame(
        [("ann",), ("ann",), (None,), ("nobody",)], "login_name string"
    )
    accounts_df = frame(
        "player_accounts", [{"login_name": "ann"}, {"login_name": "Ann"}]
    )
    assert_rows(
        directory.lookup(accounts_df, keys_df, "login_name"), [(1,)], "account_id"
    )


def test_search_terms_are_literal(spark, folder):
    input_dir = folder(
        guilds=[{"guild_name": name} for name in ("100%", "O'Neil", "plain")]
    )
    assert_rows(
        community.name_search(spark, input_dir, ["%", "o'n", "%"]),
        [("%", 1), ("o'n", 2)],
        "term",
        "entity_id",
    )


def test_chat_ban_ends_at_expiry_and_exempts_notices(frame):
    # The chat messages are synthetic test data.
    events = [
        make_event("chat", 0, detail=text)
        for text in ("@@all", "@guild", "!news", " ~late", "")
    ]
    events += [
        make_event("chat", 0, detail="/wave", to_name=""),
        make_event("chat", 10, detail="~party"),
    ]
    chat_df = messages.classify_chat(
        frame("activity_log", events),
        frame("player_accounts", [{"chat_ban_until": at(10)}]),
    )
    assert collect_column(chat_df, "channel") == [
        "alliance",
        "guild",
        "notice",
        "normal",
        "normal",
        "whisper",
        "party",
    ]
    assert collect_column(chat_df, "blocked") == [
        True,
        True,
        False,
        True,
        True,
        True,
        False,
    ]


def test_log_search_reads_files_from_directory(spark, folder, tmp_path):
    # The log lines are synthetic test data.
    (tmp_path / "server 1").mkdir()
    (tmp_path / "server 1" / "a.log").write_bytes(
        b"[Debug] [ERROR] Disk.*\r\n\r\n  at disk.* \n[Warning] diskette\n"
    )
    matches_df = community.server_log_search(
        spark, folder(), term="DISK.*", logs=str(tmp_path)
    )
    path = "logs/server 1/a.log"
    assert_rows(
        matches_df,
        [
            (path, 1, "error", "[Debug] [ERROR] Disk.*"),
            (path, 3, "other", "  at disk.* "),
        ],
    )
