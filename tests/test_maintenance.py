import pytest

from realmlake.jobs import activity_streams, maintenance
from realmlake.operators.anticheat import SpeedLimits
from realmlake.sources.results import read_result
from realmlake.sources.tables import read_table
from tests.support import assert_rows, at, collect_column, make_event


def make_attack_bursts(seconds, **overrides):
    """Build a burst of six attacks at each time offset. The sixth attack exceeds the speed limit."""
    return [
        make_event("attack", second, attack={"speed": 0}, **overrides)
        for second in seconds
        for _ in range(6)
    ]


def test_fourth_alert_for_a_character_bans_its_account(spark, folder, tmp_path):
    rows = [
        make_event("login", 30),
        *make_attack_bursts([0, 10, 20, 30, 40]),
        make_event("login", 30, character_id=9),
        make_event("login", 99),
    ]
    rows += make_attack_bursts(
        [0, 10, 20], account_id=2, character_id=2
    ) + make_attack_bursts([30], account_id=2, character_id=3)
    tables = folder(
        activity_log=[*rows, make_event("login", 99, event_id=33)],
        player_accounts=[{}, {}],
    )
    for _ in range(2):
        assert_rows(
            maintenance.cheater_account_bans(spark, tables, str(tmp_path)),
            [(1, 1, 25, at(30), "normal", 2)],
        )
    assert collect_column(
        read_result(spark, f"{tmp_path}/accounts"), "account_state", "account_id"
    ) == ["banned", "normal"]
    assert_rows(
        read_result(spark, f"{tmp_path}/refused_logins"), [(32,), (33,)], "event_id"
    )


def test_enforcement_stream_can_ban_instead_of_disconnect(spark, folder):
    tables = folder(activity_log=make_attack_bursts([0, 10]))
    limits = SpeedLimits(warnings=1, ban=True)
    alerts_df = activity_streams.speed_hack_enforcement_stream(
        spark, tables, limits=limits
    )
    assert collect_column(alerts_df, "measure") == ["warn", "ban"]


def test_purge_cascades_only_to_bot_owned_rows(spark, folder, tmp_path, monkeypatch):
    owners = [(1, 2), (2, 1), (None, 1), (9, 1), (None, None)]
    tables = folder(
        player_accounts=[{"is_bot": True}, {}],
        player_characters=[{"account_id": 1}, {"account_id": 2}, {}],
        stored_items=[
            {"character_id": character, "account_id": account}
            for character, account in owners
        ],
        coin_grants=[{"account_id": 2}, {"account_id": 1}],
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(maintenance, "write_tables", lambda *_: 1 / 0)
        maintenance.bot_account_purge(spark, tables, str(tmp_path))
    deleted_ids = {
        "player_accounts": [1],
        "player_characters": [1],
        "stored_items": [1, 3],
        "coin_grants": [2],
    }
    deleted_df = maintenance.bot_account_purge(spark, tables, str(tmp_path))
    assert_rows(
        deleted_df,
        [
            (table, row_id, 1)
            for table, row_ids in deleted_ids.items()
            for row_id in row_ids
        ],
    )
    purged_path = f"{tmp_path}/database/version=0"
    assert [read_table(spark, purged_path, name).count() for name in deleted_ids] == [
        1,
        2,
        3,
        1,
    ]
    assert maintenance.bot_account_purge(spark, purged_path).isEmpty()


def test_reinstalling_older_version_updates_only_the_timestamp(spark, folder):
    updates = [
        ("a", 10, 0),
        ("a", 9, 5),
        ("a", 11, None),
        ("A", None, 1),
        (None, 3, 1),
        ("b", 1, None),
    ]
    rows = [
        {
            "update_key": k,
            "update_version": v,
            "installed_at": None if s is None else at(s),
        }
        for k, v, s in updates
    ]
    result_df = maintenance.installed_update_versions(
        spark, folder(config_updates=[*rows, {**rows[1], "install_id": 2}])
    )
    assert_rows(
        result_df, [(1, "a", 10, at(5)), (1, "A", 1, at(1)), (2, "a", 9, at(5))]
    )
