import random

from realmlake.jobs import economy
from realmlake.operators import connections, crafting, drops, ledgers, parties
from realmlake.sources.results import read_result
from tests.models import economy as models
from tests.models.data import INT32_MAX, load
from tests.support import assert_rows, at, collect_column, definition, make_event


def share(group_id, character_id, money, weight, eligible=True):
    party = {"money": money, "weight": weight, "eligible": eligible}
    return make_event(
        "share", group_id=group_id, character_id=character_id, party=party
    )


def test_money_split_leaves_no_remainder(frame):
    int64_max = 2**63 - 1
    cases = [
        (1000, [800, 200], [800, 200]),
        (8, [0, 1], [0, 8]),
        (52, [9, 9, 9], [18, 17, 17]),
        (3, [None, -4], [2, 1]),
    ]
    cases.append((int64_max, [int64_max, int64_max], [2**62, 2**62 - 1]))
    rows = [
        share(g, m, money, weight)
        for g, (money, weights, _) in enumerate(cases)
        for m, weight in enumerate(weights)
    ]
    expected = [
        (g, m, payout, payout)
        for g, (_, _, shares) in enumerate(cases)
        for m, payout in enumerate(shares)
    ]
    assert_rows(parties.split_money(frame("activity_log", rows)), expected)


def test_shares_of_ineligible_members_are_redistributed(frame):
    rows = [
        share(1, 1, 10, 7, eligible=False),
        share(1, 2, 10, 0),
        share(1, 3, 10, 0),
        share(2, 1, 5, 1, eligible=None),
    ]
    assert_rows(
        parties.split_money(frame("activity_log", rows)),
        [(1, 1, 10, 0), (1, 2, 0, 5), (1, 3, 0, 5), (2, 1, 5, 0)],
    )


def test_balance_is_clamped_after_each_grant(frame):
    grants = [
        {"amount": -50},
        {"amount": 7},
        {"amount": 1, "applied_at": at(0)},
        {"coin_type": -1},
    ]
    grants += [{"coin_type": 1, "amount": amount} for amount in (INT32_MAX, 5, -5)]
    balances_df = ledgers.post_grants(
        frame("coin_grants", grants), frame("player_accounts", [{"coins_0": 10}])
    )
    assert_rows(
        balances_df,
        [
            (1, 0, 10, 7, 2, 1, 0),
            (1, 1, 0, INT32_MAX - 5, 3, 1, 0),
            (1, -1, None, None, 0, 0, 1),
        ],
    )


def test_bucketed_grants_for_hot_account_match_reference_model(
    spark, folder, tight_limits
):
    rng = random.Random(4)
    amounts = [
        rng.randint(-9, 9) * rng.choice([1, 1, 1, 2 * 10**8]) for _ in range(300)
    ]
    grants = [{"amount": amount} for amount in amounts] + [{"coin_type": 1}] * 300
    input_dir = folder(player_accounts=[{"coins_0": -3}], coin_grants=grants)
    assert_rows(
        economy.coin_grant_apply(spark, input_dir),
        models.coin_grant_apply(load(input_dir)),
    )


def test_hot_key_ledger_replay_handles_buckets_with_and_without_rejections(
    spark, folder, tight_limits
):
    transactions = [
        make_event("money", amount=-(10**6) if i % 97 == 0 else i % 7 - 2)
        for i in range(400)
    ]
    input_dir = folder(player_characters=[{}], activity_log=transactions)
    assert_rows(
        economy.money_ledger_replay(spark, input_dir),
        models.money_ledger_replay(load(input_dir)),
    )


def test_coin_grant_apply_is_idempotent(spark, folder, tmp_path):
    input_dir = folder(
        player_accounts=[{"coins_0": 10}, {}],
        coin_grants=[{"amount": 5}, {"coin_type": 7}, {"account_id": 9}],
    )
    economy.coin_grant_apply(spark, input_dir, str(tmp_path), applied_at=at(60))
    economy.coin_grant_apply(
        spark, f"{tmp_path}/database/version=0", str(tmp_path), applied_at=at(120)
    )
    output_dir = f"{tmp_path}/database/version=1"
    assert collect_column(
        spark.read.parquet(f"{output_dir}/player_accounts.parquet"),
        "coins_0",
        "account_id",
    ) == [15, 0]
    assert collect_column(
        spark.read.parquet(f"{output_dir}/coin_grants.parquet"),
        "applied_at",
        "grant_id",
    ) == [at(60), None, None]
    assert_rows(
        spark.read.parquet(f"{output_dir}/pending_grants.parquet"),
        [(2,), (3,)],
        "grant_id",
    )


def test_rejected_transactions_are_reported_and_leave_balance_unchanged(
    spark, folder, tmp_path
):
    transactions = [
        make_event("money", amount=amount) for amount in (-11, -10, INT32_MAX, 1)
    ]
    summary_df = economy.money_ledger_replay(
        spark,
        folder(player_characters=[{"money": 10}], activity_log=transactions),
        str(tmp_path),
    )
    assert_rows(summary_df, [(1, 10, INT32_MAX, 2, 1, 1)])
    rejected_df = read_result(spark, f"{tmp_path}/refused_changes")
    assert_rows(
        rejected_df,
        [(1, 10, "overdrawn"), (4, INT32_MAX, "overflowed")],
        "event_id",
        "balance",
        "outcome",
    )


def test_play_time_points_are_not_double_counted(spark, folder, tmp_path):
    events = [
        make_event("state", hours * 3600, config_key="state-world")
        for hours in (0, 1.9, 3)
    ]
    for event_count, balance in ((2, 15), (2, 15), (3, 35)):
        input_dir = folder(
            player_accounts=[{"coins_2": 5}, {}], activity_log=events[:event_count]
        )
        economy.play_time_points(spark, input_dir, str(tmp_path))
        assert collect_column(
            read_result(spark, f"{tmp_path}/accounts"), "coins_2", "account_id"
        ) == [balance, 0]


def test_helper_is_charged_at_session_start_but_not_at_end(frame):
    rows = [
        make_event("helper", 0, connection_id=n, active=True, char_level=1)
        for n in (1, 2, 3)
    ]
    rows += [
        make_event("logoff", 0, connection_id=1),
        make_event("helper", 600, connection_id=2),
    ]
    charges_df = connections.compute_helper_charges(
        frame("activity_log", rows),
        frame("player_characters", []),
        as_of=at(200 * 60 + 1),
    )
    assert collect_column(charges_df, "cost") == [20, 2 * 20, 40 * 20 + 50]


def test_largest_recipe_requirement_is_matched_first(frame):
    any_item = {"max_level": 15, "min_pieces": 1, "max_pieces": 1}
    gems = {"item_keys": ["gem"], "min_pieces": 2, "add_rate": 15}
    config_df = frame(
        "game_config",
        [definition("recipe", "r", base_rate=50, max_rate=70, needs=[any_item, gems])],
    )
    baskets = [
        [("gem", 0, 3), ("axe", 4, 1)],
        [("gem", 0, 9), ("axe", 0, 1)],
        [("gem", 0, 3)],
        [("gem", 0, 2), ("axe", 0, 2)],
    ]
    baskets.append([("gem", 0, 2), ("axe", 0, 1), ("axe", 16, 1)])
    outcomes_df = crafting.match_recipes(
        frame(
            "activity_log",
            [make_event("craft", config_key="r", basket=b) for b in baskets],
        ),
        config_df,
    )
    assert collect_column(outcomes_df, "outcome") == [
        "valid",
        "valid",
        "lacking",
        "too_many",
        "leftover",
    ]
    assert collect_column(outcomes_df, "success_rate") == [65, 70, None, None, None]


def test_jewel_drops_ignore_lower_level_bound_but_respect_upper(frame):
    config = [
        definition("monster", "wolf", monster_level=67),
        definition("map", "vale", monsters=["wolf"], drop_groups=["jewels"]),
        definition(
            "drop", "jewels", item_type="jewel", item_keys=["capped", "uncapped"]
        ),
        definition("item", "capped", drop_level=12, max_drop_level=66),
        definition("item", "uncapped", drop_level=25),
        *(
            definition(
                "item", f"axe{level}", drop_level=level, from_monsters=True, max_level=2
            )
            for level in (55, 56, 68)
        ),
    ]
    expected = [
        ("wolf", "jewels", "uncapped", "map", None),
        ("wolf", "random", "axe56", "random", 2),
    ]
    assert_rows(drops.find_droppable_items(frame("game_config", config)), expected)


def test_play_time_points_accumulate_across_incremental_batches(
    spark, folder, tmp_path
):
    early, late = (
        [make_event("state", 3600 * hour, config_key="state-world") for hour in hours]
        for hours in ((0, 3), (9, 11))
    )
    for batch, balance in ((early, 30), (late, 50), (early, 50), (late, 50)):
        economy.play_time_points(
            spark, folder(player_accounts=[{}], activity_log=batch), str(tmp_path)
        )
        assert collect_column(
            read_result(spark, f"{tmp_path}/accounts"), "coins_2", "account_id"
        ) == [balance]
