"""Test sketch error bounds and model quality on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.ml.clustering import KMeansModel

from realmlake.jobs import estimates
from realmlake.operators import learning
from realmlake.sources.results import read_result
from realmlake.sources.tables import read_tables
from tests.models.data import EMPTY_RECORD, group_by, load, micros_between
from tests.support import assert_rows, at, configured, make_event, records


def test_active_accounts_are_close_to_exact_counts(spark, tables):
    active_accounts = defaultdict(set)
    for event in load(tables).events():
        active_accounts[event.ts.date(), event.server_id].add(event.account_id)
    actual = records(estimates.approx_active_accounts(spark, tables))
    assert len(actual) == len(active_accounts)
    for day, server, daily, weekly in (row.values() for row in actual):
        weekly_accounts = set().union(
            *(
                active_accounts.get((day - timedelta(age), server), ())
                for age in range(7)
            )
        )
        assert abs(daily - len(active_accounts[day, server])) <= max(2, 0.05 * daily)
        assert abs(weekly - len(weekly_accounts)) <= max(2, 0.05 * weekly)


def test_incremental_run_merges_into_stored_sketches(spark, folder, tmp_path):
    def make_logins(day, accounts):
        return [
            make_event("login", day * 86_400, account_id=account)
            for account in accounts
        ]

    estimates.approx_active_accounts(
        spark, folder(activity_log=make_logins(0, [1, 2])), str(tmp_path)
    )
    next_batch = folder(activity_log=make_logins(1, [2, 3]) + make_logins(0, [1, 4]))
    expected = [(at(0).date(), 1, 3, 3), (at(86_400).date(), 1, 2, 4)]
    assert_rows(
        estimates.approx_active_accounts(spark, next_batch, str(tmp_path)), expected
    )


def test_gap_quantiles_are_within_rank_error_bound(spark, tables):
    attacks = (
        e
        for e in load(tables).events("attack")
        if not e.server_run and (e.attack or EMPTY_RECORD).speed is not None
    )
    bands = defaultdict(list)
    for connection_attacks in group_by(attacks, "connection_id").values():
        for previous, event in zip(connection_attacks, connection_attacks[1:]):
            bands[event.attack.speed // 50].append(
                micros_between(previous.ts, event.ts) / 1000
            )
    actual = records(estimates.approx_attack_gap_quantiles(spark, tables))
    assert {row["speed_band"]: row["gaps"] for row in actual} == {
        band: len(gaps) for band, gaps in bands.items()
    }
    for band, count, *quantiles in (row.values() for row in actual):
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            gaps = sorted(bands[band])
            ranks = range(
                bisect_left(gaps, estimate) + 1, bisect_right(gaps, estimate) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, folder):
    counts = Counter({1: 20_000, 2: 1_250, 3: 550}) + Counter(range(10, 40_000))
    result_df = estimates.approx_heavy_characters(
        spark, folder(activity_log=[{"character_id": c} for c in counts.elements()])
    )
    assert_rows(
        result_df,
        [(1, counts.total()), (2, counts.total())],
        "character_id",
        "server_rows",
    )
    assert all(
        abs(row["estimated_rows"] - counts[row["character_id"]])
        <= 0.005 * counts.total()
        for row in records(result_df)
    )


def test_bot_classifier_meets_auc_threshold_on_held_out_accounts(
    spark, sample_tables, tmp_path
):
    scores = records(
        estimates.bot_account_classifier(spark, sample_tables, str(tmp_path))
    )
    data = load(sample_tables)
    counts = Counter(
        e.account_id
        for e in data.events()
        if e.account_id in data.by_id("player_accounts")
    )
    assert {row["account_id"]: row["events"] for row in scores} == {
        account: n for account, n in counts.items() if n >= 20
    }
    bots, humans = (
        np.array([row["bot_score"] for row in scores if row["is_bot"] == label])
        for label in (True, False)
    )
    auc = (np.sign(bots[:, None] - humans).mean() + 1) / 2
    assert auc >= 0.75
    assert (
        abs(read_result(spark, f"{tmp_path}/quality").first().area_under_roc - auc)
        < 0.01
    )


def test_features_ignore_columns_that_leak_the_label(spark, tiny_tables):
    activity_df, accounts_df = read_tables(
        spark, tiny_tables, "activity_log", "player_accounts"
    )
    leak_free_df = activity_df.where("kind != 'heartbeat'").drop(
        "server_run", "detail", "connection_id", "server_id"
    )
    features_df = learning.build_account_features(leak_free_df, accounts_df).select(
        "account_id", "features"
    )
    assert features_df.count() > 0
    assert features_df.exceptAll(
        learning.build_account_features(activity_df, accounts_df).select(
            features_df.columns
        )
    ).isEmpty()


def test_single_class_training_data_yields_neutral_score(spark, folder):
    tables = folder(
        player_accounts=[{}],
        activity_log=[make_event("walk", second) for second in range(20)],
    )
    assert_rows(estimates.bot_account_classifier(spark, tables), [(1, 20, False, 0.5)])


def test_play_style_clusters_halve_variance_and_are_deterministic(
    spark, sample_tables, tmp_path
):
    assignments_df = estimates.play_style_clusters(spark, sample_tables, str(tmp_path))
    rows = records(assignments_df)
    profiles, styles = (
        np.array([row[name] for row in rows]) for name in ("profile", "style_no")
    )
    inertia = sum(
        ((profiles[styles == s] - profiles[styles == s].mean(0)) ** 2).sum()
        for s in set(styles)
    )
    assert set(styles) <= set(range(5))
    assert inertia <= 0.5 * ((profiles - profiles.mean(0)) ** 2).sum()
    assert_rows(
        read_result(spark, f"{tmp_path}/centres"),
        Counter(styles.tolist()).items(),
        "style_no",
        "characters",
    )
    model = KMeansModel.load(f"{tmp_path}/model/version=0/model")
    assert_rows(
        learning.assign_play_styles(assignments_df.drop("style_no"), model), rows
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows(estimates.play_style_clusters(spark, sample_tables), rows)


def test_identical_profiles_share_a_cluster(spark, folder):
    walks = [
        make_event("walk", character_id=character_id)
        for character_id in (1, 2)
        for _ in range(10 * character_id)
    ]
    walk_only_profile = [1.0, 0, 0, 0, 0, 0]
    assert_rows(
        estimates.play_style_clusters(spark, folder(activity_log=walks)),
        [(1, 10, walk_only_profile, 0), (2, 20, walk_only_profile, 0)],
    )


def test_received_from_excludes_earlier_activity(spark, folder):
    rows = [make_event("login", account_id=i, received_at=at(i)) for i in (1, 2, 3)]
    expected, actual = (
        records(
            estimates.approx_active_accounts(
                spark, folder(activity_log=events), received_from=start
            )
        )
        for events, start in ((rows[1:], None), (rows, at(2)))
    )
    assert expected and sorted(map(str, actual)) == sorted(map(str, expected))
