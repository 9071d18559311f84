"""Test that the shared query plans split hot keys and return exact results regardless of partition boundaries."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from realmlake import settings
from realmlake.plans import folds, ordered, scratch
from realmlake.plans.components import connected_components
from realmlake.plans.folds import StateMachine, fold
from realmlake.plans.groups import top_n_per_key
from realmlake.plans.joins import (
    bounding_box_join,
    salted_join,
    skew_join,
    tier_join,
    weighted_choice_join,
)
from realmlake.plans.lookups import broadcast_if_small, collect_rules
from realmlake.plans.ordered import BAND, group_and_order
from tests.models.community import find_components
from tests.support import assert_rows, collect_column, configured, records


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 holds a third of the rows and most values are null."""
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS k", "id", "if(id % 211 = 0, id, NULL) AS v"
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", [["k"], []])
def test_banded_scans_match_native_window_functions(spark, skewed, keys):
    scans = {
        "turn": ordered.row_number(),
        "so_far": ordered.running_sum("id"),
        "top": ordered.group_aggregate("max", "v"),
        "back": ordered.lag("id"),
        "ahead": ordered.following("id"),
        "seen": ordered.last_non_null("v"),
        "seen_before": ordered.last_non_null("v", here=False),
        "coming": ordered.next_non_null("v"),
    }
    with configured(spark, {settings.BUCKET_ROWS.key: 50}):
        groups = group_and_order(skewed, keys, ["id % 7", ordered.descending("id")])
    assert groups.has_bands
    window = f"PARTITION BY {'k' if keys else 'id >= 0'} ORDER BY id % 7, id DESC"
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS turn",
        f"sum(id) OVER ({window}) AS so_far",
        f"max(v) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS top",
        f"lag(id) OVER ({window}) AS back",
        f"lead(id) OVER ({window}) AS ahead",
        f"last(v, true) OVER ({window}) AS seen",
        f"lag(v) IGNORE NULLS OVER ({window}) AS seen_before",
        f"lead(v) IGNORE NULLS OVER ({window}) AS coming",
    )
    assert_rows(groups.scan(**scans).rows, records(expected_df))


def test_only_hot_keys_are_split_and_band_size_is_bounded(spark, skewed):
    with configured(spark, {settings.BUCKET_ROWS.key: 50}):
        band_sizes = Counter(
            (row["k"], row[BAND])
            for row in records(group_and_order(skewed, ["k"], ["id"]).banded)
        )
    assert {key for key, band in band_sizes if band >= 0} == {0}
    assert max(band_sizes.values()) < 200


def test_deduplication_and_window_share_one_shuffle_without_hot_keys(spark):
    df = spark.range(1_000_000).selectExpr("id % 1000 AS k", "id")
    groups = group_and_order(df, ["k"], ["id"], distinct=True)
    assert not groups.has_bands
    assert (
        get_executed_plan(groups.scan(turn=ordered.row_number()).rows).count("Exchange")
        == 1
    )


def test_heavily_duplicated_rows_are_deduplicated_before_first_shuffle(spark):
    df = (
        spark.range(3000)
        .selectExpr("if(id % 3 = 0, 0, id) AS id")
        .selectExpr("id % 100 AS k", "id")
    )
    with configured(spark, {settings.BUCKET_ROWS.key: 50}):
        numbered_df = (
            group_and_order(df, ["k"], ["id"], distinct=True)
            .scan(turn=ordered.row_number())
            .rows
        )
    assert (
        "HashAggregate"
        in get_executed_plan(numbered_df).split("Range")[0].rsplit("Exchange", 1)[1]
    )
    assert numbered_df.count() == 2001


@pytest.mark.parametrize("modulus", [10**9, 7], ids=["never_forgets", "cycles"])
def test_fold_propagates_state_across_bands_and_batches(spark, skewed, modulus):
    def add(total, value):
        total = ((total or 0) + value) % modulus
        return total, (total,)

    with configured(
        spark,
        {
            settings.BUCKET_ROWS.key: 200,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        },
    ):
        folded = records(
            fold(
                group_and_order(skewed, ["k"], ["id"]),
                StateMachine(add, ["id"], "total bigint"),
            ).rows
        )
    for key in (0, 1, 499):
        rows = sorted((row["id"], row["total"]) for row in folded if row["k"] == key)
        assert [total for _, total in rows] == [
            total % modulus for total in accumulate(value for value, _ in rows)
        ]


@pytest.mark.parametrize(
    ("keeps_first", "most_passes"),
    [(False, 2), (True, 6)],
    ids=["forgets", "gets_stuck"],
)
def test_common_folds_converge_in_few_passes_with_many_bands(
    spark, skewed, monkeypatch, keeps_first, most_passes
):
    def update_state(state, value):
        return state if keeps_first and state is not None else value, (state,)

    passes, run_pass = [], folds._leaving_states
    monkeypatch.setattr(
        folds, "_leaving_states", lambda *args: passes.append(1) or run_pass(*args)
    )
    with configured(spark, {settings.BUCKET_ROWS.key: 30}):
        groups = group_and_order(skewed.where("k = 0"), ["k"], ["id"])
    folded_df = fold(groups, StateMachine(update_state, ["id"], "kept bigint")).rows
    ids = collect_column(groups.rows, "id", by="id")
    assert collect_column(folded_df, "kept", by="id") == [
        None,
        *(ids[0] if keeps_first else i for i in ids[:-1]),
    ]
    assert (
        len(passes) <= most_passes < groups.banded.select(BAND).distinct().count() / 3
    )


def test_small_top_n_applies_limit_before_shuffle(skewed):
    assert "Partial" in get_executed_plan(
        top_n_per_key(skewed, ["k"], ["id"], 3, "place")
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        top_n_per_key(skewed, [], ["v", "id"], 3, "place")
    )
    assert (
        top_n_per_key(skewed, ["k"], ["id"], 1001, "place").where("k = 0").count()
        == 1001
    )


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    counts_df = facts_df.groupBy("k").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, skew_conf):
        result_df = (
            skew_join(facts_df, counts_df, ["k"])
            .groupBy("k")
            .agg(F.max("v"), F.max("count").alias("size"))
        )
        assert max(row.size for row in result_df.collect()) == 20_000
    assert "skew=true" in get_executed_plan(result_df)


def test_salted_join_distributes_hot_key_and_preserves_all_pairs(spark):
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id) AS k", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    with configured(
        spark,
        {settings.HOT_KEY_ROWS.key: 10, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        pairs = records(
            salted_join(left_df, right_df, ["k"]).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert (
        len({(pair["a"], pair["b"]) for pair in pairs}) == len(pairs) == 200 * 200 + 100
    )
    assert max(Counter(pair["task"] for pair in pairs).values()) < len(pairs) / 3


def test_bounding_box_join_matches_brute_force(spark):
    rng = random.Random(3)
    boxes = [(1, i, *(rng.randint(-20, 60) for _ in range(4))) for i in range(60)]
    points = [(1, rng.randrange(50), rng.randrange(50)) for _ in range(60)]
    joined_df = bounding_box_join(
        spark.createDataFrame(
            boxes, "k int, box int, x_low int, x_high int, y_low int, y_high int"
        ),
        spark.createDataFrame(points, "k int, x int, y int"),
        ["k"],
        cell_size=8,
    )
    assert_rows(
        joined_df,
        [
            (1, i, x, y)
            for _, i, a, b, c, d in boxes
            for _, x, y in points
            if a <= x <= b and c <= y <= d
        ],
    )


def test_weighted_choice_join_returns_null_above_total_weight_unless_normalized(spark):
    df = spark.createDataFrame(
        [(1, 0.125), (1, 0.25), (1, 0.75), (2, 0.0)], "k int, u double"
    )
    choices_df = spark.createDataFrame(
        [(1, "b", 0.375), (1, "a", 0.125)], "k int, choice string, weight double"
    )
    assert collect_column(
        weighted_choice_join(df, choices_df, ["k"], "u"), "choice", by="u"
    ) == [None, "a", "b", None]
    assert collect_column(
        weighted_choice_join(df, choices_df, ["k"], "u", normalize=True),
        "choice",
        by="u",
    ) == [None, "a", "b", "b"]


def test_tier_join_selects_highest_threshold_reached(spark):
    facts_df = spark.createDataFrame(
        [("a", 0), ("a", 10), ("a", 11), ("b", 50), ("c", 50), ("a", None)],
        "k string, n int",
    )
    tiers_df = spark.createDataFrame(
        [("a", 11, 600), ("a", 1, 800), ("b", 1, 5)],
        "k string, threshold int, points int",
    )
    expected_by_key = [
        (0, None),
        (10, 800),
        (11, 600),
        (50, 5),
        (50, None),
        (None, None),
    ]
    assert_rows(
        tier_join(facts_df, tiers_df, "n", by=["k"]), expected_by_key, "n", "points"
    )
    expected_global = [
        (0, None),
        (10, 800),
        (11, 600),
        (50, 600),
        (50, 600),
        (None, None),
    ]
    assert_rows(
        tier_join(facts_df, tiers_df.where("k = 'a'").drop("k"), "n"),
        expected_global,
        "n",
        "points",
    )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, 1001 + i) for i in range(200)]
        + [(2000, 2001), (2003, 2002)]
    )
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    neighbours = {
        node: [other for edge in edges if node in edge for other in edge]
        for edge in edges
        for node in edge
    }
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert_rows(
        components_df,
        [(sorted(nodes),) for nodes in find_components(neighbours)],
        "nodes",
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    facts_df = spark.range(10)
    lookup_df = spark.range(1000)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in get_executed_plan(
            facts_df.join(broadcast_if_small(lookup_df), "id")
        )
        with configured(spark, {settings.BROADCAST_BYTES.key: 100}):
            assert "Broadcast" not in get_executed_plan(
                facts_df.join(broadcast_if_small(lookup_df), "id")
            )


def test_oversized_rule_table_raises_instead_of_truncating(spark):
    with configured(spark, {settings.MAX_RULE_ROWS.key: 5}):
        assert len(collect_rules(spark.range(5))) == 5
        with pytest.raises(ValueError, match="over 5 rows"):
            collect_rules(spark.range(6))


def test_scratch_path_uses_checkpoint_dir_and_is_never_local_on_a_cluster(spark):
    assert scratch.new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._get_temp_dir("yarn")
