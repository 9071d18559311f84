"""Player behaviour models: bot detection and play style clustering."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.times import SECOND, micros_between
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.ordered import lag
from realmlake.sources.activity import (
    select_distinct_events,
    select_timestamped_events,
    build_timeline,
)

MIN_ACCOUNT_EVENTS = 20
# Action kinds whose share of an account's actions is used as a feature.
ACTION_MIX_KINDS = (
    "walk",
    "attack",
    "kill",
    "loot",
    "pvp_kill",
    "chat",
    "friend",
    "purchase",
)
# Action kinds used for timing features. Gaps of PAUSE_THRESHOLD or longer count as pauses and are excluded.
TIMING_KINDS = ("attack", "walk")
PAUSE_THRESHOLD = 2 * SECOND
# Bin edges for jitter, the relative change in pace between consecutive actions. Bots have low jitter.
JITTER_BOUNDS = (0, 0.03, 0.06, 0.12, 0.3, 1)

STYLE_KINDS = ("walk", "attack", "kill", "pvp_kill", "chat", "purchase")
MIN_STYLE_ACTIONS = 10


def _compute_jitter(activity: DataFrame) -> DataFrame:
    """Compute the ``jitter`` of each attack and walk. Pace is the time per attack or per tile walked."""
    actions = select_timestamped_events(
        activity,
        f"kind IN {TIMING_KINDS}",
        "account_id",
        "character_id",
        "kind",
        "x",
        "y",
    )
    distance_sql = "greatest(abs(bigint(x) - before.x), abs(bigint(y) - before.y), 1)"
    return (
        build_timeline(actions, ["character_id", "kind"])
        .scan(before=lag("struct(ts, x, y)"))
        .where(f"{micros_between('before.ts', 'ts')} < {PAUSE_THRESHOLD}")
        .derive(
            pace=f"{micros_between('before.ts', 'ts')} / if(kind = 'walk', {distance_sql}, 1)"
        )
        .scan(last_pace=lag("pace"))
        .derive(jitter="abs(pace - last_pace) / (pace + last_pace + 1)")
        .rows
    )


def build_account_features(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the label and behavioural ``features`` of each account with at least ``MIN_ACCOUNT_EVENTS`` events.

    Features use only the action mix and timing. Heartbeats, ids, addresses and the server's own bot flag would leak
    the label without describing behaviour.
    """
    action_counts = aggregate_by(
        select_distinct_events(activity, "true", "account_id", "kind"),
        ["account_id"],
        events="count(*)",
        actions="greatest(count_if(kind != 'heartbeat'), 1)",
        **{f"{kind}_count": f"count_if(kind = '{kind}')" for kind in ACTION_MIX_KINDS},
    )
    jitter_bins = {
        f"{kind}_jitter_{i}": f"count_if(kind = '{kind}' AND jitter >= {low} AND jitter < {high})"
        for kind in TIMING_KINDS
        for i, (low, high) in enumerate(zip(JITTER_BOUNDS, JITTER_BOUNDS[1:]))
    }
    feature_exprs = [
        *(f"sqrt({kind}_count / actions)" for kind in ACTION_MIX_KINDS),
        *(f"log1p(coalesce({name}, 0))" for name in jitter_bins),
    ]
    return (
        action_counts.where(f"events >= {MIN_ACCOUNT_EVENTS}")
        .join(
            aggregate_by(_compute_jitter(activity), ["account_id"], **jitter_bins),
            "account_id",
            "left",
        )
        .join(accounts.select("account_id", "is_bot"), "account_id")
        .selectExpr(
            "account_id",
            "events",
            "is_bot",
            f"array({', '.join(feature_exprs)}) AS features",
        )
    )


def _with_fold(features: DataFrame, num_folds: int, seed: int) -> DataFrame:
    labelled = derive(
        features,
        fold=f"pmod(xxhash64({int(seed)}, account_id), {int(num_folds)})",
        label="double(is_bot)",
    )
    return labelled.withColumn("features", array_to_vector("features"))


def fit_bot_models(
    features: DataFrame, num_folds: int = 4, seed: int = 42
) -> list[LogisticRegressionModel | None]:
    """Fit one model per fold, training on all other folds. A model is None if its training data lacks either class."""
    examples = _with_fold(features, num_folds, seed)
    fold_labels = examples.select("fold", "is_bot").distinct().collect()

    def fit_fold(held_out_fold: int) -> LogisticRegressionModel | None:
        if len({is_bot for fold, is_bot in fold_labels if fold != held_out_fold}) < 2:
            return None
        return LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(
            examples.where(f"fold != {held_out_fold}")
        )

    return run_concurrently(
        features.sparkSession, [partial(fit_fold, fold) for fold in range(num_folds)]
    )


def score_accounts(
    features: DataFrame,
    models: Sequence[LogisticRegressionModel | None],
    seed: int = 42,
) -> DataFrame:
    """Compute an out-of-fold bot score for each account, defaulting to 0.5 if its fold has no model."""
    examples = _with_fold(features, len(models), seed)
    fold_scores = []
    for fold, model in enumerate(models):
        held_out = examples.where(f"fold = {fold}")
        score = F.lit(0.5)
        if model is not None:
            held_out = model.transform(held_out)
            score = F.round(vector_to_array("probability")[1], 6)
        fold_scores.append(
            held_out.select("account_id", "events", "is_bot", score.alias("bot_score"))
        )
    return reduce(DataFrame.union, fold_scores)


def evaluate_out_of_fold_scores(scores: DataFrame) -> DataFrame:
    """Return the counts of scored bots and humans, and the ROC AUC if both classes are present."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score")
    auc = evaluator.evaluate(derive(scores, label="double(is_bot)"))
    counts = aggregate_by(
        scores, [], bots="count_if(is_bot)", humans="count_if(NOT is_bot)"
    )
    return counts.withColumn(
        "area_under_roc", F.when(F.expr("bots > 0 AND humans > 0"), auc)
    )


def build_play_profiles(activity: DataFrame) -> DataFrame:
    """Compute the action shares of ``STYLE_KINDS`` per character with at least ``MIN_STYLE_ACTIONS`` such actions."""
    profiles = aggregate_by(
        select_distinct_events(
            activity, f"kind IN {STYLE_KINDS}", "character_id", "kind"
        ),
        ["character_id"],
        actions="count(*)",
        profile="array("
        + ", ".join(f"count_if(kind = '{kind}') / count(*)" for kind in STYLE_KINDS)
        + ")",
    )
    return profiles.where(f"actions >= {MIN_STYLE_ACTIONS}")


def fit_play_styles(
    profiles: DataFrame, num_styles: int = 5, seed: int = 42
) -> KMeansModel:
    """Cluster the profiles with k-means.

    Identical profiles are aggregated into one weighted point. Partitioning and sort order are fixed because the
    seeded centroid initialization depends on both.
    """
    num_partitions = profiles.sparkSession.sparkContext.defaultParallelism
    points = aggregate_by(profiles, ["profile"], weight="double(count(*))").repartition(
        num_partitions, "profile"
    )
    points = points.sortWithinPartitions("profile").withColumn(
        "features", array_to_vector("profile")
    )
    return KMeans(
        k=num_styles, seed=seed, weightCol="weight", predictionCol="style_no", tol=1e-3
    ).fit(points)


def assign_play_styles(profiles: DataFrame, model: KMeansModel) -> DataFrame:
    """Add the nearest centroid's ``style_no`` to ``build_play_profiles`` output, including for unseen characters."""
    return model.transform(
        profiles.withColumn("features", array_to_vector("profile"))
    ).drop("features")


def compute_style_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the cluster size and mean profile of each style."""
    centroid_sql = (
        "array("
        + ", ".join(f"avg(profile[{i}])" for i in range(len(STYLE_KINDS)))
        + ")"
    )
    return aggregate_by(
        assignments, ["style_no"], characters="count(*)", centre=centroid_sql
    )
