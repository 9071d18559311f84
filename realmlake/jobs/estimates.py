"""Approximate statistics and machine learning models over the activity log."""

from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import derive, literal
from realmlake.operators import learning, sketches
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.scratch import checkpoint
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table, read_tables


def approx_active_accounts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    received_from: datetime | None = None,
) -> DataFrame:
    """Estimate the daily and weekly active accounts of each server.

    Stores one mergeable sketch per date and server in ``sketches``. To load a day incrementally, pass only its
    activity or set ``received_from``; late and duplicate rows merge safely into the stored sketches.
    """
    activity = read_table(spark, tables, "activity_log")
    if received_from is not None:
        activity = activity.where(f"received_at >= {literal(received_from)}")
    sketch_table = JobOutput(spark, output).table(
        "sketches", key=sketches.DATE_SERVER_KEY
    )
    sketch_table.accumulate(
        sketches.build_account_sketches(activity), sketches.SKETCH_MERGE
    )
    return sketches.estimate_active_accounts(sketch_table.read())


def approx_attack_gap_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of the time between attacks per attack speed bucket, to tune the anti-cheat thresholds."""
    return sketches.estimate_attack_gap_quantiles(
        read_table(spark, tables, "activity_log")
    )


def approx_heavy_characters(
    spark: SparkSession, tables: str, share: float = 0.02
) -> DataFrame:
    """Find heavy hitters: characters that account for a disproportionate share of each server's activity."""
    return sketches.find_heavy_hitters(read_table(spark, tables, "activity_log"), share)


def bot_account_classifier(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    folds: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Score how likely each account is to be a bot, using out-of-fold predictions.

    Writes ``features``, one ``model_<fold>`` per fold, the reloaded models' ``scores`` and their ``quality`` metrics.
    """
    job_output = JobOutput(spark, output)
    features = job_output.publish(
        "features",
        learning.build_account_features(
            *read_tables(spark, tables, "activity_log", "player_accounts")
        ),
    )

    def save_and_reload(
        fold: int, model: LogisticRegressionModel | None
    ) -> LogisticRegressionModel | None:
        if model is None:
            return None
        folder = job_output.next_folder(f"model_{fold}")
        with folder.staged() as staging:
            model.save(f"{staging.path}/model")
        return LogisticRegressionModel.load(f"{folder.path}/model")

    fitted = learning.fit_bot_models(features, folds, seed)
    models = run_concurrently(
        spark,
        [partial(save_and_reload, fold, model) for fold, model in enumerate(fitted)],
    )
    scores = job_output.publish(
        "scores", learning.score_accounts(features, models, seed)
    )
    job_output.publish("quality", learning.evaluate_out_of_fold_scores(scores))
    return scores


def play_style_clusters(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    styles: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster characters by play style. Writes the ``centres``, and the ``model`` for assigning new characters."""
    job_output = JobOutput(spark, output)
    profiles = checkpoint(
        learning.build_play_profiles(read_table(spark, tables, "activity_log"))
    )
    if not profiles.selectExpr("min(profile) < max(profile)").first()[0]:
        # Fewer than two distinct profiles give at most one cluster, so skip model fitting.
        assignments = derive(profiles, style_no="0")
        job_output.publish("centres", learning.compute_style_centroids(assignments))
        return assignments
    model = learning.fit_play_styles(profiles, styles, seed)
    assignments = learning.assign_play_styles(profiles, model)
    with job_output.next_folder("model").staged() as staging:
        run_concurrently(
            spark,
            [
                lambda: model.save(f"{staging.path}/model"),
                lambda: job_output.publish(
                    "centres", learning.compute_style_centroids(assignments)
                ),
            ],
        )
    return assignments
