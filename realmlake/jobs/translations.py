"""Jobs over the localized captions of each installation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import aggregate_by
from realmlake.operators import captions
from realmlake.plans.scratch import checkpoint
from realmlake.plans.sizes import spread
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table


def caption_localization(
    spark: SparkSession,
    tables: str,
    cultures: Sequence[str] = ("en-US", "de-AT", "pt-BR", "zh"),
) -> DataFrame:
    """Resolve every stored caption for each locale in ``cultures``, falling back to related languages."""
    stored_captions = (
        spread(read_table(spark, tables, "captions"))
        .where("NOT shipped")
        .select("caption_id", "caption")
    )
    return captions.localize(stored_captions, "caption", cultures).drop("caption")


def caption_source_linking(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Link stored captions that have no source key to the shipped captions.

    Writes ``captions``, a copy of the table with the source keys merged in, and ``link_counts``.
    """
    captions_df = read_table(spark, tables, "captions")
    links = checkpoint(captions.link_sources(captions_df))
    count_exprs = {
        status: f"count_if(status = '{status}')"
        for status in ("linked", "skipped", "unmatched")
    }
    JobOutput(spark, output).publish_all(
        captions=captions.with_source_keys(captions_df, links),
        link_counts=aggregate_by(links, [], **count_exprs),
    )
    return links


def caption_change_review(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """List how each stored caption differs from its source. Writes the ``changes`` and the ``unresolved_sources``."""
    comparison = captions.compare_with_sources(
        spread(read_table(spark, tables, "captions"))
    )
    comparison = checkpoint(captions.differing(comparison))
    changes, _ = JobOutput(spark, output).publish_all(
        changes=captions.list_changes(comparison),
        unresolved_sources=captions.unresolved_sources(comparison),
    )
    return changes


def caption_change_apply(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    selected: DataFrame | str | None = None,
) -> DataFrame:
    """Update stored captions from their sources, preserving manual edits. Writes the updated table to ``captions``.

    ``selected`` specifies the changes to apply: rows of ``caption_id`` and ``language_code``, or their Parquet path.
    """
    captions_df = read_table(spark, tables, "captions")
    selected_df = (
        spark.read.parquet(selected) if isinstance(selected, str) else selected
    )
    updates = checkpoint(
        captions.apply_changes(
            captions.compare_with_sources(spread(captions_df)), selected_df
        )
    )
    JobOutput(spark, output).publish(
        "captions", captions.with_changed_captions(captions_df, updates)
    )
    return updates.drop("caption")


def config_search(
    spark: SparkSession,
    tables: str,
    queries: Sequence[str] = ("ember", " iron  WARD ", "er", "x"),
    count: int = 15,
) -> DataFrame:
    """Search the configuration of every installation and rank the matches."""
    return captions.ranked_search(read_table(spark, tables, "captions"), queries, count)
