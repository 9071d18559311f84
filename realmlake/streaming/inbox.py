"""Deduplicate a stream on ingestion, with no limit on lateness."""

from pyspark.sql import DataFrame

from realmlake.plans.lookups import filter_to_range
from realmlake.sources.results import ResultTable


def append_new_rows(
    inbox: ResultTable, batch: DataFrame, version: int, id_col: str
) -> DataFrame:
    """Append the batch's rows that are not already in the inbox, and return them.

    Duplicates share the same ``received_at``, so only inbox rows within the batch's time range are scanned.
    No state accumulates in memory.
    """
    new_rows = batch.distinct()
    existing = inbox.read(before=version)
    if existing is not None:
        new_rows = new_rows.join(
            filter_to_range(existing, batch, "received_at"), id_col, "left_anti"
        ).select(*batch.columns)
    return inbox.append(new_rows, version)
