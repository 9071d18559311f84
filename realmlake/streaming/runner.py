"""Run a streaming query until all available data is processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from realmlake.sources.results import JobOutput, ResultTable
from realmlake.sources.storage import Location

# The version of a stream's tables before the first micro-batch.
INITIAL_VERSION = 0
# Micro-batches use every other version, reserving the one in between for compaction.
_VERSIONS_PER_BATCH = 2
# Compaction interval for a stream's state tables, in batches. History tables are never compacted.
_BATCHES_PER_COMPACTION = 16


def process_available_batches(
    stream: DataFrame,
    output: JobOutput,
    handler: Callable[[DataFrame, int], None],
    state_tables: Sequence[ResultTable] = (),
) -> None:
    """Call ``handler(batch, version)`` for all data that has arrived since the last run with this output, then stop.

    After a failure, Spark retries the unfinished batch with the same rows and version. Result table writes are
    idempotent per version, so no output is lost or duplicated. ``state_tables`` lists the tables every batch reads.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Cache later batches, which are read repeatedly to find affected rows. The first may be a full backfill.
        if batch_id > 0:
            batch.persist()
        try:
            handler(batch, _VERSIONS_PER_BATCH * (batch_id + 1))
        finally:
            batch.unpersist()
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            for table in state_tables:
                table.compact()

    checkpoint_dir = Location(output.spark, f"{output.path}/_checkpoint")
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if (checkpoint_dir / "offsets").is_empty():
        # No data has ever arrived. Process an empty batch to create the tables, so that they can be read.
        handler(output.spark.createDataFrame([], stream.schema), INITIAL_VERSION)
