"""Estimate DataFrame sizes from plan statistics, without running a job."""

from pyspark.sql import DataFrame

_BYTES_PER_SPLIT = 4 * 1024 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's sources. A source of unknown size is treated as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores by its first column, ahead of expensive per-row work.

    An input that is large enough to keep all cores busy is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if estimate_input_bytes(df) <= parallelism * _BYTES_PER_SPLIT
        else df
    )
