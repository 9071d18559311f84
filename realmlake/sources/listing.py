"""Recursive file listing on executors. Unlike Spark's file sources, this includes hidden paths and empty files."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame

from realmlake.plans.scratch import materialize_as_parquet
from realmlake.sources.storage import Location, resolve_arrow_filesystem

LISTING_SCHEMA = "path string, size bigint, modified_at timestamp"

# Target range of bytes read per task. Opening a file adds a fixed cost, also measured in bytes.
_LEAST_TASK_BYTES = 16 * 1024 * 1024
_MOST_TASK_BYTES = 128 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 128 * 1024


def list_files(root: Location) -> DataFrame:
    """List all files under ``root`` as ``LISTING_SCHEMA`` rows with relative paths, using one job per tree level."""
    if not root.exists():
        raise FileNotFoundError(root.path)
    directories = root.spark.range(1, numPartitions=1).selectExpr("'' AS path")
    level_dfs = []
    while True:
        level_dfs.append(
            materialize_as_parquet(
                directories.mapInArrow(
                    partial(_list_children, root.qualified()), LISTING_SCHEMA
                )
            )
        )
        directories = level_dfs[-1].where("size IS NULL")
        if directories.isEmpty():
            return reduce(DataFrame.union, level_dfs).where("size IS NOT NULL")
        directories = repartition_by_size(directories)


def repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a listing by path, choosing the partition count from the estimated read cost."""
    estimated_bytes = listing_df.selectExpr(
        f"coalesce(sum(coalesce(size, 0) + {_FILE_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    min_partitions = min(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes // _LEAST_TASK_BYTES,
    )
    return listing_df.repartition(
        max(estimated_bytes // _MOST_TASK_BYTES + 1, min_partitions), "path"
    )


def _list_children(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of each directory. Subdirectories have a null size."""
    file_system, base_path = resolve_arrow_filesystem(root)
    schema = pa.schema(
        {
            "path": pa.string(),
            "size": pa.int64(),
            "modified_at": pa.timestamp("us", "UTC"),
        }
    )
    for batch in batches:
        for path in batch["path"].to_pylist():
            entries = file_system.get_file_info(
                arrow_fs.FileSelector(f"{base_path}/{path}")
            )
            paths = [f"{path}/{entry.base_name}".removeprefix("/") for entry in entries]
            sizes = [entry.size for entry in entries]
            mtimes = [entry.mtime for entry in entries]
            yield pa.record_batch([paths, sizes, mtimes], schema)
