"""Read and write text files using the ``server_files`` schema: ``file_path``, ``modified_at`` and ``body``."""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import derive, literal
from realmlake.sources.listing import LISTING_SCHEMA, repartition_by_size, list_files
from realmlake.sources.results import VERSION_COLUMN, JobOutput
from realmlake.sources.storage import Location, resolve_arrow_filesystem, task_output
from realmlake.sources.tables import read_table, stream_table

_BATCH_BYTES = 16 * 1024 * 1024


def server_files(
    spark: SparkSession, tables_dir: str, prefix: str, input_dir: str | None = None
) -> DataFrame:
    """Read the files for a prefix (``logs`` or ``traffic``) from ``input_dir`` if given, otherwise from the table."""
    if input_dir is None:
        return read_table(spark, tables_dir, "server_files").where(
            f"startswith(file_path, {literal(prefix + '/')})"
        )
    return read_text_files(spark, input_dir, prefix)


def stream_server_files(
    output: JobOutput,
    tables_dir: str,
    prefix: str,
    input_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``server_files``. New and modified files in ``input_dir`` are tracked in the ``listing`` output table."""
    if input_dir is None:
        files = stream_table(output.spark, tables_dir, "server_files", files_per_batch)
        return files.where(f"startswith(file_path, {literal(prefix + '/')})")
    root = Location(output.spark, input_dir)
    listing_table = output.table("listing")
    current_files = list_files(root)
    tracked_files = listing_table.read()
    changed_files = (
        current_files
        if tracked_files is None
        else current_files.subtract(tracked_files)
    )
    reader = output.spark.readStream.schema(LISTING_SCHEMA).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", 1)
    listing_table.append(
        changed_files.repartition(changed_files.count() // files_per_batch + 1)
        if files_per_batch
        else repartition_by_size(changed_files)
    )
    return _read_file_contents(
        reader.parquet(f"{listing_table.root.path}/{VERSION_COLUMN}=*/*.parquet"),
        root,
        prefix,
    )


def read_text_files(spark: SparkSession, input_dir: str, prefix: str) -> DataFrame:
    """Recursively read all files under ``input_dir``, with paths formatted as ``<prefix>/<relative path>``."""
    root = Location(spark, input_dir)
    return _read_file_contents(repartition_by_size(list_files(root)), root, prefix)


def _read_file_contents(
    listing_df: DataFrame, input_dir: Location, prefix: str
) -> DataFrame:
    root = input_dir.qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_filesystem(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), 1):
                with file_system.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    contents.append(stream.readall())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                    yield batch[files_read - len(contents) : files_read].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return listing_df.mapInArrow(
        read_partition, f"{LISTING_SCHEMA}, content binary"
    ).selectExpr(
        f"concat({literal(prefix)}, '/', path) AS file_path",
        "modified_at",
        "make_valid_utf8(string(content)) AS body",
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per line, with a 1-based ``line_no``. Supports LF and CRLF line endings."""
    passthrough_columns = [column for column in files.columns if column != "body"]
    normalized_df = derive(
        files.where("body != ''"), body=r"replace(body, '\r\n', '\n')"
    )
    lines_expr = (
        r"split(if(endswith(body, '\n'), left(body, length(body) - 1), body), '\n')"
    )
    exploded_df = normalized_df.selectExpr(
        *passthrough_columns, f"posexplode({lines_expr}) AS (index, line)"
    )
    return exploded_df.selectExpr(*passthrough_columns, "index + 1 AS line_no", "line")


def sanitize_path(path_expr: str) -> str:
    """Build SQL that percent-encodes a relative path to avoid traversal, Spark-hidden names and Hadoop path errors."""
    for character in "%\\:\0":
        path_expr = (
            f"replace({path_expr}, chr({ord(character)}), '%{ord(character):02X}')"
        )
    for pattern, replacement in {"[.]": "%2E", "_": "%5F", r"(?=/|\z)": "%"}.items():
        path_expr = (
            f"regexp_replace({path_expr}, r'(?<![^/]){pattern}', '{replacement}')"
        )
    return path_expr


def write_text_files(files: DataFrame, output_dir: Location) -> None:
    """Write each ``body`` to its ``file_path``, escaped by ``sanitize_path``, directly from the executors.

    A row with a null path is appended to the previous row's file, so files do not have to fit in memory.
    """
    root = output_dir.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_filesystem(root)
        with ExitStack() as stack:
            for batch in batches:
                paths, contents = batch["file_path"], batch["body"].to_numpy(
                    zero_copy_only=False
                )
                start_indices = pc.indices_nonzero(paths.is_valid()).to_pylist()
                for start, end in pairwise(sorted({0, *start_indices, len(batch)})):
                    if paths[start].is_valid:
                        stack.close()
                        stream = stack.enter_context(
                            task_output(
                                file_system, f"{base_path}/{paths[start].as_py()}"
                            )
                        )
                    stream.write(b"".join(contents[start:end]))
                yield batch.select(["file_path"]).drop_null()

    sanitized_df = files.selectExpr(
        f"{sanitize_path('file_path')} AS file_path", "binary(body) AS body"
    )
    sanitized_df.mapInArrow(write_partition, "file_path string").write.format(
        "noop"
    ).mode("append").save()
