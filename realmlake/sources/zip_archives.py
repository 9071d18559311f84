"""Read and write folders of zip archives with JSON entries. Archives are streamed, never fully loaded into memory."""

import zipfile
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from realmlake.plans.ordered import group_and_order, row_number
from realmlake.sources.listing import list_files
from realmlake.sources.schemas import SCHEMAS
from realmlake.sources.storage import Location, resolve_arrow_filesystem, task_output

_MAX_ENTRIES_PER_BATCH = 1_000
_MAX_BYTES_PER_BATCH = 16 * 1024 * 1024
# A task that reads or writes an archive keeps its whole central directory in memory, with one record per entry.
_ENTRIES_PER_ARCHIVE = 20_000


def write_archives(pieces: DataFrame, folder: Location) -> None:
    """Write entry fragments (``entry_name``, ``place``, ``text``) as a series of zip archives per partition.

    Spark sorts the fragments, spilling to disk if needed, and they are streamed into their entry in order. Commas are
    inserted between adjacent JSON objects. A full archive rolls over to a new one, so task memory does not grow with
    the number of entries. An entry is never split across archives.
    """
    root = folder.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_arrow_filesystem(root)
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch]
            for batch in batches
        )
        entries = groupby(
            chain.from_iterable(zip(*pair) for pair in columns), itemgetter(0)
        )
        for part_no, first_entry in enumerate(entries):
            archive_name = (
                f"backup-{TaskContext.get().partitionId():06d}-{part_no:06d}.zip"
            )
            with task_output(file_system, f"{base}/{archive_name}") as stream:
                with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
                    for entry_name, rows in chain(
                        [first_entry], islice(entries, _ENTRIES_PER_ARCHIVE - 1)
                    ):
                        with archive.open(entry_name, "w", force_zip64=True) as entry:
                            for chunk in batched(
                                _insert_json_commas(map(itemgetter(1), rows)),
                                _MAX_ENTRIES_PER_BATCH,
                            ):
                                entry.write("".join(chunk).encode())
            yield pa.record_batch({"archive_name": [archive_name]})

    sorted_fragments = pieces.repartition("entry_name").sortWithinPartitions(
        "entry_name", "place"
    )
    archive_names = sorted_fragments.select("entry_name", "text").mapInArrow(
        write_partition, "archive_name string"
    )
    archive_names.write.format("noop").mode("append").save()


def _insert_json_commas(fragments: Iterator[str]) -> Iterator[str]:
    follows_object = False
    for fragment in fragments:
        yield (
            "," + fragment if follows_object and fragment.startswith("{") else fragment
        )
        follows_object = fragment.endswith("}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries of all archives in a folder, using the ``backup_entries`` schema.

    ``entry_id`` increases by archive name, then by entry position. A corrupt archive fails the job.
    """
    root = Location(spark, folder)
    archives = (
        list_files(root)
        .where("endswith(path, '.zip') AND NOT contains(path, '/')")
        .select("path")
    )
    numbered = (
        group_and_order(archives, [], ["path"]).scan(archive_no=row_number()).rows
    )
    repartitioned = numbered.repartition(max(archives.count(), 1))
    return repartitioned.mapInArrow(
        partial(_unzip, root.qualified()), SCHEMAS["backup_entries"]
    )


def _unzip(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, base = resolve_arrow_filesystem(root)
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(
            f"{base}/{row['path']}"
        ) as stream, zipfile.ZipFile(stream) as archive:
            for entries in _batch_entries(
                enumerate(archive.infolist(), row["archive_no"] << 32)
            ):
                yield pa.record_batch(
                    {
                        "entry_id": [entry_id for entry_id, _ in entries],
                        "archive_name": [row["path"]] * len(entries),
                        "entry_name": [entry.filename for _, entry in entries],
                        "body": [
                            archive.read(entry).decode("utf-8-sig", "replace")
                            for _, entry in entries
                        ],
                    }
                )


def _batch_entries(
    entries: Iterator[tuple[int, zipfile.ZipInfo]],
) -> Iterator[list[tuple[int, zipfile.ZipInfo]]]:
    """Yield batches capped by entry count and uncompressed size. An oversized entry gets its own batch."""
    batch, batch_bytes = [], 0
    for entry_id, entry in entries:
        if batch and (
            len(batch) == _MAX_ENTRIES_PER_BATCH
            or batch_bytes + entry.file_size > _MAX_BYTES_PER_BATCH
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append((entry_id, entry))
        batch_bytes += entry.file_size
    if batch:
        yield batch
