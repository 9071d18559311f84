"""Directory and small-file utilities for any Spark-supported file system. They never delete or overwrite data."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically in every task."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_empty(self) -> bool:
        return not self._files.listStatusIterator(self._path).hasNext()

    def size(self) -> int:
        """Return the size in bytes of a file, or the total size of all files under a directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_json(self) -> object:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: object) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(json.dumps(value, indent=2).encode()))
        finally:
            stream.close()

    @contextmanager
    def staged(self) -> Iterator["Location"]:
        """Yield a hidden staging directory and rename it to this path if the block succeeds.

        Readers never see partial output. A failed attempt leaves only its ``_staging-`` directory behind.
        """
        staging = Location(
            self.spark,
            f"{self._path.getParent().toString() or '.'}/_staging-{uuid.uuid4().hex}",
        )
        self._refuse_existing()
        self._files.mkdirs(staging._path)
        yield staging
        self._refuse_existing()
        if not self._files.rename(staging._path, self._path):
            raise OSError(f"could not rename {staging.path} to {self.path}")

    def _refuse_existing(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)


def resolve_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and path, for tasks using formats unsupported by Spark."""
    return arrow_fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )


@contextmanager
def task_output(files: arrow_fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``path`` on success, so task retries are safe."""
    parent_dir, _, _ = path.rpartition("/")
    temp_path = f"{parent_dir}/.attempt-{uuid.uuid4().hex}"
    files.create_dir(parent_dir)
    with files.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    files.move(temp_path, path)
