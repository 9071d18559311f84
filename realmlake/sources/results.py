"""Versioned result tables whose writes can be safely retried after an interruption.

A table is a Parquet directory partitioned by ``version``. Each write stages a new version and commits it with a rename,
so readers never see partial writes and no data is overwritten or deleted. A version contains either a full snapshot
or incremental changes. Writing an existing version number is a no-op, which makes micro-batch retries
idempotent.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from realmlake.functions.columns import derive, aggregate_by
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.joins import skew_join
from realmlake.plans.lookups import filter_to_range
from realmlake.plans.scratch import checkpoint, new_scratch_path
from realmlake.sources.storage import Location

VERSION_COLUMN = "version"

_DELETED_COLUMN = "_deleted"
_METADATA_FILE = "_table.json"


class VersionedFolder:
    """A directory with numbered ``version=N`` subdirectories."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def numbers(self) -> list[int]:
        name_parts = (name.partition("=") for name in self.root.names())
        return sorted(
            int(version)
            for prefix, _, version in name_parts
            if prefix == VERSION_COLUMN
        )

    def folder(self, version: int) -> Location:
        return self.root / f"{VERSION_COLUMN}={version}"

    def newest_folder(self) -> Location | None:
        versions = self.numbers()
        return self.folder(versions[-1]) if versions else None

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1


class ResultTable(VersionedFolder):
    """A versioned table. If ``key`` is set, rows in each version replace all older rows with the same key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.partition_by = list(partition_by)

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a full snapshot. Like all write methods, return the written rows read back from storage."""
        return self._write(df, version, whole=True)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        return self._write(df, version, whole=False)

    def append_missing(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Append only the rows that do not match an existing row on ``join_keys``."""
        if (existing_df := self.read()) is not None:
            df = df.join(existing_df, list(join_keys), "left_anti").select(*df.columns)
        return self.append(df.hint("rebalance", *self.partition_by))

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        deleting: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by key, and delete the keys in ``deleting`` unless they also appear in ``df``."""
        if not self.key:
            raise ValueError(f"{self.root.path} has no key to upsert by")
        return self._write(df, version, whole=False, deleting=deleting)

    def accumulate(
        self,
        totals: DataFrame,
        agg_exprs: Mapping[str, str],
        version: int | None = None,
    ) -> DataFrame:
        """Merge partial totals with the existing totals for each key using ``agg_exprs``, then upsert the result."""
        if self.history(before=version) is not None:
            totals = checkpoint(totals)
            totals = aggregate_by(
                totals.unionByName(self.read(version, among=totals)),
                self.key,
                **agg_exprs,
            )
        return self.upsert(totals, version)

    def compact(self) -> None:
        """Compact the table into a single full snapshot so readers no longer need the older versions."""
        if len(self._since_last_whole(None)[0]) > 1:
            self.publish(self.read().hint("rebalance", *self.partition_by))

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table's contents, or None if nothing has been written yet.

        ``before`` reads the table as it was before that version. ``among`` restricts the result to matching rows,
        using a semi join on the key columns present in ``among``.
        """
        versions, schema = self._since_last_whole(before)
        if not versions:
            return None
        df = self._scan(versions, schema)
        if among is not None:
            join_keys = [column for column in self.key if column in among.columns]
            df = filter_to_range(df, among, join_keys[0])
            df = skew_join(
                df, among.select(*join_keys).distinct(), join_keys, "left_semi"
            ).select(*df.columns)
        if self.key and len(versions) > 1:
            latest_versions_df = aggregate_by(
                df, self.key, **{VERSION_COLUMN: f"max({VERSION_COLUMN})"}
            )
            df = df.join(
                latest_versions_df, [*self.key, VERSION_COLUMN], "left_semi"
            ).select(*df.columns)
        return self._live(df).drop(VERSION_COLUMN)

    def history(self, before: int | None = None) -> DataFrame | None:
        """Like ``read``, but include superseded rows and the ``version`` that wrote each row."""
        versions, schema = self._since_last_whole(before)
        return self._live(self._scan(versions, schema)) if versions else None

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        whole: bool,
        deleting: DataFrame | None = None,
    ) -> DataFrame:
        if self.key:
            df = derive(df, **{_DELETED_COLUMN: "false"})
        if deleting is not None:
            df = df.unionByName(
                deleting.selectExpr(*self.key, f"true AS {_DELETED_COLUMN}"),
                allowMissingColumns=True,
            )
        version = self.next_number() if version is None else version
        if not self.folder(version).exists():
            with self.folder(version).staged() as staging:
                df.write.partitionBy(*self.partition_by).mode("append").parquet(
                    staging.path
                )
                metadata = {
                    "key": self.key,
                    "partition_by": self.partition_by,
                    "schema": df.schema.jsonValue(),
                }
                (staging / _METADATA_FILE).write_json({"whole": whole, **metadata})
        return self._live(self._scan([version], df.schema)).drop(VERSION_COLUMN)

    def _description(self, version: int) -> dict:
        return (self.folder(version) / _METADATA_FILE).read_json()

    def _since_last_whole(
        self, before: int | None
    ) -> tuple[list[int], StructType | None]:
        versions, schema = [], None
        for version in reversed(
            [n for n in self.numbers() if before is None or n < before]
        ):
            metadata = self._description(version)
            versions.append(version)
            schema = schema or StructType.fromJson(metadata["schema"])
            if metadata["whole"]:
                break
        return versions, schema

    def _scan(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add(VERSION_COLUMN, "long")
        )
        paths = [f"{self.root.path}/{VERSION_COLUMN}={version}" for version in versions]
        return (
            reader.option("basePath", self.root.path)
            .parquet(*paths)
            .select(*schema.names, VERSION_COLUMN)
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return (
            df.where(f"NOT {_DELETED_COLUMN}").drop(_DELETED_COLUMN) if self.key else df
        )


def open_result_table(spark: SparkSession, path: str) -> ResultTable:
    """Open an existing result table using the key and partition columns of its latest version."""
    latest_dir = VersionedFolder(spark, path).newest_folder()
    if latest_dir is None:
        raise FileNotFoundError(path)
    metadata = (latest_dir / _METADATA_FILE).read_json()
    return ResultTable(spark, path, metadata["key"], metadata["partition_by"])


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of an existing result table."""
    return open_result_table(spark, path).read()


class JobOutput:
    """The output directory for a job's tables. Defaults to a new scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_scratch_path(spark, "output")

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> ResultTable:
        return ResultTable(self.spark, f"{self.path}/{name}", key, partition_by)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a full snapshot of the named table and return the rows read back from storage."""
        return self.table(name, partition_by=partition_by).publish(df)

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Publish multiple independent tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.publish, name, df) for name, df in tables.items()]
        )

    def next_folder(self, name: str) -> Location:
        """Return the directory for the next version of a non-Parquet output."""
        versioned_dir = VersionedFolder(self.spark, f"{self.path}/{name}")
        return versioned_dir.folder(versioned_dir.next_number())
