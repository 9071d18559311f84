"""I/O for input tables, each stored as a ``<name>.parquet`` file or directory, or as a database table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType

from realmlake.plans.concurrency import run_concurrently
from realmlake.sources.schemas import SCHEMAS
from realmlake.sources.storage import Location


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its explicit schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def write_tables(tables: Mapping[str, DataFrame], output_dir: Location) -> None:
    """Write new tables concurrently in the layout expected by ``read_table``."""
    writes = [
        partial(df.write.parquet, f"{output_dir.path}/{name}.parquet")
        for name, df in tables.items()
    ]
    run_concurrently(output_dir.spark, writes)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming DataFrame that processes files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. A single-name glob matches either a directory or a file.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")


def read_database_table(
    spark: SparkSession,
    url: str,
    name: str,
    partitions: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over JDBC, range-partitioned on its ID (the first column). Nested columns are parsed from JSON."""
    schema = StructType.fromDDL(SCHEMAS[name])
    id_column = schema[0].name
    options = dict(options or {})
    bounds_query = f"(SELECT min({id_column}) AS lowest, max({id_column}) AS highest FROM {name}) id_range"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=options).first()
    raw_df = spark.read.jdbc(
        url,
        name,
        id_column,
        min_id or 0,
        (max_id or 0) + 1,
        partitions,
        properties=options,
    )

    def cast_field(field: StructField) -> Column:
        is_nested = not isinstance(field.dataType, AtomicType)
        return (
            F.from_json(field.name, field.dataType)
            if is_nested
            else F.col(field.name).cast(field.dataType)
        )

    return raw_df.select([cast_field(field).alias(field.name) for field in schema])
