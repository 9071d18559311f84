"""Shared scratch storage for truncating lineage, so that losing an executor reruns only its active tasks."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="realmlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to scratch storage, so that plans can reuse it without recomputing it."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Like ``checkpoint``, but write Parquet to enable predicate pushdown, column pruning and size statistics.

    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path, compression=compression)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(path)
