import os

import pytest

from realmlake.session import build_session
from realmlake.sources.schemas import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import TIGHT_LIMITS, make_arrow_table, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run many short queries, which are faster with only the JVM's C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tiny_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tight_limits(spark):
    with configured(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["sample", "odd"])
def tables(request) -> str:
    """Provide the sample tables with the default query plans, and the edge-case tables with the hot-key plans."""
    if request.param == "odd":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def frame(spark):
    """Return a factory that builds an input DataFrame from partial rows."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, list(rows)), SCHEMAS[name]
    )


@pytest.fixture
def folder(spark, tmp_path_factory):
    """Return a factory that writes a folder of input tables from partial rows."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
