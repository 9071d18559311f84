"""Tests for input tables, result tables and the CLI."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from realmlake import cli
from realmlake.operators.anticheat import SpeedLimits
from realmlake.registry import get_all_jobs
from realmlake.sources.results import ResultTable, read_result
from realmlake.sources.tables import read_database_table
from tests.support import assert_rows, records


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "k int, v int")


def test_upserts_replace_and_delete_by_key(spark, pairs, tmp_path):
    table = ResultTable(spark, str(tmp_path), key=["k"])
    table.publish(pairs((1, 1), (1, 2), (2, 1), (3, 1)))
    table.upsert(pairs((1, 9), (4, 9)), deleting=pairs((1, 0), (2, 0)))
    assert_rows(read_result(spark, str(tmp_path)), [(1, 9), (3, 1), (4, 9)])
    assert_rows(table.read(before=1, among=pairs((1, 0))), [(1, 1), (1, 2)])


def test_writes_are_idempotent_per_version(spark, pairs, tmp_path):
    table = ResultTable(spark, str(tmp_path), key=["k"])
    for version in (1, 2, 2):
        table.accumulate(pairs((1, 5)), {"v": "int(sum(v))"}, version)
    assert_rows(table.read(), [(1, 10)])


def test_failed_write_is_not_visible_to_readers(spark, pairs, tmp_path):
    table = ResultTable(spark, str(tmp_path))
    table.publish(pairs((1, 1)))
    with pytest.raises(PySparkException, match="stopped for the test"):
        table.publish(
            pairs((2, 2), (3, 3)).selectExpr(
                "k", "if(k = 3, raise_error('stopped for the test'), v) AS v"
            )
        )
    assert_rows(table.read(), [(1, 1)])


def test_jdbc_read_partitions_by_id_range_and_enforces_schema(
    spark, frame, monkeypatch
):
    items_df = frame("stored_items", [{"item_options": [("luck", 1)]}, {}])
    jdbc_calls = []

    def mock_jdbc(reader, url, table, *partitioning, properties):
        jdbc_calls.append(partitioning)
        source_df = items_df.selectExpr(
            "* EXCEPT (slot, item_options)",
            "smallint(slot)",
            "to_json(item_options) item_options",
        )
        return (
            source_df
            if table == "stored_items"
            else items_df.selectExpr("min(item_id)", "max(item_id)")
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    result_df = read_database_table(
        spark, "jdbc:example:game", "stored_items", partitions=4
    )
    assert jdbc_calls[-1] == ("item_id", 1, 3, 4)
    assert (result_df.dtypes, records(result_df)) == (
        items_df.dtypes,
        records(items_df),
    )


def test_cli_runs_job_with_options(spark, folder, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    tables = folder(player_characters=[{"faction": 1, "contribution": 7}])
    cli.main(
        [
            "--save",
            f"{tmp_path}/all",
            "faction_ranking",
            tables,
            "--output",
            f"{tmp_path}/out",
            "--tiers",
            "[[1, 10], [2, 0]]",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/all"), [(1, 1, 7, 1, 2, 3)])
    assert "points_to_next" in capsys.readouterr().out


def test_cli_parses_options_by_type():
    parser = cli.build_parser()
    options = parser.parse_args(
        [
            "heartbeat_gaps_stream",
            "in",
            "--as-of",
            "2026-05-01T00:00Z",
            "--files-per-batch",
            "3",
        ]
    )
    assert (options.as_of, options.files_per_batch) == (
        datetime(2026, 5, 1, tzinfo=UTC),
        3,
    )
    assert parser.parse_args(
        ["movement_violations", "in", "--limits", '{"warnings": 1}']
    ).limits == SpeedLimits(warnings=1)
    assert parser.parse_args(["name_search", "in", "--terms", '["a"]']).terms == ["a"]
    assert all(name in parser.format_help() for name in get_all_jobs())
