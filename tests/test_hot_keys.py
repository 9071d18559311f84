"""Test that band count affects neither the results nor the Spark job count of rules that depend on full history."""

import random
import uuid

import pytest

from realmlake import settings
from realmlake.operators import anticheat, ledgers, progression
from realmlake.plans import ordered
from realmlake.sources.tables import read_tables
from realmlake.sources.traffic_writer import assign_parts
from tests.support import assert_rows, configured, make_event, records, write_tables

ROWS = 6400


def make_packets_df(activity_df):
    key_columns = (
        "'a/1' AS session_name",
        "0 AS part_no",
        "'p' AS part_name",
        "int(event_id) AS line_no",
        "ts",
    )
    payload_columns = (
        "amount AS ticks",
        "true AS to_server",
        "1L AS sequence_no",
        "'C1' AS data_hex",
    )
    return activity_df.selectExpr(*key_columns, *payload_columns)


CASES = {
    "purse": ledgers.replay_money,
    "parts": lambda activity_df, _: assign_parts(make_packets_df(activity_df), 1000),
    "levels": progression.capped_progress,
    "walks": lambda activity_df, _: anticheat.movement_violations(activity_df),
}


@pytest.fixture(scope="module")
def hot_tables(tmp_path_factory):
    rng = random.Random(5)
    rows = [
        make_event(
            kind,
            i / 2,
            amount=rng.randint(min_amount, 900),
            x=rng.randrange(6),
            y=0,
            walk={"step_ms": 300},
        )
        for kind, min_amount in (("money", -1200), ("kill", 1), ("walk", 1))
        for i in range(ROWS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        activity_log=rows,
        player_characters=[{"char_level": 1}],
    )


@pytest.mark.parametrize("case", CASES)
def test_job_count_does_not_grow_with_band_count(spark, hot_tables, monkeypatch, case):
    inputs = read_tables(spark, hot_tables, "activity_log", "player_characters")
    job_counts = []
    expected = records(CASES[case](*inputs))
    for max_bands in (8, 64):
        monkeypatch.setattr(
            ordered, "_most_bands", lambda _, max_bands=max_bands: max_bands
        )
        spark.sparkContext.setJobGroup(job_group := uuid.uuid4().hex, case)
        # Disable AQE: it varies the job count by one or two, depending on which stage finishes first.
        with configured(
            spark, {settings.BUCKET_ROWS.key: 16, "spark.sql.adaptive.enabled": "false"}
        ):
            assert_rows(CASES[case](*inputs), expected)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        )
    assert expected and job_counts[0] == job_counts[1] < 32
