"""Test that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import json
import os
import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from realmlake.jobs import activity_streams, bus_streams
from realmlake.operators.anticheat import SpeedLimits
from realmlake.sources import bus
from realmlake.sources.results import ResultTable, open_result_table, read_result
from realmlake.sources.schemas import SCHEMAS
from realmlake.streaming import runner
from realmlake.streaming.replay import ReplaySpec
from tests.models.data import load
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    make_event,
    records,
    run_sql,
)
from tests.test_jobs_against_models import JOBS, MODELS
from tests.test_jobs_against_sql import get_reference_sql

STREAMING_JOBS = [name for name in JOBS if name.endswith("_stream")]
FACTION_KILL = {
    "arena": "faction",
    "victim_level": 100,
    "killer_rank": 14,
    "victim_rank": 14,
    "victim_points": 50,
}
FRIEND_ACTIONS = ["request", "accept", "refuse", "delete"]


def get_source_table(name: str) -> str:
    if name.startswith("traffic"):
        return "server_files"
    return "bus_messages" if hasattr(bus_streams, name) else "activity_log"


def expected_rows(name: str, tables: str) -> list:
    return (
        list(MODELS[name](load(tables)))
        if name in MODELS
        else run_sql(tables, get_reference_sql(JOBS[name]))
    )


class StreamFeed:
    """A copy of a table directory in which one table starts empty and receives files incrementally."""

    def __init__(self, tables: str, name: str, target: Path):
        self.name = name
        self.files = target / "tables" / f"{name}.parquet"
        self.tables = str(self.files.parent)
        self.output = str(target / "output")
        self.files.mkdir(parents=True)
        for static_table in SCHEMAS.keys() - {name}:
            (self.files.parent / f"{static_table}.parquet").symlink_to(
                f"{tables}/{static_table}.parquet"
            )

    def deliver(self, rows) -> None:
        table = make_arrow_table(self.name, rows) if isinstance(rows, list) else rows
        pq.write_table(
            table, self.files / f"part-{len(list(self.files.iterdir()))}.parquet"
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_with_out_of_order_and_duplicate_input(
    spark, tiny_tables, tmp_path, name
):
    feed = StreamFeed(tiny_tables, get_source_table(name), tmp_path)
    rng = random.Random(2)
    table = pq.read_table(f"{tiny_tables}/{feed.name}.parquet")
    indices = rng.sample(range(len(table)), len(table))
    chunk_size = len(indices) // 3
    feed.deliver(table.take(indices[:chunk_size]))
    JOBS[name](spark, feed.tables, feed.output)
    feed.deliver(table.take(indices[chunk_size // 2 : 2 * chunk_size]))
    feed.deliver(table.take(indices[2 * chunk_size :] + indices[:5]))
    assert_rows(
        JOBS[name](spark, feed.tables, feed.output, files_per_batch=1),
        expected_rows(name, tiny_tables),
    )


@pytest.mark.parametrize(
    "name",
    [
        "self_defense_periods_stream",
        "faction_kill_scoring_stream",
        "friend_link_merge_stream",
    ],
)
def test_character_pair_state_persists_across_batches_with_late_events(
    spark, folder, tmp_path, name
):
    rng = random.Random(11)

    def make_random_event(event_id, second):
        character_id, target_id = rng.sample(range(3), 2)
        kind = rng.choice(["hit", "hit", "pvp_kill", "friend"])
        detail = rng.choice(FRIEND_ACTIONS)
        fields = {
            "character_id": character_id,
            "target_id": target_id,
            "amount": event_id,
            "char_level": 90,
            "pvp": FACTION_KILL,
        }
        return make_event(kind, second, event_id=event_id, detail=detail, **fields)

    seconds = accumulate(rng.choices([0, 1, 10, 3600], [30, 40, 30, 1], k=600))
    events = [
        make_random_event(event_id, second) for event_id, second in enumerate(seconds)
    ]
    tables = folder(activity_log=events, friend_links=[{}])
    feed = StreamFeed(tables, "activity_log", tmp_path)
    out_of_order_events = sorted(
        events, key=lambda event: event["event_id"] + rng.gauss(0, 25)
    )
    for start in (0, 200, 400):
        feed.deliver(out_of_order_events[start : start + 210])
        result_df = JOBS[name](spark, feed.tables, feed.output)
    assert_rows(result_df, expected_rows(name, tables))


@pytest.mark.parametrize(
    "name",
    [
        "metric_windows_stream",
        "speed_hack_enforcement_stream",
        "coin_grant_intake_stream",
    ],
)
def test_failure_between_writes_causes_no_data_loss_or_duplicates(
    spark, tiny_tables, tmp_path, monkeypatch, name
):
    feed = StreamFeed(tiny_tables, get_source_table(name), tmp_path)
    table = pq.read_table(f"{tiny_tables}/{feed.name}.parquet")
    feed.deliver(table[: len(table) // 2])
    JOBS[name](spark, feed.tables, feed.output)
    feed.deliver(table[len(table) // 2 :])
    original_upsert = ResultTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(ResultTable, "upsert", upsert_then_fail)
        JOBS[name](spark, feed.tables, feed.output)
    assert_rows(
        JOBS[name](spark, feed.tables, feed.output), expected_rows(name, tiny_tables)
    )


@pytest.mark.parametrize("name", ["login_admission_stream", "metric_windows_stream"])
def test_stream_resumes_after_compaction(spark, tiny_tables, tmp_path, name):
    feed = StreamFeed(tiny_tables, get_source_table(name), tmp_path)
    table = pq.read_table(f"{tiny_tables}/{feed.name}.parquet")
    feed.deliver(table[0::3])
    feed.deliver(table[1::3])
    JOBS[name](spark, feed.tables, feed.output, files_per_batch=1)
    for path in [*Path(feed.output).glob("[!_]*")] * 2:
        open_result_table(spark, str(path)).compact()
        assert (
            len(
                {
                    Path(file).parent
                    for file in read_result(spark, str(path)).inputFiles()
                }
            )
            == 1
        )
    feed.deliver(table[2::3])
    assert_rows(
        JOBS[name](spark, feed.tables, feed.output), expected_rows(name, tiny_tables)
    )


def test_stream_with_no_input_produces_empty_tables(spark, folder, tmp_path):
    feed = StreamFeed(folder(), "activity_log", tmp_path)
    assert (
        activity_streams.login_admission_stream(spark, feed.tables, feed.output).count()
        == 0
    )
    feed.deliver([make_event("login")])
    assert (
        activity_streams.login_admission_stream(spark, feed.tables, feed.output).count()
        == 1
    )


def test_late_hit_merges_two_self_defense_periods(spark, folder, tmp_path):
    feed = StreamFeed(folder(), "activity_log", tmp_path)
    hits = [
        make_event("hit", second, event_id=second, target_id=2, amount=5)
        for second in (0, 120, 60)
    ]
    feed.deliver(hits[:2])
    assert (
        activity_streams.self_defense_periods_stream(
            spark, feed.tables, feed.output
        ).count()
        == 2
    )
    feed.deliver(hits[2:])
    assert_rows(
        activity_streams.self_defense_periods_stream(spark, feed.tables, feed.output),
        [(1, 2, at(0), at(180), 3, 15)],
    )


def test_detectors_resume_from_saved_state_without_replaying_earlier_hours(
    spark, folder, tmp_path
):
    feed = StreamFeed(folder(), "activity_log", tmp_path)
    limits = SpeedLimits(warnings=0)
    seconds = [0, 3600, *[7199.9] * 4, 7200, 7200.1]
    attacks = [
        make_event("attack", second, event_id=i, attack={"speed": 20})
        for i, second in enumerate(seconds)
    ]
    feed.deliver(attacks[:-1])
    assert (
        activity_streams.speed_hack_enforcement_stream(
            spark, feed.tables, feed.output, limits=limits
        ).count()
        == 0
    )
    feed.deliver(attacks[-1:])
    alerts_df = activity_streams.speed_hack_enforcement_stream(
        spark, feed.tables, feed.output, limits=limits
    )
    assert_rows(alerts_df, [(7, 1, at(7200.1), "attack", 1, "disconnect")])
    assert read_result(spark, f"{feed.output}/violations").count() == 1
    assert (
        spark.read.parquet(
            open_result_table(spark, f"{feed.output}/journal").newest_folder().path
        ).count()
        == 2
    )


def test_faction_scoring_caps_at_five_kills_and_resets_after_inactivity(
    spark, folder, tmp_path
):
    kills = [
        make_event(
            "pvp_kill", 60 * minute, target_id=2, char_level=110, pvp=FACTION_KILL
        )
        for minute in (0, 1, 2, 3, 4, 64, 125)
    ]
    scored_df = activity_streams.faction_kill_scoring_stream(
        spark, folder(activity_log=kills), str(tmp_path)
    )
    warned_rows = [(kill_no, "warned", 5) for kill_no in (3, 4, 5)]
    assert_rows(
        scored_df,
        [(1, "ok", 5), (2, "ok", 5), *warned_rows, (6, "blocked", 0), (1, "ok", 5)],
        "kill_no",
        "verdict",
        "gain",
    )
    assert_rows(
        read_result(spark, f"{tmp_path}/kill_counts"),
        [(1, 2, 1)],
        "character_id",
        "target_id",
        "kill_no",
    )


def test_grants_are_deduplicated_by_payment_when_earliest_request_arrives_late(
    spark, folder, tmp_path
):
    def make_request(message_id, login_name, payment_ref):
        # The payment references are synthetic test data.
        payload = json.dumps(
            {
                "LoginName": login_name,
                "CoinType": 0,
                "Amount": 5,
                "Reference": payment_ref,
            }
        )
        return {
            "message_id": message_id,
            "topic": "coin_request",
            "received_at": at(message_id),
            "payload": payload,
        }

    tables = folder(
        player_accounts=[{"login_name": "ann"}, {"login_name": "bo"}],
        coin_grants=[{"payment_ref": "old"}],
    )
    feed = StreamFeed(tables, "bus_messages", tmp_path)
    feed.deliver(
        [
            make_request(2, "ann", "new"),
            make_request(3, "bo", "\u00a0new\t"),
            make_request(4, "ann", "old"),
        ]
    )
    bus_streams.coin_grant_intake_stream(spark, feed.tables, feed.output)
    feed.deliver(
        [
            make_request(1, "bo", "new"),
            make_request(5, "ann", " "),
            make_request(6, "ann", " "),
            make_request(7, "Ann", None),
        ]
    )
    result_df = bus_streams.coin_grant_intake_stream(spark, feed.tables, feed.output)
    statuses = [
        "created",
        "conflict",
        "already_granted",
        "already_granted",
        "created",
        "created",
        "account_not_found",
    ]
    assert_rows(result_df, enumerate(statuses, 1), "message_id", "status")
    grants_df = read_result(spark, f"{feed.output}/coin_grants")
    assert_rows(
        grants_df,
        [(1, "old"), (2, "new"), (1, None), (1, None)],
        "account_id",
        "payment_ref",
    )
    assert_rows(
        read_result(spark, f"{feed.output}/quarantine"), [(2,), (7,)], "message_id"
    )


def test_published_lines_are_valid_game_events(spark, tiny_tables, tmp_path):
    published_df = activity_streams.game_event_publish_stream(
        spark, tiny_tables, str(tmp_path)
    )
    lines_df = spark.read.text(f"{tmp_path}/game_events")
    messages_df = lines_df.selectExpr(
        "0 AS message_id",
        "'game_event' AS topic",
        "now() AS received_at",
        "value AS payload",
    )
    expected_df = published_df.selectExpr(
        "event_type",
        "server_id",
        "ts",
        "nvl(item_name, message) subject",
        "item_level quantity",
    )
    assert_rows(
        bus.game_events(messages_df), records(expected_df), *expected_df.columns
    )


def test_every_game_event_is_routed_to_its_typed_table_or_quarantine(
    spark, tiny_tables, tmp_path
):
    events_df = bus_streams.game_event_ingest_stream(spark, tiny_tables, str(tmp_path))
    dfs_by_type = {
        event_type: read_result(spark, f"{tmp_path}/{event_type or 'quarantine'}")
        for event_type in (*bus.EVENT_FIELDS, None)
    }
    routed_rows = [
        (row["message_id"], event_type)
        for event_type, df in dfs_by_type.items()
        for row in records(df)
    ]
    assert_rows(events_df, routed_rows, "message_id", "event_type")
    assert {("finisher_names", "array<string>"), ("event_date", "date")} < set(
        dfs_by_type["MiniGameEndedEvent"].dtypes
    )


def test_capture_files_are_deduplicated_within_a_batch(spark, tiny_tables, tmp_path):
    feed = StreamFeed(tiny_tables, "server_files", tmp_path)
    for _ in range(2):
        feed.deliver(pq.read_table(f"{tiny_tables}/server_files.parquet"))
    audit_df = activity_streams.traffic_movement_audit_stream(spark, feed.tables)
    assert_rows(audit_df, expected_rows("traffic_movement_audit_stream", tiny_tables))


def test_capture_files_can_arrive_in_archive_before_metadata(
    spark, tiny_tables, tmp_path
):
    files = [
        file
        for file in load(tiny_tables).table("server_files")
        if file.file_path.startswith("traffic/")
    ]
    for suffix in (".cap", ".json"):
        for file in (file for file in files if file.file_path.endswith(suffix)):
            (tmp_path / file.file_path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / file.file_path).write_bytes(file.body.encode())
        audit_df = activity_streams.traffic_movement_audit_stream(
            spark, tiny_tables, f"{tmp_path}/output", archive=f"{tmp_path}/traffic"
        )
    assert_rows(audit_df, expected_rows("traffic_movement_audit_stream", tiny_tables))
    assert read_result(spark, f"{tmp_path}/output/quarantine").count() > 0
    lines_table = open_result_table(spark, f"{tmp_path}/output/lines")
    assert lines_table.history().count() == lines_table.read().count()


def test_in_order_batch_cost_is_independent_of_history_size(
    spark, folder, tmp_path, monkeypatch
):
    feed = StreamFeed(folder(), "activity_log", tmp_path)
    logins = [make_event("login", second, event_id=second) for second in range(1000)]
    for start in range(0, 1000, 100):
        feed.deliver(logins[start : start + 100])
        os.utime(feed.files / f"part-{start // 100}.parquet", (start + 1, start + 1))
    monkeypatch.setattr(runner, "_BATCHES_PER_COMPACTION", 4)
    with monkeypatch.context() as patch:
        patch.setattr(
            ReplaySpec, "_since_restart", lambda *_: pytest.fail("the journal was read")
        )
        assert (
            activity_streams.login_admission_stream(
                spark, feed.tables, feed.output, 1
            ).count()
            == 1000
        )
    version_counts = (
        open_result_table(spark, f"{feed.output}/journal")
        .history()
        .groupBy("version")
        .count()
        .collect()
    )
    assert (
        len(version_counts) == 10 and max(row["count"] for row in version_counts) < 160
    )
    assert (
        len(
            {
                Path(file).parent
                for file in read_result(spark, f"{feed.output}/tails").inputFiles()
            }
        )
        == 3
    )
    feed.deliver([make_event("logoff", 499.5, event_id=5000)])
    sessions_df = activity_streams.login_admission_stream(
        spark, feed.tables, feed.output
    )
    assert_rows(
        sessions_df.where("admitted"),
        [(0, at(499.5)), (500, None)],
        "event_id",
        "logged_off_at",
    )


def test_resumed_stream_detects_external_grants_and_rejects_trailing_text(
    spark, folder, tmp_path
):
    # The requests and their malformed suffixes are synthetic test data.
    payloads = [
        json.dumps({"LoginName": "login", "CoinType": 0, "Amount": 5, "Reference": ref})
        for ref in "abcde"
    ]
    payloads[2:] = [
        payloads[2] + ',"x":{}',
        payloads[3] + "}] junk }",
        payloads[4][:-1] + ',"x":1,"x":2}',
    ]
    requests = [
        {"message_id": i, "topic": "coin_request", "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    tables = folder(player_accounts=[{}])
    feed = StreamFeed(tables, "bus_messages", tmp_path)
    feed.deliver(requests[:1])
    bus_streams.coin_grant_intake_stream(spark, feed.tables, feed.output)
    pq.write_table(
        make_arrow_table("coin_grants", [{"payment_ref": "b"}]),
        f"{tables}/coin_grants.parquet",
    )
    feed.deliver(requests[1:])
    result_df = bus_streams.coin_grant_intake_stream(spark, feed.tables, feed.output)
    statuses = ["created", "already_granted", "invalid", "invalid", "created"]
    assert_rows(result_df, enumerate(statuses), "message_id", "status")
    grants_df = read_result(spark, f"{feed.output}/coin_grants")
    assert_rows(
        grants_df, [("a", True), ("b", False), ("e", True)], "payment_ref", "from_bus"
    )
