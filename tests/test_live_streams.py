"""Test that streams match their batch equivalents for rows that arrive within the watermark delay."""

import json

import pytest

from realmlake.jobs import monitoring
from realmlake.operators import anticheat, combat, connections, telemetry
from realmlake.plans.folds import fold
from realmlake.sources import bus
from realmlake.sources.activity import build_timeline
from realmlake.sources.tables import read_table, stream_table
from realmlake.streaming import live
from tests.support import assert_rows, at, make_event, records
from tests.test_streams import StreamFeed

WATERMARK_DELAY = "10 minutes"
CLOSING_TIME = 86_400


def run_and_count_late_rows(stream_df, feed: StreamFeed) -> int:
    """Run the stream from its checkpoint and return the number of late rows dropped by the watermark."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{feed.output}/checkpoint"
    ).trigger(availableNow=True)
    query = writer.start(f"{feed.output}/rows")
    query.awaitTermination()
    return sum(
        state.numRowsDroppedByWatermark
        for batch in query.recentProgress
        for state in batch.stateOperators
    )


@pytest.mark.parametrize(
    ("events_of", "key", "rule", "kinds"),
    [
        (
            anticheat.attack_events,
            "character_id",
            anticheat.build_attack_rule(anticheat.SpeedLimits()),
            ["attack"],
        ),
        (
            connections.login_events,
            "account_id",
            connections.LOGIN_RULE,
            ["login", "login", "logoff"],
        ),
    ],
)
def test_state_machine_processes_events_in_order_across_restarts(
    spark, folder, tmp_path, events_of, key, rule, kinds
):
    feed = StreamFeed(folder(), "activity_log", tmp_path)
    rows = [
        make_event(kinds[i % len(kinds)], i / 20, event_id=i, attack={"speed": 20})
        for i in range(12)
    ]
    stream_df = live.apply_stream_state_machine(
        events_of(stream_table(spark, feed.tables, "activity_log")),
        [key],
        rule,
        WATERMARK_DELAY,
    )
    feed.deliver(rows[1::2])
    run_and_count_late_rows(stream_df, feed)
    feed.deliver(
        [*rows[::2], rows[1], {**rows[0], "event_id": 99, "ts": at(CLOSING_TIME)}]
    )
    assert run_and_count_late_rows(stream_df, feed) == 0
    batch_df = fold(
        build_timeline(
            events_of(read_table(spark, feed.tables, "activity_log")), [key]
        ),
        rule,
    ).rows
    assert_rows(
        spark.read.parquet(f"{feed.output}/rows"),
        records(batch_df.where("event_id != 99").select(stream_df.columns)),
    )
    feed.deliver([{**rows[0], "event_id": 100}])
    assert run_and_count_late_rows(stream_df, feed) == 1


def test_session_windows_match_batch_defense_periods(spark, folder, tmp_path):
    feed = StreamFeed(folder(), "activity_log", tmp_path)
    seconds = (60, 0, 0, 120.5, CLOSING_TIME)
    feed.deliver(
        [
            make_event("hit", second, event_id=int(second), target_id=2, amount=5)
            for second in seconds
        ]
    )
    run_and_count_late_rows(
        live.defense_periods(
            stream_table(spark, feed.tables, "activity_log"), WATERMARK_DELAY
        ),
        feed,
    )
    hits_df = combat.select_aggression_hits(
        read_table(spark, feed.tables, "activity_log").where(
            f"event_id < {CLOSING_TIME}"
        )
    )
    assert_rows(
        spark.read.parquet(f"{feed.output}/rows"),
        records(combat.defense_periods(combat.with_periods(hits_df))),
    )


def test_closed_metric_windows_are_emitted(spark, folder, tmp_path):
    def make_metric_message(second):
        payload = {
            "Name": "Trades",
            "ServerId": 1,
            "TimestampUtc": at(second).isoformat(),
            "Value": second,
        }
        return {"message_id": second, "payload": json.dumps(payload)}

    feed = StreamFeed(folder(), "bus_messages", tmp_path)
    feed.deliver([make_metric_message(second) for second in (70, 10, 10, CLOSING_TIME)])
    run_and_count_late_rows(
        live.metric_windows(
            bus.parse_metrics(stream_table(spark, feed.tables, "bus_messages")),
            WATERMARK_DELAY,
        ),
        feed,
    )
    messages_df = (
        read_table(spark, feed.tables, "bus_messages")
        .where(f"message_id < {CLOSING_TIME}")
        .distinct()
    )
    assert_rows(
        spark.read.parquet(f"{feed.output}/rows"),
        records(telemetry.metric_windows(bus.parse_metrics(messages_df))),
    )


def test_live_monitor_reports_only_events_behind_the_watermark(spark, folder):
    attacks = [
        make_event("attack", second, attack={"speed": 0})
        for second in (0, CLOSING_TIME)
        for _ in range(6)
    ]
    assert_rows(
        monitoring.live_monitor(spark, folder(activity_log=attacks)),
        [(1, 6, at(0), 0.0)],
    )
