"""Streaming jobs that consume the message bus.

Each job processes all available data in micro-batches of at most ``files_per_batch`` files and returns its main table.
Results are independent of batch boundaries: messages are deduplicated, and late ones are handled as if in order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.times import utc_date
from realmlake.operators import configuration, ledgers, telemetry
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.sources import bus
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table, read_tables, stream_table
from realmlake.streaming.inbox import append_new_rows
from realmlake.streaming.replay import ReplaySpec, maintain_views, revise_views
from realmlake.streaming.runner import INITIAL_VERSION, process_available_batches


def game_event_ingest_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate game events. Writes a typed, date-partitioned table per event type, plus a ``quarantine`` table."""
    out = JobOutput(spark, output)
    inbox = out.table("inbox")

    def write_typed_events(events: DataFrame, event_type: str, version: int) -> None:
        typed_events = derive(
            bus.parse_typed_events(events, event_type).drop("event_type"),
            event_date=utc_date("ts"),
        )
        out.table(event_type, partition_by=["event_date"]).append(
            typed_events.hint("rebalance", "event_date"), version
        )

    def process_batch(batch: DataFrame, version: int) -> None:
        events = append_new_rows(inbox, batch, version, "message_id")
        invalid_events = events.where("status != 'ok'").select(
            "message_id", "received_at", "status", "payload"
        )
        writes = [
            partial(write_typed_events, events, event_type, version)
            for event_type in bus.EVENT_FIELDS
        ]
        run_concurrently(
            spark,
            [*writes, partial(out.table("quarantine").append, invalid_events, version)],
        )

    process_available_batches(
        bus.game_events(stream_table(spark, tables, "bus_messages", files_per_batch)),
        out,
        process_batch,
    )
    return inbox.read().drop("received_at", "payload")


def invasion_durations_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match invasion start and end events into the ``invasions`` table. Unfinished invasions have a null end time."""
    out = JobOutput(spark, output)
    boundaries = telemetry.select_invasion_boundaries(
        bus.game_events(stream_table(spark, tables, "bus_messages", files_per_batch))
    )
    invasions = out.table("invasions", key=["message_id"])
    replay = ReplaySpec(
        telemetry.with_next_mark,
        telemetry.INVASION_KEY,
        order=telemetry.INVASION_ORDER,
        memory=telemetry.MAX_INVASION_DURATION,
    )
    maintain_views(boundaries, out, replay, {invasions: telemetry.invasions})
    return invasions.read()


def metric_windows_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate server metrics into sliding ``windows`` and count parse failures per batch in ``unreadable``."""
    out = JobOutput(spark, output)
    inbox = out.table("inbox")
    windows = out.table("windows", key=telemetry.WINDOW_KEY)

    def process_batch(batch: DataFrame, version: int) -> None:
        metrics = append_new_rows(inbox, batch, version, "message_id")
        error_stats = aggregate_by(
            metrics,
            [],
            messages="count_if(NOT readable)",
            received_until="max(received_at)",
        )
        run_concurrently(
            spark,
            [
                lambda: windows.accumulate(
                    telemetry.metric_windows(metrics), telemetry.WINDOW_MERGE, version
                ),
                lambda: out.table("unreadable").append(error_stats, version),
            ],
        )

    process_available_batches(
        bus.parse_metrics(stream_table(spark, tables, "bus_messages", files_per_batch)),
        out,
        process_batch,
    )
    return windows.read()


def duration_histogram_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    metric: str = "PathMs",
) -> DataFrame:
    """Maintain hourly histograms of a duration metric per server in ``buckets``."""
    out = JobOutput(spark, output)
    inbox = out.table("inbox")
    buckets = out.table("buckets", key=telemetry.BUCKET_KEY)

    def process_batch(batch: DataFrame, version: int) -> None:
        durations = append_new_rows(inbox, batch, version, "message_id")
        buckets.accumulate(
            telemetry.build_duration_histogram(durations),
            telemetry.BUCKET_MERGE,
            version,
        )

    metrics = bus.parse_metrics(
        stream_table(spark, tables, "bus_messages", files_per_batch)
    )
    process_available_batches(
        metrics.where(metrics.readable & (metrics.metric == metric)), out, process_batch
    )
    return telemetry.with_cumulative_samples(buckets.read())


def config_change_merge_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge changes into ``records``, a replica of the configuration. Unparseable changes go to ``quarantine``.

    Deleted records are kept as tombstones, flagged ``removed``, so a late-arriving older change cannot restore them.
    """
    out = JobOutput(spark, output)
    records = out.table("records", key=configuration.RECORD_KEY)
    records.publish(
        configuration.build_baseline_records(read_table(spark, tables, "game_config")),
        INITIAL_VERSION,
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        changes = configuration.build_change_records(batch)
        invalid_messages = batch.where("NOT readable").select(
            "message_id", "received_at", "payload"
        )
        run_concurrently(
            spark,
            [
                lambda: records.upsert(
                    configuration.apply_changes(
                        records.read(version, among=changes), changes
                    ),
                    version,
                ),
                lambda: append_new_rows(
                    out.table("quarantine"), invalid_messages, version, "message_id"
                ),
            ],
        )

    process_available_batches(
        bus.parse_config_changes(
            stream_table(spark, tables, "bus_messages", files_per_batch)
        ),
        out,
        process_batch,
        [records],
    )
    return configuration.get_active_records(records.read())


def coin_grant_intake_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Convert payment requests to coin grants, deduplicating by payment reference across all history.

    Writes ``verdicts``, adds new pending grants to ``coin_grants`` (a replica of the grant table), and sends rejected
    requests to ``quarantine``. Each run validates requests against the current source grant table, and new source
    rows are added to the replica with the next batch.
    """
    out = JobOutput(spark, output)
    replay = ReplaySpec(ledgers.judge_requests, ["claim"], order=bus.MESSAGE_ORDER)
    verdicts = out.table("verdicts", key=["message_id"])
    quarantine = out.table("quarantine", key=["message_id"])
    accounts, source_grants = read_tables(
        spark, tables, "player_accounts", "coin_grants"
    )
    grants, source_grants = out.table(
        "coin_grants", key=["from_bus", "grant_id"]
    ), derive(source_grants, from_bus="false")
    grants.publish(source_grants, INITIAL_VERSION)
    new_source_grants = materialize_as_parquet(
        source_grants.join(grants.history(), grants.key, "left_anti")
    )
    views = {
        verdicts: ledgers.request_verdicts,
        grants: lambda decisions: ledgers.build_pending_grants(decisions).unionByName(
            new_source_grants
        ),
        quarantine: ledgers.refused_requests,
    }

    def process_batch(batch: DataFrame, version: int) -> None:
        validated_requests = ledgers.validate_requests(
            materialize_as_parquet(batch), accounts, source_grants
        )
        revise_views(
            out, replay, views, materialize_as_parquet(validated_requests), version
        )

    requests = bus.parse_coin_requests(
        stream_table(spark, tables, "bus_messages", files_per_batch)
    )
    process_available_batches(requests, out, process_batch, [replay.tails(out)])
    return verdicts.read()
