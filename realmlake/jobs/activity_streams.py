"""Streaming jobs over the activity log and the traffic archive.

Each job processes available data in micro-batches of at most ``files_per_batch`` files and returns its main table.
Results are independent of batch boundaries: rows are deduplicated, and late rows are applied in event-time order.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import derive
from realmlake.jobs import PERIOD_END
from realmlake.operators import (
    anticheat,
    combat,
    connections,
    friends,
    packets,
    telemetry,
    traffic,
)
from realmlake.operators.anticheat import SpeedLimits
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.groups import last_per_key
from realmlake.plans.lookups import semi_join
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.sources import traffic as captures
from realmlake.sources.activity import EVENT_ORDER
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table, read_tables, stream_table
from realmlake.sources.text_files import stream_server_files
from realmlake.sources.traffic import METADATA_FILE, PART_KEY
from realmlake.streaming.inbox import append_new_rows
from realmlake.streaming.replay import (
    ReplaySpec,
    maintain_views,
    build_replay_spec,
    with_state_column,
)
from realmlake.streaming.runner import INITIAL_VERSION, process_available_batches


def login_admission_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Allow one active login per account. Upserts each login, with its verdict and session end, into ``sessions``."""
    out = JobOutput(spark, output)
    events = connections.login_events(
        stream_table(spark, tables, "activity_log", files_per_batch)
    )
    replay_spec = build_replay_spec(connections.LOGIN_RULE, ["account_id"])
    sessions = out.table("sessions", key=["event_id"])
    maintain_views(
        with_state_column(events),
        out,
        replay_spec,
        {sessions: connections.login_sessions},
    )
    return sessions.read()


def heartbeat_gaps_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    as_of: datetime = PERIOD_END,
    max_seconds: float = 120,
) -> DataFrame:
    """Detect client heartbeat gaps longer than ``max_seconds``.

    The ``silences`` table holds closed gaps over the limit and all open gaps, so a connection that never sends another
    heartbeat is reported as soon as ``as_of`` is past its timeout.
    """
    out = JobOutput(spark, output)
    liveness_events = connections.select_liveness_events(
        stream_table(spark, tables, "activity_log", files_per_batch)
    )
    gaps = out.table("silences", key=["event_id"])
    replay_spec = ReplaySpec(connections.with_next_sign, ["connection_id"])
    maintain_views(
        liveness_events,
        out,
        replay_spec,
        {gaps: partial(connections.long_or_open_silences, max_seconds=max_seconds)},
    )
    return connections.find_timed_out_connections(gaps.read(), as_of, max_seconds)


def faction_kill_scoring_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    kill_points: Mapping[int, Sequence[int]] = combat.KILL_POINTS,
) -> DataFrame:
    """Score kills between factions and prevent kill farming of a single victim.

    Adds each kill to ``scored_kills`` and upserts ``kill_counts``. A late-arriving kill rescores subsequent kills.
    """
    out = JobOutput(spark, output)
    kills = derive(
        combat.select_faction_kills(
            stream_table(spark, tables, "activity_log", files_per_batch)
        ),
        kill_no="1",
    )
    scored_kills = out.table("scored_kills", key=["event_id"])
    kill_counts = out.table("kill_counts", key=combat.OPPONENT_KEY)

    def get_latest_counts(numbered_kills: DataFrame) -> DataFrame:
        return last_per_key(
            numbered_kills.select(*combat.OPPONENT_KEY, *EVENT_ORDER, "kill_no"),
            combat.OPPONENT_KEY,
            EVENT_ORDER,
        )

    replay_spec = ReplaySpec(
        partial(combat.with_kill_numbers, first_number="kill_no"),
        combat.OPPONENT_KEY,
        memory=combat.STREAK_TIMEOUT,
    )
    views = {
        scored_kills: partial(combat.score_kills, kill_points=kill_points),
        kill_counts: get_latest_counts,
    }
    maintain_views(kills, out, replay_spec, views)
    return scored_kills.read()


def self_defense_periods_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute the periods during which an attacked player may retaliate.

    Each is written to ``periods`` with its end time, and replaced if a new hit extends it or merges it with another.
    """
    out = JobOutput(spark, output)
    hits = combat.select_aggression_hits(
        stream_table(spark, tables, "activity_log", files_per_batch)
    )
    periods = out.table("periods", key=["attacker_id", "defender_id", "started_at"])
    replay_spec = ReplaySpec(
        partial(combat.with_periods, first_period="period"),
        combat.OPPONENT_KEY,
        memory=combat.SELF_DEFENSE_TIME,
    )
    maintain_views(
        derive(hits, period=combat.NULL_PERIOD),
        out,
        replay_spec,
        {periods: combat.defense_periods},
    )
    return periods.read()


def speed_hack_enforcement_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    limits: SpeedLimits = SpeedLimits(),
) -> DataFrame:
    """Detect speed hacks in walk and attack events, escalating from warnings to a disconnect.

    Writes ``violations`` and ``alerts``, which late rows can also retract. Detector state is stored in the journal.
    """
    out = JobOutput(spark, output)
    events = with_state_column(
        anticheat.select_speed_events(
            stream_table(spark, tables, "activity_log", files_per_batch)
        )
    )
    violations = out.table("violations", key=["event_id"])
    alerts = out.table("alerts", key=["event_id"])
    views = {
        violations: anticheat.speed_violations,
        alerts: partial(anticheat.speed_alerts, limits=limits),
    }
    maintain_views(
        events,
        out,
        build_replay_spec(anticheat.build_enforcement_rule(limits), ["character_id"]),
        views,
    )
    return alerts.read()


def friend_link_merge_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge friend requests, responses and deletions into ``friend_links``, a replica of the friend table."""
    out = JobOutput(spark, output)
    links = out.table("friend_links", key=friends.LINK_KEY)
    initial_links = links.publish(
        friends.deduplicate_links(read_table(spark, tables, "friend_links")),
        INITIAL_VERSION,
    )
    events = friends.select_link_events(
        stream_table(spark, tables, "activity_log", files_per_batch)
    )
    replay_spec = build_replay_spec(friends.LINK_RULE, friends.PAIR_KEY)

    def process_batch(batch: DataFrame, version: int) -> None:
        revision = replay_spec.apply(
            out, friends.with_stored_links(batch, initial_links), version
        )
        replay_spec.keep_tails(out, revision)
        updates = friends.get_final_links(revision.judged)
        links.upsert(
            updates.where("linked").drop("linked"),
            version,
            deleting=updates.where("NOT linked"),
        )

    process_available_batches(
        with_state_column(events), out, process_batch, [replay_spec.tails(out)]
    )
    return links.read()


def game_event_publish_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish rare item drops and global notices exactly once to ``game_events`` as JSON Lines."""
    out = JobOutput(spark, output)
    characters, config = read_tables(spark, tables, "player_characters", "game_config")
    published = out.table("published")
    jsonl_sink = out.table("game_events")

    def process_batch(batch: DataFrame, version: int) -> None:
        new_events = append_new_rows(
            published,
            telemetry.build_event_payloads(batch, characters, config),
            version,
            "event_id",
        )
        if not jsonl_sink.folder(version).exists():
            with jsonl_sink.folder(version).staged() as staging:
                new_events.select("payload").write.mode("append").text(staging.path)

    process_available_batches(
        telemetry.select_publishable_activity(
            stream_table(spark, tables, "activity_log", files_per_batch)
        ),
        out,
        process_batch,
    )
    return published.read().drop("payload", "received_at")


def traffic_movement_audit_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Flag captured sessions with excessive movement speed as files arrive in the table or the ``archive`` directory.

    Each file is parsed once, into ``sessions`` or ``lines``. Once a part is listed in its session's metadata, its walk
    packets are written to ``walks`` and its invalid lines to ``quarantine``. The session's row in ``verdicts`` is then
    recomputed from that session's walks only.
    """
    out = JobOutput(spark, output)
    config = read_table(spark, tables, "game_config")
    sessions, verdicts = (
        out.table(name, key=["session_name"]) for name in ("sessions", "verdicts")
    )
    lines, walks, quarantine = (
        out.table(name, key=PART_KEY) for name in ("lines", "walks", "quarantine")
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        files = materialize_as_parquet(
            last_per_key(batch, PART_KEY, ["modified_at", "octet_length(body)"])
        )
        session_names = files.select("session_name").distinct()
        metadata_files = files.where(files.part_name == METADATA_FILE)
        sessions.upsert(captures.read_sessions(files), version, deleting=metadata_files)
        lines.upsert(
            captures.parse_capture_lines(files.select(*PART_KEY, "body")),
            version,
            deleting=files,
        )
        affected_sessions = materialize_as_parquet(
            sessions.read(version + 1, among=files)
        )
        # New metadata can change the time and protocol of previously ingested parts, and whether they are listed.
        stale_parts = semi_join(
            lines.history(version + 1).select(*PART_KEY),
            metadata_files,
            ["session_name"],
        )
        affected_parts = materialize_as_parquet(
            stale_parts.union(files.select(*PART_KEY)).distinct()
        )
        session_lines = lines.read(version + 1, among=affected_parts).join(
            captures.explode_session_parts(affected_sessions), list(PART_KEY)
        )

        def audit_sessions() -> None:
            classified_packets = packets.classify_packets(
                captures.select_valid_packets(session_lines), config
            )
            walks.upsert(
                traffic.extract_walk_packets(classified_packets, config),
                version,
                deleting=affected_parts,
            )
            audit_results = traffic.audit_movement(
                materialize_as_parquet(walks.read(version + 1, among=session_names)),
                affected_sessions,
            )
            verdicts.upsert(audit_results, version, deleting=session_names)

        run_concurrently(
            spark,
            [
                audit_sessions,
                lambda: quarantine.upsert(
                    captures.select_invalid_lines(session_lines),
                    version,
                    deleting=affected_parts,
                ),
            ],
        )

    process_available_batches(
        captures.select_part_files(
            stream_server_files(out, tables, "traffic", archive, files_per_batch)
        ),
        out,
        process_batch,
    )
    return verdicts.read()
