"""Jobs over the network traffic archive. Each job reads the ``server_files`` table or the ``archive`` directory.

Packet jobs skip parsing when ``ingested`` points to the output of ``traffic_capture_ingest``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import derive
from realmlake.functions.times import utc_date
from realmlake.jobs import PERIOD_END
from realmlake.operators import packets, traffic
from realmlake.operators.traffic import PacketSearch
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.lookups import semi_join
from realmlake.plans.scratch import checkpoint, materialize_as_parquet
from realmlake.sources import traffic as captures
from realmlake.sources.results import JobOutput, read_result
from realmlake.sources.tables import read_table
from realmlake.sources.text_files import server_files
from realmlake.sources.traffic import PACKET_COLUMNS, PACKET_KEY, PART_KEY
from realmlake.sources.traffic_writer import (
    PART_BYTES,
    sort_session_packets,
    write_archive,
)

# Archive storage budgets: a fixed 1000 MB, and half of the current archive size.
BUDGETS = {"standard": 1000 * 1024 * 1024, "tight": 0.5}
SEARCHES = (
    PacketSearch("c1 06 21", to_server=True),
    PacketSearch("Scope", to_server=False),
    PacketSearch("ör"),
)


def _load_packets(
    spark: SparkSession, tables: str, archive: str | None, ingested: str | None
) -> DataFrame:
    if ingested:
        return read_result(spark, f"{ingested}/packets").drop("packet_date")
    return captures.read_packets(server_files(spark, tables, "traffic", archive))


def _load_classified_packets_and_config(
    spark: SparkSession, tables: str, archive: str | None, ingested: str | None
) -> list[DataFrame]:
    config = read_table(spark, tables, "game_config")
    return [
        packets.classify_packets(
            _load_packets(spark, tables, archive, ingested), config
        ),
        config,
    ]


def traffic_session_index(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Index the recorded sessions. Writes ``sessions``, and ``skipped_folders`` with the reason each was skipped."""
    files = server_files(spark, tables, "traffic", archive)
    sessions, _ = JobOutput(spark, output).publish_all(
        sessions=captures.index_sessions(files),
        skipped_folders=captures.skipped_folders(files),
    )
    return sessions


def traffic_capture_ingest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Parse the capture files into ``packets``, partitioned by date, and write invalid lines to ``quarantine``.

    Ingestion is incremental: ``parsed_files`` tracks the processed files, so later runs parse only new or modified
    files and append only new packets.
    """
    out = JobOutput(spark, output)
    files = server_files(spark, tables, "traffic", archive)
    packet_table = out.table("packets", partition_by=["packet_date"])
    manifest_table = out.table("parsed_files")
    metadata = captures.select_part_files(files).selectExpr(
        *PART_KEY, "modified_at", "octet_length(body) AS file_size"
    )
    changed_parts = captures.explode_session_parts(captures.read_sessions(files)).join(
        metadata, list(PART_KEY)
    )
    if (processed_parts := manifest_table.read()) is not None:
        changed_parts = changed_parts.subtract(processed_parts)
    changed_parts = materialize_as_parquet(changed_parts)
    lines = materialize_as_parquet(captures.read_capture_lines(files, changed_parts))
    new_packets = derive(
        captures.select_valid_packets(lines), packet_date=utc_date("ts")
    )
    if (existing := packet_table.read()) is not None:
        new_packets = new_packets.join(
            semi_join(existing, changed_parts, PART_KEY), list(PACKET_KEY), "left_anti"
        )
    run_concurrently(
        spark,
        [
            lambda: packet_table.append(new_packets.hint("rebalance", "packet_date")),
            lambda: out.table("quarantine", key=PART_KEY).upsert(
                captures.select_invalid_lines(lines), deleting=changed_parts
            ),
        ],
    )
    manifest_table.append(changed_parts)
    return packet_table.read().select(*PACKET_COLUMNS)


def traffic_archive_write(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    archive: str | None = None,
    part_limits: Sequence[int] = (PART_BYTES, 2048),
) -> DataFrame:
    """Write the valid packets to a new ``archive_<limit>`` for each part size limit in bytes, and list the parts."""
    job_output = JobOutput(spark, output)
    files = server_files(spark, tables, "traffic", archive)
    valid_packets, sessions = run_concurrently(
        spark,
        [
            partial(checkpoint, reader(files))
            for reader in (captures.read_packets, captures.read_sessions)
        ],
    )
    sorted_packets = sort_session_packets(valid_packets)

    def write_parts(limit: int) -> DataFrame:
        parts = write_archive(
            sorted_packets, sessions, job_output.next_folder(f"archive_{limit}"), limit
        )
        return parts.selectExpr(f"{limit}L AS limit_bytes", "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(write_parts, int(limit)) for limit in part_limits]
        ),
    )


def traffic_archive_retention(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    archive: str | None = None,
    as_of: datetime = PERIOD_END,
    days: int = 30,
    budgets: Mapping[str, int | float] = BUDGETS,
) -> DataFrame:
    """Plan which sessions expire or are evicted under each storage budget. Writes the ``plan`` and deletes nothing."""
    sessions = checkpoint(
        captures.index_sessions(server_files(spark, tables, "traffic", archive))
    )
    return JobOutput(spark, output).publish(
        "plan", traffic.build_retention_plan(sessions, as_of, days, budgets)
    )


def traffic_session_tail(
    spark: SparkSession,
    tables: str,
    archive: str | None = None,
    count: int = 5000,
    ingested: str | None = None,
) -> DataFrame:
    """Return the last ``count`` packets of each session and flag where packets were lost."""
    return traffic.get_session_tails(
        _load_packets(spark, tables, archive, ingested), count
    )


def packet_classification(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    archive: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Classify each packet by its protocol definition. Writes ``classified_packets``, including unmatched packets."""
    classified, _ = _load_classified_packets_and_config(
        spark, tables, archive, ingested
    )
    published = JobOutput(spark, output).publish(
        "classified_packets", classified.drop("data_hex")
    )
    return published.select(*PACKET_KEY, "code", "sub_code", "packet_key", "chosen_by")


def packet_field_decoding(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    archive: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Decode the fields of each recognized packet. Writes ``named_packets`` and one ``typed-<key>`` per definition."""
    job_output = JobOutput(spark, output)
    classified, config = _load_classified_packets_and_config(
        spark, tables, archive, ingested
    )
    matched = classified.where("packet_key IS NOT NULL").select(
        *PACKET_KEY, "ts", "data", "packet_key"
    )
    # Partition by definition so each typed table scans only its own partition and the packets are read once in total.
    published = job_output.publish(
        "named_packets",
        matched.hint("rebalance", "packet_key"),
        partition_by=["packet_key"],
    )

    def write_typed_table(key: str, layout: list[dict]) -> None:
        job_output.publish(
            f"typed-{quote(key, safe='')}",
            packets.build_typed_table(published, key, layout),
        )

    run_concurrently(
        spark,
        [
            partial(write_typed_table, *entry)
            for entry in packets.get_packet_layouts(config).items()
        ],
    )
    return packets.decode_fields(published, config)


def packet_record_decoding(
    spark: SparkSession,
    tables: str,
    archive: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Decode the repeated records in each packet, using its record count."""
    return packets.decode_records(
        *_load_classified_packets_and_config(spark, tables, archive, ingested)
    )


def traffic_search(
    spark: SparkSession,
    tables: str,
    archive: str | None = None,
    searches: Sequence[PacketSearch] = SEARCHES,
    ingested: str | None = None,
) -> DataFrame:
    """Search all packets by direction and by a term in their raw bytes, name or text fields."""
    return traffic.search_packets(
        *_load_classified_packets_and_config(spark, tables, archive, ingested), searches
    )
