"""Write packets as a traffic archive, in the format that ``traffic`` reads."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.numbers import span
from realmlake.functions.times import format_iso, plus_micros
from realmlake.plans.folds import (
    TransitionSummary,
    StateMachine,
    repartition_and_sort,
    fold,
)
from realmlake.plans.ordered import IN_HOT_GROUP, Ordered, group_and_order, running_sum
from realmlake.plans.scratch import checkpoint
from realmlake.sources.storage import Location
from realmlake.sources.text_files import (
    sanitize_path,
    read_text_files,
    write_text_files,
)
from realmlake.sources.traffic import (
    METADATA_FILE,
    PACKET_COLUMNS,
    PART_KEY,
    TICKS_PER_MICROSECOND,
    read_packets,
)

PART_BYTES = 50 * 1024 * 1024

_LINE = r"""concat(
    concat_ws(';', ticks, if(to_server, 'True', 'False'), (length(data_hex) + 1) div 3, data_hex, sequence_no), '\n'
)"""
# The session start can be derived from any packet, and takes far less shuffle space than per-packet timestamps.
_STARTED_AT = plus_micros("ts", f"-(ticks div {TICKS_PER_MICROSECOND})")
_PART_NAME = "format_string('part-%03d.cap', {})"
# Include ``part_no`` to verify part order too, since file names no longer sort correctly from part-1000.cap on.
_COMPARED = (*PACKET_COLUMNS, "part_no")


def sort_session_packets(packets: DataFrame) -> Ordered:
    """Sort and checkpoint each session's packets, with cumulative ``bytes_so_far`` for splitting at any size limit."""
    ordered = group_and_order(packets, ["session_name"], ["part_no", "line_no"]).derive(
        started_at=_STARTED_AT
    )
    projected = ordered.keep(
        "part_no",
        "line_no",
        "started_at",
        "ticks",
        "to_server",
        "sequence_no",
        "data_hex",
    )
    return repartition_and_sort(
        projected.scan(bytes_so_far=running_sum(f"octet_length({_LINE})"))
    ).apply(checkpoint)


def assign_parts(
    packets: DataFrame | Ordered, limit_bytes: int = PART_BYTES
) -> DataFrame:
    """Format each packet's ``line`` and assign a new ``part_name`` and ``line_no``, rolling over at ``limit_bytes``.

    Output of ``sort_session_packets`` is not sorted again. Each part's rows are contiguous and sorted in one partition.
    """
    # State: (part number, next line number, ``bytes_so_far`` threshold at which the part rolls over).
    initial_state = 0, 2, limit_bytes

    def step(state, bytes_so_far):
        part_no, line_no, rollover_at = state or initial_state
        if bytes_so_far < rollover_at:
            return (part_no, line_no + 1, rollover_at), (part_no, line_no)
        return (part_no + 1, 2, bytes_so_far + limit_bytes), (part_no, line_no)

    def summarize(summary, bytes_so_far):
        _, line_count = summary or (0, 0)
        return (bytes_so_far, line_count + 1), ()

    def apply_summary(summary, state):
        (bytes_so_far, line_count), (part_no, line_no, rollover_at) = (
            summary,
            state or initial_state,
        )
        return (
            (part_no, line_no + line_count, rollover_at)
            if bytes_so_far < rollover_at
            else NotImplemented
        )

    rule = StateMachine(
        step,
        ["bytes_so_far"],
        "new_part_no int, new_line_no int",
        TransitionSummary(summarize, apply_summary),
    )
    return derive(
        _assign_and_colocate_parts(
            packets if isinstance(packets, Ordered) else sort_session_packets(packets),
            rule,
        ),
        part_no="new_part_no",
        part_name=_PART_NAME.format("new_part_no"),
        line_no="new_line_no",
        ts=plus_micros("started_at", f"ticks div {TICKS_PER_MICROSECOND}"),
        line=_LINE,
    ).select(*_COMPARED, "line")


def _assign_and_colocate_parts(ordered: Ordered, rule: StateMachine) -> DataFrame:
    """Number packets in their current partitions. Only hot sessions, split into bands, need repartitioning by part."""
    if not ordered.has_bands:
        return fold(ordered, rule, arranged=True).rows
    hot_rows = fold(ordered.where(IN_HOT_GROUP), rule, arranged=True).rows
    other_rows = fold(ordered.where(f"NOT {IN_HOT_GROUP}"), rule, arranged=True).rows
    partition_cols = ("session_name", "new_part_no")
    return (
        hot_rows.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "new_line_no")
        .union(other_rows)
    )


def summarize_parts(assigned: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_parts`` to one row per part. ``size_bytes`` excludes the header line."""
    return aggregate_by(
        assigned,
        ["session_name", "part_name"],
        packets="count(*)",
        size_bytes="sum(octet_length(line))",
        first_ticks="min_by(ticks, line_no)",
        last_ticks="max_by(ticks, line_no)",
    )


def build_archive_files(assigned: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the rows for ``write_text_files``: one per line from ``assign_parts`` and one per metadata file."""
    counts = aggregate_by(
        assigned.where("line_no = 2"), ["session_name"], part_count="count(*)"
    )
    metadata = f"""to_json(named_struct(
        'AccountName', account_name, 'CharacterNames', character_names, 'ServerId', server_id,
        'RemoteEndPoint', remote_end_point,
        'ClientVersion', named_struct('Season', client_version div 100, 'Episode', client_version % 100),
        'StartTimestamp', {format_iso('started_at')},
        'EndTimestamp', if(ended_at IS NULL, NULL, {format_iso('ended_at')}),
        'PacketCount', packet_count, 'DroppedPacketCount', dropped_count,
        'Parts', transform({span(0, 'part_count - 1')}, part -> {_PART_NAME.format('part')})
    ), map('pretty', 'true', 'ignoreNullFields', 'false'))"""
    return assigned.selectExpr(
        "if(line_no = 2, concat(session_name, '/', part_name), NULL) AS file_path",
        f"if(line_no = 2, concat({format_iso(_STARTED_AT)}, '\\n', line), line) AS body",
    ).union(
        sessions.join(counts, "session_name", "left").selectExpr(
            f"concat(session_name, '/{METADATA_FILE}')", metadata
        )
    )


def _count_mismatched_packets(expected: DataFrame, found: DataFrame) -> int:
    """Count the packets that have no identical packet at the same position on the other side.

    Matching packets cancel out in the per-part count and checksum, so packets are shuffled only if some part differs.
    """
    combined = expected.selectExpr(*_COMPARED, "1 AS side").union(
        found.selectExpr(*_COMPARED, "-1")
    )
    diffs = aggregate_by(
        combined,
        PART_KEY,
        surplus="sum(side)",
        checksum=f"bit_xor(xxhash64({', '.join(_COMPARED)}))",
    )
    if not diffs.where("surplus != 0 OR checksum != 0").count():
        return 0
    return (
        aggregate_by(combined, _COMPARED, surplus="sum(side)")
        .where("surplus != 0")
        .count()
    )


def write_archive(
    packets: DataFrame | Ordered,
    sessions: DataFrame,
    folder: Location,
    limit_bytes: int = PART_BYTES,
) -> DataFrame:
    """Write a new archive and return its per-part summary. It is committed only after read-back verification."""
    assigned = checkpoint(assign_parts(packets, limit_bytes))
    with folder.staged() as staging:
        write_text_files(build_archive_files(assigned, sessions), staging)
        expected = derive(assigned, session_name=sanitize_path("session_name"))
        found = read_packets(
            read_text_files(folder.spark, staging.path, "traffic"), dealt=True
        )
        if mismatch_count := _count_mismatched_packets(expected, found):
            raise OSError(
                f"{mismatch_count} packets of the archive in {staging.path} did not read back as written"
            )
    return summarize_parts(assigned)
