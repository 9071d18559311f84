"""Read the network traffic capture archive.

Each session is a folder ``traffic/<account>/<run>/``. Its ``session.json`` lists capture files, each of which contains
a header line followed by one packet per line: ``ticks;toServer;size;hex bytes[;sequence]``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    array_or_empty,
    aggregate_by,
)
from realmlake.functions.json_values import (
    int_member,
    long_member,
    member,
    parse_object,
    text_member,
    texts_member,
    time_member,
)
from realmlake.functions.times import plus_micros
from realmlake.plans.lookups import fits_broadcast
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.plans.sizes import spread
from realmlake.sources.text_files import explode_lines

METADATA_FILE = "session.json"
TICKS_PER_MICROSECOND = 10
PART_KEY = ("session_name", "part_name")
PACKET_KEY = (*PART_KEY, "line_no")
PACKET_COLUMNS = (*PACKET_KEY, "ts", "ticks", "to_server", "sequence_no", "data_hex")

# Validation errors for a capture line and their SQL conditions, in evaluation order.
LINE_PROBLEMS = {
    "too_few_fields": "tokens IS NULL",
    "bad_ticks": "ticks IS NULL",
    "bad_direction": "to_server IS NULL",
    "bad_size": "size IS NULL OR size < 3",
    "bad_bytes": r"NOT tokens RLIKE r'^\p{XDigit}{1,2}+(?: \p{XDigit}{1,2}+)*+\z'",
    "size_mismatch": "length(tokens) - length(replace(tokens, ' ')) + 1 != size",
}


def select_session_files(files: DataFrame) -> DataFrame:
    """Select the files directly under a session folder, adding ``session_name`` and ``file_name``."""
    session_files = files.where(
        "startswith(file_path, 'traffic/') AND size(split(file_path, '/')) = 4"
    )
    return derive(
        session_files,
        session_name="substring_index(substring_index(file_path, '/', 3), '/', -2)",
        file_name="substring_index(file_path, '/', -1)",
    )


def _parse_metadata(files: DataFrame) -> DataFrame:
    documents = with_columns_evaluated_once(
        select_session_files(files).where(f"endswith(file_path, '/{METADATA_FILE}')"),
        json=parse_object("body"),
    )
    season, episode = (
        f"coalesce({int_member(member('json', 'ClientVersion'), name)}, 0)"
        for name in ("Season", "Episode")
    )
    return documents.selectExpr(
        "session_name",
        "json IS NOT NULL AS readable",
        f"{text_member('json', 'AccountName')} AS account_name",
        f"{texts_member('json', 'CharacterNames')} AS character_names",
        f"{long_member('json', 'ServerId')} AS server_id",
        f"{text_member('json', 'RemoteEndPoint')} AS remote_end_point",
        f"try_cast(100L * {season} + {episode} AS int) AS client_version",
        f"{time_member('json', 'StartTimestamp')} AS started_at",
        f"{time_member('json', 'EndTimestamp')} AS ended_at",
        f"{long_member('json', 'PacketCount')} AS packet_count",
        f"{long_member('json', 'DroppedPacketCount')} AS dropped_count",
        f"array_distinct(array_compact({array_or_empty(texts_member('json', 'Parts'))})) AS parts",
    )


def read_sessions(files: DataFrame) -> DataFrame:
    """The metadata of every folder whose ``session.json`` is readable and has a start time."""
    return _parse_metadata(files).where("started_at IS NOT NULL").drop("readable")


def skipped_folders(files: DataFrame) -> DataFrame:
    """Return the folders that are not valid sessions, with the reason each was skipped."""
    folders = (
        select_session_files(files)
        .select("session_name")
        .distinct()
        .join(_parse_metadata(files), "session_name", "left")
    )
    reason = "CASE readable WHEN true THEN 'no_start_time' WHEN false THEN 'unreadable_metadata' ELSE 'no_metadata' END"
    return folders.where("started_at IS NULL").selectExpr(
        "session_name", f"{reason} AS reason"
    )


def index_sessions(files: DataFrame) -> DataFrame:
    """Return one row per session, with its folder size and the number of listed parts that are missing."""
    sessions = read_sessions(files)
    actual = select_session_files(files).selectExpr(
        "session_name", "file_name", "octet_length(body) AS size"
    )
    expected = sessions.selectExpr("session_name", "explode(parts)", "NULL")
    sizes = aggregate_by(
        actual.union(expected), ["session_name", "file_name"], size="max(size)"
    )
    folders = aggregate_by(
        sizes,
        ["session_name"],
        size_bytes="sum(size)",
        missing_parts="int(count_if(size IS NULL))",
    )
    return sessions.join(folders, "session_name").selectExpr(
        "session_name",
        "account_name",
        "server_id",
        "client_version",
        "started_at",
        "ended_at",
        "ended_at IS NULL AS running",
        "packet_count",
        "dropped_count",
        "size_bytes",
        "missing_parts",
    )


def explode_session_parts(sessions: DataFrame) -> DataFrame:
    """Return one row per listed capture file. ``part_no`` is the list index and orders a session's files."""
    return sessions.selectExpr(
        "session_name",
        "posexplode(parts) AS (part_no, part_name)",
        "started_at",
        "client_version",
    )


def select_part_files(files: DataFrame) -> DataFrame:
    """Return the output of ``select_session_files``, keyed by ``PART_KEY``."""
    return select_session_files(files).withColumnRenamed("file_name", "part_name")


def read_capture_lines(
    files: DataFrame, parts: DataFrame | None = None, *, dealt: bool = False
) -> DataFrame:
    """Return the parsed lines of ``parts`` (default: all listed parts), joined with their part's columns.

    File bodies are never shuffled. A small parts table is broadcast before parsing, which skips unlisted files; a
    large one is joined after parsing. Set ``dealt`` if the files already have enough partitions to be parsed in place.
    """
    parts = (
        materialize_as_parquet(explode_session_parts(read_sessions(files)))
        if parts is None
        else parts
    )
    part_files = select_part_files(files if dealt else spread(files)).select(
        *PART_KEY, "body"
    )
    if fits_broadcast(parts):
        return parse_capture_lines(part_files.join(F.broadcast(parts), list(PART_KEY)))
    return parse_capture_lines(part_files).join(parts, list(PART_KEY))


def parse_capture_lines(part_files: DataFrame) -> DataFrame:
    """Parse the lines of each ``body``, skipping the header. Only lines with a ``problem`` keep their raw text."""
    lines = explode_lines(part_files).where("line_no > 1")
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, fields="split(line, ';')"),
        ticks="try_cast(get(fields, 0) AS bigint)",
        to_server="map('true', true, 'false', false)[lower(trim(get(fields, 1)))]",
        size="try_cast(get(fields, 2) AS int)",
        tokens="get(fields, 3)",
        sequence_no="try_cast(get(fields, 4) AS bigint)",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in LINE_PROBLEMS.items()
    )
    return derive(
        with_columns_evaluated_once(
            parsed.drop("fields"), problem=f"CASE {when_clauses} END"
        ),
        line="nvl2(problem, line, NULL)",
    )


def select_valid_packets(lines: DataFrame) -> DataFrame:
    """Select the valid capture lines as ``PACKET_COLUMNS``, plus ``part_no`` and ``client_version``."""
    padded_hex = r"if(length(tokens) = 3 * size - 1, tokens, regexp_replace(tokens, r'\b\w\b', '0$0'))"
    packets = derive(
        lines.where("problem IS NULL"),
        ts=plus_micros("started_at", f"ticks div {TICKS_PER_MICROSECOND}"),
        data_hex=f"upper({padded_hex})",
    )
    return packets.select(*PACKET_COLUMNS, "part_no", "client_version")


def select_invalid_lines(lines: DataFrame) -> DataFrame:
    """Select the capture lines that failed validation, with the reason."""
    return lines.where("problem IS NOT NULL").selectExpr(
        *PACKET_KEY, "problem AS reason", "line"
    )


def read_packets(files: DataFrame, *, dealt: bool = False) -> DataFrame:
    """Read the valid packets of all sessions in ``files``."""
    return select_valid_packets(read_capture_lines(files, dealt=dealt))
