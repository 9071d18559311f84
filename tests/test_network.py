"""Tests for the traffic archive. All capture lines, valid and malformed, are synthetic."""

import json
import re
from datetime import timedelta
from itertools import batched
from pathlib import Path

import pytest

from realmlake.jobs import community, network
from realmlake.sources import traffic as captures
from realmlake.sources import traffic_writer
from realmlake.sources.results import open_result_table, read_result
from realmlake.sources.text_files import read_text_files, server_files
from tests.models import network as models
from tests.models.data import load
from tests.support import (
    START,
    TIGHT_LIMITS,
    assert_rows,
    collect_column,
    configured,
    definition,
    records,
    get_shuffle_columns,
)


def session(name: str, *lines: str, days_old: int = 0, **overrides) -> list[dict]:
    start = (START - timedelta(days_old)).isoformat()
    metadata = {
        "StartTimestamp": start,
        "EndTimestamp": start,
        "Parts": ["part-000.cap"],
        **overrides,
    }
    bodies = {
        "session.json": json.dumps(metadata),
        "part-000.cap": "\r\n".join([start, *lines]),
    }
    return [
        {"file_path": f"traffic/{name}/{file}", "body": body}
        for file, body in bodies.items()
    ]


def line(data_hex: str, to_server: bool = True) -> str:
    return f"0;{to_server};{len(data_hex.split())};{data_hex}"


def test_ingest_quarantines_malformed_lines_and_appends_only_new_packets(
    spark, folder, tmp_path
):
    malformed = {
        "1;True;3": "too_few_fields",
        "1.5;True;3;C1 03 3F": "bad_ticks",
        "1;yes;3;C1 03 3F": "bad_direction",
        "1;True;2;C1 02": "bad_size",
        "1;True;3;C1  03 3F": "bad_bytes",
        "1234567;True;6;C1 06 F1 01 01": "size_mismatch",
    }
    lines = [
        " 19 ; tRUE ; 3 ;c1 3 f;x;more",
        *malformed,
        line(" ".join(["0A"] * 60_000)),
    ]
    network.traffic_capture_ingest(
        spark, folder(server_files=session("a/1", *lines[:-1])), str(tmp_path)
    )
    packets_df = network.traffic_capture_ingest(
        spark, folder(server_files=session("a/1", *lines)), str(tmp_path)
    )
    assert_rows(
        packets_df.where("line_no = 2"),
        [
            (
                "a/1",
                "part-000.cap",
                2,
                START + timedelta(microseconds=1),
                19,
                True,
                None,
                "C1 03 0F",
            )
        ],
    )
    assert (
        packets_df.count(),
        spark.read.parquet(f"{tmp_path}/packets/version=1").count(),
    ) == (2, 1)
    assert_rows(
        read_result(spark, f"{tmp_path}/quarantine"),
        malformed.items(),
        "line",
        "reason",
    )


def test_folders_without_valid_metadata_are_reported_as_skipped(
    spark, folder, tmp_path
):
    files = [
        *session("a/good", Parts=["x", "x"]),
        *session("a/undated", StartTimestamp="soon"),
        session("a/bare")[1],
    ]
    files.append({"file_path": "traffic/a/cut/session.json", "body": '{"Parts": ['})
    sessions_df = network.traffic_session_index(
        spark, folder(server_files=files), str(tmp_path)
    )
    assert_rows(
        sessions_df,
        [("a/good", 0, 1)],
        "session_name",
        "client_version",
        "missing_parts",
    )
    reasons = [
        ("a/undated", "no_start_time"),
        ("a/bare", "no_metadata"),
        ("a/cut", "unreadable_metadata"),
    ]
    assert_rows(read_result(spark, f"{tmp_path}/skipped_folders"), reasons)


def test_archive_round_trip_preserves_packet_order(spark, tiny_tables, tmp_path):
    network.traffic_archive_write(spark, tiny_tables, str(tmp_path), part_limits=[300])
    reloaded_df = network.traffic_capture_ingest(
        spark, tiny_tables, archive=f"{tmp_path}/archive_300/version=0"
    )
    actual = sorted(tuple(row.values()) for row in records(reloaded_df))
    expected = sorted(models.traffic_capture_ingest(load(tiny_tables)))
    assert [(row[0], *row[3:]) for row in actual] == [
        (row[0], *row[3:]) for row in expected
    ]
    for part in tmp_path.rglob("*.cap"):
        metadata = json.loads(part.with_name("session.json").read_text())
        assert part.name in metadata["Parts"]
        assert part.read_text().splitlines()[0] == metadata["StartTimestamp"]


def test_session_names_cannot_cause_path_traversal(spark, folder, tmp_path):
    names = ["../..", "_a/.b", "/", "c:d/e\\f", "100%/Öl 林"]
    tables = folder(
        server_files=[
            file for name in names for file in session(name, line("C1 03 3F"))
        ]
    )
    parts_df = network.traffic_archive_write(
        spark, tables, f"{tmp_path}/deep/output", part_limits=[1]
    )
    assert_rows(parts_df, [(name, 1) for name in names], "session_name", "packets")
    output_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(output_files) == 2 * len(names)
    assert {path.parents[2] for path in output_files} == {
        tmp_path / "deep/output/archive_1/version=0"
    }


def test_expired_sessions_do_not_count_against_the_budget(spark, folder):
    padding = "x" * 600
    files = [
        file
        for age in (31, 30, 1)
        for file in session(f"a/{age}", padding, days_old=age)
    ]
    tables = folder(
        server_files=files + session("a/open", days_old=40, EndTimestamp=None)
    )
    retention_df = network.traffic_archive_retention(
        spark, tables, as_of=START, budgets={"small": 1200}
    )
    assert collect_column(retention_df, "verdict", "started_at") == [
        "running",
        "expired",
        "evicted",
        "kept",
    ]


def test_session_tail_computes_packet_loss_from_preceding_sequence_number(
    spark, folder
):
    lines = [
        line("C1 03 3F") + sequence_suffix for sequence_suffix in (";4", "", ";7", ";2")
    ]
    tail_df = network.traffic_session_tail(
        spark, folder(server_files=session("a/1", *lines)), count=3
    )
    assert_rows(tail_df, [(3, None), (2, 2), (1, 0)], "from_end", "lost_before")


def test_packet_definition_selection_rules(spark, folder):
    def make_packet_def(key, version, size, default=None):
        layout = [{"field_type": "bits", "start_at": 3, "default_value": default}]
        return definition(
            "packet",
            key,
            direction="to_server",
            lead_byte=0xC1,
            code=1,
            client_version=version,
            byte_count=size,
            layout=layout,
        )

    config = [
        make_packet_def("old", 75, 3),
        make_packet_def("seven", 95, 4, 7),
        make_packet_def("eight", 100, 4, 8),
        make_packet_def("eight_too", 700, 4, 8),
    ]
    lines = [
        line("C1 03 01"),
        line("C1 04 01 07"),
        line("C1 04 01 08"),
        line("C1 04 01 09"),
        line("C1 03 01", False),
    ]
    files = [
        *session("a/new", *lines, ClientVersion={"Episode": 97}),
        *session("a/exact", lines[0], ClientVersion={"Season": 1}),
    ]
    expected = [
        ("old", "length"),
        ("seven", "defaults"),
        ("eight", "oldest"),
        ("seven", "newest"),
        (None, "unknown"),
        ("eight", "version"),
    ]
    assert_rows(
        network.packet_classification(
            spark, folder(game_config=config, server_files=files)
        ),
        expected,
        "packet_key",
        "chosen_by",
    )


def test_decoding_writes_a_typed_table_per_definition(spark, folder, tmp_path):
    fields = [
        ("x", "bits", 3),
        ("x", "u16be", 3),
        ("Is On", "bool", 4),
        ("name", "text", 3),
        ("late", "f32le", 3),
    ]
    layout = [
        {"field_name": name, "field_type": field_type, "start_at": offset}
        for name, field_type, offset in fields
    ]
    move_def = definition(
        "packet",
        "a/move",
        direction="both",
        lead_byte=0xC1,
        code=0x15,
        client_version=0,
        layout=layout,
    )
    network.packet_field_decoding(
        spark,
        folder(
            game_config=[move_def], server_files=session("a/1", line("C1 05 15 41 43"))
        ),
        str(tmp_path),
    )
    typed_df = read_result(spark, f"{tmp_path}/typed-a%2Fmove")
    assert typed_df.dtypes[4:] == [
        ("x", "smallint"),
        ("x_2", "int"),
        ("is_on", "boolean"),
        ("name", "string"),
        ("late", "double"),
    ]
    assert_rows(typed_df, [(0x41, 0x4143, True, "AC", None)], *typed_df.columns[4:])


def test_directory_source_matches_table_source(spark, folder, tmp_path):
    files = [
        *session("_a/.run", line("C1 03 3F"), Parts=["part-000.cap", "_empty.cap"]),
        *session("b/_run"),
    ]
    files += [{"file_path": "traffic/_a/.run/_empty.cap", "body": ""}]
    files += [
        {"file_path": f"logs/s/{name}.log", "body": "disk full"}
        for name in ("a", "_b", ".c", "_d/e f%")
    ]
    for file in files:
        (tmp_path / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["file_path"]).write_bytes(file["body"].encode())
    tables = folder(server_files=files)
    sessions = records(network.traffic_session_index(spark, tables))
    assert [row["missing_parts"] for row in sessions] == [0, 0]
    assert_rows(
        network.traffic_session_index(spark, tables, archive=f"{tmp_path}/traffic"),
        sessions,
    )
    assert (
        network.traffic_capture_ingest(
            spark, tables, archive=f"{tmp_path}/traffic"
        ).count()
        == 1
    )
    assert (
        community.server_log_search(
            spark, tables, term="full", logs=f"{tmp_path}/logs"
        ).count()
        == 4
    )


def test_rerun_parses_only_changed_files_and_downstream_jobs_reuse_output(
    spark, folder, tmp_path
):
    for line_count in (1, 2, 2):
        files = session("a/same", line("C1 03 3F")) + session(
            "a/growing", *[line("C1 03 3F")] * line_count
        )
        network.traffic_capture_ingest(spark, folder(server_files=files), str(tmp_path))
    parsed_files_df = open_result_table(spark, f"{tmp_path}/parsed_files").history()
    assert_rows(
        parsed_files_df,
        [("a/same", 0), ("a/growing", 0), ("a/growing", 1)],
        "session_name",
        "version",
    )
    assert (
        network.packet_classification(spark, folder(), ingested=str(tmp_path)).count()
        == 3
    )


def test_file_bodies_are_not_shuffled_with_auto_broadcast_disabled(
    spark, tiny_tables, tight_limits, monkeypatch
):
    monkeypatch.setattr(captures, "spread", lambda df: df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        packets_df = captures.read_packets(server_files(spark, tiny_tables, "traffic"))
        plan = spark._jvm.PythonSQLUtils.explainString(
            packets_df._jdf.queryExecution(), "formatted"
        )
    shuffles = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffles and not any("body#" in columns for columns in shuffles)


def test_part_order_is_preserved_beyond_1000_parts(spark, folder, tmp_path):
    tables = folder(
        server_files=session(
            "a/1", *(f"{ticks};True;3;C1 03 3F" for ticks in range(1100))
        )
    )
    assert (
        network.traffic_archive_write(
            spark, tables, str(tmp_path), part_limits=[1]
        ).count()
        == 1100
    )
    network.traffic_archive_write(
        spark, tables, str(tmp_path), f"{tmp_path}/archive_1/version=0", [10**6]
    )
    lines = (
        (tmp_path / "archive_1000000/version=0/a/1/part-000.cap")
        .read_text()
        .splitlines()[1:]
    )
    assert [int(text.split(";")[0]) for text in lines] == list(range(1100))


@pytest.mark.parametrize(
    ("file", "sound", "damaged", "differing"),
    [
        ("part-000.cap", "C1 03 02", "C1 03 FF", 2),
        ("part-000.cap", "C1 03 02", "C1 03 02;0", 2),
        ("part-000.cap", "01\n0;True;3;C1 03 02", "02\n0;True;3;C1 03 01", 4),
        ("part-001.cap", "0;True;3;C1 03 03\n", "", 1),
        (
            "session.json",
            '"part-000.cap", "part-001.cap"',
            '"part-001.cap", "part-000.cap"',
            6,
        ),
    ],
)
def test_corrupted_archive_is_not_published(
    spark, folder, tmp_path, monkeypatch, file, sound, damaged, differing
):
    def corrupt_and_read(spark, staging_dir, area):
        # Inject synthetic corruption into the staged file.
        path = Path(staging_dir, "a/1", file)
        path.write_text(path.read_text().replace(sound, damaged))
        return read_text_files(spark, staging_dir, area)

    monkeypatch.setattr(traffic_writer, "read_text_files", corrupt_and_read)
    tables = folder(
        server_files=session("a/1", *(line(f"C1 03 0{i}") for i in (1, 2, 3)))
    )
    with pytest.raises(OSError, match=f"^{differing} packets"):
        network.traffic_archive_write(spark, tables, str(tmp_path), part_limits=[30])
    assert not list(tmp_path.glob("archive_30/version=*"))


def test_verifying_valid_archive_does_not_shuffle_files_or_packets(
    spark, folder, monkeypatch
):
    df_class, shuffles = type(spark.range(0)), []
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df, original=df_class.count: shuffles.extend(get_shuffle_columns(df))
        or original(df),
    )
    network.traffic_archive_write(
        spark, folder(server_files=session("a/1", line("C1 03 3F"))), part_limits=[1]
    )
    assert shuffles and not any(columns & {"body", "data_hex"} for columns in shuffles)


@pytest.mark.parametrize(("limits", "gatherings"), [({}, 0), (TIGHT_LIMITS, 2)])
def test_packets_are_sorted_once_for_all_limits(
    spark, folder, monkeypatch, limits, gatherings
):
    def track_shuffles(action):
        return lambda df, *args: shuffles.extend(get_shuffle_columns(df)) or action(
            df, *args
        )

    shuffles = []
    for name in ("checkpoint", "write_text_files"):
        monkeypatch.setattr(
            traffic_writer, name, track_shuffles(getattr(traffic_writer, name))
        )
    with configured(spark, limits):
        network.traffic_archive_write(
            spark, folder(server_files=session("a/1", *[line("C1 03 3F")] * 20))
        )
    assert (
        sum(bool(columns & {"data_hex", "part_name"}) for columns in shuffles)
        == 1 + gatherings
    )


@pytest.mark.parametrize("limits", [{}, TIGHT_LIMITS])
def test_parts_are_not_split_at_batch_or_band_boundaries(
    spark, folder, tmp_path, limits
):
    lines = [
        f"{ticks};True;3;C1 03 3F" + ";7" * (ticks % 2) for ticks in range(-50, -20)
    ]
    repeated = session("a/repeated", *lines[:3])
    files = [
        *session("a/long", *lines),
        *repeated,
        repeated[1],
        *session("a/empty"),
        *session("a/bad", "no packet"),
    ]
    files += [
        session("a/null")[0],
        {"file_path": "traffic/a/null/part-000.cap", "body": None},
    ]
    with configured(
        spark, {**limits, "spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    ):
        network.traffic_archive_write(
            spark, folder(server_files=files), str(tmp_path), part_limits=[100]
        )
    expected = {
        "long": lines,
        "repeated": sorted(lines[:3] * 2, key=lines.index),
        "empty": [],
        "bad": [],
        "null": [],
    }
    for name, expected_lines in expected.items():
        session_dir = tmp_path / "archive_100/version=0/a" / name
        parts = json.loads((session_dir / "session.json").read_text())["Parts"]
        assert [
            tuple((session_dir / part).read_text().splitlines()[1:]) for part in parts
        ] == list(batched(expected_lines, 5))


def test_archive_without_sessions_has_no_parts(spark, folder):
    assert network.traffic_archive_write(spark, folder(), part_limits=[1]).isEmpty()
