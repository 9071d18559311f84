import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from realmlake import settings
from realmlake.jobs import backups
from realmlake.operators import documents
from realmlake.sources import snapshots, zip_archives
from realmlake.sources.config_document import read_config_document
from realmlake.sources.results import read_result
from realmlake.sources.schemas import DATABASE_TABLES
from realmlake.sources.storage import Location
from realmlake.sources.tables import read_table, read_tables
from tests.models.data import load
from tests.support import (
    assert_rows,
    configured,
    definition,
    records,
    get_shuffle_columns,
)


def test_export_nests_children_in_id_order_with_catalog_references(
    spark, folder, tmp_path
):
    items = [
        {
            "item_id": 10,
            "character_id": 1,
            "account_id": 2,
            "item_key": "axe",
            "item_options": [("luck", 0), (None, 1)],
        },
        {"item_id": 9, "character_id": 1},
        {"item_id": 8, "character_id": 77, "account_id": 1},
    ]
    input_dir = folder(
        player_accounts=[{"login_name": "Ölaf"}, {}],
        player_characters=[{"account_id": 1}, {}],
        stored_items=items,
    )
    export_df = backups.account_backup_export(spark, input_dir, str(tmp_path))
    assert_rows(
        export_df.drop("document"),
        [(1, "Account_1.json", 1, 2, 1), (2, "Account_2.json", 0, 0, 0)],
    )
    inventory = [
        {"$id": "9", "Slot": 0, "Level": 0, "Definition": None, "Options": []},
        {
            "$id": "10",
            "Slot": 0,
            "Level": 0,
            "Definition": {"$ref": "axe"},
            "Options": [{"$ref": "luck"}],
        },
    ]
    character = {
        "$id": "1",
        "Name": "name",
        "Level": None,
        "Definition": {"$ref": "class"},
        "Items": inventory,
    }
    entries = (
        zipfile.Path(archive, "Account_1.json")
        for archive in tmp_path.glob("archives/version=0/*.zip")
    )
    documents = [json.loads(entry.read_bytes()) for entry in entries if entry.exists()]
    assert documents == [
        {"$id": "1", "Name": "Ölaf", "Items": [], "Characters": [character]}
    ]


def test_fresh_backup_diff_reports_only_orphaned_rows(spark, tables, tmp_path):
    export_df = backups.account_backup_export(spark, tables, str(tmp_path))
    exported_count = export_df.selectExpr(
        "sum(1 + character_count + item_count)"
    ).first()[0]
    live_count = sum(
        len(load(tables).table(name))
        for name in ("player_accounts", "player_characters", "stored_items")
    )
    diff_df = backups.backup_diff(
        spark, tables, archives=f"{tmp_path}/archives/version=0"
    )
    assert_rows(diff_df, [("added",)] * (live_count - exported_count), "change")


def test_incomplete_export_publishes_no_archives(
    spark, tiny_tables, tmp_path, monkeypatch
):
    original_write = backups.write_archives
    monkeypatch.setattr(
        backups,
        "write_archives",
        lambda df, location: original_write(df.limit(3), location),
    )
    with pytest.raises(OSError, match="not exactly once"):
        backups.account_backup_export(spark, tiny_tables, str(tmp_path))
    assert not list(tmp_path.glob("archives/version=*"))


def test_restore_is_idempotent_and_reports_invalid_data(spark, folder, tmp_path):
    # The malformed entries are synthetic test data.
    item = {
        "$id": "5",
        "Level": "high",
        "Definition": {"$ref": ""},
        "Options": [{"$ref": "luck"}, 7, {"$ref": "gone"}],
    }
    account = {
        "$id": "1",
        "Items": [item, None],
        "Characters": [{"$id": 2, "Items": [item]}],
    }
    entries = [
        {"body": body}
        for body in (
            '{"$id": "1", "Name": "older"}',
            json.dumps(account),
            '{"$id": "2"',
            "{}",
        )
    ]
    input_dir = folder(
        game_config=[definition("option", "luck")],
        backup_entries=[*entries, {"entry_name": "Notes.txt"}],
    )
    for _ in range(2):
        objects_df = backups.account_backup_restore(spark, input_dir, str(tmp_path))
    assert_rows(
        objects_df,
        [
            ("account", 1, *[None] * 6, [], 0),
            ("item", 5, "account", 1, *[None] * 4, ["luck"], 2),
        ],
    )
    assert [
        read_result(spark, f"{tmp_path}/{name}").count()
        for name in ("accounts", "characters", "items")
    ] == [1, 0, 1]
    assert_rows(
        read_result(spark, f"{tmp_path}/dangling_references"),
        [("item", 5, ""), ("item", 5, "gone")],
    )
    assert_rows(
        read_result(spark, f"{tmp_path}/quarantine"),
        [("no_json_object",), ("no_integer_id",)],
        "reason",
    )


def test_config_round_trips_as_single_document(spark, tables, tmp_path):
    export_df = backups.config_document_export(spark, tables, str(tmp_path))
    config_df = read_table(spark, tables, "game_config")
    path = tmp_path / "document/version=0"
    document = json.loads(
        "".join(part.read_text() for part in sorted(path.glob("part-*")))
    )
    assert [record["$id"] for record in document["Records"]] == sorted(
        load(tables).by_id("game_config")
    )
    assert any(
        {"$ref": "state-world"} in (record.get("state_def", {}).get("allows") or [])
        for record in document["Records"]
    )
    assert sorted(map(str, records(read_config_document(spark, str(path))))) == sorted(
        map(str, records(config_df))
    )
    assert export_df.where("restored").count() == config_df.count()


def test_snapshot_round_trips_all_tables(spark, odd_tables, tmp_path):
    snapshot_df = backups.database_snapshot(spark, odd_tables, str(tmp_path))
    assert_rows(
        backups.database_restore(
            spark, f"{tmp_path}/snapshot/version=0", str(tmp_path)
        ),
        records(snapshot_df),
    )
    for name in DATABASE_TABLES:
        source_df, restored_df = (
            read_table(spark, path, name)
            for path in (odd_tables, f"{tmp_path}/database/version=0")
        )
        assert sorted(map(str, records(restored_df))) == sorted(
            map(str, records(source_df))
        )


def test_restore_migrates_older_schema(spark, frame, tmp_path):
    legacy_tables = {
        "player_accounts": frame("player_accounts", [{}]).drop("chat_ban_until")
    }
    with pytest.raises(ValueError, match="do not fit"):
        snapshots.write_snapshot(spark, legacy_tables, f"{tmp_path}/snapshot")
    snapshots.write_snapshot(
        spark, legacy_tables, f"{tmp_path}/snapshot", ["0001_initial"]
    )
    restored_tables = snapshots.restore_snapshot(
        spark, f"{tmp_path}/snapshot", f"{tmp_path}/target"
    )
    assert_rows(
        restored_tables["player_accounts"], [(1, None)], "account_id", "chat_ban_until"
    )


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        ({"format_version": 1}, "format version 1"),
        ({"migrations": ["9999_unknown"]}, "9999_unknown"),
        ({"tables": {"stored_items": {"bytes": 1}}}, "stored_items is missing"),
        ({"tables": {"guilds": {"bytes": 1}}}, "guilds is missing or incomplete"),
        ({"tables": None}, "unreadable"),
    ],
)
def test_restore_of_invalid_snapshot_reports_reason_and_writes_nothing(
    spark, frame, tmp_path, change, reason
):
    snapshots.write_snapshot(
        spark, {"guilds": frame("guilds", [{}])}, f"{tmp_path}/snapshot"
    )
    manifest_path = Path(tmp_path, "snapshot", snapshots.MANIFEST)
    manifest_path.write_text(json.dumps(json.loads(manifest_path.read_text()) | change))
    manifest_path.with_name(f".{manifest_path.name}.crc").unlink()
    with pytest.raises(snapshots.SnapshotRestoreError, match=reason):
        snapshots.restore_snapshot(spark, f"{tmp_path}/snapshot", f"{tmp_path}/target")
    assert [entry.name for entry in tmp_path.iterdir()] == ["snapshot"]


def test_account_exceeding_variant_size_limit_round_trips(spark, folder, tmp_path):
    items = [{"account_id": 1, "item_key": "k" * 100_000}] * 1400
    input_dir = folder(player_accounts=[{}], stored_items=items)
    with configured(spark, {"spark.sql.parquet.columnarReaderBatchSize": 100}):
        export_df = backups.account_backup_export(spark, input_dir, str(tmp_path))
        assert_rows(
            export_df.selectExpr("octet_length(document) > 140e6", "item_count"),
            [(True, 1400)],
        )
        assert backups.backup_diff(
            spark, input_dir, archives=f"{tmp_path}/archives/version=0"
        ).isEmpty()


def test_references_resolve_against_large_config(spark, folder):
    config_df = spark.range(100_001).selectExpr("string(id) AS config_key")
    items = [{"item_key": "100000", "item_options": [("7", 0), ("100001", 0)]}]
    live_dfs = read_tables(
        spark,
        folder(stored_items=items),
        "player_accounts",
        "player_characters",
        "stored_items",
    )
    resolved_df = documents.flatten_live_tables(*live_dfs, config_df)
    assert_rows(
        resolved_df,
        [("100000", ["7"], ["100001"])],
        "definition_key",
        "option_keys",
        "dangling_keys",
    )


@pytest.mark.parametrize("joined", [False, True])
def test_reference_resolution_joins_only_when_config_exceeds_threshold(
    spark, folder, joined
):
    # The edge-case keys are synthetic test data.
    edge_case_keys = [
        "",
        "NULL",
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "two\nlines\0",
        "Öl 林 🗡",
    ]
    config = [
        {"config_key": key}
        for key in (*edge_case_keys, *map(str, range(1000)), "7", None)
    ]
    items = [
        {"item_key": "999", "item_options": [(key, 0) for key in edge_case_keys]},
        {
            "item_key": "1000",
            "item_options": [("7", 0), (None, 0), None, ("7", 0), ("7 ", 0)],
        },
        {},
    ]
    input_dir = folder(stored_items=items, game_config=config)
    input_dfs = read_tables(
        spark,
        input_dir,
        "player_accounts",
        "player_characters",
        "stored_items",
        "game_config",
    )
    with configured(spark, {settings.MAX_FLAG_ROWS.key: 1000} if joined else {}):
        resolved_df = documents.flatten_live_tables(*input_dfs)
    assert ("Join" in resolved_df._jdf.queryExecution().simpleString()) == joined
    expected = [
        ("999", edge_case_keys, []),
        (None, ["7", "7"], ["1000", "7 "]),
        (None, [], []),
    ]
    assert_rows(resolved_df, expected, "definition_key", "option_keys", "dangling_keys")


def make_object_states_df(spark, *states: dict):
    types = (
        "string",
        "bigint",
        "string",
        "bigint",
        "string",
        "int",
        "int",
        "string",
        "array<string>",
    )
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in zip(documents.OBJECT_COLUMNS, types)
    )
    return spark.createDataFrame(
        [{"entity": "item", "option_keys": [], **state} for state in states], schema
    )


def test_diff_uses_single_shuffle(spark):
    assert (
        len(
            get_shuffle_columns(
                documents.diff_objects(
                    make_object_states_df(spark, {}), make_object_states_df(spark, {})
                )
            )
        )
        == 1
    )


def test_diff_handles_nulls_duplicate_ids_and_empty_inputs(spark):
    # One case per object: (old states, new states, expected changed fields).
    cases = [
        ([{}, {}], [{}, {}], []),
        ([{"option_keys": ["a", "b"]}], [{"option_keys": ["b", "a"]}], []),
        ([{"option_keys": ["a", "a"]}], [{"option_keys": ["a"]}], ["options"]),
        ([{"option_keys": ['a","b']}], [{"option_keys": ["a", "b"]}], ["options"]),
        ([{"option_keys": None}], [{}], ["options"]),
        ([{"object_name": ""}, {}, {"object_level": 0}], [{}], ["level", "name"]),
        (
            [{}],
            [{"parent_entity": "account"}, {"definition_key": "axe"}],
            ["definition", "parent"],
        ),
        ([{"slot": 1}, {"slot": 2}], [{"slot": 1}, {"slot": 2}], ["slot"]),
    ]
    old, new = (
        [{"object_id": i, **row} for i, case in enumerate(cases) for row in case[side]]
        for side in (0, 1)
    )
    old += [{}, {"object_id": -1, "slot": 1}, {"object_id": -1, "slot": 2}]
    new += [{}, {"slot": 1}, {"entity": "account", "object_id": -1}]
    expected = [
        ("item", i, "changed", fields)
        for i, (_, _, fields) in enumerate(cases)
        if fields
    ]
    expected += [("item", None, "removed", []), ("item", -1, "removed", [])]
    expected += [("item", None, "added", []), ("account", -1, "added", [])]
    assert_rows(
        documents.diff_objects(
            make_object_states_df(spark, *old), make_object_states_df(spark, *new)
        ),
        expected,
    )
    empty_df = make_object_states_df(spark)
    single_row_df = make_object_states_df(spark, {"object_id": 1})
    assert_rows(
        documents.diff_objects(empty_df, single_row_df), [("item", 1, "added", [])]
    )
    assert_rows(documents.diff_objects(empty_df, empty_df), [])


def test_server_restore_rebuilds_tables_from_archives(spark, odd_tables, tmp_path):
    objects = records(backups.server_backup_restore(spark, odd_tables, str(tmp_path)))
    data = load(odd_tables)
    accounts = data.by_id("player_accounts")
    config = data.by_id("game_config")
    exported_characters = [
        row for row in data.table("player_characters") if row.account_id in accounts
    ]
    expected_tables = {
        "game_config": data.table("game_config"),
        "config_updates": data.table("config_updates"),
        "castle_guilds": [
            row for row in data.table("guilds") if row.castle_id is not None
        ],
        "characters": exported_characters,
        "faction_members": [
            row for row in exported_characters if row.faction is not None
        ],
    }
    for name, rows in expected_tables.items():
        df = spark.read.parquet(f"{tmp_path}/full/database/version=0/{name}.parquet")
        df = df.drop("entry_name", "dangling_keys")
        assert sorted(map(str, records(df))) == sorted(
            str({key: row[key] for key in df.columns}) for row in rows
        )
    assert {row["entity"] for row in objects if row["scenario"] != "full"} == {
        "config",
        "update",
        "castle_guild",
    }
    assert {
        tuple(row.values())[2:] for row in objects if row["entity"] == "character"
    } == {
        (
            str(row.character_id),
            f"Account_{row.account_id}.json",
            config.get(row.class_key, {}).get("caption"),
        )
        for row in exported_characters
    }


def test_restore_rejects_backup_without_recognized_entries(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "backup.zip", "w") as archive:
        archive.writestr("Notes_1.json", "{}")
    with pytest.raises(snapshots.SnapshotRestoreError, match="no entry"):
        backups.server_restore(spark, str(tmp_path), f"{tmp_path}/target")
    assert not (tmp_path / "target").exists()


@pytest.mark.parametrize("sizes", [[], [20_000], [20_000, 20_000, 1]])
def test_partition_rolls_over_to_new_archive_at_entry_limit(spark, tmp_path, sizes):
    fragments_df = spark.range(sum(sizes)).selectExpr(
        "format_string('Note_%05d.json', id) AS entry_name",
        "posexplode(array('[', string(id), ']')) AS (place, text)",
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        zip_archives.write_archives(fragments_df, Location(spark, str(tmp_path)))
    assert [
        len(zipfile.ZipFile(archive).infolist())
        for archive in sorted(tmp_path.iterdir())
    ] == sizes
    entries = records(zip_archives.read_archives(spark, str(tmp_path)))
    assert [
        (row["entry_name"], row["body"])
        for row in sorted(entries, key=lambda row: row["entry_id"])
    ] == [(f"Note_{i:05d}.json", f"[{i}]") for i in range(sum(sizes))]


def test_large_entries_are_read_in_size_limited_batches(tmp_path):
    bodies = [
        "x" * length for length in (20_000_000, 7_000_000, 7_000_000, 7_000_000, 0)
    ]
    with zipfile.ZipFile(tmp_path / "backup.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for i, body in enumerate(bodies):
            archive.writestr(f"Note_{i}.json", body)
    archive_listing = pa.record_batch({"path": ["backup.zip"], "archive_no": [0]})
    batches = list(zip_archives._unzip(f"file:{tmp_path}", iter([archive_listing])))
    assert [batch["entry_id"].to_pylist() for batch in batches] == [[0], [1, 2], [3, 4]]
    assert [body for batch in batches for body in batch["body"].to_pylist()] == bodies
