"""Serialize a server to ``<Type>_<id>.json`` backup entries and restore it. Each backup includes its configuration."""

from functools import reduce

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, with_columns_evaluated_once
from realmlake.functions.json_values import json_object, json_object_prefix
from realmlake.functions.times import format_iso, parse_iso
from realmlake.operators import documents
from realmlake.plans.lookups import broadcast_if_small
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.sources import config_document

CONFIGURATION = "GameConfiguration"
UPDATE = "ConfigurationUpdate"
CASTLE = "CastleSiegeData"
MEMBER = "GensMember"
# The table that each entity is restored to. Its first column is the entity's key.
ENTITY_TABLES = {
    "config": "game_config",
    "update": "config_updates",
    "castle_guild": "castle_guilds",
    "account": "accounts",
    "character": "characters",
    "item": "items",
    "faction_member": "faction_members",
}


def _build_fragments(
    df: DataFrame,
    entry_type: str,
    entry_id_sql: str,
    text_sql: str,
    sort_key_sql: str = "0L",
) -> DataFrame:
    entry_name_sql = f"concat('{entry_type}_', {entry_id_sql}, '.json') AS entry_name"
    return df.selectExpr(
        entry_name_sql, f"array({sort_key_sql}) AS place", f"{text_sql} AS text"
    )


def _iso_timestamp_sql(timestamp: str) -> str:
    return f"nvl2({timestamp}, {format_iso(timestamp)}, NULL)"


def serialize_server_fragments(
    config: DataFrame, updates: DataFrame, guilds: DataFrame
) -> DataFrame:
    """Serialize the configuration, update log and castles as JSON fragments for ``write_archives``."""
    config_chunks = config_document.build_config_chunks(
        config_document.serialize_config_records(config)
    )
    update_fields = f"""'$id', string(update_id), 'Installation', install_id, 'Key', update_key, 'Version', update_version,
        'Name', update_name, 'InstalledAt', {_iso_timestamp_sql('installed_at')}"""
    guild_fields = "'Guild', guild_id, 'IsOwner', owns_castle, 'Marks', marks, 'RegistrationOrder', registration_order"
    castle_guilds = guilds.where("castle_id IS NOT NULL")
    castles = castle_guilds.select("castle_id").distinct()
    return (
        _build_fragments(updates, UPDATE, "update_id", json_object(update_fields))
        .union(
            _build_fragments(
                castles,
                CASTLE,
                "castle_id",
                json_object_prefix("'$id', string(castle_id)", "Guilds"),
            )
        )
        .union(
            _build_fragments(
                castle_guilds,
                CASTLE,
                "castle_id",
                json_object(guild_fields),
                "1L, guild_id",
            )
        )
        .union(_build_fragments(castles, CASTLE, "castle_id", "']}'", "2L"))
        .unionByName(derive(config_chunks, entry_name=f"'{CONFIGURATION}_1.json'"))
    )


def serialize_player_fragments(
    accounts: DataFrame, characters: DataFrame, items: DataFrame
) -> DataFrame:
    """Serialize accounts and their characters' faction memberships as JSON fragments."""
    members = characters.where("faction IS NOT NULL").join(
        accounts, "account_id", "left_semi"
    )
    member_fields = f"""'$id', string(character_id), 'Faction', faction, 'Contribution', contribution,
        'JoinedAt', {_iso_timestamp_sql('joined_at')}"""
    member_fragments = _build_fragments(
        members, MEMBER, "character_id", json_object(member_fields)
    )
    return documents.serialize_account_fragments(accounts, characters, items).union(
        member_fragments
    )


def _parse_entries_of_type(
    entries: DataFrame, entry_type: str, fields_ddl: str
) -> DataFrame:
    matching_entries = entries.where(f"startswith(entry_name, '{entry_type}_')")
    parsed = with_columns_evaluated_once(
        matching_entries,
        entry=f"from_json(body, '`$id` string, {fields_ddl}', map('mode', 'FAILFAST'))",
    )
    return parsed.select("entry_name", "entry.*")


def restore_entity_tables(entries: DataFrame) -> dict[str, DataFrame]:
    """Parse backup entries into the ``ENTITY_TABLES``, keeping each row's ``entry_name``. Unknown types are skipped.

    References are resolved against the backup's own configuration, regardless of entry order.
    """
    records = _parse_entries_of_type(entries, CONFIGURATION, "Records array<string>")
    config = config_document.parse_config_records(
        records.selectExpr("explode(Records) AS document")
    )
    config = materialize_as_parquet(
        derive(config, entry_name=f"'{CONFIGURATION}_1.json'")
    )
    updates = _parse_entries_of_type(
        entries,
        UPDATE,
        "Installation bigint, Key string, Version int, Name string, InstalledAt string",
    )
    guild_schema = "Guild bigint, IsOwner boolean, Marks int, RegistrationOrder int"
    castles = _parse_entries_of_type(
        entries, CASTLE, f"Guilds array<struct<{guild_schema}>>"
    )
    members = _parse_entries_of_type(
        entries, MEMBER, "Faction int, Contribution int, JoinedAt string"
    )
    objects = documents.flatten_accounts(documents.parse_entry_objects(entries), config)
    objects = materialize_as_parquet(
        objects.join(entries.select("entry_id", "entry_name"), "entry_id")
    )
    return {
        "game_config": config,
        "config_updates": updates.selectExpr(
            "bigint(`$id`) AS update_id",
            "Installation AS install_id",
            "Key AS update_key",
            "Version AS update_version",
            "Name AS update_name",
            f"{parse_iso('InstalledAt')} AS installed_at",
            "entry_name",
        ),
        "castle_guilds": castles.selectExpr(
            "inline(Guilds) AS (guild_id, owns_castle, marks, registration_order)",
            "bigint(`$id`) AS castle_id",
            "entry_name",
        ),
        **documents.build_entity_tables(objects, "dangling_keys", "entry_name"),
        "faction_members": members.selectExpr(
            "bigint(`$id`) AS character_id",
            "Faction AS faction",
            "Contribution AS contribution",
            f"{parse_iso('JoinedAt')} AS joined_at",
            "entry_name",
        ),
    }


def list_restored_objects(tables: dict[str, DataFrame]) -> DataFrame:
    """List every row from ``restore_entity_tables``, with the caption of its character class or item definition."""
    config_key_columns = {"character": "class_key", "item": "item_key"}
    entity_dfs = (
        tables[name].selectExpr(
            f"'{entity}' AS entity",
            f"string({tables[name].columns[0]}) AS object_key",
            "entry_name",
            f"{config_key_columns.get(entity, 'string(NULL)')} AS config_key",
        )
        for entity, name in ENTITY_TABLES.items()
    )
    captions = broadcast_if_small(
        tables["game_config"].selectExpr("config_key", "caption AS definition_caption")
    )
    return (
        reduce(DataFrame.union, entity_dfs)
        .join(captions, "config_key", "left")
        .drop("config_key")
    )
