"""Convert accounts to and from nested JSON documents. Child objects are embedded, and catalog keys become ``$ref``."""

import json
import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    known,
    array_or_empty,
    literal,
    aggregate_by,
)
from realmlake.functions.json_values import (
    json_object,
    json_object_prefix,
    reference_to,
)
from realmlake.operators.items import OWNER
from realmlake.plans.joins import skew_join
from realmlake.plans.lookups import lookup_array_values, materialize_lookup
from realmlake.plans.scratch import materialize_as_parquet

ENTRY_PREFIX = "Account_"
OBJECT_KEY = ("entity", "object_id")
OBJECT_COLUMNS = (
    *OBJECT_KEY,
    *(
        "parent_entity",
        "parent_id",
        "object_name",
        "object_level",
        "slot",
        "definition_key",
        "option_keys",
    ),
)
# Fields compared between two versions of an object, in alphabetical order, mapped to their columns.
COMPARED_FIELDS = {
    "definition": ["definition_key"],
    "level": ["object_level"],
    "name": ["object_name"],
    "options": ["option_keys"],
    "parent": ["parent_entity", "parent_id"],
    "slot": ["slot"],
}

_CHILD_ENTITIES = {
    "account": {"Items": "item", "Characters": "character"},
    "character": {"Items": "item"},
    "item": {},
}
_INTEGER_PATTERN = re.compile("([+-]?)0*([0-9]{1,19})")
_ENTRY_OBJECTS_SCHEMA = pa.schema(
    {
        "entry_id": pa.int64(),
        "problem": pa.string(),
        "account_id": pa.int64(),
        "entity": pa.string(),
        "object_id": pa.int64(),
        "parent_entity": pa.string(),
        "parent_id": pa.int64(),
        "object_name": pa.string(),
        "object_level": pa.int32(),
        "slot": pa.int32(),
        "definition_key": pa.string(),
        "option_keys": pa.list_(pa.string()),
    }
)


def serialize_account_fragments(
    accounts: DataFrame, characters: DataFrame, items: DataFrame
) -> DataFrame:
    """Serialize each account with its vault, characters and items as fragments of one entry for ``write_archives``.

    Objects are serialized row by row, so an owner's items are never collected into a list.
    """
    account_ids = accounts.select("account_id")
    owned_characters = characters.join(account_ids, "account_id", "left_semi")
    inventory_items = items.drop("account_id").join(
        owned_characters.select("character_id", "account_id"), "character_id"
    )
    vault_items = items.where("character_id IS NULL").join(
        account_ids, "account_id", "left_semi"
    )
    item_json = json_object(
        f"""'$id', string(item_id), 'Slot', slot, 'Level', item_level, 'Definition', {reference_to('item_key')},
        'Options', transform(array_compact({array_or_empty('item_options.option_key')}), key -> {reference_to('key')})"""
    )
    account_prefix = json_object_prefix(
        "'$id', string(account_id), 'Name', login_name", "Items"
    )
    character_fields = (
        "'$id', string(character_id), 'Name', char_name, 'Level', char_level"
    )
    character_prefix = json_object_prefix(
        f"{character_fields}, 'Definition', {reference_to('class_key')}", "Items"
    )
    entry_name = f"concat('{ENTRY_PREFIX}', account_id, '.json') AS entry_name"

    def build_fragments(df: DataFrame, text_by_position: dict[str, str]) -> DataFrame:
        structs = ", ".join(
            f"struct(array({position}) AS place, {text} AS text)"
            for position, text in text_by_position.items()
        )
        return df.selectExpr(entry_name, f"inline(array({structs}))")

    return (
        build_fragments(
            accounts,
            {"0L": account_prefix, "2L": literal('],"Characters":['), "4L": "']}'"},
        )
        .union(build_fragments(vault_items, {"1L, item_id": item_json}))
        .union(
            build_fragments(
                owned_characters,
                {
                    "3L, character_id, 0": character_prefix,
                    "3L, character_id, 2": "']}'",
                },
            )
        )
        .union(
            build_fragments(
                inventory_items, {"3L, character_id, 1, item_id": item_json}
            )
        )
    )


def count_document_contents(entries: DataFrame) -> DataFrame:
    """Parse each account document and count its characters, items and options."""
    items_schema = "Items array<struct<Options array<struct<`$ref` string>>>>"
    parsed = with_columns_evaluated_once(
        entries,
        account=f"from_json(body, '`$id` string, {items_schema}, Characters array<struct<{items_schema}>>')",
    )
    return derive(
        parsed, held="concat(account.Items, flatten(account.Characters.Items))"
    ).selectExpr(
        "bigint(account.`$id`) AS account_id",
        "entry_name",
        "body AS document",
        "bigint(size(account.Characters)) AS character_count",
        "bigint(size(held)) AS item_count",
        "bigint(size(flatten(held.Options))) AS option_count",
    )


def parse_entry_objects(entries: DataFrame) -> DataFrame:
    """Parse account entries into one row per object. A malformed entry yields a single row with its ``problem``.

    Entries are parsed in Python because Spark's typed JSON values have a size limit that a large account can exceed.
    """
    bodies = entries.where(f"startswith(entry_name, '{ENTRY_PREFIX}')").select(
        "entry_id", "body"
    )
    return materialize_as_parquet(
        bodies.mapInArrow(_parse_entries, from_arrow_schema(_ENTRY_OBJECTS_SCHEMA))
    )


def _parse_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for entry in zip(batch["entry_id"].to_pylist(), batch["body"])
    )
    for rows in batched(
        (
            (entry_id, *row)
            for entry_id, body in entries
            for row in _parse_entry(body.as_py())
        ),
        10_000,
    ):
        yield pa.record_batch(list(zip(*rows)), _ENTRY_OBJECTS_SCHEMA)


def _parse_entry(body: str | None) -> Iterator[tuple]:
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        account = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        account = None
    if (account_id := _parse_object_id(account)) is None:
        yield "no_integer_id" if type(account) is dict else "no_json_object", None, *[
            None
        ] * len(OBJECT_COLUMNS)
    else:
        yield from (
            (None, account_id, *row)
            for row in _flatten_object(account, "account", None, None)
        )


def _flatten_object(node: object, entity: str, *parent_key: object) -> Iterator[tuple]:
    """Yield ``OBJECT_COLUMNS`` rows for an object and its descendants, or nothing if it has no valid id."""
    if (object_id := _parse_object_id(node)) is None:
        return
    level, slot = (
        _null_if_overflow(_get_typed_field(node, name, int), 32)
        for name in ("Level", "Slot")
    )
    option_keys = [
        _get_typed_field(option, "$ref", str)
        for option in _get_typed_field(node, "Options", list) or ()
    ]
    definition_key = _get_typed_field(node.get("Definition"), "$ref", str)
    yield entity, object_id, *parent_key, _get_typed_field(
        node, "Name", str
    ), level, slot, definition_key, option_keys
    for name, child_entity in _CHILD_ENTITIES[entity].items():
        for child in _get_typed_field(node, name, list) or ():
            yield from _flatten_object(child, child_entity, entity, object_id)


def _get_typed_field(node: object, name: str, expected_type: type):
    """Return a field, or None if missing or of the wrong type. Unpaired surrogates, invalid in UTF-8, become "?"."""
    value = node.get(name) if type(node) is dict else None
    if type(value) is not expected_type:
        return None
    return (
        value.encode(errors="replace").decode()
        if expected_type is str and not value.isascii()
        else value
    )


def _null_if_overflow(number: int | None, bits: int) -> int | None:
    return (
        number
        if number is not None and -(1 << bits - 1) <= number < 1 << bits - 1
        else None
    )


def _parse_object_id(node: object) -> int | None:
    id_match = _INTEGER_PATTERN.fullmatch(_get_typed_field(node, "$id", str) or "")
    return id_match and _null_if_overflow(int(id_match[1] + id_match[2]), 64)


def flatten_accounts(objects: DataFrame, config: DataFrame) -> DataFrame:
    """Select ``OBJECT_COLUMNS`` and ``entry_id`` from ``parse_entry_objects``, keeping each account's latest entry.

    References that are empty or missing from the configuration are removed and listed in ``dangling_keys``.
    """
    latest_entries = aggregate_by(
        objects.where("entity = 'account'"), ["account_id"], entry_id="max(entry_id)"
    )
    return _resolve_references(
        skew_join(objects, latest_entries, ["entry_id"], "left_semi").select(
            *OBJECT_COLUMNS, "entry_id"
        ),
        config,
    )


def find_malformed_entries(entries: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the entries that ``parse_entry_objects`` flagged as malformed, with the reason."""
    parse_errors = objects.where("problem IS NOT NULL").selectExpr(
        "entry_id", "problem AS reason"
    )
    return entries.join(materialize_lookup(parse_errors), "entry_id").select(
        "archive_name", "entry_name", "reason", "body"
    )


def build_entity_tables(
    objects: DataFrame, *extra_columns: str
) -> dict[str, DataFrame]:
    """Split ``flatten_accounts`` output into three tables with the live tables' column names and ``extra_columns``."""
    return {
        "accounts": objects.where("entity = 'account'").selectExpr(
            "object_id AS account_id", "object_name AS login_name", *extra_columns
        ),
        "characters": objects.where("entity = 'character'").selectExpr(
            "object_id AS character_id",
            "parent_id AS account_id",
            "object_name AS char_name",
            "definition_key AS class_key",
            "object_level AS char_level",
            *extra_columns,
        ),
        "items": objects.where("entity = 'item'").selectExpr(
            "object_id AS item_id",
            "if(parent_entity = 'character', parent_id, NULL) AS character_id",
            "if(parent_entity = 'account', parent_id, NULL) AS account_id",
            "slot",
            "definition_key AS item_key",
            "object_level AS item_level",
            "option_keys",
            *extra_columns,
        ),
    }


def flatten_live_tables(
    accounts: DataFrame, characters: DataFrame, items: DataFrame, config: DataFrame
) -> DataFrame:
    """Union the three live tables into the object format used by ``flatten_accounts``."""
    tables = [
        accounts.selectExpr(
            "'account' AS entity",
            "account_id AS object_id",
            "login_name AS object_name",
        ),
        characters.selectExpr(
            "'character' AS entity",
            "character_id AS object_id",
            "if(account_id IS NULL, NULL, 'account') AS parent_entity",
            "account_id AS parent_id",
            "char_name AS object_name",
            "char_level AS object_level",
            "class_key AS definition_key",
        ),
        items.selectExpr(
            "'item' AS entity",
            "item_id AS object_id",
            "nvl2(character_id, 'character', nvl2(account_id, 'account', NULL)) AS parent_entity",
            f"{OWNER} AS parent_id",
            "item_level AS object_level",
            "slot",
            "item_key AS definition_key",
            "item_options.option_key AS option_keys",
        ),
    ]
    return _resolve_references(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables), config
    )


def _resolve_references(objects: DataFrame, config: DataFrame) -> DataFrame:
    keys_sql = (
        f"array_compact(concat(array(definition_key), {array_or_empty('option_keys')}))"
    )
    resolved = lookup_array_values(
        objects, keys_sql, config.selectExpr("config_key", "true").distinct(), "known"
    )
    resolved = with_columns_evaluated_once(
        resolved, dangling_keys=f"filter({keys_sql}, (key, i) -> known[i] IS NULL)"
    )
    return derive(
        resolved.drop("known"),
        definition_key="if(array_contains(dangling_keys, definition_key), NULL, definition_key)",
        option_keys=f"filter({array_or_empty('option_keys')}, key -> NOT array_contains(dangling_keys, key))",
    )


def diff_objects(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed objects, with the fields that differ from any old version of the object.

    One shuffle co-locates all versions of an object. A field differs between some old and new version if and only if
    it has more than one value across all versions.
    """
    # Flat rows compress best when the low-cardinality columns are adjacent.
    low_cardinality_columns = (
        "entity",
        "is_old",
        "parent_entity",
        "object_name",
        "definition_key",
    )
    other_columns = (
        "to_json(sort_array(option_keys)) AS option_keys",
        "object_level",
        "slot",
        "parent_id",
        "object_id",
    )
    snapshots = derive(old, is_old="true"), derive(new, is_old="false")
    versions = reduce(
        DataFrame.union,
        (df.selectExpr(*low_cardinality_columns, *other_columns) for df in snapshots),
    )
    diff_exprs = (
        f"if({' OR '.join(map(_has_multiple_values_sql, columns))}, '{name}', NULL)"
        for name, columns in COMPARED_FIELDS.items()
    )
    # A task rarely holds two versions of one object, so map-side aggregation would only widen the rows.
    diffs = aggregate_by(
        derive(
            versions.repartition(*OBJECT_KEY),
            side_without_key=f"if({known(*OBJECT_KEY)}, NULL, is_old)",
        ),
        [*OBJECT_KEY, "side_without_key"],
        change="CASE WHEN NOT bool_or(is_old) THEN 'added' WHEN bool_and(is_old) THEN 'removed' ELSE 'changed' END",
        differing=f"array_compact(array({', '.join(diff_exprs)}))",
    )
    return diffs.where("change != 'changed' OR size(differing) > 0").selectExpr(
        *OBJECT_KEY,
        "change",
        "if(change = 'changed', differing, array()) AS changed_fields",
    )


def _has_multiple_values_sql(column: str) -> str:
    """Return a SQL predicate for whether a group has multiple distinct values in the column, counting null as one."""
    return f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
