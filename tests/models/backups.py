import re
from collections import defaultdict

from tests.models.data import parse_json_object, member, drop_nulls


def _parse_id(node):
    text = member(node, "$id", str) or ""
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None


def account_backup_restore(data):
    config_by_key = data.by_id("game_config")

    def flatten_node(entity, node, parent):
        if (entity_id := _parse_id(node)) is None:
            return
        definition = member(node.get("Definition"), "$ref", str)
        options = [
            member(option, "$ref", str)
            for option in member(node, "Options", list) or ()
        ]
        dangling_count = sum(
            key not in config_by_key for key in drop_nulls([definition, *options])
        )
        fields = (
            member(node, "Name", str),
            member(node, "Level", int),
            member(node, "Slot", int),
        )
        resolved_refs = definition if definition in config_by_key else None, [
            key for key in options if key in config_by_key
        ]
        yield entity, entity_id, *parent, *fields, *resolved_refs, dangling_count
        for field_name, child_entity in {
            "account": [("Characters", "character"), ("Items", "item")],
            "character": [("Items", "item")],
        }.get(entity, ()):
            for child in member(node, field_name, list) or ():
                yield from flatten_node(child_entity, child, (entity, entity_id))

    entries = sorted(data.table("backup_entries"), key=lambda entry: entry.entry_id)
    documents = [
        parse_json_object(entry.body)
        for entry in entries
        if entry.entry_name.startswith("Account_")
    ]
    for document in {_parse_id(document): document for document in documents}.values():
        yield from flatten_node("account", document, (None, None))


def backup_diff(data):
    config_by_key = data.by_id("game_config")
    backup_states = defaultdict(list)
    live_states = {}
    for (
        entity,
        entity_id,
        parent_entity,
        parent_id,
        name,
        level,
        slot,
        definition,
        options,
        _,
    ) in account_backup_restore(data):
        parent = parent_entity and (parent_entity, parent_id)
        backup_states[entity, entity_id].append(
            dict(
                definition=definition,
                level=level,
                name=name,
                options=sorted(options),
                parent=parent,
                slot=slot,
            )
        )

    def build_live_state(key, parents, options=(), **fields):
        parent_refs = [
            (entity, entity_id)
            for entity, entity_id in parents.items()
            if entity_id is not None
        ]
        option_keys = sorted(
            option.option_key
            for option in drop_nulls(options)
            if option.option_key in config_by_key
        )
        return dict(
            definition=key if key in config_by_key else None,
            parent=next(iter(parent_refs), None),
            options=option_keys,
            **fields,
        )

    for account in data.table("player_accounts"):
        live_states["account", account.account_id] = build_live_state(
            None, {}, name=account.login_name
        )
    for character in data.table("player_characters"):
        live_states["character", character.character_id] = build_live_state(
            character.class_key,
            {"account": character.account_id},
            name=character.char_name,
            level=character.char_level,
        )
    for item in data.table("stored_items"):
        parents = {"character": item.character_id, "account": item.account_id}
        live_states["item", item.item_id] = build_live_state(
            item.item_key,
            parents,
            item.item_options,
            level=item.item_level,
            slot=item.slot,
        )
    for key in backup_states.keys() | live_states.keys():
        if key not in backup_states or key not in live_states:
            yield *key, "added" if key in live_states else "removed", []
        elif changed_fields := {
            name
            for state in backup_states[key]
            for name, value in state.items()
            if value != live_states[key].get(name)
        }:
            yield *key, "changed", sorted(changed_fields)
