"""Parsers for the JSON payloads of each message bus topic. Both batch and streaming DataFrames are supported."""

import re

from pyspark.sql import DataFrame

from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    known,
    literal,
)
from realmlake.functions.json_values import (
    boolean_member,
    int_member,
    get_array_field,
    long_member,
    number_member,
    parse_object,
    text_member,
    texts_member,
    time_member,
)

MESSAGE_ORDER = ("received_at", "message_id")
CONFIG_ACTIONS = ("Added", "Changed", "Removed")

_MINI_GAME_FIELDS = {
    "MiniGameType": text_member,
    "MiniGameName": text_member,
    "GameLevel": int_member,
}
_INVASION_FIELDS = {
    "InvasionId": text_member,
    "InvasionName": text_member,
    "MapNames": texts_member,
}

# JSON fields of each game event type, in addition to $type, ServerId and TimestampUtc.
EVENT_FIELDS = {
    "MiniGameEntranceOpenedEvent": {**_MINI_GAME_FIELDS, "EnterEndsAtUtc": time_member},
    "MiniGameStartedEvent": {**_MINI_GAME_FIELDS, "PlayerCount": int_member},
    "MiniGameEndedEvent": {
        **_MINI_GAME_FIELDS,
        "WinnerName": text_member,
        "FinisherNames": texts_member,
    },
    "InvasionStartedEvent": _INVASION_FIELDS,
    "InvasionEndedEvent": _INVASION_FIELDS,
    "CastleSiegeStateChangedEvent": {
        "PreviousState": text_member,
        "State": text_member,
        "StateEndsAtUtc": time_member,
        "OwnerGuildId": text_member,
    },
    "MonsterItemDroppedEvent": {
        "KillerName": text_member,
        "MonsterName": text_member,
        "MapName": text_member,
        "ItemName": text_member,
        "ItemLevel": int_member,
        "IsExcellent": boolean_member,
        "IsAncient": boolean_member,
    },
    "GlobalNoticeEvent": {"SenderName": text_member, "Message": text_member},
}
# Fields that summarize an event. Each event type has one subject field and at most one quantity field.
_SUBJECT_FIELDS = {
    name: text_member("json", name)
    for name in ("MiniGameName", "InvasionName", "State", "ItemName", "Message")
}
_QUANTITY_FIELDS = {
    **{name: int_member("json", name) for name in ("PlayerCount", "ItemLevel")},
    **{
        name: f"array_size({get_array_field('json', name)})"
        for name in ("FinisherNames", "MapNames")
    },
}


def _parse_topic(messages: DataFrame, topic: str, /, **field_exprs: str) -> DataFrame:
    parsed = with_columns_evaluated_once(
        messages.where(f"topic = '{topic}'").drop("topic"), json=parse_object("payload")
    )
    return with_columns_evaluated_once(parsed, **field_exprs)


def game_events(messages: DataFrame) -> DataFrame:
    """Parse game events. Type, server, timestamp, ``subject`` and ``quantity`` are null unless ``status`` is ok."""
    events = _parse_topic(
        messages,
        "game_event",
        event_type=text_member("json", "$type"),
        server_id=long_member("json", "ServerId"),
        ts=time_member("json", "TimestampUtc"),
    )
    status_expr = f"""CASE WHEN json IS NULL THEN 'malformed'
        WHEN array_contains({literal(EVENT_FIELDS)}, event_type) IS NOT TRUE THEN 'unknown_type'
        WHEN NOT {known('server_id', 'ts')} THEN 'incomplete' ELSE 'ok' END"""

    def build_case_expr(field_exprs: dict[str, str]) -> str:
        branches = (
            (event_type, field_exprs[name])
            for event_type, fields in EVENT_FIELDS.items()
            for name in fields
            if name in field_exprs
        )
        return (
            "CASE event_type "
            + " ".join(
                f"WHEN '{event_type}' THEN {expr}" for event_type, expr in branches
            )
            + " END"
        )

    output_exprs = {name: name for name in ("event_type", "server_id", "ts")}
    output_exprs |= {
        "subject": build_case_expr(_SUBJECT_FIELDS),
        "quantity": build_case_expr(_QUANTITY_FIELDS),
    }
    return derive(events, status=status_expr).selectExpr(
        *MESSAGE_ORDER,
        "payload",
        "status",
        *(
            f"if(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def parse_typed_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Parse ``game_events`` rows of the given types into snake_case columns. The types must share the same fields."""
    filtered_events = events.where(
        f"event_type IN ({', '.join(map(literal, event_types))})"
    )
    field_exprs = (
        f"{extract_field('json', name)} AS {re.sub('(?<=.)([A-Z])', r'_\1', name).lower()}"
        for name, extract_field in EVENT_FIELDS[event_types[0]].items()
    )
    return with_columns_evaluated_once(
        filtered_events, json=parse_object("payload")
    ).selectExpr("message_id", "event_type", "server_id", "ts", *field_exprs)


def parse_coin_requests(messages: DataFrame) -> DataFrame:
    """Parse payment requests, trimming whitespace from references and converting blank references to null."""
    trim_pattern = literal(r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z")
    trimmed_ref = (
        f"regexp_replace({text_member('json', 'Reference')}, {trim_pattern}, '')"
    )
    requests = _parse_topic(
        messages,
        "coin_request",
        login_name=text_member("json", "LoginName"),
        coin_type=int_member("json", "CoinType"),
        amount=int_member("json", "Amount"),
        reason=text_member("json", "Reason"),
        payment_ref=f"nullif({trimmed_ref}, '')",
    )
    return requests.drop("json")


def parse_config_changes(messages: DataFrame) -> DataFrame:
    """Parse configuration record changes, flagging valid rows as ``readable``."""
    changes = _parse_topic(
        messages,
        "config_change",
        action=text_member("json", "Action"),
        kind=text_member("json", "Type"),
        config_key=text_member("json", "Id"),
        config_no=int_member("json", "Number"),
        caption=text_member("json", "Name"),
    )
    return derive(
        changes.drop("json"),
        readable=f"{known('kind', 'config_key', 'action')} AND action IN {CONFIG_ACTIONS}",
    )


def parse_metrics(messages: DataFrame) -> DataFrame:
    """Parse server metrics, flagging valid rows as ``readable``."""
    metrics = _parse_topic(
        messages,
        "metric",
        metric=text_member("json", "Name"),
        server_id=long_member("json", "ServerId"),
        ts=time_member("json", "TimestampUtc"),
        value=number_member("json", "Value"),
    )
    return derive(
        metrics.drop("json", "payload"),
        readable=known("metric", "server_id", "ts", "value"),
    )
