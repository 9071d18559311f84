"""Normalize chat records of different layouts to one chat template with a loss mask, using only built-in SQL functions.

A record's schema *fingerprint* is a hash of its nested field paths. Each distinct fingerprint is matched once against
the declared layouts to select the mapping that converts its records to normalized turns (``role``, ``text``).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    literal,
    aggregate_by,
)
from realmlake.plans.lookups import materialize_lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Prefix of every control token. In content it is escaped by appending a backslash, which no control token contains.
_CONTROL_TOKEN_PREFIX = "<|"
_ESCAPED = _CONTROL_TOKEN_PREFIX + "\\"
_ESCAPED_LINE_BREAK = _CONTROL_TOKEN_PREFIX + "n"
_MAX_PATH_DEPTH = 5


def _get_variant_field(variant: str, path: str, sql_type: str = "string") -> str:
    return f"try_variant_get({variant}, {literal('$.' + path)}, '{sql_type}')"


def _text(variant: str, path: str) -> str:
    """Return SQL for a field's text. Content parts are concatenated, and missing values become empty strings."""
    part = f"coalesce({_get_variant_field('part', 'text')}, if(schema_of_variant(part) = 'STRING', string(part), NULL))"
    parts = f"array_join(transform({_get_variant_field(variant, path, 'array<variant>')}, part -> {part}), '')"
    return f"coalesce({parts}, {_get_variant_field(variant, path)}, '')"


@dataclass(frozen=True)
class Turn:
    """Maps fixed fields to one turn, joining their texts with a blank line. An optional turn is omitted if empty."""

    role: str
    fields: Sequence[str]
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.fields[0]]

    def turns(self, record: str) -> str:
        texts = ", ".join(f"nullif({_text(record, path)}, '')" for path in self.fields)
        turn = f"array(named_struct('role', {literal(self.role)}, 'text', concat_ws('\\n\\n', {texts})))"
        return f"filter({turn}, turn -> turn.text != '')" if self.optional else turn


@dataclass(frozen=True)
class TurnList:
    """Maps each element of an array to a turn. ``roles`` renames source roles; unmapped roles pass through."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [
            self.path,
            f"{self.path}[].{self.role_field}",
            f"{self.path}[].{self.text_field}",
        ]

    def turns(self, record: str) -> str:
        role = f"coalesce({_get_variant_field('entry', self.role_field)}, '')"
        when_clauses = " ".join(
            f"WHEN {literal(source)} THEN {literal(target)}"
            for source, target in self.roles.items()
        )
        role = f"CASE {role} {when_clauses} ELSE {role} END" if when_clauses else role
        turn = (
            f"named_struct('role', {role}, 'text', {_text('entry', self.text_field)})"
        )
        return f"transform({_get_variant_field(record, self.path, 'array<variant>')}, entry -> {turn})"


Layouts = Mapping[str, Sequence[Turn | TurnList]]

_SYSTEM = Turn("system", ["system"], optional=True)
# Common instruction and chat data layouts. A record matches the first layout whose required paths are all present.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM, TurnList("messages", "role", "content")],
    "speakers": [
        _SYSTEM,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "parts": [TurnList("contents", "role", "parts", {"model": "assistant"})],
    "authored": [TurnList("dialog.turns", "author.role", "body.text")],
    "instruction": [
        _SYSTEM,
        Turn("user", ["instruction", "input"]),
        Turn("assistant", ["output"]),
    ],
    "instruction_context": [
        _SYSTEM,
        Turn("user", ["instruction", "context"]),
        Turn("assistant", ["response"]),
    ],
    "prompt_completion": [
        _SYSTEM,
        Turn("user", ["prompt"]),
        Turn("assistant", ["completion"]),
    ],
    "prompt_response": [
        _SYSTEM,
        Turn("user", ["prompt"]),
        Turn("assistant", ["response"]),
    ],
    "question_answer": [
        _SYSTEM,
        Turn("user", ["question"]),
        Turn("assistant", ["answer"]),
    ],
}


def build_schema_catalog(
    records_df: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Return the ``paths``, ``records`` count and ``layout``, if any, per ``fingerprint`` of the JSON ``record`` column."""
    schemas_df = aggregate_by(
        _with_schema_fingerprint(records_df.select("record")),
        ["fingerprint", "paths"],
        records="count(*)",
    )
    required = {
        name: [path for spec in specs for path in spec.required_paths()]
        for name, specs in layouts.items()
    }
    when_clauses = " ".join(
        f"WHEN size(array_except({literal(paths)}, paths)) = 0 THEN {literal(name)}"
        for name, paths in required.items()
    )
    return derive(schemas_df, layout=f"CASE {when_clauses} END")


def normalize_turns(records_df: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return the ``fingerprint``, ``layout`` and normalized ``turns`` of each row (``record_id``, JSON ``record``).

    Records that are null, invalid JSON, too large for a variant, without turns or of an unknown layout are kept with
    null ``layout`` and ``turns``. Null roles and texts become empty strings, and long texts are not truncated. Rows
    are mapped independently, so IDs may be null or duplicated. Empty input returns no rows. Other columns are ignored.
    """
    catalog_df = materialize_lookup(
        build_schema_catalog(records_df, layouts).select("fingerprint", "layout")
    )
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN concat({', '.join(spec.turns('parsed') for spec in specs)})"
        for name, specs in layouts.items()
    )
    df = _with_schema_fingerprint(records_df.select("record_id", "record")).join(
        catalog_df, "fingerprint", "left"
    )
    return with_columns_evaluated_once(
        df, turns=f"CASE layout {when_clauses} END"
    ).select("record_id", "fingerprint", "layout", "turns")


def format_chats(
    records_df: DataFrame, layouts: Layouts = LAYOUTS, loss_on_turn_end: bool = False
) -> DataFrame:
    """Render each record from ``normalize_turns`` as one ``text``, with ``loss_spans`` over the assistant's texts.

    A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Control tokens in
    roles and texts are escaped to prevent turn injection, and ``parse_turns`` recovers the turns exactly. Spans are
    measured in code points, with an exclusive ``end``. A long conversation may be split across several records, whose
    texts can then be concatenated. Both columns are null for records without turns.
    """
    role = f"replace({_escape('turn.role')}, '\\n', {literal(_ESCAPED_LINE_BREAK)})"
    turn_fields = f"concat('{TURN_START}', {role}, '\\n') AS head, {_escape('turn.text')} AS body, turn.role AS role"
    df = with_columns_evaluated_once(
        normalize_turns(records_df, layouts),
        pieces=f"transform(turns, turn -> struct({turn_fields}))",
    )
    next_start = f"element_at(starts, -1) + length(piece.head) + length(piece.body) + {len(TURN_END) + 1}"
    turn_offsets = f"aggregate(pieces, array(0), (starts, piece) -> concat(starts, array({next_start})))"
    df = with_columns_evaluated_once(df, starts=turn_offsets)
    span_start = "starts[i] + length(piece.head)"
    span_end = f"starts[i + 1] - {1 if loss_on_turn_end else len(TURN_END) + 1}"
    loss_span = f"if(piece.role = 'assistant', named_struct('start', {span_start}, 'end', {span_end}), NULL)"
    return df.selectExpr(
        "record_id",
        "layout",
        f"array_join(transform(pieces, piece -> concat(piece.head, piece.body, '{TURN_END}\\n')), '') AS text",
        f"array_compact(transform(pieces, (piece, i) -> {loss_span})) AS loss_spans",
    )


def parse_turns(text: str) -> str:
    """Return SQL that parses a formatted chat back into turns."""
    header = "substring_index(piece, '\\n', 1)"
    role = _unescape(f"replace({header}, {literal(_ESCAPED_LINE_BREAK)}, '\\n')")
    body = _unescape(
        f"substring_index(substring(piece, length({header}) + 2), '{TURN_END}', 1)"
    )
    raw_turns = (
        f"array_remove(split({text}, {literal(TURN_START.replace('|', '[|]'))}), '')"
    )
    return (
        f"transform({raw_turns}, piece -> named_struct('role', {role}, 'text', {body}))"
    )


def extract_loss_span_texts(text: str, loss_spans: str) -> str:
    """Return SQL that extracts and unescapes the text of each loss span in a formatted chat."""
    return f"transform({loss_spans}, span -> {_unescape(f'substring({text}, span.start + 1, span.end - span.start)')})"


def _escape(text: str) -> str:
    return f"replace({text}, {literal(_CONTROL_TOKEN_PREFIX)}, {literal(_ESCAPED)})"


def _unescape(text: str) -> str:
    return f"replace({text}, {literal(_ESCAPED)}, {literal(_CONTROL_TOKEN_PREFIX)})"


def _with_schema_fingerprint(records_df: DataFrame) -> DataFrame:
    """Add the ``parsed`` record, its sorted field ``paths`` such as ``messages[].role``, and their ``fingerprint``."""
    object_members = (
        "transform(map_entries(try_cast(node.value AS map<string, variant>)),"
        " member -> struct(concat_ws('.', nullif(node.path, ''), member.key) AS path, member.value AS value))"
    )
    array_elements = (
        "transform(try_cast(node.value AS array<variant>),"
        " element -> struct(concat(node.path, '[]') AS path, element AS value))"
    )
    children = f"flatten(transform(walk.nodes, node -> coalesce({object_members}, {array_elements}, array())))"
    paths = f"""aggregate(
        sequence(1, {_MAX_PATH_DEPTH}),
        struct(array(struct('' AS path, parsed AS value)) AS nodes, array('') AS seen),
        (walk, depth) -> struct({children} AS nodes, array_union(walk.seen, walk.nodes.path) AS seen),
        walk -> sort_array(array_remove(array_union(walk.seen, walk.nodes.path), '')))"""
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(records_df, parsed="try_parse_json(record)"),
        paths=paths,
    )
    return derive(df, fingerprint="md5(to_json(paths))")
