"""Name and decode archived packets by the protocol definitions in the configuration.

Definitions are joined in as data and read with built-in functions, so a new packet type needs no new code.
"""

import re

from pyspark.sql import DataFrame

from realmlake.functions.binary import (
    read_byte,
    decode_integer_field,
    decode_text_field,
    float32_from_bits,
    read_float_bits,
    build_integer_decoders,
    build_text_decoders,
)
from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    known,
    array_or_empty,
    literal,
    to_aliased_columns,
    aggregate_by,
)
from realmlake.functions.numbers import span
from realmlake.plans.lookups import broadcast_if_small, collect_rules
from realmlake.sources.catalog import definitions, with_definition
from realmlake.sources.results import VERSION_COLUMN
from realmlake.sources.traffic import PACKET_KEY

# Where the code stands after each lead byte: behind a length of one byte or of two.
CODE_OFFSETS = {0xC1: 2, 0xC2: 3, 0xC3: 2, 0xC4: 3}
# The column type of each field type in a typed table.
COLUMN_TYPES = {
    "bits": "smallint",
    "bool": "boolean",
    "enum": "smallint",
    "u16le": "int",
    "u16be": "int",
    "u32le": "bigint",
    "u32be": "bigint",
    "u64le": "decimal(20, 0)",
    "u64be": "decimal(20, 0)",
    "f32le": "double",
    "text": "string",
    "binary": "string",
}

_HEADER_KEY = ["to_server", "lead_byte", "code"]
_DIRECTIONS = "map('to_server', array(true), 'to_client', array(false), 'both', array(true, false))"


def classify_packets(packets: DataFrame, config: DataFrame) -> DataFrame:
    """Add each packet's ``data``, ``code`` and ``sub_code``, its ``packet_key``, and the rule it was ``chosen_by``.

    Among the definitions that fit direction and header, the first of these decides: being the only one, the client's
    exact version, a unique length, unique default values, the newest version up to the client's, the oldest version.
    """
    directed = derive(
        definitions(config, "packet").where("client_version IS NOT NULL"),
        to_server=f"explode({_DIRECTIONS}[direction])",
        defaults=f"filter({array_or_empty('layout')}, field -> field.default_value IS NOT NULL)",
    )
    offered = "sort_array(collect_list(struct(client_version, packet_key, sub_code, byte_count, defaults)))"
    code_at = " ".join(
        f"WHEN {lead} THEN {offset}" for lead, offset in CODE_OFFSETS.items()
    )
    rows = derive(
        derive(packets, data="unhex(replace(data_hex, ' '))"),
        lead_byte=read_byte("data", 0),
    )
    rows = derive(rows, code_at=f"CASE lead_byte {code_at} END")
    rows = with_columns_evaluated_once(
        rows,
        code=read_byte("data", "code_at"),
        sub_code=read_byte("data", "code_at + 1"),
    )
    rows = rows.join(
        broadcast_if_small(aggregate_by(directed, _HEADER_KEY, offered=offered)),
        _HEADER_KEY,
        "left",
    )

    def chosen(rule: str, candidate: str) -> str:
        return f"struct({candidate}.packet_key AS packet_key, '{rule}' AS chosen_by)"

    def let(name: str, value: str, body: str) -> str:
        return f"transform(array({value}), {name} -> {body})[0]"

    agrees = f"size(d.defaults) > 0 AND forall(d.defaults, f -> {decode_integer_field('data', 'f')} <=> f.default_value)"
    remaining = "if(size(agreeing) > 1, agreeing, fitting)"
    newest = f"try_element_at(filter({remaining}, d -> d.client_version <= client_version), -1)"
    by_content = f"""CASE WHEN size(agreeing) = 1 THEN {chosen('defaults', 'agreeing[0]')}
        WHEN {remaining}[0].client_version <= client_version THEN {chosen('newest', newest)}
        ELSE {chosen('oldest', f'{remaining}[0]')} END"""
    sized = "filter(fitting, d -> d.byte_count = length(data))"
    same_version = "element_at(fitting, int(array_position(fitting.client_version, client_version)))"
    among_fitting = f"""CASE WHEN size(fitting) = 0 THEN NULL
        WHEN size(fitting) = 1 THEN {chosen('only', 'fitting[0]')}
        WHEN array_contains(fitting.client_version, client_version) THEN {chosen('version', same_version)}
        WHEN size({sized}) = 1 THEN {chosen('length', f'{sized}[0]')}
        ELSE {let('agreeing', f'filter({sized}, d -> {agrees})', by_content)} END"""
    fitting = f"filter({array_or_empty('offered')}, d -> d.sub_code IS NULL OR d.sub_code = sub_code)"
    # Most headers have a single definition, which needs none of the list operations.
    choice = f"""if(size(offered) = 1 AND offered[0].sub_code IS NULL,
        {chosen('only', 'offered[0]')}, {let('fitting', fitting, among_fitting)})"""
    return with_columns_evaluated_once(rows, choice=choice).selectExpr(
        *packets.columns,
        "data",
        "code",
        "sub_code",
        "choice.packet_key",
        "coalesce(choice.chosen_by, 'unknown') AS chosen_by",
    )


def _decode_layout(
    rows: DataFrame, config: DataFrame, layout: str, *kept: str
) -> DataFrame:
    """One row per element of the definition's layout, read from ``data``."""
    fields = with_definition(
        rows, config, "packet", f"posexplode({layout}) AS (index, field)"
    )
    # Separate steps keep each generated method short enough for the JVM to compile it.
    fields = with_columns_evaluated_once(
        fields.where("field IS NOT NULL"),
        field_no="index + 1",
        bits=read_float_bits("data", "field"),
    )
    fields = with_columns_evaluated_once(
        fields, int_value=decode_integer_field("data", "field")
    )
    fields = with_columns_evaluated_once(
        fields,
        float_value=float32_from_bits("bits"),
        text_value=decode_text_field("data", "field"),
    )
    return fields.select(
        *PACKET_KEY, *kept, "field.field_name", "int_value", "float_value", "text_value"
    )


def decode_fields(classified: DataFrame, config: DataFrame) -> DataFrame:
    """One row per named packet and field of its layout. A field past the packet's end has null values."""
    return _decode_layout(classified, config, "layout", "field_no", "packet_key")


def decode_records(classified: DataFrame, config: DataFrame) -> DataFrame:
    """One row per field of each record in a packet's counted list.

    The last byte of a tailed record says how many more belong to it. Reading stops before the first record that does
    not fit into the packet.
    """
    listing = with_definition(classified, config, "packet", "records.*").where(
        "start_at >= 0 AND width >= 1"
    )
    tail = read_byte(
        "data", "int(least(element_at(bounds, -1) + width - 1, length(data)))"
    )
    walked = f"""aggregate({span(1, 'announced')}, array(bigint(start_at)), (bounds, record) -> concat(bounds,
        filter(array(element_at(bounds, -1) + width + {tail}), next_at -> next_at <= length(data))))"""
    fitting = "greatest(least(announced, (length(data) - start_at) div width), 0)"
    bounded = with_columns_evaluated_once(
        derive(listing, announced=f"coalesce({read_byte('data', 'count_at')}, 0)"),
        bounds=f"if(tailed, {walked}, sequence(start_at, start_at + width * {fitting}, width))",
    )
    records = derive(
        derive(bounded, record_no=f"explode({span(1, 'size(bounds) - 1')})"),
        record_at="int(bounds[record_no - 1])",
        data="substring(data, int(bounds[record_no - 1]) + 1, int(bounds[record_no] - bounds[record_no - 1]))",
    )
    return _decode_layout(
        records,
        config,
        "records.layout",
        "record_no",
        "field_no",
        "packet_key",
        "record_at",
    )


def with_integer_fields(
    classified: DataFrame, config: DataFrame, packet_key: str, *names: str
) -> DataFrame:
    """The packets of one definition in which all the named integer fields can be read, with those as columns."""
    layouts = (
        f"get(filter(layout, field -> field.field_name = '{name}'), 0) AS {name}_field"
        for name in names
    )
    rows = with_definition(
        classified.where(f"packet_key = {literal(packet_key)}"),
        config,
        "packet",
        *layouts,
    )
    for name in names:
        rows = with_columns_evaluated_once(
            rows,
            **{
                name: f"try_cast({decode_integer_field('data', f'{name}_field')} AS bigint)"
            },
        )
    return rows.where(known(*names))


def get_packet_layouts(config: DataFrame) -> dict[str, list[dict]]:
    """The fields of known types in each packet definition."""
    rules = collect_rules(definitions(config, "packet").select("packet_key", "layout"))
    return {
        r["packet_key"]: [
            f for f in r["layout"] or () if f and f["field_type"] in COLUMN_TYPES
        ]
        for r in rules
    }


def build_typed_table(
    classified: DataFrame, packet_key: str, layout: list[dict]
) -> DataFrame:
    """The packets of one of the ``packet_layouts``, with one typed column per field."""
    columns = {name: name for name in (*PACKET_KEY, "ts")}
    for number, field in enumerate(layout, start=1):
        position = ", ".join(
            f"int({literal(field[name])}) AS {name}"
            for name in ("start_at", "width", "shift")
        )
        constant = f"struct('{field['field_type']}' AS field_type, {position})"
        kind = field["field_type"]
        readers = {"f32le": float32_from_bits(read_float_bits("data", constant))}
        readers |= build_text_decoders("data", constant) | build_integer_decoders(
            "data", constant
        )
        name = re.sub(
            r"\W", "_", field["field_name"] or "field", flags=re.ASCII
        ).lower()
        name = f"{name}_{number}" if name in (*columns, VERSION_COLUMN) else name
        columns[name] = f"cast({readers[kind]} AS {COLUMN_TYPES[kind]})"
    return classified.where(f"packet_key = {literal(packet_key)}").select(
        *to_aliased_columns(**columns)
    )
