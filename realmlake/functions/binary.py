"""Decode typed values from binary data. Offsets are zero-based, and out-of-bounds reads return null."""

from collections.abc import Mapping

# Unsigned field type -> (size in bytes, is little-endian).
UNSIGNED_TYPES = {
    f"u{8 * size}{order}": (size, order == "le")
    for size in (2, 4, 8)
    for order in ("le", "be")
}


def read_bytes(data: str, offset: str | int, num_bytes: str | int) -> str:
    in_bounds = f"{offset} >= 0 AND {num_bytes} <= length({data}) - ({offset})"
    return f"if({in_bounds}, substring({data}, {offset} + 1, {num_bytes}), NULL)"


def read_byte(data: str, offset: str | int) -> str:
    return f"int(conv(hex({read_bytes(data, offset, 1)}), 16, 10))"


def read_unsigned_int(data: str, offset: str, size: int, little_endian: bool) -> str:
    """Read an unsigned integer as ``decimal(20, 0)``, which holds the full 64-bit range."""
    if little_endian:
        high_byte = read_bytes(data, f"if({offset} >= 0, {offset} + {size - 1}, -1)", 1)
        lower_bytes = (
            f"substring({data}, {offset} + {i}, 1)" for i in range(size - 1, 0, -1)
        )
        big_endian = f"concat({high_byte}, {', '.join(lower_bytes)})"
    else:
        big_endian = read_bytes(data, offset, size)
    return f"cast(conv(hex({big_endian}), 16, 10) AS decimal(20, 0))"


def float32_from_bits(bits: str) -> str:
    """Convert the bit pattern of an IEEE 754 single-precision float to a double."""
    exponent = f"(shiftright({bits}, 23) & 255)"
    fraction = f"({bits} & {2**23 - 1})"
    return f"""if(getbit({bits}, 31) = 1, -1D, 1D) * CASE {exponent}
        WHEN 255 THEN if({fraction} = 0, double('inf'), double('nan'))
        WHEN 0 THEN {fraction} * pow(2, -149)
        ELSE ({fraction} + {2**23}) * pow(2, {exponent} - 150) END"""


def build_integer_decoders(data: str, field: str) -> dict[str, str]:
    """Map each integer-valued packet field type (see ``packet_def``) to the expression that decodes it."""
    offset = f"{field}.start_at"
    byte = read_byte(data, f"{field}.start_at")
    shifted = f"shiftright({byte}, least(coalesce({field}.shift, 0), 8))"
    return {
        "bits": f"{shifted} & (shiftleft(1, greatest(least({field}.width, 8), 0)) - 1)",
        "bool": f"{shifted} & 1",
        "enum": byte,
        **{
            name: read_unsigned_int(data, offset, *spec)
            for name, spec in UNSIGNED_TYPES.items()
        },
    }


def build_text_decoders(data: str, field: str) -> dict[str, str]:
    """Map each string-valued packet field type to its decoding expression. Only ``text`` tolerates truncated data."""
    offset = f"{field}.start_at"
    width = f"if({offset} >= 0 AND {offset} < length({data}), coalesce({field}.width, length({data}) - {offset}), NULL)"
    return {
        "text": f"substring_index(make_valid_utf8(string(substring({data}, {offset} + 1, {width}))), chr(0), 1)",
        "binary": f"hex({read_bytes(data, offset, width)})",
        "enum": f"get({field}.labels, {read_byte(data, offset)})",
    }


def read_float_bits(data: str, field: str) -> str:
    """Read the raw bits of a float field, as input to ``float32_from_bits``."""
    return f"if({field}.field_type = 'f32le', bigint({read_unsigned_int(data, f'{field}.start_at', 4, True)}), NULL)"


def decode_integer_field(data: str, field: str) -> str:
    return _dispatch_by_field_type(field, build_integer_decoders(data, field))


def decode_text_field(data: str, field: str) -> str:
    return _dispatch_by_field_type(field, build_text_decoders(data, field))


def _dispatch_by_field_type(field: str, decoders: Mapping[str, str]) -> str:
    return f"CASE {field}.field_type {' '.join(f'WHEN {name!r} THEN {sql}' for name, sql in decoders.items())} END"
