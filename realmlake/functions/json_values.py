"""Strictly typed JSON accessors. Fields of the wrong type are treated as missing, and malformed input never raises.

``from_json`` would coerce the number 5 to the string '5', so documents are parsed as variants and type-checked.
"""

from pyspark.sql import SparkSession

from realmlake.functions.times import parse_iso


def parse_object(text: str) -> str:
    """Parse a string as a variant, or return null unless it is exactly one complete JSON object.

    The parser ignores content after the first value. To detect it, the input is wrapped in an array with its own hash
    as a sentinel that it cannot forge. Also enables the session config that allows duplicate keys; the last is kept.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = f"""try_cast(try_parse_json(concat('[', {text}, ',"', md5({text}), '"]')) AS array<variant>)"""
    is_single_value = (
        f"size(parsed) = 2 AND try_cast(parsed[1] AS string) = md5({text})"
    )
    parsed = f"transform(array({wrapped}), parsed -> if({is_single_value}, parsed[0], NULL))[0]"
    return rf"if(startswith(btrim({text}, ' \t\r\n'), '{{'), {parsed}, NULL)"


def member(document: str, name: str, sql_type: str = "variant") -> str:
    return f"""try_variant_get({document}, '$["{name}"]', '{sql_type}')"""


def text_member(document: str, name: str) -> str:
    """Extract a string field. Any JSON value casts to string, but only strings cast to binary, so cast via binary."""
    return f"string({member(document, name, 'binary')})"


def long_member(document: str, name: str) -> str:
    value = member(document, name)
    return (
        f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def int_member(document: str, name: str) -> str:
    return f"try_cast({long_member(document, name)} AS int)"


def number_member(document: str, name: str) -> str:
    value = member(document, name)
    return f"if(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({value} AS double), NULL)"


def boolean_member(document: str, name: str) -> str:
    value = member(document, name)
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"


def time_member(document: str, name: str) -> str:
    """Extract an ISO 8601 timestamp field. Only JSON strings can match the format, so no type check is needed."""
    return parse_iso(member(document, name, "string"))


def get_array_field(document: str, name: str) -> str:
    """Extract a JSON array as an array of variants."""
    return member(document, name, "array<variant>")


def texts_member(document: str, name: str) -> str:
    """Extract a JSON array of strings. Elements of other types become null."""
    return f"cast({member(document, name, 'array<binary>')} AS array<string>)"


def reference_to(key: str) -> str:
    """Build a struct that ``to_json`` serializes as ``{"$ref": key}``, or null if the key is null."""
    return f"if({key} IS NULL, NULL, named_struct('$ref', {key}))"


def json_object(fields: str) -> str:
    """Serialize alternating field names and values as a JSON object, including null fields."""
    return f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"


def json_object_prefix(fields: str, array_name: str) -> str:
    """Like ``json_object``, but end with an open array field that the caller must close with ``]}``."""
    return f"""regexp_replace({json_object(fields)}, r'[}}]\\z', ',"{array_name}":[')"""
