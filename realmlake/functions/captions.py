"""Localized captions: a neutral text followed by ``||code=text`` entries. Codes that start with @ are metadata."""

from realmlake.functions.columns import literal

SOURCE_CODE = "@src"
STAMP_CODE = "@stamp"

_ENTRY_CODE_SQL = "lower(substring_index(piece, '=', 1))"


def _split_caption(caption: str) -> str:
    return f"split(coalesce({caption}, ''), '[|][|]')"


def neutral_text(caption: str) -> str:
    return f"substring_index({caption}, '||', 1)"


def entries(caption: str) -> str:
    """Parse a caption into an ordered map of lowercase code to text, keeping the first entry for duplicate codes."""
    return f"""aggregate(
        filter({_split_caption(caption)}, (piece, i) -> i > 0 AND instr(piece, '=') > 1),
        cast(map() AS map<string, string>),
        (found, piece) -> if(found[{_ENTRY_CODE_SQL}] IS NULL,
            map_concat(found, map({_ENTRY_CODE_SQL}, substring(piece, instr(piece, '=') + 1))), found))"""


def translations(entry_map: str) -> str:
    """Filter out metadata entries, leaving only translations."""
    return f"map_filter({entry_map}, (code, text) -> NOT startswith(code, '@'))"


def extract_entry_text(caption: str, code_pattern: str) -> str:
    """Extract the text of the first entry whose code matches the regex, or null if none does.

    This is much cheaper than parsing all ``entries``. An entry starts after an even number of pipe characters.
    """
    entry_pattern = literal(
        rf"(?siu)(?<![|])(?:[|][|])+(?:{code_pattern})(=.*?)(?:[|][|]|\z)"
    )
    return f"substring(nullif(regexp_extract({caption}, {entry_pattern}), ''), 2)"


def extract_metadata(caption: str, code: str) -> str:
    return f"nullif({extract_entry_text(caption, code)}, '')"


def format_entries(entry_map: str) -> str:
    """Format the entries as an array of ``code=text`` strings, sorted by code."""
    return f"transform(sort_array(map_entries({entry_map})), entry -> concat(entry.key, '=', entry.value))"


def content_hash(neutral: str, translation_map: str) -> str:
    """Return the first 8 hex digits of the SHA-256 hash of a caption's NUL-terminated texts."""
    return f"left(sha2(concat(concat_ws(chr(0), {neutral}, {format_entries(translation_map)}), chr(0)), 256), 8)"


def serialize_caption(neutral: str, entry_array: str) -> str:
    """Serialize a neutral text and its entries as a caption, or return null if they cannot round-trip.

    A trailing pipe would merge with the following delimiter, so an entry that ends with one is placed last.
    """
    pipe_suffixed = f"filter({entry_array}, entry -> endswith(entry, '|'))"
    joined = f"concat_ws('||', {neutral}, filter({entry_array}, entry -> NOT endswith(entry, '|')), {pipe_suffixed})"
    return f"if(size({pipe_suffixed}) > 1 OR endswith({neutral}, '|') AND size({entry_array}) > 0, NULL, {joined})"


def with_metadata(caption: str, code: str, value: str) -> str:
    """Set one metadata entry, preserving all texts. The caption is unchanged if the result cannot be serialized."""
    others = f"filter({_split_caption(caption)}, (piece, i) -> i > 0 AND NOT startswith(lower(piece), '{code}='))"
    updated = serialize_caption(
        f"{_split_caption(caption)}[0]",
        f"array_append({others}, concat('{code}=', {value}))",
    )
    return f"coalesce({updated}, {caption})"
