"""Chat message classification and server log search."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, literal
from realmlake.sources.activity import select_distinct_events
from realmlake.sources.text_files import explode_lines

# Chat channel for each message prefix. The first match wins, so list longer overlapping prefixes first.
CHANNEL_PREFIXES = {
    "~": "party",
    "@@": "alliance",
    "@": "guild",
    "$": "faction",
    "!": "notice",
    "/": "command",
}
BAN_EXEMPT_CHANNELS = ("notice", "command")

# Log severity tags, in order of precedence.
SEVERITY_TAGS = {
    "[error]": "error",
    "[critical]": "error",
    "[warning]": "warning",
    "[debug]": "debug",
    "[information]": "information",
}


def classify_chat(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Classify each chat message by channel and flag it if it was blocked by the sender's chat ban at the time."""
    prefix_cases = " ".join(
        f"WHEN startswith(detail, {literal(prefix)}) THEN '{channel}'"
        for prefix, channel in CHANNEL_PREFIXES.items()
    )
    channel_sql = f"CASE WHEN to_name IS NOT NULL THEN 'whisper' {prefix_cases} ELSE 'normal' END AS channel"
    messages = select_distinct_events(
        activity,
        "kind = 'chat' AND detail IS NOT NULL",
        "account_id",
        "ts",
        channel_sql,
    )
    bans = accounts.where("chat_ban_until IS NOT NULL").select(
        "account_id", "chat_ban_until"
    )
    blocked_sql = f"(chat_ban_until > ts AND channel NOT IN {BAN_EXEMPT_CHANNELS}) IS TRUE AS blocked"
    return messages.join(bans, "account_id", "left").selectExpr(
        *messages.columns, blocked_sql
    )


def search_logs(files: DataFrame, term: str) -> DataFrame:
    """Return lines containing ``term`` (case-insensitive) with their severity. Only matching files are exploded."""
    term_sql = f"lower({literal(term)})"
    lines = explode_lines(
        files.where(f"contains(lower(body), {term_sql})").select("file_path", "body")
    )
    matching_lines = derive(
        lines.where(f"contains(lower(line), {term_sql})"), folded="lower(line)"
    )
    severity_cases = " ".join(
        f"WHEN contains(folded, '{tag}') THEN '{severity}'"
        for tag, severity in SEVERITY_TAGS.items()
    )
    return matching_lines.selectExpr(
        "file_path",
        "line_no",
        f"CASE {severity_cases} ELSE 'other' END AS severity",
        "line",
    )
