"""Helpers for building small test inputs and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from realmlake import settings
from realmlake.sources.schemas import SCHEMAS

START = datetime(2026, 3, 2, 12, tzinfo=UTC)

# Default values for each table's non-nullable columns, used when a test omits them.
REQUIRED_COLUMN_DEFAULTS = {
    "player_accounts": {
        "login_name": "login",
        "email": "",
        "culture": "en",
        "account_state": "normal",
        "registered_at": START,
        "coins_0": 0,
        "coins_1": 0,
        "coins_2": 0,
        "vault_extended": False,
        "is_bot": False,
    },
    "player_characters": {
        "char_name": "name",
        "class_key": "class",
        "created_at": START,
        "experience": 0,
        "master_experience": 0,
        "bag_count": 0,
        "x": 0,
        "y": 0,
    },
    "stored_items": {"slot": 0, "item_level": 0, "durability": 1.0, "has_skill": False},
    "guilds": {"guild_name": "guild", "score": 0},
    "friend_links": {
        "character_id": 1,
        "friend_id": 2,
        "accepted": True,
        "request_open": False,
    },
    "coin_grants": {"account_id": 1, "coin_type": 0, "amount": 1, "created_at": START},
    "activity_log": {
        "ts": START,
        "received_at": START,
        "server_id": 1,
        "connection_id": 1,
        "account_id": 1,
        "character_id": 1,
        "kind": "walk",
        "server_run": False,
    },
    "bus_messages": {"topic": "metric", "received_at": START},
    "server_files": {"modified_at": START, "body": ""},
    "backup_entries": {
        "archive_name": "backup.zip",
        "entry_name": "Account_1.json",
        "body": "",
    },
    "captions": {
        "install_id": 1,
        "shipped": False,
        "owner_key": "owner",
        "owner_type": "item",
        "prop": "name",
    },
    "game_config": {"kind": "item"},
    "config_updates": {"install_id": 1},
    "item_tariffs": {},
}

# Thresholds low enough that a few dozen rows trigger the query plans for hot keys and large catalogs.
TIGHT_LIMITS = {
    settings.BUCKET_ROWS.key: 4,
    settings.BROADCAST_BYTES.key: 0,
    settings.HOT_KEY_ROWS.key: 1,
    settings.MAX_INLINE_ROWS.key: 2,
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_event(kind: str, seconds: float = 0, **values) -> dict:
    return {"kind": kind, "ts": at(seconds), **values}


def definition(
    kind: str,
    key: str,
    config_no: int | None = None,
    caption: str | None = None,
    **fields,
) -> dict:
    return {
        "config_key": key,
        "kind": kind,
        "config_no": config_no,
        "caption": caption,
        f"{kind}_def": fields,
    }


@cache
def arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, filling in IDs from 1, defaults for required columns, and nulls."""
    schema = arrow_schema(name)
    return pa.Table.from_pylist(
        [
            {schema.names[0]: i, **REQUIRED_COLUMN_DEFAULTS[name], **row}
            for i, row in zip(count(1), rows)
        ],
        schema,
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@contextmanager
def configured(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", exchange))
        for exchange in re.findall(r"\) Exchange\nInput.*", plan)
    ]


def run_sql(input_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, name: str, by: str = "event_id") -> list:
    """Collect the values of column `name`, sorted by column `by`."""
    return [row[name] for row in sorted(records(df), key=lambda row: row[by])]


def _to_sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_to_sort_key(element) for element in value]
    if value is None or value != value:
        return 0, value is None
    return 1, float(f"{value:.7g}") if isinstance(value, float) else value


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (float, int, Decimal)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df: DataFrame, expected, *columns: str) -> None:
    """Assert that a DataFrame, or the given columns of it, matches the expected tuples or dicts.

    Row order is ignored, and floats are compared with a tolerance.
    """
    df, expected = df.select(*columns) if columns else df, list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [tuple(row.values()) for row in expected]
    actual_rows = sorted((tuple(row.values()) for row in records(df)), key=_to_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_to_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    summary = f"{len(actual_rows)} rows for {len(expected_rows)} expected; first (found, expected): {mismatches[:2]}"
    rows_match = len(actual_rows) == len(expected_rows) and not mismatches
    assert rows_match, summary
