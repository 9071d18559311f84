"""Generate edge-case tables from clean ones: nulls at every nesting level, duplicate rows and skewed keys."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from realmlake.sources.schemas import SCHEMAS
from tests.support import REQUIRED_COLUMN_DEFAULTS

NULL_RATE = 0.02

# Columns to skew: values divisible by 3 (about a third of them) are replaced with a single hot key.
HOT_COLUMNS = {
    "activity_log": (
        "character_id",
        "account_id",
        "connection_id",
        "target_id",
        "group_id",
        "server_id",
    ),
    "coin_grants": ("account_id",),
    "friend_links": ("friend_id",),
    "player_characters": ("guild_id", "account_id"),
    "stored_items": ("character_id",),
}
TABLES_WITH_DUPLICATES = ("activity_log", "bus_messages")


def _inject_nulls(value, rng: random.Random):
    if rng.random() < NULL_RATE:
        return None
    if isinstance(value, dict):
        return {
            name: _inject_nulls(field_value, rng) for name, field_value in value.items()
        }
    if isinstance(value, list):
        return [_inject_nulls(element, rng) for element in value]
    return value


def write_edge_case_tables(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            for column in table.column_names[1:]:
                if (
                    column in HOT_COLUMNS.get(name, ())
                    and row[column] is not None
                    and row[column] % 3 == 0
                ):
                    row[column] = 2 if column == "target_id" else 1
                if column not in REQUIRED_COLUMN_DEFAULTS[name]:
                    row[column] = _inject_nulls(row[column], rng)
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
