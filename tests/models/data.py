"""In-memory access to the input tables."""

import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache

import pyarrow.parquet as pq

INT32_MAX = 2**31 - 1
PERIOD_END = datetime(2026, 4, 12, tzinfo=UTC)


class Record(dict):
    """A row or struct with attribute access to its fields. Missing fields return None."""

    __getattr__ = dict.get


EMPTY_RECORD = Record()


def _wrap_records(value):
    if isinstance(value, dict):
        return Record(
            {name: _wrap_records(field_value) for name, field_value in value.items()}
        )
    return (
        [_wrap_records(element) for element in value]
        if isinstance(value, list)
        else value
    )


class ModelData:
    def __init__(self, folder: str):
        self.folder = folder
        self.table = cache(
            lambda name: _wrap_records(
                pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            )
        )

    def by_id(self, name: str) -> dict:
        return {next(iter(row.values())): row for row in self.table(name)}

    def definitions(self, kind: str) -> dict:
        return {
            row.config_key: row[f"{kind}_def"]
            for row in self.table("game_config")
            if row[f"{kind}_def"]
        }

    def events(self, *kinds: str) -> list[Record]:
        """Return deduplicated events of the given kinds (all by default), sorted by timestamp and event ID."""
        matching_events = (
            row
            for row in self.by_id("activity_log").values()
            if not kinds or row.kind in kinds
        )
        return sorted(matching_events, key=lambda row: (row.ts, row.event_id))


@cache
def load(folder: str) -> ModelData:
    return ModelData(folder)


def group_by(rows, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def drop_nulls(elements) -> list:
    return [element for element in elements or () if element is not None]


def micros_between(start: datetime, end: datetime) -> int:
    return (end - start) // timedelta(microseconds=1)


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def member(document, name: str, expected_type: type):
    value = document.get(name) if isinstance(document, dict) else None
    return value if type(value) is expected_type else None
