"""Low-latency versions of the order-dependent rules and window aggregations, for alerting.

They keep their state in Spark's state store and emit each result once, when the watermark has passed it. Rows later
than ``delay`` are dropped and counted in the query's ``numRowsDroppedByWatermark``. The jobs use ``replay`` instead,
which is exact for any lateness and splits hot keys.
"""

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from realmlake.functions.columns import to_aliased_columns
from realmlake.functions.times import MILLISECOND, SECOND
from realmlake.operators import combat, telemetry
from realmlake.plans.folds import StateMachine


def apply_stream_state_machine(
    events: DataFrame, keys: Sequence[str], rule: StateMachine, delay: str
) -> DataFrame:
    """Run a state machine per key in event-time order. Returns the keys, ``event_id``, ``ts`` and the rule's outputs.

    Events are buffered in the group state until the watermark passes them, so they can be sorted and deduplicated.
    Values are serialized as JSON, because pandas would cast integer columns containing nulls to float.
    """
    output_schema = StructType.fromDDL(rule.outputs)
    output_names = output_schema.names
    step = rule.step

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state, pending = (
            json.loads(group_state.get[0]) if group_state.exists else (None, [])
        )
        buffered = set(map(tuple, pending))
        for batch in batches:
            buffered.update(
                zip(batch["at"].tolist(), batch["event_id"].tolist(), batch["inputs"])
            )
        watermark = group_state.getCurrentWatermarkMs() * MILLISECOND
        output_rows = []
        for event_time, event_id, inputs_json in sorted(
            event for event in buffered if event[0] < watermark
        ):
            state, output = step(state, *json.loads(inputs_json).values())
            output_rows.append(
                (
                    *key,
                    event_id,
                    event_time,
                    json.dumps(dict(zip(output_names, output))),
                )
            )
        pending = [event for event in buffered if event[0] >= watermark]
        if state is None and not pending:
            group_state.remove()
        else:
            group_state.update((json.dumps([state, pending]),))
        if pending:
            group_state.setTimeoutTimestamp(min(pending)[0] // MILLISECOND + 1)
        yield pd.DataFrame(output_rows, columns=[*keys, "event_id", "at", "verdict"])

    fields = ", ".join(f"{expr} AS _{i}" for i, expr in enumerate(rule.inputs))
    inputs_expr = f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"
    projected = events.selectExpr(
        *keys, "ts", "event_id", "unix_micros(ts) AS at", f"{inputs_expr} AS inputs"
    )
    schema = projected.selectExpr(*keys, "event_id", "at", "inputs AS verdict").schema
    results = (
        projected.withWatermark("ts", delay)
        .groupBy(*keys)
        .applyInPandasWithState(
            update_state,
            schema,
            "saved string",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    parsed = results.withColumn("verdict", F.from_json("verdict", output_schema))
    return parsed.selectExpr(
        *keys, "event_id", "timestamp_micros(at) AS ts", "verdict.*"
    )


def defense_periods(activity: DataFrame, delay: str) -> DataFrame:
    """Compute self-defense periods as session windows, emitting each once it can no longer be extended."""
    hits = (
        combat.select_aggression_hits(activity)
        .withWatermark("ts", delay)
        .dropDuplicates(["event_id", "ts"])
    )
    sessions = hits.groupBy(
        *combat.OPPONENT_KEY,
        F.session_window("ts", f"{combat.SELF_DEFENSE_TIME // SECOND} seconds"),
    )
    return sessions.agg(
        *to_aliased_columns(hits="count(*)", damage="sum(amount)")
    ).selectExpr(
        "character_id AS attacker_id",
        "target_id AS defender_id",
        "session_window.start AS started_at",
        "session_window.end AS ended_at",
        "hits",
        "damage",
    )


def metric_windows(
    metrics: DataFrame, delay: str, size: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Aggregate a stream of ``parse_metrics`` rows over sliding windows."""
    deduplicated = (
        metrics.where("readable")
        .withWatermark("ts", delay)
        .dropDuplicates(["message_id", "ts"])
    )
    return telemetry.metric_windows(deduplicated, size, slide)
