"""Apply an order-dependent operator to a stream whose rows may arrive out of order.

A journal table stores every row with the operator's result. For each key in a micro-batch, the operator is rerun from
the last *restart point* before the key's earliest new row, and the new results are upserted. A late row therefore
corrects exactly the results it affects, and the batch operator is reused as is, including its hot-key handling.

A second table stores each key's *tail*: the one or few rows from its last restart point on. In-order rows resume from
the tail. The journal is read only for keys with late rows, and only as far back as those rows require.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.times import HOUR, plus_micros
from realmlake.plans.concurrency import run_concurrently
from realmlake.plans.folds import StateMachine, fold
from realmlake.plans.groups import last_per_key
from realmlake.plans.joins import skew_join
from realmlake.plans.lookups import materialize_lookup
from realmlake.plans.ordered import sort_key
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.sources.activity import EVENT_ORDER, build_timeline
from realmlake.sources.results import VERSION_COLUMN, JobOutput, ResultTable
from realmlake.streaming.runner import process_available_batches

View = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Revision:
    """The journal rows computed by a micro-batch, and the previous results they replace."""

    judged: DataFrame
    replaced: DataFrame | None
    version: int

    def update(self, table: ResultTable, view: View) -> None:
        """Apply this revision to a materialized view of the journal."""
        table.upsert(
            view(self.judged),
            self.version,
            deleting=None if self.replaced is None else view(self.replaced),
        )


@dataclass(frozen=True)
class ReplaySpec:
    """``judge`` adds result columns to distinct rows, sorting them within ``keys`` by ``order`` (timestamp, then id).

    ``restart`` is a predicate for the output rows from which ``judge`` can resume without earlier rows, including each
    key's first row. To carry state over, ``judge`` saves it in an input column and restores it from the first row.
    ``memory`` is the maximum lookback in microseconds, beyond which rows do not affect each other. If it is set,
    recent journal rows are used instead of the tails table.
    """

    judge: View
    keys: Sequence[str]
    restart: str = "true"
    order: Sequence[str] = EVENT_ORDER
    memory: int | None = None

    def tails(self, output: JobOutput) -> ResultTable:
        return output.table("tails", key=self.keys)

    def apply(self, output: JobOutput, batch: DataFrame, version: int) -> Revision:
        """Upsert a micro-batch into the output's ``journal``, recomputing the affected rows."""
        journal = output.table("journal", key=self.order[-1:])
        history = journal.history(before=version)
        replaced = None
        rows = batch
        if history is not None:
            replaced = materialize_as_parquet(
                self._affected(history, self.tails(output), batch, version)
            )
            rows = replaced.select(*batch.columns).unionByName(
                batch.join(replaced, self.order[-1], "left_anti")
            )
        return Revision(journal.upsert(self.judge(rows), version), replaced, version)

    def keep_tails(self, output: JobOutput, revision: Revision) -> None:
        """Upsert the new tails of the keys in a revision. Must be called after ``apply``."""
        if self.memory is None:
            sort_expr = sort_key(self.order)
            restart_points = aggregate_by(
                revision.judged.where(self.restart),
                self.keys,
                _since=f"max({sort_expr})",
            )
            tail_rows = skew_join(revision.judged, restart_points, self.keys).where(
                f"{sort_expr} >= _since"
            )
            self.tails(output).upsert(
                tail_rows.select(*revision.judged.columns), revision.version
            )

    def _affected(
        self, history: DataFrame, tails: ResultTable, batch: DataFrame, version: int
    ) -> DataFrame:
        keys = list(self.keys)
        sort_expr = sort_key(self.order)
        event_time = F.col(self.order[0])
        batch_keys = materialize_lookup(
            aggregate_by(batch, keys, _earliest=f"min({sort_expr})")
        )
        if self.memory is not None:
            lookback_start = batch_keys.selectExpr(
                plus_micros("min(_earliest.by_0)", -self.memory)
            ).scalar()
            return self._since_restart(
                history.where(event_time >= lookback_start), batch_keys
            )
        tail_rows = materialize_as_parquet(tails.read(version, among=batch_keys))
        tail_starts = aggregate_by(tail_rows, keys, _start=f"min({sort_expr})")
        late_keys = materialize_lookup(
            tail_starts.join(batch_keys, keys)
            .where("_earliest < _start")
            .drop("_start")
        )
        if late_keys.isEmpty():
            return tail_rows
        # A restart point is rewritten along with the rows after it, so older versions contain no relevant ones.
        min_version_row = (
            history.where(
                event_time >= late_keys.selectExpr("min(_earliest.by_0)").scalar()
            )
            .select(F.min(VERSION_COLUMN))
            .first()
        )
        rows_to_replay = self._since_restart(
            history.where(F.col(VERSION_COLUMN) >= min_version_row[0]), late_keys
        )
        return tail_rows.join(late_keys, keys, "left_anti").unionByName(rows_to_replay)

    def _since_restart(self, history: DataFrame, affected_keys: DataFrame) -> DataFrame:
        keys = list(self.keys)
        sort_expr = sort_key(self.order)
        # A version rewrites all of a key's rows from some point on, so the latest restart point is still valid.
        restart_points = aggregate_by(
            skew_join(history.where(self.restart), affected_keys, keys).where(
                f"{sort_expr} < _earliest"
            ),
            keys,
            _since=f"max(struct({VERSION_COLUMN}, {sort_expr} AS place)).place",
        )
        row_versions = skew_join(
            history,
            materialize_lookup(affected_keys.join(restart_points, keys, "left")),
            keys,
        )
        row_versions = row_versions.where(
            f"_since IS NULL OR {sort_expr} >= _since"
        ).drop("_earliest", "_since")
        return last_per_key(row_versions, [self.order[-1]], [VERSION_COLUMN]).drop(
            VERSION_COLUMN
        )


def revise_views(
    output: JobOutput,
    replay: ReplaySpec,
    views: Mapping[ResultTable, View],
    batch: DataFrame,
    version: int,
) -> None:
    """Replay one micro-batch and incrementally update each materialized view of the journal."""
    revision = replay.apply(output, batch, version)
    updates = [partial(revision.update, table, view) for table, view in views.items()]
    run_concurrently(
        output.spark, [partial(replay.keep_tails, output, revision), *updates]
    )


def maintain_views(
    stream: DataFrame,
    output: JobOutput,
    replay: ReplaySpec,
    views: Mapping[ResultTable, View],
) -> None:
    """Process all available micro-batches of a stream with ``revise_views``."""
    process_available_batches(
        stream,
        output,
        partial(revise_views, output, replay, views),
        [replay.tails(output)],
    )


def with_state_column(events: DataFrame) -> DataFrame:
    """Add the null ``saved_state`` column that ``build_replay_spec`` uses for state snapshots."""
    return derive(events, saved_state="string(NULL)")


def build_replay_spec(
    rule: StateMachine, keys: Sequence[str], rows_per_snapshot: int = 16
) -> ReplaySpec:
    """Make a state machine replayable by snapshotting its state as JSON on sampled rows and each hour's first row."""

    def step(state, hour, is_sampled, saved_state, *inputs):
        last_hour, rule_state = state or (None, json.loads(saved_state or "null"))
        next_state, outputs = rule.step(rule_state, *inputs)
        return (hour, next_state), (
            *outputs,
            json.dumps(rule_state) if is_sampled or hour != last_hour else None,
        )

    snapshot_inputs = [
        f"unix_micros(ts) div {HOUR}",
        f"hash(event_id) % {int(rows_per_snapshot)} = 0",
        "saved_state",
    ]
    snapshot_rule = StateMachine(
        step, [*snapshot_inputs, *rule.inputs], f"{rule.outputs}, to_save string"
    )

    def apply_rule(events: DataFrame) -> DataFrame:
        return derive(
            fold(build_timeline(events, keys), snapshot_rule).rows,
            saved_state="to_save",
        ).drop("to_save")

    return ReplaySpec(apply_rule, keys, restart="saved_state IS NOT NULL")
