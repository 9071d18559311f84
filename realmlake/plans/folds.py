"""Stateful processing of ordered rows, where each output depends on earlier outputs and no window function applies.

Spark shuffles and sorts the rows; a task then streams them through a small step function, one Arrow batch at a time.
The buckets of a hot group (see ``ordered``) run in parallel once the start state of each bucket is known.
"""

import json
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from realmlake.plans.ordered import BAND, IN_HOT_GROUP, Ordered
from realmlake.plans.scratch import materialize_as_parquet

_BLOCK_ROWS = 512

BucketKey = tuple
BucketStates = dict[BucketKey, str]


@dataclass(frozen=True)
class TransitionSummary:
    """Summarizes how a sequence of rows changes the state, without knowing the start state.

    ``step`` builds the summary the same way ``StateMachine.step`` builds its state. ``apply(summary, state)`` returns
    the end state, or ``NotImplemented`` if this start state requires replaying the rows through the state machine.
    """

    step: Callable[..., tuple[object, tuple]]
    apply: Callable[[object, object], object]


@dataclass(frozen=True)
class StateMachine:
    """A state machine: ``step(state, *inputs)`` returns the next state and a tuple of outputs.

    ``inputs`` are SQL expressions and ``outputs`` is a DDL string. The state is None before a group's first row. It
    must stay small and round-trip through JSON, and ``step`` must not mutate it.
    """

    step: Callable[..., tuple[object, tuple]]
    inputs: Sequence[str]
    outputs: str
    digest: TransitionSummary | None = None


def repartition_and_sort(groups: Ordered) -> Ordered:
    """Repartition by group or bucket and sort within each partition."""
    df = groups.banded.repartition(*groups.task_keys)
    return replace(
        groups,
        banded=df.sortWithinPartitions(
            *map(F.expr, (*groups.task_keys, *groups.order))
        ),
    )


def fold(groups: Ordered, rule: StateMachine, *, arranged: bool = False) -> Ordered:
    """Run the state machine over each group in order and append its outputs to every row.

    Set ``arranged`` if the input is already partitioned and sorted, such as a checkpoint of ``repartition_and_sort``.
    This skips the shuffle and preserves row order.
    """
    if not groups.has_bands:
        return replace(
            groups,
            banded=_apply_state_machine(
                groups if arranged else repartition_and_sort(groups), rule, {}
            ),
        )
    hot_groups = groups.where(IN_HOT_GROUP)
    other_groups = groups.where(f"NOT {IN_HOT_GROUP}")
    if not arranged:
        # Sort by bucket before writing, so that a scan of a few buckets can skip the rest.
        bucketed_df = hot_groups.banded.repartition(
            *groups.task_keys
        ).sortWithinPartitions(BAND)
        hot_groups = repartition_and_sort(
            replace(groups, banded=materialize_as_parquet(bucketed_df))
        )
        other_groups = repartition_and_sort(other_groups)
    start_states = (
        _resolve_states_from_summaries(hot_groups, rule)
        if rule.digest
        else _resolve_states_speculatively(hot_groups, rule)
    )
    result_df = _apply_state_machine(hot_groups, rule, start_states).union(
        _apply_state_machine(other_groups, rule, {})
    )
    return replace(groups, banded=result_df, scanned=True)


def _apply_state_machine(
    groups: Ordered, rule: StateMachine, entering: BucketStates
) -> DataFrame:
    output_fields = StructType.fromDDL(rule.outputs).fields
    arrow_fields = [
        pa.field(field.name, to_arrow_type(field.dataType)) for field in output_fields
    ]
    original_columns = groups.banded.columns
    task_keys = groups.task_keys

    def append_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, outputs, _ in _run(batches, rule, task_keys, entering):
            batch = batch.select(original_columns)
            for index, field in enumerate(arrow_fields):
                batch = batch.append_column(
                    field, pa.array([output[index] for output in outputs], field.type)
                )
            yield batch

    return _with_input_columns(groups, rule).mapInArrow(
        append_outputs, StructType(groups.banded.schema.fields + output_fields)
    )


def _with_input_columns(arranged: Ordered, rule: StateMachine) -> DataFrame:
    return arranged.banded.selectExpr(
        "*",
        *(f"{expression} AS _input_{i}" for i, expression in enumerate(rule.inputs)),
    )


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, via NumPy where safe: it is much faster but casts integers with nulls to floats."""
    is_primitive = (
        pa.types.is_integer(column.type)
        or pa.types.is_floating(column.type)
        or pa.types.is_boolean(column.type)
    )
    if pa.types.is_string(column.type) or (is_primitive and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _run(
    batches: Iterator[pa.RecordBatch],
    rule: StateMachine,
    task_keys: Sequence[str],
    entering: BucketStates,
) -> Iterator[tuple]:
    """Yield each batch with its per-row outputs and the latest state of each group or bucket in it."""
    step, current_key, state = rule.step, None, None
    for batch in filter(len, batches):
        keys = batch.select(list(task_keys))
        key_changed = reduce(
            pc.or_kleene,
            (pc.not_equal(column[1:], column[:-1]) for column in keys.columns),
        )
        offsets = [0, *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist()]
        segment_keys = zip(*map(_to_python_list, keys.take(offsets).columns))
        inputs = zip(
            *(_to_python_list(batch[f"_input_{i}"]) for i in range(len(rule.inputs)))
        )
        outputs, batch_states = [], {}
        for key, start, end in zip(segment_keys, offsets, [*offsets[1:], len(batch)]):
            if key != current_key:
                current_key = key
                state = json.loads(entering[key]) if key in entering else None
            for values in islice(inputs, end - start):
                state, output = step(state, *values)
                outputs.append(output)
            batch_states[key] = state
        yield batch, outputs, batch_states


def _leaving_states(
    groups: Ordered, rule: StateMachine, entering: BucketStates
) -> BucketStates:
    """Collect each bucket's end state to the driver: one small row per bucket, at most about ``MAX_BANDS`` in total."""
    task_keys = groups.task_keys

    def emit_end_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_states, fields = {}, []
        for batch, _, batch_states in _run(batches, rule, task_keys, entering):
            end_states.update(batch_states)
            fields = [
                *map(batch.schema.field, task_keys),
                pa.field("state", pa.string()),
            ]
        if end_states:
            yield pa.record_batch(
                [*zip(*end_states), list(map(json.dumps, end_states.values()))],
                schema=pa.schema(fields),
            )

    schema = StructType(
        [
            *(groups.banded.schema[key] for key in task_keys),
            StructField("state", StringType()),
        ]
    )
    return {
        row[:-1]: row[-1]
        for row in _with_input_columns(groups, rule)
        .mapInArrow(emit_end_states, schema)
        .collect()
    }


def _get_previous_buckets(buckets: Iterable[BucketKey]) -> dict[BucketKey, BucketKey]:
    """Map each bucket to its predecessor in the same group, in sorted order. A group's first bucket has no entry."""
    return {
        bucket: previous
        for previous, bucket in pairwise(sorted(buckets))
        if bucket[:-1] == previous[:-1]
    }


def _compute_end_states(
    hot_groups: Ordered,
    rule: StateMachine,
    buckets: Collection[BucketKey],
    entering: BucketStates,
) -> BucketStates:
    """Return the end states of the given buckets. Other groups' buckets with the same IDs also run but are ignored."""
    bucket_ids = ", ".join(map(str, {bucket[-1] for bucket in buckets}))
    end_states = _leaving_states(
        hot_groups.where(f"{BAND} IN ({bucket_ids})"), rule, entering
    )
    return {bucket: end_states[bucket] for bucket in buckets}


def _resolve_states_from_summaries(
    hot_groups: Ordered, rule: StateMachine
) -> BucketStates:
    """Resolve each bucket's start state from transition summaries, falling back to sequential resolution."""
    summaries = _leaving_states(hot_groups, replace(rule, step=rule.digest.step), {})
    previous_buckets = _get_previous_buckets(summaries)
    start_states = {}
    unresolved = {}
    for bucket, previous in previous_buckets.items():
        if previous in start_states or previous not in previous_buckets:
            state = rule.digest.apply(
                json.loads(summaries[previous]),
                json.loads(start_states.get(previous, "null")),
            )
            if state is NotImplemented:
                unresolved[previous] = start_states.get(previous, "null")
            else:
                start_states[bucket] = json.dumps(state)
    return start_states | _resolve_states_sequentially(hot_groups, rule, unresolved)


def _resolve_states_speculatively(
    hot_groups: Ordered, rule: StateMachine
) -> BucketStates:
    """Resolve each bucket's start state by running from a guessed state and verifying it.

    All buckets first run from the empty state, then from the previous bucket's end state. Most state machines depend
    only on recent rows, so these two passes converge. If not, all later buckets retry from the last verified state,
    which handles absorbing states, such as an account that is never released.
    """
    end_states = _leaving_states(hot_groups, rule, {})
    previous_buckets = _get_previous_buckets(end_states)
    start_states = dict.fromkeys(previous_buckets, "null")

    def find_corrections() -> BucketStates:
        return {
            bucket: end_states[previous]
            for bucket, previous in previous_buckets.items()
            if start_states[bucket] != end_states[previous]
        }

    for assume_absorbing in (False, False, True):
        if not (corrections := find_corrections()):
            return start_states
        for bucket, previous in previous_buckets.items():
            if assume_absorbing and previous in corrections:
                corrections[bucket] = corrections[previous]
        start_states.update(corrections)
        end_states.update(
            _compute_end_states(hot_groups, rule, corrections, start_states)
        )
    first_corrections = {
        bucket[:-1]: (bucket, state)
        for bucket, state in reversed(find_corrections().items())
    }
    return start_states | _resolve_states_sequentially(
        hot_groups, rule, dict(first_corrections.values())
    )


def _resolve_states_sequentially(
    hot_groups: Ordered, rule: StateMachine, starts: BucketStates
) -> BucketStates:
    """Resolve start states from the given buckets onward, for groups where every bucket depends on the previous one.

    In parallel, each small block of rows is reduced to one row holding a precomputed transition and the serialized
    inputs. One task per group then propagates the state across blocks, replaying only those whose transition does not
    apply. The number of Spark jobs is small and independent of the number of buckets.
    """
    if not starts:
        return {}
    keys = hot_groups.keys
    task_keys = hot_groups.task_keys
    first_buckets = {bucket[:-1]: bucket for bucket in starts}
    key_fields = [hot_groups.banded.schema[key] for key in task_keys]

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        input_columns = [f"_input_{i}" for i in range(len(rule.inputs))]
        for bucket, rows in groupby(
            _iter_rows(batches, task_keys, input_columns), itemgetter(0)
        ):
            if bucket[:-1] in first_buckets and bucket >= first_buckets[bucket[:-1]]:
                speculative_state = None
                for block_index, block in enumerate(
                    batched(map(itemgetter(1), rows), _BLOCK_ROWS)
                ):
                    if rule.digest:
                        transition = _fold_rows(rule.digest.step, None, block)
                    else:
                        transition = json.dumps(speculative_state), (
                            speculative_state := _fold_rows(
                                rule.step, speculative_state, block
                            )
                        )
                    yield *bucket, block_index, json.dumps(transition), pickle.dumps(
                        block
                    )

    def propagate_state(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        state = None
        for bucket, (block_index, transition, block) in _iter_rows(
            batches, task_keys, ["_number", "_shortcut", "_block"]
        ):
            if block_index == 0:
                state = json.loads(starts[bucket]) if bucket in starts else state
                yield *bucket, json.dumps(state)
            if rule.digest:
                next_state = rule.digest.apply(json.loads(transition), state)
            else:
                speculative_start, speculative_end = json.loads(transition)
                next_state = (
                    speculative_end
                    if speculative_start == json.dumps(state)
                    else NotImplemented
                )
            state = (
                _fold_rows(rule.step, state, pickle.loads(block))
                if next_state is NotImplemented
                else next_state
            )

    blocks_df = _map_rows(
        _with_input_columns(hot_groups, rule),
        serialize_blocks,
        key_fields,
        "_number int, _shortcut string, _block binary",
    )
    blocks_df = blocks_df.repartition(*keys).sortWithinPartitions(*task_keys, "_number")
    return {
        row[:-1]: row[-1]
        for row in _map_rows(
            blocks_df, propagate_state, key_fields, "_state string"
        ).collect()
    }


def _fold_rows(step: Callable, state: object, rows: Iterable[tuple]) -> object:
    for values in rows:
        state, _ = step(state, *values)
    return state


def _iter_rows(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], value_columns: Sequence[str]
) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(
                zip(*(_to_python_list(batch[name]) for name in names))
                for names in (keys, value_columns)
            )
        )


def _map_rows(
    df: DataFrame,
    generate_rows: Callable,
    key_fields: list[StructField],
    value_ddl: str,
) -> DataFrame:
    schema = StructType(key_fields + StructType.fromDDL(value_ddl).fields)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(zip(*chunk)), arrow_schema)
            for chunk in batched(generate_rows(batches), 1000)
        )

    return df.mapInArrow(map_batches, schema)
