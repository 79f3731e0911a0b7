"""User-defined aggregates built from four functions: zero, add, merge and finish."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldgauge.functions.identifiers import quoted
from fieldgauge.plans.partitioning import partition_salt

State = TypeVar("State")

# A task flushes its partial states once it holds this many groups, to bound memory usage.
MAX_OPEN_GROUPS = 100_000


@dataclass(frozen=True)
class Aggregate(Generic[State]):
    """A mergeable aggregate. Its state may be any picklable Python object.

    Attributes:
        zero: creates the empty state, which must be the identity for ``merge``.
        add: adds one value to a state and returns the updated state.
        merge: combines two states; must be commutative and associative.
        finish: converts the final state to a value of ``result_type``; use a dict for a struct.
        result_type: the Spark type of the result, such as ``array<string>``.
        add_batch: an optional vectorized version of ``add`` that takes a whole Arrow array.
        takes_nulls: whether nulls are passed in as ``None``; otherwise they are skipped.
    """

    zero: Callable[[], State]
    add: Callable[[State, Any], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], Any]
    result_type: str
    add_batch: Callable[[State, pa.Array], State] | None = None
    takes_nulls: bool = False

    def fold(self, state: State, values: pa.Array) -> State:
        """Add the values of an array to a state."""
        values = values if self.takes_nulls else values.drop_null()
        if self.add_batch:
            return self.add_batch(state, values)
        return reduce(self.add, values.to_pylist(), state)


def apply_aggregate(
    df: DataFrame,
    aggregate: Aggregate,
    columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply one aggregate to each column, naming each result after its input column."""
    return apply_aggregates(
        df, {column: (aggregate, column) for column in columns}, keys
    )


def apply_aggregates(
    df: DataFrame,
    aggregations: Mapping[str, tuple[Aggregate, Column | str]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply several aggregates in one scan, given as output name -> (aggregate, input column).

    Rows are aggregated map-side, so only partial states are shuffled. These are merged per salt
    bucket and then across buckets, so no single task collects every partial state. Without keys,
    the result has one row even for empty input.
    """
    aggregates = {
        f"_state_{i}": aggregate
        for i, (aggregate, _) in enumerate(aggregations.values())
    }
    input_cols = (
        col(quoted(c)) if isinstance(c, str) else c for _, c in aggregations.values()
    )
    input_df = df.select(
        *keys,
        *(column.alias(state_col) for column, state_col in zip(input_cols, aggregates)),
    )
    state_schema = input_df.withColumns(
        dict.fromkeys(aggregates, lit(None).cast("binary"))
    ).schema
    partial_states = input_df.mapInArrow(
        lambda batches: _aggregate_partition(batches, aggregates, keys), state_schema
    )

    merge_exprs, final_exprs = [], []
    for name, (state_col, aggregate) in zip(aggregations, aggregates.items()):
        states = collect_list(state_col)
        merge_exprs.append(
            _make_merge_function(aggregate, cloudpickle.dumps, "binary")(states).alias(
                state_col
            )
        )
        finish_udf = _make_merge_function(
            aggregate, aggregate.finish, aggregate.result_type
        )
        final_exprs.append(finish_udf(states).alias(name))
    salted_states = (
        partial_states.withColumn("_lane", partition_salt())
        .groupBy(*keys, "_lane")
        .agg(*merge_exprs)
    )
    return salted_states.groupBy(*keys).agg(*final_exprs)


def _aggregate_partition(
    batches: Iterator[pa.RecordBatch],
    aggregates: Mapping[str, Aggregate],
    keys: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition, emitting one row of pickled states per group on each flush."""
    group_states: dict[tuple, list] = {}
    key_types: list[pa.DataType] = []

    def flush() -> pa.RecordBatch:
        arrays = [
            pa.array(column, key_type)
            for column, key_type in zip(zip(*group_states), key_types)
        ]
        arrays += [
            pa.array(map(cloudpickle.dumps, s), pa.binary())
            for s in zip(*group_states.values())
        ]
        group_states.clear()
        return pa.record_batch(arrays, names=[*keys, *aggregates])

    for batch in batches:
        key_types = [batch[key].type for key in keys]
        for group_key, arrays in _split_by_group(batch, keys, list(aggregates)):
            states = group_states.get(group_key) or [
                aggregate.zero() for aggregate in aggregates.values()
            ]
            group_states[group_key] = [
                agg.fold(*args)
                for agg, *args in zip(aggregates.values(), states, arrays)
            ]
        if len(group_states) >= MAX_OPEN_GROUPS:
            yield flush()
    if group_states:
        yield flush()


def _split_by_group(
    batch: pa.RecordBatch, keys: Sequence[str], value_cols: Sequence[str]
) -> Iterator[tuple[tuple, list[pa.Array]]]:
    if not keys:
        yield (), [batch[column] for column in value_cols]
        return
    by_key = pa.table(batch).group_by(list(keys), use_threads=False)
    grouped = by_key.aggregate([(column, "list") for column in value_cols])
    group_keys = zip(*(grouped[key].to_pylist() for key in keys))
    for group_key, *value_lists in zip(
        group_keys, *(grouped[f"{column}_list"] for column in value_cols)
    ):
        yield group_key, [value_list.values for value_list in value_lists]


def _make_merge_function(
    aggregate: Aggregate, output_fn: Callable[[Any], Any], output_type: str
) -> Callable[[Column], Column]:
    """Build a UDF that merges each list of pickled states and applies ``output_fn`` to the result."""
    spark_type = DataType.fromDDL(output_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def merge_states(state_lists: pa.Array) -> pa.Array:
        deserialized = (
            map(cloudpickle.loads, states) for states in state_lists.to_pylist()
        )
        merged = (
            reduce(aggregate.merge, states, aggregate.zero()) for states in deserialized
        )
        return pa.array([output_fn(state) for state in merged], arrow_type)

    return merge_states
