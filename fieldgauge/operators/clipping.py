"""Sigma clipping: iteratively remove outliers until none remain.

Scanning the data on every iteration would be slow, because convergence takes many iterations that
each remove fewer values. Instead, each pass builds a fine-grained histogram of each group's
remaining values and iterates on the bins. This is exact as long as the clipping bounds fall between
bins. When a bound falls inside a bin, the next pass starts from those bounds.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fieldgauge.functions.identifiers import quoted
from fieldgauge.operators.fields import cast_to_finite
from fieldgauge.plans.joins import LookupTable, union_all

# Maximum histogram bins per group, which also bounds the rows its task holds in memory.
BINS = 2**18

# Per-group state after a pass. The count and sum are known only once the group has converged.
_CLIP_STATE_SCHEMA = pa.schema(
    {
        "settled": pa.bool_(),
        "rounds": pa.int32(),
        "start_count": pa.int64(),
        "min_value": pa.float64(),
        "max_value": pa.float64(),
        "sum_value": pa.float64(),
        "value_count": pa.int64(),
    }
)


def clipped_profiles(
    df: DataFrame, column: str, keys: Sequence[str], sigma: float = 3.0
) -> DataFrame:
    """Return each group's numeric profile after sigma clipping its finite values.

    Each iteration removes all values more than ``sigma`` population standard deviations from the
    mean. ``rounds`` counts iterations that removed values, and ``removed_count`` the values removed.
    """
    if sigma <= 1:
        raise ValueError(f"clipping needs more than one deviation, not {sigma}")
    values = cast_to_finite(df, [column]).selectExpr(
        *keys, f"{quoted(column)} AS value"
    )
    initial_state = values.groupBy(*keys).agg(
        expr("NOT coalesce(min(value) < max(value), false) AS settled"),
        expr("0 AS rounds"),
        expr("count(value) AS start_count"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("coalesce(sum(value), 0D) AS sum_value"),
        expr("count(value) AS value_count"),
    )
    state = LookupTable(initial_state, keys)
    converged_dfs = [state.table.where("settled")]
    while not state.table.where("NOT settled").isEmpty():
        is_active = "NOT settled AND value BETWEEN min_value AND max_value"
        state = LookupTable(
            _clip_pass(state.join(values).where(is_active), keys, sigma), keys
        )
        converged_dfs.append(state.table.where("settled"))
    return union_all(converged_dfs).selectExpr(
        *keys,
        "rounds",
        "start_count - value_count AS removed_count",
        "sum_value",
        "coalesce(try_divide(sum_value, value_count), 0D) AS avg_value",
        "min_value",
        "max_value",
        "value_count",
    )


def _clip_pass(remaining: DataFrame, keys: Sequence[str], sigma: float) -> DataFrame:
    # Halve before subtracting to avoid overflow for values near the maximum double.
    scaled = "try_divide(value / 2 - min_value / 2, max_value / 2 - min_value / 2)"
    bins = remaining.groupBy(
        *keys, "rounds", "start_count", expr(f"int({scaled} * {BINS})")
    ).agg(
        expr("count(value) AS count"),
        expr("sum(value) AS total"),
        expr("var_pop(value) AS variance"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
    )

    def clip_group(group: pa.Table) -> pa.Table:
        state = pa.Table.from_pylist([_clip_bins(group, sigma)], _CLIP_STATE_SCHEMA)
        columns = [*group.select(keys).slice(0, 1).columns, *state.columns]
        return pa.table(columns, names=[*keys, *_CLIP_STATE_SCHEMA.names])

    schema = StructType(
        [*bins.select(*keys).schema, *from_arrow_schema(_CLIP_STATE_SCHEMA)]
    )
    return bins.groupBy(*keys).applyInArrow(clip_group, schema)


def _clip_bins(bins: pa.Table, sigma: float) -> dict[str, object]:
    """Clip one group's histogram until it converges or a clipping bound falls inside a bin."""
    state = bins.select(["rounds", "start_count"]).slice(0, 1).to_pylist()[0]
    histogram = bins.sort_by("lowest").select(
        ["count", "total", "variance", "lowest", "highest"]
    )
    while True:
        count, total, variance, bin_min, bin_max = (
            c.to_numpy() for c in histogram.columns
        )
        mean = np.clip(total.sum() / count.sum(), bin_min[0], bin_max[-1])
        between_bin_var = (np.clip(total / count, bin_min, bin_max) - mean) ** 2
        within_bin_var = np.where(bin_min < bin_max, variance, 0.0)
        margin = sigma * np.sqrt(
            np.average(between_bin_var + within_bin_var, weights=count)
        )
        lower, upper = mean - margin, mean + margin

        has_outliers = (bin_min < lower) | (bin_max > upper)
        if not has_outliers.any() or margin == 0:
            bounds = {"min_value": bin_min[0], "max_value": bin_max[-1]}
            totals = {"sum_value": total.sum(), "value_count": count.sum()}
            return state | bounds | totals | {"settled": True}
        state["rounds"] += 1
        if (has_outliers & (bin_max >= lower) & (bin_min <= upper)).any():
            bounds = {
                "min_value": max(lower, bin_min[0]),
                "max_value": min(upper, bin_max[-1]),
            }
            return state | bounds | {"settled": False}
        histogram = histogram.filter(~has_outliers)
