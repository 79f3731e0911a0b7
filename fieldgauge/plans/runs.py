"""Grouping of consecutive rows within each partition, without a shuffle."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from fieldgauge.functions.identifiers import quoted


def collect_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Column],
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per run of consecutive rows with equal keys, collecting columns into arrays.

    Runs also end at Arrow batch boundaries, which bounds their size. For each weight, ``<name>``
    is the run's total and ``<name>_before`` is the total of the immediately preceding runs with
    the same keys in the partition. ``groupBy`` would shuffle the rows, since Spark does not know
    that they are already clustered.
    """
    weights = {name: weight.cast("long") for name, weight in (weights or {}).items()}
    key_cols = [col(quoted(key)) for key in keys]
    array_names = list(columns)
    weight_names = list(weights)
    # Only adjacent rows are compared, so a 64-bit hash is enough to distinguish keys of any type.
    key_hash = xxhash64(lit(0), *key_cols, *(key.isNull() for key in key_cols))
    input_cols = {"_tag": key_hash, **columns, **weights}
    input_df = df.select(
        *key_cols, *(column.alias(name) for name, column in input_cols.items())
    )

    def collect_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_hash, running_totals = None, {}
        for batch in filter(len, batches):
            hashes = batch["_tag"].to_numpy()
            run_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            offsets = np.append(run_starts, len(hashes)).astype(np.int32)
            runs = {key: batch.column(i).take(run_starts) for i, key in enumerate(keys)}
            runs |= {
                name: pa.ListArray.from_arrays(offsets, batch[name])
                for name in array_names
            }
            for name in weight_names:
                run_totals = np.add.reduceat(batch[name].to_numpy(), run_starts)
                preceding_totals = np.zeros_like(run_totals)
                preceding_totals[0] = (
                    running_totals[name] if hashes[0] == last_hash else 0
                )
                running_totals[name] = preceding_totals[-1] + run_totals[-1]
                runs |= {name: run_totals, f"{name}_before": preceding_totals}
            last_hash = hashes[-1]
            yield pa.record_batch(runs)

    schema_df = input_df.select(
        *key_cols,
        *(array(quoted(name)).alias(name) for name in array_names),
        *(
            col(name).alias(name + suffix)
            for name in weight_names
            for suffix in ("", "_before")
        ),
    )
    return input_df.mapInArrow(collect_runs, schema_df.schema.toNullable())
