"""Predefined custom aggregates, which also serve as examples for writing your own."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldgauge.functions.text import NULL_LITERAL, SEPARATOR
from fieldgauge.operators.custom import Aggregate


def root_mean_square() -> Aggregate[tuple[int, float]]:
    """Aggregate doubles into ``value_count``, ``sum_squares`` and ``root_mean_square``.

    All three are 0 if there are no values.
    """

    def merge(a: tuple[int, float], b: tuple[int, float]) -> tuple[int, float]:
        return a[0] + b[0], a[1] + b[1]

    def add_batch(state: tuple[int, float], batch: pa.Array) -> tuple[int, float]:
        sum_squares = pc.sum(pc.multiply(batch, batch), min_count=0)
        return merge(state, (len(batch), sum_squares.as_py()))

    def finish(state: tuple[int, float]) -> dict[str, float]:
        count, sum_squares = state
        rms = math.sqrt(sum_squares / count) if count else 0.0
        return {
            "value_count": count,
            "sum_squares": sum_squares,
            "root_mean_square": rms,
        }

    return Aggregate(
        zero=lambda: (0, 0.0),
        add=lambda state, value: merge(state, (1, value * value)),
        merge=merge,
        finish=finish,
        result_type="struct<value_count: bigint, sum_squares: double, root_mean_square: double>",
        add_batch=add_batch,
    )


def longest_values(count: int) -> Aggregate[list[str]]:
    """Collect the ``count`` longest distinct strings, longest first, ties in code point order."""

    def merge(a: list[str], b: list[str]) -> list[str]:
        return sorted({*a, *b}, key=lambda text: (-len(text), text))[:count]

    def add_batch(state: list[str], batch: pa.Array) -> list[str]:
        min_length = len(state[-1]) if len(state) == count else 0
        candidates = batch.filter(pc.greater_equal(pc.utf8_length(batch), min_length))
        return merge(state, candidates.unique().to_pylist())

    return Aggregate(
        zero=list,
        add=lambda state, text: merge(state, [text]),
        merge=merge,
        finish=list,
        result_type="array<string>",
        add_batch=add_batch,
    )


def text_sizes() -> Aggregate[tuple[int, int, int]]:
    """Aggregate strings into ``count``, ``nulls`` and their concatenated length, ``chars``."""

    def merge(a: tuple[int, int, int], b: tuple[int, int, int]) -> tuple[int, int, int]:
        return a[0] + b[0], a[1] + b[1], a[2] + b[2]

    def add_batch(state: tuple[int, int, int], batch: pa.Array) -> tuple[int, int, int]:
        char_count = pc.sum(pc.utf8_length(batch), min_count=0).as_py()
        return merge(state, (len(batch), batch.null_count, char_count))

    def finish(state: tuple[int, int, int]) -> dict[str, int]:
        count, null_count, char_count = state
        extra_chars = null_count * len(NULL_LITERAL) + max(count - 1, 0) * len(
            SEPARATOR
        )
        return {"count": count, "nulls": null_count, "chars": char_count + extra_chars}

    return Aggregate(
        zero=lambda: (0, 0, 0),
        add=lambda state, text: merge(
            state, (1, 1, 0) if text is None else (1, 0, len(text))
        ),
        merge=merge,
        finish=finish,
        result_type="struct<count: bigint, nulls: bigint, chars: bigint>",
        add_batch=add_batch,
        takes_nulls=True,
    )


def number_statistics() -> Aggregate[tuple]:
    """Aggregate doubles into ``sum``, ``avg``, ``min``, ``max`` and ``count``, like ``profile``."""

    def merge(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2]), a[3] + b[3]

    def add_batch(state: tuple, batch: pa.Array) -> tuple:
        if not len(batch):
            return state
        values = batch.to_numpy()
        return merge(
            state, (pc.sum(batch).as_py(), values.min(), values.max(), len(values))
        )

    def finish(state: tuple) -> dict[str, float]:
        total, minimum, maximum, count = state
        stats = (
            {"avg": total / count, "min": minimum, "max": maximum}
            if count
            else {"avg": 0.0}
        )
        return {"sum": total, "count": count, **stats}

    return Aggregate(
        zero=lambda: (0.0, math.inf, -math.inf, 0),
        add=lambda state, value: merge(state, (value, value, value, 1)),
        merge=merge,
        finish=finish,
        result_type="struct<sum: double, avg: double, min: double, max: double, count: bigint>",
        add_batch=add_batch,
    )
