"""Tests for custom aggregates defined by zero, add, merge and finish functions."""

import math
from collections import Counter
from dataclasses import replace

import pytest

from fieldgauge import Aggregate, apply_aggregate, apply_aggregates
from fieldgauge.operators.fields import cast_to_doubles
from fieldgauge.operators.recipes import (
    longest_values,
    number_statistics,
    root_mean_square,
    text_sizes,
)
from fieldgauge.sources.tables import read_table


def make_most_common_letter_aggregate() -> Aggregate[Counter]:
    return Aggregate(
        zero=Counter,
        add=lambda counts, text: counts + Counter(text),
        merge=lambda a, b: a + b,
        finish=lambda counts: max(sorted(counts), key=counts.get, default=None),
        result_type="string",
    )


def test_aggregate_applies_to_multiple_columns(spark):
    words_df = spark.createDataFrame(
        [("aab", None), ("bb", "z")], "a string, `b c` string"
    )
    result = apply_aggregate(
        words_df.repartition(20), make_most_common_letter_aggregate(), ["a", "b c"]
    )
    assert result.first().asDict() == {"a": "b", "b c": "z"}


def test_null_handling_is_configured_per_aggregate(spark):
    words_df = spark.createDataFrame([("a",), (None,), ("a",)], "word string")
    count_agg = Aggregate(
        int, lambda count, _: count + 1, lambda a, b: a + b, int, "bigint"
    )
    aggregates = {
        "values": count_agg,
        "rows": replace(count_agg, takes_nulls=True),
        "top": make_most_common_letter_aggregate(),
    }
    result = apply_aggregates(
        words_df, {name: (agg, "word") for name, agg in aggregates.items()}
    )
    assert result.first().asDict() == {"values": 2, "rows": 3, "top": "a"}
