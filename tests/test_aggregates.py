"""Test aggregate expressions, numeric parsing and summary formatting."""

import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from fieldgauge.functions.aggregates import numeric_profile, numeric_sum, string_profile
from fieldgauge.functions.numbers import as_double, bucket_lower_bound, value_class
from fieldgauge.functions.summaries import (
    format_numeric_summary,
    format_string_summary,
    two_decimals,
)
from fieldgauge.functions.text import fold_spelling, value_shape

NAN, INF = math.nan, math.inf


def create_values_df(spark, values, data_type):
    return spark.createDataFrame(list(enumerate(values)), f"k int, v {data_type}")


def evaluate_expression(spark, values, data_type, expression):
    rows = (
        create_values_df(spark, values, data_type)
        .select("k", expression(col("v")))
        .collect()
    )
    return [result for _, result in sorted(rows, key=lambda row: row.k)]


@pytest.mark.parametrize(
    ("numbers", "summary"),
    [
        (
            [30.0, 40.0, 50.0],
            "Sum: 120.00 | Avg: 40.00 | Min: 30.00 | Max: 50.00 | Count: 3",
        ),
        ([1.0, None, 3.0], "Sum: 4.00 | Avg: 2.00 | Min: 1.00 | Max: 3.00 | Count: 2"),
        ([-5.0, -2.0], "Sum: -7.00 | Avg: -3.50 | Min: -5.00 | Max: -2.00 | Count: 2"),
        ([], "Sum: 0.00 | Avg: 0.00 | Min: null | Max: null | Count: 0"),
        ([1.0, NAN], "Sum: NaN | Avg: NaN | Min: NaN | Max: NaN | Count: 2"),
        (
            [INF, -INF],
            "Sum: NaN | Avg: NaN | Min: -Infinity | Max: Infinity | Count: 2",
        ),
        ([0.125], "Sum: 0.13 | Avg: 0.13 | Min: 0.13 | Max: 0.13 | Count: 1"),
    ],
)
def test_numeric_summary(spark, numbers, summary):
    summary_df = create_values_df(spark, numbers, "double").agg(
        format_numeric_summary(numeric_profile("v"))
    )
    assert summary_df.first()[0] == summary


@pytest.mark.parametrize(
    ("names", "joined", "unique"),
    [
        (["Ann", "Bob", "Ann"], "Ann, Bob, Ann", 2),
        (["a", "A"], "a, A", 2),
        ([], "", 0),
        (["a", None, "null", "a"], "a, null, null, a", 3),
        (["", "a", ""], ", a, ", 2),
    ],
)
def test_string_summary(spark, names, joined, unique):
    summary = format_string_summary(string_profile("v", order_by=["k"]))
    expected = (
        f"Concatenated: {joined} | Unique Count: {unique} | Total Count: {len(names)}"
    )
    assert create_values_df(spark, names, "string").agg(summary).first()[0] == expected


@pytest.mark.parametrize("value", [None, "n/a"])
def test_strict_numeric_profile_fails_on_null_or_malformed_value(spark, value):
    profile_df = create_values_df(spark, ["1", value], "string").agg(
        numeric_profile("v", on_null="error")
    )
    with pytest.raises(PySparkException, match="missing or malformed"):
        profile_df.collect()


@pytest.mark.parametrize(
    ("numbers", "total"), [([0.1, 1e15, 0.2, -1e15], 0.3), ([0.1, INF], INF), ([], 0.0)]
)
def test_sum_with_scale_is_exact(spark, numbers, total):
    assert (
        create_values_df(spark, numbers, "double")
        .agg(numeric_sum("v", scale=2))
        .first()[0]
        == total
    )


def test_two_decimals_rounds_shortest_decimal_representation(spark):
    rng = random.Random(3)
    numbers = [
        2.675,
        1.005,
        -0.001,
        -0.0,
        5e-324,
        2e23,
        -8.41e21,
        2.82879384806159e17,
        2.0**63,
    ]
    numbers += [
        1.7976931348623157e308,
        *(rng.randrange(10**9) / 1000 for _ in range(2000)),
    ]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-3, 16) for _ in range(2000)]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(12, 40) for _ in range(5000)]
    numbers += [
        math.ldexp(rng.uniform(-1, 1), rng.randrange(-1074, 1025)) for _ in range(5000)
    ]
    numbers += [4.786397172619283e18, 1e36, math.nextafter(1e36, 0)]
    decimal_context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [
        f"{decimal_context.quantize(Decimal(repr(x)), Decimal('0.01')):f}"
        for x in numbers
    ]
    assert evaluate_expression(spark, numbers, "double", two_decimals) == expected


def test_numeric_parsing_is_consistent_with_classification(spark):
    rng = random.Random(5)
    # Concatenate synthetic fragments into valid and almost-valid numeric strings.
    parts = [
        "",
        " ",
        "\t",
        "\0",
        "\xa0",
        "+",
        "-",
        "1",
        "07",
        ".",
        "e",
        "E",
        "d",
        "F",
        ",",
        "inf",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(3000)] + [
        "nAn",
        "١",
    ]
    numbers = evaluate_expression(spark, texts, "string", as_double)
    classes = evaluate_expression(spark, texts, "string", value_class)
    assert [n is not None for n in numbers] == [
        c in ("integer", "decimal") for c in classes
    ]


def test_bucket_lower_bound(spark):
    ages = [None, NAN, -0.5, -0.0, math.nextafter(30, 0), 30.0, 99.9, 100.0, INF]
    lower_bounds = evaluate_expression(
        spark, ages, "double", lambda age: bucket_lower_bound(age, 10, 100)
    )
    assert lower_bounds == [-1, -1, -1, 0, 20, 30, 90, 100, 100]


def test_value_shape(spark):
    texts = ["40,814", "", "Zoë  O'Neil", "\U00020bb7\n\nu", "x" * 100_000]
    assert evaluate_expression(spark, texts, "string", value_shape) == [
        "9,9",
        "",
        "Aau A'Aa",
        "u\na",
        "a",
    ]


def test_text_normalization_follows_unicode_rules(spark):
    texts = [" ZOË\xa0\tLee ", "ΟΔΟΣ", "İ", " x", None]
    expected = ["zoë lee", "οδος", "i̇", " x", None]
    assert evaluate_expression(spark, texts, "string", fold_spelling) == expected
