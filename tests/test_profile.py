"""Tests for the core profile, its value counts and compact states, and merge invariants."""

import math
from dataclasses import replace

import pytest

from fieldgauge import profile
from fieldgauge.operators import concatenation, states
from fieldgauge.operators.fields import project
from fieldgauge.operators.spec import PERSON_PROFILE
from fieldgauge.queries import columns
from fieldgauge.sources.tables import read_table

ORDER_COLUMNS = ["batch_id", "line_no"]


@pytest.fixture(scope="module")
def rows(spark, tables):
    return read_table(spark, tables["awkward"], "person_rows")


@pytest.fixture(scope="module")
def by_feed(rows):
    return profile(rows, PERSON_PROFILE, ["feed_id"]).collect()


def concat_by_feed(df):
    profiles_df = concatenation.text_profiles(df, "name", ["feed_id"], ORDER_COLUMNS)
    return profiles_df.select("feed_id", "concatenated")


def test_projection_is_case_insensitive_and_uses_leftmost_match(spark):
    df = spark.createDataFrame([("Ann", 30, "other")], ["Name", "AGE", "name"])
    assert project(df, years="age", who="name").first().asDict() == {
        "years": 30,
        "who": "Ann",
    }
    with pytest.raises(ValueError, match="salary"):
        project(df, pay="salary")
