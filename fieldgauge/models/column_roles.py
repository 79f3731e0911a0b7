"""Classify name, age and salary columns by their values, for files with uninformative headers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    expr,
    isnotnull,
    length,
    lit,
    regexp_extract,
)

from fieldgauge.models.forest import class_probabilities, split_by_id

ROLES = ("other", "name", "age", "salary")

# Per-value features. All are integers, so their means do not depend on summation order and
# identical columns get identical features.
_FEATURE_EXPRESSIONS = {
    "chars": "least(length(value), 40)",
    "leading_digits": "least(digits, 20)",
    "no_digits": "int(digits = 0)",
    "few_digits": "int(digits BETWEEN 1 AND 3)",
    "several_digits": "int(digits BETWEEN 4 AND 6)",
    "many_digits": "int(digits > 6)",
    "has_point": "int(contains(value, '.'))",
    "has_inner_space": "int(contains(trim(value), ' '))",
    "has_capital": r"int(value RLIKE r'\p{Lu}')",
}


def classify_columns(values: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each column's ``split`` and ``predicted_role``, using only its values as features.

    Both inputs identify a column by ``file_id`` and ``field_no``. ``values`` has one ``value`` per
    cell, and ``labels`` has a ``field_role`` for a subset of the columns.
    """
    keys = ["file_id", "field_no"]
    digit_count = length(regexp_extract("value", r"\A[\s+$-]*+([0-9]*+)", 1))
    profiles = (
        values.withColumn("digits", digit_count)
        .groupBy(*keys)
        .agg(
            *(
                expr(f"avg({sql}) AS {name}")
                for name, sql in _FEATURE_EXPRESSIONS.items()
            )
        )
    )
    roles = lit(list(ROLES))
    encoded_labels = labels.filter(col("field_role").isin(*ROLES)).select(
        *keys, (array_position(roles, col("field_role")) - 1).alias("label")
    )
    examples = profiles.join(encoded_labels, keys, "left").withColumn(
        "split", split_by_id("file_id", isnotnull("label"))
    )
    argmax = array_position("probabilities", array_max("probabilities")).cast("int")
    return class_probabilities(examples, list(_FEATURE_EXPRESSIONS), len(ROLES)).select(
        *keys, "split", element_at(roles, argmax).alias("predicted_role")
    )
