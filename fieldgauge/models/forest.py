"""Fit a random forest on the training split and score all examples."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from fieldgauge.plans.workspace import materialize

HOLDOUT_MODULUS = 4


def split_by_id(
    id_col: str, is_labelled: Column, unknown: str = "unlabelled"
) -> Column:
    """Assign labelled rows to 'held_out' if their ID is a multiple of four, else to 'train'."""
    is_holdout = col(id_col) % HOLDOUT_MODULUS == 0
    return (
        when(is_labelled & is_holdout, "held_out")
        .when(is_labelled, "train")
        .otherwise(unknown)
    )


def class_probabilities(
    examples: DataFrame, features: Sequence[str], classes: int
) -> DataFrame:
    """Add per-class ``probabilities`` from a model fitted to ``label`` on the 'train' ``split``.

    Labels are zero-based. If the training split is empty, every example is assigned to class 0.
    """
    # Cast to single precision to mask rounding differences caused by summation order.
    feature_array = array(*features).cast("array<float>")
    examples = materialize(examples.withColumn("point", feature_array).drop(*features))
    train_df = examples.filter("split = 'train'")
    if train_df.isEmpty():
        return examples.withColumn("probabilities", lit([1.0] + [0.0] * (classes - 1)))

    # Bootstrap sampling is positional, so row order must not depend on IDs or input order.
    train_df = train_df.repartition("point").sortWithinPartitions("point", "label")
    metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    vector = array_to_vector(col("point")).alias("features")
    model = RandomForestClassifier(
        numTrees=30, maxDepth=7, maxBins=128, minInstancesPerNode=2, seed=1
    ).fit(
        train_df.select(
            vector, col("label").cast("double").alias("label", metadata=metadata)
        )
    )
    scored = model.transform(examples.select("*", vector))
    return scored.select(
        *examples.columns, vector_to_array("probability").alias("probabilities")
    )
