"""Tests that evaluate the models on held-out data."""

import math
import statistics

import numpy as np
import pytest
from fieldgauge.models.salaries import impute_salaries
from fieldgauge.queries import models
from fieldgauge.queries.shared_sql import unique
from fieldgauge.sources.tables import read_table

LABELS_SQL = "SELECT batch_id, faulty FROM batch_reviews WHERE faulty IN (0, 1)"
BATCH_IDS_SQL = "SELECT DISTINCT batch_id FROM person_rows"


@pytest.fixture(params=["sf0.1", "sf0.01", "awkward", "empty"])
def folder(request, tables):
    return tables[request.param]


def expected_split(identifier, has_label, unlabelled_split="unlabelled"):
    if not has_label:
        return unlabelled_split
    return "train" if identifier % 4 else "held_out"


def compute_roc_auc(scores, labels):
    positives, negatives = (
        np.array([s for k, s in scores.items() if labels[k] == v]) for v in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def test_imputation_fits_both_large_constant_salary_feed_and_age_dependent_feeds(spark):
    persons_df = spark.range(6000).selectExpr(
        "id AS person_id",
        "if(id < 600, id div 30, -1) AS feed_id",
        "int(21 + id % 5 * 9) AS age",
        "if(id < 600, 1000D * (21 + id % 5 * 9), 50000D) AS salary",
    )
    exceeds_tolerance = "abs(predicted_salary / filled_salary - 1) > 0.1"
    assert impute_salaries(persons_df).filter(exceeds_tolerance).isEmpty()
