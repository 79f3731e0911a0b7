"""Supervised and unsupervised detection of faulty batches of person records from their profiles."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_diff,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    to_date,
    when,
)

from fieldgauge.functions.aggregates import record_count
from fieldgauge.models.forest import class_probabilities, split_by_id
from fieldgauge.operators.fields import cast_to_finite, unpivot_fields
from fieldgauge.plans.joins import LookupTable
from fieldgauge.plans.workspace import materialize
from fieldgauge.sources.tables import NUMERIC_FIELDS

# Per-batch features. Levels are means of logs, to limit the effect of a sentinel value such as 999.
_FEATURE_EXPRESSIONS = {
    "name_share": "count(name) / count(*)",
    "age_share": "count(age) / count(*)",
    "salary_share": "count(salary) / count(*)",
    "name_level": "avg(log10(1 + length(name)))",
    "age_level": "avg(log10(1 + abs(age)))",
    "salary_level": "avg(log10(1 + abs(salary)))",
    # Ratio of actual to expected bits set in a 64-bit bitmap of salary hashes: near 1 if salaries
    # vary and near 0 if they are constant. Avoids the shuffle that a distinct count would need.
    "salary_variety": """try_divide(bit_count(bit_or(shiftleft(1L, hash(salary)))
        FILTER (WHERE salary IS NOT NULL)), 64 * (1 - power(63 / 64, count(salary))))""",
}

# Robust z-score above which a feature is anomalous, and the minimum scale used to compute it.
ANOMALY_THRESHOLD = 5.0
_SPREAD_FLOOR = 0.04
# Effect of one outlier row on a feature. Divided by the batch's row count and added to the scale.
_ONE_ROW_EFFECT = 0.3
_MIN_HISTORY = 8
_IQR_PER_DEVIATION = 1.349


def extract_batch_features(df: DataFrame) -> DataFrame:
    """Return each batch's features, row count, minimum feed ID and earliest write time."""
    return (
        cast_to_finite(df, NUMERIC_FIELDS)
        .groupBy("batch_id")
        .agg(
            F.min("feed_id").alias("feed_id"),
            F.min("written_at").alias("written_at"),
            record_count().alias("row_count"),
            *(
                expr(f"coalesce({sql}, 0D) AS {name}")
                for name, sql in _FEATURE_EXPRESSIONS.items()
            ),
        )
    )


def score_batches(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each batch's ``split``, fault probability (``score``) and ``predicted`` label.

    The random forest uses the batch features and their differences from the feed medians, since
    a value that indicates a fault in one feed may be normal in another.
    """
    features = materialize(extract_batch_features(df).drop("written_at"))
    medians = (
        expr(f"percentile_approx({c}, 0.5, 1000) AS usual_{c}")
        for c in _FEATURE_EXPRESSIONS
    )
    residuals = {f"{c}_gap": expr(f"{c} - usual_{c}") for c in _FEATURE_EXPRESSIONS}
    labels = reviews.filter("faulty IN (0, 1)").selectExpr(
        "batch_id", "faulty AS label"
    )
    examples = (
        LookupTable(features.groupBy("feed_id").agg(*medians), ["feed_id"])
        .join(features)
        .withColumns(residuals)
        .join(labels, "batch_id", "left")
        .withColumn("split", split_by_id("batch_id", isnotnull("label")))
    )
    return class_probabilities(
        examples, [*_FEATURE_EXPRESSIONS, *residuals], classes=2
    ).selectExpr(
        "batch_id",
        "split",
        "probabilities[1] AS score",
        "int(probabilities[1] >= 0.5) AS predicted",
    )


def latest_plausible_day(batches: DataFrame, tolerance_days: int) -> date | None:
    """Return the latest batch write date, excluding outliers.

    An outlier is more than three interquartile ranges plus ``tolerance_days`` past the upper
    quartile.
    """
    write_date = to_date("written_at")
    quartiles = batches.agg(percentile_approx(write_date, [0.25, 0.75])).first()[0]
    if quartiles is None:
        return None
    max_offset = 3 * (quartiles[1] - quartiles[0]) + timedelta(tolerance_days)
    inliers = batches.filter(
        date_diff(write_date, lit(quartiles[1])) <= max_offset.days
    )
    return inliers.agg(F.max(write_date)).first()[0]


def find_anomalies(
    df: DataFrame, recent_days: int = 30, as_of: date | None = None
) -> DataFrame:
    """Score each batch against its feed's history before the ``recent_days`` ending at ``as_of``.

    ``as_of`` defaults to ``latest_plausible_day``. Returns each batch's ``period`` ('history',
    'new' or 'future'), its most anomalous feature (``trait``) with ``observed`` and ``expected``
    values, that feature's robust z-score (``score``), and ``is_anomaly``. Baselines use medians
    and quartiles, so they are robust to faulty batches in the history.

    ``basis`` is 'feed' if the feed has enough history. A short history may be entirely faulty, so
    in that case the closer of the feed and global medians is used and ``basis`` is 'all feeds'.
    Without any history, ``basis`` is 'no history' and the score and flag are null.
    """
    features = materialize(extract_batch_features(df))
    age = date_diff(
        lit(as_of or latest_plausible_day(features, recent_days)), "written_at"
    )
    period = when(age < 0, "future").when(age < recent_days, "new").otherwise("history")
    features = features.withColumn("period", period)
    observed = unpivot_fields(
        features,
        list(_FEATURE_EXPRESSIONS),
        ["batch_id", "feed_id", "period", "row_count"],
    )

    history = observed.filter("period = 'history'")
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], 1000)
    feed_baseline = history.groupBy("feed_id", "field_name").agg(
        quartiles.alias("own"), (record_count() >= _MIN_HISTORY).alias("trusted")
    )
    global_baseline = history.groupBy("field_name").agg(quartiles.alias("general"))
    is_closer_to_feed = "abs(value - own[1]) < abs(value - general[1])"
    # Safe to broadcast: the global baseline has one row per feature, regardless of input size.
    compared = (
        LookupTable(feed_baseline, ["feed_id", "field_name"])
        .join(observed, "left")
        .join(broadcast(global_baseline), "field_name", "left")
        .selectExpr(
            "*",
            f"if(trusted OR {is_closer_to_feed}, own[1], general[1]) AS expected",
            "if(trusted, own[2] - own[0], general[2] - general[0]) AS iqr",
        )
    )
    robust_stddev = f"greatest(iqr / {_IQR_PER_DEVIATION}, {_SPREAD_FLOOR})"
    scale = f"{robust_stddev} + {_ONE_ROW_EFFECT} / row_count"
    score_struct = f"""struct(abs(value - expected) / ({scale}) AS score,
        field_name AS trait, value AS observed, expected)"""
    basis = """CASE WHEN trusted THEN 'feed' WHEN general IS NULL THEN 'no history'
        ELSE 'all feeds' END"""
    return (
        compared.groupBy("batch_id", "feed_id", "period", expr(basis).alias("basis"))
        .agg(expr(f"max({score_struct}) FILTER (WHERE expected IS NOT NULL) AS worst"))
        .selectExpr("* EXCEPT (worst)", "worst.*")
        .withColumn("is_anomaly", col("score") > ANOMALY_THRESHOLD)
    )
