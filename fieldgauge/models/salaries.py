"""Impute missing salaries from a person's feed and age."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, try_divide, when

from fieldgauge.functions.numbers import bucket_lower_bound, is_finite
from fieldgauge.models.forest import split_by_id
from fieldgauge.plans.joins import LookupTable
from fieldgauge.plans.workspace import materialize

_AGE_BUCKET_YEARS = 3
_MAX_AGE_BUCKET = 120
# Minimum sample size for using the median of a feed and age band directly.
_MIN_SALARY_SAMPLES = 15
# Shrink each age band's factor towards 1, as if this many extra feeds had a ratio of 1.
_PRIOR_FEEDS = 1


def impute_salaries(persons: DataFrame) -> DataFrame:
    """Return each person's ``split``, ``predicted_salary`` and ``filled_salary``.

    The prediction is the median salary for the person's feed and age band. With too few samples,
    it falls back to the feed median times an age band factor that weights all feeds equally,
    regardless of size. Medians are robust to salaries entered in the wrong unit.
    Feeds with no training salaries use the median of the other feeds' medians.
    """
    persons = persons.withColumns(
        {
            "split": split_by_id("person_id", is_finite("salary"), unknown="missing"),
            "age_band": bucket_lower_bound(
                col("age"), _AGE_BUCKET_YEARS, _MAX_AGE_BUCKET
            ),
        }
    )
    keys = ["feed_id", "age_band"]
    medians = materialize(
        persons.filter("split = 'train'")
        .groupingSets([keys, ["feed_id"]], *keys)
        .agg(
            expr("percentile_approx(salary, 0.5, 1000) AS median"),
            expr("count(*) AS n"),
        )
    )
    by_band = medians.filter("age_band IS NOT NULL")
    by_feed = medians.filter("age_band IS NULL")
    band_medians = LookupTable(
        by_band.filter(f"n >= {_MIN_SALARY_SAMPLES}").drop("n"), keys
    )
    feed_medians = LookupTable(
        by_feed.selectExpr("feed_id", "median AS level"), ["feed_id"]
    )
    default_median = by_feed.selectExpr(
        "coalesce(percentile_approx(median, 0.5), 0D)"
    ).first()[0]

    weight = f"count(ratio) / (count(ratio) + {_PRIOR_FEEDS})"
    age_factors = (
        feed_medians.join(by_band)
        .withColumn("ratio", try_divide("median", "level"))
        .groupBy("age_band")
        .agg(expr(f"1 + (percentile_approx(ratio, 0.5) - 1) * {weight} AS factor"))
    )
    adjusted = col("level") * col("factor")
    predicted = coalesce("median", when(is_finite(adjusted), adjusted), "level")
    # Safe to broadcast: the number of age bands is small and bounded, regardless of input size.
    return (
        band_medians.join(feed_medians.join(persons, "left"), "left")
        .fillna(default_median, "level")
        .join(broadcast(age_factors), "age_band", "left")
        .withColumn("predicted_salary", predicted)
        .selectExpr(
            "person_id",
            "split",
            "predicted_salary",
            "if(split = 'missing', predicted_salary, salary) AS filled_salary",
        )
    )
