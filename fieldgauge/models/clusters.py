"""Cluster batches by profile to summarise them as a few representative types."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from fieldgauge.operators.fields import cast_to_finite
from fieldgauge.operators.profile import profile
from fieldgauge.operators.spec import PERSON_PROFILE
from fieldgauge.plans.workspace import materialize

# Limit on k-means runs. Stop early once the cost is within this fraction of the total sum of squares.
_MAX_INITIALIZATIONS = 5
_EARLY_STOP_THRESHOLD = 0.2
# Clustering has converged when at most this fraction of points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01

Centres = Mapping[int, Sequence[float]]


def cluster_batches(df: DataFrame, k: int = 8) -> DataFrame:
    """Return each batch's features (two log means, two ratios), ``cluster`` and ``distance``."""
    finite = cast_to_finite(df, PERSON_PROFILE.numeric)
    points = profile(finite, PERSON_PROFILE, ["batch_id"]).selectExpr(
        "batch_id",
        "log10(1 + abs(age_avg)) AS age_level",
        "log10(1 + abs(salary_avg)) AS salary_level",
        "salary_count / row_count AS salary_share",
        "name_unique / row_count AS name_share",
    )
    return cluster_points(points, points.columns[1:], k)


def cluster_points(points: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add each point's k-means ``cluster`` and its ``distance`` to the cluster's exact centroid."""
    points = materialize(points)
    sum_of_squares_sql = " + ".join(f"var_pop({name}) * count(*)" for name in features)
    sum_of_squares = points.selectExpr(sum_of_squares_sql).first()[0]
    if not sum_of_squares:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    centres = _fit_centres(points, features, k, sum_of_squares * _EARLY_STOP_THRESHOLD)
    while True:
        assigned = points.selectExpr(
            "*", f"{_nearest_centre_sql(centres, features)} AS cluster"
        )
        centres = {
            row[0]: row[1:]
            for row in assigned.groupBy("cluster").avg(*features).collect()
        }
        change_rate = assigned.selectExpr(
            f"avg(int(cluster != {_nearest_centre_sql(centres, features)}))"
        ).first()[0]
        if change_rate <= _CONVERGENCE_TOLERANCE:
            cases = " ".join(
                f"WHEN {i} THEN {_squared_distance_sql(c, features)}"
                for i, c in centres.items()
            )
            return assigned.selectExpr(
                "*", f"sqrt(CASE cluster {cases} END) AS distance"
            )


def _fit_centres(
    points: DataFrame, features: Sequence[str], k: int, target_cost: float
) -> Centres:
    vectors = points.select(array_to_vector(array(*features)).alias("features"))
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        models.append(KMeans(k=k, seed=seed, tol=0.005).fit(vectors))
        if models[-1].summary.trainingCost <= target_cost:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return dict(enumerate(best_model.clusterCenters()))


def _squared_distance_sql(centre: Sequence[float], features: Sequence[str]) -> str:
    return " + ".join(
        f"power({name} - double('{coord}'), 2)" for name, coord in zip(features, centre)
    )


def _nearest_centre_sql(centres: Centres, features: Sequence[str]) -> str:
    candidates = (
        f"struct({_squared_distance_sql(c, features)} AS cost, {i} AS id)"
        for i, c in centres.items()
    )
    return f"array_min(array({', '.join(candidates)})).id"
