"""K-means with multiple restarts to reduce sensitivity to initialization."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from sealbook.session import run_concurrently


def fit_best_kmeans(
    points: DataFrame, k: int, prediction_col: str, num_runs: int = 4, seed: int = 0
) -> KMeansModel:
    """Fit several models on ``features`` concurrently and return the one with the lowest cost.

    The model writes the cluster ID to ``prediction_col``. ``points`` must not be empty.
    """

    def fit(run: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer than k distinct points.
        kmeans = KMeans(
            k=k, seed=seed + run, predictionCol=prediction_col, tol=1e-2, solver="row"
        )
        return kmeans.fit(points)

    models = run_concurrently(points.sparkSession, fit, range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost)
