"""K-means for tables with many duplicate points, weighting each distinct point by its row count."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.workspace import checkpoint

# Effectively unlimited, so that Lloyd's algorithm stops only on convergence.
_MAX_ITERATIONS = 2**31 - 1


def fit_centers(
    points: DataFrame,
    feature_columns: Sequence[str],
    k: int,
    seed: int = 0,
    num_runs: int = 3,
) -> np.ndarray:
    """Fit up to ``k`` cluster centers, one per row, sorted by increasing distance from the origin.

    Selects the best of ``num_runs`` models: fewest empty clusters first, then lowest training cost.
    """
    distinct_points = points.groupBy(*feature_columns).agg(F.count("*").alias("weight"))
    weighted_points = checkpoint(
        distinct_points.withColumn(
            "features", array_to_vector(F.array(*feature_columns))
        )
    )
    if weighted_points.isEmpty():
        return np.zeros((1, len(feature_columns)))
    kmeans = KMeans(
        k=k, weightCol="weight", initSteps=5, maxIter=_MAX_ITERATIONS, tol=1e-9
    )
    models = [
        kmeans.setSeed(seed + run).fit(weighted_points) for run in range(num_runs)
    ]
    best_model = min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
    centers = np.array(best_model.clusterCenters())
    return centers[np.argsort(np.linalg.norm(centers, axis=1), kind="stable")]


def nearest_center(feature_columns: Sequence[str], centers: np.ndarray) -> Column:
    """Return the index of the center closest to the point in ``feature_columns``."""

    def squared_distance(center: np.ndarray) -> Column:
        return sum(
            (F.col(name) - float(value)) ** 2
            for name, value in zip(feature_columns, center)
        )

    candidates = [
        F.struct(
            squared_distance(center).alias("distance"), F.lit(index).alias("index")
        )
        for index, center in enumerate(centers)
    ]
    return F.array_min(F.array(*candidates))["index"]
