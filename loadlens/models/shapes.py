"""Cluster households by their daily load curve, normalised by mean load."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    row_number,
    struct,
    transform,
    zip_with,
)

from loadlens.concurrency import run_concurrently
from loadlens.functions.clock import HOURS_PER_DAY
from loadlens.operators.profiles import compute_profile
from loadlens.operators.sampling import SEED
from loadlens.session import shuffle_partitions
from loadlens.sources.folders import checkpoint

CLUSTERS = 4
STARTS = 6

_MAX_ITERATIONS = 300
# Round k-means inputs to this precision so floating-point summation order cannot affect the fit.
_SHAPE_DECIMALS = 9


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's mean load (``level_kw``) and its daily curve normalised by that mean.

    Only meters with data for all 24 hours and a positive mean are included.
    """
    hourly_curve = array_sort(collect_list(struct("hour", "avg_power")))["avg_power"]
    mean_load = (
        aggregate("curve", lit(0.0), lambda acc, load: acc + load) / HOURS_PER_DAY
    )
    shape = transform("curve", lambda load: load / col("level_kw"))
    return (
        compute_profile(readings, "meter_id", "hour")
        .groupBy("meter_id")
        .agg(hourly_curve.alias("curve"))
        .withColumn("level_kw", mean_load)
        .filter((F.size("curve") == HOURS_PER_DAY) & (col("level_kw") > 0))
        .select("meter_id", "level_kw", shape.alias("shape"))
    )


def cluster_shapes(
    shapes: DataFrame,
    num_clusters: int = CLUSTERS,
    starts: int = STARTS,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the output of `compute_daily_shapes`, keeping the best of ``starts`` runs.

    Returns the meters with their ``cluster`` and squared ``distance`` to its centroid, and the
    clusters with their ``mean_shape``. Clusters are numbered in order of their lowest meter id,
    and their count is capped at the number of distinct shapes.
    """
    # K-means samples initial centroids per partition, so a reproducible fit needs deterministic
    # partitioning and row order.
    num_partitions = shuffle_partitions(shapes.sparkSession)
    features = array_to_vector(
        transform("shape", lambda value: F.round(value, _SHAPE_DECIMALS))
    )
    points = checkpoint(
        shapes.repartition(num_partitions, "meter_id")
        .sortWithinPartitions("meter_id")
        .withColumn("features", features)
    )
    num_clusters = len(points.select("features").distinct().take(num_clusters))
    if num_clusters < 2:
        labelled = points.withColumn("label", lit(0))
    else:
        labelled = _fit_best_kmeans(
            points, num_clusters, range(seed, seed + starts)
        ).transform(points)

    mean_shape = array(*(avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = checkpoint(
        labelled.groupBy("label")
        .agg(
            F.min("meter_id").alias("first"),
            count("*").alias("meters"),
            mean_shape.alias("mean_shape"),
        )
        .withColumn("cluster", row_number().over(Window.orderBy("first")) - 1)
    )
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    assignments = labelled.join(broadcast(centroids), "label").select(
        "meter_id", "level_kw", "cluster", squared_distance.alias("distance")
    )
    return assignments, centroids.select("cluster", "meters", "mean_shape")


def _fit_best_kmeans(points: DataFrame, num_clusters: int, seeds: range) -> KMeansModel:
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=_MAX_ITERATIONS,
        predictionCol="label",
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(kmeans.fit, points, {kmeans.seed: seed}) for seed in seeds),
    )

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_non_empty, round(
            model.summary.trainingCost, _SHAPE_DECIMALS
        )

    converged = [model for model in models if model.summary.numIter < _MAX_ITERATIONS]
    if not converged:
        raise RuntimeError(
            f"K-means did not settle within {_MAX_ITERATIONS} iterations from any start"
        )
    return min(converged, key=ranking_key)
