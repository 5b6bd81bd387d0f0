"""Cluster clients by request volume, active hours, HTTP method mix and error rate."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions import times
from logstrata.operators.sessions import client_events
from logstrata.plans.steps import step
from logstrata.sources.scratch import materialize_with_metrics, output_folder
from logstrata.sources.tables import read_requests

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("request_count", "active_hours")
_SHARE_COLUMNS = ("post_share", "head_share", "error_share")
_MAX_KMEANS_RUNS = 5
_MAX_UNEXPLAINED_VARIANCE = 0.5
_SPREAD_EPSILON = 1e-12


def client_profiles(requests: DataFrame) -> DataFrame:
    """Compute each client's request count, active clock hours and POST, HEAD and error shares."""
    method = F.col("method")
    flags = dict(
        zip(
            _SHARE_COLUMNS,
            (method == "POST", method == "HEAD", F.col("status_code") >= 400),
        )
    )
    return (
        client_events(requests)
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct(times.hour_number("datetime")).alias("active_hours"),
            *(
                (F.count_if(flag) / F.count("*")).alias(name)
                for name, flag in flags.items()
            ),
        )
    )


def _feature_columns() -> dict[str, Column]:
    return {f"log_{name}": F.log(name) for name in _COUNT_COLUMNS} | {
        n: F.col(n) for n in _SHARE_COLUMNS
    }


def segment_clients(
    requests: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each client profile a ``segment`` by running k-means on standardised features."""
    features = _feature_columns()
    profiles, metrics = materialize_with_metrics(
        client_profiles(requests),
        **{f"mean_{name}": F.avg(value) for name, value in features.items()},
        **{f"spread_{name}": F.stddev_pop(value) for name, value in features.items()},
    )
    scaled = [
        (value - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
        for name, value in features.items()
        if (metrics[f"spread_{name}"] or 0) > _SPREAD_EPSILON
    ]
    if not scaled:
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    model = _fit_best_kmeans(
        points, num_segments, seed, scatter=metrics["rows"] * len(scaled)
    )
    return model.transform(points).drop("features")


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, seed: int, scatter: int
) -> KMeansModel:
    """Return the best k-means fit, restarting with a new seed after a poor local optimum."""
    estimator = KMeans(k=num_segments, maxIter=50, tol=0.01, predictionCol="segment")
    runs = []
    for run_index in range(_MAX_KMEANS_RUNS):
        model = estimator.setSeed(seed + run_index).fit(points)
        empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_ratio = model.summary.trainingCost / scatter
        runs.append((empty_clusters, unexplained_ratio, model))
        if unexplained_ratio <= (
            _SPREAD_EPSILON if empty_clusters else _MAX_UNEXPLAINED_VARIANCE
        ):
            break
    _, unexplained_ratio, best_model = min(runs, key=lambda run: run[:2])
    log.info(
        "the segments leave %.0f%% of the variance unexplained", 100 * unexplained_ratio
    )
    return best_model


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's client count and its centroid in unstandardised feature space."""
    means = (F.avg(value).alias(name) for name, value in _feature_columns().items())
    return segmented.groupBy("segment").agg(F.count("*").alias("clients"), *means)


def client_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster clients into five segments, and write each segment's centroid and size."""
    with step("cluster the clients"):
        segmented = segment_clients(read_requests(spark, data_dir))
    with step("store the segment centres"):
        folder = f"{output_folder(spark, out_dir, 'segments')}/segment_centres"
        segment_centres(segmented).write.mode("overwrite").parquet(folder)
    return segmented
