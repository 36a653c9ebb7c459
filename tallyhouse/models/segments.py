"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.models.training import repartition_deterministically
from tallyhouse.period import DEFAULT_PERIOD
from tallyhouse.plans.customers import rfm_metrics
from tallyhouse.session import checkpoint

MEASURES = ("amount", "purchase_days", "recency_days")
KMEANS_RESTARTS = 10


def customer_segments(
    sales: DataFrame,
    as_of: date = DEFAULT_PERIOD.last_day,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign each paying customer a ``segment``, numbered from 0 by ascending spend.

    Segments are k-means clusters of the log-transformed, standardised measures. Identical feature
    vectors are merged into one weighted point so they cannot supply several initial centroids.
    A fit that leaves a segment empty is retried with the next seed.
    """
    customers = checkpoint(rfm_metrics(sales, as_of))
    logs = [log1p(name) for name in MEASURES]
    moments = customers.agg(*(array(avg(log), stddev_pop(log)) for log in logs)).first()
    if not any(round(sd or 0, 9) for _, sd in moments):
        return customers.withColumn("segment", lit(0).cast("bigint"))
    # Round so that floating-point summation order does not change results between runs.
    features = [
        (log - round(mean, 9)) / (round(sd, 9) or 1)
        for log, (mean, sd) in zip(logs, moments)
    ]
    weighted_points = customers.groupBy(array(*features).alias("point")).agg(
        count("*").alias("customers")
    )
    weighted_points = repartition_deterministically(weighted_points, "point")
    training = weighted_points.select(
        array_to_vector("point").alias("features"), "customers"
    )
    expected_clusters = min(num_segments, weighted_points.count())
    for attempt_seed in range(seed, seed + KMEANS_RESTARTS):
        kmeans = KMeans(
            k=num_segments,
            seed=attempt_seed,
            maxIter=100,
            tol=0.01,
            weightCol="customers",
        )
        centroids = sorted(
            centroid.tolist() for centroid in kmeans.fit(training).clusterCenters()
        )
        cluster_id = _nearest_centroid(
            [col("point")[axis] for axis in range(len(features))], centroids
        )
        if weighted_points.select(cluster_id).distinct().count() == expected_clusters:
            break
    return customers.withColumn("segment", _nearest_centroid(features, centroids))


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    distances = array(
        *(sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids)
    )
    return array_position(distances, array_min(distances)) - 1
