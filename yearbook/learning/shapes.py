"""Cluster time series by trend shape, such as a rise, a fall or a dip."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, greatest, least, lit, sqrt

from yearbook.analytics.series import LABEL_COLUMNS, compare_years
from yearbook.storage.folders import materialize


def series_shapes(points: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the z-scores (``shape``) of each non-constant series that has a value in all the given years."""
    values = [col(f"value_{year}") for year in years]
    non_constant = compare_years(points, years).filter(
        (col("years_with_value") == len(years)) & (least(*values) < greatest(*values))
    )
    # Centre in exact decimals to preserve small changes in large values. The len(years) factor cancels out below.
    centred = non_constant.select(
        *LABEL_COLUMNS,
        array(
            *(
                (value * len(years) - _sum_columns(values)).cast("double")
                for value in values
            )
        ).alias("offsets"),
    )
    offsets = [col("offsets")[index] for index in range(len(years))]
    stddev = sqrt(_sum_columns(offset * offset for offset in offsets) / len(years))
    return centred.withColumn("deviation", stddev).select(
        *LABEL_COLUMNS,
        array(*(offset / col("deviation") for offset in offsets)).alias("shape"),
    )


def cluster_shapes(
    points: DataFrame, years: Sequence[int], max_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster shapes with k-means and return each series' ``cluster_id`` and ``distance`` from the centroid."""
    shapes = materialize(series_shapes(points, years))
    min_shape, max_shape = shapes.agg(F.min("shape"), F.max("shape")).first()
    if min_shape == max_shape:
        # With fewer than two distinct shapes there is nothing to cluster, and Spark's k-means fails.
        return shapes.select(
            *LABEL_COLUMNS, lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    model = KMeans(
        k=max_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster_id"
    ).fit(vectors)
    clustered = model.transform(vectors)

    z_scores = [col("shape")[index] for index in range(len(years))]
    # Small enough to broadcast: one row per cluster.
    centroids = broadcast(
        clustered.groupBy("cluster_id").agg(
            array(*map(avg, z_scores)).alias("mean_shape")
        )
    )
    distance = sqrt(
        _sum_columns(
            (score - col("mean_shape")[index]) ** 2
            for index, score in enumerate(z_scores)
        )
    )
    return clustered.join(centroids, "cluster_id").select(
        *LABEL_COLUMNS, "cluster_id", distance.alias("distance")
    )


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)
