"""K-means segmentation of trips by distance, duration and price."""

import math
from functools import partial
from operator import attrgetter
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import materialized
from meterbook.functions.times import duration_minutes
from meterbook.session import create_local_df, run_concurrently
from meterbook.sources.dataset import Dataset

Point = tuple[float, ...]

_FEATURE_COLUMNS = ("distance_z", "duration_z", "total_z")
# Grid cell width and centroid convergence tolerance, both in standard deviations.
_GRID_CELL_SIZE = 0.1
_TOLERANCE = 0.02


class _Clustering(NamedTuple):
    """A k-means result: the trip count per centroid and the within-cluster sum of squares."""

    sizes: dict[Point, int]
    cost: float


def cluster_trips(trips: DataFrame, count: int = 6) -> DataFrame:
    """Return the centroids and trip counts of ``count`` segments, ordered by trip distance.

    The features are standardized log distance, log duration and log total amount. Most k-means
    iterations run on a weighted grid of these points; one or two passes over the full data then
    refine the centroids and produce exact counts.
    """
    points_df = _standardize_features(trips)
    grid_df = (
        points_df.groupBy(
            *(F.floor(F.col(name) / _GRID_CELL_SIZE) for name in _FEATURE_COLUMNS)
        )
        .agg(
            F.count("*").alias("trips"),
            *(F.avg(name).alias(name) for name in _FEATURE_COLUMNS),
        )
        .select("trips", *_FEATURE_COLUMNS)
    )
    # The features are positively correlated, so initialize centroids along the diagonal. Runs that
    # start with fewer centroids add the rest from outliers, which may warrant their own segment.
    initializations = [
        _initial_centroids(k) for k in range(max(count - 2, 1), count + 1)
    ]
    with materialized(trips.sparkSession, grid_df) as grid_df:
        runs = [
            partial(_run_kmeans, grid_df, centroids, count)
            for centroids in initializations
        ]
        best_run = min(
            run_concurrently(trips.sparkSession, runs), key=attrgetter("cost")
        )
    sizes = _run_kmeans(
        points_df.withColumn("trips", F.lit(1)), list(best_run.sizes), count
    ).sizes
    return create_local_df(
        trips.sparkSession,
        [
            (segment, *centroid, size)
            for segment, (centroid, size) in enumerate(sizes.items(), 1)
        ],
        {
            "segment": "int",
            **dict.fromkeys(_FEATURE_COLUMNS, "double"),
            "trips": "bigint",
        },
    )


def _standardize_features(trips: DataFrame) -> DataFrame:
    raw_features = "trip_distance", duration_minutes(), "total_amount"
    log_df = trips.select(*map(F.log1p, raw_features)).toDF(*_FEATURE_COLUMNS)
    moments = log_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).collect()[0]
    return log_df.select(
        *(
            ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
            for name, (mean, stddev) in zip(_FEATURE_COLUMNS, moments, strict=True)
        )
    )


def _initial_centroids(count: int) -> list[Point]:
    return [
        (NormalDist().inv_cdf((n + 0.5) / count),) * len(_FEATURE_COLUMNS)
        for n in range(count)
    ]


def _run_kmeans(
    points_df: DataFrame, centroids: list[Point], count: int
) -> _Clustering:
    """Run weighted k-means to convergence, adding centroids if there are fewer than ``count``."""
    means = [F.expr(f"sum({name} * trips) / sum(trips)") for name in _FEATURE_COLUMNS]
    while centroids := sorted(centroids):
        distances = _squared_distances(centroids)
        min_distance = F.array_min(distances)
        by_cluster = points_df.groupBy(F.array_position(distances, min_distance))
        cost = F.sum(min_distance * F.col("trips"))
        clusters = sorted(by_cluster.agg(F.sum("trips"), cost, *means).collect())
        sizes = {centroids[position - 1]: size for position, size, *_ in clusters}
        new_centroids = [cluster[3:] for cluster in clusters]
        if 0 < len(sizes) < count and (
            farthest := _find_farthest_point(points_df, list(sizes))
        ):
            centroids = [*sizes, farthest]
        elif all(
            math.dist(*pair) <= _TOLERANCE
            for pair in zip(sizes, new_centroids, strict=True)
        ):
            return _Clustering(sizes, sum(cluster[2] for cluster in clusters))
        else:
            centroids = new_centroids
    return _Clustering({}, 0.0)


def _squared_distances(centroids: list[Point]) -> Column:
    """Return an array column of squared Euclidean distances to each centroid."""
    diffs_by_centroid = (
        [f"({name} - ({x!r}D))" for name, x in zip(_FEATURE_COLUMNS, c, strict=True)]
        for c in centroids
    )
    distance_exprs = (
        " + ".join(f"{diff} * {diff}" for diff in diffs) for diffs in diffs_by_centroid
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _find_farthest_point(points_df: DataFrame, centroids: list[Point]) -> Point | None:
    """Return the point farthest from its nearest centroid, or None if all points are centroids."""
    min_distance = F.array_min(_squared_distances(centroids))
    distance, *point = points_df.agg(
        F.max(F.struct(min_distance, *_FEATURE_COLUMNS))
    ).collect()[0][0]
    return tuple(point) if distance > 0 else None


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all valid trips into six segments."""
    return cluster_trips(Dataset(spark, data_dir).trips())
