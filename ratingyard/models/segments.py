"""K-means segmentation of reviewers by review count, mean rating and mean text length."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    when,
)

from ratingyard.operators.ratings import get_rated_reviews
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path, stash

# K-means has converged when no centroid moves more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 50


def compute_reviewer_features(reviews: DataFrame) -> DataFrame:
    """Compute each reviewer's rated review count, mean rating and mean text length."""
    length = coalesce(F.length("text"), lit(0)).alias("length")
    return (
        get_rated_reviews(reviews, required=["reviewer"], optional=[length])
        .groupBy("reviewer")
        .agg(
            count("*").alias("n_reviews"),
            avg("rating").alias("avg_rating"),
            avg("length").alias("avg_length"),
        )
    )


def _feature_columns() -> list[Column]:
    return [ln("n_reviews"), col("avg_rating"), log1p("avg_length")]


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_feature_columns(), means, scales)
    ]


def train_segments(
    reviewers: DataFrame, model_dir: str, n_segments: int = 5, seed: int = 0
) -> Row:
    """Fit, save and return the model: feature ``means`` and ``scales``, and k-means ``centres``."""

    def compute_scale(feature: Column) -> Column:
        return when(F.min(feature) < F.max(feature), 1 / stddev_pop(feature)).otherwise(
            0.0
        )

    n_reviewers, means, scales = reviewers.agg(
        count("*"),
        array(*(coalesce(avg(feature), lit(0.0)) for feature in _feature_columns())),
        array(*(compute_scale(feature) for feature in _feature_columns())),
    ).first()
    centroids = [[0.0] * len(means)]
    if n_reviewers:
        vectors = reviewers.select(
            array_to_vector(array(*_standardize_features(means, scales))).alias(
                "features"
            )
        )
        # The block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=n_segments, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS, solver="row"
        )
        centroids = [
            centroid.tolist() for centroid in kmeans.fit(vectors).clusterCenters()
        ]
    model = reviewers.sparkSession.range(0, 1, numPartitions=1).select(
        lit(means).alias("means"),
        lit(scales).alias("scales"),
        lit(centroids).alias("centres"),
    )
    return write_table(model, model_dir).first()


def assign_segments(reviewers: DataFrame, model: Row) -> DataFrame:
    """Assign each reviewer to the ``segment`` with the nearest centroid."""
    features = _standardize_features(model.means, model.scales)
    distances = [
        struct(
            sum(
                (feature - coord) ** 2 for feature, coord in zip(features, centroid)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(model.centres)
    ]
    return reviewers.withColumn("segment", array_min(array(*distances))["segment"])


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviewers into five segments and return each reviewer's features and segment."""
    reviewers = stash(compute_reviewer_features(load_table(spark, data_dir, "reviews")))
    return assign_segments(
        reviewers, train_segments(reviewers, new_temp_path(spark, "segments"))
    )
