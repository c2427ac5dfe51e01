"""Rating prediction from a global mean plus item and reviewer biases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, sqrt

from ratingyard.functions.ratings import MAX_STARS, MIN_STARS
from ratingyard.models.holdout import is_held_out
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.offsets import RatingBiases, fit_biases
from ratingyard.operators.ratings import get_rated_reviews, compute_rating_totals
from ratingyard.sources.stored import write_table, write_tables
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path, stash

# The holdout error stops improving after the second iteration over items and reviewers.
N_ITERATIONS = 3


def train_rating_model(rated: DataFrame, model_dir: str) -> None:
    """Fit the global mean and biases and save them as tables, so model size is not limited."""
    biases = fit_biases(
        stash(compute_rating_totals(rated, ["reviewer", "item"])), N_ITERATIONS
    )
    mean = (MIN_STARS + MAX_STARS) / 2 if biases.mean is None else biases.mean
    mean_df = rated.sparkSession.range(0, 1, numPartitions=1).select(
        lit(mean).alias("mean")
    )
    write_tables(
        {"overall": mean_df, "items": biases.items, "people": biases.people}, model_dir
    )


def load_rating_model(spark: SparkSession, model_dir: str) -> RatingBiases:
    """Load a model saved by ``train_rating_model``."""
    return RatingBiases(
        spark.read.schema("mean double").parquet(f"{model_dir}/overall").first().mean,
        spark.read.schema("item string, offset double").parquet(f"{model_dir}/items"),
        spark.read.schema("reviewer string, offset double").parquet(
            f"{model_dir}/people"
        ),
    )


def predict_ratings(model: RatingBiases, df: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` to each row. Unseen reviewers and items have zero bias."""
    scored = df.withColumn("predicted_rating", lit(model.mean))
    for join_key, biases in (("item", model.items), ("reviewer", model.people)):
        adjusted = col("predicted_rating") + coalesce("offset", lit(0.0))
        scored = lookup_join(scored, biases, [join_key], "left").select(
            *df.columns, adjusted.alias("predicted_rating")
        )
    clipped = least(greatest("predicted_rating", lit(MIN_STARS)), lit(MAX_STARS))
    return scored.withColumn("predicted_rating", clipped)


def evaluate_rating_model(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train and save the ``model``, then write holdout ``predictions`` and an RMSE ``report``."""
    rated = get_rated_reviews(reviews, required=["reviewer", "item"])
    train_rating_model(rated.filter(~is_held_out()), f"{output_dir}/model")
    model = load_rating_model(reviews.sparkSession, f"{output_dir}/model")
    held_out = rated.filter(is_held_out()).select(
        "review_id", "reviewer", "item", "rating"
    )
    predictions = write_table(
        predict_ratings(model, held_out), f"{output_dir}/predictions"
    )

    def compute_rmse(prediction: Column) -> Column:
        return sqrt(avg((col("rating") - prediction) ** 2))

    report = predictions.agg(
        count("*").alias("n_held_out"),
        compute_rmse(col("predicted_rating")).alias("rmse"),
        compute_rmse(lit(model.mean)).alias("baseline_rmse"),
    )
    write_table(report, f"{output_dir}/report")
    return predictions


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted rating of each held-out review."""
    reviews = load_table(spark, data_dir, "reviews")
    return evaluate_rating_model(reviews, new_temp_path(spark, "rating-model"))
