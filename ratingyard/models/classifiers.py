"""Text classification of reviews by sentiment and by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from ratingyard.functions.ratings import is_high_rating, is_low_rating
from ratingyard.models.holdout import is_held_out
from ratingyard.models.naive_bayes import TextClassifier, train_classifier
from ratingyard.operators.ordered import running_sum, add_window_columns
from ratingyard.operators.rows import filter_not_null, deduplicate_reviews
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Compute ``auc``, the probability that a positive outscores a negative; ties count half."""
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    counts_by_score = (
        filter_not_null(predictions, "label")
        .groupBy("p_positive")
        .agg(
            F.sum("label").alias("n_positive"),
            F.sum(1 - col("label")).alias("n_negative"),
        )
    )
    cumulative = add_window_columns(
        counts_by_score, [], ["p_positive"], running={"up_to": running_sum(n_negative)}
    )
    u_statistic = F.sum(n_positive * (col("up_to") - n_negative / 2))
    return cumulative.agg(
        F.sum(n_positive + n_negative).alias("n_held_out"),
        try_divide(
            u_statistic, F.sum(n_positive).cast("double") * F.sum(n_negative)
        ).alias("auc"),
    )


def _train_and_reload(examples: DataFrame, model_dir: str) -> TextClassifier:
    train_classifier(deduplicate_reviews(examples, "label", "text"), model_dir)
    return TextClassifier(examples.sparkSession, model_dir)


def score_sentiment(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train a sentiment classifier on labels derived from ratings and score the remaining reviews.

    Writes ``model``, ``predictions`` and ``report`` to ``output_dir``.
    """
    labelled = reviews.withColumn(
        "label", when(is_high_rating(), 1).when(is_low_rating(), 0)
    )
    is_training = col("label").isNotNull() & ~is_held_out()
    classifier = _train_and_reload(labelled.filter(is_training), f"{output_dir}/model")
    inference_df = deduplicate_reviews(labelled.filter(~is_training), "label", "text")
    scored = classifier.with_probability(inference_df, "1", "p_positive")
    predictions = write_table(scored, f"{output_dir}/predictions")
    write_table(area_under_roc(predictions), f"{output_dir}/report")
    return predictions


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each held-out, neutral or unrated review is positive."""
    return score_sentiment(
        load_table(spark, data_dir, "reviews"), new_temp_path(spark, "sentiment")
    )


def predict_categories(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train a category classifier on review text and classify the remaining reviews.

    Writes ``model``, ``predictions`` and ``report`` to ``output_dir``.
    """
    category = col("category")
    has_category = coalesce(category, lit("")) != ""
    is_training = has_category & ~is_held_out()
    examples = reviews.filter(is_training).withColumn("label", category)
    classifier = _train_and_reload(examples, f"{output_dir}/model")
    inference_df = deduplicate_reviews(reviews.filter(~is_training), "category", "text")
    predicted = classifier.with_label(inference_df, "predicted_category")
    predictions = write_table(predicted, f"{output_dir}/predictions")
    majority_label = classifier.commonest_label()
    report = predictions.filter(has_category).agg(
        count("*").alias("n_held_out"),
        avg((category == col("predicted_category")).cast("int")).alias("accuracy"),
        avg((category == majority_label).cast("int")).alias("baseline_accuracy"),
    )
    write_table(report, f"{output_dir}/report")
    return predictions


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for reviews without one, and for held-out reviews for evaluation."""
    reviews = load_table(spark, data_dir, "reviews")
    return predict_categories(reviews, new_temp_path(spark, "categories"))
