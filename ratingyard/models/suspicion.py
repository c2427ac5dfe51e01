"""Unsupervised scoring of reviewers for coordinated or fake rating behaviour.

Each review is checked for several fraud signals. Legitimate reviewers occasionally trigger them
too, so the evidence measures how unlikely a reviewer's rate of each signal is given the global rate.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    length,
    lit,
    ln,
    trim,
    when,
    xxhash64,
)

from ratingyard.functions.dates import to_micros, micros_between, utc_date
from ratingyard.functions.ratings import MAX_STARS, MIN_STARS
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ratings import compute_mean_rating, get_rated_reviews
from ratingyard.plans.items import detect_burst_days
from ratingyard.plans.reviews import get_latest_votes
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import stash

# Shorter texts, such as "Good", can be duplicates by chance.
MIN_DUPLICATE_LENGTH = 40
# A rating at least this many stars from the item mean is an outlier.
OUTLIER_STARS = 2.5
# Cap on the effective sample size, since reviews by the same reviewer are not independent.
MAX_INDEPENDENT_REVIEWS = 20
# A review burst is a campaign if its mean is within this many stars of either end of the scale.
CAMPAIGN_STARS = 0.4
# The evidence, as a log likelihood ratio, at which the score is 0.5 and a reviewer is flagged.
FLAG_THRESHOLD = 5.0
# These signals are often benign. Each is capped so that all four together stay below the threshold.
WEAK_SIGNALS = ("outlying", "unverified", "fresh_account", "voted_down")
MAX_WEAK_EVIDENCE = 1.0


def _with_burst_means(df: DataFrame, rated: DataFrame) -> DataFrame:
    """Add ``burst_mean`` to reviews whose item and day match a burst in ``rated``."""
    bursts = detect_burst_days(rated).select(
        "item", "review_day", col("avg_rating").alias("burst_mean")
    )
    return lookup_join(df, bursts, ["item", "review_day"], "left", like=rated)


def _in_campaign() -> Column:
    """Return whether a rating is the minimum or maximum and is close to its burst's mean."""
    rating = col("rating")
    is_near_burst_mean = F.abs(rating - col("burst_mean")) <= CAMPAIGN_STARS
    return rating.isin(MIN_STARS, MAX_STARS) & is_near_burst_mean


def _signal_conditions() -> dict[str, Column]:
    """Map each fraud signal to the condition under which a review triggers it."""
    rating = col("rating")
    account_age = micros_between("joined_at", "ts")
    return {
        "in_campaign": _in_campaign(),
        "copied_text": col("n_same_text") > 1,
        "self_voted": col("praised_by_author"),
        "outlying": F.abs(rating - col("item_mean")) >= OUTLIER_STARS,
        "unverified": ~col("verified"),
        "fresh_account": col("has_account").isNull()
        | (account_age < to_micros(timedelta(days=1))),
        "voted_down": col("vote_balance") < 0,
    }


def _with_context(rated: DataFrame, votes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich each review with the item, text, account and vote columns that the signals need."""
    item_means = compute_mean_rating(rated, ["item"]).select(
        "item", col("avg_rating").alias("item_mean")
    )
    duplicate_texts = (
        rated.groupBy("text_hash")
        .agg(count("text_hash").alias("n_same_text"))
        .filter(col("n_same_text") > 1)
    )
    latest_votes = stash(get_latest_votes(votes))
    net_votes = latest_votes.groupBy("review_id").agg(
        F.sum(2 * col("helpful").cast("int") - 1).alias("vote_balance")
    )
    helpful_votes = latest_votes.filter("helpful").select(
        "review_id",
        col("voter").alias("reviewer"),
        lit(True).alias("praised_by_author"),
    )
    signups = accounts.select("reviewer", "joined_at", lit(True).alias("has_account"))

    enriched = rated.join(net_votes, "review_id", "left").join(
        helpful_votes, ["review_id", "reviewer"], "left"
    )
    enriched = lookup_join(enriched, item_means, ["item"], "left", like=rated)
    enriched = _with_burst_means(enriched, rated)
    enriched = lookup_join(enriched, duplicate_texts, ["text_hash"], "left", like=rated)
    return lookup_join(enriched, signups, ["reviewer"], "left", like=rated)


def _log_likelihood_ratio(observed_rate: Column, base_rate: Column) -> Column:
    """Return the per-review log likelihood ratio, or zero unless the rate exceeds the base rate."""
    divergence = observed_rate * ln(observed_rate / base_rate) + when(
        observed_rate < 1,
        (1 - observed_rate) * ln((1 - observed_rate) / (1 - base_rate)),
    ).otherwise(0.0)
    return when(observed_rate > base_rate, divergence).otherwise(0.0)


def score_people(
    reviews: DataFrame, votes: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return signal counts, a 0-1 suspicion score and a flag for each reviewer with ratings."""
    text_hash = when(length(trim("text")) >= MIN_DUPLICATE_LENGTH, xxhash64("text"))
    extra_columns = ["item", "ts", "verified", text_hash.alias("text_hash")]
    rated = stash(
        get_rated_reviews(reviews, ["reviewer"], extra_columns).withColumn(
            "review_day", utc_date("ts")
        )
    )
    signal_counts = {
        f"n_{name}": count_if(condition)
        for name, condition in _signal_conditions().items()
    }
    reviewer_stats = stash(
        _with_context(rated, votes, accounts)
        .groupBy("reviewer")
        .agg(
            count("*").alias("n_reviews"),
            *(n.alias(name) for name, n in signal_counts.items()),
        )
    )
    base_rates = reviewer_stats.agg(
        *(F.sum(name) / F.sum("n_reviews") for name in signal_counts)
    ).first()

    n_reviews = col("n_reviews")
    evidence = col("evidence")
    n_effective = n_reviews / (1 + (n_reviews - 1) / MAX_INDEPENDENT_REVIEWS)
    total_evidence = lit(0.0)
    for signal, base_rate in zip(_signal_conditions(), base_rates):
        signal_evidence = n_effective * _log_likelihood_ratio(
            col(f"n_{signal}") / n_reviews, lit(base_rate)
        )
        if signal in WEAK_SIGNALS:
            signal_evidence = least(signal_evidence, lit(MAX_WEAK_EVIDENCE))
        total_evidence += signal_evidence
    return reviewer_stats.withColumn("evidence", total_evidence).select(
        *reviewer_stats.columns,
        (evidence / (evidence + FLAG_THRESHOLD)).alias("suspicion_score"),
        (evidence >= FLAG_THRESHOLD).alias("is_suspicious"),
    )


def suspicious_reviewer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reviewer for coordinated or fake ratings, with the underlying signal counts."""
    return score_people(
        load_table(spark, data_dir, "reviews"),
        load_table(spark, data_dir, "review_votes"),
        load_table(spark, data_dir, "reviewers"),
    )


def rate_without_suspects(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each category's mean star rating with and without untrusted ratings.

    A rating is untrusted if its reviewer is flagged in ``scores`` or it is part of a campaign.
    One rating is not enough to flag a reviewer, but the burst is evidence against that rating.
    """
    flagged_reviewers = scores.filter("is_suspicious").select(
        "reviewer", "is_suspicious"
    )
    rated = get_rated_reviews(reviews, optional=["category", "reviewer", "item", "ts"])
    rated = stash(rated.withColumn("review_day", utc_date("ts")))
    is_trusted = ~coalesce("is_suspicious", _in_campaign(), lit(False))
    return (
        lookup_join(
            _with_burst_means(rated, rated),
            flagged_reviewers,
            ["reviewer"],
            "left",
            like=rated,
        )
        .groupBy("category")
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("avg_rating"),
            count_if(~is_trusted).alias("n_excluded"),
            avg(when(is_trusted, col("rating"))).alias("trusted_avg_rating"),
        )
    )


def trusted_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's mean rating with and without campaigns and suspicious reviewers."""
    scores = suspicious_reviewer_scores(spark, data_dir)
    return rate_without_suspects(load_table(spark, data_dir, "reviews"), scores)
