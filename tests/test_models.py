"""Model tests on held-out reviews, synthetic patterns, and edge-case and empty tables."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from ratingyard.models import (
    classifiers,
    naive_bayes,
    ratings,
    recommendations,
    segments,
    suspicion,
    themes,
)
from ratingyard.models.holdout import is_held_out
from ratingyard.sources.tables import load_table
from tests.build import timestamp_at, create_df, collect_rows
from tests.compare import assert_same_rows


@pytest.fixture
def reviews(spark, sample_dir):
    return load_table(spark, sample_dir, "reviews")


def read_report(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/report").first()


def test_rating_model_beats_mean_baseline(spark, reviews, tmp_path):
    predictions_df = ratings.evaluate_rating_model(reviews, str(tmp_path))
    actual, predicted = np.array(
        collect_rows(predictions_df, "rating", "predicted_rating")
    ).T
    metrics = read_report(spark, tmp_path)

    assert 1 <= predicted.min() and predicted.max() <= 5
    assert metrics.rmse == pytest.approx(np.sqrt(np.mean((actual - predicted) ** 2)))
    assert metrics.rmse <= 0.95 * metrics.baseline_rmse


def test_held_out_ratings_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    reviews_df = load_table(spark, odd_dir, "reviews")
    flipped_rating = when(is_held_out(), 6 - col("rating")).otherwise(col("rating"))
    for job, column in (
        (ratings.evaluate_rating_model, "predicted_rating"),
        (classifiers.score_sentiment, "p_positive"),
    ):
        original_rows, flipped_rows = (
            collect_rows(job(df, f"{tmp_path}/{column}{n}"), "review_id", column)
            for n, df in enumerate(
                [reviews_df, reviews_df.withColumn("rating", flipped_rating)]
            )
        )
        assert original_rows and all(math.isfinite(value) for _, value in original_rows)
        assert_same_rows(original_rows, flipped_rows)


def test_sentiment_model_separates_positive_and_negative_reviews(
    spark, reviews, tmp_path
):
    scores = defaultdict(list)
    for _, label, probability in collect_rows(
        classifiers.score_sentiment(reviews, str(tmp_path))
    ):
        scores[label].append(probability)
    auc = (np.sign(np.subtract.outer(scores[1], scores[0])).mean() + 1) / 2

    assert all(0 <= probability <= 1 for probability in scores[None])
    assert read_report(spark, tmp_path).auc == pytest.approx(auc)
    assert auc >= 0.85


def test_category_classifier_beats_majority_class_baseline(spark, reviews, tmp_path):
    predictions = collect_rows(classifiers.predict_categories(reviews, str(tmp_path)))
    accuracy = np.mean(
        [actual == predicted for _, actual, predicted in predictions if actual]
    )
    metrics = read_report(spark, tmp_path)

    assert all(predicted for _, _, predicted in predictions)
    assert metrics.accuracy == pytest.approx(accuracy)
    assert accuracy >= metrics.baseline_accuracy + 0.15


def validate_and_collect_recommendations(reviews, output_dir):
    """Validate the ranked lists and return the recommended, popular and held-out user-item pairs."""
    rows = collect_rows(
        reviews.dropna(subset=["reviewer", "item"]), "review_id", "reviewer", "item"
    )
    training = {(user, item) for review_id, user, item in rows if review_id % 5}
    user_counts = Counter(item for _, item in training)
    ranked_items = sorted(user_counts, key=lambda item: (-user_counts[item], item))

    recs_by_user = defaultdict(list)
    recommended = set()
    popular = set()
    for user, *entry in collect_rows(
        recommendations.evaluate_recommendations(reviews, output_dir)
    ):
        recs_by_user[user].append(entry)
    for user in {user for user, _ in training}:
        unseen = list(
            islice((item for item in ranked_items if (user, item) not in training), 10)
        )
        entries = sorted(recs_by_user.pop(user, []))
        assert [rank for rank, _, _ in entries] == list(range(1, len(unseen) + 1))
        assert entries == sorted(entries, key=lambda entry: -entry[2])
        recommended |= {(user, item) for _, item, _ in entries if item in user_counts}
        popular |= {(user, item) for item in unseen}
    assert (
        not recs_by_user
        and not recommended & training
        and len(recommended) == len(popular)
    )
    return recommended, popular, {(user, item) for _, user, item in rows} - training


def test_recommendations_hit_held_out_items_and_are_diverse(spark, reviews, tmp_path):
    recommended, popular, held_out = validate_and_collect_recommendations(
        reviews, str(tmp_path)
    )
    assert read_report(spark, tmp_path) == (
        len(recommended & held_out),
        len(popular & held_out),
    )
    assert len(recommended & held_out) >= 0.75 * len(popular & held_out)
    assert len({item for _, item in recommended}) >= 2 * len(
        {item for _, item in popular}
    )


@pytest.mark.parametrize("n_shared", [50, 300])
def test_item_similarity_uses_all_items_of_highly_active_reviewers(spark, n_shared):
    items = [f"i{n:03}" for n in range(n_shared)]
    rows = [(reviewer, item) for reviewer in ("a", "b") for item in items] + [
        ("c", items[-1])
    ]
    pairs_df = create_df(spark, "reviewer string, item string", rows)
    recs_df = recommendations.recommend(
        pairs_df, recommendations.get_popular_unseen_items(pairs_df, 10), 10
    )
    expected = [("c", n + 1, items[n], 2 / math.sqrt(3 * 2)) for n in range(10)]
    assert_same_rows(collect_rows(recs_df), expected)


def test_recommendation_lists_are_short_only_when_few_unseen_items_remain(
    spark, odd_dir, tmp_path
):
    validate_and_collect_recommendations(
        load_table(spark, odd_dir, "reviews"), str(tmp_path)
    )


def test_segments_are_compact_and_stable(spark, sample_dir):
    segments_df = segments.reviewer_segments(spark, sample_dir).drop("reviewer")
    n_reviews, rating, length, segment = np.array(collect_rows(segments_df)).T
    points = np.stack([np.log(n_reviews), rating, np.log1p(length)], axis=1)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) == set(range(5))

    centroids = np.stack([points[segment == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segment) >= 0.95
    assert (
        distances[np.arange(len(points)), segment.astype(int)].sum()
        <= 0.55 * (points**2).sum()
    )


def test_discovers_synthetic_themes(spark, tmp_path):
    theme_words = [
        ["lamp", "bulb", "shade", "switch"],
        ["novel", "plot", "author", "ending"],
    ]
    rng = random.Random(0)
    rows = [
        (n, " ".join(["the", *rng.choices(theme_words[n % 2], k=8)]))
        for n in range(600)
    ]
    texts_df = create_df(
        spark, "review_id bigint, text string", [*rows, (-1, None), (-2, "unheard")]
    )
    themes_df, distributions_df = themes.discover_themes(
        texts_df, f"{tmp_path}/out", n_themes=2, max_share=0.9
    )

    top_words = {theme: set(words[:4]) for theme, words in collect_rows(themes_df)}
    assert distributions_df.count() == 602
    for review_id, theme, distribution in collect_rows(distributions_df):
        if review_id < 0:
            assert (theme, distribution) == (None, None)
        else:
            assert top_words[theme] == set(theme_words[review_id % 2])
            assert sum(distribution) == pytest.approx(1)


def test_discovers_theme_outside_ten_thousand_most_common_words(spark, tmp_path):
    rng = random.Random(1)
    rare_words = [f"rare{n}" for n in range(30)]
    common_words = [f"w{n}" for n in range(10_500)]
    rows = [(n, " ".join(rng.sample(common_words, 3_500))) for n in range(200)]
    rows += [(-n, " ".join(rng.choices(rare_words, k=3_000))) for n in range(1, 25)]
    texts_df = create_df(spark, "review_id bigint, text string", rows)
    themes_df, _ = themes.discover_themes(
        texts_df, f"{tmp_path}/out", n_themes=3, max_share=0.9
    )
    assert any(set(words) <= set(rare_words) for _, words in collect_rows(themes_df))


def test_classifier_scores_are_independent_of_label_grouping(
    spark, tmp_path, monkeypatch
):
    rows = [
        (f"label {n}", f"word{n} word{n + 1} shared")
        for n in range(5)
        for _ in range(9 - n)
    ]
    training_df = create_df(spark, "label string, text string", rows)
    naive_bayes.train_classifier(training_df, f"{tmp_path}/model")
    classifier = naive_bayes.TextClassifier(spark, f"{tmp_path}/model")
    results = []
    for n_weights in (10**6, 16):
        monkeypatch.setattr(naive_bayes, "BROADCAST_WEIGHTS", n_weights)
        assert all(
            actual == predicted
            for actual, predicted in collect_rows(
                classifier.with_label(training_df, "found")
            )
        )
        results.append(
            collect_rows(classifier.with_probability(training_df, "label 3", "chance"))
        )
    assert_same_rows(*results)


def test_review_burst_from_existing_accounts_is_excluded_from_means(
    spark, sample_dir, reviews
):
    # Synthetic campaign: 30 existing accounts give one item five stars, each with different text.
    reviewers_df = load_table(spark, sample_dir, "reviewers")
    fake_rows = [
        (
            -n,
            "Planted",
            5.0,
            reviewer,
            "pushed",
            timestamp_at(minutes=n),
            f"My own praise, number {n}.",
            True,
        )
        for n, (reviewer,) in enumerate(collect_rows(reviewers_df, "reviewer")[:30])
    ]
    genuine_rows = [
        (-99 - n, "Planted", 2.0, None, "pushed", timestamp_at(days=-n))
        for n in range(1, 5)
    ]
    combined_df = reviews.unionByName(
        create_df(spark, "reviews", fake_rows + genuine_rows)
    )
    scores_df = suspicion.score_people(
        combined_df, load_table(spark, sample_dir, "review_votes"), reviewers_df
    )
    category_stats = {
        name: stats
        for name, *stats in collect_rows(
            suspicion.rate_without_suspects(combined_df, scores_df)
        )
    }

    assert category_stats.pop("Planted")[2:] == [30, 2.0]
    n_ratings, _, n_excluded, _ = zip(*category_stats.values())
    assert sum(n_excluded) <= 0.02 * sum(n_ratings)


def test_fraud_ring_is_flagged_and_excluded_from_means(spark, sample_dir, reviews):
    # Synthetic campaign: 12 accounts give the same items five stars with identical text.
    fraud_accounts = [f"ring {n}" for n in range(12)]
    review_text = "Simply the finest thing that I have ever bought anywhere."
    fake_rows = [
        (
            -100 * n - day,
            "Planted",
            5.0,
            reviewer,
            f"item {day}",
            timestamp_at(days=day),
            review_text,
            False,
        )
        for n, reviewer in enumerate(fraud_accounts)
        for day in range(5)
    ]
    combined_df = reviews.unionByName(create_df(spark, "reviews", fake_rows))
    votes_df = load_table(spark, sample_dir, "review_votes")
    scores_df = suspicion.score_people(
        combined_df, votes_df, load_table(spark, sample_dir, "reviewers")
    )

    ranked = collect_rows(
        scores_df.orderBy(desc("suspicion_score")), "reviewer", "is_suspicious"
    )
    assert set(ranked[:12]) == {(reviewer, True) for reviewer in fraud_accounts}
    assert sum(is_flagged for _, is_flagged in ranked[12:]) <= 0.02 * len(ranked)
    trusted_df = suspicion.rate_without_suspects(combined_df, scores_df).filter(
        "category = 'Planted'"
    )
    assert collect_rows(trusted_df) == [("Planted", 60, 5.0, 60, None)]


@pytest.mark.parametrize(
    "query",
    [
        classifiers.missing_category_prediction,
        segments.reviewer_segments,
        suspicion.trusted_category_ratings,
        themes.review_themes,
    ],
)
def test_edge_case_tables_produce_one_row_per_key(spark, odd_dir, query):
    keys = [key for key, *_ in collect_rows(query(spark, odd_dir))]
    assert len(keys) == len(set(keys)) > 0


@pytest.mark.parametrize(
    "query",
    [
        classifiers.missing_category_prediction,
        classifiers.review_sentiment,
        ratings.rating_prediction,
        recommendations.item_recommendations,
        segments.reviewer_segments,
        suspicion.suspicious_reviewer_scores,
        themes.review_themes,
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    held_out_df = create_df(
        spark, "reviews", [(5, "a", 5.0, "U1", "P1", timestamp_at(), "good")]
    )
    assert collect_rows(classifiers.score_sentiment(held_out_df, f"{tmp_path}/a")) == [
        (5, 1, 0.5)
    ]
    assert collect_rows(
        classifiers.predict_categories(held_out_df, f"{tmp_path}/b")
    ) == [(5, "a", None)]
    assert (
        collect_rows(ratings.evaluate_rating_model(held_out_df, f"{tmp_path}/c"))[0][-1]
        == 3.0
    )
