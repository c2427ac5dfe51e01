"""Tests comparing sketch and sample estimates with exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from ratingyard.plans import estimates
from ratingyard.sources.tables import load_table
from tests.build import collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_review_rows(spark, data_dir, *columns):
    return collect_rows(load_table(spark, data_dir, "reviews"), *columns)


def test_approx_distinct_reviewers_within_tolerance_by_month_and_overall(
    spark, data_dir
):
    reviewers = defaultdict(list)
    for category, reviewer, ts in load_review_rows(
        spark, data_dir, "category", "reviewer", "ts"
    ):
        if reviewer is not None and ts is not None:
            reviewers[category, f"{ts:%Y-%m}"].append(reviewer)
            reviewers[category, "all"].append(reviewer)

    actual = collect_rows(estimates.approx_distinct_reviewers(spark, data_dir))
    assert len(actual) == len(reviewers)
    for category, month, n_rows, estimate in actual:
        assert n_rows == len(reviewers[category, month])
        assert estimate == pytest.approx(
            len(set(reviewers[category, month])), rel=0.05, abs=2
        )


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark, tmp_path):
    reviews = spark.range(400_000).selectExpr(
        "'a' AS category",
        "concat('U', id % 300000) AS reviewer",
        "timestamp_seconds(id * 9) AS ts",
    )
    sketches = estimates.write_reviewer_sketches(reviews, f"{tmp_path}/sketches")
    header_bytes = 40
    assert all(
        len(sketch) <= header_bytes + 2**14
        for (sketch,) in collect_rows(sketches, "sketch")
    )
    overall = (
        estimates.estimate_distinct_reviewers(sketches)
        .filter("review_month = 'all'")
        .first()
    )
    assert overall.approx_reviewers == pytest.approx(300_000, rel=0.03)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    for category, ts, arrived_at in load_review_rows(
        spark, data_dir, "category", "ts", "arrived_at"
    ):
        if ts is not None:
            delays[category].append((arrived_at - ts) // timedelta(microseconds=1))

    actual = collect_rows(estimates.approx_delay_quantiles(spark, data_dir))
    assert len(actual) == len(delays)
    for category, n_rows, *quantiles, max_delay in actual:
        sorted_delays = sorted(delays[category])
        assert (n_rows, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles):
            assert delay in sorted_delays
            assert bisect_left(sorted_delays, delay) / n_rows <= probability + 0.002
            assert bisect_right(sorted_delays, delay) / n_rows >= probability - 0.002


def assert_frequent_phrases(actual, texts):
    tokenized_texts = (re.findall(r"[^\W_½]+", text.lower()) for text in texts)
    counts = Counter(
        " ".join(bigram) for tokens in tokenized_texts for bigram in pairwise(tokens)
    )
    total = counts.total()
    actual_rows = collect_rows(actual)
    expected_phrases = {
        phrase for phrase, count in counts.items() if count >= 0.001 * total
    }
    assert expected_phrases <= {phrase for phrase, _, _ in actual_rows}
    for phrase, estimate, n_total in actual_rows:
        assert n_total == total
        assert abs(estimate - counts[phrase]) <= 0.0005 * total <= counts[phrase]


def test_frequent_phrases_in_low_rated_reviews(spark, data_dir):
    rows = load_review_rows(spark, data_dir, "rating", "text")
    texts = [text for rating, text in rows if text and rating and 1 <= rating <= 2]
    assert_frequent_phrases(estimates.approx_frequent_phrases(spark, data_dir), texts)


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark):
    texts = spark.range(120_000).selectExpr(
        "concat_ws(' ', id, 'about', 9000 DIV (id % 900 + 1))"
    )
    actual = estimates.find_frequent_phrases(texts.toDF("text"))
    assert_frequent_phrases(actual, [text for (text,) in collect_rows(texts)])


def test_sample_has_requested_size_and_mean_within_tolerance(spark, data_dir):
    ratings = defaultdict(dict)
    rows = load_review_rows(spark, data_dir, "review_id", "category", "rating")
    for review_id, category, rating in rows:
        if rating and 1 <= rating <= 5:
            ratings[category][review_id] = rating

    actual = collect_rows(estimates.sampled_category_ratings(spark, data_dir))
    assert len(actual) == len(ratings)
    for category, n_ratings, n_sampled, mean in actual:
        population = ratings[category].values()
        assert (n_ratings, n_sampled) == (len(population), min(len(population), 1_000))
        tolerance = 1e-9 if n_sampled == n_ratings else 0.3
        assert mean == pytest.approx(sum(population) / len(population), abs=tolerance)


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    reviews = spark.range(20_000).toDF("review_id").withColumn("rating", lit(3.0))
    reviews = reviews.withColumns(
        dict.fromkeys(["category", "item", "reviewer"], lit("a"))
    )

    def sample_review_ids(df, seed):
        return {
            n
            for (n,) in collect_rows(
                estimates.sample_by_category(df, 500, seed), "review_id"
            )
        }

    sample = sample_review_ids(reviews, seed=1)
    assert (
        sample
        == sample_review_ids(reviews.union(reviews).repartition(3), seed=1)
        != sample_review_ids(reviews, seed=2)
    )
    assert len(sample) == 500
    assert all(90 <= n <= 160 for n in Counter(n // 5_000 for n in sample).values())
