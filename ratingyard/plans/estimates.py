"""Approximate aggregates from sketches and samples, for when exact results are too expensive."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log2,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from ratingyard.functions.dates import micros_between, month_label, utc_month_start
from ratingyard.functions.ratings import is_low_rating
from ratingyard.functions.text import build_bigrams, words
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ratings import get_rated_reviews
from ratingyard.operators.rows import (
    filter_not_null,
    top_per_group,
    with_column_no_inline,
)
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path, stash

# 2**14 registers: 16 KiB plus a header per sketch, with a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Pre-merge the per-task phrase sketches into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def write_reviewer_sketches(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch of the reviewers for each category and month."""
    # Hash the key first, because the sketch would skip an empty string.
    sketch = hll_sketch_agg(xxhash64("reviewer"), HLL_REGISTER_BITS)
    sketches = (
        filter_not_null(reviews, "reviewer", "ts")
        .groupBy("category", utc_month_start("ts").alias("month"))
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        .select(
            "category", month_label("month").alias("review_month"), "n_rows", "sketch"
        )
    )
    return write_table(sketches, output_dir)


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per category from sketches, by month and over ``all`` months."""
    periods = explode(array("review_month", lit("all")))
    return (
        sketches.withColumn("review_month", periods)
        .groupBy("category", "review_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_reviewers"),
        )
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct reviewer counts per category, by month and overall."""
    reviews = load_table(spark, data_dir, "reviews")
    return estimate_distinct_reviewers(
        write_reviewer_sketches(reviews, new_temp_path(spark, "sketches"))
    )


def estimate_delay_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate quantiles of review arrival delay per category, in microseconds."""
    percentiles = (50, 95, 99)
    delay = micros_between("ts", "arrived_at")
    quantiles = percentile_approx(
        delay, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_not_null(reviews, "ts")
        .groupBy("category")
        .agg(
            count("*").alias("n_rows"),
            *(
                quantiles[index].alias(f"p{p}_delay")
                for index, p in enumerate(percentiles)
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review arrival delays, as a guide for setting streaming watermarks."""
    return estimate_delay_quantiles(load_table(spark, data_dir, "reviews"))


def find_frequent_phrases(texts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all bigrams with at least ``min_share`` of occurrences, and none below half of that.

    A frequent-items sketch with m counters overcounts by at most 3.5 / m of all occurrences. It is
    sized for an error of ``min_share / 8``, and the threshold is ``0.75 * min_share``.
    """
    n_counters = math.ceil(3.5 * 8 / min_share)
    tokenized = with_column_no_inline(texts, "tokens", words("text"))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("phrase"), lit(n_counters)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(n_counters)
    )
    top_phrases = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    return (
        tokenized.select(explode(build_bigrams(col("tokens"))).alias("phrase"))
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(partial_sketch.alias("sketch"), count("*").alias("n_total"))
        # Group by a constant so that empty input yields no rows rather than an untyped sketch.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(inline(top_phrases).alias("phrase", "approx_count"), "n_total")
        .filter(col("approx_count") >= 0.75 * min_share * col("n_total"))
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams in low-rated reviews."""
    return find_frequent_phrases(
        load_table(spark, data_dir, "reviews").filter(is_low_rating())
    )


def sample_by_category(
    reviews: DataFrame, size: int = 1_000, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` rated reviews per category, with ``n_ratings``.

    Selects the reviews with the smallest seeded hash of their ID, independent of row order.
    A histogram of hash bit lengths first prunes buckets that cannot be in the sample, so only about
    ``2 * size`` rows per category are sorted, however large the category is.
    """
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "review_id"), 1)
    # Wrap the category in a struct to make the join key null-safe.
    hashed_reviews = get_rated_reviews(
        reviews, optional=["category", "item", "reviewer"]
    ).withColumns(
        {
            "stratum": struct("category"),
            "lot": sample_hash,
            "n_bits": floor(log2(sample_hash + 1.0)),
        }
    )
    stratum_window = Window.partitionBy("stratum")
    candidate_buckets = (
        hashed_reviews.groupBy("stratum", "n_bits")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "n_smaller": F.sum("n").over(stratum_window.orderBy("n_bits"))
                - col("n"),
                "n_ratings": F.sum("n").over(stratum_window),
            }
        )
        .filter(col("n_smaller") < size)
        .select("stratum", "n_bits", "n_ratings")
    )
    candidates = lookup_join(
        hashed_reviews, stash(candidate_buckets), ["stratum", "n_bits"]
    )
    return top_per_group(
        candidates, ["category"], ["lot", "review_id"], size, "draw_no"
    ).select(
        "category", "draw_no", "review_id", "item", "reviewer", "rating", "n_ratings"
    )


def sampled_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's mean rating from a stored sample of up to 1,000 of its reviews."""
    sample = sample_by_category(load_table(spark, data_dir, "reviews"))
    return (
        write_table(sample, new_temp_path(spark, "sample"))
        .groupBy("category", "n_ratings")
        .agg(count("*").alias("n_sampled"), avg("rating").alias("sample_avg_rating"))
    )
