"""Review extracts and metrics: complaints, votes, photos and the reviewer-item k-core."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    try_divide,
    when,
)

from ratingyard.functions.dates import (
    MICROS_PER_SECOND,
    in_period,
    micros_between,
    utc_date,
)
from ratingyard.functions.ratings import is_low_rating
from ratingyard.operators.graphs import find_k_core_nodes
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.json_objects import json_integer, with_json_fields
from ratingyard.operators.rows import filter_not_null, get_latest_per_key
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path, stash


def extract_complaints(
    reviews: DataFrame, term: str, start_date: str, end_date: str
) -> DataFrame:
    """Return a period's verified low-rated reviews containing ``term``, ignoring ASCII case."""
    return reviews.filter(
        col("verified")
        & is_low_rating()
        & in_period("ts", start_date, end_date)
        & col("text").rlike(f"(?i){re.escape(term)}")
    ).select(
        "review_id",
        "item",
        "rating",
        "ts",
        length("text").alias("text_length"),
        (micros_between("ts", "arrived_at") / MICROS_PER_SECOND).alias("delay_seconds"),
    )


def refund_complaint_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verified low-rated reviews from the second half of 2024 that mention a refund."""
    reviews = load_table(spark, data_dir, "reviews")
    return extract_complaints(reviews, "refund", "2024-07-01", "2025-01-01")


REFUND_COMPLAINTS_SQL = """
    SELECT review_id, item, rating, ts, CAST(length(text) AS INTEGER) AS text_length,
           (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay_seconds
    FROM reviews
    WHERE verified AND rating BETWEEN 1 AND 2
      AND ts >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND regexp_matches(text, '[Rr][Ee][Ff][Uu][Nn][Dd]')
"""


def get_latest_votes(votes: DataFrame) -> DataFrame:
    """Return each voter's latest vote on each review."""
    return get_latest_per_key(
        filter_not_null(votes, "voter"), ["review_id", "voter"], ["voted_at", "vote_id"]
    )


def add_vote_counts(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Add helpful and unhelpful vote counts to each review, aggregating before the join."""
    vote_counts = (
        get_latest_votes(votes)
        .groupBy("review_id")
        .agg(
            count_if("helpful").alias("n_helpful"),
            count_if(~col("helpful")).alias("n_unhelpful"),
        )
    )
    helpful_share = try_divide("n_helpful", col("n_helpful") + col("n_unhelpful"))
    return (
        reviews.select("review_id", "item")
        .dropDuplicates(["review_id"])
        .join(vote_counts, "review_id", "left")
        .fillna(0, ["n_helpful", "n_unhelpful"])
        .withColumn("helpful_share", helpful_share)
    )


def review_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote counts and share of helpful votes for each review."""
    return add_vote_counts(
        load_table(spark, data_dir, "reviews"),
        load_table(spark, data_dir, "review_votes"),
    )


HELPFULNESS_SQL = """
    SELECT review_id, item, count(*) FILTER (helpful) AS n_helpful,
           count(*) FILTER (NOT helpful) AS n_unhelpful,
           avg(CAST(helpful AS INTEGER)) AS helpful_share
    FROM (SELECT DISTINCT review_id, item FROM reviews)
    LEFT JOIN (
        SELECT * FROM review_votes WHERE voter IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY review_id, voter ORDER BY voted_at DESC NULLS LAST, vote_id DESC) = 1
    ) USING (review_id)
    GROUP BY review_id, item
"""


def count_photos(reviews: DataFrame) -> DataFrame:
    """Return daily counts of rows, rows with a photo count in ``attrs``, and photos.

    ``attrs`` values repeat, so rows are pre-aggregated to parse each distinct value once per day.
    """
    attrs_counts = reviews.groupBy(utc_date("ts").alias("review_day"), "attrs").agg(
        count("*").alias("n")
    )
    n_rows = col("n")
    n_photos = json_integer(col("parsed.photos")).try_cast("int")
    return (
        with_json_fields(attrs_counts, "parsed", col("attrs"), ["photos"])
        .groupBy("review_day")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(n_photos.isNotNull(), n_rows).otherwise(0)).alias(
                "n_with_count"
            ),
            F.sum(n_rows * coalesce(n_photos, lit(0))).alias("total_photos"),
        )
    )


def daily_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photos attached to each day's reviews."""
    return count_photos(load_table(spark, data_dir, "reviews"))


DAILY_PHOTOS_SQL = """
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS review_day, count(*) AS n_rows,
           count(photos) AS n_with_count, CAST(coalesce(sum(photos), 0) AS BIGINT) AS total_photos
    FROM (
        SELECT ts, CASE WHEN json_valid(attrs) THEN attrs END AS doc,
               CASE WHEN json_type(doc, '$.photos') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> '$.photos' AS INTEGER) END AS photos
        FROM reviews
    )
    GROUP BY ALL
"""


def extract_k_core(
    reviews: DataFrame, output_dir: str, min_degree: int = 5
) -> DataFrame:
    """Write the reviews in the k-core of the reviewer-item graph, where k is ``min_degree``."""
    # The prefixes prevent node id collisions between reviewers and items.
    endpoints = {"src": concat(lit("p"), "reviewer"), "dst": concat(lit("i"), "item")}
    edges = filter_not_null(reviews, "reviewer", "item").withColumns(endpoints)
    core_nodes = find_k_core_nodes(
        stash(edges.select(*endpoints).distinct()), min_degree
    )
    # Join only the id columns and fetch the text afterwards, so it is shuffled just once.
    core_edges = edges.select("review_id", *endpoints).distinct()
    for key in endpoints:
        core_edges = lookup_join(
            core_edges, core_nodes.toDF(key), [key], "left_semi", like=edges
        )
    core_reviews = reviews.dropDuplicates(["review_id"]).join(
        core_edges, "review_id", "left_semi"
    )
    return write_table(core_reviews, output_dir)


def five_core_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count for each reviewer-item pair in the 5-core."""
    core_reviews = extract_k_core(
        load_table(spark, data_dir, "reviews"), new_temp_path(spark, "core")
    )
    return core_reviews.groupBy("reviewer", "item").agg(count("*").alias("n_reviews"))


FIVE_CORE_SQL = """
    WITH RECURSIVE peeled AS (
        SELECT reviewer, item, count(DISTINCT review_id) AS n_reviews, false AS is_stable
        FROM reviews WHERE reviewer IS NOT NULL AND item IS NOT NULL GROUP BY reviewer, item
        UNION ALL
        SELECT reviewer, item, n_reviews, all_stay
        FROM (
            SELECT *, bool_and(stays) OVER () AS all_stay
            FROM (
                SELECT *, least(count(*) OVER (PARTITION BY reviewer),
                                count(*) OVER (PARTITION BY item)) >= 5 AS stays
                FROM peeled WHERE NOT is_stable
            )
        )
        WHERE stays
    )
    SELECT reviewer, item, n_reviews FROM peeled WHERE is_stable
"""
