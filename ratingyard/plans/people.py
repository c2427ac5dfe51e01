"""Reports on reviewer and voter activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lag,
    struct,
    try_divide,
    when,
)

from ratingyard.functions.dates import (
    MICROS_PER_SECOND,
    in_period,
    micros_between,
    month_label,
    utc_midnight,
    utc_month_start,
)
from ratingyard.functions.numbers import integer_divide
from ratingyard.functions.ratings import is_low_rating, stars
from ratingyard.operators.ordered import add_window_columns
from ratingyard.operators.rows import filter_not_null, get_top_n, deduplicate_reviews
from ratingyard.sources.tables import load_table

# Start of H1 2024, start of H2 2024, and the exclusive end of H2.
RETENTION_PERIOD_BOUNDS = ("2024-01-01", "2024-07-01", "2025-01-01")


def get_top_reviewers(reviews: DataFrame, n_reviewers: int = 20) -> DataFrame:
    """Return the top reviewers by review count, breaking ties by ascending reviewer ID."""
    activity = (
        deduplicate_reviews(
            filter_not_null(reviews, "reviewer"), "reviewer", "item", "ts"
        )
        .groupBy("reviewer")
        .agg(
            count("*").alias("n_reviews"),
            count_distinct("item").alias("n_items"),
            F.max("ts").alias("last_ts"),
        )
    )
    return get_top_n(
        activity, [desc("n_reviews"), "reviewer"], n_reviewers, "reviewer_rank"
    )


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 reviewers by review count."""
    return get_top_reviewers(load_table(spark, data_dir, "reviews"))


TOP_REVIEWERS_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, reviewer) AS INTEGER) AS reviewer_rank,
           reviewer, n_reviews, n_items, last_ts
    FROM (
        SELECT reviewer, count(DISTINCT review_id) AS n_reviews, count(DISTINCT item) AS n_items,
               max(ts) AS last_ts
        FROM reviews WHERE reviewer IS NOT NULL GROUP BY reviewer
    )
    QUALIFY reviewer_rank <= 20
"""


def find_dissatisfied_buyers(accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find accounts that gave a verified purchase a low rating.

    Reviews are deduplicated by reviewer before the join.
    """
    dissatisfied = (
        reviews.filter(col("verified") & is_low_rating()).select("reviewer").distinct()
    )
    return accounts.join(dissatisfied, "reviewer", "left_semi")


def reviewers_with_low_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that rated a verified purchase one or two stars."""
    return find_dissatisfied_buyers(
        load_table(spark, data_dir, "reviewers"), load_table(spark, data_dir, "reviews")
    )


DISSATISFIED_BUYERS_SQL = """
    SELECT * FROM reviewers
    WHERE reviewer IN (SELECT reviewer FROM reviews WHERE verified AND rating BETWEEN 1 AND 2)
"""


def get_monthly_active_users(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the distinct (month, user) pairs with at least one review or vote."""
    review_events = reviews.select("ts", col("reviewer").alias("person"))
    return (
        filter_not_null(
            review_events.union(votes.select("voted_at", "voter")), "ts", "person"
        )
        .select(utc_month_start("ts").alias("month"), "person")
        .distinct()
        .select(month_label("month").alias("active_month"), "person")
    )


def monthly_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who wrote or voted on a review in each month."""
    return get_monthly_active_users(
        load_table(spark, data_dir, "reviews"),
        load_table(spark, data_dir, "review_votes"),
    )


MONTHLY_ACTIVE_USERS_SQL = """
    SELECT DISTINCT strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS active_month, person
    FROM (
        SELECT ts, reviewer AS person FROM reviews
        UNION ALL SELECT voted_at, voter FROM review_votes
    )
    WHERE ts IS NOT NULL AND person IS NOT NULL
"""


def compute_retention(
    reviews: DataFrame, start_date: str, split_date: str, end_date: str
) -> DataFrame:
    """Return (category, reviewer) pairs active before ``split_date``, with a ``returned`` flag.

    ``returned`` marks pairs that were also active on or after ``split_date``. A single aggregation
    gives both the intersection and the difference of the two periods, whereas set operators would
    scan and shuffle the reviews once per period.
    """
    split_ts = utc_midnight(split_date)
    return (
        filter_not_null(
            reviews.filter(in_period("ts", start_date, end_date)), "reviewer"
        )
        .groupBy("category", "reviewer")
        .agg(
            (F.min("ts") < split_ts).alias("started"),
            (F.max("ts") >= split_ts).alias("returned"),
        )
        .filter("started")
        .drop("started")
    )


def returning_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewers active in the same category in both halves of 2024."""
    retention = compute_retention(
        load_table(spark, data_dir, "reviews"), *RETENTION_PERIOD_BOUNDS
    )
    return retention.filter(col("returned")).drop("returned")


def lapsed_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewers active in a category in the first half of 2024 but not the second."""
    retention = compute_retention(
        load_table(spark, data_dir, "reviews"), *RETENTION_PERIOD_BOUNDS
    )
    return retention.filter(~col("returned")).drop("returned")


_ACTIVE_BETWEEN_SQL = """
    SELECT category, reviewer FROM reviews
    WHERE reviewer IS NOT NULL
      AND ts >= TIMESTAMPTZ '{} 00:00:00+00' AND ts < TIMESTAMPTZ '{} 00:00:00+00'
"""
_FIRST_HALF_SQL = _ACTIVE_BETWEEN_SQL.format(*RETENTION_PERIOD_BOUNDS[:2])
_SECOND_HALF_SQL = _ACTIVE_BETWEEN_SQL.format(*RETENTION_PERIOD_BOUNDS[1:])
RETURNING_REVIEWERS_SQL = f"{_FIRST_HALF_SQL} INTERSECT {_SECOND_HALF_SQL}"
CHURNED_REVIEWERS_SQL = f"{_FIRST_HALF_SQL} EXCEPT {_SECOND_HALF_SQL}"


def profile_reviewers(reviews: DataFrame) -> DataFrame:
    """Compute each reviewer's activity, mean rating, longest review gap and top category."""
    with_reviewer = filter_not_null(reviews, "reviewer")
    with_prev_ts = add_window_columns(
        deduplicate_reviews(with_reviewer, "reviewer", "category", "rating", "ts"),
        ["reviewer"],
        ["ts", "review_id"],
        nearby={"ts_before": lag("ts").over},
        like=with_reviewer,
    )
    by_category = with_prev_ts.groupBy("reviewer", "category").agg(
        count("*").alias("n_reviews"),
        count(stars()).alias("n_ratings"),
        F.sum(stars()).alias("rating_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(micros_between("ts_before", "ts")).alias("pause"),
    )
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("n_reviews"), "category")
    )
    return by_category.groupBy("reviewer").agg(
        F.sum("n_reviews").alias("n_reviews"),
        try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("avg_rating"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        integer_divide(F.max("pause"), MICROS_PER_SECOND).alias(
            "longest_pause_seconds"
        ),
        F.min(category_sort_key)["category"].alias("top_category"),
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per reviewer."""
    return profile_reviewers(load_table(spark, data_dir, "reviews"))


REVIEWER_PROFILES_SQL = """
    WITH written AS (
        SELECT *, count(*) OVER (PARTITION BY reviewer, category) AS n_in_category,
               epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY reviewer ORDER BY ts) AS pause
        FROM (SELECT DISTINCT * FROM reviews WHERE reviewer IS NOT NULL)
    )
    SELECT reviewer, count(*) AS n_reviews,
           avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
           min(ts) AS first_ts, max(ts) AS last_ts, max(pause) // 1000000 AS longest_pause_seconds,
           first(category ORDER BY n_in_category DESC, category)
               FILTER (category IS NOT NULL) AS top_category
    FROM written GROUP BY reviewer
"""
