"""Reports by category. All pre-aggregate before the shuffle, so category skew adds no cost."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping,
    grouping_id,
    lit,
    sqrt,
    struct,
    when,
    year,
)

from ratingyard.functions.dates import month_label, utc_month_start
from ratingyard.functions.ratings import MAX_STARS, MIN_STARS, has_valid_rating, stars
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ordered import running_sum, add_window_columns
from ratingyard.operators.ratings import (
    mean_from_totals,
    compute_mean_rating,
    get_rated_reviews,
    compute_rating_totals,
    sum_totals_exprs,
)
from ratingyard.operators.records import (
    FILE_RECORDS_SQL,
    TOPIC_RECORDS_SQL,
    decode_messages,
    parse_records,
)
from ratingyard.operators.rows import repartition_small_input
from ratingyard.sources.tables import load_table, load_topic
from ratingyard.sources.workspace import stash


def avg_rating_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean rating and rating count per category, without validation or deduplication."""
    return compute_mean_rating(load_table(spark, data_dir, "reviews"), ["category"])


CATEGORY_MEANS_SQL = """
    SELECT category, avg(rating) AS avg_rating, count(rating) AS n_ratings
    FROM reviews GROUP BY category
"""


def compute_multi_source_means(**sources: DataFrame) -> DataFrame:
    """Compute the mean star rating per category across sources, with ``n_<name>`` source counts.

    A record found in several sources is deduplicated and attributed to the first of them.
    """
    tagged_dfs = [
        df.select("review_id", "category", "rating", lit(index).alias("source"))
        for index, df in enumerate(sources.values())
    ]
    source_counts = [
        count_if(col("source") == index).alias(f"n_{name}")
        for index, name in enumerate(sources)
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .filter(col("review_id").isNotNull() & has_valid_rating())
        .groupBy("review_id", "category", "rating")
        .agg(F.min("source").alias("source"))
        .groupBy("category")
        .agg(*source_counts, avg("rating").alias("avg_rating"))
    )


def all_source_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean ratings per category across the warehouse table, file archive and live topic."""
    return compute_multi_source_means(
        stored=load_table(spark, data_dir, "reviews"),
        archive=parse_records(
            repartition_small_input(load_table(spark, data_dir, "review_lines")), "line"
        ),
        topic=decode_messages(
            repartition_small_input(load_topic(spark, data_dir, "reviews"))
        ),
    )


ALL_SOURCE_MEANS_SQL = f"""
    WITH entries AS (
        SELECT review_id, category, rating, 0 AS source FROM reviews
        UNION ALL SELECT review_id, category, rating, 1 FROM ({FILE_RECORDS_SQL})
        UNION ALL SELECT review_id, category, rating, 2 FROM ({TOPIC_RECORDS_SQL})
    )
    SELECT category, count(*) FILTER (source = 0) AS n_stored,
           count(*) FILTER (source = 1) AS n_archive, count(*) FILTER (source = 2) AS n_topic,
           avg(rating) AS avg_rating
    FROM (
        SELECT review_id, category, rating, min(source) AS source FROM entries
        WHERE review_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL
    )
    GROUP BY category
"""


def roll_up_ratings(reviews: DataFrame) -> DataFrame:
    """Roll up star ratings by category and month (``total_level`` 0), category (1) and overall (2).

    The rollup runs on pre-aggregated monthly totals to avoid replicating each review per level.
    """
    month = utc_month_start("ts").alias("month")
    return (
        compute_rating_totals(reviews.filter(has_valid_rating()), ["category", month])
        .rollup("category", "month")
        .agg(*sum_totals_exprs(), bit_count(grouping_id()).alias("total_level"))
        .select(
            "total_level",
            "category",
            month_label("month").alias("review_month"),
            "n_ratings",
            mean_from_totals(),
        )
    )


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean rating by category and month, with category subtotals and a grand total."""
    return roll_up_ratings(load_table(spark, data_dir, "reviews"))


RATING_ROLLUP_SQL = """
    SELECT CAST(grouping(category) + grouping(review_month) AS INTEGER) AS total_level,
           category, review_month, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM (SELECT *, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS review_month FROM reviews)
    WHERE rating BETWEEN 1 AND 5
    GROUP BY ROLLUP (category, review_month) HAVING count(*) > 0
"""


def cube_ratings(reviews: DataFrame) -> DataFrame:
    """Compute row counts and mean star ratings over a cube of ``category`` and ``verified``."""
    return (
        reviews.groupBy("category", "verified")
        .agg(
            count("*").alias("n_rows"),
            count(stars()).alias("n_ratings"),
            F.sum(stars()).alias("rating_sum"),
        )
        .cube("category", "verified")
        .agg(
            (grouping("category") == 1).alias("all_categories"),
            (grouping("verified") == 1).alias("all_verified"),
            F.sum("n_rows").alias("n_rows"),
            *sum_totals_exprs(),
        )
        .select(
            "all_categories",
            "all_verified",
            "category",
            "verified",
            "n_rows",
            mean_from_totals(),
        )
    )


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings for verified and unverified purchases, per category and overall."""
    return cube_ratings(load_table(spark, data_dir, "reviews"))


RATING_CUBE_SQL = """
    SELECT grouping(category) = 1 AS all_categories, grouping(verified) = 1 AS all_verified,
           category, verified, count(*) AS n_rows,
           avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM reviews GROUP BY CUBE (category, verified) HAVING count(*) > 0
"""


def count_distinct_by_category(reviews: DataFrame) -> DataFrame:
    """Compute exact distinct counts of reviews, reviewers and items per category.

    Rows are shuffled by value before counting, which avoids category skew.
    """
    return reviews.groupBy("category").agg(
        count_distinct("review_id").alias("n_reviews"),
        count_distinct("reviewer").alias("n_reviewers"),
        count_distinct("item").alias("n_items"),
    )


def category_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of distinct reviews, reviewers and items per category."""
    return count_distinct_by_category(load_table(spark, data_dir, "reviews"))


CATEGORY_DISTINCT_COUNTS_SQL = """
    SELECT category, count(DISTINCT review_id) AS n_reviews,
           count(DISTINCT reviewer) AS n_reviewers, count(DISTINCT item) AS n_items
    FROM reviews GROUP BY category
"""


def describe_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the star histogram, exact median and population standard deviation per category.

    All statistics come from counts per category and rating, so no task holds a category's raw ratings.
    """
    n = col("n")
    rating = col("rating")
    n_ratings = col("n_ratings")
    # Wrap the category in a struct to make the join key null-safe.
    rating_counts = stash(
        get_rated_reviews(reviews, optional=["category"])
        .groupBy("category", "rating")
        .agg(count("*").alias("n"), struct("category").alias("key"))
    )
    category_stats = rating_counts.groupBy("key").agg(
        F.sum(n).alias("n_ratings"), (F.sum(n * rating) / F.sum(n)).alias("mean")
    )
    cumulative_counts = add_window_columns(
        rating_counts, ["category"], ["rating"], running={"n_up_to": running_sum(n)}
    )
    histogram = lookup_join(
        cumulative_counts, category_stats, ["key"], like=rating_counts
    )
    # Matches the median rating, or both middle ratings if the midpoint falls exactly between them.
    is_median = (2 * (col("n_up_to") - n) <= n_ratings) & (
        2 * col("n_up_to") >= n_ratings
    )
    stddev = sqrt(F.sum(n * (rating - col("mean")) ** 2) / n_ratings)
    return histogram.groupBy("category", "n_ratings").agg(
        *(
            F.sum(when(floor(rating + 0.5) == star, n).otherwise(0)).alias(f"n_{star}")
            for star in range(MIN_STARS, MAX_STARS + 1)
        ),
        avg(when(is_median, rating)).alias("median_rating"),
        when(count("*") > 1, stddev).otherwise(0.0).alias("stddev_rating"),
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rating distribution of each category."""
    return describe_ratings(load_table(spark, data_dir, "reviews"))


RATING_DISTRIBUTION_SQL = """
    SELECT category, count(*) AS n_ratings,
           count(*) FILTER (star = 1) AS n_1, count(*) FILTER (star = 2) AS n_2,
           count(*) FILTER (star = 3) AS n_3, count(*) FILTER (star = 4) AS n_4,
           count(*) FILTER (star = 5) AS n_5,
           median(rating) AS median_rating, stddev_pop(rating) AS stddev_rating
    FROM (SELECT DISTINCT review_id, category, rating, floor(rating + 0.5) AS star FROM reviews)
    WHERE rating BETWEEN 1 AND 5 GROUP BY category
"""


def compute_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute the monthly, previous-month and three-month rolling mean rating per category.

    The window frames range over calendar months, so a month without reviews still counts as a month.
    """
    rated_reviews = get_rated_reviews(reviews, required=["ts"], optional=["category"])
    month_window = Window.partitionBy("category").orderBy(
        year("month") * 12 + F.month("month")
    )

    def compute_rolling_mean(start: int, end: int) -> Column:
        frame = month_window.rangeBetween(start, end)
        return F.sum("rating_sum").over(frame) / F.sum("n_ratings").over(frame)

    return compute_rating_totals(
        rated_reviews, ["category", utc_month_start("ts").alias("month")]
    ).select(
        "category",
        month_label("month").alias("review_month"),
        "n_ratings",
        mean_from_totals(),
        compute_rolling_mean(-1, -1).alias("prev_avg_rating"),
        compute_rolling_mean(-2, 0).alias("three_month_avg"),
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month-over-month rating trend for each category."""
    return compute_monthly_trend(load_table(spark, data_dir, "reviews"))


MONTHLY_TREND_SQL = """
    WITH monthly AS (
        SELECT category, date_trunc('month', ts AT TIME ZONE 'UTC') AS start,
               count(*) AS n, sum(rating) AS total
        FROM (SELECT DISTINCT review_id, category, rating, ts FROM reviews)
        WHERE rating BETWEEN 1 AND 5 AND ts IS NOT NULL GROUP BY ALL
    )
    SELECT own.category, strftime(own.start, '%Y-%m') AS review_month, own.n AS n_ratings,
           own.total / own.n AS avg_rating,
           max(other.total / other.n) FILTER (date_diff('month', other.start, own.start) = 1)
               AS prev_avg_rating,
           sum(other.total) / sum(other.n) AS three_month_avg
    FROM monthly AS own
    JOIN monthly AS other ON own.category IS NOT DISTINCT FROM other.category
                         AND date_diff('month', other.start, own.start) BETWEEN 0 AND 2
    GROUP BY own.category, own.start, own.n, own.total
"""
