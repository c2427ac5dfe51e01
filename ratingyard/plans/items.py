"""Item-level reports, designed to handle review data that is heavily skewed by item."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, unix_date

from ratingyard.functions.dates import utc_date
from ratingyard.operators.cooccurrence import find_top_neighbours
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.offsets import fit_biases
from ratingyard.operators.ordered import running_sum, add_window_columns
from ratingyard.operators.ratings import (
    mean_from_totals,
    compute_mean_rating,
    get_rated_reviews,
    compute_rating_totals,
    sum_totals_exprs,
)
from ratingyard.operators.rows import filter_not_null, top_per_group
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import stash

_RATED_SQL = (
    "SELECT DISTINCT * FROM reviews WHERE rating BETWEEN 1 AND 5 AND item IS NOT NULL"
)


def get_top_rated_items(
    reviews: DataFrame, n_items: int = 3, min_ratings: int = 5
) -> DataFrame:
    """Return the top-rated items per category, requiring ``min_ratings`` in that category."""
    rated = get_rated_reviews(reviews, required=["item"], optional=["category"])
    eligible = compute_mean_rating(rated, ["category", "item"]).filter(
        col("n_ratings") >= min_ratings
    )
    order = [desc("avg_rating"), desc("n_ratings"), "item"]
    return top_per_group(eligible, ["category"], order, n_items, "item_rank").select(
        "category", "item_rank", "item", "avg_rating", "n_ratings"
    )


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-rated items in each category."""
    return get_top_rated_items(load_table(spark, data_dir, "reviews"))


TOP_RATED_ITEMS_SQL = f"""
    SELECT category,
           CAST(row_number() OVER (PARTITION BY category
                ORDER BY avg_rating DESC, n_ratings DESC, item) AS INTEGER) AS item_rank,
           item, avg_rating, n_ratings
    FROM (
        SELECT category, item, avg(rating) AS avg_rating, count(*) AS n_ratings
        FROM ({_RATED_SQL}) GROUP BY ALL HAVING count(*) >= 5
    )
    QUALIFY item_rank <= 3
"""


def compute_running_ratings(reviews: DataFrame, window_size: int = 10) -> DataFrame:
    """Compute each item's cumulative and rolling mean rating as of each review."""
    windowed = add_window_columns(
        get_rated_reviews(reviews, required=["item", "ts"]),
        ["item"],
        ["ts", "review_id"],
        running={
            "n_so_far": running_sum(lit(1)),
            "sum_so_far": running_sum(col("rating")),
        },
        nearby={
            "recent_avg": lambda window: avg("rating").over(
                window.rowsBetween(1 - window_size, 0)
            )
        },
        reach=window_size,
        like=reviews,
    )
    running_avg = (col("sum_so_far") / col("n_so_far")).alias("running_avg")
    return windowed.select(
        "review_id", "item", "ts", "n_so_far", running_avg, "recent_avg"
    )


def item_running_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's running mean rating as of each of its reviews."""
    return compute_running_ratings(load_table(spark, data_dir, "reviews"))


RUNNING_RATINGS_SQL = f"""
    SELECT review_id, item, ts, row_number() OVER history AS n_so_far,
           avg(rating) OVER history AS running_avg,
           avg(rating) OVER (history ROWS 9 PRECEDING) AS recent_avg
    FROM ({_RATED_SQL}) WHERE ts IS NOT NULL
    WINDOW history AS (PARTITION BY item ORDER BY ts, review_id)
"""


def detect_burst_days(
    reviews: DataFrame, min_reviews: int = 10, factor: int = 5, usual_days: int = 28
) -> DataFrame:
    """Find days on which an item's review count is at least ``factor`` times its baseline.

    The baseline is the mean daily count over the preceding ``usual_days``. The window runs over
    daily aggregates, so even a hot key contributes only one row per day.
    """
    rated = get_rated_reviews(reviews, required=["item", "ts"])
    lookback = (
        Window.partitionBy("item")
        .orderBy(unix_date("review_day"))
        .rangeBetween(-usual_days, -1)
    )
    daily_stats = compute_rating_totals(
        rated, ["item", utc_date("ts").alias("review_day")]
    ).select(
        "item",
        "review_day",
        col("n_ratings").alias("n_reviews"),
        mean_from_totals(),
        coalesce(F.sum("n_ratings").over(lookback), lit(0)).alias("n_before"),
        (F.sum("rating_sum").over(lookback) / F.sum("n_ratings").over(lookback)).alias(
            "avg_before"
        ),
    )
    n_reviews = col("n_reviews")
    return daily_stats.filter(
        (n_reviews >= min_reviews)
        & (usual_days * n_reviews >= factor * col("n_before"))
    )


def review_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an item's review volume spiked, e.g. during a rating campaign."""
    return detect_burst_days(load_table(spark, data_dir, "reviews"))


BURST_DAYS_SQL = f"""
    WITH dated AS (
        SELECT item, rating, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS review_day
        FROM ({_RATED_SQL}) WHERE ts IS NOT NULL
    ),
    busy AS (
        SELECT item, review_day, count(*) AS n_reviews, avg(rating) AS avg_rating
        FROM dated GROUP BY ALL HAVING count(*) >= 10
    )
    SELECT busy.*, count(dated.rating) AS n_before, avg(dated.rating) AS avg_before
    FROM busy
    LEFT JOIN dated ON dated.item = busy.item
                   AND busy.review_day - dated.review_day BETWEEN 1 AND 28
    GROUP BY busy.item, busy.review_day, n_reviews, avg_rating
    HAVING 28 * n_reviews >= 5 * count(dated.rating)
"""


def compute_brand_market_means(
    reviews: DataFrame, products: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the mean rating per brand and market.

    Reviews are pre-aggregated by item and market before joining the catalog. This removes item
    skew from that join and turns the distinct item count into a plain count.
    """
    rated = get_rated_reviews(reviews, required=["item", "reviewer"])
    markets = accounts.select("reviewer", "market")
    with_market = lookup_join(rated, markets, ["reviewer"], like=reviews)
    return (
        compute_rating_totals(with_market, ["item", "market"])
        .join(products.select("item", "brand").distinct(), "item")
        .groupBy("brand", "market")
        .agg(*sum_totals_exprs(), count("*").alias("n_items"))
        .select("brand", "market", "n_ratings", mean_from_totals(), "n_items")
    )


def brand_market_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics per brand and market."""
    return compute_brand_market_means(
        load_table(spark, data_dir, "reviews"),
        load_table(spark, data_dir, "products"),
        load_table(spark, data_dir, "reviewers"),
    )


BRAND_MARKET_MEANS_SQL = f"""
    SELECT brand, market, count(*) AS n_ratings, avg(rating) AS avg_rating,
           count(DISTINCT item) AS n_items
    FROM ({_RATED_SQL})
    JOIN (SELECT DISTINCT item, brand FROM products) USING (item)
    JOIN reviewers USING (reviewer)
    GROUP BY brand, market
"""


def find_unverified_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find products with no verified review, deduplicating reviews by item before the join."""
    verified_items = reviews.filter("verified").select("item").distinct()
    unique_products = products.select("item", "title", "brand", "price").dropDuplicates(
        ["item"]
    )
    return unique_products.join(verified_items, "item", "left_anti")


def products_without_verified_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog items that have no review from a verified buyer."""
    return find_unverified_products(
        load_table(spark, data_dir, "products"), load_table(spark, data_dir, "reviews")
    )


UNVERIFIED_PRODUCTS_SQL = """
    SELECT DISTINCT item, title, brand, price
    FROM products ANTI JOIN (SELECT item FROM reviews WHERE verified) USING (item)
"""


def find_similar_items(
    reviews: DataFrame, n_neighbours: int = 10, min_common: int = 2
) -> DataFrame:
    """Find each item's top neighbours by common reviewers, with no reviewer capped or weighted."""
    pairs = stash(
        filter_not_null(reviews, "reviewer", "item")
        .select("reviewer", "item")
        .distinct()
    )
    return find_top_neighbours(pairs, n_neighbours, min_common)


def co_reviewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by number of common reviewers."""
    return find_similar_items(load_table(spark, data_dir, "reviews"))


SIMILAR_ITEMS_SQL = """
    WITH pairs AS (
        SELECT *, count(*) OVER (PARTITION BY item) AS n_people
        FROM (SELECT DISTINCT reviewer, item FROM reviews)
        WHERE reviewer IS NOT NULL AND item IS NOT NULL
    ),
    shared AS (
        SELECT a.item, b.item AS other_item, count(*) AS n_common,
               count(*) / sqrt(max(a.n_people * b.n_people)) AS cosine
        FROM pairs a JOIN pairs b ON a.reviewer = b.reviewer AND a.item <> b.item
        GROUP BY a.item, b.item HAVING count(*) >= 2
    )
    SELECT item,
           CAST(row_number() OVER (PARTITION BY item ORDER BY n_common DESC, other_item)
                AS INTEGER) AS neighbour_rank,
           other_item, n_common, cosine
    FROM shared QUALIFY neighbour_rank <= 10
"""


def debias_ratings(reviews: DataFrame) -> DataFrame:
    """Compute each item's raw mean and a rating adjusted for reviewer bias and small samples."""
    rated = get_rated_reviews(reviews, required=["reviewer", "item"])
    totals = stash(compute_rating_totals(rated, ["reviewer", "item"]))
    biases = fit_biases(totals)
    adjusted = (lit(biases.mean) + col("offset")).alias("adjusted_rating")
    return (
        totals.groupBy("item")
        .agg(*sum_totals_exprs())
        .join(biases.items, "item")
        .select("item", "n_ratings", mean_from_totals(), adjusted)
    )


def debiased_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item ratings adjusted for reviewer bias so they are comparable across items."""
    return debias_ratings(load_table(spark, data_dir, "reviews"))


_BIAS_ITERATION_SQL = """
    items_{this} AS MATERIALIZED (
        SELECT item, sum(excess - shift) / (count(*) + 5) AS shift
        FROM rated JOIN people_{last} USING (reviewer) GROUP BY item
    ),
    people_{this} AS MATERIALIZED (
        SELECT reviewer, sum(excess - shift) / (count(*) + 5) AS shift
        FROM rated JOIN items_{this} USING (item) GROUP BY reviewer
    )
"""
DEBIASED_RATINGS_SQL = f"""
    WITH rated AS MATERIALIZED (
        SELECT reviewer, item, rating, avg(rating) OVER () AS mean, rating - mean AS excess
        FROM ({_RATED_SQL}) WHERE reviewer IS NOT NULL
    ),
    people_0 AS (SELECT DISTINCT reviewer, 0 AS shift FROM rated),
    {",".join(_BIAS_ITERATION_SQL.format(last=step, this=step + 1) for step in range(10))}
    SELECT item, count(*) AS n_ratings, avg(rating) AS avg_rating,
           max(mean + shift) AS adjusted_rating
    FROM rated JOIN items_10 USING (item) GROUP BY item
"""
