"""Daily ranking of the most reviewed items, updated incrementally from the review stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, unix_micros, window

from ratingyard.functions.dates import utc_date
from ratingyard.operators.rows import filter_not_null, get_latest_per_key, top_per_group
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import stashed
from ratingyard.streaming.dedupe import Watermark, deduplicate_stream
from ratingyard.streaming.run import StreamRun, replay_table


def keep_trending_items(
    reviews: DataFrame,
    products: DataFrame,
    run: StreamRun,
    n_items: int = 10,
    horizon: Watermark | None = None,
) -> DataFrame:
    """Maintain the ``ranking`` table: each day's most reviewed items with their titles.

    Counts only increase, so an item can enter a day's top N only in a batch that updates its count.
    The new top N can therefore be computed from the stored ranking and the updated counts.
    """

    def get_top_items(counts: DataFrame) -> DataFrame:
        order = [desc("n_reviews"), "item"]
        return top_per_group(counts, ["review_day"], order, n_items, "item_rank")

    ranking_table = run.merged_table(
        "ranking",
        "review_day date, item_rank int, item string, title string, n_reviews bigint",
        lambda df: get_top_items(
            get_latest_per_key(df, ["review_day", "item"], ["n_reviews"])
        ),
    )

    def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
        # Materialize the top items so Spark knows they are small and avoids shuffling products.
        with stashed(get_top_items(updated_counts)) as top_items:
            titles = (
                products.select("item", "title")
                .join(top_items, "item", "left_semi")
                .distinct()
            )
            ranking_table.update(batch_id, top_items.join(titles, "item", "left"))

    valid_reviews = filter_not_null(reviews, "item", "ts").select(
        "review_id", "item", "ts"
    )
    counts = (
        deduplicate_stream(valid_reviews, ["review_id"], horizon)
        .groupBy(window("ts", "1 day"), "item")
        .agg(count("*").alias("n_reviews"))
        .select(utc_date("window.start").alias("review_day"), "item", "n_reviews")
    )
    run.each_batch(counts, process_batch, mode="update")
    return ranking_table.read()


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reviews in arrival order and return each day's ten most reviewed items."""
    products = load_table(spark, data_dir, "products")
    return replay_table(
        lambda stream, run: keep_trending_items(stream, products, run),
        load_table(spark, data_dir, "reviews").select(
            "review_id", "item", "ts", "arrived_at"
        ),
        unix_micros("arrived_at"),
    )


TRENDING_ITEMS_SQL = """
    SELECT review_day,
           CAST(row_number() OVER (PARTITION BY review_day ORDER BY n_reviews DESC, item)
                AS INTEGER) AS item_rank,
           item, title, n_reviews
    FROM (
        SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS review_day, item,
               count(DISTINCT review_id) AS n_reviews
        FROM reviews WHERE item IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN (SELECT DISTINCT item, title FROM products) USING (item)
    QUALIFY item_rank <= 10
"""
