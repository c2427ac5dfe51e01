"""Item recommendations using item-based collaborative filtering.

Candidates are the nearest neighbours of each reviewed item, with similarity based on shared
reviewers. Every shared reviewer counts, regardless of how many items they reviewed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from ratingyard.models.holdout import is_held_out
from ratingyard.operators.cooccurrence import find_top_neighbours
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ordered import add_global_row_index
from ratingyard.operators.rows import filter_not_null, top_per_group
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path, stash

PAIR_COLUMNS = ["reviewer", "item"]
# Each reviewer's candidate popularity ranks are generated in buckets of this size.
RANKS_PER_BUCKET = 1_024
# Popularity is only a fallback and tie-breaker, so it is weighted far below any neighbour.
POPULARITY_WEIGHT = 1e-12


def get_popular_unseen_items(interactions: DataFrame, n_items: int) -> DataFrame:
    """Return the ``n_items`` most popular items that each reviewer has not reviewed.

    For a reviewer with d items, these are within the top d + ``n_items`` popularity ranks, so there
    are about as many candidates as interactions.
    """
    counts = interactions.groupBy("item").agg(count("*").alias("n_people"))
    ranked_items, n_ranks = add_global_row_index(
        counts, [desc("n_people"), "item"], "place"
    )
    last_rank = col("last_place")
    first_rank = col("first_place")
    candidates = (
        interactions.groupBy("reviewer")
        .agg((least(count("*") + n_items, lit(n_ranks)) - 1).alias("last_place"))
        .withColumn(
            "first_place", explode(sequence(lit(0), last_rank, lit(RANKS_PER_BUCKET)))
        )
        .repartition("reviewer", "first_place")
        .select(
            "reviewer",
            explode(
                sequence(
                    first_rank, least(first_rank + RANKS_PER_BUCKET - 1, last_rank)
                )
            ).alias("place"),
        )
    )
    unseen = lookup_join(candidates, ranked_items, ["place"]).join(
        interactions, PAIR_COLUMNS, "left_anti"
    )
    return top_per_group(unseen, ["reviewer"], ["place"], n_items, "rank").select(
        *PAIR_COLUMNS, "place"
    )


def recommend(
    interactions: DataFrame, popular_items: DataFrame, n_items: int
) -> DataFrame:
    """Return each reviewer's top unseen items by summed cosine similarity to their reviewed items.

    ``popular_items``, from ``get_popular_unseen_items``, is the fallback when there are too few
    neighbours.
    """
    nearest = find_top_neighbours(stash(interactions), n_items, 2)
    neighbours = stash(nearest.select("item", "other_item", "cosine"))
    similar_items = lookup_join(interactions, neighbours, ["item"]).select(
        "reviewer", col("other_item").alias("item"), col("cosine").alias("score")
    )
    fallback_items = popular_items.select(
        *PAIR_COLUMNS, (POPULARITY_WEIGHT / (col("place") + 1)).alias("score")
    )
    scored = (
        similar_items.unionByName(fallback_items)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("score").alias("score"))
        .join(interactions, PAIR_COLUMNS, "left_anti")
    )
    top_items = top_per_group(
        scored, ["reviewer"], [desc("score"), "item"], n_items, "item_rank"
    )
    return top_items.select("reviewer", "item_rank", "item", "score")


def evaluate_recommendations(
    reviews: DataFrame, output_dir: str, n_items: int = 10
) -> DataFrame:
    """Write ``recommendations`` built from the training set and a ``report`` of holdout hits."""
    interactions = stash(
        filter_not_null(reviews, *PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(bool_and(is_held_out()).alias("is_held_out"))
    )
    training = interactions.filter(~col("is_held_out")).select(PAIR_COLUMNS)
    popular_items = stash(get_popular_unseen_items(training, n_items))
    recommendations = write_table(
        recommend(training, popular_items, n_items), f"{output_dir}/recommendations"
    )

    with_baseline = recommendations.select(
        *PAIR_COLUMNS, lit(True).alias("is_ours")
    ).union(popular_items.select(*PAIR_COLUMNS, lit(False)))
    report = with_baseline.join(
        interactions.filter("is_held_out"), PAIR_COLUMNS, "left_semi"
    ).agg(
        count_if("is_ours").alias("n_hits"),
        count_if(~col("is_ours")).alias("n_baseline_hits"),
    )
    write_table(report, f"{output_dir}/report")
    return recommendations


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items to each reviewer."""
    reviews = load_table(spark, data_dir, "reviews")
    return evaluate_recommendations(reviews, new_temp_path(spark, "recommendations"))
