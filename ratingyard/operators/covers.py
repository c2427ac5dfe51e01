"""Find items whose reviewer set is contained in those of several items with smaller IDs.

Each such superset item *covers* the item and has the maximum possible overlap with it. A few
covers therefore fill the item's neighbour list and outrank it in every other item's list.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from ratingyard.operators.joins import lookup_join
from ratingyard.operators.rows import top_per_group
from ratingyard.session import get_shuffle_partitions
from ratingyard.sources.workspace import stash

# Limit the search for covers to the first N items of each item's least active reviewer.
SEARCHED_ITEMS = 1_000
# Reviewers are hashed into these 64-bit bitmask columns. A cover has all of the item's bits set.
MASKS = [f"mask_{index}" for index in range(4)]


def find_first_covers(
    interactions: DataFrame, n_covers: int, min_reviewers: int
) -> DataFrame:
    """Return the ``n_covers`` smallest covers of items with at least ``min_reviewers`` reviewers.

    ``interactions`` has distinct (``reviewer``, ``item``) pairs and the reviewer's ``n_items``. The
    result has ``item``, ``other_item`` and ``n_common``. The search is bounded per item, so it may
    omit items, but the covers it returns are verified and have the smallest IDs.
    """
    items = stash(_build_item_bitmasks(interactions, min_reviewers))
    if items.isEmpty():
        return items.select("item", col("item").alias("other_item"), "n_common")
    candidates = stash(_find_candidate_covers(interactions, items, 2 * n_covers))
    verified = candidates.join(
        count_shared_reviewers(candidates, interactions),
        candidates.columns,
        "left_semi",
    )
    smallest_covers = F.slice(sort_array(collect_list("other_item")), 1, n_covers)
    return stash(
        verified.groupBy("item", "n_common")
        .agg(smallest_covers.alias("covers"))
        .filter(size("covers") == n_covers)
        .select("item", explode("covers").alias("other_item"), "n_common")
    )


def count_shared_reviewers(item_pairs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count shared reviewers as ``n_common`` for distinct ``item_pairs``, omitting zero counts."""
    reviewer_items = interactions.select("reviewer", "item")
    pair_reviewers = lookup_join(
        reviewer_items, item_pairs.select("item", "other_item"), ["item"]
    )
    join_keys = ["reviewer", "other_item"]
    shared_reviewers = lookup_join(
        pair_reviewers, reviewer_items.toDF(*join_keys), join_keys, "left_semi"
    )
    return shared_reviewers.groupBy("item", "other_item").agg(
        count("*").alias("n_common")
    )


def _build_item_bitmasks(interactions: DataFrame, min_reviewers: int) -> DataFrame:
    """Compute each item's bitmasks, least active ``reviewer`` and reviewer count (``n_common``)."""
    bit_index = pmod(F.hash("reviewer"), lit(64 * len(MASKS)))
    bit_flag = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    masks = (
        bit_or(when(floor(bit_index / 64) == index, bit_flag).otherwise(0)).alias(name)
        for index, name in enumerate(MASKS)
    )
    least_active = F.min(struct("n_items", "reviewer"))["reviewer"].alias("reviewer")
    return (
        interactions.groupBy("item")
        .agg(least_active, count("*").alias("n_common"), *masks)
        .filter(col("n_common") >= min_reviewers)
    )


def _find_candidate_covers(
    interactions: DataFrame, items: DataFrame, top_n: int
) -> DataFrame:
    """For each item, return the first ``top_n`` smaller item IDs that pass the bitmask filter."""
    enriched = lookup_join(interactions, items.drop("reviewer"), ["item"])
    items_by_reviewer = (
        top_per_group(enriched, ["reviewer"], ["item"], SEARCHED_ITEMS, "rank")
        .groupBy("reviewer")
        .agg(
            sort_array(collect_list(struct("item", "n_common", *MASKS))).alias("others")
        )
    )

    def may_cover(candidate: Column) -> Column:
        mask_checks = (
            candidate[name].bitwiseAND(col(name)) == col(name) for name in MASKS
        )
        return reduce(
            operator.and_, mask_checks, candidate["n_common"] >= col("n_common")
        )

    # Search once per distinct signature. Rows are few but expensive, so repartition over all tasks.
    signature_cols = ["reviewer", "n_common", *MASKS]
    signatures = (
        items.select(signature_cols)
        .distinct()
        .repartition(get_shuffle_partitions(interactions.sparkSession))
    )
    candidate_ids = F.slice(F.filter("others", may_cover), 1, top_n)["item"].alias(
        "likely"
    )
    candidates = stash(
        lookup_join(signatures, items_by_reviewer, ["reviewer"], like=items).select(
            *signature_cols, candidate_ids
        )
    )
    return (
        lookup_join(items, candidates, signature_cols)
        .select("item", explode("likely").alias("other_item"), "n_common")
        .filter("other_item < item")
    )
