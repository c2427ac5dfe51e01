"""Exact top-k item neighbours by reviewer co-occurrence, without a full self-join.

A self-join on reviewer is quadratic in each reviewer's item count. To avoid that, each item's
heaviest few reviewers are designated its *hubs*, and the reviewers shared by two items are split
into two groups:

* Hubs of both items. These are excluded from the self-join and counted by intersecting the two
  short hub arrays. When items share only hubs, only the first few items in tie-break order with
  that set of hubs can be top-k neighbours.
* All other reviewers. These go through the self-join, but each is either not heavy or ranks below
  every hub of one of the two items. The heaviest reviewers are always hubs and generate no pairs.

This does not handle large groups of items with an identical set of heavy reviewers that exceeds
the hub limit. Only the first few items of such a group can be top-k neighbours through those
reviewers alone. The rest are *followers* of its first item, the *leader*. Their heavy reviewers
are excluded from the self-join and counted once per group.

Items with nearly identical heavy reviewers are pruned by an upper bound. If enough items with
smaller IDs have all of an item's heavy reviewers, those reviewers alone can neither give it a
better neighbour nor put it in another item's top k. They are then counted only for the pairs
generated by other reviewers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from ratingyard.operators.covers import count_shared_reviewers, find_first_covers
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.rows import top_per_group
from ratingyard.sources.workspace import stash

# Reviewers with more items than this are heavy; others add at most this many pairs per review.
HEAVY_REVIEWER_ITEMS = 64
# Excluding n hubs from the self-join costs 2**n hub subsets per item.
HUBS_PER_ITEM = 6
# Target items per salt bucket, used to spread one reviewer's pairs across tasks.
ITEMS_PER_LANE = 256


def find_top_neighbours(
    interactions: DataFrame,
    n_neighbours: int,
    min_common: int,
    heavy_threshold: int = HEAVY_REVIEWER_ITEMS,
) -> DataFrame:
    """Return each item's top neighbours, ranked by number of shared reviewers.

    The result has ``item``, ``neighbour_rank``, ``other_item``, ``n_common`` and ``cosine``. Ties
    go to the smaller ``other_item``. ``interactions`` must contain distinct (``reviewer``,
    ``item``) pairs. It is scanned several times and should be materialised.
    """
    reviewer_counts = interactions.groupBy("reviewer").agg(count("*").alias("n_items"))
    edges = stash(
        lookup_join(
            interactions, reviewer_counts.filter(col("n_items") > 1), ["reviewer"]
        )
    )
    is_heavy = col("n_items") > heavy_threshold
    heavy_edges = edges.filter(is_heavy)
    covers = find_first_covers(
        heavy_edges, n_neighbours + 1, max(HUBS_PER_ITEM + 1, min_common)
    )
    covered_items = covers.select("item").distinct()
    if has_covers := not covers.isEmpty():
        edges = _exclude_heavy_reviewers(edges, covered_items, is_heavy)
    followers = stash(_find_followers(edges.filter(is_heavy), n_neighbours + 1))
    if has_followers := not followers.isEmpty():
        edges = _exclude_heavy_reviewers(edges, followers.select("item"), is_heavy)
    items = stash(
        _build_item_profiles(interactions, edges, min_common, heavy_threshold)
    )
    enriched_edges = lookup_join(edges, items.select("card.item", "card"), ["item"])

    left, right = col("mine"), col("theirs")
    n_shared_hubs = size(array_intersect(left["hubs"], right["hubs"]))
    columns = [
        left["item"].alias("item"),
        right["item"].alias("other_item"),
        n_shared_hubs.cast("bigint").alias("n_common"),
        (left["n_people"].cast("double") * right["n_people"]).alias("size_product"),
    ]
    pair_counts = (
        _generate_item_pairs(enriched_edges)
        .select(columns)
        .groupBy(_canonical_pair())
        .agg(
            (count("*") + F.max("n_common")).alias("n_common"),
            F.max("size_product").alias("size_product"),
        )
    )
    extra_candidates = _first_items_with_same_hubs(
        items, n_neighbours + 1, min_common
    ).select(columns)
    if has_followers:
        overlaps = stash(_count_leader_overlaps(edges.filter(is_heavy), followers))
        pair_counts = _add_follower_counts(stash(pair_counts), followers, overlaps)
        leader_neighbours = top_per_group(
            overlaps, ["leader"], [desc("n_busy"), "other_item"], n_neighbours, "rank"
        ).filter(col("n_busy") >= min_common)
        follower_neighbours = lookup_join(
            followers, leader_neighbours, ["leader"]
        ).withColumnRenamed("n_busy", "n_common")
        extra_candidates = extra_candidates.unionByName(
            _with_size_product(stash(follower_neighbours), items)
        )
    if has_covers:
        pair_counts = _add_covered_counts(
            stash(pair_counts), covered_items, heavy_edges
        )
        extra_candidates = extra_candidates.unionByName(
            _with_size_product(covers, items)
        )
    # Deduplicate by max: if a pair appears in both inputs, only pair_counts has its full count.
    candidates = (
        pair_counts.filter(col("n_common") >= min_common)
        .select(_stack_both_directions(), "n_common", "size_product")
        .unionByName(extra_candidates)
        .groupBy("item", "other_item", "size_product")
        .agg(F.max("n_common").alias("n_common"))
    )
    order_by = [desc("n_common"), "other_item"]
    return top_per_group(
        candidates, ["item"], order_by, n_neighbours, "neighbour_rank"
    ).select(
        "item",
        "neighbour_rank",
        "other_item",
        "n_common",
        (col("n_common") / sqrt("size_product")).alias("cosine"),
    )


def _exclude_heavy_reviewers(
    edges: DataFrame, items: DataFrame, is_heavy: Column
) -> DataFrame:
    remaining_heavy_edges = lookup_join(
        edges.filter(is_heavy), items, ["item"], "left_anti"
    )
    return stash(edges.filter(~is_heavy).unionByName(remaining_heavy_edges))


def _add_covered_counts(
    pair_counts: DataFrame, covered_items: DataFrame, heavy_edges: DataFrame
) -> DataFrame:
    """Add shared heavy reviewers to the counts of pairs that include a covered item."""
    covered_pairs = stash(
        lookup_join(
            pair_counts.select(_stack_both_directions()),
            covered_items,
            ["item"],
            "left_semi",
        )
    )
    heavy_counts = (
        count_shared_reviewers(covered_pairs, heavy_edges)
        .groupBy(_canonical_pair())
        .agg(F.max("n_common").alias("n_more"))
    )
    joined = pair_counts.join(heavy_counts, ["first", "second"], "left")
    return joined.withColumn("n_common", col("n_common") + coalesce("n_more", lit(0)))


def _find_followers(heavy_edges: DataFrame, top_n: int) -> DataFrame:
    """Map each ``item`` after its group's ``top_n`` smallest to the smallest, its ``leader``.

    Items are grouped by their set of heavy reviewers, fingerprinted by its size and two 64-bit
    XOR-aggregated hashes.
    """
    hashes = (bit_xor(xxhash64(lit(salt), "reviewer")) for salt in (1, 2))
    fingerprints = stash(
        heavy_edges.groupBy("item")
        .agg(array(count("*"), *hashes).alias("crowd"))
        .filter(col("crowd")[0] > HUBS_PER_ITEM)
    )
    group_bounds = (
        top_per_group(fingerprints, ["crowd"], ["item"], top_n, "rank")
        .groupBy("crowd")
        .agg(F.min("item").alias("leader"), F.max("item").alias("last"))
    )
    return (
        lookup_join(fingerprints, group_bounds, ["crowd"])
        .filter("item > last")
        .select("item", "leader")
    )


def _count_leader_overlaps(heavy_edges: DataFrame, followers: DataFrame) -> DataFrame:
    """Count heavy reviewers shared by each ``leader`` and ``other_item``, including self-pairs."""
    leaders = followers.select(col("leader").alias("item")).distinct()
    leader_edges = lookup_join(heavy_edges, leaders, ["item"], "left_semi")
    return (
        leader_edges.select("reviewer", _explode_salts(), col("item").alias("leader"))
        .join(
            heavy_edges.select("reviewer", _item_salt(), "item"), ["reviewer", "lane"]
        )
        .groupBy("leader", col("item").alias("other_item"))
        .agg(count("*").alias("n_busy"))
    )


def _add_follower_counts(
    pair_counts: DataFrame, followers: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Add shared heavy reviewers to the counts of pairs that include a follower."""
    for side in ("first", "second"):
        pair_counts = lookup_join(
            pair_counts, followers.toDF(side, f"{side}_leader"), [side], "left"
        )
    other_item = when(col("first_leader").isNull(), col("first")).otherwise(
        coalesce("second_leader", "second")
    )
    join_keys = {
        "leader": coalesce("first_leader", "second_leader"),
        "other_item": other_item,
    }
    joined = lookup_join(
        stash(pair_counts.withColumns(join_keys)), overlaps, list(join_keys), "left"
    )
    return joined.withColumn("n_common", col("n_common") + coalesce("n_busy", lit(0)))


def _with_size_product(item_pairs: DataFrame, items: DataFrame) -> DataFrame:
    sizes = items.select("card.item", col("card.n_people").cast("double"))
    with_left_size = lookup_join(item_pairs, sizes.toDF("item", "n_mine"), ["item"])
    with_both_sizes = lookup_join(
        with_left_size,
        sizes.toDF("other_item", "n_theirs"),
        ["other_item"],
        like=item_pairs,
    )
    size_product = (col("n_mine") * col("n_theirs")).alias("size_product")
    return with_both_sizes.select("item", "other_item", "n_common", size_product)


def _canonical_pair() -> list[Column]:
    pair = "item", "other_item"
    return [least(*pair).alias("first"), greatest(*pair).alias("second")]


def _stack_both_directions() -> Column:
    return stack(lit(2), "first", "second", "second", "first").alias(
        "item", "other_item"
    )


def _n_lanes() -> Column:
    return ceil(col("n_items") / ITEMS_PER_LANE).cast("int")


def _explode_salts() -> Column:
    return explode(sequence(lit(0), _n_lanes() - 1)).alias("lane")


def _item_salt() -> Column:
    return pmod(F.hash("item"), _n_lanes()).alias("lane")


def _build_item_profiles(
    interactions: DataFrame, edges: DataFrame, min_common: int, heavy_threshold: int
) -> DataFrame:
    """Build an (``item``, ``n_people``, ``hubs``) struct for each item with enough reviewers."""
    heavy_edges = edges.filter(col("n_items") > heavy_threshold)
    hubs = (
        top_per_group(
            heavy_edges, ["item"], [desc("n_items"), "reviewer"], HUBS_PER_ITEM, "rank"
        )
        .groupBy("item")
        .agg(sort_array(collect_list("reviewer")).alias("hubs"))
    )
    empty_hubs = array().cast(hubs.schema["hubs"].dataType)
    return (
        interactions.groupBy("item")
        .agg(count("*").alias("n_people"))
        .filter(col("n_people") >= min_common)
        .join(hubs, "item", "left")
        .select(
            struct(
                "item", "n_people", coalesce("hubs", empty_hubs).alias("hubs")
            ).alias("card")
        )
    )


def _generate_item_pairs(enriched_edges: DataFrame) -> DataFrame:
    """Return item profile pairs, one row per shared reviewer who is not a hub of both items."""

    def is_hub(profile_col: str) -> Column:
        return array_contains(col(profile_col)["hubs"], col("reviewer"))

    left = enriched_edges.filter(~is_hub("card")).select(
        "reviewer", _explode_salts(), col("card").alias("mine")
    )
    right = enriched_edges.select("reviewer", _item_salt(), col("card").alias("theirs"))
    # A pair matches twice if the reviewer is a hub of neither item; deduplicate by item order.
    return left.join(right.hint("shuffle_merge"), ["reviewer", "lane"]).filter(
        is_hub("theirs") | (col("mine.item") < col("theirs.item"))
    )


def _first_items_with_same_hubs(
    items: DataFrame, top_n: int, min_common: int
) -> DataFrame:
    """Pair each item profile with the ``top_n`` smallest items for each subset of its hubs.

    These items share at least that subset, so they outrank any later item that shares only it.
    """
    hubs = col("card.hubs")
    subsets = (
        items.filter(size(hubs) >= min_common)
        .withColumn(
            "mask", explode(sequence(lit(1), (2 ** size(hubs) - 1).cast("int")))
        )
        .filter(bit_count("mask") >= min_common)
        .select(
            F.filter(hubs, lambda _, index: getbit("mask", index) == 1).alias("subset"),
            "card",
        )
    )
    top_items = top_per_group(subsets, ["subset"], ["card.item"], top_n, "rank")
    return lookup_join(
        subsets.withColumnRenamed("card", "mine"),
        top_items.select("subset", col("card").alias("theirs")),
        ["subset"],
    ).filter(col("mine.item") != col("theirs.item"))
