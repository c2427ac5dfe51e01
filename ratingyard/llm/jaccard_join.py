"""Exact similarity self-join of texts on the Jaccard index of their word shingles.

Identical texts are deduplicated before the join. Texts that share a prefix signature are
candidates, which are then verified against their full shingle sets. The number of candidate pairs
is quadratic in the size of a near-duplicate group, so the pairs are never materialized as rows:

1. When grouping, each text is first verified against one hub and takes its label if they match.
2. Texts that share a signature across labels are packed into size-bounded blocks. Only blocks that
   share such a signature are paired, and their texts are compared within a task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratingyard.llm import arrays
from ratingyard.llm.columns import digest, unique_column_name, sanitize_text
from ratingyard.llm.prefixes import SimilarityConfig
from ratingyard.llm.shingle_sets import build_shingle_sets
from ratingyard.llm.tables import load_corpus_table
from ratingyard.operators.graphs import connected_components
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ordered import running_sum, add_window_columns
from ratingyard.sources.workspace import stash

# Maximum number of shingles and signatures per block, excluding those of its first text.
BLOCK_TOKENS = 2**17


class SimilarTexts(NamedTuple):
    """Each row's ``doc_id`` and ``text_id``, and the similarity links between distinct texts."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> SimilarTexts:
    """Return each similar pair once, as ``src`` and ``dst`` text ids with their ``jaccard`` index.

    Rows with identical texts share a text id and are not paired. See ``similar_groups`` for how
    shingle sets are built; that function is much cheaper when groups are large.
    """
    members, sets = _build_members_and_sets(docs, similarity)
    return SimilarTexts(
        members.drop("n_bytes"), _find_all_links(sets, similarity, block_tokens)
    )


def count_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Duplicate texts and rows are counted without generating their pairs. Texts that are null or
    have no words have no links. This is as expensive as ``find_similar_pairs``.
    """
    members, sets = _build_members_and_sets(docs, similarity)
    non_empty_ids = sets.filter("size > 0").select("text_id")
    row_counts = stash(
        members.groupBy("text_id").count().join(non_empty_ids, "text_id")
    )
    symmetric_edges = stack(lit(2), "src", "dst", "dst", "src").alias(
        "text_id", "partner"
    )
    links = stash(_find_all_links(sets, similarity, block_tokens)).select(
        symmetric_edges
    )
    matches = lookup_join(links, row_counts.toDF("partner", "count"), ["partner"])
    partial_counts = matches.select("text_id", "count").union(
        row_counts.select("text_id", col("count") - 1)
    )
    totals = stash(
        partial_counts.groupBy("text_id").agg(F.sum("count").alias("n_links"))
    )
    with_totals = lookup_join(members, totals, ["text_id"], "left")
    return with_totals.select("doc_id", zeroifnull("n_links").alias("n_links"))


def similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Shingles are built from the words of the full ``text``, with A-Z lowercased. A text shorter than
    the shingle size forms a single shingle. ``component_id`` is the smallest non-null ``doc_id`` in
    the connected component. Texts that are null or have no words have no shingles and no links.
    Rows with the same id are still distinguished by their texts.
    """
    members, groups = _build_members_and_groups(docs, similarity, block_tokens)
    component_id = when(col("size") > 0, col("head.doc_id")).otherwise(col("doc_id"))
    return lookup_join(members, groups, ["text_id"]).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id per ``similar_groups`` group, with columns unchanged."""
    members, groups = _build_members_and_groups(docs, similarity, BLOCK_TOKENS)
    empty_docs = lookup_join(
        members, groups.filter("size = 0"), ["text_id"], "left_semi"
    )
    canonical = groups.filter("size > 0 AND text_id = head.text_id").select(
        "head.doc_id", "text_id"
    )
    key = unique_column_name(docs, "key")
    keep_keys = canonical.union(empty_docs.select(canonical.columns)).select(
        struct("*").alias(key)
    )
    keyed_docs = docs.withColumn(key, struct("doc_id", _text_id()))
    return keyed_docs.join(keep_keys, key, "left_semi").dropDuplicates([key]).drop(key)


def _text_id() -> Column:
    return digest(sanitize_text()).alias("text_id")


def _build_members_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    texts = docs.select("doc_id", _text_id(), sanitize_text().alias("text"))
    members = stash(
        texts.select("doc_id", "text_id", octet_length("text").alias("n_bytes"))
    )
    n_bytes = members.agg(F.sum(col("n_bytes") + arrays.ROW_BYTES)).first()[0] or 0
    return members, stash(build_shingle_sets(texts, n_bytes, similarity))


def _build_members_and_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return the row ids, and each text's ``size`` and its component's canonical row, ``head``."""
    members, sets = _build_members_and_sets(docs, similarity)
    hub_links = stash(_find_hub_links(sets, similarity))
    labelled = _filter_candidates(sets).join(hub_links, "text_id", "left")
    labelled = labelled.withColumn("label", coalesce("hub", "text_id"))
    cross_label_links = _find_cross_label_links(
        labelled, similarity, block_tokens, spanning=True
    )
    components = connected_components(
        cross_label_links.select("src", "dst").union(hub_links)
    )

    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_id")
    texts = stash(
        members.groupBy("text_id")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(sets.select("text_id", "size"), "text_id")
        .join(components.withColumnRenamed("node", "text_id"), "text_id", "left")
        .withColumn("component", coalesce("component", "text_id"))
    )
    canonical = stash(texts.groupBy("component").agg(F.min(sort_key).alias("head")))
    groups = lookup_join(texts, canonical, ["component"]).select(
        "text_id", "size", "head"
    )
    return members, stash(groups)


def _filter_candidates(sets: DataFrame) -> DataFrame:
    return sets.filter(F.size("signatures") > 0)


def _build_postings(sets: DataFrame, *columns: Column | str) -> DataFrame:
    exploded = sets.select("*", posexplode("signatures").alias("place", "signature"))
    is_leading = col("place") < col("n_leading")
    return exploded.select("signature", is_leading.alias("leads"), "text_id", *columns)


def _find_hub_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts that meet the similarity threshold with their ``hub``.

    A signature's hub is the text with the fewest unique shingles among its leading postings. Each
    text is compared with the most frequent size-compatible hub across its signatures.
    """
    postings = _build_postings(sets, "size", "n_unique")
    hub_expr = F.min(struct("n_unique", "text_id", "size")).alias("hub")
    hubs = stash(postings.filter("leads").groupBy("signature").agg(hub_expr))
    size, hub_size = col("size"), col("hub.size")
    candidates = (
        lookup_join(postings, hubs, ["signature"])
        .filter(similarity.is_met(least(size, hub_size), size, hub_size))
        .groupBy("text_id", col("hub.text_id").alias("hub"))
        .count()
        .groupBy("text_id")
        .agg(F.max(struct("count", "hub"))["hub"].alias("hub"))
        .filter(col("text_id") != col("hub"))
    )
    candidates = stash(candidates)
    tokens = _filter_candidates(sets).select("text_id", "size", "shared")
    hub_tokens = tokens.toDF("hub", "hub_size", "hub_shared")
    pairs = lookup_join(
        candidates.join(tokens, "text_id"), hub_tokens, ["hub"], like=candidates
    )
    overlap = F.size(array_intersect("shared", "hub_shared")).cast("bigint")
    return pairs.filter(similarity.is_met(overlap, size, col("hub_size"))).select(
        "text_id", "hub"
    )


def _find_all_links(
    sets: DataFrame, similarity: SimilarityConfig, block_tokens: int
) -> DataFrame:
    self_labelled = sets.withColumn("label", col("text_id"))
    return _find_cross_label_links(
        self_labelled, similarity, block_tokens, spanning=False
    )


def _find_cross_label_links(
    sets: DataFrame, similarity: SimilarityConfig, block_tokens: int, spanning: bool
) -> DataFrame:
    """Return the links between texts with different labels, as label pairs.

    If ``spanning`` is true, return only enough links to preserve the connected components.
    """
    weight = col("size") - col("n_unique") + F.size("signatures")
    postings = _build_postings(sets.withColumn("weight", weight), "label", "weight")
    cross_label_signatures = stash(
        postings.groupBy("signature", "label")
        .agg(F.count("*").alias("n_texts"), F.max("leads").alias("leads"))
        .groupBy("signature")
        .agg(
            F.sum("n_texts").alias("n_texts"),
            F.max(struct("n_texts", "label"))["label"].alias("main_label"),
            ((F.count("*") > 1) & F.max("leads")).alias("is_open"),
        )
        .filter("is_open")
    )
    candidates = stash(lookup_join(postings, cross_label_signatures, ["signature"]))
    block_ids = stash(_assign_blocks(candidates, block_tokens))
    member = struct("label", "size", "shared", "signatures")
    blocks = (
        sets.join(block_ids, "text_id")
        .groupBy("block")
        .agg(collect_list(member).alias("texts"))
    )
    blocks = stash(blocks)
    pairs = stash(_find_candidate_block_pairs(candidates.join(block_ids, "text_id")))
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs, blocks.toDF(f"{side}_block", side), [f"{side}_block"]
        )
    return pairs.mapInArrow(
        lambda batches: _compare_blocks(batches, similarity, spanning),
        "src binary, dst binary, jaccard double",
    )


def _assign_blocks(postings: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each text a ``block``, partitioned by most frequent signature and ordered by label."""
    top_signature = F.max(struct("n_texts", "signature"))["signature"].alias("anchor")
    with_anchor = stash(
        postings.groupBy("text_id", "label", "weight").agg(top_signature)
    )
    with_running_weight = add_window_columns(
        with_anchor,
        ["anchor"],
        ["label", "text_id"],
        running={"filled": running_sum(col("weight"))},
    )
    block_id = xxhash64("anchor", floor(col("filled") / block_tokens))
    return with_running_weight.select("text_id", block_id.alias("block"))


def _find_candidate_block_pairs(postings: DataFrame) -> DataFrame:
    """Return the block pairs to compare.

    Two blocks are not paired on a signature if all their postings for it have its ``main_label``.
    """
    block_postings = stash(
        postings.groupBy("signature", "block").agg(
            F.max("leads").alias("leads"),
            F.max(col("label") != col("main_label")).alias("differs"),
        )
    )
    minority_postings = (
        block_postings.filter("differs")
        .drop("differs")
        .toDF("signature", "other", "other_leads")
    )
    return (
        block_postings.join(minority_postings, "signature")
        .filter("leads OR other_leads")
        .select(least("block", "other"), greatest("block", "other"))
        .toDF("left_block", "right_block")
        .distinct()
    )


class _InvertedIndex:
    """Maps each token in a block to the texts that contain it."""

    def __init__(self, token_lists: pa.ListArray):
        tokens, sizes = arrays.unlisted(token_lists)
        order = np.argsort(tokens)
        self._tokens = tokens[order]
        self._texts = arrays.group_indices(sizes)[order]
        self._n_texts = len(sizes)

    def count(self, query_tokens: pa.ListScalar) -> np.ndarray:
        """Count how many of the query tokens each text contains."""
        tokens = query_tokens.values.to_numpy()
        starts, ends = (
            np.searchsorted(self._tokens, tokens, side) for side in ("left", "right")
        )
        return np.bincount(
            self._texts[arrays.concat_ranges(starts, ends - starts)],
            None,
            self._n_texts,
        )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            left = batch["left"][row].values
            right = batch["right"][row].values
            is_same_block = batch["left_block"][row] == batch["right_block"][row]
            if links := list(
                _find_links_between_blocks(
                    left, right, is_same_block, similarity, spanning
                )
            ):
                yield pa.record_batch(dict(zip(("src", "dst", "jaccard"), zip(*links))))


def _find_links_between_blocks(
    left: pa.StructArray,
    right: pa.StructArray,
    is_same_block: bool,
    similarity: SimilarityConfig,
    spanning: bool,
) -> Iterator[tuple[bytes, bytes, float]]:
    signature_index, shingle_index = (
        _InvertedIndex(right.field(name)) for name in ("signatures", "shared")
    )
    sizes = right.field("size").to_numpy()
    labels = right.field("label").to_pylist()
    all_labels = pa.concat_arrays([left.field("label"), right.field("label")])
    groups = all_labels.dictionary_encode().indices.to_numpy().copy()
    right_groups = groups[len(left) :]
    for row, text in enumerate(left):
        is_candidate = right_groups != groups[row]
        is_candidate[: row * is_same_block] = False
        if is_candidate.any():
            is_candidate &= signature_index.count(text["signatures"]) > 0
        if not is_candidate.any():
            continue
        size = text["size"].as_py()
        overlaps = shingle_index.count(text["shared"])
        matches = np.flatnonzero(
            is_candidate & similarity.is_met(overlaps, size, sizes)
        )
        if spanning:
            matched_groups, first_idx = np.unique(
                right_groups[matches], return_index=True
            )
            matches = matches[first_idx]
            groups[np.isin(groups, matched_groups)] = groups[row]
        for right_row in matches:
            union_size = size + sizes[right_row] - overlaps[right_row]
            yield text["label"].as_py(), labels[right_row], overlaps[
                right_row
            ] / union_size


def ngram_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents using four-word shingles and a Jaccard threshold of 85%."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return similar_groups(docs, SimilarityConfig(shingle_words=4, percent=85))
