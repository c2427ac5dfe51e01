"""Assign each source's blocks to output shards using a tree of hypergeometric splits.

Each node holds a range of shards and a range of blocks per source. It fills the first half of its
shards to capacity by sampling from the sources without replacement. Shard counts are therefore
distributed as in a global random shuffle, every quota is met exactly, and subtrees can be split in
separate tasks. Sampling is seeded per node, so task retries are deterministic
(based on Sanders, Lamm, Hübschle-Schneider et al., 2018).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
)

from ratingyard.functions.numbers import integer_divide
from ratingyard.llm import arrays
from ratingyard.session import get_shuffle_partitions
from ratingyard.sources.workspace import stash

# NumPy's hypergeometric sampler requires a population smaller than this.
MAX_BLOCKS = 10**9
# A prime larger than any block count, so modular multiplication by it permutes the blocks.
PERMUTING_PRIME = 2_654_435_761
LEVELS_PER_PASS = 8
# A node stores four values per source, so use additional trees beyond this to bound node size.
SOURCES_PER_TREE = 2**16


class _Node(NamedTuple):
    first_shard: int
    end_shard: int
    sources: np.ndarray
    quotas: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in ``[0, n_blocks)`` for each ``source_no``.

    Within each tree, shard sizes differ by at most one block.
    """
    source_quotas = sort_array(collect_list(struct("source_no", "n_blocks"))).alias(
        "listed"
    )
    roots = quotas.groupBy(integer_divide(col("source_no"), SOURCES_PER_TREE)).agg(
        source_quotas
    )
    nodes = roots.select(
        lit(0).cast("bigint").alias("first_shard"),
        lit(n_shards).cast("bigint").alias("end_shard"),
        col("listed.source_no").alias("sources"),
        col("listed.n_blocks").alias("quotas"),
        array_repeat(lit(0).cast("bigint"), size("listed")).alias("firsts"),
        col("listed.n_blocks").alias("counts"),
    )

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _read_nodes(batches):
            for child in _split_node(node, LEVELS_PER_PASS, seed):
                yield pa.RecordBatch.from_pylist([child._asdict()])

    def select_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_select_shard_blocks(leaf, seed) for leaf in _read_nodes(batches))

    n_partitions = get_shuffle_partitions(quotas.sparkSession)
    for _ in range(0, (n_shards - 1).bit_length(), LEVELS_PER_PASS):
        nodes = nodes.mapInArrow(split_nodes, nodes.schema).repartition(
            n_partitions, "first_shard"
        )
    # Materialize, or the optimizer would estimate the size from the quotas and broadcast the blocks.
    return stash(
        nodes.mapInArrow(select_blocks, "shard bigint, source_no bigint, block bigint")
    )


def _read_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[_Node]:
    for batch in batches:
        for first, end, *vectors in zip(*batch.columns):
            yield _Node(
                first.as_py(),
                end.as_py(),
                *(vector.values.to_numpy() for vector in vectors),
            )


def _split_node(node: _Node, n_levels: int, seed: int) -> Iterator[_Node]:
    """Split up to ``n_levels`` deep and yield the non-empty nodes, dropping their empty sources."""
    first, end, *vectors = node
    node = _Node(first, end, *(vector[node.counts > 0] for vector in vectors))
    if not len(node.counts):
        return
    if n_levels == 0 or end - first == 1:
        yield node
        return
    middle = (first + end) // 2
    left_capacity = int(node.counts.sum()) * (middle - first) // (end - first)
    rng = np.random.default_rng([seed, first, end, int(node.sources[0])])
    left_counts = rng.multivariate_hypergeometric(node.counts, left_capacity)
    right = node._replace(
        first_shard=middle,
        firsts=node.firsts + left_counts,
        counts=node.counts - left_counts,
    )
    for child in (node._replace(end_shard=middle, counts=left_counts), right):
        yield from _split_node(child, n_levels - 1, seed)


def _select_shard_blocks(leaf: _Node, seed: int) -> pa.RecordBatch:
    """Return a shard's blocks by mapping each source's range through that source's permutation."""
    source_indices = arrays.group_indices(leaf.counts)
    offsets = arrays.mix64(
        arrays.mix64(leaf.sources.astype(np.uint64)) + np.uint64(seed)
    )
    offsets = (offsets % np.uint64(MAX_BLOCKS)).astype(np.int64)
    ranks = arrays.concat_ranges(leaf.firsts, leaf.counts)
    blocks = (ranks * PERMUTING_PRIME + offsets[source_indices]) % leaf.quotas[
        source_indices
    ]
    shard = np.full(len(source_indices), leaf.first_shard)
    return pa.record_batch(
        {"shard": shard, "source_no": leaf.sources[source_indices], "block": blocks}
    )
