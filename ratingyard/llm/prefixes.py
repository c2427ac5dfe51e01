"""Prefix-filter signatures for Jaccard joins: single rare tokens, combinations of frequent ones.

Tokens are sorted by ascending frequency and assigned to frequency classes. A token of class k is
indexed with every combination of k - 1 earlier tokens in its group, a hash partition of the class.
Two sets with no common signature share at most k - 1 tokens per group, so each additional token in
a group guarantees one mismatch. A prefix is extended until it guarantees more mismatches than the
threshold allows (see Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb
from typing import TypeVar

import numpy as np

from ratingyard.llm.arrays import concat_ranges, run_length_encode, mix64

# Larger sets get more groups, keeping the number of combinations proportional to the set size.
TOKENS_PER_GROUP = 16

_Sizes = TypeVar("_Sizes")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-gram sets reach a Jaccard similarity of ``percent``.

    A shingle's class is 1 plus the number of ``class_levels`` that its frequency level exceeds,
    where level n means a document frequency of at most 2**n. Classes affect only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    class_levels: tuple[int, ...] = (5, 12)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def is_met(self, overlap: _Sizes, size: _Sizes, other_size: _Sizes) -> _Sizes:
        """Return whether two sets meet the threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: _Sizes) -> _Sizes:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-self.percent * size // 100)


def prefix_signatures(
    shared_tokens: np.ndarray, levels: np.ndarray, size: int, config: SimilarityConfig
) -> tuple[np.ndarray, int]:
    """Return a set's signatures, indexing prefix first, and the number in that prefix.

    ``shared_tokens`` are those of its ``size`` tokens that also occur in other texts, with
    frequency ``levels``. Unique tokens sort first and always mismatch, so they need no signature.
    Any two matching sets share a signature from the smaller set's indexing prefix.
    """
    order = np.lexsort((shared_tokens, levels))
    tokens = shared_tokens[order]
    classes = 1 + np.searchsorted(config.class_levels, levels[order])
    index_prefix, remaining = [], []
    # Both sets in a pair must group their tokens identically, so use the smaller set's size band.
    for band in range(config.least_overlap(size).bit_length() - 1, size.bit_length()):
        for signatures, max_overlap in _iter_signatures(
            tokens, classes, size, band, config
        ):
            in_index_prefix = config.is_met(max_overlap, size, size) & (
                size < 2 ** (band + 1)
            )
            index_prefix.append(signatures[in_index_prefix])
            remaining.append(signatures[~in_index_prefix])
    return np.concatenate(index_prefix + remaining), sum(map(len, index_prefix))


def _iter_signatures(
    tokens: np.ndarray,
    classes: np.ndarray,
    size: int,
    band: int,
    config: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures, each with the overlap upper bound if it is the first shared signature."""
    n_groups = max(2**band // TOKENS_PER_GROUP, 1)
    max_width = len(config.class_levels) + 1
    # Small sets need shorter combinations, or their prefixes could not guarantee enough mismatches.
    while n_groups * comb(max_width, 2) >= config.least_overlap(2**band):
        max_width -= 1
    widths = np.minimum(classes, max_width)
    groups = widths * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)
    group_order = np.argsort(groups, kind="stable")
    group_sizes = run_length_encode(groups[group_order])[1]
    rank_in_group = np.empty_like(group_order)
    rank_in_group[group_order] = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    adds_mismatch = rank_in_group >= widths - 1
    max_overlap = len(tokens) - (np.cumsum(adds_mismatch) - adds_mismatch)

    tokens, widths, rank_in_group, max_overlap = (
        v[group_order] for v in (tokens, widths, rank_in_group, max_overlap)
    )
    indices = np.flatnonzero(max_overlap >= config.least_overlap(size))
    signatures, max_overlap = (
        np.full(len(indices), band, np.uint64),
        max_overlap[indices],
    )
    for width in range(1, max_width + 1):
        signatures = mix64(signatures + tokens[indices])
        is_complete = widths[indices] == width
        yield signatures[is_complete], max_overlap[is_complete]
        n_extensions = np.where(is_complete, 0, rank_in_group[indices])
        signatures, max_overlap = np.repeat(signatures, n_extensions), np.repeat(
            max_overlap, n_extensions
        )
        indices = concat_ranges(indices - n_extensions, n_extensions)
