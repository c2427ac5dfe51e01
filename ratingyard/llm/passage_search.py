"""Approximate search for many short passages in a batch of texts, using the q-gram lemma.

A passage of n characters that occurs with at most k edits keeps n + 1 - q(k + 1) of its q-grams,
and these lie on k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are therefore
counted in diagonal bands that overlap by k, and only bands with enough hits are aligned (see
Rasmussen, Stoye and Myers, 2006). The filter has no false negatives within the edit budget.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratingyard.llm import arrays

# Approximate batch sizes for enumerating q-gram hits and aligning candidate regions.
HITS_AT_ONCE = 2**19
REGION_BATCH_SIZE = 2**13
# Minimum extra hash table address bits beyond those required by the q-gram count.
SPARE_SLOT_BITS = 3
POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1


@dataclass(frozen=True)
class MatchRules:
    """Settings for splitting items into passages and matching them approximately.

    Passages are sliding windows of ``passage_chars`` characters taken every ``stride`` characters,
    plus one at the end of the item. A shorter item is a single passage, unless it is below
    ``min_chars`` and so would match by chance. Edits may cover ``error_percent`` of a passage,
    capped so that a ``q``-gram stays intact. Longer items also match whole, under their own budget.
    """

    passage_chars: int = 64
    stride: int = 1
    error_percent: int = 8
    q: int = 9
    min_chars: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.q <= self.min_chars <= self.passage_chars and self.stride > 0):
            raise ValueError("need 0 < q <= min_chars <= passage_chars and a stride")

    def budget(self, n_chars: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of this length."""
        return np.minimum(n_chars * self.error_percent // 100, n_chars // self.q - 1)

    def is_aligned_whole(self, n_chars: np.ndarray | int) -> np.ndarray:
        """Return whether an item of this length could match without any of its passages matching.

        Otherwise one of its disjoint passages stays within budget, which is enough to detect it.
        """
        spacing = -(-self.passage_chars // self.stride) * self.stride
        n_disjoint = (n_chars - 2 * self.passage_chars) // spacing + 2
        can_miss_all_passages = self.budget(n_chars) >= n_disjoint * (self.overlap + 1)
        return (n_chars > self.passage_chars) & can_miss_all_passages

    @property
    def overlap(self) -> int:
        """Number of diagonals shared by adjacent bands."""
        return int(self.budget(self.passage_chars))

    @property
    def band_step(self) -> int:
        """Number of diagonals between the starts of adjacent bands."""
        return 3 * self.overlap + 1


class PassageIndex(NamedTuple):
    """Concatenated item chunks, their passage boundaries, and a hash table of their q-grams."""

    points: np.ndarray
    hits_needed: np.ndarray
    passage_starts: np.ndarray
    passage_ends: np.ndarray
    item_ids: pa.Array
    item_starts: np.ndarray
    is_used: np.ndarray
    slot_starts: np.ndarray
    gram_hashes: np.ndarray
    gram_places: np.ndarray
    whole_starts: np.ndarray
    whole_ends: np.ndarray
    whole_hits_needed: np.ndarray


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Case-fold texts and collapse non-alphanumeric characters to a single space for matching."""
    return arrays.casefold_code_points(texts, np.char.isalnum)


def build_index(chunks: pa.Table, rules: MatchRules) -> PassageIndex:
    """Index chunks of normalized ``text``, each at offset ``start`` in item ``item_id``."""
    texts = chunks["text"].to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    lengths = np.minimum(sizes, rules.passage_chars)
    n_passages = -((lengths - sizes) // rules.stride) + 1
    chunk_ids = arrays.group_indices(n_passages)
    offsets = arrays.concat_ranges(np.zeros_like(sizes), n_passages) * rules.stride
    offsets = np.minimum(offsets, (sizes - lengths)[chunk_ids])

    positions = arrays.concat_ranges(starts, sizes - rules.q + 1)
    hashes = _hash_qgrams(points, rules.q)[positions]
    order = np.argsort(hashes)
    n_slots = 2 ** (len(positions).bit_length() + SPARE_SLOT_BITS)
    slot_sizes = np.bincount(_hash_to_slots(hashes, n_slots), None, n_slots)
    is_whole_item = (chunks["start"].to_numpy() == 0) & rules.is_aligned_whole(sizes)
    return PassageIndex(
        points=points,
        hits_needed=np.repeat(_min_shared_qgrams(lengths, rules), sizes),
        passage_starts=starts[chunk_ids] + offsets,
        passage_ends=(starts + lengths)[chunk_ids] + offsets,
        item_ids=chunks["item_id"].combine_chunks().take(chunk_ids),
        item_starts=chunks["start"].to_numpy()[chunk_ids] + offsets,
        is_used=slot_sizes > 0,
        slot_starts=np.append(0, np.cumsum(slot_sizes)).astype(np.int32),
        gram_hashes=hashes[order],
        gram_places=positions[order],
        whole_starts=starts[is_whole_item],
        whole_ends=(starts + sizes)[is_whole_item],
        whole_hits_needed=np.repeat(
            _min_shared_qgrams(sizes, rules) * is_whole_item, sizes
        ),
    )


def search(texts: pa.Array, index: PassageIndex, rules: MatchRules) -> pa.ListArray:
    """Return each text's matching passages as ``item_id``, ``item_start`` and minimum ``edits``.

    A whole-item match is reported as the item's first passage.
    """
    points, sizes = normalize_texts(texts)
    text_ends = np.cumsum(sizes)
    match_batches = [np.empty((0, 3), np.int64)]
    whole_index, whole_rules = _items_as_passages(index, rules)
    for text_positions, item_positions in _iter_qgram_hits(points, index, whole_rules):
        match_batches += _iter_alignments(
            points, text_ends, text_positions, item_positions, index, rules
        )
        in_whole_item = whole_index.hits_needed[item_positions] > 0
        whole_hits = text_positions[in_whole_item], item_positions[in_whole_item]
        for batch in _iter_alignments(
            points, text_ends, *whole_hits, whole_index, whole_rules
        ):
            batch[:, 1] = np.searchsorted(
                index.passage_starts, index.whole_starts[batch[:, 1]]
            )
            match_batches.append(batch)
    text_ids, passage_ids, edits = np.unique(np.concatenate(match_batches), axis=0).T
    is_best = np.diff(text_ids << POSITION_BITS | passage_ids, prepend=-1) > 0
    text_ids = text_ids[is_best]
    passage_ids = passage_ids[is_best]
    edits = edits[is_best]
    fields = [index.item_ids.take(passage_ids), index.item_starts[passage_ids], edits]
    matches = pa.StructArray.from_arrays(fields, ["item_id", "item_start", "edits"])
    return arrays.to_list_array(matches, np.bincount(text_ids, None, len(texts)))


def _min_shared_qgrams(n_chars: np.ndarray, rules: MatchRules) -> np.ndarray:
    return (n_chars + 1 - rules.q * (rules.budget(n_chars) + 1)).astype(np.int32)


def _items_as_passages(
    index: PassageIndex, rules: MatchRules
) -> tuple[PassageIndex, MatchRules]:
    """Return the index and rules for whole-item alignment, treating each item as one passage."""
    starts = index.whole_starts
    ends = index.whole_ends
    whole_index = index._replace(
        hits_needed=index.whole_hits_needed, passage_starts=starts, passage_ends=ends
    )
    max_length = int((ends - starts).max(initial=rules.passage_chars))
    return whole_index, replace(rules, passage_chars=max_length)


def _iter_alignments(
    points: np.ndarray,
    text_ends: np.ndarray,
    text_positions: np.ndarray,
    item_positions: np.ndarray,
    index: PassageIndex,
    rules: MatchRules,
) -> Iterator[np.ndarray]:
    """Find candidate regions for the q-gram hits and yield verified matches in batches."""
    passage_ids, region_starts = _find_candidate_regions(
        text_positions, item_positions, index, rules
    )
    for start in range(0, len(passage_ids), REGION_BATCH_SIZE):
        batch = slice(start, start + REGION_BATCH_SIZE)
        yield _verify(
            points, text_ends, passage_ids[batch], region_starts[batch], index, rules
        )


def _hash_qgrams(points: np.ndarray, q: int) -> np.ndarray:
    """Hash q-grams by their characters' low bytes. Collisions only add candidates to verify."""
    packed_bytes = arrays.sliding_uint64(points.astype(np.uint8))
    n_grams = max(len(points) - q + 1, 0)
    hashes = np.zeros(n_grams, np.uint64)
    for offset in range(0, q, 8):
        hashes += packed_bytes[offset : offset + n_grams] & np.uint64(
            256 ** min(q - offset, 8) - 1
        )
        hashes *= arrays.GOLDEN_GAMMA
    return hashes


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - n_slots.bit_length())).view(np.int64)


def _iter_qgram_hits(
    points: np.ndarray, index: PassageIndex, rules: MatchRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text and item positions of shared q-grams, in batches overlapping by a full match."""
    hashes = _hash_qgrams(points, rules.q)
    slots = _hash_to_slots(hashes, len(index.is_used))
    positions = np.flatnonzero(index.is_used.take(slots))
    slot_starts = index.slot_starts[slots[positions]]
    counts = index.slot_starts[slots[positions] + 1] - slot_starts
    for start, end in arrays.cuts(counts, HITS_AT_ONCE):
        batch = slice(start, end + rules.passage_chars + rules.overlap)
        gram_ids = arrays.concat_ranges(slot_starts[batch], counts[batch])
        text_positions = np.repeat(positions[batch], counts[batch])
        hash_matches = np.flatnonzero(
            index.gram_hashes[gram_ids] == hashes[text_positions]
        )
        yield text_positions[hash_matches], index.gram_places[gram_ids[hash_matches]]


def _find_candidate_regions(
    text_positions: np.ndarray,
    item_positions: np.ndarray,
    index: PassageIndex,
    rules: MatchRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Return passages with enough hits in a band, and their text offsets on its first diagonal."""
    diagonals = text_positions - item_positions
    bands, lower_bands = (
        diagonals // rules.band_step,
        (diagonals - rules.overlap) // rules.band_step,
    )
    hits = bands << POSITION_BITS | item_positions
    hits = np.sort(np.append(hits, hits[lower_bands < bands] - 2**POSITION_BITS))
    last_indices = np.arange(len(hits)) + index.hits_needed[hits & POSITION_MASK] - 1
    spans = hits.take(last_indices, mode="clip") - hits + rules.q
    is_dense = (spans <= rules.passage_chars) & (last_indices < len(hits))
    bands, positions = hits[is_dense] >> POSITION_BITS, hits[is_dense] & POSITION_MASK

    starts = np.searchsorted(index.passage_ends, positions + spans[is_dense])
    stops = np.searchsorted(index.passage_starts, positions, "right")
    starts, stops = [
        (bands << POSITION_BITS | bound)[starts < stops] for bound in (starts, stops)
    ]
    # Ranges are sorted, so trimming each one's overlap with the previous one deduplicates regions.
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    regions = arrays.concat_ranges(starts, stops - starts)
    passage_ids = regions & POSITION_MASK
    return (
        passage_ids,
        (regions >> POSITION_BITS) * rules.band_step
        + index.passage_starts[passage_ids],
    )


def _verify(
    points: np.ndarray,
    text_ends: np.ndarray,
    passage_ids: np.ndarray,
    region_starts: np.ndarray,
    index: PassageIndex,
    rules: MatchRules,
) -> np.ndarray:
    """Align each region once per text it overlaps; return (text, passage, edits) match rows."""
    region_length = rules.passage_chars + rules.band_step + rules.overlap
    first_ids, last_ids = (
        np.searchsorted(text_ends[:-1], pos, "right")
        for pos in (region_starts, region_starts + region_length)
    )
    n_texts = last_ids - first_ids + 1
    text_ids = arrays.concat_ranges(first_ids, n_texts)
    passage_ids, region_starts = np.repeat(passage_ids, n_texts), np.repeat(
        region_starts, n_texts
    )

    positions = region_starts + np.arange(region_length)[:, None]
    in_bounds = (positions >= np.append(0, text_ends)[text_ids]) & (
        positions < text_ends[text_ids]
    )
    starts = index.passage_starts[passage_ids]
    lengths = index.passage_ends[passage_ids] - starts
    patterns = index.points.take(
        starts + np.arange(rules.passage_chars)[:, None], mode="clip"
    )
    edits = _banded_edit_distances(
        patterns, lengths, points.take(positions, mode="clip") * in_bounds
    )
    return np.column_stack([text_ids, passage_ids, edits])[
        edits <= rules.budget(lengths)
    ]


def _banded_edit_distances(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance from each pattern to a substring of its window, by column."""
    band_width = len(windows) - len(patterns)
    dtype = np.int16 if len(windows) < 2**15 else np.int32
    diagonal = np.arange(band_width, dtype=dtype)[:, None]
    costs = np.zeros((band_width, len(lengths)), dtype)
    for row, characters in enumerate(patterns):
        next_costs = costs + (windows[row : row + band_width] != characters)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        next_costs = np.minimum.accumulate(next_costs - diagonal) + diagonal
        costs = np.where(row < lengths, next_costs, costs)
    return costs.min(axis=0)
