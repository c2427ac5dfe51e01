"""Vectorized NumPy helpers for processing batches of text on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 2**18
# Per-row overhead added to the text size, which also bounds the number of rows per slice.
ROW_BYTES = 64
# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
SPACE = ord(" ")


def cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges that total under ``limit``, excluding their last element."""
    offsets = np.cumsum(sizes) - sizes
    return pairwise(
        [*np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist(), len(sizes)]
    )


def iter_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield small batches of whole texts, in order. The input must not contain nulls."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for start, end in cuts(
            pc.binary_length(chunk).to_numpy() + ROW_BYTES, SLICE_BYTES
        ):
            yield chunk[start:end]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per consecutive group of ``values``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def unlisted(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into its values and list sizes; the inverse of ``to_list_array``."""
    return (
        pc.list_flatten(list_array).to_numpy(),
        pc.list_value_length(list_array).to_numpy(),
    )


def sum_by_group(values: np.ndarray, sizes: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each consecutive group of ``values``."""
    totals = np.zeros(len(sizes), dtype)
    totals[sizes > 0] = np.add.reduceat(
        values, (np.cumsum(sizes) - sizes)[sizes > 0], dtype=dtype
    )
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def to_lowercase_bytes(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """ASCII-lowercase each text, add the prefix and suffix, and return UTF-8 bytes and sizes."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    delimited = pc.binary_join_element_wise(prefix, lowercased, suffix, b"")
    sizes = pc.binary_length(delimited).to_numpy().astype(np.int64)
    return np.frombuffer(delimited.buffers()[2], np.uint8, sizes.sum()), sizes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word and the word count of each text."""
    data, sizes = to_lowercase_bytes(texts, b" ", b" ")
    is_whitespace = (data == SPACE) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = sliding_uint64(data)

    def hash_block(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
        block_hash = mix64(blocks[positions] << excess_bits)
        return mix64(block_hash + bytes_left.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_block(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    idx = np.repeat(long_idx, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    np.add.at(hashes, idx, hash_block(starts[idx] + offsets, lengths[idx] - offsets))
    return hashes, np.diff(np.searchsorted(starts, np.cumsum(sizes)), prepend=0)


def casefold_code_points(
    texts: pa.Array, is_allowed: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Case-fold the texts and return their concatenated code points and per-text sizes.

    Each run of characters that fail ``is_allowed`` collapses to one space, and every text starts
    and ends with a space. A text with no allowed characters becomes a single space.
    """
    casefolded = [f" {text.casefold()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, casefolded), np.int64, len(casefolded))
    starts = np.cumsum(sizes) - sizes
    alphabet = np.arange(int(code_points.max()) + 1, dtype="<u4")
    code_points = np.where(is_allowed(alphabet.view("<U1")), alphabet, SPACE).take(
        code_points
    )
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    cumulative_dropped = np.searchsorted(np.flatnonzero(~keep_mask), starts + sizes)
    return code_points[keep_mask], sizes - np.diff(cumulative_dropped, prepend=0)
