"""Build a word shingle set for each distinct text, keeping only what a similarity join needs.

Ordering shingles by frequency requires a corpus-wide count, and shuffling one row per shingle would
move several times the corpus size. Instead, texts are hash-partitioned into bounded chunks, and each
chunk sends packed arrays of its distinct shingles to the buckets that count them. Buckets return one
byte per shingle. Shingles are 64-bit hashes, but buckets key on only 32 of those bits. Collisions
can only inflate a count, which costs time but never loses a match.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ratingyard.llm import arrays
from ratingyard.llm.prefixes import SimilarityConfig, prefix_signatures
from ratingyard.session import get_max_partition_bytes, get_shuffle_partitions

SETS_SCHEMA = (
    "text_id binary, size bigint, n_unique bigint, n_leading bigint, shared array<bigint>, "
    "signatures array<bigint>"
)
# A chunk's arrays take about ten times the memory of its text.
CHUNKS_PER_SCAN_PARTITION = 3
HALF_BITS = np.uint64(32)


def build_shingle_sets(
    texts: DataFrame, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per distinct ``text_id``. ``n_bytes`` is the total size of the ``text`` column.

    Each row has the set's ``size`` and the number of shingles unique to that text. Unless those
    alone rule out any match, it also has the ``shared`` shingles and the prefix ``signatures``.
    """
    spark = texts.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    chunk_bytes = get_max_partition_bytes(spark) / CHUNKS_PER_SCAN_PARTITION
    n_chunks = max(math.ceil(n_bytes / chunk_bytes), n_partitions)
    chunks = (
        texts.select("text_id", "text")
        .mapInArrow(_deduplicate_within_partition, "text_id binary, text string")
        .withColumn("chunk", pmod(xxhash64("text_id"), lit(n_chunks)))
        .repartition(n_partitions, "chunk")
        .dropDuplicates(["chunk", "text_id"])
        .groupBy("chunk")
    )
    requests = chunks.applyInArrow(
        lambda chunk: _build_frequency_requests(
            chunk, similarity.shingle_words, n_chunks
        ),
        "chunk bigint, bucket bigint, keys array<int>, counts array<int>",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, "chunk bigint, bucket bigint, levels array<tinyint>"
    )
    return chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
        lambda chunk, chunk_responses: _build_set_records(
            chunk, chunk_responses, similarity
        ),
        SETS_SCHEMA,
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by ``text_id`` before the shuffle, so heavy duplication cannot skew a chunk."""
    first_seen: dict[bytes, tuple[int, int]] = {}
    for batch_index, batch in enumerate(batches):
        ids = enumerate(batch["text_id"].to_pylist())
        is_new = [
            first_seen.setdefault(key, (batch_index, row)) == (batch_index, row)
            for row, key in ids
        ]
        yield batch.filter(pa.array(is_new, pa.bool_()))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and set size. A text under ``width`` words is one shingle."""
    words, n_words = arrays.hash_words(texts)
    starts = np.cumsum(n_words + width) - n_words - width
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[arrays.concat_ranges(starts, n_words)] = words
    windows = padded
    for offset in range(1, width):
        windows = windows[:-1] * arrays.GOLDEN_GAMMA + padded[offset:]
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = arrays.mix64(windows[arrays.concat_ranges(starts, n_windows)])

    ends = np.cumsum(n_windows)
    for text_shingles in np.split(shingles, ends[:-1]):
        text_shingles.sort()
    text_indices = arrays.group_indices(n_windows)
    duplicates = np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (text_indices[1:] == text_indices[:-1])
    )
    return np.delete(shingles, duplicates), n_windows - np.bincount(
        text_indices[duplicates], None, len(texts)
    )


def _hash_chunk_shingles(chunk: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, sizes = zip(
        *(_hash_shingles(texts, width) for texts in arrays.iter_slices(chunk["text"]))
    )
    return np.concatenate(shingles), np.concatenate(sizes)


def _build_frequency_requests(chunk: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Pack the chunk's sorted distinct shingles and their counts into one row per bucket."""
    distinct, counts = arrays.run_length_encode(
        np.sort(_hash_chunk_shingles(chunk, width)[0])
    )
    buckets, sizes = arrays.run_length_encode(
        (distinct >> HALF_BITS) * np.uint64(n_buckets) >> HALF_BITS
    )
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "keys": arrays.to_list_array(distinct.astype(np.int32), sizes),
            "counts": arrays.to_list_array(counts.astype(np.int32), sizes),
        }
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Return ceil(log2(document frequency)) for each requested shingle; 0 if unique to one text."""
    (keys, sizes), (counts, _) = (
        arrays.unlisted(questions[name]) for name in ("keys", "counts")
    )
    codes, _ = pd.factorize(keys)
    levels = np.ceil(np.log2(np.bincount(codes, counts))).astype(np.int8)
    responses = arrays.to_list_array(levels[codes], sizes)
    return questions.select(["chunk", "bucket"]).append_column("levels", responses)


def _build_set_records(
    chunk: pa.Table, responses: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    shingles, sizes = _hash_chunk_shingles(chunk, similarity.shingle_words)
    levels, _ = arrays.unlisted(responses.sort_by("bucket")["levels"])
    indexer = pd.Index(
        arrays.run_length_encode(np.sort(shingles))[0][levels > 0]
    ).get_indexer(shingles)
    shared_positions = np.flatnonzero(indexer >= 0)
    shared = shingles[shared_positions]
    levels = levels[levels > 0][indexer[shared_positions]]
    ends = np.searchsorted(shared_positions, np.cumsum(sizes))
    n_shared = np.diff(ends, prepend=0)

    is_candidate = (n_shared >= similarity.least_overlap(sizes)) & (sizes > 0)
    signatures = [np.empty(0, np.uint64)] * len(sizes)
    n_leading = np.zeros_like(sizes)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(ends[row] - n_shared[row], ends[row])
        prefix = prefix_signatures(
            shared[row_slice], levels[row_slice], int(sizes[row]), similarity
        )
        signatures[row], n_leading[row] = prefix
    candidate_shingles = shared[np.repeat(is_candidate, n_shared)]
    return pa.table(
        {
            "text_id": chunk["text_id"],
            "size": sizes,
            "n_unique": sizes - n_shared,
            "n_leading": n_leading,
            "shared": arrays.to_list_array(
                candidate_shingles.view(np.int64), n_shared * is_candidate
            ),
            "signatures": arrays.to_list_array(
                np.concatenate(signatures).view(np.int64),
                [len(sigs) for sigs in signatures],
            ),
        }
    )
