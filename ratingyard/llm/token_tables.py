"""Count tokens across a corpus and sum per-token lookup values for each text.

Each token is a 64-bit key. The lookup table grows with the corpus, so only a bounded number of its
most frequent rows is broadcast. Unmatched tokens are joined to the remaining rows. These tokens
are rare, so the join has no hot keys.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, floor, lit, log2, struct

from ratingyard.llm import arrays
from ratingyard.sources.workspace import stash

BROADCAST_ROWS = 2**20
# A task merges its buffered counts above twice this many rows, and flushes if more than this remain.
PARTIAL_AGG_ROWS = 2**19

# Maps a batch of texts to their flattened token keys, in order, and the token count of each text.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_tokens(texts: DataFrame, tokenize: Tokenizer) -> DataFrame:
    """Count each token ``key`` in all texts (``n_all``) and in ``is_training`` texts (``n_train``)."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_key = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = by_key.aggregate([("n_all", "sum"), ("n_train", "sum")])
        return sums.rename_columns(tables[0].column_names)

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for is_training in (True, False):
            subset = batch["text"].filter(pc.equal(batch["is_training"], is_training))
            for text_slice in arrays.iter_slices(subset):
                keys, counts = arrays.run_length_encode(
                    np.sort(tokenize(text_slice)[0])
                )
                yield pa.table(
                    {"key": keys, "n_all": counts, "n_train": counts * is_training}
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for counts in (counts for batch in batches for counts in count_batch(batch)):
            if sum(map(len, buffer)) > 2 * PARTIAL_AGG_ROWS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > PARTIAL_AGG_ROWS:
                    yield from buffer.pop().to_batches()
            buffer.append(counts)
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = texts.select("text", "is_training").mapInArrow(
        count_partition, "key bigint, n_all bigint, n_train bigint"
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("n_all", "n_train"))
    )


class TokenTable:
    """Token lookup table built from ``count_tokens`` output with a ``value`` for each key."""

    def __init__(
        self, rows: DataFrame, tokenize: Tokenizer, broadcast_rows: int = BROADCAST_ROWS
    ):
        is_known = (col("n_train") > 0).alias("is_known")
        level = floor(2 * log2("n_all")).alias("level")
        lookup = stash(rows.select("key", "value", is_known, level))
        level_counts = sorted(lookup.groupBy("level").count().collect(), reverse=True)
        running_totals = accumulate(count for _, count in level_counts)
        overflow_levels = (
            level
            for (level, _), size in zip(level_counts, running_totals)
            if size > broadcast_rows
        )
        is_frequent = col("level") > next(overflow_levels, -1)
        frequent = lookup.where(is_frequent).drop("level").toArrow()
        keys, values, known = (column.to_numpy() for column in frequent.columns)
        self._frequent = rows.sparkSession.sparkContext.broadcast(
            (pd.Index(keys), values, known)
        )
        self._rare = lookup.where(~is_frequent)
        self._tokenize = tokenize

    def begin_sums(self, text: Column) -> Column:
        """Compute partial sums for ``text`` using the broadcast table of frequent tokens.

        Return a struct with the total ``n_tokens``, the ``sum`` and ``n_known`` of the frequent
        tokens, and the unmatched keys in ``rest``.
        """
        frequent = self._frequent
        tokenize = self._tokenize

        def sum_frequent(texts: pa.Array) -> pa.StructArray:
            index, values, known = frequent.value
            keys, sizes = tokenize(texts)
            indexer = index.get_indexer(keys)
            unmatched_positions = np.flatnonzero(indexer < 0)
            n_unmatched = np.diff(
                np.searchsorted(unmatched_positions, np.cumsum(sizes)), prepend=0
            )
            indexer = indexer[indexer >= 0]
            n_matched = sizes - n_unmatched
            fields = {
                "n_tokens": sizes,
                "sum": arrays.sum_by_group(values.take(indexer), n_matched, np.float64),
                "n_known": arrays.sum_by_group(
                    known.take(indexer), n_matched, np.int64
                ),
                "rest": arrays.to_list_array(keys[unmatched_positions], n_unmatched),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        @arrow_udf(
            "struct<n_tokens:bigint,sum:double,n_known:bigint,rest:array<bigint>>"
        )
        def compute_partial_sums(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [sum_frequent(text_slice) for text_slice in arrays.iter_slices(texts)]
            )

        return compute_partial_sums(text)

    def finish_sums(self, partial_sums: DataFrame, struct_col: str) -> DataFrame:
        """Add the rare tokens' values to the ``begin_sums`` result in ``struct_col``, per ``row_no``."""
        rare_tokens = partial_sums.select(
            "row_no", explode(f"{struct_col}.rest").alias("key")
        )
        rare_tokens = rare_tokens.join(self._rare, "key")
        fields = ("n_tokens", "sum", "n_known")
        terms = partial_sums.select(
            "row_no", *(f"{struct_col}.{field}" for field in fields)
        ).union(
            rare_tokens.select("row_no", lit(0), "value", col("is_known").cast("int"))
        )
        sums = struct(*(F.sum(field).alias(field) for field in fields))
        return terms.groupBy("row_no").agg(sums.alias(struct_col))
