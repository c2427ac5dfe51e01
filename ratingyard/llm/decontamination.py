"""Detect and drop documents that contain an exact or fuzzy match of a benchmark passage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    inline,
    length,
    size,
    sort_array,
    udf,
)

from ratingyard.llm.arrays import iter_slices
from ratingyard.llm.columns import unique_column_name, sanitize_text
from ratingyard.llm.passage_search import (
    MatchRules,
    PassageIndex,
    build_index,
    normalize_texts,
    search,
)
from ratingyard.llm.side_tables import with_side_table_matches
from ratingyard.llm.tables import load_corpus_table
from ratingyard.sources.workspace import stash

# An index uses 70 to 110 bytes per character.
INDEX_CHARS = 1_000_000
# Split long items into chunks of about this length, so that items of any size can be indexed.
CHUNK_CHARS = 4_096
MATCHES_TYPE = "array<struct<item_id:bigint,item_start:bigint,edits:bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    index_chars: int = INDEX_CHARS,
    name: str = "matches",
) -> DataFrame:
    """Add a column ``name`` listing the ``benchmark`` passages found anywhere in ``text``.

    Matching ignores case, punctuation and spacing. Each match has the ``item_id``, the passage's
    ``item_start`` offset in the normalized item, and its minimum edit distance, ``edits``. Matches
    are deduplicated and sorted. Null and empty texts on either side never match. A copy of a whole
    item within that item's edit budget is always detected, either as a passage match or as a match
    at ``item_start`` 0.

    The benchmark is broadcast as indexes of about ``index_chars`` characters. A single index avoids
    shuffling the documents. Multiple indexes need one scan each, and the matches are joined back.
    """

    def build_matches_column(chunks: pa.Table) -> Column:
        index_bc = docs.sparkSession.sparkContext.broadcast(
            tuple(build_index(chunks, rules))
        )

        @arrow_udf(MATCHES_TYPE)
        def find_matches(texts: pa.Array) -> pa.Array:
            index = PassageIndex(*index_bc.value)
            return pa.concat_arrays(
                [search(batch, index, rules) for batch in iter_slices(texts)]
            )

        return find_matches(sanitize_text())

    chunks_df = stash(_pieces(benchmark, rules))
    matches_df = with_side_table_matches(
        docs,
        name,
        sanitize_text(),
        chunks_df,
        length("text"),
        index_chars,
        build_matches_column,
    )
    return matches_df.withColumn(name, sort_array(array_distinct(name)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input columns."""
    name = unique_column_name(docs, "matches")
    return (
        find_contamination(docs, benchmark, rules, name=name)
        .filter(size(name) == 0)
        .drop(name)
    )


def _pieces(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Normalize the benchmark items and split them into chunks that overlap by one passage."""
    step = -(-CHUNK_CHARS // rules.stride) * rules.stride

    @udf("array<struct<start:bigint,text:string>>", useArrow=True)
    def chunk_text(text: str) -> list[tuple[int, str]]:
        code_points: np.ndarray = normalize_texts(pa.array([text]))[0]
        cleaned = code_points.tobytes().decode("utf-32-le").strip()
        if rules.is_aligned_whole(len(cleaned)):
            return [(0, cleaned)]
        starts = range(0, max(len(cleaned) - rules.passage_chars, 1), step)
        chunks = [
            (start, cleaned[start : start + step + rules.passage_chars])
            for start in starts
        ]
        return chunks if len(cleaned) >= rules.min_chars else []

    return benchmark.select(
        col("item_id").cast("bigint"), inline(chunk_text(sanitize_text()))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and the matched passage and item counts for each document."""
    docs, benchmark = (
        load_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    matches = col("matches")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (size(matches) > 0).alias("contaminated"),
        size(matches).cast("bigint").alias("n_passages"),
        size(array_distinct(matches["item_id"])).cast("bigint").alias("n_items"),
    )
