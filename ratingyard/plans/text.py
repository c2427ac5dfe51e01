"""Word counts, keyword extraction and a full-text inverted index for reviews."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    ln,
    sequence,
    size,
    sort_array,
)

from ratingyard.functions.numbers import integer_divide
from ratingyard.functions.text import tokenize_on_whitespace, words
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ordered import running_sum, add_window_columns
from ratingyard.operators.rows import (
    filter_not_null,
    repartition_small_input,
    top_per_group,
    deduplicate_reviews,
)
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path, stash

_WORDS_SQL = r"unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')))"


def count_words(reviews: DataFrame) -> DataFrame:
    """Count the occurrences of each lowercased, whitespace-delimited word."""
    return (
        reviews.select(explode(tokenize_on_whitespace("text")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"))
    )


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts across all review texts."""
    return count_words(repartition_small_input(load_table(spark, data_dir, "reviews")))


WORD_COUNTS_SQL = r"""
    SELECT word, count(*) AS n_occurrences
    FROM (SELECT unnest(regexp_extract_all(lower(text), '[^ \t\n\v\f\r]+')) AS word FROM reviews)
    GROUP BY word
"""


def find_keywords(
    reviews: DataFrame, n_words: int = 20, min_reviews: int = 5
) -> DataFrame:
    """Return the most distinctive words per category, scored by review count times log lift.

    An empty-string sentinel is added to every review's tokens, so the same aggregation also yields
    the review count per category.
    """
    texts = deduplicate_reviews(
        filter_not_null(reviews, "category", "text"), "category", "text"
    )
    distinct_words = array_append(array_distinct(words("text")), "")
    counts = stash(
        texts.select("category", explode(distinct_words).alias("word"))
        .groupBy("category", "word")
        .agg(count("*").alias("n_reviews"))
    )
    is_sentinel = col("word") == ""
    n_reviews = col("n_reviews")
    category_sizes = counts.filter(is_sentinel).select(
        "category", n_reviews.alias("n_in_category")
    )
    n_overall = category_sizes.select(F.sum("n_in_category")).scalar()
    doc_freqs = counts.groupBy("word").agg(F.sum(n_reviews).alias("n_with_word"))

    candidates = counts.filter(~is_sentinel & (n_reviews >= min_reviews)).join(
        doc_freqs, "word"
    )
    # Decimal products are exact and cannot overflow here, so a lift of exactly 1 never passes.
    observed = n_reviews.cast("decimal(19,0)") * n_overall
    expected = col("n_in_category").cast("decimal(19,0)") * col("n_with_word")
    lift = (n_reviews / col("n_in_category")) / (col("n_with_word") / n_overall)
    scored = (
        lookup_join(candidates, category_sizes, ["category"])
        .filter(observed > expected)
        .withColumn("score", n_reviews * ln(lift))
    )
    top_words = top_per_group(
        scored, ["category"], [desc("score"), "word"], n_words, "word_rank"
    )
    return top_words.select("category", "word_rank", "word", "n_reviews", "score")


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive words in each category's reviews."""
    return find_keywords(load_table(spark, data_dir, "reviews"))


CATEGORY_KEYWORDS_SQL = f"""
    WITH texts AS (
        SELECT *, count(*) OVER () AS n_overall,
               count(*) OVER (PARTITION BY category) AS n_in_category
        FROM (SELECT DISTINCT review_id, category, text FROM reviews)
        WHERE category IS NOT NULL AND text IS NOT NULL
    ),
    counts AS (
        SELECT *, count(*) AS n_reviews, sum(count(*)) OVER (PARTITION BY word) AS n_with_word
        FROM (SELECT category, n_overall, n_in_category, {_WORDS_SQL} AS word FROM texts)
        GROUP BY category, n_overall, n_in_category, word
    ),
    scored AS (
        SELECT *, n_reviews * ln((n_reviews / n_in_category) / (n_with_word / n_overall)) AS score
        FROM counts WHERE n_reviews >= 5 AND n_reviews * n_overall > n_in_category * n_with_word
    )
    SELECT category,
           CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS INTEGER)
               AS word_rank,
           word, n_reviews, score
    FROM scored QUALIFY word_rank <= 20
"""


def _build_segment_postings(reviews: DataFrame) -> DataFrame:
    """Build a posting list of ascending review ``ids`` for each ``word`` and ``segment``.

    A segment is one Arrow batch of reviews sorted by id, identified by its first id, so its size
    does not depend on id density. Grouping in Arrow is faster than ``collect_list``, which falls
    back to sort-based aggregation after a few groups and sorts every occurrence of every word.
    """

    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens in (batch.columns for batch in batches):
            pairs = {
                "word": pc.list_flatten(tokens),
                "id": ids.take(pc.list_parent_indices(tokens)),
            }
            postings = (
                pa.table(pairs)
                .group_by("word", use_threads=False)
                .aggregate([("id", "list")])
            )
            postings = postings.rename_columns(["word", "ids"])
            yield from postings.append_column(
                "segment", pa.repeat(ids[0], len(postings))
            ).to_batches()

    return (
        deduplicate_reviews(filter_not_null(reviews, "text"), "text")
        .orderBy("review_id")
        .select("review_id", array_distinct(words("text")).alias("words"))
        .mapInArrow(invert_batches, "word string, ids array<bigint>, segment bigint")
    )


def build_index(reviews: DataFrame, block_size: int = 1_000) -> DataFrame:
    """Build an inverted index from words to ascending review ids, in blocks of ``block_size``.

    Ids are first grouped by segment. This bounds the size of every posting list, even for a word
    in all reviews, and shuffles ids as arrays instead of one row each. For the few words that span
    multiple blocks, a running sum of the list lengths determines the block boundaries.
    """
    postings = stash(_build_segment_postings(reviews).withColumn("length", size("ids")))
    lengths = postings.drop("ids")
    length = col("length")
    doc_freqs = lengths.groupBy("word").agg(F.sum(length).alias("n_reviews"))
    end_offsets = add_window_columns(
        lookup_join(
            lengths, stash(doc_freqs.filter(col("n_reviews") > block_size)), ["word"]
        ),
        ["word"],
        ["segment"],
        running={"end": running_sum(length)},
        like=lengths,
    )

    end = coalesce("end", length)
    block_no = col("block_no")
    start = end - length
    blocks = sequence(
        integer_divide(start, block_size), integer_divide(end - 1, block_size)
    )
    slice_offset = greatest(block_no * block_size - start, lit(0))
    slice_length = (block_no + 1) * block_size - start - slice_offset
    block_slice = F.slice(
        "ids", (slice_offset + 1).cast("int"), slice_length.cast("int")
    )
    return (
        postings.join(end_offsets.drop("length"), ["word", "segment"], "left")
        .withColumn("block_no", explode(blocks))
        .withColumn("piece", block_slice)
        .groupBy("word", "block_no", "n_reviews")
        .agg(flatten(sort_array(collect_list("piece"))).alias("review_ids"))
        .withColumn("n_reviews", coalesce("n_reviews", size("review_ids")))
        .select("word", block_no.cast("int"), "review_ids", "n_reviews")
    )


def search_index(index: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the ``review_id`` of each review containing all ``terms``, which must be lowercase."""
    return (
        index.filter(col("word").isin(list(terms)))
        .select(explode("review_ids").alias("review_id"))
        .groupBy("review_id")
        .agg(count("*").alias("n_terms"))
        .filter(col("n_terms") == len(set(terms)))
        .select("review_id")
    )


def review_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the inverted index from each word to the reviews that contain it."""
    index = build_index(load_table(spark, data_dir, "reviews"))
    return write_table(index, new_temp_path(spark, "index"))


INVERTED_INDEX_SQL = f"""
    SELECT word, block_no, list(review_id ORDER BY review_id) AS review_ids, n_reviews
    FROM (
        SELECT *, count(*) OVER (PARTITION BY word) AS n_reviews,
               CAST((row_number() OVER (PARTITION BY word ORDER BY review_id) - 1) // 1000
                    AS INTEGER) AS block_no
        FROM (SELECT DISTINCT review_id, {_WORDS_SQL} AS word FROM reviews)
    )
    GROUP BY word, block_no, n_reviews
"""
