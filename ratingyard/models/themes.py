"""Topic modelling of reviews with latent Dirichlet allocation (LDA). A theme is an LDA topic.

Theme-word weights are stored in a table, so the vocabulary size is not limited. Reviews are hash
partitioned into blocks of bounded size, and each block is joined with only its own words' weights.
Training uses online variational Bayes (Hoffman, Blei and Bach, 2010) over disjoint minibatches, so
each review is used exactly once.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ratingyard.functions.text import words
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.rows import (
    repartition_small_input,
    top_per_group,
    deduplicate_reviews,
)
from ratingyard.session import get_shuffle_partitions
from ratingyard.sources.stored import write_tables
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import IterationCheckpoint, new_temp_path

# Document frequency bounds: rarer words are uninformative; more common ones occur in every theme.
MIN_DOC_FREQUENCY = 5
MAX_DOC_FRACTION = 0.1
N_TOP_WORDS = 10
N_STEPS = 8
# Target number of tokens per block. A task holds a few values per token and theme in memory.
BLOCK_WORDS = 2**19
# A smaller block does not justify a separate core.
MIN_BLOCK_WORDS = 2**16
INFERENCE_ITERATIONS = 25


def discover_themes(
    reviews: DataFrame,
    output_dir: str,
    n_themes: int = 12,
    max_share: float = MAX_DOC_FRACTION,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Fit LDA and write ``themes`` (top words per theme) and ``mixes`` (theme mixture per review).

    The vocabulary excludes rare words, very common words and English stop words. ``theme_mix`` is
    indexed by theme and sums to one, and ``theme`` is the review's dominant theme. Both are null
    for a review with no in-vocabulary words.
    """
    docs = _write_minibatches(reviews, seed)
    n_reviews, n_words = docs.agg(
        count("*"), coalesce(F.sum(size("words")), lit(0))
    ).first()
    hashes = (xxhash64(lit(seed), lit(theme), "word") for theme in range(n_themes))
    initial_weights = array(*(1 + 0.2 * word_hash / 2.0**63 for word_hash in hashes))
    weight_sums = array(*(F.sum(col("weights")[theme]) for theme in range(n_themes)))
    vocabulary = _build_vocabulary(docs, max_share * n_reviews)
    model = IterationCheckpoint(
        vocabulary.withColumn("weights", initial_weights), weight_sums
    )

    for step in range(N_STEPS):
        learning_rate = (step + 2) ** -0.5
        minibatch = docs.filter(col("step") == step)
        counts = _infer_by_block(
            minibatch,
            n_words / N_STEPS,
            model,
            _expected_counts,
            "word string, weights array<double>",
        )
        decayed = _scale_weights(
            model.rows, 1 - learning_rate, learning_rate / n_themes
        )
        combined = decayed.union(_scale_weights(counts, learning_rate * N_STEPS))
        model.advance(combined.groupBy("word").agg(weight_sums.alias("weights")))

    mixtures = _infer_by_block(
        docs,
        n_words,
        model,
        _theme_mixtures,
        "review_id bigint, theme_mix array<double>",
    )
    dominant_theme = (array_position("theme_mix", array_max("theme_mix")) - 1).cast(
        "int"
    )
    mixtures = mixtures.select("review_id", dominant_theme.alias("theme"), "theme_mix")
    themes, mixtures = write_tables(
        {"themes": _describe_themes(model.rows), "mixes": mixtures}, output_dir
    )
    return themes, mixtures


def _write_minibatches(reviews: DataFrame, seed: int) -> DataFrame:
    """Write each review's ``words`` partitioned by training ``step`` and read them back."""
    tokens = words(coalesce("text", lit(""))).alias("words")
    step = pmod(F.hash(lit(seed), "review_id"), lit(N_STEPS))
    docs = deduplicate_reviews(
        repartition_small_input(reviews.select("review_id", "text")), tokens
    )
    docs = docs.withColumn("step", step)
    path = new_temp_path(reviews.sparkSession, "words")
    docs.write.partitionBy("step").parquet(path)
    return reviews.sparkSession.read.schema(docs.schema).parquet(path)


def _build_vocabulary(docs: DataFrame, max_doc_frequency: float) -> DataFrame:
    return (
        docs.select(explode(array_distinct("words")).alias("word"))
        .filter(~col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .groupBy("word")
        .count()
        .filter(col("count").between(MIN_DOC_FREQUENCY, max_doc_frequency))
        .select("word")
    )


def _scale_weights(df: DataFrame, factor: float, offset: float = 0.0) -> DataFrame:
    return df.withColumn(
        "weights", transform("weights", lambda weight: factor * weight + offset)
    )


def _infer_by_block(
    docs: DataFrame,
    n_words: float,
    model: IterationCheckpoint,
    output_fn: Callable[["_Block"], pa.Table],
    schema: str,
) -> DataFrame:
    """Infer theme mixtures for ``docs`` and apply ``output_fn`` to each block.

    ``n_words`` is the approximate token count of ``docs``.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    parallelism = min(int(n_words // MIN_BLOCK_WORDS), n_cores)
    n_blocks = max(math.ceil(n_words / BLOCK_WORDS), parallelism, 1)
    n_partitions = min(n_blocks, get_shuffle_partitions(docs.sparkSession))
    block_id = pmod(xxhash64("review_id"), lit(n_blocks)).cast("int").alias("block")
    block_words = docs.select(block_id, explode("words").alias("word")).distinct()
    inputs = docs.select(block_id, "review_id", "words"), block_words.join(
        model.rows, "word"
    )
    reviews, weights = (
        df.repartitionById(n_partitions, "block").groupBy("block") for df in inputs
    )
    theme_totals = np.array(model.measured, np.float64)
    return reviews.cogroup(weights).applyInArrow(
        lambda block_reviews, word_weights: output_fn(
            _Block(block_reviews, word_weights, theme_totals)
        ),
        schema,
    )


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) with two recurrence steps followed by an asymptotic series."""
    return (values + 1.5 + 1 / (24 * (values + 1.5))) * np.exp(
        -1 / values - 1 / (values + 1)
    )


class _Block:
    """The variational E-step for one block of reviews.

    ``mixes`` holds each review's unnormalized theme mixture (gamma), and ``shares`` holds the theme
    responsibilities (phi) for each in-vocabulary token.
    """

    def __init__(
        self, reviews: pa.Table, word_weights: pa.Table, theme_totals: np.ndarray
    ):
        self.review_ids = reviews["review_id"]
        self.words = word_weights["word"]
        word_indices = pc.index_in(
            pc.list_flatten(reviews["words"]), self.words.combine_chunks()
        )
        self.uses = word_indices.drop_null().to_numpy()
        doc_indices = (
            pc.list_parent_indices(reviews["words"])
            .filter(word_indices.is_valid())
            .to_numpy()
        )
        self.rows, doc_offsets, doc_lengths = np.unique(
            doc_indices, return_index=True, return_counts=True
        )

        weights = (
            pc.list_flatten(word_weights["weights"])
            .to_numpy()
            .reshape(-1, len(theme_totals))
        )
        likelihoods = _exp_digamma(weights) / _exp_digamma(theme_totals)
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        likelihoods = likelihoods.T.astype(np.float32).take(self.uses, axis=1)
        self.mixes = np.ones((len(theme_totals), len(self.rows)), np.float32)
        for _ in range(INFERENCE_ITERATIONS):
            self.shares = (
                np.repeat(_exp_digamma(self.mixes), doc_lengths, axis=1) * likelihoods
            )
            self.shares /= self.shares.sum(axis=0) + np.finfo(np.float32).tiny
            self.mixes = 1 / len(theme_totals) + np.add.reduceat(
                self.shares, doc_offsets, axis=1
            )


def _expected_counts(block: _Block) -> pa.Table:
    counts = np.transpose(
        [np.bincount(block.uses, phi, len(block.words)) for phi in block.shares]
    )
    return pa.table(
        {"word": block.words, "weights": pa.array(list(counts), pa.list_(pa.float64()))}
    )


def _theme_mixtures(block: _Block) -> pa.Table:
    mixtures = block.mixes.astype(np.float64)
    mixture_by_row = dict(zip(block.rows, (mixtures / mixtures.sum(axis=0)).T))
    mixture_array = pa.array(
        map(mixture_by_row.get, range(len(block.review_ids))), pa.list_(pa.float64())
    )
    return pa.table({"review_id": block.review_ids, "theme_mix": mixture_array})


def _describe_themes(model: DataFrame) -> DataFrame:
    weights = model.select("word", posexplode("weights").alias("theme", "weight"))
    top_words = top_per_group(
        weights, ["theme"], [desc("weight"), "word"], N_TOP_WORDS, "rank"
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("theme").agg(sorted_words.alias("theme_words"))


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's theme mixture, its dominant theme and that theme's top words."""
    reviews = load_table(spark, data_dir, "reviews")
    themes, mixtures = discover_themes(reviews, new_temp_path(spark, "themes"))
    return lookup_join(mixtures, themes, ["theme"], "left").select(
        "review_id", "theme", "theme_words", "theme_mix"
    )
