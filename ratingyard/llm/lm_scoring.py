"""Text scoring with byte-level prediction by partial matching (PPM) and a word unigram baseline.

The model is pretrained. Its context trie is stored as one table per depth, with one row per edge:
a context, the next byte and their count. A context has at most 256 edges, so Spark can handle a
trie of any size without skewed groups. Escape probabilities use method C, and bytes that a longer
context could have predicted are excluded from shorter contexts (Moffat, 1990).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from ratingyard.llm import arrays
from ratingyard.llm.columns import in_fold, sanitize_text
from ratingyard.llm.tables import load_corpus_table
from ratingyard.llm.token_tables import BROADCAST_ROWS, TokenTable, count_tokens
from ratingyard.sources.workspace import stash

# This byte never occurs in UTF-8. It pads the initial contexts and is the end-of-text symbol.
BOUNDARY = b"\xff"
N_SYMBOLS = 256
# A context and its next byte must fit in a positive 64-bit key.
MAX_ORDER = 6
EOS_TOKEN = 0


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probabilities of its full ``text``.

    A-Z is lowercased first. Both models are trained on all rows where ``is_training`` is true,
    including duplicates; the rest are marked ``held_out``. ``score`` comes from the PPM model with
    contexts of up to ``order`` bytes, and ``bits_per_byte`` is its code length averaged over the
    bytes and the EOS token. ``base_score`` comes from a unigram model with add-one smoothing over
    ``n_tokens`` tokens (words plus EOS), of which ``n_known`` occur among the ``train_tokens``. A
    null text is treated as empty, so only EOS is scored. With no training rows, bytes are uniformly
    distributed and ``base_score`` is 0.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    texts = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        is_training.eqNullSafe(True).alias("is_training"),
    )
    word_counts = stash(count_tokens(texts, _tokenize_words))
    n_train = col("n_train")
    totals = word_counts.agg(coalesce(F.sum(n_train), lit(0)), count_if(n_train > 0))
    n_tokens, vocab_size = totals.first()
    unigrams = word_counts.withColumn(
        "value", log10((n_train + 1) / (n_tokens + vocab_size + 1))
    )
    baseline = TokenTable(unigrams, _tokenize_words, broadcast_rows)

    encode = partial(_encode_byte_ngrams, order=order)
    edge_probs = _with_probability(stash(count_tokens(texts, encode)), order)
    ppm = TokenTable(
        edge_probs.withColumn("value", log10("probability")), encode, broadcast_rows
    )

    partial_sums = stash(
        texts.select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            (~col("is_training")).alias("held_out"),
            baseline.begin_sums(col("text")).alias("base"),
            ppm.begin_sums(col("text")).alias("ppm"),
        )
    )
    return (
        partial_sums.select("row_no", "doc_id", "held_out")
        .join(baseline.finish_sums(partial_sums, "base"), "row_no")
        .join(ppm.finish_sums(partial_sums, "ppm"), "row_no")
        .select(
            "doc_id",
            "held_out",
            "base.n_tokens",
            "base.n_known",
            lit(n_tokens).cast("bigint").alias("train_tokens"),
            col("base.sum").alias("base_score"),
            col("ppm.sum").alias("score"),
            (col("ppm.sum") / log10(lit(0.5)) / col("ppm.n_tokens")).alias(
                "bits_per_byte"
            ),
        )
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, n_words = arrays.hash_words(texts)
    return np.insert(hashes.view(np.int64), np.cumsum(n_words), EOS_TOKEN), n_words + 1


def _encode_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte or EOS symbol with its full context into a little-endian integer key."""
    data, sizes = arrays.to_lowercase_bytes(texts, BOUNDARY * order, BOUNDARY)
    keys = arrays.sliding_uint64(data) & np.uint64(N_SYMBOLS ** (order + 1) - 1)
    out_of_bounds = arrays.concat_ranges(
        np.cumsum(sizes) - order, np.full(len(sizes), order)
    )
    return np.delete(keys, out_of_bounds).view(np.int64), sizes - order


def _with_probability(edges: DataFrame, depth: int) -> DataFrame:
    """Add each edge's ``probability`` and its context's ``mass`` (total counts plus escapes).

    An edge not seen in training backs off to the context one byte shorter. Bytes seen in the longer
    context are excluded, and the shorter context is renormalized over the remaining mass.
    """
    suffix = shiftright("key", 8)
    if depth:
        lower_order = edges.groupBy(suffix.alias("key")).agg(
            F.sum("n_train").alias("n_train")
        )
        lower_order = _with_probability(lower_order, depth - 1).select(
            col("key").alias("suffix"),
            struct("n_train", "mass", "probability").alias("shorter"),
        )
        with_backoff = edges.withColumn("suffix", suffix).join(lower_order, "suffix")
    else:
        uniform = {"n_train": 1, "mass": N_SYMBOLS, "probability": 1 / N_SYMBOLS}
        fields = (lit(value).alias(name) for name, value in uniform.items())
        with_backoff = edges.withColumn("shorter", struct(*fields))

    context_window = Window.partitionBy("context")
    count = col("n_train")
    backoff_mass = col("shorter.mass")
    n_escapes = count_if(count > 0).over(context_window)
    mass = F.sum(count).over(context_window) + n_escapes
    excluded = F.sum(when(count > 0, col("shorter.n_train"))).over(context_window)
    backoff_weight = when(
        mass > 0, n_escapes / mass * backoff_mass / (backoff_mass - excluded)
    )
    backoff_prob = backoff_weight.otherwise(1.0) * col("shorter.probability")
    return with_backoff.withColumn("context", col("key") % N_SYMBOLS**depth).select(
        *edges.columns,
        mass.alias("mass"),
        when(count > 0, count / mass).otherwise(backoff_prob).alias("probability"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, with one of seven folds ``held_out`` from training."""
    return score_texts(load_corpus_table(spark, data_dir, "documents"), ~in_fold(7, 2))
