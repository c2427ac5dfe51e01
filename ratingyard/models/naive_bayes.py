"""A text classifier that trains in one aggregation and scores without a shuffle.

The model is naive Bayes with feature hashing. MLlib smooths every label towards a uniform word
distribution, which biases long texts towards the majority class. This implementation smooths
towards the corpus word distribution, so a word contributes only to the extent that its frequency
in a label differs from its overall frequency.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from ratingyard.functions.text import words
from ratingyard.operators.ordered import add_global_row_index
from ratingyard.sources.stored import write_table
from ratingyard.sources.workspace import stash

WORD_BUCKETS = 2**18
# Maximum number of weights per broadcast. Labels are scored in batches to stay within it.
BROADCAST_WEIGHTS = 2**23
# The best label so far, its log score, the target label's log score and the log-sum-exp of all.
_PREDICTION_TYPE = "struct<label:string,best:double,wanted:double,total:double>"


def _word_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(WORD_BUCKETS))


def _distinct_words() -> Column:
    return array_distinct(words(coalesce("text", lit(""))))


def train_classifier(examples: DataFrame, model_dir: str) -> None:
    """Save the document frequencies of the words in ``text``, summed by ``label`` and hash bucket.

    The null bucket holds the number of examples for each label.
    """
    word = col("word")
    counts = (
        examples.select(
            "label", explode(array_append(_distinct_words(), "")).alias("word")
        )
        .groupBy("label", when(word != "", _word_bucket(word)).alias("bucket"))
        .agg(count("*").alias("n"))
    )
    write_table(counts.withColumn("label", col("label").cast("string")), model_dir)


class TextClassifier:
    """A loaded naive Bayes model. Supports any number of labels, including zero."""

    def __init__(self, spark: SparkSession, model_dir: str):
        counts = spark.read.schema("label string, bucket int, n bigint").parquet(
            model_dir
        )
        is_example_count = col("bucket").isNull()
        self._counts = counts.filter(~is_example_count)
        self._labels, self._n_labels = add_global_row_index(
            counts.filter(is_example_count), [desc("n"), "label"], "no"
        )
        bucket_counts = (
            self._counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        # Only observed buckets have weights. The rest map to the last index, whose weight is 0.
        self._places = np.full(WORD_BUCKETS, len(bucket_counts), np.int32)
        self._places[bucket_counts["bucket"].to_numpy()] = np.arange(len(bucket_counts))
        self._shares = np.append(
            bucket_counts["n"].to_numpy() / max(bucket_counts["n"].to_numpy().sum(), 1),
            0,
        )

    def commonest_label(self) -> str | None:
        """Return the most frequent training label, or None if there were no examples."""
        return next(
            (row.label for row in self._labels.filter("no = 0").collect()), None
        )

    def with_label(self, rows: DataFrame, name: str) -> DataFrame:
        """Replace ``text`` with the predicted label, or null if the model is empty."""
        return (
            self._judged(rows, None)
            .withColumn(name, col("_verdict.label"))
            .drop("_verdict")
        )

    def with_probability(self, rows: DataFrame, label: str, name: str) -> DataFrame:
        """Replace ``text`` with the probability of ``label``, or 0.5 if the model is empty."""
        probability = exp(col("_verdict.wanted") - col("_verdict.total"))
        scored = self._judged(rows, label)
        return scored.withColumn(
            name, probability if self._n_labels else lit(0.5)
        ).drop("_verdict")

    def _judged(self, rows: DataFrame, target_label: str | None) -> DataFrame:
        """Replace ``text`` with a ``_verdict`` prediction struct, updated once per label batch."""
        buckets = transform(_distinct_words(), _word_bucket)
        initial_prediction = struct(lit(None), *[lit(-np.inf)] * 3).cast(
            _PREDICTION_TYPE
        )
        rows = rows.withColumns(
            {"_buckets": buckets, "_verdict": initial_prediction}
        ).drop("text")
        batch_size = BROADCAST_WEIGHTS // len(self._shares)
        for start in range(0, self._n_labels, batch_size):
            label_batch = self._labels.filter(
                col("no").between(start, start + batch_size - 1)
            )
            rows = stash(rows) if start else rows
            rows = rows.withColumn(
                "_verdict", self._improved_verdict(label_batch, target_label)
            )
        return rows.drop("_buckets")

    def _weights(self, label_batch: DataFrame, labels: pa.Array) -> np.ndarray:
        counts = self._counts.join(
            label_batch.select("label"), "label", "left_semi"
        ).toArrow()
        observed = np.zeros((len(labels), len(self._shares)))
        label_indices = pc.index_in(counts["label"], labels).to_numpy()
        observed[label_indices, self._places[counts["bucket"].to_numpy()]] = counts[
            "n"
        ].to_numpy()
        expected = np.outer(observed.sum(axis=1), self._shares)
        return np.log((observed + 1) / (expected + 1)).astype(np.float32)

    def _improved_verdict(
        self, label_batch: DataFrame, target_label: str | None
    ) -> Column:
        label_counts = label_batch.toArrow().sort_by("no")
        labels = label_counts["label"].combine_chunks()
        params = (
            labels,
            np.log(label_counts["n"].to_numpy()),
            self._places,
            self._weights(label_batch, labels),
        )
        broadcast_params = label_batch.sparkSession.sparkContext.broadcast(params)

        @arrow_udf(_PREDICTION_TYPE)
        def update_predictions(docs: pa.Array, predictions: pa.Array) -> pa.Array:
            label_names, log_priors, bucket_to_feature, weights = broadcast_params.value
            feature_indices = bucket_to_feature[docs.flatten().to_numpy()]
            doc_indices = np.repeat(
                np.arange(len(docs)), docs.value_lengths().to_numpy()
            )
            best, target, total = (
                predictions.field(n).to_numpy() for n in ("best", "wanted", "total")
            )
            best_indices = np.full(len(docs), -1)
            for index, name in enumerate(label_names.to_pylist()):
                scores = (
                    np.bincount(doc_indices, weights[index, feature_indices], len(docs))
                    + log_priors[index]
                )
                best_indices[scores > best] = index
                best = np.maximum(best, scores)
                total = np.logaddexp(total, scores)
                target = scores if name == target_label else target
            new_label = label_names.take(pa.array(best_indices, mask=best_indices < 0))
            label = pc.coalesce(new_label, predictions.field("label"))
            return pa.StructArray.from_arrays(
                [label, best, target, total], fields=list(predictions.type)
            )

        return update_predictions("_buckets", "_verdict")
