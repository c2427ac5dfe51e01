"""Baseline rating model: global mean plus an item bias and a reviewer bias."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ratingyard.operators.joins import SkewedRows
from ratingyard.sources.workspace import IterationCheckpoint


class RatingBiases(NamedTuple):
    """Global mean (``None`` without ratings) and item and reviewer biases in ``offset`` columns."""

    mean: float | None
    items: DataFrame
    people: DataFrame


def fit_biases(
    totals: DataFrame, n_iterations: int = 10, damping: float = 5.0
) -> RatingBiases:
    """Fit item and reviewer biases by alternately fitting each to the other's residuals.

    ``totals`` is a materialized table of ``n_ratings`` and ``rating_sum`` by ``reviewer`` and ``item``.
    ``damping`` acts as that many average ratings, shrinking biases with few ratings towards zero.
    """
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("n_ratings")).first()[0]
    residual = col("rating_sum") - col("n_ratings") * (lit(global_mean) + col("offset"))
    bias = (F.sum(residual) / (F.sum("n_ratings") + damping)).alias("offset")
    zero_bias_totals = totals.withColumn("offset", lit(0.0))
    item_biases = IterationCheckpoint(
        zero_bias_totals.groupBy("item").agg(bias), count("*")
    )
    with SkewedRows(totals, ["item"]) as by_item, SkewedRows(
        totals, ["reviewer"]
    ) as by_reviewer:
        reviewer_biases = by_item.join(item_biases.rows).groupBy("reviewer").agg(bias)
        for _ in range(n_iterations - 1):
            item_biases.advance(
                by_reviewer.join(reviewer_biases).groupBy("item").agg(bias)
            )
            reviewer_biases = (
                by_item.join(item_biases.rows).groupBy("reviewer").agg(bias)
            )
    return RatingBiases(global_mean, item_biases.rows, reviewer_biases)
