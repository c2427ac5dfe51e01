"""Mean ratings, computed directly or from additive partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from ratingyard.functions.ratings import has_valid_rating
from ratingyard.operators.rows import filter_not_null, deduplicate_reviews


def get_rated_reviews(
    reviews: DataFrame,
    required: Sequence[str] = (),
    optional: Sequence[Column | str] = (),
) -> DataFrame:
    """Return deduplicated reviews with a valid rating and no nulls in the ``required`` columns."""
    valid_reviews = filter_not_null(reviews.filter(has_valid_rating()), *required)
    return deduplicate_reviews(valid_reviews, "rating", *required, *optional)


def compute_mean_rating(
    df: DataFrame, keys: Sequence[Column | str], rating_col: str = "rating"
) -> DataFrame:
    """Compute ``avg_rating`` and ``n_ratings`` per key for a batch or streaming DataFrame.

    Null ratings are ignored, and a key with no ratings is kept with a null mean. Each task shuffles
    one partial sum per key, so key skew adds no cost.
    """
    return df.groupBy(*keys).agg(
        avg(rating_col).alias("avg_rating"), count(rating_col).alias("n_ratings")
    )


def compute_rating_totals(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per key. Unlike means, these are additive."""
    return df.groupBy(*keys).agg(
        count("rating").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def mean_from_totals() -> Column:
    """Return ``avg_rating`` computed from rating totals, or null if there are no ratings."""
    return try_divide(col("rating_sum").cast("double"), "n_ratings").alias("avg_rating")


def sum_totals_exprs() -> list[Column]:
    """Return aggregate expressions that roll rating totals up to a coarser grain."""
    return [
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    ]
