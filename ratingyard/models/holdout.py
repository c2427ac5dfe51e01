"""Deterministic train/test split of reviews."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a review is in the holdout set. Splitting by id keeps runs reproducible."""
    return col("review_id") % HOLDOUT_MODULUS == 0
