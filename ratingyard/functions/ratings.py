"""Star rating checks. Spark orders NaN above every number, so all ranges here exclude it."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

MIN_STARS = 1
MAX_STARS = 5
LOW_STARS = 2
HIGH_STARS = 4


def has_valid_rating() -> Column:
    """Check whether ``rating`` is between one and five stars."""
    return col("rating").between(MIN_STARS, MAX_STARS)


def stars() -> Column:
    """Return ``rating`` if valid, otherwise null, so that aggregates skip invalid values."""
    return when(has_valid_rating(), col("rating"))


def is_low_rating() -> Column:
    """Check whether ``rating`` is between one and two stars."""
    return col("rating").between(MIN_STARS, LOW_STARS)


def is_high_rating() -> Column:
    """Check whether ``rating`` is between four and five stars."""
    return col("rating").between(HIGH_STARS, MAX_STARS)
