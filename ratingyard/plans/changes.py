"""Change data capture (CDC) jobs: review merges, rating history and incremental category means.

Each stored review records its latest change, and deleted reviews are retained as tombstones.
Duplicate or stale changes therefore have no effect, whichever batch they arrive in.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lead, lit

from ratingyard.functions.ratings import has_valid_rating
from ratingyard.operators.ordered import running_sum, add_window_columns
from ratingyard.operators.ratings import mean_from_totals
from ratingyard.operators.records import RECORD_FIELDS
from ratingyard.operators.rows import get_latest_per_key, sum_per_key
from ratingyard.sources.merged import MergedTable
from ratingyard.sources.replay import split_deliveries
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import RECORD_SCHEMA, load_table
from ratingyard.sources.workspace import new_temp_path, stashed

_CHANGE_METADATA_SCHEMA = "changed_at timestamp, change_id bigint, is_deleted boolean"
_RATING_FIELDS = ("review_id", "category", "rating")


def _reviews_to_entries(reviews: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Convert reviews to entries with a null ``changed_at``, so they sort before every change."""
    return reviews.select(
        *fields,
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
        lit(False).alias("is_deleted"),
    )


def _changes_to_entries(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    is_deleted = (col("op") == "D").alias("is_deleted")
    return changes.select(*fields, "changed_at", "change_id", is_deleted)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return get_latest_per_key(entries, ["review_id"], ["changed_at", "change_id"])


class ReviewStore:
    """A persisted review table maintained by merging batches from the change feed."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{RECORD_SCHEMA}, {_CHANGE_METADATA_SCHEMA}"
        self.table = MergedTable(
            spark, path, schema, _get_latest_entries, keys=["review_id"]
        )

    def start(self, reviews: DataFrame) -> None:
        """Write the initial snapshot, unless the store is already initialized."""
        self.table.update(0, _reviews_to_entries(reviews, RECORD_FIELDS))

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes as one new version."""
        self.table.update(
            self.table.version() + 1, _changes_to_entries(changes, RECORD_FIELDS)
        )

    def read(self) -> DataFrame:
        """Return non-deleted reviews, each with the ``changed_at`` of its latest change, if any."""
        return (
            self.table.read()
            .filter(~col("is_deleted"))
            .select(*RECORD_FIELDS, "changed_at")
        )


def merge_review_changes(
    reviews: DataFrame, changes: DataFrame, store_dir: str
) -> DataFrame:
    """Merge a batch of changes into a store, initializing it from ``reviews`` if it is new."""
    store = ReviewStore(reviews.sparkSession, store_dir)
    store.start(reviews)
    store.merge(changes)
    return store.read()


def review_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored review table and return the result."""
    return merge_review_changes(
        load_table(spark, data_dir, "reviews"),
        load_table(spark, data_dir, "review_changes"),
        new_temp_path(spark, "reviews"),
    )


MERGED_REVIEWS_SQL = """
    SELECT review_id, category, rating, reviewer, item, ts, text, changed_at
    FROM review_changes
    QUALIFY row_number() OVER (
                PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'D'
    UNION ALL
    SELECT DISTINCT review_id, category, rating, reviewer, item, ts, text,
           CAST(NULL AS TIMESTAMPTZ)
    FROM reviews ANTI JOIN review_changes USING (review_id)
"""


def build_rating_history(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 review history, with each version valid from its change to the next."""
    entries = _reviews_to_entries(reviews, _RATING_FIELDS).unionByName(
        _changes_to_entries(changes, _RATING_FIELDS)
    )
    versions = add_window_columns(
        entries.distinct(),
        ["review_id"],
        ["changed_at", "change_id"],
        running={"version_no": running_sum((~col("is_deleted")).cast("int"))},
        nearby={"valid_to": lead("changed_at").over},
        like=changes,
    )
    return versions.filter(~col("is_deleted")).select(
        "review_id",
        col("version_no").cast("int"),
        "category",
        "rating",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def review_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of all reviews, with validity periods."""
    history = build_rating_history(
        load_table(spark, data_dir, "reviews"),
        load_table(spark, data_dir, "review_changes"),
    )
    return write_table(history, new_temp_path(spark, "history"))


RATING_HISTORY_SQL = """
    WITH entries AS (
        SELECT review_id, category, rating, changed_at, change_id, op FROM review_changes
        UNION
        SELECT review_id, category, rating, NULL, NULL, 'U' FROM reviews
    )
    SELECT review_id, CAST(count(*) FILTER (op <> 'D') OVER feed AS INTEGER) AS version_no,
           category, rating, changed_at AS valid_from, lead(changed_at) OVER feed AS valid_to
    FROM entries
    WINDOW feed AS (PARTITION BY review_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY op <> 'D'
"""


class IncrementalCategoryTotals:
    """Persisted category means, updated incrementally from the change feed.

    Each review's current category and rating are stored alongside the totals, so a change can
    retract the review's previous contribution. Sums use decimals to avoid floating-point drift as
    ratings are added and retracted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._reviews = MergedTable(
            spark,
            f"{path}/reviews",
            f"review_id bigint, category string, rating double, {_CHANGE_METADATA_SCHEMA}",
            _get_latest_entries,
            keys=["review_id"],
        )
        self._totals = MergedTable(
            spark,
            f"{path}/totals",
            "category string, n_ratings bigint, rating_sum decimal(38,16)",
            lambda df: sum_per_key(df, ["category"]),
        )

    def start(self, reviews: DataFrame) -> None:
        """Write the initial totals, unless they are already initialized."""
        self._reviews.update(0, _reviews_to_entries(reviews, _RATING_FIELDS))
        self._totals.update(0, _compute_rating_deltas(self._reviews.read(0), 1))

    def apply(self, delivery_no: int, changes: DataFrame) -> None:
        """Apply a batch, skipping it if already applied. ``delivery_no`` increases from 1.

        A partially applied batch must be retried before the next one.
        """
        if self._reviews.version() < self._totals.version() < delivery_no:
            raise ValueError(
                f"delivery {self._totals.version()} has not been applied in full"
            )
        entries = _changes_to_entries(changes, _RATING_FIELDS)
        changed_ids = changes.select("review_id").distinct()
        with (
            self._reviews.by_key(delivery_no - 1) as snapshot,
            stashed(
                snapshot.join(changed_ids, "review_id", "left_semi")
            ) as old_entries,
        ):
            new_entries = _get_latest_entries(old_entries.unionByName(entries))
            self._totals.update(
                delivery_no,
                _compute_rating_deltas(new_entries, 1).union(
                    _compute_rating_deltas(old_entries, -1)
                ),
            )
        self._reviews.update(delivery_no, entries)

    def read(self) -> DataFrame:
        """Return ``avg_rating`` and ``n_ratings`` per category with at least one valid rating."""
        totals = self._totals.read().filter(col("n_ratings") > 0)
        return totals.select("category", mean_from_totals(), "n_ratings")


def _compute_rating_deltas(entries: DataFrame, sign: int) -> DataFrame:
    return entries.filter(~col("is_deleted") & has_valid_rating()).select(
        "category",
        lit(sign).cast("bigint").alias("n_ratings"),
        (sign * col("rating")).cast("decimal(38,16)").alias("rating_sum"),
    )


def refresh_category_means(
    reviews: DataFrame, changes: DataFrame, delivery_no: int, store_dir: str
) -> DataFrame:
    """Apply a numbered batch to the stored means, initializing them from ``reviews`` if needed."""
    totals = IncrementalCategoryTotals(reviews.sparkSession, store_dir)
    totals.start(reviews)
    totals.apply(delivery_no, changes)
    return totals.read()


def category_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in two batches and return the refreshed category means."""
    reviews = load_table(spark, data_dir, "reviews")
    store_dir = new_temp_path(spark, "totals")
    changes = load_table(spark, data_dir, "review_changes")
    for batch_no, batch in enumerate(
        split_deliveries(changes, col("change_id"), 2), start=1
    ):
        means = refresh_category_means(reviews, batch, batch_no, store_dir)
    return means


REFRESHED_CATEGORY_MEANS_SQL = f"""
    SELECT category, avg(rating) AS avg_rating, count(*) AS n_ratings
    FROM ({MERGED_REVIEWS_SQL}) WHERE rating BETWEEN 1 AND 5 GROUP BY category
"""
