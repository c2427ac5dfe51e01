"""Star schema for SQL users: review facts plus item and reviewer dimensions with surrogate keys.

Tables are append-only. Existing rows are never updated, so surrogate keys are stable and an
interrupted load can be safely rerun.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratingyard.functions.dates import utc_midnight
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ordered import add_global_row_index
from ratingyard.operators.rows import filter_not_null, deduplicate_reviews
from ratingyard.sources import catalog
from ratingyard.sources.tables import load_table

FACT_TABLE = "review_facts"
FACT_SCHEMA = "review_id bigint, rating double, ts timestamp, item_key bigint, reviewer_key bigint"


class Dimension(NamedTuple):
    """A dimension table with surrogate key column ``key`` and natural key column ``name``.

    Surrogate key 0 is reserved for a null natural key.
    """

    table: str
    key: str
    name: str
    attributes: tuple[str, ...]


ITEM_DIM = Dimension("item_dim", "item_key", "item", ("title", "brand"))
REVIEWER_DIM = Dimension("person_dim", "reviewer_key", "reviewer", ("market",))


def load_mart(
    reviews: DataFrame, products: DataFrame, accounts: DataFrame, database: str
) -> None:
    """Append a batch's new reviews and any missing dimension rows to the mart in ``database``.

    An item or reviewer absent from ``products`` or ``accounts`` gets a row with null attributes.
    After appending, the load fails unless every fact matches exactly one row in each dimension.
    """
    spark = reviews.sparkSession
    table = f"{database}.{FACT_TABLE}"
    catalog.create_table(spark, table, FACT_SCHEMA)
    facts = deduplicate_reviews(reviews, "rating", "ts", "item", "reviewer")
    facts = facts.join(spark.table(table), "review_id", "left_anti")
    for dimension, source in ((ITEM_DIM, products), (REVIEWER_DIM, accounts)):
        key_lookup = _extend_dimension(dimension, database, source, reviews).select(
            dimension.name, dimension.key
        )
        surrogate_key = when(col(dimension.name).isNull(), 0).otherwise(
            col(dimension.key)
        )
        facts = lookup_join(facts, key_lookup, [dimension.name], "left", like=reviews)
        facts = facts.withColumn(dimension.key, surrogate_key)
    catalog.append_rows(facts, table)
    for dimension in (ITEM_DIM, REVIEWER_DIM):
        _check_referential_integrity(
            spark.table(table), spark.table(f"{database}.{dimension.table}"), dimension
        )


def _extend_dimension(
    dimension: Dimension, database: str, source: DataFrame, reviews: DataFrame
) -> DataFrame:
    spark = source.sparkSession
    table = f"{database}.{dimension.table}"
    natural_key = dimension.name
    columns_ddl = ", ".join(
        f"{column} string" for column in (natural_key, *dimension.attributes)
    )
    catalog.create_table(spark, table, f"{dimension.key} bigint, {columns_ddl}")
    min_key, max_key = (
        spark.table(table).agg(F.min(dimension.key), F.max(dimension.key)).first()
    )
    missing = (
        filter_not_null(
            source.unionByName(reviews.select(natural_key), allowMissingColumns=True),
            natural_key,
        )
        .groupBy(natural_key)
        .agg(*(F.max(column).alias(column) for column in dimension.attributes))
        .join(spark.table(table), natural_key, "left_anti")
    )
    indexed, n_missing = add_global_row_index(missing, [natural_key], dimension.key)
    new_rows = indexed.withColumn(
        dimension.key, col(dimension.key) + (max_key or 0) + 1
    )
    if min_key != 0:
        new_rows = new_rows.unionByName(
            spark.range(1).toDF(dimension.key), allowMissingColumns=True
        )
    if min_key != 0 or n_missing:
        catalog.append_rows(new_rows, table)
    return spark.table(table)


def _check_referential_integrity(
    facts: DataFrame, dimension_rows: DataFrame, dimension: Dimension
) -> None:
    unique_keys = dimension_rows.groupBy(dimension.key).count().filter("count = 1")
    foreign_keys = facts.select(dimension.key).distinct()
    if violation := foreign_keys.join(unique_keys, dimension.key, "left_anti").first():
        raise catalog.RowCountMismatchError(
            f"{dimension.table} has not exactly one row for {violation}"
        )


def read_mart(spark: SparkSession, database: str) -> DataFrame:
    """Return the fact table joined to both dimensions."""
    facts = spark.table(f"{database}.{FACT_TABLE}")
    columns = ["review_id", "rating", "ts"]
    joined = facts
    for table, surrogate_key, natural_key, attributes in (ITEM_DIM, REVIEWER_DIM):
        joined = lookup_join(
            joined, spark.table(f"{database}.{table}"), [surrogate_key], like=facts
        )
        columns += [surrogate_key, natural_key, *attributes]
    return joined.select(columns)


def review_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews in two batches, split by arrival at 2024-07-01, and return the joined mart."""
    database = catalog.create_database(spark)
    reviews, *dimension_sources = (
        load_table(spark, data_dir, table)
        for table in ("reviews", "products", "reviewers")
    )
    in_first_batch = (col("arrived_at") < utc_midnight("2024-07-01")).eqNullSafe(True)
    for batch in (reviews.filter(in_first_batch), reviews.filter(~in_first_batch)):
        load_mart(batch, *dimension_sources, database)
    return read_mart(spark, database)


# Omits the two surrogate keys, whose values are an implementation detail of the mart.
DENORMALIZED_REVIEWS_SQL = """
    SELECT review_id, rating, ts, item, title, brand, reviewer, market
    FROM (SELECT DISTINCT review_id, rating, ts, item, reviewer FROM reviews)
    LEFT JOIN (SELECT DISTINCT item, title, brand FROM products) USING (item)
    LEFT JOIN reviewers USING (reviewer)
"""
