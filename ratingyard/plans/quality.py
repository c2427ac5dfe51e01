"""Data quality checks and column profiling to run on incoming reviews before downstream use."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from ratingyard.functions.ratings import stars
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.rows import repartition_small_input
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path, stash


def _build_quality_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a review violates it."""
    return {
        "repeated_row": col("n_copies") > 1,
        "missing_category": coalesce("category", lit("")) == "",
        "bad_rating": stars().isNull(),
        "missing_ts": col("ts").isNull(),
        "future_ts": col("ts") > col("arrived_at"),
        "unknown_item": col("in_catalog").isNull(),
        "unknown_reviewer": col("has_account").isNull(),
    }


def audit_reviews(
    reviews: DataFrame, products: DataFrame, accounts: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Count violations per rule and quarantine failing reviews with their ``broken_rules``.

    Rules are evaluated on only the columns they need; the text is joined back for failing reviews.
    """
    rules = _build_quality_rules()
    rule_inputs = reviews.groupBy(
        "review_id", "category", "rating", "reviewer", "item", "ts", "arrived_at"
    ).agg(count("*").alias("n_copies"))
    items = products.select("item", lit(True).alias("in_catalog")).distinct()
    reviewers = accounts.select("reviewer", lit(True).alias("has_account"))
    rule_inputs = lookup_join(rule_inputs, items, ["item"], "left", like=reviews)
    rule_inputs = lookup_join(
        rule_inputs, reviewers, ["reviewer"], "left", like=reviews
    )
    violations = array_compact(
        array(*(when(rule, name) for name, rule in rules.items()))
    )
    rule_results = stash(
        rule_inputs.select("review_id", violations.alias("broken_rules"))
    )

    failing = rule_results.filter(size("broken_rules") > 0)
    write_table(lookup_join(reviews, failing, ["review_id"]).distinct(), quarantine_dir)

    rule_counts = [
        struct(
            lit(name).alias("rule_name"),
            count_if(array_contains("broken_rules", name)).alias("n_failed"),
            count("*").alias("n_checked"),
        )
        for name in rules
    ]
    return rule_results.agg(array(*rule_counts).alias("tallies")).select(
        inline("tallies")
    )


def review_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that fail each completeness, range and foreign-key rule."""
    return audit_reviews(
        load_table(spark, data_dir, "reviews"),
        load_table(spark, data_dir, "products"),
        load_table(spark, data_dir, "reviewers"),
        new_temp_path(spark, "quarantine"),
    )


RULE_FAILURES_SQL = """
    WITH checked AS (SELECT *, count(*) AS n_copies FROM reviews GROUP BY ALL),
    tallies AS (
        SELECT count(*) AS n_checked,
               count(*) FILTER (n_copies > 1) AS repeated_row,
               count(*) FILTER (category IS NULL OR category = '') AS missing_category,
               count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS bad_rating,
               count(*) FILTER (ts IS NULL) AS missing_ts,
               count(*) FILTER (ts > arrived_at) AS future_ts,
               count(*) FILTER (item IS NULL OR item NOT IN (SELECT item FROM products))
                   AS unknown_item,
               count(*) FILTER (reviewer IS NULL
                                OR reviewer NOT IN (SELECT reviewer FROM reviewers))
                   AS unknown_reviewer
        FROM checked
    )
    SELECT rule_name, n_failed, n_checked
    FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE n_checked) INTO NAME rule_name VALUE n_failed)
"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and maximum string length of each column.

    Each column is aggregated separately, so a task holds only its partition of one column's values.
    In a combined aggregation, every value would carry a slot and the counters for all other columns.
    ``df`` is scanned once per column, so materialize it with ``stash`` if it is costly to compute.
    """

    def profile_column(field: StructField) -> DataFrame:
        is_string = isinstance(field.dataType, StringType)
        max_length = F.max(length(field.name)) if is_string else lit(None)
        return df.agg(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(field.name)).alias("n_nulls"),
            count_distinct(field.name).alias("n_distinct"),
            max_length.cast("bigint").alias("max_length"),
        )

    return reduce(DataFrame.unionByName, map(profile_column, df.schema))


def review_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the reviews table."""
    return profile_columns(
        repartition_small_input(load_table(spark, data_dir, "reviews"))
    )


_COLUMN_PROFILE_SQL = """
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_nulls,
           count(DISTINCT {name}) AS n_distinct, CAST({longest} AS BIGINT) AS max_length
    FROM reviews
"""
COLUMN_PROFILES_SQL = " UNION ALL ".join(
    [
        _COLUMN_PROFILE_SQL.format(name=name, longest=f"max(length({name}))")
        for name in ("category", "reviewer", "item", "text", "attrs")
    ]
    + [
        _COLUMN_PROFILE_SQL.format(name=name, longest="NULL")
        for name in ("review_id", "rating", "ts", "verified", "arrived_at")
    ]
)
