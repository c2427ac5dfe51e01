"""User data erasure for the warehouse tables and the cell log, cascading to dependent rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from ratingyard.operators.joins import lookup_join
from ratingyard.session import overriding
from ratingyard.sources import folders
from ratingyard.sources.stored import write_table, write_tables
from ratingyard.sources.tables import load_table
from ratingyard.sources.workspace import new_temp_path, scratch_folder, stashed

# SQL expression identifying each row's user, by table. A rating cell's qualifier is its reviewer.
PERSON_KEY_BY_TABLE = {
    "reviewers": "reviewer",
    "reviews": "reviewer",
    "review_votes": "voter",
    "cell_log": "CASE WHEN family = 'stars' THEN qualifier END",
}
CLOSED_MARKET = "Sudoria"


class IncompleteErasureError(RuntimeError):
    """Raised when an output table still contains rows of erased users."""


def erase_people(
    people: DataFrame, tables: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Copy the tables without any ``reviewer`` in ``people`` and return an audit summary.

    ``tables`` maps ``reviewers``, ``reviews``, ``review_votes`` and ``cell_log`` to their Parquet
    paths. Removes the users' accounts, reviews and votes, votes on the removed reviews, and every
    version of their rating cells. Null keys never match. All other rows, including duplicates, are
    preserved, as are all columns and the partition layout.

    An interrupted run resumes at the first missing table. The ``receipt`` is written last, after
    all four outputs have been read back and verified. The source tables are not modified and still
    contain the users' data: to complete the erasure, their owner must point readers at the new
    tables and delete the sources.
    """
    spark = people.sparkSession
    if tables.keys() != PERSON_KEY_BY_TABLE.keys():
        raise ValueError(
            f"need the locations of exactly {', '.join(PERSON_KEY_BY_TABLE)}"
        )
    source_dfs = {
        name: _read_with_merged_schema(spark, tables[name])
        for name in PERSON_KEY_BY_TABLE
    }
    summaries = []
    with (
        stashed(people.select("reviewer").distinct()) as erased_reviewers,
        stashed(
            _get_authored_review_ids(erased_reviewers, source_dfs["reviews"])
        ) as erased_review_ids,
    ):
        for name, source_df in source_dfs.items():
            exclusions = {PERSON_KEY_BY_TABLE[name]: erased_reviewers}
            if name == "review_votes":
                exclusions["review_id"] = erased_review_ids
            path = f"{output_dir}/{name}"
            if not folders.exists(spark, path):
                write_table(
                    _exclude_matching_rows(source_df, exclusions),
                    path,
                    _get_partition_columns(spark, tables[name]),
                )
            output_df = _read_with_merged_schema(spark, path)
            if (
                n_remaining := output_df.count()
                - _exclude_matching_rows(output_df, exclusions).count()
            ):
                raise IncompleteErasureError(
                    f"{path} still has {n_remaining} rows of erased people"
                )
            summaries.append(_build_erasure_summary(name, source_df.count(), output_df))
    receipt_path = f"{output_dir}/receipt"
    if folders.exists(spark, receipt_path):
        return spark.read.parquet(receipt_path)
    return write_table(reduce(DataFrame.union, summaries), receipt_path)


def _read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with schema merging, keeping partition values as strings."""
    with overriding(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return spark.read.parquet(path, mergeSchema=True)


def _get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    for entry in folders.entries(spark, path):
        column, is_partition, _ = entry.name.partition("=")
        if is_partition:
            return [column, *_get_partition_columns(spark, entry.path)]
    return []


def _get_authored_review_ids(people: DataFrame, reviews: DataFrame) -> DataFrame:
    authored = lookup_join(
        reviews.select("reviewer", "review_id"), people, ["reviewer"], "left_semi"
    )
    return authored.select("review_id").distinct()


def _exclude_matching_rows(
    df: DataFrame, exclusions: Mapping[str, DataFrame]
) -> DataFrame:
    """Anti-join ``df`` against the excluded values for each key expression in ``exclusions``."""
    for key_expr, excluded_keys in exclusions.items():
        keyed_df = df.select(expr(key_expr).alias("key"), struct("*").alias("row"))
        df = lookup_join(
            keyed_df, excluded_keys.toDF("key"), ["key"], "left_anti"
        ).select("row.*")
    return df


def _build_erasure_summary(
    table_name: str, n_before: int, output_df: DataFrame
) -> DataFrame:
    n_before_col = lit(n_before).cast("bigint")
    return output_df.agg(
        lit(table_name).alias("table_name"),
        n_before_col.alias("n_before"),
        (n_before_col - count("*")).alias("n_removed"),
        count("*").alias("n_after"),
        count_distinct(expr(PERSON_KEY_BY_TABLE[table_name])).alias("n_people_after"),
    )


def reviewer_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the four tables, erase a closed market's accounts, and delete the staged copies."""
    tables = {name: load_table(spark, data_dir, name) for name in PERSON_KEY_BY_TABLE}
    people = tables["reviewers"].filter(col("market") == CLOSED_MARKET)
    with scratch_folder(spark, "before-erasure") as staging_dir:
        write_tables(tables, staging_dir)
        table_paths = {name: f"{staging_dir}/{name}" for name in tables}
        return erase_people(people, table_paths, new_temp_path(spark, "erased"))


ERASURE_AUDIT_SQL = f"""
WITH people AS (SELECT reviewer FROM reviewers WHERE market = '{CLOSED_MARKET}'),
their_reviews AS (SELECT review_id FROM reviews SEMI JOIN people USING (reviewer)),
stored AS (
    SELECT 'review_votes' AS table_name, voter AS person, review_id AS voted_on FROM review_votes
    UNION ALL SELECT 'reviewers', reviewer, NULL FROM reviewers
    UNION ALL SELECT 'reviews', reviewer, NULL FROM reviews
    UNION ALL SELECT 'cell_log', CASE WHEN family = 'stars' THEN qualifier END, NULL FROM cell_log
),
judged AS (
    SELECT *, coalesce(person IN (FROM people) OR voted_on IN (FROM their_reviews), false) AS goes
    FROM stored
)
SELECT table_name, count(goes) AS n_before, count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (NOT goes) AS n_after,
       count(DISTINCT person) FILTER (NOT goes) AS n_people_after
FROM (VALUES ('reviewers'), ('reviews'), ('review_votes'), ('cell_log')) names(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
"""
