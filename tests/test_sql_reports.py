"""Tests for the report job with user-supplied SQL covering common query patterns."""

import re

import pytest
from pyspark.errors import AnalysisException

from ratingyard.sources import catalog
from ratingyard.sources.tables import get_table_path
from tests.build import collect_rows
from tests.compare import assert_matches_sql

TABLES = ("region", "nation", "customer", "supplier", "orders", "lineitem", "events")
TABLES += ("documents", "labels")
URGENT_CUSTOMERS_SQL = "SELECT o_custkey FROM orders WHERE o_orderpriority = '1-URGENT'"
FINISHED_CUSTOMERS_SQL = "SELECT o_custkey FROM orders WHERE o_orderstatus = 'F'"
COUNT_BY_STATUS_SQL = (
    "SELECT o_orderstatus, o_orderpriority, count(*) AS n FROM orders GROUP BY"
)

REPORTS = {
    "filter and project": """
        SELECT l_orderkey, l_extendedprice * (1 - l_discount) AS revenue FROM lineitem
        WHERE l_quantity < 5 AND l_discount BETWEEN 0.045 AND 0.075;""",
    "left join": "SELECT doc_id, quality FROM documents LEFT JOIN labels USING (doc_id)",
    "semi join": f"SELECT c_name FROM customer WHERE c_custkey IN ({URGENT_CUSTOMERS_SQL})",
    "anti join": f"SELECT c_name FROM customer ANTI JOIN ({FINISHED_CUSTOMERS_SQL}) ON c_custkey = o_custkey",
    "rollup": f"{COUNT_BY_STATUS_SQL} ROLLUP (o_orderstatus, o_orderpriority)",
    "cube": f"{COUNT_BY_STATUS_SQL} CUBE (o_orderstatus, o_orderpriority)",
    "distinct": "SELECT event_type, count(DISTINCT user_id) AS n FROM events GROUP BY 1 -- by type",
    "top per group": """
        WITH ranked AS (
            SELECT *, row_number() OVER (
                PARTITION BY c_mktsegment ORDER BY o_totalprice DESC, o_orderkey) AS place
            FROM customer JOIN orders ON c_custkey = o_custkey)
        SELECT c_mktsegment, o_orderkey FROM ranked WHERE place <= 3""",
    "running sum": """
        SELECT event_type, day, sum(total) OVER (
            PARTITION BY event_type ORDER BY day ROWS UNBOUNDED PRECEDING) AS so_far
        FROM (SELECT event_type, CAST(ts AS DATE) AS day, sum(value) AS total
              FROM events GROUP BY ALL)""",
    "top overall": "SELECT o_orderkey FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 20",
    "union": "SELECT c_nationkey FROM customer UNION SELECT s_nationkey FROM supplier",
    "intersection": f"{URGENT_CUSTOMERS_SQL} INTERSECT {FINISHED_CUSTOMERS_SQL}",
    "difference": f"SELECT c_custkey FROM customer EXCEPT {FINISHED_CUSTOMERS_SQL}",
    "word count": """
        SELECT word, count(*) AS n
        FROM (SELECT explode(split(text, ' ')) AS word FROM documents) GROUP BY word""",
    "JSON field by day": """
        SELECT CAST(ts AS DATE) AS day, sum(CAST(get_json_object(props, '$.k') AS DOUBLE)) AS total
        FROM events GROUP BY ALL""",
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_duckdb(spark, sample_dir, name):
    sql = REPORTS[name]
    referenced_tables = set(re.findall(r"\w+", sql)).intersection(TABLES)
    table_paths = {
        table: get_table_path(sample_dir, table) for table in referenced_tables
    }
    result_df = catalog.run_query(spark, sql, table_paths)
    duckdb_sql = sql.replace("explode", "unnest").replace(
        "get_json_object", "json_extract_string"
    )
    assert_matches_sql(result_df, duckdb_sql, sample_dir)


def test_result_table_is_overwritten_only_on_success(spark, sample_dir):
    table_paths = {"region": get_table_path(sample_dir, "region")}
    result_table = f"{catalog.create_database(spark)}.answer"
    catalog.store_query(
        spark, "SELECT count(*) AS n FROM region", table_paths, result_table
    )

    for sql in (
        "SELECT typo FROM region",
        "SELECT * FROM typo",
        f"DROP TABLE {result_table}",
    ):
        with pytest.raises(AnalysisException):
            catalog.store_query(spark, sql, table_paths, result_table)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        catalog.store_query(
            spark, "SELECT 1 / r_regionkey AS x FROM region", table_paths, result_table
        )
    assert collect_rows(spark.table(result_table)) == [(5,)]

    doubled_df = catalog.store_query(
        spark, f"SELECT 2 * n AS twice FROM {result_table}", {}, result_table
    )
    assert collect_rows(doubled_df, "twice") == [(10,)]
    assert not spark.catalog.tableExists("region")
