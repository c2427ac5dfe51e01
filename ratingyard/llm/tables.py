"""Schemas and loader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ratingyard.operators.rows import repartition_small_input
from ratingyard.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table, repartitioning it for parallelism if it is a single small file."""
    df = spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    repartitioned = repartition_small_input(df)
    return (
        repartitioned if repartitioned is not df and len(df.inputFiles()) == 1 else df
    )
