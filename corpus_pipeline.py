"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ratingyard.llm.decontamination import drop_contaminated
from ratingyard.llm.jaccard_join import drop_near_duplicates
from ratingyard.llm.mixing import assign_cyclic_weights, mix_documents
from ratingyard.llm.personal_data import mask_personal_data
from ratingyard.llm.prefixes import SimilarityConfig
from ratingyard.llm.quality_rules import drop_low_quality
from ratingyard.llm.tables import load_corpus_table
from ratingyard.session import build_session
from ratingyard.sources.stored import write_table
from ratingyard.sources.workspace import stash


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for its language."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate group; texts without words are never grouped."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage; null and empty texts are kept."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and recompute ``n_chars``, preserving nulls."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents into shuffled shards using the standard source weights."""
    return mix_documents(docs, assign_cyclic_weights(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in the shared directory."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    for stage in intermediate_stages:
        docs = stash(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write the output partitioned by shard."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the mix")
    args = parser.parse_args()
    with build_session() as spark:
        mixed_df = run(spark, args.data_dir).sortWithinPartitions("shard", "position")
        write_table(mixed_df, args.output_dir, ["shard"])


if __name__ == "__main__":
    main()
