"""CLI commands that run the corpus operators on Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratingyard.cli.main import build_jobs_parser, run_in_new_session
from ratingyard.llm import (
    chat_format,
    decontamination,
    html_text,
    jaccard_join,
    language_id,
    lm_scoring,
    mixing,
    personal_data,
    quality_rules,
    url_filter,
)


def identify_languages(
    docs: DataFrame, labelled: DataFrame, texts_per_language: int = 1_000
) -> DataFrame:
    """Add each document's predicted language, using a model trained on ``labelled``."""
    model = language_id.fit_languages(labelled, texts_per_language)
    return language_id.predict_languages(docs, model)


def score_texts(
    docs: DataFrame, train_where: str = "true", order: int = 4
) -> DataFrame:
    """Score each document with language models trained on the rows matching a SQL predicate."""
    return lm_scoring.score_texts(docs, expr(train_where), order)


JOBS = (
    url_filter.judge_urls,
    html_text.extract_main_text,
    identify_languages,
    quality_rules.judge_quality,
    quality_rules.drop_low_quality,
    jaccard_join.similar_groups,
    jaccard_join.count_links,
    jaccard_join.drop_near_duplicates,
    decontamination.find_contamination,
    decontamination.drop_contaminated,
    personal_data.find_personal_data,
    personal_data.mask_personal_data,
    score_texts,
    mixing.mix_documents,
    chat_format.expand_examples,
    chat_format.audit_examples,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    parser = build_jobs_parser(
        "python -m ratingyard.llm", "Spark jobs for training corpora.", JOBS
    )
    run_in_new_session(parser.parse_args(argv))
