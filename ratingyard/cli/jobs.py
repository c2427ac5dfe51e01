"""Registry of the jobs exposed on the command line."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ratingyard import models, plans, streaming
from ratingyard.models import classifiers, ratings, recommendations, suspicion, themes
from ratingyard.operators import message_log
from ratingyard.plans import (
    cells,
    changes,
    erasure,
    exports,
    mart,
    quality,
    redrive,
    review_files,
    text,
    topic_gaps,
    topics,
    warehouse,
)
from ratingyard.sources import catalog, cell_store
from ratingyard.streaming import (
    alerts,
    backfill,
    cell_upserts,
    consumers,
    dedupe,
    joins,
    landing,
    lateness,
    senders,
    trending,
    windows,
)


def get_standard_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(job)
                has_query_params = list(signature.parameters) == ["spark", "data_dir"]
                if has_query_params and signature.return_annotation is DataFrame:
                    queries[name] = job
    return dict(sorted(queries.items()))


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run one of the queries shown by ``list`` against a directory of the standard tables."""
    queries = get_standard_queries()
    if name not in queries:
        raise ValueError(f"there is no query named {name}")
    return queries[name](spark, data_dir)


JOBS = (
    # Raw files
    review_files.rate_categories,
    review_files.scan_review_files,
    review_files.summarize_files,
    review_files.count_fields,
    landing.ingest_landed_files,
    exports.export_csv,
    exports.export_sorted,
    # Topics
    review_files.publish_review_files,
    topics.publish_rows,
    consumers.store_reviews,
    senders.store_senders,
    topic_gaps.backfill_gaps,
    redrive.redrive,
    consumers.keep_category_means,
    consumers.relay_enriched,
    cell_upserts.keep_star_cells,
    backfill.backfill_yearly_means,
    topics.unbatch_reviews,
    topics.apply_retention,
    message_log.profile_partitions,
    message_log.slice_offsets,
    topics.read_claimed,
    message_log.consumer_lag,
    message_log.replay_offsets,
    topics.read_replay,
    # Warehouse
    warehouse.load_reviews,
    warehouse.restate_months,
    warehouse.compact_reviews,
    catalog.store_query,
    mart.load_mart,
    mart.read_mart,
    changes.merge_review_changes,
    changes.refresh_category_means,
    quality.audit_reviews,
    erasure.erase_people,
    text.build_index,
    text.search_index,
    # Cell store
    cells.upsert_cells,
    cells.serve_cells,
    cells.snapshot_cells,
    cells.load_review_cells,
    cell_store.write_sorted_cells,
    cells.scan_rows,
    cell_upserts.upsert_cell_stream,
    # Review streams
    windows.keep_window_means,
    windows.append_closed_windows,
    windows.keep_sessions,
    lateness.split_late_reviews,
    dedupe.store_unique_reviews,
    trending.keep_trending_items,
    alerts.raise_low_rating_alerts,
    alerts.append_waiting_alerts,
    joins.count_early_votes,
    joins.pair_follow_ups,
    # Models
    ratings.evaluate_rating_model,
    recommendations.evaluate_recommendations,
    classifiers.score_sentiment,
    classifiers.predict_categories,
    themes.discover_themes,
    suspicion.score_people,
    query,
)
