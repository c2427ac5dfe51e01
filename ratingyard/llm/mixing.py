"""Mix sources by target weight into shuffled shards of roughly equal size.

Each source's documents are concatenated in a seeded random order and repeated for as many epochs as
its target requires. This stream is split into blocks with a fixed word count. A splitting tree
assigns blocks to shards, and each document belongs to the block in which it starts. Planning uses
only document sizes; text is shuffled only when the plan is executed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from ratingyard.functions.dates import JSON_TIME_FORMAT
from ratingyard.llm.columns import digest, sanitize_text, words
from ratingyard.llm.shard_tree import MAX_BLOCKS, assign_blocks_to_shards
from ratingyard.llm.tables import load_corpus_table
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.ordered import add_global_row_index
from ratingyard.sources.workspace import stash

STANDARD_WEIGHTS = (5, 2, 1)
# Each source's stream is split into this many buckets, so no task sorts more than a few of them.
N_RANGE_BUCKETS = 4_096


@dataclass(frozen=True)
class MixSettings:
    """Mix size (``share`` times the corpus word count) and per-source repeat cap (``max_epochs``).

    There are at least ``min_shards`` shards, and more if they would exceed ``shard_words``. Blocks
    have ``block_words`` words, or more if there would be too many blocks to sample from.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1_024
    shard_words: int = 2**24
    min_shards: int = 256
    seed: int = 0


class MixPlan(NamedTuple):
    """Sampling plan and shard assignments. Both DataFrames identify input rows by ``row_no``.

    ``rows`` has each input row's ``doc_id``, ``size``, ``source_size`` and source ``target``.
    ``draws`` has one row per sample: ``epoch``, words ``taken``, ``shard`` and ``position``.
    """

    rows: DataFrame
    draws: DataFrame


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = STANDARD_WEIGHTS
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources, _ = add_global_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")], "no"
    )
    weight = get(lit(list(weight_cycle)), (col("no") % len(weight_cycle)).cast("int"))
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    whole_documents: bool = False,
) -> MixPlan:
    """Build a mix plan for rows with ``doc_id``, ``source`` and ``text``. Sizes are in words.

    Targets are proportional to ``weight``, and any shortfall is redistributed to the other sources.
    Each source contributes its target, rounded to a whole word, so its last sample may be
    truncated. With ``whole_documents``, that sample is kept whole or dropped, whichever is closer.

    Null is treated as its own source. Sources without a positive weight are not sampled, and
    duplicate weights are summed. Null or empty text has size 0 and is never sampled. Duplicate rows
    are sampled separately. The plan depends only on the rows and settings, not on partitioning.
    """
    doc_sizes = stash(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            _content_id(),
            _source_key(),
            "doc_id",
            F.size(words(sanitize_text())).cast("bigint").alias("size"),
        )
    )
    sources, n_words = _compute_source_targets(doc_sizes, weights, settings)
    rows = stash(lookup_join(doc_sizes, sources, ["source_key"]).drop("source_key"))

    block_words = max(settings.block_words, math.ceil(2 * n_words / MAX_BLOCKS))
    n_shards = max(settings.min_shards, math.ceil(n_words / settings.shard_words))
    quota = F.round("target").cast("bigint")
    size = col("size")
    start = col("start")
    block_counts = sources.select(
        "source_no", ceil(quota / block_words).alias("n_blocks")
    )
    sampled_words = least(size, quota - start)
    if whole_documents:
        sampled_words = when(2 * sampled_words >= size, size)
    sort_keys = xxhash64(lit(settings.seed), "source_no", start), "source_no", start
    draws = (
        _with_offsets(rows, settings.seed)
        .withColumn("epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1))))
        .withColumn("start", col("epoch") * col("source_size") + col("offset"))
        .withColumns({"taken": sampled_words, "block": floor(start / block_words)})
        .filter("taken > 0")
        .join(
            assign_blocks_to_shards(block_counts, n_shards, settings.seed),
            ["source_no", "block"],
        )
        .withColumn(
            "position",
            row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)),
        )
    )
    return MixPlan(
        rows,
        draws.select("row_no", "content_id", "epoch", "taken", "shard", "position"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Mix whole documents using ``plan_mix``, with each shard sorted within a single partition.

    Each row appears once per sample, with ``epoch``, ``shard`` and ``position`` added.
    """
    draws = plan_mix(docs, weights, settings, whole_documents=True).draws
    unique_docs = docs.select(_content_id(), struct("*").alias("row")).dropDuplicates(
        ["content_id"]
    )
    sharded = draws.join(unique_docs, "content_id").repartition("shard")
    row = col("row")
    for name in ("epoch", "shard", "position"):
        row = row.withField(name, col(name))
    return (
        sharded.sortWithinPartitions("shard", "position")
        .select(row.alias("row"))
        .select("row.*")
    )


def _content_id() -> Column:
    json_options = JSON_TIME_FORMAT | {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"
    }
    return digest(to_json(struct("*"), json_options)).alias("content_id")


def _source_key() -> Column:
    """Return a null-safe join key for ``source``; nulls compare equal inside a struct."""
    return struct("source").alias("source_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Return each source's index, size and target, along with the total requested word count."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    weighted_sources = source_sizes.join(source_weights, "source_key", "left").fillna(
        {"weight": 0}
    )
    sources, _ = add_global_row_index(weighted_sources, ["source_key"], "source_no")

    weight = col("weight")
    capacity = settings.max_epochs * col("source_size")
    n_words = settings.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Water-filling: raise the level (words per unit of weight) until no more sources hit capacity.
    level = 0.0
    while True:
        is_capped = weight * level > capacity
        remaining = n_words - F.sum(when(is_capped, capacity).otherwise(0))
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(weight * level, capacity.cast("double")).alias("target")
    return (
        stash(sources.select("source_key", "source_no", "source_size", target)),
        n_words,
    )


def _with_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words preceding each row in its source's shuffled stream."""

    def sum_preceding_words(keys: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    keys = ["source_no", "stretch"]
    bucketed = df.withColumn("lot", xxhash64(lit(seed), "content_id"))
    bucketed = bucketed.withColumn("stretch", pmod("lot", lit(N_RANGE_BUCKETS)))
    bucket_sizes = bucketed.groupBy(*keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        *keys, sum_preceding_words(["source_no"], ["stretch"]).alias("offset")
    )
    local_offset = sum_preceding_words(keys, ["lot", "content_id", "row_no"])
    return bucketed.join(bucket_offsets, keys).withColumn(
        "offset", col("offset") + local_offset
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document using the standard weights."""
    docs = load_corpus_table(spark, data_dir, "documents")
    rows, draws = plan_mix(docs, assign_cyclic_weights(docs))
    sampled_words = draws.groupBy("row_no").agg(F.sum("taken").alias("taken"))
    doc_stats = rows.join(sampled_words, "row_no", "left").fillna({"taken": 0})
    return doc_stats.select("doc_id", "size", "source_size", "target", "taken")
