"""Language identification using a nearest-centroid classifier over TF-IDF vectors.

Each text's case-folded character n-grams are hashed into a fixed number of features, weighted by
sublinear TF-IDF and L2-normalized. Spherical k-means fits several centroids per language so that
different scripts, registers or spellings are not averaged together. A text is assigned the language
of the centroid with the highest cosine similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from ratingyard.llm import arrays
from ratingyard.llm.columns import in_fold, sanitize_text, with_struct_fields
from ratingyard.llm.tables import load_corpus_table
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.rows import filter_not_null
from ratingyard.sources.workspace import stash

UNDETERMINED = "und"
LONGEST_NGRAM = 4
FEATURE_BITS = 16
N_FEATURES = 2**FEATURE_BITS
# Caps the size of the broadcast model. Each centroid takes 256 KiB.
MAX_CENTROIDS = 2_048
CLUSTERING_STEPS = 6
# Clusters below this fraction of a language's sample are more likely noise or mislabelled texts
# than a real language variety.
MIN_CLUSTER_SHARE = 0.05
# A centroid's radius is this quantile of the cosine distances to its assigned texts.
RADIUS_QUANTILE = 0.99
PREDICTION_TYPE = "struct<lang_pred:string,score:double,rejected:boolean>"

_SparseVector = tuple[np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """IDF weights, the centroids (one per column), and each centroid's language and radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def fit_languages(
    labelled: DataFrame,
    texts_per_language: int = 1_000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Each language is fitted in its own task on at most ``texts_per_language`` full texts. The texts
    with the smallest hashes are selected, so the sample is deduplicated and deterministic.
    """
    texts = filter_not_null(labelled, "lang").select(
        "lang", sanitize_text().alias("text")
    )
    texts = texts.filter(col("text").rlike(r"\p{L}")).withColumn(
        "lot", xxhash64("text")
    )
    cutoffs = stash(
        _compute_sample_cutoffs(
            stash(texts.select("lang", "lot").distinct()), texts_per_language
        )
    )
    n_languages, n_texts = cutoffs.agg(count("*"), zeroifnull(F.sum("n_drawn"))).first()
    if n_languages * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{n_languages} languages need more than {MAX_CENTROIDS} centroids"
        )
    sample = lookup_join(texts, cutoffs, ["lang"]).filter("lot <= last_lot")
    ngram_counts = stash(
        sample.dropDuplicates(["lang", "lot"]).mapInArrow(
            lambda batches: map(_with_ngram_counts, batches),
            "lang string, lot bigint, features array<bigint>, counts array<bigint>",
        )
    )

    frequencies = (
        ngram_counts.select(explode("features")).groupBy("col").count().toArrow()
    )
    doc_freq = np.zeros(N_FEATURES)
    doc_freq[frequencies["col"].to_numpy()] = frequencies["count"].to_numpy()
    idf = (1 + np.log((1 + n_texts) / (1 + doc_freq))).astype(np.float32)
    clusters = ngram_counts.groupBy("lang").applyInArrow(
        lambda group: _fit_spherical_kmeans(
            group.sort_by("lot"), idf, centroids_per_language
        ),
        "lang string, radius double, centroid array<float>",
    )
    fitted = clusters.toArrow().sort_by("lang")
    centroids = arrays.unlisted(fitted["centroid"])[0].reshape(-1, N_FEATURES).T.copy()
    return LanguageModel(
        idf, centroids, fitted["lang"].to_pylist(), fitted["radius"].to_numpy()
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``.

    Predictions depend only on the full ``text``. A text is rejected if it falls outside its nearest
    centroid's radius, as very short texts and unknown languages do; ``lang_pred`` is then only a
    best guess. Ties are broken by language sort order. Null texts, texts without letters and all
    texts scored by an empty model are labelled ``und``, scored 0 and rejected. Does not trigger a
    shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf(PREDICTION_TYPE)
    def predict(texts: pa.Array) -> pa.Array:
        fitted = LanguageModel(*broadcast_model.value)
        return pa.concat_arrays(
            [_predict(chunk, fitted) for chunk in arrays.iter_slices(texts)]
        )

    return with_struct_fields(docs, predict(sanitize_text()))


def _compute_sample_cutoffs(hashes: DataFrame, sample_size: int) -> DataFrame:
    """Return the maximum and the count of each language's ``sample_size`` smallest hashes.

    Hashes are uniformly distributed, so a prefilter limits the number collected per language to
    about twice the sample size.
    """
    with_counts = lookup_join(hashes, stash(hashes.groupBy("lang").count()), ["lang"])
    expected_rank = (col("lot") / 2.0**64 + 0.5) * col("count")
    bottom_k = F.slice(sort_array(collect_list("lot")), 1, sample_size)
    return (
        with_counts.filter(expected_rank <= 2 * sample_size + 20)
        .groupBy("lang")
        .agg(array_max(bottom_k).alias("last_lot"), size(bottom_k).alias("n_drawn"))
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features, their counts, and the number of features per text."""
    code_points, sizes = arrays.casefold_code_points(texts, np.char.isalpha)
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, sizes)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(
            arrays.GOLDEN_GAMMA >> np.uint64(32)
        )
        mask = (
            row_bits[offset:] == row_bits[:-offset]
            if offset
            else code_points != arrays.SPACE
        )
        keys.append((row_bits[offset:] | hashes >> (32 - FEATURE_BITS))[mask])
    unique_keys, mask = arrays.run_length_encode(np.sort(np.concatenate(keys)))
    n_features = np.bincount(unique_keys >> FEATURE_BITS, None, len(texts))
    # After the loop, ``mask`` is reused for the n-gram counts.
    return (unique_keys & (N_FEATURES - 1)).astype(np.int64), mask, n_features


def _with_ngram_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    parts = zip(*map(_count_ngrams, arrays.iter_slices(batch["text"])))
    features, counts, sizes = map(np.concatenate, parts)
    list_columns = {
        "features": arrays.to_list_array(features, sizes),
        "counts": arrays.to_list_array(counts, sizes),
    }
    return pa.record_batch({"lang": batch["lang"], "lot": batch["lot"]} | list_columns)


def _build_tfidf_vectors(
    features: np.ndarray, counts: np.ndarray, sizes: np.ndarray, idf: np.ndarray
) -> list[_SparseVector]:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    offsets = np.cumsum(sizes)[:-1]
    pairs = zip(np.split(features, offsets), np.split(weights, offsets))
    return [(indices, values / np.sqrt(values @ values)) for indices, values in pairs]


def _cosine_similarities(
    vectors: list[_SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _compute_centroids(
    vectors: list[_SparseVector], assignments: np.ndarray
) -> np.ndarray:
    """Return L2-normalized centroids, one per column, dropping clusters that are too small."""
    sizes = np.bincount(assignments)
    sums = np.zeros((len(sizes), N_FEATURES), np.float32)
    for (features, weights), cluster in zip(vectors, assignments):
        sums[cluster, features] += weights
    sums = sums[sizes >= min(MIN_CLUSTER_SHARE * len(assignments), sizes.max())]
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return (sums / np.where(norms > 0, norms, 1)).T.copy()


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, n_clusters: int
) -> pa.Table:
    """Fit spherical k-means, initializing the centroids from the sample's first texts."""
    (features, sizes), (counts, _) = (
        arrays.unlisted(sample[n]) for n in ("features", "counts")
    )
    vectors = _build_tfidf_vectors(features, counts, sizes, idf)
    nearest = np.arange(min(n_clusters, len(vectors)))
    for _ in range(CLUSTERING_STEPS):
        centroids = _compute_centroids(vectors, nearest)
        cosines = _cosine_similarities(vectors, centroids)
        nearest = cosines.argmax(axis=1)
    cluster_ids = np.unique(nearest)
    radii = [
        float(np.quantile(1 - cosines[nearest == n, n], RADIUS_QUANTILE))
        for n in cluster_ids
    ]
    lang = pa.repeat(sample["lang"][0], len(cluster_ids))
    return pa.table(
        {"lang": lang, "radius": radii, "centroid": list(centroids.T[cluster_ids])}
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    features, counts, sizes = _count_ngrams(texts)
    cosines = _cosine_similarities(
        _build_tfidf_vectors(features, counts, sizes, model.idf), model.centroids
    )
    # Add a fallback column that argmax selects when a text has no features or the model is empty.
    cosines = np.column_stack([cosines, np.where(sizes == 0, np.inf, -np.inf)])
    nearest = cosines.argmax(axis=1)
    scores = np.where(
        nearest < len(model.languages), cosines.max(axis=1).clip(0, 1), 0.0
    )
    langs = pa.array([*model.languages, UNDETERMINED]).take(nearest)
    rejected = 1 - scores > np.append(model.radii, 0)[nearest]
    return pa.StructArray.from_arrays(
        [langs, scores, rejected], ["lang_pred", "score", "rejected"]
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    predictions = predict_languages(docs, fit_languages(docs.filter(~col("held_out"))))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")
