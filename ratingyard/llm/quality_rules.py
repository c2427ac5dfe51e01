"""Text quality filters that use only built-in Spark expressions.

Each text's character-class and common-word histograms are compared with its language's reference
histograms by Jensen-Shannon distance. Finding the common words takes two scans and profiling takes
a third. References are built from the profiles alone, so the text column is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    find_in_set,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    percentile,
    regexp_count,
    regexp_replace,
    replace,
    signum,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from ratingyard.llm.columns import WORD_PATTERN, let, total, sanitize_text, words
from ratingyard.llm.tables import load_corpus_table
from ratingyard.operators.joins import lookup_join
from ratingyard.operators.rows import top_per_group, with_column_no_inline
from ratingyard.sources.workspace import stash

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"
BLANKS_AND_PLAIN_LETTERS = r"[a-z\x20\x09-\x0D]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Count each number as one character, since its digits are not independent. Otherwise a single
# phone number would make a short text an outlier.
NON_LEADING_DIGITS = r"(?<=\p{N})\p{N}+"
# Uppercase, digits, punctuation and symbols. Whitespace, other letters and "other" add three classes.
CHAR_CLASS_PATTERNS = (r"[\p{Lu}\p{Lt}]", r"\p{N}", "[.,;:。、，]", "[!?]", SYMBOLS)
N_CHAR_CLASSES = len(CHAR_CLASS_PATTERNS) + 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Texts count as similar in length if they fall in the same or adjacent length bands.
BANDS_PER_DOUBLING = 2
ALL_LENGTHS = -2
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Standard deviation floor, since templated texts may have no variance. Real prose varies more.
MIN_SPREAD = 0.1
# Each language's words are hashed into this many of the N_BUCKETS buckets shared by all languages.
BUCKETS_PER_LANGUAGE = 2**12
N_BUCKETS = 2**18
# Search extra buckets, since some of the largest are dominated by numbers or punctuation.
BUCKETS_PER_COMMON_WORD = 4


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    Distances range from 0 to 1. To allow for sampling noise in small histograms, each squared
    threshold is increased by ``chance_allowance`` times the ratio of bins to observations. Common
    words are compared only for texts with at least ``min_words_to_compare`` words, and a reference
    is used only if it is built from at least ``min_reference_texts`` deduplicated texts.

    That allowance is so lenient for short texts that it is only an upper bound for common words.
    Their threshold is learned: ``max_word_spreads`` standard deviations above the median distance
    of the language's reference texts of similar length. With fewer than ``min_spread_texts`` such
    texts, it falls back to texts of all lengths, and then to the upper bound alone. A threshold
    for the overall shortfall of common words is learned in the same way.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    n_common_words: int = 24
    max_char_distance: float = 0.17
    max_word_distance: float = 0.3
    chance_allowance: float = 0.5
    min_words_to_compare: int = 40
    min_reference_texts: int = 10
    max_word_spreads: float = 4.0
    min_spread_texts: int = 30


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, the quality metrics of its ``text`` and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words`` (words in eight-word windows that occur more
    than once), ``char_distance`` and ``word_distance``. ``base_failed`` flags texts that are too
    short or too repetitive, including null and empty texts.

    The reference for each ``lang`` is fitted on ``trusted``, which defaults to ``docs``. Texts with
    a null language could be in any language, so only their characters are compared. A distance is
    null if there is no reference or the text has too few words; a null distance never rejects a row.
    """
    common_words, reference_profiles, references = _fit_references(
        docs if trusted is None else trusted, rules
    )
    profiles = (
        reference_profiles
        if trusted is None
        else _build_profiles(docs, common_words, rules)
    )
    return _with_verdicts(profiles, references, rules).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with their columns unchanged.

    Profiles are recomputed during the scan, since joining texts to their verdicts would shuffle them.
    """
    common_words, _, references = _fit_references(
        docs if trusted is None else trusted, rules
    )
    verdicts = _with_verdicts(
        _build_profiles(docs, common_words, rules), references, rules
    )
    return verdicts.filter("kept").select("row.*")


def _language_key() -> Column:
    """Return a null-safe join key for ``lang``. Unlike nulls, structs of null compare equal."""
    return struct("lang").alias("language")


def _fit_references(
    docs: DataFrame, rules: QualityRules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute and materialize the common words, profiles and references of a corpus."""
    common_words = stash(_find_common_words(docs, rules.n_common_words))
    profiles = stash(_build_profiles(docs, common_words, rules).drop("row"))
    return common_words, profiles, stash(_build_reference_histograms(profiles, rules))


def _with_verdicts(
    profiles: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    joined = lookup_join(profiles, references, ["language"], "left")
    has_enough_words = col("n_words") >= rules.min_words_to_compare
    can_compare_words = col("language.lang").isNotNull() & has_enough_words
    distances = {
        "char_distance": _jensen_shannon("class_counts", "usual_classes"),
        "word_distance": when(
            can_compare_words, _jensen_shannon("word_counts", "usual_words")
        ),
    }
    passes_checks = ~(
        col("base_failed") | _is_char_outlier(rules) | _is_word_outlier(rules)
    )
    return with_column_no_inline(joined.withColumns(distances), "kept", passes_checks)


def _is_char_outlier(rules: QualityRules) -> Column:
    return _exceeds_distance_limit(
        "char_distance", rules.max_char_distance, "class_counts", rules
    )


def _is_word_outlier(rules: QualityRules) -> Column:
    bands = _length_band(), lit(ALL_LENGTHS)
    thresholds = coalesce(*(try_element_at("word_limits", band) for band in bands))
    # Topic and style do not average out with length, so stop tightening at the median length.
    scale = sqrt(least("n_words", thresholds["usual_length"]))
    distance = col("word_distance")
    exceeds_distance = scale * distance > thresholds["distance"]
    exceeds_shortfall = distance.isNotNull() & (
        scale * _common_word_shortfall() > thresholds["shortfall"]
    )
    exceeds_max = _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, "word_counts", rules
    )
    return exceeds_max | coalesce(exceeds_distance | exceeds_shortfall, lit(False))


def _common_word_shortfall() -> Column:
    """Return the word distance with all common words in one bin; negative if overrepresented.

    Two bins have far less sampling noise than many, so this detects a shortfall even in short texts.
    """

    def to_two_bins(counts: str) -> Column:
        other_share = try_divide(element_at(counts, -1), total(col(counts), "double"))
        return let(other_share, lambda share: array(1 - share, share))

    observed = to_two_bins("word_counts")
    reference = to_two_bins("usual_words")
    return let(
        observed,
        lambda p: let(reference, lambda q: signum(q[0] - p[0]) * _jensen_shannon(p, q)),
    )


def _length_band() -> Column:
    return floor(BANDS_PER_DOUBLING * log2("n_words")).cast("int")


def _exceeds_distance_limit(
    distance: str, limit: float, counts: str, rules: QualityRules
) -> Column:
    n_observed = total(col(counts), "double")
    noise_allowance = rules.chance_allowance * try_divide(F.size(counts), n_observed)
    return coalesce(col(distance) ** 2 > limit**2 + noise_allowance, lit(False))


def _find_common_words(docs: DataFrame, size: int) -> DataFrame:
    """Return each language's most frequent alphabetic words, case-sensitive and comma-separated.

    Nearly all distinct words are rare, so only those in a language's largest hash buckets are
    counted individually. The smallest of these buckets bounds the count of any other word. If that
    bound cannot rule them out, all of the language's words are counted, so results are always exact.
    """
    texts = docs.select("lang", _language_key(), "text")
    n_top_buckets = BUCKETS_PER_COMMON_WORD * size
    bucket_counts = _explode_words(texts).groupBy("lang", "bucket").count()
    top_buckets = stash(
        top_per_group(bucket_counts, ["lang"], [desc("count")], n_top_buckets, "rank")
    )
    # Safe to broadcast: at most N_BUCKETS rows, regardless of the number of texts and languages.
    bucket_ids = broadcast(top_buckets.select("bucket").distinct())
    top_words = stash(
        _select_top_words(
            _explode_words(texts).join(bucket_ids, "bucket", "left_semi"), size
        )
    )

    bounds = top_buckets.filter(col("rank") == n_top_buckets).select(
        _language_key(), "count"
    )
    to_recount = bounds.join(top_words, "language").filter(
        col("last_count") <= col("count")
    )
    if not to_recount.isEmpty():
        languages = stash(to_recount.select("language"))
        all_words = _explode_words(
            lookup_join(texts, languages, ["language"], "left_semi")
        )
        top_words = top_words.join(languages, "language", "left_anti").union(
            _select_top_words(all_words, size)
        )
    return top_words.select("language", "common")


def _explode_words(texts: DataFrame) -> DataFrame:
    """Return one row per ``word`` occurrence, with its ``lang`` and hash ``bucket``."""
    local_bucket = F.hash("word").bitwiseAND(BUCKETS_PER_LANGUAGE - 1)
    bucket = F.hash("lang", local_bucket).bitwiseAND(N_BUCKETS - 1)
    exploded = texts.select("lang", explode(words(sanitize_text())).alias("word"))
    return exploded.withColumn("bucket", bucket)


def _select_top_words(occurrences: DataFrame, size: int) -> DataFrame:
    """Return each language's ``common`` words and their lowest count, ``last_count`` (0 if too few)."""
    counts = occurrences.groupBy("lang", "word").count()
    # Rank by this flag instead of filtering, so the regex runs per distinct word, not per occurrence.
    counts = counts.withColumn("is_plain", col("word").rlike(r"^[\p{L}\p{M}]+$"))
    ranked = top_per_group(
        counts, ["lang"], [desc("is_plain"), desc("count"), "word"], size, "rank"
    )
    alphabetic_words = sort_array(collect_list(when(col("is_plain"), col("word"))))
    last_count = when(col("is_plain") & (col("rank") == size), col("count")).otherwise(
        0
    )
    return ranked.groupBy(_language_key()).agg(
        array_join(alphabetic_words, ",").alias("common"),
        F.max(last_count).alias("last_count"),
    )


def _build_profiles(
    docs: DataFrame, common_words: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each row's metrics and two histograms, in stages so intermediate columns are reused."""
    row = struct("*").alias("row")
    texts = docs.select(row, "doc_id", _language_key(), sanitize_text().alias("text"))
    ranks = transform(
        "words", lambda word: find_in_set(word, coalesce("common", lit("")))
    )
    features = (
        lookup_join(texts, common_words, ["language"], "left")
        .withColumns({"words": words(col("text")), "n_chars": length("text")})
        .withColumns(
            {
                "n_words": F.size("words"),
                "word_chars": length(array_join("words", "")),
                "marks": regexp_replace("text", BLANKS_AND_PLAIN_LETTERS, " "),
                "lines": F.filter(
                    split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
                "ranks": array_remove(ranks, 0),
                "windows": _window_hashes(col("words")),
            }
        )
        .withColumn("n_letters", col("word_chars") - length(replace("marks", lit(" "))))
        .withColumn("marks", regexp_replace("marks", f"{NON_LEADING_DIGITS}| ", ""))
    )
    pattern_counts = {
        pattern: regexp_count("marks", lit(pattern)) for pattern in CHAR_CLASS_PATTERNS
    }
    n_words = col("n_words")
    word_chars = col("word_chars")
    n_whitespace = col("n_chars") - word_chars
    n_letters = col("n_letters")
    class_counts = [n_whitespace, n_letters, *pattern_counts.values()]
    common_counts = [
        F.size("ranks") - F.size(array_remove("ranks", rank + 1))
        for rank in range(rules.n_common_words)
    ]
    n_dup_lines = F.size("lines") - F.size(array_distinct("lines"))
    metrics = (
        n_words,
        word_chars,
        pattern_counts[SYMBOLS],
        n_dup_lines,
        _count_repeated_words(col("windows")),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    profiles = features.select(
        "row",
        "doc_id",
        coalesce(array_min("windows"), xxhash64("text")).alias("least_window"),
        coalesce(array_max("windows"), xxhash64("text")).alias("greatest_window"),
        "language",
        *(
            value.cast("bigint").alias(name)
            for name, value in zip(METRIC_COLUMNS, metrics)
        ),
        array(*class_counts).alias("class_counts"),
        array(*common_counts).alias("word_counts"),
        (n_whitespace + n_letters + length("marks")).alias("n_classified"),
    )
    return profiles.withColumns(
        {
            "class_counts": _append_remainder_bin("class_counts", "n_classified"),
            "word_counts": _append_remainder_bin("word_counts", "n_words"),
            "base_failed": (n_words < rules.min_words) | is_repetitive,
        }
    )


def _append_remainder_bin(counts: str, n_all: str) -> Column:
    """Append a final bin to ``counts`` so that the histogram sums to ``n_all``."""
    bins = col(counts).cast("array<bigint>")
    return concat(bins, array(col(n_all) - total(bins)))


def _build_reference_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Build per-language reference histograms that are robust to outliers and heavy duplication.

    Character classes use their median shares. Common-word counts are summed over the texts that
    are not character outliers, and the same texts determine the common-word thresholds.
    """
    deduplicated = stash(
        _average_near_duplicates(profiles.filter(~col("base_failed")), rules)
    )
    # An exact median keeps a count per distinct value, so round to bound the aggregation state.
    medians = [
        F.median(F.round(col("shares")[index], 3)) for index in range(N_CHAR_CLASSES)
    ]
    char_references = stash(
        deduplicated.withColumn("shares", _shares("class_counts"))
        .groupBy("language")
        .agg(array(*medians).alias("usual_classes"), F.count("*").alias("n_texts"))
        .filter(col("n_texts") >= rules.min_reference_texts)
    )
    sums = [
        F.sum(col("word_counts")[index]) for index in range(rules.n_common_words + 1)
    ]
    inliers = stash(
        lookup_join(deduplicated, char_references, ["language"])
        .withColumn("char_distance", _jensen_shannon("class_counts", "usual_classes"))
        .filter(~_is_char_outlier(rules))
        .select("language", "word_counts")
    )
    word_references = stash(
        inliers.groupBy("language").agg(array(*sums).alias("usual_words"))
    )
    thresholds = _compute_word_thresholds(
        lookup_join(inliers, word_references, ["language"]), rules
    )
    return char_references.join(word_references, "language", "left").join(
        thresholds, "language", "left"
    )


def _compute_word_thresholds(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a per-language map from length band to ``usual_length`` and two thresholds.

    The thresholds apply to ``distance`` and ``shortfall`` scaled by the square root of the word
    count, which makes sampling noise roughly independent of length. Standard deviations are
    estimated from the interquartile range, which is robust to outliers.
    """

    def compute_threshold(name: str) -> Column:
        q1, median, q3 = (col(name)[index] for index in range(3))
        stddev = greatest((q3 - q1) / NORMAL_IQR, lit(MIN_SPREAD))
        return (median + rules.max_word_spreads * stddev).alias(name)

    metrics = {
        "distance": _jensen_shannon("word_counts", "usual_words"),
        "shortfall": _common_word_shortfall(),
    }
    bands = array(*(_length_band() + offset for offset in (-1, 0, 1)), lit(ALL_LENGTHS))
    entry = struct("band", struct("usual_length", *map(compute_threshold, metrics)))
    return (
        texts.withColumn("n_words", F.round(total(col("word_counts"), "double")))
        .filter(col("n_words") >= rules.min_words_to_compare)
        .withColumns(
            {
                name: F.round(metric * sqrt("n_words"), 2)
                for name, metric in metrics.items()
            }
        )
        .withColumn("band", explode(array_compact(bands)))
        .groupBy("language", "band")
        .agg(
            *(percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in metrics),
            F.median("n_words").alias("usual_length"),
            F.count("*").alias("n_texts"),
        )
        .filter(col("n_texts") >= rules.min_spread_texts)
        .groupBy("language")
        .agg(map_from_entries(collect_list(entry)).alias("word_limits"))
    )


def _average_near_duplicates(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Collapse each group of exact and near duplicates into its mean histograms.

    A text's minimum window hash is a MinHash, shared by most of its near duplicates. Grouping again
    by the maximum hash catches most of those whose edits changed the minimum.
    """
    histogram_sizes = {
        "class_counts": N_CHAR_CLASSES,
        "word_counts": rules.n_common_words + 1,
    }
    means = [
        array(
            *(F.sum(col(name)[index]) / F.count("*") for index in range(n_bins))
        ).alias(name)
        for name, n_bins in histogram_sizes.items()
    ]
    return (
        profiles.groupBy("language", "least_window")
        .agg(F.max("greatest_window").alias("greatest_window"), *means)
        .groupBy("language", "greatest_window")
        .agg(*means)
    )


def _shares(counts: str | Column) -> Column:
    n_all = total(col(counts) if isinstance(counts, str) else counts, "double")
    return let(
        n_all,
        lambda divisor: transform(counts, lambda count: try_divide(count, divisor)),
    )


def _jensen_shannon(first: str | Column, second: str | Column) -> Column:
    """Return the base-2 Jensen-Shannon distance, or null if either histogram is null or all zeros."""

    def divergence(p: Column, q: Column) -> Column:
        p_term, q_term = (
            when(prob == 0, 0.0).otherwise(prob * log2(2 * prob / (p + q)))
            for prob in (p, q)
        )
        return (p_term + q_term) / 2

    return sqrt(
        F.abs(total(zip_with(_shares(first), _shares(second), divergence), "double"))
    )


def _window_hashes(tokens: Column) -> Column:
    """Compute a 64-bit hash per sliding window by pairing words, then 2-grams, then 4-grams."""

    def double_width(windows: Column, width: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            n_pairs = F.size(values) - width
            halves = F.slice(values, 1, n_pairs), F.slice(values, width + 1, n_pairs)
            return zip_with(*halves, lambda left, right: xxhash64(left, right))

        return let(windows, hash_pairs)

    return when(
        F.size(tokens) >= WINDOW_WORDS,
        double_width(double_width(double_width(tokens, 1), 2), 4),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Texts without duplicates skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            before = get(sorted_windows, index - 1)
            after = get(sorted_windows, index + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(WINDOW_WORDS))

        return total(transform(starts, count_newly_covered))

    indexed = transform(
        windows, lambda h, index: struct(h.alias("hash"), index.alias("start"))
    )
    n_covered = let(
        let(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(F.size(array_distinct(windows)) < F.size(windows), n_covered).otherwise(
        0
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and verdict, using references fitted on all documents."""
    return judge_quality(load_corpus_table(spark, data_dir, "documents"))
