"""Compare language model scores with a byte-level PPM reference using explicit exclusion sets."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from ratingyard.llm.lm_scoring import score_texts
from tests.build import create_df, collect_rows
from tests.compare import assert_same_rows
from tests.llm.build import (
    ascii_lower,
    create_docs_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def extract_ngrams(text, order):
    padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return [
        (padded[end - order : end], padded[end]) for end in range(order, len(padded))
    ]


def compute_reference_scores(rows, order):
    training_texts = [text for _, text, is_training in rows if is_training]
    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        ngram for text in training_texts for ngram in extract_ngrams(text, order)
    ):
        for start in range(order + 1):
            next_byte_counts[context[start:]][byte] += 1

    @cache
    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (next_byte_counts[context[n:]] for n in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    for context, _ in extract_ngrams("ka lox", order):
        assert sum(probability(context, byte) for byte in range(256)) == pytest.approx(
            1
        )

    word_counts = Counter(
        word
        for text in training_texts
        for word in [*split_words(ascii_lower(text)), None]
    )
    for doc_id, text, is_training in rows:
        counts = [word_counts[word] for word in [*split_words(ascii_lower(text)), None]]
        unigram_score = sum(
            log10((n + 1) / (word_counts.total() + len(word_counts) + 1))
            for n in counts
        )
        ngram_score = sum(
            log10(probability(*ngram)) for ngram in extract_ngrams(text, order)
        )
        yield doc_id, not is_training, len(counts), sum(
            map(bool, counts)
        ), word_counts.total(), unigram_score, ngram_score


@pytest.mark.parametrize(("order", "broadcast_rows"), [(4, 300), (2, 10**6), (0, 0)])
def test_scores_match_reference_for_any_broadcast_limit(spark, order, broadcast_rows):
    rng = random.Random(9)
    rows = [
        (n, generate_text(rng, rng.randrange(60), rng.choice(["aa", "bb"])), n % 4 > 0)
        for n in range(60)
    ]
    rows += [
        (60, None, True),
        (61, "", False),
        (62, " \t", None),
        (63, generate_text(rng, 30, "cc"), False),
    ]
    rows += [
        rows[1],
        (1, "Other 😀\0 text", True),
        (None, generate_text(rng, 50_000), False),
    ]
    docs = add_conflicting_columns(
        create_df(spark, "doc_id bigint, text string, use boolean", rows),
        "key",
        "score",
    )
    scores = score_texts(docs, col("use"), order, broadcast_rows).drop("bits_per_byte")
    assert_same_rows(collect_rows(scores), compute_reference_scores(rows, order))


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(create_docs_df(spark, ["ab"]), lit(False), order=1)
    assert_same_rows(
        collect_rows(untrained_scores), [(0, True, 2, 0, 0, 0.0, -3 * log10(256), 8.0)]
    )
    assert score_texts(create_docs_df(spark, []), lit(True), order=1).count() == 0
