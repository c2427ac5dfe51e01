"""Compare quality metrics with a pure Python reference. The low-quality texts are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest

from ratingyard.llm import quality_rules
from ratingyard.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityRules,
    drop_low_quality,
    judge_quality,
)
from ratingyard.operators.rows import top_per_group
from tests.build import create_df, collect_rows
from tests.compare import assert_same_rows
from tests.llm.build import (
    SYLLABLES,
    generate_text,
    add_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id bigint, lang string, text string"


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(11)
    fragments = [
        "a ",
        "b ",
        "a b c d e f g h\n",
        "\n",
        "\r\n",
        "\t",
        "😀",
        "\xa0",
        "#<",
        "A,",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", " \n \n", "a " * 8, "a " * 9, generate_text(rng, 40_000) * 2]
    rows = [(n, rng.choice(["aa", None]), text) for n, text in enumerate(texts)]
    rows += [rows[0], (None, "rare", "no id")]
    result = judge_quality(
        add_conflicting_columns(
            create_df(spark, DOCS_SCHEMA, rows), "key", "words", "kept"
        )
    )
    expected = [(doc_id, *compute_reference_metrics(text)) for doc_id, _, text in rows]
    assert_same_rows(
        collect_rows(result, "doc_id", *METRIC_COLUMNS, "base_failed"), expected
    )


def test_keeps_only_clean_texts_despite_many_low_quality_duplicates(spark, as_if_large):
    rng = random.Random(12)
    languages = enumerate(["aa", "cc"] * 60)
    clean = [
        (n, lang, generate_text(rng, rng.randint(25, 400), lang))
        for n, lang in languages
    ]
    clean += [
        clean[0],
        (None, None, generate_text(rng, 90, "bb")),
        (120, "rare", generate_text(rng, 90, "bb")),
    ]
    words = generate_text(rng, 300).split()
    low_quality = [
        "!! ".join(words).upper(),
        " | ".join(words),
        generate_text(rng, 300, "bb"),
        "too short",
        None,
    ]
    rows = clean + [
        (200, "aa", text) for text in low_quality + ["### ".join(words)] * 300
    ]
    docs = add_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows), "_key", "kept")
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(collect_rows(filtered, "doc_id", "lang", "text"), clean)


def test_near_duplicates_do_not_dominate_reference_corpus(spark):
    rng = random.Random(14)
    clean = [(n, "aa", generate_text(rng, rng.randint(100, 400))) for n in range(60)]
    spam_words = [f"{word.upper()}!!" for word in generate_text(rng, 120).split()]
    near_duplicates = []
    for n in range(100, 1_300):
        pos = rng.randrange(len(spam_words))
        near_duplicates.append(
            (n, "aa", " ".join([*spam_words[:pos], f"#{n}", *spam_words[pos + 1 :]]))
        )
    filtered = drop_low_quality(create_df(spark, DOCS_SCHEMA, clean + near_duplicates))
    assert sorted(collect_rows(filtered, "doc_id")) == [row[:1] for row in clean]


def generate_text_with_common_words(rng, n_words, common_fraction):
    """Generate synthetic text, drawing about `common_fraction` of it from 24 common words."""
    common_words = [
        first + second
        for first in SYLLABLES["aa"][:4]
        for second in SYLLABLES["aa"][:6]
    ]
    weights = [1 / (rank + 3) for rank in range(len(common_words))]
    return " ".join(
        (
            rng.choices(common_words, weights)[0]
            if rng.random() < common_fraction
            else "".join(rng.choices(SYLLABLES["aa"], k=rng.choice([3, 4])))
        )
        for _ in range(n_words)
    )


def test_rejects_short_texts_without_common_words_but_keeps_short_prose(spark):
    rng = random.Random(15)
    lengths = [round(25 * 2 ** rng.uniform(0, 4)) for _ in range(400)] + [5_000]
    clean = [
        (n, "aa", generate_text_with_common_words(rng, size, 0.23))
        for n, size in enumerate(lengths)
    ]
    sizes = 90, 100, 110, 200, 300, 40, 60
    low_quality = [
        (-size, "aa", generate_text_with_common_words(rng, size, 0)) for size in sizes
    ]
    low_quality.append(
        (-3_000, "aa", generate_text_with_common_words(rng, 3_000, 0.01))
    )
    result = judge_quality(create_df(spark, DOCS_SCHEMA, clean + low_quality))
    assert sorted(collect_rows(result.filter("NOT kept"), "doc_id")) == sorted(
        row[:1] for row in low_quality
    )


def compute_reference_common_words(rows, top_n):
    for lang in {lang for _, lang, text in rows if split_words(text)}:
        counts = Counter(
            word
            for _, row_lang, text in rows
            if row_lang == lang
            for word in split_words(text)
        )
        ranked = sorted(
            filter(str.isalpha, counts), key=lambda word: (-counts[word], word)
        )
        yield lang, ",".join(sorted(ranked[:top_n]))


def test_rare_words_are_pruned_before_ranking(spark, as_if_large, monkeypatch):
    candidate_counts = []

    def spy_top_per_group(counts, *args):
        if "word" in counts.columns:
            candidate_counts.append(counts.count())
        return top_per_group(counts, *args)

    monkeypatch.setattr(quality_rules, "top_per_group", spy_top_per_group)
    rng = random.Random(16)
    rows = [
        (n, rng.choice(["aa", None]), generate_text_with_common_words(rng, 300, 0.23))
        for n in range(200)
    ]
    common_words = quality_rules._find_common_words(
        create_df(spark, DOCS_SCHEMA, rows), 24
    )

    assert_same_rows(
        collect_rows(common_words, "language.lang", "common"),
        compute_reference_common_words(rows, 24),
    )
    assert (
        sum(candidate_counts)
        < len({(lang, word) for _, lang, text in rows for word in text.split()}) / 5
    )


@pytest.mark.parametrize("size", [1, 24])
def test_common_words_are_exact_without_heavy_hitters(spark, size):
    rng = random.Random(17)
    tied_words = " ".join(map("".join, product("abcdefgh", repeat=4)))
    numbers = " ".join(map(str, range(300)))
    rows = [
        (1, "tied", tied_words),
        (2, None, tied_words),
        (3, "few", "b a b"),
        (4, "digits", numbers),
    ]
    rows += [(5, "buried", numbers)] * 9 + [(5, "buried", "rare words words")]
    rows += [
        (6, "blank", " "),
        (6, "blank", ""),
        (None, "blank", None),
        (7, "aa", None),
    ]
    rows += [
        (n, "aa", generate_text_with_common_words(rng, 300, 0.23)) for n in range(8, 60)
    ]
    common_words = quality_rules._find_common_words(
        create_df(spark, DOCS_SCHEMA, rows), size
    )
    assert_same_rows(
        collect_rows(common_words, "language.lang", "common"),
        compute_reference_common_words(rows, size),
    )


def test_computes_distances_to_trusted_corpus(spark):
    trusted = create_df(spark, DOCS_SCHEMA, [(0, "aa", "a b ")])
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(0, "aa", "b a "), (1, "aa", "1 2 "), (2, "aa", "A"), (3, "bb", "a b")],
    )
    rules = QualityRules(min_words=1, min_words_to_compare=2, min_reference_texts=1)
    actual = collect_rows(
        judge_quality(docs, trusted, rules), "doc_id", "char_distance", "word_distance"
    )
    assert_same_rows(
        actual, [(0, 0.0, 0.0), (1, 0.5**0.5, 1.0), (2, 1.0, None), (3, None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(create_df(spark, DOCS_SCHEMA, [])).count() == 0
