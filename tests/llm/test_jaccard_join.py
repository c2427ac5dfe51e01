"""Compare the Jaccard similarity join with a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ratingyard.llm.arrays import mix64
from ratingyard.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    similar_groups,
    find_similar_pairs,
)
from ratingyard.llm.prefixes import SimilarityConfig, prefix_signatures
from tests.build import create_df, collect_rows
from tests.compare import assert_same_rows
from tests.llm.build import (
    ascii_lower,
    create_docs_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate near-duplicate clusters by lightly editing earlier texts, then add edge cases."""
    rng, texts = random.Random(seed), []
    for n_words, n_copies in [
        (3, 8),
        (9, 20),
        (30, 40),
        (66, 60),
        (130, 40),
        (400, 10),
    ]:
        cluster = [generate_text(rng, n_words).split()]
        for _ in range(n_copies):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = rng.choices(
                    "xyz", k=rng.randrange(3)
                )
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    long_text = generate_text(rng, 60_000)
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "É b",
        "é b",
        "a b\0",
        "a " * 9,
        "a " * 50,
    ]
    return [
        *texts,
        *edge_cases,
        long_text,
        long_text + " more",
        "w" * 300_000,
        "w" * 300_001,
    ]


def brute_force_similar_pairs(texts, similarity):
    width, shingle_sets = similarity.shingle_words, []
    for words in (split_words(ascii_lower(text)) for text in texts):
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    links = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            links[i, j] = overlap / (len(left) + len(right) - overlap)
    return shingle_sets, links


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_similar_sets_share_a_prefix_signature(percent):
    rng = np.random.default_rng(percent)
    similarity = SimilarityConfig(1, percent, (1, 2))
    n_matched = 0
    for _ in range(600):
        n_common = int(rng.choice([1, 2, 3, 5, 8, 15, 31, 60, 200]))
        n_extra = rng.integers(0, n_common * (100 - percent) // percent + 1)
        extra_counts = sorted(rng.multinomial(n_extra, rng.dirichlet([1, 1])))
        tokens = mix64(rng.integers(0, 2**63, n_common + n_extra).astype(np.uint64))
        levels = np.append(
            rng.integers(rng.integers(1, 4), 4, n_common), rng.integers(0, 4, n_extra)
        )
        extra_indices = np.split(
            np.arange(n_common, n_common + n_extra), extra_counts[:1]
        )
        signatures = []
        for indices in (
            np.append(np.arange(n_common), extra) for extra in extra_indices
        ):
            shared = indices[levels[indices] > 0]
            signatures.append(
                prefix_signatures(
                    tokens[shared], levels[shared], len(indices), similarity
                )
            )
        (smaller, n_leading), (larger, _) = signatures
        n_matched += bool(set(smaller[:n_leading]) & set(larger))
    assert n_matched == 600


def test_frequent_tokens_alone_produce_no_candidate_pairs():
    similarity = SimilarityConfig(1, 80, (1,))
    tokens = mix64(np.arange(1, 40, dtype=np.uint64))
    shared_token = np.sort(tokens)[:1]
    token_sets = (
        np.append(shared_token, half) for half in np.split(np.sort(tokens)[1:], 2)
    )
    left, right = (
        prefix_signatures(token_set, np.full(20, 9), 20, similarity)[0]
        for token_set in token_sets
    )
    assert len(left) and not set(left) & set(right)


def test_groups_match_brute_force_with_small_blocks_and_hot_keys(spark, as_if_large):
    texts = generate_near_duplicates(1)
    similarity = SimilarityConfig(4, 85, (2, 4))
    shingle_sets, links = brute_force_similar_pairs(texts, similarity)
    component_ids = list(range(len(texts)))
    for i, j in links:
        low, high = sorted((component_ids[i], component_ids[j]))
        component_ids = [low if label == high else label for label in component_ids]
    docs = add_conflicting_columns(
        create_docs_df(spark, texts), "text_id", "size", "component_id"
    )
    actual = sorted(collect_rows(similar_groups(docs, similarity, block_tokens=1_000)))
    assert actual == [
        (i, len(shingle_sets[i]), component_ids[i]) for i in range(len(texts))
    ]


def test_pairs_match_brute_force_for_distinct_texts(spark):
    texts = list(dict.fromkeys(filter(None, generate_near_duplicates(2))))
    similarity = SimilarityConfig(2, 70, (1, 3))
    members, links = find_similar_pairs(
        create_docs_df(spark, texts), similarity, block_tokens=2_000
    )
    doc_ids = dict(collect_rows(members, "text_id", "doc_id"))
    actual = [
        (*sorted((doc_ids[src], doc_ids[dst])), jaccard)
        for src, dst, jaccard in collect_rows(links)
    ]
    assert_same_rows(
        actual,
        [
            (*pair, j)
            for pair, j in brute_force_similar_pairs(texts, similarity)[1].items()
        ],
    )


def test_link_counts_include_duplicates_but_not_blank_texts(spark):
    texts = generate_near_duplicates(3)
    expected = Counter(
        doc_id
        for link in brute_force_similar_pairs(texts, SimilarityConfig())[1]
        for doc_id in link
    )
    docs = add_conflicting_columns(
        create_docs_df(spark, texts), "count", "n_links", "partner"
    )
    assert sorted(collect_rows(count_links(docs))) == [
        (i, expected[i]) for i in range(len(texts))
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(random.Random(seed), 80) for seed in range(3))
    expected = [(2, first), (2, second), (None, third), (7, None), (8, ""), (9, "")]
    rows = [
        *expected,
        (2, first),
        (5, first + " more"),
        (None, first),
        (6, second.upper()),
    ]
    docs = add_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "_key", "text_id"
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(collect_rows(result, "doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert similar_groups(create_docs_df(spark, [])).count() == 0
