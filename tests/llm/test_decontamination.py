"""Compare benchmark matching with brute-force edit distance. All texts and edits are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ratingyard.llm import passage_search
from ratingyard.llm.decontamination import drop_contaminated, find_contamination
from ratingyard.llm.passage_search import MatchRules, build_index, search
from ratingyard.llm.tables import SCHEMAS
from ratingyard.sources.folders import get_total_bytes
from ratingyard.sources.workspace import get_shared_folder
from tests.build import create_df, get_physical_plan, collect_rows
from tests.llm.build import create_docs_df, generate_text, add_conflicting_columns


def min_edit_distance(passage: str, text: str) -> int:
    characters = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros_like(offsets)
    for character in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (characters != character)
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return int(costs.min())


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "ж"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(20, 7, 20, 3, 6)])
def test_search_matches_brute_force_alignment(rules, monkeypatch):
    monkeypatch.setattr(passage_search, "HITS_AT_ONCE", 500)
    rng, width = random.Random(5), rules.passage_chars
    sizes = (rules.min_chars, width - 3, width, 2 * width + 5)
    items = ["".join(rng.choices("abcж", k=size)) for size in sizes] + ["ab" * width]
    texts = [
        apply_random_edits(rng, rng.choice(items), rng.randrange(12))
        for _ in range(120)
    ]
    texts += [
        items[2][: width // 2],
        items[2][width // 2 :],
        "",
        "ab" * 200,
        "x" * 99 + items[3],
    ]
    chunks = pa.table(
        {"item_id": range(len(items)), "start": [0] * len(items), "text": items}
    )
    results = search(pa.array(texts), build_index(chunks, rules), rules).to_pylist()

    for text, matches in zip(texts, results, strict=True):
        expected = []
        for item_id, item in enumerate(items):
            last_start = max(len(item) - width, 0)
            for start in [*range(0, last_start, rules.stride), last_start]:
                passage = item[start : start + width]
                if (edits := min_edit_distance(passage, f" {text} ")) <= rules.budget(
                    len(passage)
                ):
                    expected.append((item_id, start, edits))
        assert [tuple(match.values()) for match in matches] == expected
    assert 20 < sum(map(bool, results)) < len(texts)


def find_matching_item_ids(texts, items, rules=MatchRules()):
    chunks = pa.table(
        {"item_id": range(len(items)), "start": [0] * len(items), "text": items}
    )
    results = search(pa.array(texts), build_index(chunks, rules), rules).to_pylist()
    return [{match["item_id"] for match in matches} for matches in results]


def test_finds_short_excerpt_at_any_offset():
    item = "".join(random.Random(9).choices("abcdefgh", k=200))
    excerpts = [
        f"{'x' * 20}{item[start : start + 59]}{'x' * 20}" for start in range(142)
    ]
    assert find_matching_item_ids(excerpts, [item]) == [{0}] * len(excerpts)


def test_finds_copies_with_evenly_spaced_edits_within_budget():
    rng, items, copies = random.Random(10), [], []
    for size in range(65, 450):
        items.append("".join(rng.choices("abcdefgh", k=size)))
        edit_positions = [pos for pos in range(size) if pos % 64 >= 58][
            : size * 8 // 100
        ]
        copies.append(
            "".join(
                "x" if n in edit_positions else char for n, char in enumerate(items[-1])
            )
        )
    assert find_matching_item_ids(copies, items) == [{n} for n in range(len(items))]


def test_finds_short_item_with_middle_word_replaced(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(15)]
    texts = [" ".join([*words[:7], "x" * size, *words[8:]]) for size in (6, 8, 9)]
    benchmark = create_df(spark, SCHEMAS["benchmark"], [(1, " ".join(words))])
    actual = collect_rows(
        find_contamination(create_docs_df(spark, texts), benchmark), "doc_id", "matches"
    )
    assert [[match["edits"] for match in matches] for _, matches in sorted(actual)] == [
        [6],
        [8],
        [],
    ]


@pytest.mark.parametrize("index_chars", [10**6, 8_000])
def test_finds_injected_passages_with_single_or_multiple_indexes(spark, index_chars):
    rng = random.Random(6)
    short_item = generate_text(rng, 25, "bb")
    long_item = generate_text(rng, 3_000, "cc")
    items = [
        (1, short_item),
        (1, short_item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "ka"),
    ]
    expected = {
        generate_text(rng, 80_000) + " " + short_item.upper(): {1},
        re.sub(r"\W+", " !!\n", short_item): {1},
        apply_random_edits(rng, short_item, 4): {1},
        f"{short_item} {long_item[4_050:4_150]}": {1, None},
        long_item[-70:]: {None},
        generate_text(rng, 500, "bb") + " ka": set(),
        "": set(),
        None: set(),
    }
    docs = add_conflicting_columns(
        create_docs_df(spark, list(expected)), "matches", "item_id"
    )
    result = find_contamination(
        docs, create_df(spark, SCHEMAS["benchmark"], items), index_chars=index_chars
    )
    matches_per_doc = [
        matches for _, matches in sorted(collect_rows(result, "doc_id", "matches"))
    ]
    assert [
        {match["item_id"] for match in matches} for matches in matches_per_doc
    ] == list(expected.values())


def test_multiple_indexes_do_not_materialize_documents(spark, as_if_large):
    rng = random.Random(8)
    items = [(n, generate_text(rng, 30, "bb")) for n in range(6)]
    texts = (
        [generate_text(rng, 20_000) for _ in range(10)] + [items[0][1]] * 50 + [None]
    )
    docs = add_conflicting_columns(
        create_docs_df(spark, texts), "key", "row", "findings"
    )
    n_bytes_before = get_total_bytes(spark, get_shared_folder(spark))
    result = find_contamination(
        docs, create_df(spark, SCHEMAS["benchmark"], items), index_chars=500
    )
    assert result.columns == [*docs.columns, "matches"]
    has_matches = [
        bool(matches)
        for _, matches in sorted(collect_rows(result, "doc_id", "matches"))
    ]
    assert has_matches == [text == items[0][1] for text in texts]
    assert get_total_bytes(spark, get_shared_folder(spark)) - n_bytes_before < len(
        texts[0]
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_text(random.Random(7), 30)
    docs = add_conflicting_columns(
        create_docs_df(spark, [item, "clean", None]), "matches", "_matches"
    )
    docs = docs.union(docs)
    benchmark = create_df(spark, SCHEMAS["benchmark"], [(1, item)])
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and "Exchange" not in get_physical_plan(clean)
    assert sorted(collect_rows(clean, "doc_id")) == [(1,), (1,), (2,), (2,)]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 6
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
