"""Tests for language identification on held-out texts."""

import random

import pyarrow.parquet as pq

from ratingyard.llm.language_id import (
    fit_languages,
    predict_languages,
    predicted_languages,
)
from tests.build import create_df, collect_rows
from tests.llm.build import create_docs_df, generate_text, add_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"


def predictions(spark, texts, model):
    docs = add_conflicting_columns(
        create_docs_df(spark, texts), "lang", "score", "_fields"
    )
    rows = collect_rows(
        predict_languages(docs, model), "doc_id", "lang_pred", "rejected", "score"
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    return [(lang, rejected) for _, lang, rejected, _ in sorted(rows)]


def test_handles_multiple_scripts_unknown_languages_and_edge_cases(spark):
    rng = random.Random(8)
    labels = {"aa": "two scripts", "cc": "two scripts", "bb": "other"}
    rows = [
        (label, generate_text(rng, rng.randint(5, 90), lang))
        for lang, label in [*labels.items()] * 60
    ]
    rows += [(None, "unlabelled"), ("digits", "123"), ("nothing", None)] + [
        rows[0]
    ] * 500
    model = fit_languages(
        create_df(spark, LABELLED_SCHEMA, rows), texts_per_language=80
    )
    assert (
        set(model.languages) == set(labels.values())
        and model.languages.count("two scripts") > 1
    )

    texts = [generate_text(rng, 60, lang) for lang in labels] + [
        generate_text(rng, 100_000, "bb")
    ]
    actual = predictions(spark, [*texts, None, "", "12 ?!", "完全不同的文字"], model)
    assert actual[:4] == [(label, False) for label in [*labels.values(), "other"]]
    assert actual[4:7] == [("und", True)] * 3
    assert actual[7][0] in model.languages and actual[7][1]


def test_handles_ties_and_empty_input(spark):
    tied_model = fit_languages(
        create_df(spark, LABELLED_SCHEMA, [("b", "same text"), ("a", "same text")])
    )
    assert [lang for lang, _ in predictions(spark, ["same", "same"], tied_model)] == [
        "a",
        "a",
    ]
    assert predictions(spark, [], tied_model) == []
    assert predictions(
        spark, ["text"], fit_languages(create_df(spark, LABELLED_SCHEMA, []))
    ) == [("und", True)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    true_labels = dict(zip(docs["doc_id"], docs["lang"]))
    actual = collect_rows(
        predicted_languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    is_correct = [
        true_labels[doc_id] == lang for doc_id, held_out, lang in actual if held_out
    ]
    assert (
        len(actual) == len(true_labels)
        and sum(is_correct) >= 0.97 * len(is_correct) > 0
    )
