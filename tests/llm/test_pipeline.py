"""End-to-end pipeline tests on a small corpus of known cases. The email address is synthetic."""

import random

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from ratingyard.llm.tables import SCHEMAS
from tests.build import create_df, collect_rows
from tests.llm.build import generate_text, add_conflicting_columns
from tests.odd_tables import create_arrow_table


def write_corpus(output_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(13)
    clean = [generate_text(rng, 150) for _ in range(30)] + [generate_text(rng, 30_000)]
    benchmark_text = generate_text(rng, 25)
    pii_template = generate_text(rng, 150) + " {} " + generate_text(rng, 150)
    low_quality = [
        None,
        "",
        "short",
        "again " * 100,
        "$$$ ".join(generate_text(rng, 200).split()),
    ]
    duplicates = [clean[0], clean[1] + " more"]
    texts = [
        *clean,
        pii_template.format("a@example.org"),
        *low_quality,
        *duplicates,
        f"{generate_text(rng, 150)} {benchmark_text}",
    ]
    rows = [(n, text, "aa", None, None) for n, text in enumerate(texts)]
    data_dir = write_corpus(
        tmp_path, documents=rows + rows[:2], benchmark=[(1, benchmark_text), (2, None)]
    )

    expected = enumerate([*clean, pii_template.format("[EMAIL]")])
    actual = collect_rows(run(spark, data_dir), "doc_id", "text", "n_chars")
    assert sorted(actual) == [(n, text, len(text)) for n, text in expected]


def test_stages_preserve_columns_on_empty_input(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[])
    docs = add_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], []), "kept", "matches", "spans", "_key"
    )
    for _, stage in STAGES:
        result = stage(spark, docs, data_dir)
        assert (
            result.columns[: len(docs.columns)] == docs.columns and result.count() == 0
        )
