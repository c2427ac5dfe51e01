"""Compare detected PII spans with a regex reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from ratingyard.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    personal_data_spans,
)
from tests.build import get_physical_plan, collect_rows
from tests.llm.build import create_docs_df, uses_python_udf, add_conflicting_columns


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    reversed_digits = digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    result = find_personal_data(create_docs_df(spark, texts))
    return [spans for _, spans in sorted(collect_rows(result, "doc_id", "spans"))]


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        *(
            "a@b.co",
            "x_y",
            "@",
            ".",
            "-",
            " ",
            "+",
            "(",
            "😀",
            "é",
            "\n",
            "0",
            "77",
            "256",
        ),
        *(
            "10.0.0.1",
            "1.2.3.0255",
            "4111 1111 1111 1111",
            "4111111111111112",
            "+1 (202) 555-0143",
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    texts += [None, "", "a@b.co_c@d.co", "a@b.co", "a@b.co"]
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_base"]
        ]
        assert base_spans == find_reference_spans(text), text


def test_detects_extended_pii_types_using_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "Call 202-555-0143": [("local_phone", 0.6)],
        "see 202-555-0143": [],
        "call +1 202-555-0143": [("phone", 1.0)],
        "SSN 123-45-6789": [("ssn", 0.8)],
        "order 123-45-6789": [],
        "SSN 000-45-6789": [],
        "visa 4111 1111 1111 1111 13/30": [("grouped_card", 0.7)],
        "version 1.2.3.4": [("ip", 0.3)],
    }
    actual = [
        [(s["kind"], s["score"]) for s in spans]
        for spans in collect_spans(spark, list(expected))
    ]
    assert actual == list(expected.values())


def test_handles_long_tokens_and_many_spans(spark):
    texts = [
        "1" * 500_000,
        "a" * 500_000 + " @",
        "a@" + "b." * 200_000 + "c",
        "é a@b.co" * 20_000,
    ]
    assert [len(spans) for spans in collect_spans(spark, texts)] == [0, 0, 1, 20_000]


def test_masking_replaces_only_pii_spans(spark):
    expected = {
        "\ufeff😀 a@b.co, 10.0.0.1\ufeff!": "\ufeff😀 [EMAIL], [IP]\ufeff!",
        "+1 202 555 0143@b.co x": "[PHONE] x",
        "nothing 42": "nothing 42",
        "": "",
        None: None,
    }
    docs = add_conflicting_columns(
        create_docs_df(spark, list(expected)), "spans", "_fields"
    )
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(collect_rows(masked, "doc_id", "text")) == list(
        enumerate(expected.values())
    )
    assert not uses_python_udf(masked) and "Exchange" not in get_physical_plan(masked)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_query_counts_and_digests_match_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    text_by_id = dict(zip(docs["doc_id"], docs["text"]))
    for doc_id, *counts, digest, _ in collect_rows(
        personal_data_spans(spark, sample_dir)
    ):
        spans = find_reference_spans(text_by_id.pop(doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert not text_by_id


def test_iban_span_excludes_trailing_uppercase_word(spark):
    # The account numbers are synthetic, and the last one has an invalid check digit.
    expected = {
        "ES91 2100 0418 4502 0005 1332 BIC XXXXESBB": "[IBAN] BIC XXXXESBB",
        "BE68539007547034 EUR": "[IBAN] EUR",
        "BE68 5390 0754 7034 Thanks": "[IBAN] Thanks",
        "DE89 3704 0044 0532 0130 00 BIC": "[IBAN] BIC",
        "BE69 5390 0754 7034 BIC": "BE69 5390 0754 7034 BIC",
    }
    docs = create_docs_df(spark, list(expected))
    assert sorted(collect_rows(mask_personal_data(docs))) == list(
        enumerate(expected.values())
    )
    actual = sorted(collect_rows(find_personal_data(docs), "doc_id", "spans.kind"))
    assert [kinds.count("iban") for _, kinds in actual] == [1, 1, 1, 1, 0]
