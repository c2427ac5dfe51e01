"""Detect and mask personal data (PII) using only built-in expressions, without a shuffle.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm
them, and context keywords raise or lower their confidence score.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    greatest,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from ratingyard.llm.columns import (
    let,
    running,
    total,
    sanitize_text,
    with_struct_fields,
)
from ratingyard.llm.tables import load_corpus_table

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Context keywords suggesting that a number is a non-personal identifier.
NON_PII_KEYWORDS = "build|invoice|isbn|order|serial|sku|tracking|version"
SPANS_TYPE = (
    "array<struct<start:int,rank:int,end:int,kind:string,score:double,is_base:boolean>>"
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{octet}(?:\.{octet}){{3}}$")


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    passes_luhn = (
        total(transform(split(reverse(_extract_digits(match)), ""), luhn_term)) % 10
        == 0
    )
    return when(length(_extract_digits(match)).between(14, 19), passes_luhn).otherwise(
        False
    )


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    passes_mod_97 = aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    return length(rotated).between(15, 34) & passes_mod_97


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


class PiiDetector(NamedTuple):
    """Detection rule for one kind of PII.

    ``clue`` is a cheap prefilter regex that every match of ``pattern`` satisfies. ``score`` is the
    confidence of a valid match with no ``context_words`` nearby. Valid matches of a base kind are
    reported regardless of score.
    """

    kind: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: str
    is_base: bool = False


IBAN_START = r"[A-Z](?<!\w\w)[A-Z][0-9]{2}"
BANK_KEYWORDS = "account|bank|compte|cuenta|iban|konto"
CARD_KEYWORDS = "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
PHONE_KEYWORDS = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"

# Lookbehinds and possessive quantifiers do not change the matches. They keep matching linear and
# prevent stack overflows on very long runs of letters or digits.
DETECTORS = (
    PiiDetector(
        kind="email",
        pattern=r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        is_valid=lambda match: lit(True),
        score=0.9,
        context_words="contact|correo|courriel|email|mail",
        is_base=True,
    ),
    PiiDetector(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        clue="[0-9]",
        is_valid=_is_ip_address,
        score=0.6,
        context_words="address|client|host|ip|server",
        is_base=True,
    ),
    PiiDetector(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        clue="[0-9]",
        is_valid=_is_card_number,
        score=0.7,
        context_words=CARD_KEYWORDS,
        is_base=True,
    ),
    PiiDetector(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        clue="[0-9]",
        is_valid=_is_phone_number,
        score=0.7,
        context_words=PHONE_KEYWORDS,
        is_base=True,
    ),
    PiiDetector(
        kind="iban",
        pattern=IBAN_START + r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        clue="[0-9]",
        is_valid=_is_iban,
        score=0.8,
        context_words=BANK_KEYWORDS,
    ),
    # An IBAN ending in a full group, where a trailing BIC or EUR could be mistaken for another one.
    PiiDetector(
        kind="iban",
        pattern=IBAN_START + r"(?: ?[A-Z0-9]{4}){2,6} ?[0-9]{4}(?= [A-Z])",
        clue="[0-9]",
        is_valid=_is_iban,
        score=0.8,
        context_words=BANK_KEYWORDS,
    ),
    # A card number followed by more digits, such as its expiry date.
    PiiDetector(
        kind="grouped_card",
        pattern=r"[2-6](?<![0-9]{2})[0-9]{3}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        clue="[0-9]",
        is_valid=_is_card_number,
        score=0.4,
        context_words=CARD_KEYWORDS,
    ),
    PiiDetector(
        kind="ssn",
        pattern=r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="[0-9]",
        is_valid=_is_social_security_number,
        score=0.5,
        context_words="social security|ssn|taxpayer",
    ),
    PiiDetector(
        kind="local_phone",
        pattern=r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        clue="[0-9]",
        is_valid=_is_phone_number,
        score=0.3,
        context_words=PHONE_KEYWORDS,
    ),
)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``spans`` array of the PII detected in ``text``; it is empty for null or empty text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score``.
    Spans are sorted by start and then by ``rank``, the detector's index in ``DETECTORS``. Within a
    kind, matches are leftmost and non-overlapping, and matches failing validation are not retried.
    Non-base spans must reach ``min_score`` and must not be contained in an earlier span.
    """
    return with_struct_fields(
        docs, struct(_detect_spans(sanitize_text(), min_score).alias("spans"))
    )


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged into one placeholder, using the first span's kind.
    """

    def mask(text: Column) -> Column:
        return let(
            _detect_spans(text, min_score),
            lambda spans: when(size(spans) > 0, _mask_spans(text, spans)).otherwise(
                text
            ),
        )

    return with_struct_fields(
        docs, struct(let(make_valid_utf8("text"), mask).alias("text"))
    )


def _detect_spans(text: Column, min_score: float) -> Column:
    def find_candidates(bound_text: Column) -> Column:
        spans_by_prefilter: dict[str, list[Column]] = {}
        for rank, detector in enumerate(DETECTORS):
            spans_by_prefilter.setdefault(detector.clue, []).append(
                _find_valid_spans(bound_text, detector, rank)
            )
        return concat(
            *(
                _spans_or_empty(bound_text.rlike(prefilter), concat(*spans))
                for prefilter, spans in spans_by_prefilter.items()
            )
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, index: span["is_base"] | (span["end"] > max_ends[index]),
            ),
        )

    accepted_spans = F.filter(
        let(text, find_candidates),
        lambda span: span["is_base"] | (span["score"] >= min_score),
    )
    return let(sort_array(accepted_spans), drop_nested_spans)


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(SPANS_TYPE))


def _find_valid_spans(text: Column, detector: PiiDetector, rank: int) -> Column:
    """Return a detector's valid spans, with offsets from cumulative match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            left_context = right(gaps[index], lit(CONTEXT_CHARS))
            right_context = left(gaps[index + 1], lit(CONTEXT_CHARS))
            fields = struct(
                (end - length(matches[index])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                _confidence_score(
                    detector, concat_ws(" ", left_context, right_context)
                ).alias("score"),
                lit(detector.is_base).alias("is_base"),
            )
            return when(detector.is_valid(matches[index]), fields)

        lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        spans = transform(running(lengths, operator.add), build_span)
        return F.filter(spans, lambda span: span.isNotNull())

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, detector.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return _spans_or_empty(size(matches) > 0, spans)

    return let(regexp_extract_all(text, lit(detector.pattern), 0), matches_to_spans)


def _confidence_score(detector: PiiDetector, context: Column) -> Column:
    def contains_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    evidence = contains_keyword(detector.context_words) - contains_keyword(
        NON_PII_KEYWORDS
    )
    return F.round(least(detector.score + CONTEXT_WEIGHT * evidence, lit(1.0)), 2)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return running(concat(array(lit(0)), spans["end"]), greatest)


def _mask_spans(text: Column, spans: Column) -> Column:
    # UTF-8 substrings require a scan from the start; fixed-width UTF-32 allows random access.
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))

    def build_masked_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(byte_order_mark, segment), "UTF-32")

        def mask_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = slice_text(max_ends[index], span["start"])
            return when(span["start"] >= max_ends[index], concat(prefix, placeholder))

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, mask_segment), ""), suffix)

    return let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            _running_max_end(spans),
            lambda max_ends: build_masked_text(utf32_bytes, max_ends),
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        n_spans = size(F.filter("spans", lambda span: span["kind"] == kind))
        return n_spans.cast("bigint").alias(f"n_{kind}")

    return find_personal_data(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS if detector.is_base),
        sha2(format_spans(F.filter("spans", lambda span: span["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )
