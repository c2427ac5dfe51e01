"""Tokenizers for review text and field escaping for TSV output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

NULL_MARKER = r"\N"
# Escape sequences for characters that would break a TSV line.
LINE_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def tokenize_on_whitespace(text: Column | str) -> Column:
    """Lowercase the text and split it on ASCII whitespace, preserving punctuation."""
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)


def build_bigrams(tokens: Column) -> Column:
    """Join each pair of consecutive tokens with a space."""
    n_bigrams = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda first, second: concat_ws(" ", first, second),
    )


def escape_field(value: Column) -> Column:
    """Escape a value for use as a TSV field."""
    text = replace(value.cast("string"), lit("\\"), lit("\\\\"))
    for character, escape in LINE_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit(NULL_MARKER))


def unescape_field(field: Column) -> Column:
    """Decode a TSV field produced by ``escape_field``.

    The field is split on double backslashes first, so that a literal backslash followed by
    ``t`` is not decoded as a tab.
    """

    def unescape_segment(segment: Column) -> Column:
        for character, escape in LINE_ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    segments = transform(split(field, r"\\\\"), unescape_segment)
    return when(field != NULL_MARKER, array_join(segments, "\\"))
