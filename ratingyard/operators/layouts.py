"""Input formats for text sources with one review per line."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_csv, lit, struct, timestamp_micros, when
from pyspark.sql.types import StringType, StructField, StructType

from ratingyard.functions.dates import parse_epoch_seconds, parse_instant
from ratingyard.functions.numbers import parse_integer, parse_number
from ratingyard.operators.json_objects import (
    json_integer,
    json_number,
    json_string,
    with_json_fields,
)
from ratingyard.operators.rows import with_column_no_inline


@dataclass(frozen=True, kw_only=True)
class Layout(ABC):
    """Base class for extracting and strictly parsing a record's fields from a line.

    ``names`` maps record fields to source field names where they differ, such as
    ``{"rating": "overall"}``. With ``epoch_seconds`` or ``epoch_micros``, timestamps are integer
    Unix times in that unit. ``category_pattern`` supports dumps with one file per category: it is
    matched against the file name, and its first capture group is the default for records without a
    category. For topics, ``key_field`` names a string field carried in the message key.
    """

    names: Mapping[str, str] = field(default_factory=dict)
    epoch_seconds: bool = False
    epoch_micros: bool = False
    category_pattern: str | None = None
    key_field: str | None = None

    @abstractmethod
    def split(
        self, df: DataFrame, name: str, line: Column, field_names: Sequence[str]
    ) -> DataFrame:
        """Add a struct of raw values for ``field_names``, or null if the line is malformed."""

    @abstractmethod
    def string(self, raw_value: Column) -> Column:
        """Parse a raw value as a string, returning null if invalid."""

    @abstractmethod
    def integer(self, raw_value: Column) -> Column:
        """Parse a raw value as a 64-bit integer, returning null if invalid."""

    @abstractmethod
    def number(self, raw_value: Column) -> Column:
        """Parse a raw value as a number, returning null if invalid."""

    def instant(self, raw_value: Column) -> Column:
        """Parse a raw value as a timestamp, returning null if invalid."""
        if self.epoch_seconds:
            return parse_epoch_seconds(self.integer(raw_value))
        if self.epoch_micros:
            return timestamp_micros(self.integer(raw_value))
        return parse_instant(self.string(raw_value))


@dataclass(frozen=True, kw_only=True)
class JsonLines(Layout):
    """One JSON object per line, with no type coercion between strings and numbers."""

    def split(
        self, df: DataFrame, name: str, line: Column, field_names: Sequence[str]
    ) -> DataFrame:
        return with_json_fields(df, name, line, field_names)

    def string(self, raw_value: Column) -> Column:
        return json_string(raw_value)

    def integer(self, raw_value: Column) -> Column:
        return json_integer(raw_value)

    def number(self, raw_value: Column) -> Column:
        return json_number(raw_value)


@dataclass(frozen=True, kw_only=True)
class DelimitedLines(Layout):
    """Comma- or tab-separated lines with exactly the given ``columns``.

    An empty field is null, unless it is quoted and ``empty_strings`` is set. An empty ``quote``
    disables quoting. A header is rejected like any other line with a non-numeric rating.
    """

    columns: Sequence[str]
    delimiter: str = ","
    quote: str = '"'
    empty_strings: bool = False

    def split(
        self, df: DataFrame, name: str, line: Column, field_names: Sequence[str]
    ) -> DataFrame:
        schema = StructType(
            [StructField(n, StringType()) for n in (*self.columns, "_unreadable")]
        )
        options = {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "charToEscapeQuoteEscaping": self.quote,
            "lineSep": "\n",
            "columnNameOfCorruptRecord": "_unreadable",
            # With a null marker that no line can contain, only unquoted empty fields are null.
            "nullValue": uuid.uuid4().hex if self.empty_strings else "",
        }
        parsed = col(name)
        null_string = lit(None).cast("string")
        fields = struct(
            *(
                (parsed[n] if n in self.columns else null_string).alias(n)
                for n in field_names
            )
        )
        is_valid = parsed["_unreadable"].isNull() & (line != "")
        parsed_df = with_column_no_inline(
            df, name, from_csv(line, schema.toDDL(), options)
        )
        return parsed_df.withColumn(name, when(is_valid, fields))

    def string(self, raw_value: Column) -> Column:
        return raw_value

    def integer(self, raw_value: Column) -> Column:
        return parse_integer(raw_value)

    def number(self, raw_value: Column) -> Column:
        return parse_number(raw_value)


DEFAULT_LAYOUT = JsonLines()
