"""Strict parsing of text that must contain exactly one JSON object.

Spark's JSON parser stops after the first value and ignores trailing content. To detect this, the
text is wrapped in an array whose second element is a sentinel derived from the text's hash. The
sentinel is parsed at that position only if the text was one complete value.

For a string field, the parser also returns the JSON text of any other type, so ``7`` and ``"7"``
are indistinguishable. A variant would preserve the type but is limited to 128 MiB. Instead, every
string is prefixed with a marker before parsing. A *raw value* (the ``written`` parameter) is then
either a marker-prefixed string of any length or the JSON text of a non-string value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ratingyard.functions.numbers import parse_integer
from ratingyard.operators.rows import with_column_no_inline

# By default, strings longer than 20 million characters are treated as malformed JSON.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = UNLIMITED_STRING_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_STRING_MARKER = "~"
# The closing quote is optional so that unterminated strings are also scanned only once.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# Maps a raw value's first character to its JSON type; anything else is a number.
_JSON_TYPE_BY_PREFIX = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def _with_parsed_json(
    df: DataFrame, name: str, text: Column, entry_type: DataType
) -> DataFrame:
    sentinel, parsed = col("_seal"), col(name)
    marked = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = concat(
        lit('{"entries":['), marked, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    schema = (
        StructType()
        .add("entries", ArrayType(entry_type))
        .add("unreadable", StringType())
    )
    is_valid = parsed["unreadable"].isNull() & (
        get(parsed["entries"], 1)["_seal"] == sentinel
    )
    with_sentinel = df.withColumn("_seal", xxhash64(text).cast("string"))
    return (
        with_column_no_inline(
            with_sentinel, name, from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(name, when(is_valid, get(parsed["entries"], 0)))
        .drop("_seal")
    )


def with_json_fields(
    df: DataFrame, name: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a struct of raw values for ``fields``, or null if the text is not one JSON object.

    Missing and null fields become null. Fields that were not requested are ignored.
    """

    def build_schema(prefix: str) -> StructType:
        names = [*(prefix + field for field in dict.fromkeys(fields)), "_seal"]
        return StructType([StructField(field, StringType()) for field in names])

    parsed = _with_parsed_json(df, name, text, build_schema(_STRING_MARKER))
    return parsed.withColumn(name, col(name).cast(build_schema("")))


def explode_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Explode each valid object into one row per top-level ``field``, with its type in ``kind``."""
    parsed = _with_parsed_json(
        df, "_entries", text, MapType(StringType(), StringType())
    )
    entries = parsed.select(*df.columns, explode("_entries").alias("field", "kind"))
    return entries.withColumns(
        {"field": json_string(col("field")), "kind": _infer_json_type(col("kind"))}
    )


def _infer_json_type(written: Column) -> Column:
    json_type = when(written.isNull(), "null")
    for prefix, name in _JSON_TYPE_BY_PREFIX.items():
        json_type = json_type.when(written.startswith(prefix), name)
    return json_type.otherwise("number")


def json_string(written: Column) -> Column:
    """Parse a raw value as a string, returning null for other types."""
    return when(
        written.startswith(_STRING_MARKER),
        substr(written.cast("binary"), lit(2)).cast("string"),
    )


def json_field(written: Column, name: str) -> Column:
    """Extract a raw field from a raw object, returning null for a non-object or missing field."""
    schema = StructType([StructField(_STRING_MARKER + name, StringType())])
    return when(
        written.startswith("{"),
        from_json(written, schema, UNLIMITED_STRING_OPTIONS)[_STRING_MARKER + name],
    )


def json_strings(written: Column) -> Column:
    """Parse a raw value as an array of nullable strings, returning null for other types."""
    elements = when(
        written.startswith("["),
        from_json(written, "array<string>", UNLIMITED_STRING_OPTIONS),
    )
    all_strings = forall(
        elements, lambda element: element.isNull() | element.startswith(_STRING_MARKER)
    )
    return when(all_strings, transform(elements, json_string))


def json_boolean(written: Column) -> Column:
    """Parse a raw value as a boolean, returning null for other types."""
    return when(written.isin("true", "false"), written == "true")


def json_integer(written: Column) -> Column:
    """Parse a raw value as a 64-bit integer, returning null for anything else, such as ``1.0``."""
    return parse_integer(written)


def json_number(written: Column, kind: str = "double") -> Column:
    """Cast a raw number to type ``kind``, returning null if it is non-numeric or does not fit."""
    # The parser returns numbers that overflow a double as "Infinity", including the quotes.
    return btrim(written, lit('"')).try_cast(kind)
