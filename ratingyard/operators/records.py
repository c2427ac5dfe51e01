"""Parsing, validation and encoding of review records: one JSON object per file line or message.

A record is valid if each of its seven fields is absent, null or of the expected JSON type:
``review_id`` a 64-bit integer, ``rating`` a number, ``ts`` an ISO 8601 timestamp, and ``category``,
``reviewer``, ``item`` and ``text`` strings. Other fields are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    replace,
    struct,
    to_json,
    when,
)

from ratingyard.functions.dates import JSON_TIME_FORMAT
from ratingyard.operators.layouts import DEFAULT_LAYOUT, Layout
from ratingyard.operators.rows import with_column_no_inline

RECORD_FIELDS = ("review_id", "category", "rating", "reviewer", "item", "ts", "text")
DEAD_LETTER_SCHEMA = (
    "partition_no int, msg_offset bigint, reason string, msg_key binary, msg_value binary, "
    "msg_ts timestamp"
)


def is_valid() -> Column:
    """Check whether a row from ``parse_records`` or ``decode_messages`` is a valid record."""
    return col("status") == "valid"


def parse_records(
    df: DataFrame, text_col: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse ``text_col`` in a single pass, adding ``status`` and the seven record fields.

    The status is ``valid``, ``blank``, ``malformed`` (not in the layout's format, by default exactly
    one JSON object) or ``wrong_type``. The fields are null unless the status is ``valid``.
    """
    if unknown_fields := set(layout.names) - set(RECORD_FIELDS):
        raise ValueError(
            f"{sorted(unknown_fields)} are not among the record fields {RECORD_FIELDS}"
        )
    line = col(text_col)
    raw_record = col("_written")
    source_names = {name: layout.names.get(name, name) for name in RECORD_FIELDS}
    parsers = {
        "review_id": layout.integer,
        "rating": layout.number,
        "ts": layout.instant,
    }
    parsed = layout.split(
        df, "_written", line, list(source_names.values())
    ).withColumns(
        {
            name: parsers.get(name, layout.string)(raw_record[source_name])
            for name, source_name in source_names.items()
        }
    )
    has_valid_types = lit(True)
    for name, source_name in source_names.items():
        has_valid_types &= col(name).isNotNull() | raw_record[source_name].isNull()
    is_well_formed = raw_record.isNotNull() & is_valid_utf8(line)
    status = (
        when(is_well_formed & has_valid_types, "valid")
        .when(is_well_formed, "wrong_type")
        .when(line.rlike(r"\A[ \t]*\z"), "blank")
        .otherwise("malformed")
    )
    return with_column_no_inline(parsed, "status", status).select(
        *df.columns,
        "status",
        *(when(is_valid(), col(name)).alias(name) for name in RECORD_FIELDS),
    )


def decode_error_reason() -> Column:
    """Return ``null_value`` or ``not_utf8`` if ``msg_value`` cannot be decoded, otherwise null."""
    value = col("msg_value")
    return when(value.isNull(), "null_value").when(
        ~is_valid_utf8(value.cast("string")), "not_utf8"
    )


def decode_messages(messages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Decode batch or streaming messages, adding ``status`` and the record fields.

    The status is ``valid``, ``null_value``, ``not_utf8``, ``malformed`` or ``wrong_type``.
    """
    text_df = messages.withColumn("_text", col("msg_value").cast("string"))
    parsed = parse_records(text_df, "_text", layout)
    status = when(col("status") == "blank", "malformed").otherwise(col("status"))
    reason = when(~is_valid(), decode_error_reason())
    decoded = parsed.withColumn("status", coalesce(reason, status)).drop("_text")
    if not layout.key_field:
        return decoded
    key = col("msg_key").cast("string")
    status = when(is_valid() & ~is_valid_utf8(key), "not_utf8").otherwise(col("status"))
    return decoded.withColumn("status", status).withColumn(
        layout.key_field, when(is_valid(), key)
    )


def dead_letters(decoded: DataFrame, *columns: str) -> DataFrame:
    """Return invalid messages with the rejection reason and their original bytes for replay."""
    reason = col("status").alias("reason")
    return decoded.filter(~is_valid()).select(
        *columns, "partition_no", "msg_offset", reason, "msg_key", "msg_value", "msg_ts"
    )


def encode_json_value(fields: Sequence[Column | str]) -> Column:
    """Serialize ``fields`` as a UTF-8 JSON object for use as a message value.

    Spark serializes an infinite rating as a string, which would fail validation. It is replaced
    with a number that overflows a double, which is how such a rating could have been parsed.
    """
    json_text = to_json(
        struct(*fields), JSON_TIME_FORMAT | {"ignoreNullFields": "false"}
    )
    for sign in ("", "-"):
        json_text = replace(
            json_text, lit(f'"rating":"{sign}Infinity"'), lit(f'"rating":{sign}1e999')
        )
    return json_text.cast("binary")


# SQL equivalent of ``parse_records``. Expects a relation ``lines`` with a text column ``line``.
PARSED_RECORDS_SQL = r"""
    SELECT * EXCLUDE (doc, kept),
           CAST(kept ->> 'review_id' AS BIGINT) AS review_id, kept ->> 'category' AS category,
           CAST(kept ->> 'rating' AS DOUBLE) AS rating, kept ->> 'reviewer' AS reviewer,
           kept ->> 'item' AS item, CAST(kept ->> 'ts' AS TIMESTAMPTZ) AS ts,
           kept ->> 'text' AS text
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                    WHEN ((doc ->> 'review_id') IS NULL
                          OR json_type(doc, 'review_id') IN ('BIGINT', 'UBIGINT')
                             AND TRY_CAST(doc ->> 'review_id' AS BIGINT) IS NOT NULL)
                     AND coalesce(json_type(doc, 'rating'), 'NULL')
                         IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                     AND coalesce(json_type(doc, 'category'), 'NULL') IN ('NULL', 'VARCHAR')
                     AND coalesce(json_type(doc, 'reviewer'), 'NULL') IN ('NULL', 'VARCHAR')
                     AND coalesce(json_type(doc, 'item'), 'NULL') IN ('NULL', 'VARCHAR')
                     AND coalesce(json_type(doc, 'text'), 'NULL') IN ('NULL', 'VARCHAR')
                     AND ((doc ->> 'ts') IS NULL
                          OR regexp_full_match(
                                 doc ->> 'ts',
                                 '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                             AND TRY_CAST(doc ->> 'ts' AS TIMESTAMPTZ) IS NOT NULL)
                    THEN 'valid'
                    ELSE 'wrong_type' END AS status,
               CASE WHEN status = 'valid' THEN doc END AS kept
        FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM lines)
    )
"""

FILE_RECORDS_SQL = f"WITH lines AS (SELECT * FROM review_lines) {PARSED_RECORDS_SQL}"

TOPIC_RECORDS_SQL = f"""
    WITH lines AS (
        SELECT *, try(decode(msg_value)) AS line FROM topic_messages WHERE topic = 'reviews'
    )
    {PARSED_RECORDS_SQL}
"""
