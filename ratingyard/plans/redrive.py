"""Redrive a topic's dead letters: repair and republish them, and park those that remain invalid."""

import json
import re
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    regexp_replace,
    udf,
    when,
)

from ratingyard.operators.json_objects import json_integer, with_json_fields
from ratingyard.operators.records import (
    DEAD_LETTER_SCHEMA,
    RECORD_FIELDS,
    dead_letters,
    decode_messages,
    is_valid,
    parse_records,
)
from ratingyard.operators.rows import repartition_small_input
from ratingyard.sources import folders
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import load_topic
from ratingyard.sources.topics import FolderTopic, Topic
from ratingyard.sources.workspace import new_temp_path, stashed

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a key with a string value, any other string (even if truncated), or a bracket.
_JSON_TOKEN_RE = re.compile(
    rf"({_JSON_STRING_PATTERN})(\s*:\s*)({_JSON_STRING_PATTERN})|{_JSON_STRING_PATTERN}?|[][{{}}]",
    re.DOTALL,
)
_QUOTED_RATING_RE = re.compile(r"[0-9](\.[0-9]+)?")
# The surrogateescape handler decodes an invalid UTF-8 byte as U+DC00 plus the byte's value.
_SURROGATE_TO_LATIN_1 = {0xDC00 + byte: byte for byte in range(0x80, 0x100)}


def repair(value: bytes | None) -> str | None:
    """Decode UTF-8, using Latin-1 for invalid bytes, and unquote a rating such as ``"4.5"``."""
    if value is None:
        return None
    depth = 0

    def unquote_rating(token: re.Match) -> str:
        nonlocal depth
        depth += (token[0] in ("{", "[")) - (token[0] in ("}", "]"))
        key, colon, quoted_value = token.groups()
        with suppress(ValueError):
            is_rating = key and depth == 1 and json.loads(key) == "rating"
            if is_rating and _QUOTED_RATING_RE.fullmatch(json.loads(quoted_value)):
                return key + colon + json.loads(quoted_value)
        return token[0]

    return _JSON_TOKEN_RE.sub(
        unquote_rating,
        value.decode(errors="surrogateescape").translate(_SURROGATE_TO_LATIN_1),
    )


def redrive(letters: DataFrame, target: Topic, parked_dir: str) -> DataFrame:
    """Republish dead letters that are valid after ``repair``; park and return the rest unchanged.

    Each message keeps its key, and ``source_partition`` and ``source_offset`` are added to its
    value. ``parked_dir`` is written last and acts as a completion marker: if it already exists,
    nothing is republished.
    """
    spark = letters.sparkSession
    if not folders.exists(spark, parked_dir):
        with_repairs = letters.withColumn(
            "mended", udf(repair, "string", useArrow=True)("msg_value")
        )
        with stashed(
            parse_records(with_repairs, "mended").drop(*RECORD_FIELDS)
        ) as parsed:
            repaired = parsed.filter(is_valid()).select(
                "msg_key", _add_source_position("mended")
            )
            target.publish(repaired, delivery=parked_dir)
            write_table(parsed.filter(~is_valid()).select(letters.columns), parked_dir)
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(parked_dir)


def _add_source_position(json_col: str) -> Column:
    json_prefix = regexp_replace(json_col, r"\}\s*\z", "")
    separator = when(json_prefix.rlike(r"\A\s*\{\s*\z"), "").otherwise(",")
    position_suffix = format_string(
        '"source_partition":%d,"source_offset":%d}', "partition_no", "msg_offset"
    )
    return (
        concat(json_prefix, separator, position_suffix)
        .cast("binary")
        .alias("msg_value")
    )


def decode_redriven(messages: DataFrame) -> DataFrame:
    """Decode messages from ``redrive`` into their source partition and offset, key and record."""
    fields = ["source_partition", "source_offset"]
    with_source = with_json_fields(
        messages, "from", col("msg_value").cast("string"), fields
    )
    return decode_messages(with_source).select(
        json_integer(col("from.source_partition")).cast("int").alias("partition_no"),
        json_integer(col("from.source_offset")).alias("msg_offset"),
        "msg_key",
        *RECORD_FIELDS,
    )


def dead_letter_redrive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive the review topic's dead letters and return each outcome with any repaired record."""
    decoded = decode_messages(
        repartition_small_input(load_topic(spark, data_dir, "reviews"))
    )
    failed_messages = write_table(
        dead_letters(decoded), new_temp_path(spark, "dead-letters")
    )
    retry_topic = FolderTopic("reviews_retry", new_temp_path(spark, "topic"))
    parked = redrive(failed_messages, retry_topic, new_temp_path(spark, "parked"))
    repaired = decode_redriven(retry_topic.read(spark)).withColumn(
        "outcome", lit("repaired")
    )
    outcomes = repaired.unionByName(parked.withColumn("outcome", lit("parked")), True)
    return outcomes.select(
        "partition_no", "msg_offset", "msg_key", "outcome", *RECORD_FIELDS
    )
