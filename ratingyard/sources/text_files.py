"""Readers and writers for text formats: raw review lines, tab-separated results and CSV exports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from ratingyard.functions.text import escape_field, unescape_field
from ratingyard.operators.layouts import DEFAULT_LAYOUT, Layout
from ratingyard.operators.records import is_valid, parse_records
from ratingyard.sources.folders import publishing
from ratingyard.sources.tables import get_backlog_batch_bytes, get_file_stream_options

REJECTED_LINE_SCHEMA = "file_name string, status string, raw_line string"

# Split on line feeds only: a carriage return is JSON whitespace and part of the raw line.
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# RFC 4180 quoting. An unquoted empty field is null and a quoted one is the empty string.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when it precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or compressed files under a directory as ``file_name`` and ``line`` rows."""
    return _with_file_name(spark.read.options(**_LINE_OPTIONS).text(path))


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream text files as they arrive in a directory, with the same schema as ``read_lines``."""
    options = _LINE_OPTIONS | get_file_stream_options(
        batch_bytes or get_backlog_batch_bytes(spark)
    )
    return _with_file_name(spark.readStream.options(**options).text(path))


def _with_file_name(text_df: DataFrame) -> DataFrame:
    # Spark reports the name URI-encoded. Escape plus signs so they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return text_df.select(file_name.alias("file_name"), col("value").alias("line"))


def parse_lines(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse lines, adding ``status``, the record fields and, for invalid lines, ``raw_line``."""
    parsed = parse_records(lines, "line", layout)
    if layout.category_pattern:
        file_category = nullif(
            regexp_extract("file_name", layout.category_pattern, 1), lit("")
        )
        parsed = parsed.withColumn(
            "category", when(is_valid(), coalesce("category", file_category))
        )
    return parsed.withColumn("raw_line", when(~is_valid(), col("line")))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the file name, rejection reason and raw text of each invalid line."""
    return lines.filter(~is_valid()).select("file_name", "status", "raw_line")


def write_part_files(
    df: DataFrame, path: str, rejects: DataFrame | None = None
) -> None:
    """Write a DataFrame as tab-separated ``part-*`` files in a new directory.

    ``rejects`` are written to the ``_rejected`` subdirectory, which readers of the output ignore.
    """
    line = concat_ws("\t", *(escape_field(col(name)) for name in df.columns))
    with publishing(df.sparkSession, path) as staging_dir:
        df.select(line).write.text(staging_dir)
        if rejects is not None:
            rejects.write.parquet(f"{staging_dir}/_rejected")


def read_part_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the tab-separated files written by ``write_part_files``."""
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter="part-*")
    fields_df = lines.select(split("value", "\t").alias("fields"))
    columns = [
        unescape_field(get("fields", index)).cast(field.dataType).alias(field.name)
        for index, field in enumerate(StructType.fromDDL(schema))
    ]
    return fields_df.select(columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as UTF-8 CSV files with headers in a new directory."""
    with publishing(df.sparkSession, path) as staging_dir:
        df.write.options(**_CSV_OPTIONS).csv(staging_dir)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``write_csv``, failing if a header or row does not match the schema.

    Spark reads any field that equals ``nullValue`` as null, even a quoted one. Setting it to a
    random sentinel ensures that only unquoted empty fields are null.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
