"""Load raw files into a catalog table with schema evolution, without rewriting existing files."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ratingyard.functions.dates import utc_midnight
from ratingyard.operators import json_objects
from ratingyard.operators.records import FILE_RECORDS_SQL, RECORD_FIELDS, is_valid
from ratingyard.plans.review_files import materialize_archive
from ratingyard.sources import catalog, folders
from ratingyard.sources.stored import write_tables
from ratingyard.sources.tables import RECORD_SCHEMA
from ratingyard.sources.text_files import parse_lines, read_lines, get_rejected_lines
from ratingyard.sources.workspace import cached

_PARSERS_BY_TYPE = {
    "boolean": json_objects.json_boolean,
    "string": json_objects.json_string,
    "bigint": json_objects.json_integer,
    "double": json_objects.json_number,
    "array<string>": json_objects.json_strings,
}


class ExtraColumn(NamedTuple):
    """A column outside the base record schema, read from the JSON field at ``path``.

    The column is null if the field is missing or its type does not match ``kind``.
    """

    name: str
    kind: str
    path: tuple[str, ...]

    def value(self, fields: Column) -> Column:
        """Extract and parse the column's value from the line's raw top-level JSON fields."""
        raw_value = reduce(json_objects.json_field, self.path[1:], fields[self.path[0]])
        return _PARSERS_BY_TYPE[self.kind](raw_value).alias(self.name)


def load_records(
    lines: DataFrame,
    table: str,
    delivery: str,
    extra_columns: Sequence[ExtraColumn] = (),
) -> DataFrame:
    """Append valid lines from ``parse_lines`` to a table, adding any missing ``extra_columns``.

    Fails before writing anything if a column exists with a different type. Existing files are not
    rewritten and read as null in the new columns. The whole delivery is first staged in
    ``_deliveries/<delivery>`` under the table location, where its ``rejected`` lines remain. Its
    data files are then moved into the table, so a rerun with the same ``delivery`` only moves the
    remaining files.
    """
    spark = lines.sparkSession
    if unsupported := {column.kind for column in extra_columns} - set(_PARSERS_BY_TYPE):
        raise ValueError(
            f"{sorted(unsupported)} are not among the readable types {list(_PARSERS_BY_TYPE)}"
        )
    catalog.create_table(spark, table, RECORD_SCHEMA)
    catalog.add_columns(
        spark, table, {column.name: column.kind for column in extra_columns}
    )

    location = catalog.get_table_location(spark, table)
    staging_dir = f"{location}/_deliveries/{delivery}"
    if not folders.exists(spark, staging_dir):
        with cached(lines):
            field_names = [column.path[0] for column in extra_columns]
            records = lines.filter(is_valid())
            if extra_columns:
                records = json_objects.with_json_fields(
                    records, "fields", col("line"), field_names
                )
            rows = records.select(
                *RECORD_FIELDS,
                *(column.value(col("fields")) for column in extra_columns),
            )
            write_tables(
                {"rows": rows, "rejected": get_rejected_lines(lines)}, staging_dir
            )
    for file in folders.entries(spark, f"{staging_dir}/rows"):
        folders.move(spark, file.path, f"{location}/{file.name}")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def review_schema_upgrade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive through 2021 into a table, then load the rest with three added columns."""
    table = f"{catalog.create_database(spark)}.archive"
    extra_columns = [
        ExtraColumn("verified", "boolean", ("verified",)),
        ExtraColumn("color", "string", ("style", "color")),
        ExtraColumn("images", "array<string>", ("images",)),
    ]
    is_before_2022 = (col("ts") < utc_midnight("2022-01-01")).eqNullSafe(True)
    lines = parse_lines(read_lines(spark, materialize_archive(spark, data_dir)))
    load_records(lines.filter(is_before_2022), table, "before-2022")
    return load_records(
        lines.filter(~is_before_2022), table, "from-2022", extra_columns
    )


UPGRADED_TABLE_SQL = f"""
    SELECT review_id, category, rating, reviewer, item, ts, text,
           CASE WHEN json_type(doc, '$.verified') = 'BOOLEAN'
                THEN CAST(doc ->> '$.verified' AS BOOLEAN) END AS verified,
           CASE WHEN json_type(doc, '$.style.color') = 'VARCHAR'
                THEN doc ->> '$.style.color' END AS color,
           CASE WHEN json_type(doc, '$.images') = 'ARRAY'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.images[*]'))
                THEN CAST(doc -> '$.images' AS VARCHAR[]) END AS images
    FROM (
        SELECT *, CASE WHEN ts < TIMESTAMPTZ '2022-01-01 00:00:00Z' THEN NULL ELSE line END AS doc
        FROM ({FILE_RECORDS_SQL}) WHERE status = 'valid'
    )
"""
