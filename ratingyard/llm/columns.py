"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def words(text: Column) -> Column:
    """Tokenize into ``WORD_PATTERN`` matches. Splitting on one literal character is faster."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 2 * DIGEST_BYTES))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the ``doc_id`` string's CRC-32 mod ``n_folds`` is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside higher-order functions."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def total(values: Column, dtype: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(dtype), lambda acc, x: acc + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum or maximum.

    Appending to an array copies it, so this uses a Hillis-Steele scan instead, which doubles the
    stride each pass and takes a logarithmic number of passes.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous = get(acc, index - stride)
            return when(index >= stride, combine(previous, value)).otherwise(value)

        return transform(acc, combine_with_previous)

    def scan(array: Column) -> Column:
        max_power = floor(log2(greatest(size(array), lit(1))))
        strides = transform(
            sequence(lit(0), max_power), lambda n: F.pow(2.0, n).cast("int")
        )
        return aggregate(strides, array, scan_step)

    return let(values, scan)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a column for each struct field, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.select("*", explode(F.array(struct_col)).alias(temp_col))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )
