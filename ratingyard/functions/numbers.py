"""Exact integer division and strict parsers for numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide and truncate towards zero, avoiding the cast to double that ``/`` performs."""
    return call_function("div", dividend, lit(divisor))


def parse_integer(value: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer; null for anything else."""
    return when(value.rlike(r"\A-?[0-9]+\z"), value).try_cast("bigint")


def parse_number(value: Column) -> Column:
    """Parse a number with optional fraction and exponent; null for anything else, such as NaN."""
    is_number = value.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")
    return when(is_number, value).cast("double")


def parse_price(value: Column) -> Column:
    """Parse a price with up to eight integer digits and exactly two decimals; otherwise null."""
    return when(value.rlike(r"\A[0-9]{1,8}\.[0-9]{2}\z"), value).cast("decimal(10,2)")


def parse_count(value: Column) -> Column:
    """Parse a count of up to nine digits; null for anything else."""
    return when(value.rlike(r"\A[0-9]{1,9}\z"), value).cast("int")
