"""Lenient numeric parsing: invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

INTEGER_PATTERN = r"\A\s*([+-]?\d+)(?:\.0*)?\s*\z"
NUMBER_PATTERN = (
    r'\A\s*"?([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity)"?\s*\z'
)


def whole_number_in(text: Column) -> Column:
    """Parse a string as a 64-bit integer. Fractions are never truncated: ``2.0`` is 2, ``2.5`` is null."""
    return regexp_extract(text, INTEGER_PATTERN, 1).try_cast("bigint")


def number_in(text: Column) -> Column:
    """Parse a string as a double. A plain cast would also accept strings such as ``inf`` or ``3d``."""
    return regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double")


def to_long_if_exact(number: Column) -> Column:
    """Cast a number to a 64-bit integer, or return null if it has a fractional part or overflows."""
    long_value = number.try_cast("bigint")
    return when(long_value == number, long_value)


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))
