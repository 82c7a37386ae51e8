"""Helpers for parsing, validating and converting numbers and timestamps in dirty data."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, rint, try_multiply, when

# Spark's casts also accept padded strings, "NaN" and "1d", so the format is validated first.
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DIGITS_PATTERN = r"\A\d+\z"
ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"
IS_FINITE_SQL = "({0} IS NOT NULL AND abs({0}) < double('Infinity'))"
ISO_MICROSECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01'"


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def expand_sql_template(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each quoted column name for ``{0}`` in a SQL template and join the results with ``separator``.

    Expressions over all features are built as SQL because each ``Column`` operation makes several calls into the JVM.
    """
    return separator.join(
        template.format("`" + name.replace("`", "``") + "`") for name in columns
    )


def all_finite(columns: Iterable[str]) -> Column:
    return expr(expand_sql_template(IS_FINITE_SQL, columns, " AND "))


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(F.abs(value) < math.inf, value)


def decimal_value(text: Column) -> Column:
    """Parse a string such as ``+6.1``, ``.45`` or ``2e-3`` as a double, returning null for invalid input."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer_as_double(text: Column) -> Column:
    """Parse an optionally signed integer as a double to avoid integer overflow, returning null for invalid input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("double"))


def floor_to_multiple(value: Column, width: float) -> Column:
    """Round down to a multiple of ``width``. Unlike ``floor``, this is not limited to the bigint range."""
    quotient = value / width
    return (rint(quotient) - (rint(quotient) > quotient).cast("double")) * width + 0.0


def parse_iso_timestamp(text: Column) -> Column:
    """The time named by ``2025-03-04T08:00:01`` with an optional fraction; null for anything else."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractions, independent of the session time zone."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the Unix epoch, independent of the session time zone."""
    return (
        (col(timestamp_col) - expr(EPOCH_SQL)).cast("decimal(20, 6)") * 10**6
    ).cast("bigint")


def from_epoch_micros(micros: Column | str) -> Column:
    return expr(EPOCH_SQL) + try_multiply(expr("INTERVAL 1 MICROSECOND"), micros)
