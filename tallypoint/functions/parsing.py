"""Column expressions for parsing numbers from comma-separated text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, split, when

# A signed integer of up to 18 digits always fits in a bigint.
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
DECIMAL_LIST_PATTERN = rf"\A{DECIMAL_PATTERN}(?:,{DECIMAL_PATTERN})*+\z"


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a bigint, allowing surrounding spaces; return null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimals(line: Column) -> Column:
    """Parse a line as an array of doubles; return null if any field is invalid. Overflow yields infinity."""
    return when(
        line.rlike(DECIMAL_LIST_PATTERN), split(line, ",").cast("array<double>")
    )


def parse_count(text: Column, max_digits: int) -> Column:
    """Parse one to ``max_digits`` ASCII digits, with no sign or spaces, as an int; return null if invalid."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("int"))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so downstream filters reuse it instead of recomputing it."""
    return explode(array(value))
