"""Strict parsers for user-entered text. Each returns null for invalid input.

A plain cast is too lenient for form input: it accepts ``1e3`` as a number and ``2026`` as a date.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_TYPE = "decimal(31,6)"
_HUGE = Decimal(10**25 - 1)


def parse_number(text: Column) -> Column:
    """Parse ``[+-]digits[.digits]`` to six decimal places, rounding half up.

    Values with more than 25 integer digits are clamped, preserving the sign. The bound far exceeds
    any amount the ledger can store, so a clamped value still fails every rule the original would.
    """
    clamped = when(text.startswith("-"), -_HUGE).otherwise(_HUGE)
    return when(text.rlike(_NUMBER), coalesce(text.try_cast(_NUMBER_TYPE), clamped))


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DAY), text.try_cast("date"))
