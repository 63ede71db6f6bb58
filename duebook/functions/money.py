"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_multiply, when

from duebook.schema import MONEY, PAID, PARTIALLY_PAID, UNPAID

_MILLION = Decimal(1_000_000)
_MILLIONTH = Decimal("0.000001")


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that meet ``condition``; 0 if there are none."""
    return zero_if_null(F.sum(when(condition, _column(amount))))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def multiply_by_rate(amount: Column, rate: Column) -> Column:
    """Multiply two decimals of scale 6 and round once, half up, to cents.

    Returns null if the result overflows the money type. At this precision Spark would first round
    the product to scale 6, and double rounding turns 0.0049999 into 0.01. Scaling the rate to
    integer millionths avoids that precision loss.
    """
    scaled_rate = try_multiply(rate, lit(_MILLION)).try_cast("decimal(26,0)")
    product = try_multiply(amount, scaled_rate).try_cast("decimal(29,6)")
    return (F.round(product, -4) * lit(_MILLIONTH)).try_cast(MONEY)


def derive_payment_status(paid: Column, total: Column) -> Column:
    """Derive an invoice's status from its paid and total amounts."""
    return when(paid >= total, PAID).when(paid > 0, PARTIALLY_PAID).otherwise(UNPAID)
