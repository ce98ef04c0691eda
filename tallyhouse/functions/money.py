"""Exact money arithmetic.

Sources store amounts as doubles, whose sums depend on row order and accumulate floating-point error. Jobs
therefore work in cents and convert back to doubles only in the final projection, so results are independent
of partitioning, and checks such as "is the prior total zero" are reliable.

Whole cents are 64-bit integers, which add as fast as doubles and support totals up to 92 quadrillion currency units.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

_QUOTED_DECIMALS = 12
_RATE_TYPE = "decimal(34,16)"


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding to the nearest cent."""
    return F.rint(as_column(amount) * 100).cast("long")


def from_cents(amount_cents: ColumnOrName) -> Column:
    """Convert whole or fractional cents to a double in currency units."""
    return as_column(amount_cents).cast("double") / 100


def columns_from_cents(*names: str) -> list[Column]:
    """Convert the named columns from cents to currency units, preserving their names."""
    return [from_cents(name).alias(name) for name in names]


def sum_cents(amount: ColumnOrName) -> Column:
    """Convert amounts to cents and sum them as a decimal, so that even portfolio-wide totals cannot overflow."""
    return F.sum(to_cents(amount).cast("decimal(28,0)"))


def convert_currency(amount_cents: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply integer cents by an exchange rate, returning fractional cents as a decimal that sums exactly.

    The rate is applied to 16 decimal places, the full precision of a double near 1. Results and their sums can
    reach 10^20 currency units.
    """
    amount = as_column(amount_cents).cast("decimal(19,0)")
    rate = as_column(rate)
    # Convert quoted rates via a scaled integer to avoid the string conversion in Spark's double-to-decimal cast.
    scaled_rate = F.rint(rate * 10**_QUOTED_DECIMALS)
    is_quoted = (scaled_rate / 10**_QUOTED_DECIMALS == rate) & (F.abs(rate) < 100)
    quoted_rate = scaled_rate.cast("long").cast("decimal(18,0)") * F.lit(
        Decimal(1).scaleb(-_QUOTED_DECIMALS)
    )
    # Spark rounds products of more than 38 digits, so other rates are split into integer and fractional parts.
    rate_fraction = rate.cast(_RATE_TYPE) % 1
    integer_product = (
        amount * (rate.cast(_RATE_TYPE) - rate_fraction).cast("decimal(18,0)")
    ).cast("decimal(37,16)")
    full_product = integer_product + amount * rate_fraction.cast("decimal(17,16)")
    return F.when(is_quoted, amount * quoted_rate.cast("decimal(18,16)")).otherwise(
        full_product
    )


def convert_currency_total(total_cents: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply a ``sum_cents`` total by an exchange rate, rounding to a millionth of a cent."""
    return as_column(total_cents) * as_column(rate).cast(_RATE_TYPE)
