"""Arithmetic on amounts, which arrive as doubles and may be null, NaN or infinite."""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    rint,
    try_divide,
    when,
)

DEFAULT_CURRENCY = "USD"

# Doubles represent whole cents exactly up to about this amount.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13
# Leaves ten digits of decimal precision as headroom, so that sums of `Cents` cannot overflow.
_MAX_DECIMAL_AMOUNT = 1e25
# Larger amounts are scaled down by this factor, so that their sums cannot overflow either.
_LARGE_AMOUNT_SCALE = 2.0**64


def finite_or_null(amount: Column | str) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    amount = col(amount) if isinstance(amount, str) else amount
    return when(F.abs(amount) < float("inf"), amount)


def is_spend(amount: Column | str) -> Column:
    """Check that the amount is finite and positive. Written to allow Parquet predicate pushdown."""
    amount = col(amount) if isinstance(amount, str) else amount
    return (amount > 0) & (amount < float("inf"))


def total(amount: Column | str) -> Column:
    """Sum the finite amounts in a group; return null if there are none."""
    cents, remainder = sum_cents_and_remainder(amount)
    return cents / 100 + remainder


def sum_cents_and_remainder(amount: Column | str) -> tuple[Column, Column]:
    """Sum the whole cents and the remainders of a group's finite amounts separately.

    This makes the total of typical amounts independent of row order, while keeping the speed of
    double arithmetic.
    """
    value = finite_or_null(amount)
    cents = when(F.abs(value) < _MAX_EXACT_DOUBLE_AMOUNT, rint(value * 100)).otherwise(
        0.0
    )
    return F.sum(cents), F.sum(value - cents / 100)


def mean(amount: Column | str) -> Column:
    """Average the finite amounts in a group; return null if there are none."""
    return try_divide(total(amount), F.count(finite_or_null(amount)))


class Cents(NamedTuple):
    """A finite amount rounded half up to cents, or a sum of them. Sum each field separately.

    Attributes:
        exact: the decimal component.
        huge: a scaled double, for amounts too large for a decimal.
    """

    exact: Column
    huge: Column

    @classmethod
    def of(cls, amount: str) -> Self:
        fits_decimal = F.abs(amount) < _MAX_DECIMAL_AMOUNT
        exact = when(fits_decimal, col(amount)).otherwise(0.0).cast("decimal(28,2)")
        return cls(
            exact, when(fits_decimal, 0.0).otherwise(col(amount) / _LARGE_AMOUNT_SCALE)
        )

    def times(self, factor: Column | int) -> "Cents":
        return Cents(self.exact * factor, self.huge * factor)

    def exceeds(self, other: "Cents") -> Column:
        return Cents(self.exact - other.exact, self.huge - other.huge).per(1) > 0

    def per(self, count: Column | int) -> Column:
        """Return the amount divided by `count`, as a double."""
        return (
            self.exact.cast("double") / count + self.huge / count * _LARGE_AMOUNT_SCALE
        )


def format_amount(amount: Column | str, currency: Column | str) -> Column:
    """Format an amount like "1234.50 EUR". Null and non-finite amounts are shown as 0.00."""
    value = coalesce(finite_or_null(amount), lit(0.0))
    formatted = coalesce(
        value.try_cast("decimal(38,2)").cast("string"), format_string("%.2f", value)
    )
    return concat_ws(" ", formatted, coalesce(currency, lit(DEFAULT_CURRENCY)))
