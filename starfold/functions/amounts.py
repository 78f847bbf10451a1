"""Sales measures and exact money totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used to add up double amounts: 28 integer and 10 fractional
# digits, so the sum of any number of rows neither depends on the order of
# addition nor loses cents.
EXACT_MONEY: str = "decimal(38,10)"


def sales_amounts(qty: Column, unit_price: Column, discount_pct: Column) -> dict[str, Column]:
    """Gross, discount and net amounts of an order line, unrounded double arithmetic.

    ``discount_amount`` multiplies before dividing, as ``gross * pct / 100``.
    """
    gross = qty * unit_price
    discount = gross * discount_pct / F.lit(100)
    return {
        "gross_amount": gross,
        "discount_amount": discount,
        "sales_amount": gross - discount,
    }


def exact(c: Column) -> Column:
    """``c`` as an exact decimal; an amount that does not fit stops the query instead of being left out."""
    problem = F.raise_error(F.concat(F.lit(f"an amount does not fit {EXACT_MONEY}: "), c.cast("string")))
    return F.coalesce(c.try_cast(EXACT_MONEY), F.when(c.isNotNull(), problem).cast(EXACT_MONEY))


def exact_sum(c: Column) -> Column:
    """Aggregate: exact decimal sum of ``c``; nulls are skipped; 0 when empty."""
    return F.coalesce(F.sum(exact(c)), F.lit(0).cast(EXACT_MONEY))


def to_cents(total: Column) -> Column:
    """Round a decimal total half-up to two places and return it as a double."""
    return F.round(total, 2).cast("double")


def control_total(c: Column) -> Column:
    """Aggregate: exact sum of ``c`` rounded half-up to cents, as a double."""
    return to_cents(exact_sum(c))


def exact_double_sum(c: Column) -> Column:
    """Aggregate: the exact decimal sum of ``c`` as a double (null when no value), independent of row order."""
    return F.sum(exact(c)).cast("double")


def exact_mean(c: Column) -> Column:
    """Aggregate: exact decimal sum of ``c`` as a double, divided by the number of non-null values."""
    return exact_double_sum(c) / F.count(c)
