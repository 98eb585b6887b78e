"""Arithmetic on monetary amounts stored as doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    rint,
    try_add,
    try_multiply,
    try_sum,
    when,
)

# At or above this magnitude, a double cannot represent fractions of a cent.
_CENT_PRECISION_LIMIT = 2.0**53 / 100


def round_whole(amount: Column) -> Column:
    """Round to a whole number, half to even. Adding 0.0 normalises negative zero."""
    return rint(amount) + 0.0


def round_cents(amount: Column) -> Column:
    """Round the binary floating-point value to cents, half to even.

    `bround` rounds the decimal representation instead, so it rounds 1.015 to 1.02 whereas this returns 1.01.
    """
    return round_whole(amount * 100) / 100


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with IEEE 754 semantics: a zero divisor yields infinity or NaN, where Spark would raise or return null."""
    return when(divisor == 0, dividend * F.pow(divisor, -1.0)).otherwise(
        dividend / divisor
    )


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_positive_finite(value: Column) -> Column:
    """Check whether a value is positive and finite, as a valid price must be."""
    return (value > 0) & (value < math.inf)


def exact_sum(amount: Column) -> Column:
    """Aggregate function: return the exact sum of amounts rounded to 8 decimal places, or 0 if there are none.

    A floating-point sum depends on row order, so it can vary by a cent when the total lands on a half-cent tie.
    To avoid this, whole cents are summed as decimals and the remainders as integers. NaN and infinities propagate.
    Values that exceed 38-digit precision fall back to a floating-point sum, so overflow never raises an error.
    """
    cents = rint(amount * 100)
    # Casting via bigint produces the same decimal and is much faster.
    decimal_cents = coalesce(
        cents.try_cast("bigint").cast("decimal(38, 0)"),
        cents.try_cast("decimal(38, 0)"),
    )
    remainder = when(
        F.abs(amount) < _CENT_PRECISION_LIMIT,
        rint((amount - cents / 100) * 1e8).cast("bigint"),
    )
    scaled_total = try_add(
        try_multiply(try_sum(decimal_cents), lit(10**6)),
        coalesce(F.sum(remainder), lit(0)),
    )
    exact_total = concat(scaled_total.cast("string"), lit("e-8")).cast("double")
    return coalesce(
        when(F.max(F.abs(cents)) < 1e37, exact_total), F.sum(amount), lit(0.0)
    )


def sum_where(condition: Column, value: Column) -> Column:
    """Aggregate function: return the standard sum of `value` over rows matching `condition`, or 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def array_sum(values: Column) -> Column:
    """Return the floating-point sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
