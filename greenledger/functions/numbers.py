"""Exact decimal handling of feed measures.

Feeds carry measures as doubles in which NaN means missing. They become exact
decimals as early as possible, and all arithmetic that must match to the last
digit (medians, energy shares, estimates) runs on decimals or whole numbers.
Spark's decimal ``round`` rounds half away from zero.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(value: Column) -> Column:
    """NaN becomes null; everything else is unchanged."""
    return F.nanvl(value, F.lit(None).cast("double"))


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """True when a non-null value fits decimal(precision, scale) after rounding."""
    return value.try_cast(T.DecimalType(precision, scale)).isNotNull()


def double_to_decimal(value: Column, precision: int, scale: int) -> Column:
    """A double as decimal(precision, scale), rounded half up; null when it does not fit.

    Spark casts a double by way of its text. Where whole units of 10^-scale give back the very same double, and have no
    more digits than a double holds, they are the value, so only other doubles take that way.
    """
    factor, digits = F.lit(10.0 ** scale), min(15, precision)
    units = F.rint(value * factor)
    exact = (units / factor == value) & (F.abs(units) < F.lit(10.0 ** digits))
    whole = units.cast("long").cast(T.DecimalType(digits, 0)) * F.lit(decimal.Decimal(1).scaleb(-scale))
    return F.when(exact, whole.cast(T.DecimalType(precision, scale))).otherwise(
        value.try_cast(T.DecimalType(precision, scale)))


def strict_decimal(value: Column, precision: int, scale: int, what: str) -> Column:
    """Cast to decimal(precision, scale), rounding half up; fail the job when it does not fit."""
    cast = value.try_cast(T.DecimalType(precision, scale))
    message = F.concat(F.lit(f"value of {what} does not fit decimal({precision},{scale}): "),
                       value.cast("string"))
    return F.coalesce(cast, F.when(value.isNotNull(), F.raise_error(message)))  # one cast per value


def exact_decimal(value: Column, precision: int, scale: int, what: str, strict: bool = True) -> Column:
    """A double feed measure as an exact decimal; NaN and null become null.

    Values arrive with at most ``scale`` decimals, so the shortest decimal
    representation of the double is exact.
    """
    clean = nan_to_null(value)
    if strict:
        return strict_decimal(clean, precision, scale, what)
    return clean.try_cast(T.DecimalType(precision, scale))


def allocate_evenly(reading: Column, divisor: int | Column = 5, scale: int = 4) -> Column:
    """Share of a daily reading: reading / divisor, rounded half away from zero."""
    divisor_col = divisor if isinstance(divisor, Column) else F.lit(divisor)
    return F.round(reading / divisor_col, scale)


def require_not_null(value: Column, what: str) -> Column:
    """The value itself, failing the job when it is null."""
    return F.coalesce(value, F.raise_error(F.lit(f"{what} is null")))


def line_revenue(units: Column, unit_price: Column) -> Column:
    """Units times unit price as an exact amount, rounded half away from zero to cents."""
    price = unit_price.cast(T.DecimalType(18, 4))
    return F.round(units.cast(T.DecimalType(18, 0)) * price, 2).cast(T.DecimalType(18, 2))
