"""Numbers, prices, flags and exact percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cleaned price must look like a plain or scientific decimal number.
NUMBER_FORM = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _price_text(col: Column | str) -> Column:
    return F.translate(_col(col), "$,", "")


def clean_price_decimal(col: Column | str) -> Column:
    """Price text without ``$`` and ``,``, as ``decimal(19,2)`` rounded half up; junk is null."""
    text = _price_text(col)
    exact = F.when(text.rlike(NUMBER_FORM), F.trim(text).try_cast("decimal(38,18)"))
    return F.round(exact, 2).try_cast("decimal(19,2)")


def clean_price_double(col: Column | str) -> Column:
    """Price text without ``$`` and ``,``, as an unrounded double; junk is null."""
    text = _price_text(col)
    return F.when(text.rlike(NUMBER_FORM), F.trim(text).try_cast("double"))


def parse_flag(col: Column | str) -> Column:
    """Text flag to boolean, ignoring case and surrounding spaces; anything else is null."""
    text = F.lower(F.trim(_col(col)))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def non_null_count(*cols: Column | str) -> Column:
    """How many of the given columns are non-null in each row."""
    total = F.lit(0)
    for c in cols:
        total = total + _col(c).isNotNull().cast("int")
    return total


def percentage(
    num: Column | str,
    den: Column | str,
    places: int = 2,
    rounding: str = "half_up",
    on_zero: Column | None = None,
) -> Column:
    """``100 * num / den`` rounded exactly to ``places`` decimals.

    The quotient is computed in integer arithmetic, so there is no double
    rounding: 23 of 160 gives 14.38, 1 of 32 gives 3.13 half up and 3.12 half
    even.  ``on_zero`` is the value when ``den`` is zero (null by default).
    The result type is ``decimal(3 + places, places)``.
    """
    n = _col(num).cast("bigint")
    # Zero denominators become null here so no division by zero is evaluated.
    d = F.nullif(_col(den).cast("bigint"), F.lit(0))
    scaled = n * (100 * 10**places)
    rem = F.pmod(scaled, d)
    # (scaled - rem) is an exact multiple of d, so the quotient is an exact
    # integer while it stays below 2**53.
    whole = ((scaled - rem) / d).cast("bigint")
    if rounding == "half_up":
        up = rem * 2 >= d
    elif rounding == "half_even":
        up = (rem * 2 > d) | ((rem * 2 == d) & (F.pmod(whole, F.lit(2)) == 1))
    else:
        raise ValueError(f"unknown rounding mode {rounding!r}")
    units = whole + up.cast("bigint")
    dtype = f"decimal({3 + places},{places})"
    value = (units.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))).cast(dtype)
    zero = on_zero.cast(dtype) if on_zero is not None else F.lit(None).cast(dtype)
    return F.when(_col(den) == 0, zero).otherwise(value)
