"""Exact arithmetic for money and ratios.

Doubles summed in different orders differ in the last bits, and rounding a
double that should be exactly ``x.xx5`` can go either way. Money is therefore
carried as an exact whole number of micro-euros (a long, so sums stay inside
generated code), and every rounded value is computed from integer numerators
and denominators, rounding half away from zero, once per result row. Results
are emitted as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is carried in units of 10^-MICRO_DIGITS euros; amounts have at most two
# decimals, so the conversion from double is exact.
MICRO_DIGITS = 6
MICROS = 10**MICRO_DIGITS


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(col: Column | str) -> Column:
    """A double euro amount as a long number of micro-euros (NULL stays NULL)."""
    return F.round(_col(col) * F.lit(float(MICROS))).cast("long")


def cents(col: Column | str) -> Column:
    """A double that holds a 2-place amount as a long number of cents."""
    return F.round(_col(col) * F.lit(100.0)).cast("long")


def thousandths(col: Column | str) -> Column:
    """A double that holds a 3-place value as a long number of thousandths."""
    return F.round(_col(col) * F.lit(1000.0)).cast("long")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    Both arguments must be integer valued (longs or decimals of scale 0).
    NULL when either is NULL or the denominator is 0.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    x = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    y = F.abs(d) * F.lit(2)
    # floor(x / y) without a rounded decimal division: (x - x mod y) / y is exact.
    q = ((x - F.pmod(x, y)) / y).cast("long")
    sign = F.signum(n) * F.signum(d)
    # Adding zero turns the -0.0 of a small negative value into 0.0.
    return F.when(d != 0, sign * q.cast("double") / F.lit(float(10**places)) + F.lit(0.0))


def round_micros(total_micros: Column, places: int = 2) -> Column:
    """A micro-euro total as euros rounded half away from zero."""
    return round_ratio(total_micros, F.lit(MICROS), places)


def exact_quotient(num: Column, den: Column) -> Column:
    """``num / den`` of integer-valued columns as the nearest double; the
    quotient keeps 18 decimals before the conversion. Both must be below 10^20
    in magnitude. NULL when the denominator is 0 or NULL."""
    n = num.cast("decimal(20,0)")
    d = den.cast("decimal(20,0)")
    return F.when(d != 0, (n / d).cast("double"))


def exact_mean(col: Column | str) -> Column:
    """Unrounded mean of non-NULL euro amounts, from an exact micro-euro sum."""
    c = _col(col)
    return exact_quotient(F.sum(micros(c)), F.count(c) * F.lit(MICROS))


def long_mean(col: Column | str) -> Column:
    """Unrounded mean of non-NULL integers: exact sum, one rounding."""
    c = _col(col)
    count = F.count(c)
    return F.when(count > 0, F.sum(c).cast("double") / count)
