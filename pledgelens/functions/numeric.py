"""Money, rates and exact rounding.

Reports round half away from zero from the exact value.  Spark's decimal
division keeps a limited number of digits, and doubles cannot hold most
decimal fractions, so rounding a stored quotient can land on the wrong side of
a half.  ``half_up_ratio`` instead rounds ``num / den`` with integer
arithmetic: ``floor((2·|num|·10^p + |den|) / (2·|den|))``, with a one-step
correction that makes the floor exact whatever digits the division kept.
Results are cast to ``DOUBLE`` only at the very end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The outcome every success rate counts; compared exactly (case and spaces matter).
SUCCESSFUL = "successful"

_INT = "decimal(38,0)"

# Money columns carry 2 places and USD rates 8, so every USD product has 10.
MONEY_SCALE = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_successful(state: Column | str = "state") -> Column:
    return _col(state) == F.lit(SUCCESSFUL)


def success_flag(state: Column | str = "state") -> Column:
    """1 for a successful row, 0 otherwise (NULL state included)."""
    return F.when(is_successful(state), F.lit(1)).otherwise(F.lit(0))


def to_usd(amount: Column | str, rate: Column | str = "static_usd_rate") -> Column:
    """Local-currency amount times the row's own USD rate, kept as an exact decimal."""
    return _col(amount) * _col(rate)


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    Both inputs must be integral (longs or decimals of scale 0).  NULL when
    either is NULL or ``den`` is 0.
    """
    a = F.abs(num).cast(_INT)
    b = F.abs(den).cast(_INT)
    top = a * F.lit(2 * 10**places).cast(_INT) + b
    bottom = b * F.lit(2).cast(_INT)
    approx = F.floor(top / bottom)
    q = F.when(approx * bottom > top, approx - F.lit(1)).otherwise(approx)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(den != 0, signed.cast("double") / F.lit(float(10**places)))


def half_up_ratio_decimal(num: Column, den: Column, places: int) -> Column:
    """Like ``half_up_ratio`` but keeps an exact ``DECIMAL(38, places)``, for later exact arithmetic."""
    as_double = half_up_ratio(num, den, places)
    a = F.abs(num).cast(_INT)
    b = F.abs(den).cast(_INT)
    top = a * F.lit(2 * 10**places).cast(_INT) + b
    bottom = b * F.lit(2).cast(_INT)
    approx = F.floor(top / bottom)
    q = F.when(approx * bottom > top, approx - F.lit(1)).otherwise(approx)
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    scaled = signed.cast(_INT) * F.lit(Decimal(1).scaleb(-places))
    return F.when(as_double.isNotNull(), scaled.cast(f"decimal(38,{places})"))


def units(dec: Column, scale: int = MONEY_SCALE) -> Column:
    """An exact decimal of at most ``scale`` places as an integer count of 10^-scale units."""
    return (dec * F.lit(10**scale)).cast(_INT)


def pct(part: Column, whole: Column, places: int) -> Column:
    """``100 × part / whole`` for integral counts, rounded."""
    return half_up_ratio(part.cast(_INT) * F.lit(100).cast(_INT), whole, places)


def int_mean(total: Column, count: Column, places: int) -> Column:
    """Mean of an integral column from its sum and non-NULL count."""
    return half_up_ratio(total, count, places)


def money_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of a 10-place USD amount from its exact sum and non-NULL count."""
    return half_up_ratio(units(total), count.cast(_INT) * F.lit(10**MONEY_SCALE).cast(_INT), places)


def money_ratio_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 × numerator / denominator`` for two 10-place USD sums."""
    return half_up_ratio(units(numerator) * F.lit(100).cast(_INT), units(denominator), places)


def round_money(amount: Column, places: int = 2) -> Column:
    """Decimal rounding (half away from zero), then ``DOUBLE``."""
    return F.round(amount, places).cast("double")


def funded_pct(pledged: Column | str = "pledged", goal: Column | str = "goal", places: int = 1) -> Column:
    """``100 × pledged / goal`` in local currency, rounded; NULL when the goal is 0."""
    return half_up_ratio(units(_col(pledged), 2) * F.lit(100).cast(_INT), units(_col(goal), 2), places)


def funded_ratio(pledged: Column | str = "pledged", goal: Column | str = "goal") -> Column:
    """Unrounded ``100 × pledged / goal`` as a decimal, NULL for a zero goal; for means of ratios."""
    return F.try_divide(_col(pledged) * F.lit(100), _col(goal))


def mean_rounded(value: Column, places: int) -> Column:
    """Mean of a decimal column, rounded half away from zero, as a double.

    Ratios such as a third are cut at their last decimal place.  Rounding their mean to ten
    places first restores means that are exact, ties included.
    """
    return F.round(F.round(F.avg(value), 10), places).cast("double")
