"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fiscal years start in September and are named after the calendar year
# they end in; quarters are three-month blocks from the start month.
FISCAL_START_MONTH = 9

# The three medal values that count as a medal; anything else (chiefly the
# text 'NA') is not a medal.
MEDALS = ("Gold", "Silver", "Bronze")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year_of(date: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year of a date: the calendar year, plus one from ``start_month`` on."""
    d = col_(date)
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("int")


def fiscal_quarter(date: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """'Q1'..'Q4' for a date, Q1 being the three months from ``start_month``."""
    months_in = F.pmod(F.month(col_(date)) - F.lit(start_month), F.lit(12))
    return F.concat(F.lit("Q"), (F.floor(months_in / 3) + 1).cast("string"))


def fiscal_year_bounds(fiscal_year: int, start_month: int = FISCAL_START_MONTH):
    """First day of the fiscal year and first day of the next one, as ISO text."""
    start_year = fiscal_year - 1 if start_month > 1 else fiscal_year
    first = f"{start_year:04d}-{start_month:02d}-01"
    nxt = f"{start_year + 1:04d}-{start_month:02d}-01"
    return first, nxt


def exact_decimal(c: Column | str, precision: int = 38, scale: int = 0) -> Column:
    return col_(c).cast(f"decimal({precision},{scale})")


def rounded_double(value: Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places, then present as double.

    ``value`` should be an exact decimal: Spark rounds decimals half-up
    (away from zero), so the digits are exact before the final cast.
    """
    return F.round(value, scale).cast("double")


def _percent_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` as an exact decimal quotient.

    Operands are narrowed to decimal(26,4) and decimal(24,4) (twenty integer
    digits) so that Spark keeps twelve fractional digits in the quotient;
    rounding that to two places then matches rounding the true quotient.
    Null when the denominator is zero.
    """
    scaled = (numerator.cast("decimal(24,4)") * F.lit(100).cast("decimal(3,0)"))
    return F.try_divide(scaled.cast("decimal(26,4)"), denominator.cast("decimal(24,4)"))


def percent_of(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``part * 100 / whole`` rounded half away from zero; null when whole is 0."""
    return rounded_double(_percent_quotient(col_(part), col_(whole)), scale)


def percent_change(current: Column | str, base: Column | str, scale: int = 2) -> Column:
    """``(current - base) * 100 / base`` rounded half away from zero; null when base is 0."""
    c, b = col_(current).cast("decimal(24,4)"), col_(base).cast("decimal(24,4)")
    return rounded_double(_percent_quotient(c - b, b), scale)


def whole_number(text: Column | str) -> Column:
    """The integer written by a text of digits only, else null ('NA' included)."""
    t = col_(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def is_medal(medal: Column | str) -> Column:
    return col_(medal).isin(*MEDALS)


def reward_points(amount: Column | str, bonus: Column, rate: int = 10,
                  multiplier: int = 2) -> Column:
    """``amount * rate``, multiplied once by ``multiplier`` when ``bonus`` holds.

    Several bonus rules are combined by the caller into one condition, so
    bonuses never stack.
    """
    factor = F.when(bonus, F.lit(rate * multiplier)).otherwise(F.lit(rate))
    return col_(amount) * factor


def month_start(date: Column | str) -> Column:
    return F.trunc(col_(date), "month")
