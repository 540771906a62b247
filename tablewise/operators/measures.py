"""Shares, thresholds, pivoted counts and valuation of facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import exact_decimal, percent_of, rounded_double


def share_of_total(df: DataFrame, measure: str, within: Sequence[str] = (),
                   share_col: str = "share_pct", scale: int = 2) -> DataFrame:
    """Each row's ``measure`` as a percent of the total, rounded half up.

    Without ``within`` the total is the grand total, a scalar subquery.
    With ``within`` it is the total of the row's group; ``df`` is then an
    aggregated table and the group total is a window over it.  Null when
    the total is zero.
    """
    keys = list(within)
    if keys:
        total = F.sum(measure).over(Window.partitionBy(*keys))
    else:
        total = df.agg(F.sum(measure)).scalar()
    return df.withColumn(share_col, percent_of(F.col(measure), total, scale))


def above_average(df: DataFrame, measure: str, population: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``measure`` is strictly above the mean over ``population``.

    The comparison is exact: ``measure * count > sum`` over the non-null
    population values, both scalar subqueries, instead of comparing with a
    rounded mean.  No rows qualify when the population has no value.
    """
    stats = population.agg(F.count(measure).alias("n"), F.sum(measure).alias("s"))
    n = stats.select(F.col("n").cast("decimal(20,0)")).scalar()
    s = stats.select("s").scalar()
    return df.where((F.col(measure) * n > s) & (n > 0))


def category_ratio(df: DataFrame, category: str, top, bottom,
                   counted: str | None = None, scale: int = 2) -> DataFrame:
    """One row: (rows of category ``top``) / (rows of ``bottom``), exact and rounded.

    With ``counted`` only rows where that column is not null count.  The
    ratio is null when the bottom count is zero.
    """
    ok = F.col(counted).isNotNull() if counted else F.lit(True)
    top_n = F.count_if((F.col(category) == F.lit(top)) & ok)
    bottom_n = F.count_if((F.col(category) == F.lit(bottom)) & ok)
    ratio = F.try_divide(exact_decimal(top_n, 20, 0), exact_decimal(bottom_n, 20, 0))
    return df.agg(rounded_double(ratio, scale).alias("ratio"))


def pivot_counts(df: DataFrame, by: Sequence[str], category: str,
                 values: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """One zero-filled count column per listed category value.

    A single aggregation with conditional counts: one shuffle, and zeros
    instead of the nulls ``pivot().count()`` would leave.
    """
    labels = list(names) if names else [v.lower() for v in values]
    return df.groupBy(*by).agg(*[
        F.count_if(F.col(category) == F.lit(v)).alias(n) for v, n in zip(values, labels)])


def never_but_some(counts: DataFrame, never: str, some: Sequence[str]) -> DataFrame:
    """Groups of a pivoted count table with zero ``never`` and some of ``some``."""
    any_some = F.lit(False)
    for c in some:
        any_some = any_some | (F.col(c) > 0)
    return counts.where((F.col(never) == 0) & any_some)


def priced(facts: DataFrame, prices: DataFrame, keys: Sequence[str],
           quantity: str = "sold_quantity", price: str = "gross_price",
           value_col: str = "value") -> DataFrame:
    """Facts valued at the price of their own key (product and period).

    An inner join: unpriced facts drop, and a fact matching two price rows
    is valued once per match.  The value is exact
    (``decimal * bigint``); a null quantity gives a null value.
    """
    joined = facts.join(prices.select(*keys, price), list(keys), "inner")
    return joined.withColumn(value_col, F.col(price) * F.col(quantity))


def exact_sum(c: Column | str, precision: int = 38, scale: int = 4) -> Column:
    """Sum kept as an exact decimal of the given type."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(f"decimal({precision},{scale})")
