"""Set-shaped operators: relational division, period comparison, baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that ``spread`` gives to one task.
TASK_ROWS = 500_000


def present_in_all(df: DataFrame, entity: Sequence[str] | str, period: str,
                   count_col: str = "periods") -> DataFrame:
    """Entities seen in every period present in ``df`` (relational division).

    The input is reduced to distinct (entity, period) pairs, pre-combined on
    every map task, so an entity holding a third of the rows shuffles at
    most one row per period and task.  The number of distinct periods is a
    scalar subquery (a second, column-pruned pass over the input); an
    entity qualifies when its pair count equals it.  A null entity is a
    group of its own; null periods are ignored.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    pairs = df.where(F.col(period).isNotNull()).select(*keys, period).distinct()
    total = pairs.agg(F.count_distinct(period)).scalar()
    return (pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) == total))


def compare_periods(df: DataFrame, period: str, base, current, item: str,
                    by: Sequence[str] = (), base_col: str = "base",
                    current_col: str = "current") -> DataFrame:
    """Distinct ``item`` counts in a base and a current period, in one pass.

    Rows of both periods are read once, reduced to distinct
    (group, period, item) triples and counted with two conditional counts.
    Without ``by`` the result is exactly one row, zeros included.
    """
    keys = list(by)
    triples = (df.where(F.col(period).isin(base, current) & F.col(item).isNotNull())
               .select(*keys, period, item).distinct())
    counts = [F.count_if(F.col(period) == F.lit(base)).alias(base_col),
              F.count_if(F.col(period) == F.lit(current)).alias(current_col)]
    if keys:
        return triples.groupBy(*keys).agg(*counts)
    return triples.agg(*counts)


def item_pairs(baskets: DataFrame, basket: Sequence[str], item: str,
               left: str = "item_a", right: str = "item_b",
               count_col: str = "baskets") -> DataFrame:
    """Unordered pairs of different items found together in a basket.

    A basket is the set of distinct non-null ``item`` values of one
    ``basket`` key.  Each pair (``left < right`` in code-point order) comes
    with the number of baskets holding both.

    Identical baskets are counted first, so pairs are generated once per
    distinct item set rather than once per basket; a basket's pairs are
    bounded by its distinct items, never by its row count.
    """
    keys = list(basket)
    sets = (baskets.where(F.col(item).isNotNull())
            .groupBy(*keys).agg(F.array_sort(F.collect_set(item)).alias("_items"))
            .where(F.size("_items") >= 2))
    shapes = sets.groupBy("_items").agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.flatten(F.transform(
        "_items",
        lambda x, i: F.transform(F.slice("_items", i + 2, F.size("_items")),
                                 lambda y: F.struct(x.alias(left), y.alias(right)))))
    return (shapes.select(F.explode(pairs).alias("_p"), "_n")
            .groupBy(F.col(f"_p.{left}").alias(left), F.col(f"_p.{right}").alias(right))
            .agg(F.sum("_n").cast("bigint").alias(count_col)))


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together, in so many tasks that each gets about ``TASK_ROWS`` of ``n_rows``.

    An aggregate by these keys (and any others) needs no further shuffle and holds one
    task's groups at a time.  Its memory then stays the same however large
    the table is, which pays when hardly two rows share a group.
    """
    return df.repartition(1 + n_rows // TASK_ROWS, *keys)
