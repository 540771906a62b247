"""Tie-aware rankings and lookups around an anchor date.

Every operator here reduces its input before it orders anything: a window
only ever runs over aggregated rows (one per group and value), so a key
that holds a third of the data never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(value: str, descending: bool) -> Column:
    c = F.col(value)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def top_ranks(df: DataFrame, value: str, n: int, by: Sequence[str] = (),
              descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``value`` is among the ``n`` best distinct values.

    The dense rank of ``value`` (largest first unless ``descending`` is
    False, nulls last) is added as ``rank_col``; ties share a rank, so more
    than ``n`` rows can qualify.  With ``by`` the rank restarts per group.

    ``df`` is meant to be aggregated already (one row per ranked entity).
    Plan with ``by``: one shuffle on the group keys; the rank filter is a
    literal, so Spark keeps only each group's top ranks in every map task
    before that shuffle (``WindowGroupLimit``).  Without ``by`` no window
    spans the whole table: only the ``n`` best distinct values are kept (a
    distributed top-k) and those at most ``n`` rows are broadcast back to
    the input, a join side whose size is bounded by ``n``.
    """
    if n < 1:
        return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    keys = list(by)
    if keys:
        w = Window.partitionBy(*keys).orderBy(_ordered(value, descending))
        return (df.withColumn(rank_col, F.dense_rank().over(w).cast("int"))
                .where(F.col(rank_col) <= n))
    best = (df.select(F.col(value).alias("_value")).distinct()
            .orderBy(_ordered("_value", descending)).limit(n))
    ranked = best.withColumn(
        rank_col,
        F.dense_rank().over(Window.orderBy(_ordered("_value", descending))).cast("int"))
    return (df.join(F.broadcast(ranked), df[value].eqNullSafe(ranked["_value"]), "inner")
            .select(*[df[c] for c in df.columns], ranked[rank_col]))


def group_modes(df: DataFrame, by: Sequence[str], value: str,
                count_col: str = "count") -> DataFrame:
    """The most frequent ``value`` per group, keeping ties, with its count.

    ``F.mode`` would return one value and lose ties; here every value whose
    count equals the group's largest count is kept.  The window runs over
    the counts, one row per group and value, never over the raw rows.
    """
    keys = list(by)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_col))
    best = F.max(count_col).over(Window.partitionBy(*keys))
    return (counts.withColumn("_best", best)
            .where(F.col(count_col) == F.col("_best"))
            .select(*keys, value, count_col))


def first_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row under ``order`` (a distributed top-1, no full sort)."""
    return df.orderBy(*order).limit(1)


def extremes(df: DataFrame, measure: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One highest and one lowest row by ``measure``, nulls ignored.

    Ties are broken by ``tiebreak`` ascending.  The two rows are combined
    with a de-duplicating union, so a single qualifying row appears once.
    """
    valued = df.where(F.col(measure).isNotNull())
    tb = [F.col(c).asc_nulls_last() for c in tiebreak]
    highest = first_row(valued, [F.col(measure).desc()] + tb)
    lowest = first_row(valued, [F.col(measure).asc()] + tb)
    return highest.unionByName(lowest).distinct()


def nearest_to_anchor(events: DataFrame, key: Sequence[str], time: str,
                      anchor: str, direction: str = "forward") -> DataFrame:
    """Events on the first time on or after, or the last time before, an anchor.

    ``events`` already carries the ``anchor`` column (for example a join
    date joined on ``key``).  ``direction='forward'`` keeps, per key, every
    event at the earliest ``time >= anchor``; ``'backward'`` keeps every
    event at the latest ``time < anchor``.  Ties on that time are all kept
    and rows are not de-duplicated.

    The nearest time is an aggregate per key, joined back on (key, time),
    so no window has to hold all events of one key.
    """
    keys = list(key)
    if direction == "forward":
        qualifying = events.where(F.col(time) >= F.col(anchor))
        pick = F.min(time)
    elif direction == "backward":
        qualifying = events.where(F.col(time) < F.col(anchor))
        pick = F.max(time)
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    nearest = qualifying.groupBy(*keys).agg(pick.alias(time))
    return qualifying.join(nearest, keys + [time], "left_semi")


def rank_where(df: DataFrame, condition: Column, by: Sequence[str], order: str,
               rank_col: str = "ranking") -> DataFrame:
    """Dense rank of ``order`` among rows meeting ``condition``; null elsewhere.

    Rows with the same group and ``order`` value share a rank.  The rank is
    computed over the distinct qualifying (group, order) values only, then
    joined back, so its window is bounded by distinct values per group.
    """
    keys = list(by)
    flagged = df.withColumn("_qualifies", F.coalesce(condition, F.lit(False)))
    renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    values = (flagged.where("_qualifies")
              .select(*renamed, F.col(order).alias("_order")).distinct())
    w = Window.partitionBy(*[f"_key{i}" for i in range(len(keys))]).orderBy(
        F.col("_order").asc_nulls_last())
    ranks = values.withColumn("_rank", F.dense_rank().over(w).cast("int"))
    cond = [flagged[k].eqNullSafe(ranks[f"_key{i}"]) for i, k in enumerate(keys)]
    cond.append(flagged[order].eqNullSafe(ranks["_order"]))
    joined = flagged.join(ranks, cond, "left")
    return joined.select(
        *[flagged[c] for c in df.columns],
        F.when(flagged["_qualifies"], ranks["_rank"]).cast("int").alias(rank_col))


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Each row repeated ``times`` times (a per-row generator, no join)."""
    return (df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
            .drop("_copy"))
