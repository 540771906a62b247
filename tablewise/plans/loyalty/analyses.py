"""Purchase and loyalty analyses for a restaurant.

A purchase is one item bought; identical rows are separate purchases.
Customer ids compare as exact text.  The menu is a small fixed table that
Spark broadcasts from its measured size, which also keeps the item that
holds a sixth of all purchases from skewing a join; members grow with the
data and are joined by whatever strategy their measured size allows.

Windows never run over raw purchases: per-customer questions are answered
on distinct (customer, day) rows or on aggregates, then joined back, so a
customer with a third of all purchases is split across tasks by day.
Results with one row per customer are not sorted: they grow with the
customer base, and a global sort would cost a range shuffle no consumer
needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import month_start, percent_of, reward_points
from tablewise.operators.ranking import (first_row, group_modes, nearest_to_anchor,
                                         rank_where, repeat_rows)
from tablewise.operators.sets import item_pairs, spread


def with_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with item name and price; unknown items drop."""
    return purchases.join(menu.select("product_id", "product_name", "price"),
                          "product_id", "inner")


def with_membership(purchases: DataFrame, members: DataFrame, how: str = "inner") -> DataFrame:
    """Purchases with the customer's join date (inner drops non-members and null dates)."""
    chosen = members.select("customer_id", "join_date")
    if how == "inner":
        chosen = chosen.where(F.col("join_date").isNotNull())
    return purchases.join(chosen, "customer_id", how)


def is_member_purchase(order_date: str = "order_date", join_date: str = "join_date") -> Column:
    """True when the purchase was made on or after a known join date."""
    return F.coalesce(F.col(order_date) >= F.col(join_date), F.lit(False))


def total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of each customer's purchases of known items."""
    return (with_items(purchases, menu).groupBy("customer_id")
            .agg(F.sum("price").cast("decimal(22,2)").alias("total_spent")))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, every purchase counting."""
    return (purchases.groupBy("customer_id")
            .agg(F.count_distinct("order_date").alias("no_of_times_visited")))


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct items each customer bought on their first day with a known item."""
    items = with_items(purchases, menu)
    first_day = items.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return (items.join(first_day, ["customer_id", "order_date"], "left_semi")
            .select("customer_id", "product_name").distinct())


def top_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased item name (ties to the first name) and its count."""
    counts = (with_items(purchases, menu).groupBy("product_name")
              .agg(F.count(F.lit(1)).alias("no_of_times_purchased")))
    best = first_row(counts, [F.col("no_of_times_purchased").desc(),
                              F.col("product_name").asc()])
    return best.select(F.col("product_name").alias("most_purchased_item"),
                       "no_of_times_purchased")


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought item names, with ties."""
    return group_modes(with_items(purchases, menu), ["customer_id"], "product_name",
                       count_col="no_of_times_bought")


def _member_items(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return with_membership(with_items(purchases, menu), members)


def first_after_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items of each member's first purchase day on or after joining (not de-duplicated)."""
    rows = nearest_to_anchor(_member_items(purchases, menu, members), ["customer_id"],
                             "order_date", "join_date", "forward")
    return rows.select("customer_id", "product_name")


def last_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items of each member's last purchase day before joining (not de-duplicated)."""
    rows = nearest_to_anchor(_member_items(purchases, menu, members), ["customer_id"],
                             "order_date", "join_date", "backward")
    return rows.select("customer_id", "product_name")


def spend_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct item names and total price each member bought before joining."""
    before = (_member_items(purchases, menu, members)
              .where(F.col("order_date") < F.col("join_date")))
    return (before.groupBy("customer_id")
            .agg(F.count_distinct("product_name").alias("total_items"),
                 F.sum("price").cast("decimal(22,2)").alias("total_amount")))


def points(purchases: DataFrame, menu: DataFrame, bonus_item: str = "sushi",
           rate: int = 10, multiplier: int = 2) -> DataFrame:
    """Points per customer: ``rate`` per unit of price, multiplied for the bonus item."""
    earned = reward_points("price", F.col("product_name") == bonus_item, rate, multiplier)
    return (with_items(purchases, menu).groupBy("customer_id")
            .agg(F.sum(earned).cast("decimal(38,2)").alias("total_points")))


def member_statement(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                     bonus_item: str = "sushi", last_day_offset: int = 7, rate: int = 10,
                     multiplier: int = 2) -> DataFrame:
    """Spend and points per member and purchase day since joining, with the running balance.

    Points are earned as in ``promo_points``, without a cutoff.  Purchases are summed per
    member and day first, so the running sum passes over days, not purchases.
    """
    in_window = F.col("order_date") <= F.date_add(F.col("join_date"), last_day_offset)
    earned = reward_points("price", in_window | (F.col("product_name") == bonus_item), rate, multiplier)
    daily = (_member_items(purchases, menu, members).where(F.col("order_date") >= F.col("join_date"))
             .groupBy("customer_id", "order_date")
             .agg(F.sum("price").cast("decimal(22,2)").alias("spent"),
                  F.sum(earned).cast("decimal(38,2)").alias("points")))
    so_far = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("points").over(so_far).cast("decimal(38,2)"))


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 bonus_item: str = "sushi", cutoff: dt.date | str = "2021-01-31",
                 last_day_offset: int = 7, rate: int = 10, multiplier: int = 2) -> DataFrame:
    """Member points from the join date through ``cutoff``.

    Every item earns the multiplied rate from the join date through
    ``join_date + last_day_offset`` (both included); later, only the bonus
    item does.  Bonuses do not stack.
    """
    end = F.lit(str(cutoff)).cast("date")
    kept = (_member_items(purchases, menu, members)
            .where((F.col("order_date") >= F.col("join_date")) & (F.col("order_date") <= end)))
    in_window = F.col("order_date") <= F.date_add(F.col("join_date"), last_day_offset)
    earned = reward_points("price", in_window | (F.col("product_name") == bonus_item),
                           rate, multiplier)
    return (kept.groupBy("customer_id")
            .agg(F.sum(earned).cast("decimal(38,2)").alias("total_points")))


def _flagged(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return with_membership(with_items(purchases, menu), members, "left")


def member_flag(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase of a known item with 'Y' when made as a member, else 'N'."""
    flag = F.when(is_member_purchase(), F.lit("Y")).otherwise(F.lit("N"))
    return _flagged(purchases, menu, members).select(
        "customer_id", "order_date", "product_name", "price", flag.alias("member"))


RANKING_COLUMNS = ("customer_id", "order_date", "join_date", "product_name", "price")


def member_ranking(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase with the dense rank of member purchase days; null otherwise."""
    rows = _flagged(purchases, menu, members).select(*RANKING_COLUMNS)
    return rank_where(rows, is_member_purchase(), ["customer_id"], "order_date",
                      rank_col="ranking")


def member_ranking_fan_out(purchases: DataFrame, menu: DataFrame,
                           members: DataFrame) -> DataFrame:
    """The member ranking with each member purchase repeated once per same-day member purchase.

    This reproduces ranks re-joined on customer and date: a day with k
    member purchases yields k * k rows.  One aggregate per member day gives
    both the day's rank (a window over the member days of one customer) and
    its k; the copies are generated per row, never by joining a day's
    purchases to themselves.
    """
    rows = (_flagged(purchases, menu, members).select(*RANKING_COLUMNS)
            .withColumn("_member", is_member_purchase()))
    days = (rows.where("_member").groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("_k")))
    order = Window.partitionBy("customer_id").orderBy("order_date")
    ranked_days = days.withColumn("_rank", F.dense_rank().over(order).cast("int"))
    joined = rows.join(ranked_days, ["customer_id", "order_date"], "left")
    ranking = F.when(F.col("_member"), F.col("_rank")).cast("int")
    times = F.when(F.col("_member"), F.col("_k")).otherwise(F.lit(1))
    return repeat_rows(joined.withColumn("ranking", ranking), times).select(
        *RANKING_COLUMNS, "ranking")


def member_spend_change(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's spend and visit days before and after joining.

    Purchases are first summed per member and day, so the final aggregation
    counts days without a distinct aggregate.
    """
    daily = (_member_items(purchases, menu, members)
             .groupBy("customer_id", "order_date", "join_date")
             .agg(F.sum("price").alias("_spend")))
    after = F.col("order_date") >= F.col("join_date")
    zero = F.lit(0).cast("decimal(22,2)")
    return daily.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(~after, F.col("_spend"))), zero)
        .cast("decimal(22,2)").alias("spend_before"),
        F.coalesce(F.sum(F.when(after, F.col("_spend"))), zero)
        .cast("decimal(22,2)").alias("spend_after"),
        F.count_if(~after).alias("days_before"),
        F.count_if(after).alias("days_after"))


def monthly_revenue(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Revenue, purchases and distinct customers per month and membership flag."""
    flag = F.when(is_member_purchase(), F.lit("Y")).otherwise(F.lit("N"))
    rows = _flagged(purchases, menu, members).select(
        month_start("order_date").alias("month"), flag.alias("member"), "customer_id", "price")
    return rows.groupBy("month", "member").agg(
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("customer_id").alias("customers"))


def revisit_gap(purchases: DataFrame) -> DataFrame:
    """Visit days, mean and largest gap in days between consecutive visit days.

    The window runs over distinct visit days of one customer, bounded by
    the calendar span of the data rather than by purchase volume.
    """
    days = purchases.select("customer_id", "order_date").distinct()
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("_gap", F.datediff("order_date", prev))
    summary = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    return (summary.where(F.col("visit_days") >= 2)
            .select("customer_id", "visit_days",
                    (F.datediff("_last", "_first") / (F.col("visit_days") - 1))
                    .cast("double").alias("mean_gap_days"),
                    "max_gap_days"))


def late_records(purchases: DataFrame) -> DataFrame:
    """Purchase records per delay in whole days from order date to the UTC arrival date.

    The arrival day is taken from epoch seconds, so it does not depend on
    the session time zone.
    """
    arrival_day = F.floor(F.unix_seconds("recorded_at") / F.lit(86400))
    delay = (arrival_day - F.unix_date("order_date")).cast("int")
    return (purchases.groupBy(delay.alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("records")))


def items_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of item names bought by one customer on one day, with basket counts."""
    rows = with_items(purchases, menu).select("customer_id", "order_date", "product_name")
    return item_pairs(rows, ["customer_id", "order_date"], "product_name")


def approx_daily_customers(purchases: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per order date (DataSketches HLL sketches)."""
    return purchases.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"))


def member_cohorts(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Spend of members grouped by join month, per month since joining.

    Members with a join date are grouped by the first day of their join
    month (the cohort).  Their purchases of known items on or after the
    join date are bucketed by whole calendar months since the join month.
    For each (cohort, months_after): active members, purchases and spend.
    """
    rows = (_member_items(purchases, menu, members)
            .where(F.col("order_date") >= F.col("join_date")))
    cohort = month_start("join_date")
    months_after = (F.year("order_date") * 12 + F.month("order_date")
                    - F.year("join_date") * 12 - F.month("join_date")).cast("int")
    return (rows.groupBy(cohort.alias("cohort"), months_after.alias("months_after"))
            .agg(F.count_distinct("customer_id").alias("members"),
                 F.count(F.lit(1)).alias("purchases"),
                 F.sum("price").cast("decimal(22,2)").alias("spend")))


def item_reorder_rate(purchases: DataFrame, menu: DataFrame, days: int = 30) -> DataFrame:
    """Share of an item's buyers who buy it again within ``days`` of their first purchase.

    Items are menu names.  For each (customer, item) the first purchase day
    is found; the customer re-orders when another purchase of that item
    falls after that day and no later than ``days`` days after it.  The
    join is on (customer, item), so a heavy customer spreads over items.
    """
    bought = (with_items(purchases, menu)
              .select("customer_id", "product_name", "order_date"))
    first = bought.groupBy("customer_id", "product_name").agg(
        F.min("order_date").alias("_first"))
    again = (bought.join(first, ["customer_id", "product_name"])
             .where((F.col("order_date") > F.col("_first"))
                    & (F.col("order_date") <= F.date_add(F.col("_first"), days)))
             .select("customer_id", "product_name").distinct()
             .withColumn("_again", F.lit(1)))
    per_pair = first.join(again, ["customer_id", "product_name"], "left")
    counts = per_pair.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count("_again").alias("reorderers"))
    return counts.withColumn("reorder_pct", percent_of("reorderers", "buyers"))


def basket_size_trend(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Baskets, purchases and mean distinct items per basket, per month and membership.

    A basket is one customer's purchases of known items on one day; its
    membership flag is the day's (as in ``member_flag``).  The mean is
    computed on exact decimals and rounded half up to four places.
    Purchases are counted first, to divide the baskets among enough tasks.
    """
    flag = F.when(is_member_purchase(), F.lit("Y")).otherwise(F.lit("N"))
    items = _flagged(purchases, menu, members).select(
        "customer_id", "order_date", "product_name", flag.alias("member"))
    per_basket = (spread(items, purchases.count(), "customer_id", "order_date")
                  .groupBy("customer_id", "order_date", "member")
                  .agg(F.count_distinct("product_name").alias("_items"),
                       F.count(F.lit(1)).alias("_rows")))
    per_month = per_basket.groupBy(month_start("order_date").alias("month"), "member").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("_rows").cast("bigint").alias("purchases"),
        F.sum("_items").alias("_items"))
    mean = F.round(F.col("_items").cast("decimal(20,0)")
                   / F.col("baskets").cast("decimal(20,0)"), 4).cast("double")
    return per_month.select("month", "member", "baskets", "purchases",
                            mean.alias("mean_items"))
