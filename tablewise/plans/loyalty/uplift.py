"""What joining the loyalty programme changes, judged against customers who never joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import month_start
from tablewise.plans.loyalty.analyses import with_items


def programme_uplift(purchases: DataFrame, menu: DataFrame, members: DataFrame, days: int = 90) -> DataFrame:
    """Mean spend in the ``days`` before and from joining, per month of joining.

    Members count if both windows lie within the days that the purchases cover.  The
    same windows are summed for customers who never joined, so that a season or a new
    menu, which changes everyone's spending, does not pass for an effect.  Purchases are
    summed per customer and day first; the others' windows then need one row per day.
    """
    spent = (with_items(purchases, menu).groupBy("customer_id", "order_date")
             .agg(F.sum("price").alias("spend")))
    span = spent.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    marked = spent.join(members.select("customer_id", "join_date", F.lit(True).alias("member")),
                        "customer_id", "left")
    offset = F.date_diff("order_date", "join_date")

    def spend_when(condition: Column, amount: str = "spend") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0)).cast("decimal(38,2)")

    compared = (marked.where("member").groupBy("customer_id", "join_date")
                .agg(spend_when(offset.between(-days, -1)).alias("before"),
                     spend_when(offset.between(0, days - 1)).alias("after"))
                .join(F.broadcast(span), (F.date_sub("join_date", days) >= F.col("first"))    # a single row
                      & (F.date_add("join_date", days - 1) <= F.col("last")))
                .groupBy("join_date").agg(F.count(F.lit(1)).alias("members"), F.sum("before").alias("before"),
                                          F.sum("after").alias("after")))
    others = marked.where("member IS NULL")
    daily = others.groupBy("order_date").agg(F.sum("spend").alias("other_spend"))
    size = others.agg(F.count_distinct("customer_id").alias("others"))
    windows = (compared.select("join_date", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset"))
               .withColumn("order_date", F.expr("date_add(join_date, offset)"))
               .join(daily, "order_date", "left").groupBy("join_date")
               .agg(spend_when(F.col("offset") < 0, "other_spend").alias("other_before"),
                    spend_when(F.col("offset") >= 0, "other_spend").alias("other_after")))

    def mean(total: Column, *counts: str) -> Column:
        divisor = F.lit(1.0)
        for count in counts:
            divisor = divisor * F.col(count)
        return F.try_divide(total.cast("double"), divisor)

    weighted = [F.sum(F.col(c) * F.col("members")).alias(c) for c in ("other_before", "other_after")]
    months = (compared.join(windows, "join_date").groupBy(month_start("join_date").alias("month"))
              .agg(*weighted, F.sum("members").alias("members"), F.sum("before").alias("before"),
                   F.sum("after").alias("after"))
              .join(F.broadcast(size))    # a single row
              .select("month", "members", mean(F.col("before"), "members").alias("member_before"),
                      mean(F.col("after"), "members").alias("member_after"),
                      mean(F.col("other_before"), "members", "others").alias("other_before"),
                      mean(F.col("other_after"), "members", "others").alias("other_after")))
    return months.withColumn("uplift", F.try_divide(F.try_divide("member_after", "member_before"),
                                                    F.try_divide("other_after", "other_before")))
