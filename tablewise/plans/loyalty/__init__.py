"""Purchase and loyalty analyses, runnable against a folder of raw tables.

Each ``loyalty_*`` function reads ``purchases``, ``menu`` and ``members``
from ``folder`` with declared schemas and returns the lazy result of one
analysis from ``analyses``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tablewise.plans.loyalty import analyses as A
from tablewise.plans.loyalty import cleaning, returning, uplift
from tablewise.session import run_folder
from tablewise.sources.tables import Tables


def loyalty_total_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.total_spend(t.purchases, t.menu)


def loyalty_visit_days(spark: SparkSession, folder: str) -> DataFrame:
    return A.visit_days(Tables(spark, folder).purchases)


def loyalty_first_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.first_items(t.purchases, t.menu)


def loyalty_top_item(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.top_item(t.purchases, t.menu)


def loyalty_favourite_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.favourite_items(t.purchases, t.menu)


def loyalty_first_after_join(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.first_after_join(t.purchases, t.menu, t.members)


def loyalty_last_before_join(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.last_before_join(t.purchases, t.menu, t.members)


def loyalty_spend_before_join(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.spend_before_join(t.purchases, t.menu, t.members)


def loyalty_points(spark: SparkSession, folder: str, bonus_item: str = "sushi") -> DataFrame:
    t = Tables(spark, folder)
    return A.points(t.purchases, t.menu, bonus_item)


def loyalty_promo_points(spark: SparkSession, folder: str, bonus_item: str = "sushi",
                         cutoff: dt.date | str = "2021-01-31",
                         last_day_offset: int = 7) -> DataFrame:
    t = Tables(spark, folder)
    return A.promo_points(t.purchases, t.menu, t.members, bonus_item, cutoff, last_day_offset)


def loyalty_member_flag(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.member_flag(t.purchases, t.menu, t.members)


def loyalty_member_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.member_ranking(t.purchases, t.menu, t.members)


def loyalty_member_ranking_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.member_ranking_fan_out(t.purchases, t.menu, t.members)


def loyalty_member_spend_change(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.member_spend_change(t.purchases, t.menu, t.members)


def loyalty_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.monthly_revenue(t.purchases, t.menu, t.members)


def loyalty_revisit_gap(spark: SparkSession, folder: str) -> DataFrame:
    return A.revisit_gap(Tables(spark, folder).purchases)


def loyalty_late_records(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_records(Tables(spark, folder).purchases)


def loyalty_items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.items_bought_together(t.purchases, t.menu)


def loyalty_approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_daily_customers(Tables(spark, folder).purchases)


def loyalty_member_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.member_cohorts(t.purchases, t.menu, t.members)


def loyalty_item_reorder_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.item_reorder_rate(t.purchases, t.menu)


def loyalty_basket_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.basket_size_trend(t.purchases, t.menu, t.members)


def loyalty_member_statement(spark: SparkSession, folder: str, bonus_item: str = "sushi",
                             last_day_offset: int = 7) -> DataFrame:
    t = Tables(spark, folder)
    return A.member_statement(t.purchases, t.menu, t.members, bonus_item, last_day_offset)


def loyalty_clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned purchases, the quarantine and the report; returns the clean purchases."""
    t = Tables(spark, folder)
    return cleaning.clean_purchases(t.purchases, t.menu, run_folder(spark, "clean-purchases"))


def loyalty_programme_uplift(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    t = Tables(spark, folder)
    return uplift.programme_uplift(t.purchases, t.menu, t.members, days)


def loyalty_return_predictions(spark: SparkSession, folder: str, start: dt.date = dt.date(2023, 10, 1),
                               end: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Write each known customer's chance of buying again before ``end``; returns it as written."""
    return returning.return_predictions(Tables(spark, folder).purchases,
                                        run_folder(spark, "return-predictions"), start, end)
