"""Streaming jobs run once over a folder of raw tables.

Each function treats a raw table in ``folder`` as the landed feed, runs the
streaming job until it has caught up (output and checkpoint in a fresh run
folder below ``spark.checkpoint.dir``) and returns the table it maintains.
A fresh run writes a single batch, so totals are not compacted here; a
long-running job calls ``jobs.compact_totals`` every so many runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewise.session import run_folder
from tablewise.sources.schemas import PURCHASES
from tablewise.sources.tables import read_table, table_path
from tablewise.streaming import jobs


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_folder(spark, job)
    return f"{base}/table", f"{base}/checkpoint"


def _appended(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(target)


def ingest_purchases_stream(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _folders(spark, "purchases_feed")
    jobs.run_until_caught_up(jobs.ingest_purchases(
        spark, table_path(folder, "purchases"), target, checkpoint))
    return _appended(spark, target, PURCHASES)


def dedupe_purchase_submissions(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _folders(spark, "purchase_submissions")
    jobs.run_until_caught_up(jobs.dedupe_submissions(
        spark, table_path(folder, "purchases"), target, checkpoint))
    return jobs.read_submissions(spark, target)


def stream_member_flags(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _folders(spark, "member_flags")
    jobs.run_until_caught_up(jobs.member_flags(
        spark, table_path(folder, "purchases"), read_table(spark, folder, "menu"),
        read_table(spark, folder, "members"), target, checkpoint))
    return _appended(spark, target).select("customer_id", "order_date", "product_name",
                                           "price", "member")


def stream_loyalty_points(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _folders(spark, "loyalty_points")
    jobs.run_until_caught_up(jobs.loyalty_points(
        spark, table_path(folder, "purchases"), read_table(spark, folder, "menu"),
        target, checkpoint))
    return jobs.read_totals(spark, target, ["customer_id"])


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _folders(spark, "daily_revenue")
    jobs.run_until_caught_up(jobs.daily_revenue(
        spark, table_path(folder, "purchases"), read_table(spark, folder, "menu"),
        target, checkpoint))
    return jobs.read_totals(spark, target, ["order_date"])


def stream_sales_month_units(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _folders(spark, "sales_month_units")
    jobs.run_until_caught_up(jobs.sales_month_units(
        spark, table_path(folder, "fact_sales_monthly"), target, checkpoint))
    return jobs.read_totals(spark, target, ["fiscal_year", "date"])


def stream_medal_table(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _folders(spark, "medal_table")
    jobs.run_until_caught_up(jobs.medal_table(
        spark, table_path(folder, "athlete_events"), read_table(spark, folder, "noc_regions"),
        target, checkpoint))
    return jobs.read_totals(spark, target, ["region"])
