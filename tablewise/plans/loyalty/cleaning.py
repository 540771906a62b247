"""Cleaning the purchase feed before it is analysed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.sets import spread
from tablewise.sources.schemas import PURCHASES
from tablewise.sources.tables import replace_table

RECORD = tuple(PURCHASES.fieldNames())


def till_records(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every till record once, with its ``status``, ``submissions`` and ``repaired`` card ids.

    Spaces around a card id are removed before records are compared, so copies that
    differ in nothing else are one record.  A record of an item that the menu lacks has the status
    ``unknown_item``, all others are ``clean``.  Hardly any purchase is a copy, so purchases
    are counted first and divided among enough tasks to hold the records of each in memory.
    However often a record was sent, it takes the room of one there.
    """
    trimmed = F.trim("customer_id")
    repaired = (purchases.withColumn("_changed", (trimmed != F.col("customer_id")).cast("bigint"))
                .withColumn("customer_id", trimmed))
    records = (spread(repaired, purchases.count(), *RECORD).groupBy(*RECORD)
               .agg(F.count(F.lit(1)).alias("submissions"), F.sum("_changed").alias("repaired")))
    known = menu.select("product_id").distinct().withColumn("_known", F.lit(True))
    status = F.when(F.col("_known"), F.lit("clean")).otherwise(F.lit("unknown_item"))
    return (records.join(known, "product_id", "left")
            .select(*RECORD, "submissions", "repaired", status.alias("status")))


def clean_purchases(purchases: DataFrame, menu: DataFrame, target: str) -> DataFrame:
    """Replace the cleaned feed at ``target``; return its clean purchases.

    One pass writes ``target/records``, partitioned by status: ``status=clean`` holds the
    purchases, ``status=unknown_item`` the quarantine.  ``target/report`` then gets one row with
    the card ids repaired, the repeats dropped and the records quarantined.  It is counted
    from the written records, so repeated tasks can't distort it.
    """
    spark = purchases.sparkSession
    records = till_records(purchases, menu)
    replace_table(records, f"{target}/records", "status")
    written = spark.read.schema(records.schema).parquet(f"{target}/records")
    report = written.agg(
        F.coalesce(F.sum("repaired"), F.lit(0)).alias("repaired_ids"),
        F.coalesce(F.sum(F.col("submissions") - 1), F.lit(0)).alias("dropped_repeats"),
        F.count_if(F.col("status") == "unknown_item").alias("quarantined_records"))
    replace_table(report, f"{target}/report")
    return written.where(F.col("status") == "clean").select(*RECORD)
