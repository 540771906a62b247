"""Streaming jobs: results equal the batch analyses, and restarts neither lose nor repeat rows."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from support import duck_rows, normalized, scale_dir
from tablewise.plans.games import analyses as G
from tablewise.plans.loyalty import analyses as L
from tablewise.sources.schemas import PURCHASES
from tablewise.sources.tables import read_table
from tablewise.streaming import jobs


def land(df, folder, parts):
    """Write ``df`` as ``parts`` files in arrival order, one landing folder per part."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("recorded_at")))
    for i in range(1, parts + 1):
        (ordered.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part={i:03d}")))


def same(df_a, df_b):
    return normalized(tuple(r) for r in df_a.collect()) == normalized(
        tuple(r) for r in df_b.collect())


@pytest.fixture(scope="module")
def purchases(spark):
    return read_table(spark, scale_dir("odd"), "purchases")


def test_append_survives_restart(spark, purchases, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    land(purchases, staged, 4)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    target, checkpoint = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    parts = sorted(os.listdir(staged))
    for done, part in enumerate(parts):
        os.symlink(os.path.join(staged, part), os.path.join(feed, part))
        jobs.run_until_caught_up(jobs.ingest_purchases(spark, feed + "/*", target, checkpoint))
        if done == 1:
            # Running again with nothing new must not write anything twice.
            jobs.run_until_caught_up(jobs.ingest_purchases(spark, feed + "/*", target,
                                                           checkpoint))
    written = spark.read.schema(PURCHASES).parquet(target)
    assert written.count() == purchases.count()
    assert same(written, purchases)


def test_dedupe_keeps_one_row_per_submission(spark, scratch_dir):
    folder = scale_dir("odd")
    target, checkpoint = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    jobs.run_until_caught_up(jobs.dedupe_submissions(
        spark, os.path.join(folder, "purchases.parquet"), target, checkpoint))
    _, expected = duck_rows(folder, "SELECT DISTINCT * FROM purchases")
    got = jobs.read_submissions(spark, target).collect()
    assert normalized(tuple(r) for r in got) == normalized(expected)


def test_running_points_equal_batch_points_across_batches(spark, purchases, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    land(purchases, staged, 3)
    menu = read_table(spark, scale_dir("odd"), "menu")
    target, checkpoint = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    for i, part in enumerate(sorted(os.listdir(staged))):
        os.symlink(os.path.join(staged, part), os.path.join(feed, part))
        jobs.run_until_caught_up(jobs.loyalty_points(spark, feed + "/*", menu, target,
                                                     checkpoint))
        if i == 1:
            # Fold the first batches into a snapshot; the last batch stays separate.
            upto = jobs.compact_totals(spark, target, ["customer_id"])
            assert upto is not None
            assert jobs.compact_totals(spark, target, ["customer_id"]) == upto
    got = jobs.read_totals(spark, target, ["customer_id"])
    assert same(got, L.points(purchases, menu))


def test_daily_revenue_counts_late_records(spark, purchases, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    land(purchases, staged, 3)
    menu = read_table(spark, scale_dir("odd"), "menu")
    target, checkpoint = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    for part in sorted(os.listdir(staged)):
        os.symlink(os.path.join(staged, part), os.path.join(feed, part))
        jobs.run_until_caught_up(jobs.daily_revenue(spark, feed + "/*", menu, target,
                                                    checkpoint))
    got = jobs.read_totals(spark, target, ["order_date"])
    expected = (L.with_items(purchases, menu).groupBy("order_date")
                .agg(F.sum("price").cast("decimal(22,2)").alias("revenue"),
                     F.count(F.lit(1)).alias("purchases")))
    assert same(got, expected)


def test_dedupe_drops_resubmissions_landing_in_later_files(spark, purchases, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    land(purchases, staged, 3)
    # A later file re-sends some records of the first file unchanged.
    first = spark.read.schema(PURCHASES).parquet(os.path.join(staged, "part=001"))
    first.limit(50).coalesce(1).write.parquet(os.path.join(staged, "part=004"))
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    target, checkpoint = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    for part in sorted(os.listdir(staged)):
        os.symlink(os.path.join(staged, part), os.path.join(feed, part))
        jobs.run_until_caught_up(jobs.dedupe_submissions(spark, feed + "/*", target,
                                                         checkpoint))
    got = jobs.read_submissions(spark, target)
    assert same(got, purchases.distinct())


def test_dedupe_knows_submissions_after_a_restart_in_another_time_zone(spark, scratch_dir):
    rows = spark.createDataFrame(
        [("A", 1, 1_700_000_000), ("A", 1, 1_701_388_900), ("B", 2, 1_701_388_700), ("C", 3, None)],
        "customer_id string, product_id bigint, seconds bigint").select(
        "customer_id", F.lit("2023-11-30").cast("date").alias("order_date"), "product_id",
        F.timestamp_seconds("seconds").alias("recorded_at"))
    feed, target = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for part, name in enumerate(["UTC", "Pacific/Kiritimati", "America/Los_Angeles"]):
            spark.conf.set("spark.sql.session.timeZone", name)
            rows.coalesce(1).write.parquet(os.path.join(feed, f"part={part}"))
            jobs.run_until_caught_up(jobs.dedupe_submissions(spark, feed + "/*", target, target + "-c"))
        assert same(jobs.read_submissions(spark, target), rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_member_flags_append_once_across_restarts(spark, purchases, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    land(purchases, staged, 2)
    folder = scale_dir("odd")
    menu, members = read_table(spark, folder, "menu"), read_table(spark, folder, "members")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    target, checkpoint = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    for part in sorted(os.listdir(staged)):
        os.symlink(os.path.join(staged, part), os.path.join(feed, part))
        for _ in range(2):
            jobs.run_until_caught_up(jobs.member_flags(spark, feed + "/*", menu, members,
                                                       target, checkpoint))
    got = spark.read.parquet(target).select("customer_id", "order_date", "product_name",
                                            "price", "member")
    assert same(got, L.member_flag(purchases, menu, members))


def arrivals(parts, staged, feed):
    """Link the staged files into the feed one by one, yielding after each."""
    os.makedirs(feed)
    for part in parts:
        os.symlink(os.path.join(staged, part), os.path.join(feed, part))
        yield feed + "/*"


def test_older_files_landing_last_lose_no_row(spark, purchases, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    land(purchases, staged, 3)
    menu = read_table(spark, scale_dir("odd"), "menu")
    newest_first = sorted(os.listdir(staged), reverse=True)
    # Every file is a run of its own, so each one also follows a restart.
    for feed in arrivals(newest_first, staged, os.path.join(scratch_dir, "feed")):
        jobs.run_until_caught_up(jobs.dedupe_submissions(
            spark, feed, os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "sc")))
        jobs.run_until_caught_up(jobs.daily_revenue(
            spark, feed, menu, os.path.join(scratch_dir, "d"), os.path.join(scratch_dir, "dc")))
    assert same(jobs.read_submissions(spark, os.path.join(scratch_dir, "s")), purchases.distinct())
    expected = (L.with_items(purchases, menu).groupBy("order_date")
                .agg(F.sum("price").cast("decimal(22,2)").alias("revenue"),
                     F.count(F.lit(1)).alias("purchases")))
    assert same(jobs.read_totals(spark, os.path.join(scratch_dir, "d"), ["order_date"]), expected)


def test_month_units_and_medals_equal_batch_results_after_restarts(spark, scratch_dir):
    folder = scale_dir("odd")
    facts, entries = read_table(spark, folder, "fact_sales_monthly"), read_table(
        spark, folder, "athlete_events")
    regions = read_table(spark, folder, "noc_regions")
    for name, table in (("facts", facts), ("entries", entries)):
        for i, part in enumerate(table.randomSplit([1.0, 1.0, 1.0], 5)):
            part.coalesce(1).write.parquet(os.path.join(scratch_dir, name, f"part={i}"))
    parts = ["part=2", "part=0", "part=1"]
    units, medals = os.path.join(scratch_dir, "u"), os.path.join(scratch_dir, "m")
    for feed in arrivals(parts, os.path.join(scratch_dir, "facts"), os.path.join(scratch_dir, "f")):
        jobs.run_until_caught_up(jobs.sales_month_units(spark, feed, units, units + "-c"))
    for feed in arrivals(parts, os.path.join(scratch_dir, "entries"), os.path.join(scratch_dir, "e")):
        jobs.run_until_caught_up(jobs.medal_table(spark, feed, regions, medals, medals + "-c"))
    assert same(jobs.read_totals(spark, units, ["fiscal_year", "date"]),
                facts.groupBy("fiscal_year", "date").agg(
                    F.sum("sold_quantity").alias("units"), F.count(F.lit(1)).alias("fact_rows")))
    assert same(jobs.read_totals(spark, medals, ["region"]), G.medal_table(entries, regions))
