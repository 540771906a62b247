"""Report jobs write every result set exactly as the analyses compute it."""

import os

from support import normalized, scale_dir
from tablewise.plans import reports
from tablewise.plans.loyalty import analyses as L
from tablewise.plans.sales import analyses as S
from tablewise.sources.tables import Tables


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_sales_report_round_trip(spark, scratch_dir):
    folder = scale_dir("odd")
    summary = dict(reports.sales_report(spark, folder, scratch_dir).collect())
    assert len(summary) == 10
    t = Tables(spark, folder)
    written = spark.read.parquet(os.path.join(scratch_dir, "top_products"))
    assert rows(written) == rows(S.top_products(t.fact_sales_monthly, t.dim_product))
    assert summary["top_products"] == written.count()
    channel = spark.read.parquet(os.path.join(scratch_dir, "channel_share"))
    assert rows(channel) == rows(S.channel_share(t.fact_sales_monthly, t.dim_customer,
                                                 t.fact_gross_price))


def test_loyalty_report_round_trip(spark, scratch_dir):
    folder = scale_dir("odd")
    summary = dict(reports.loyalty_report(spark, folder, scratch_dir).collect())
    assert len(summary) == 12
    t = Tables(spark, folder)
    ranking = spark.read.parquet(os.path.join(scratch_dir, "member_ranking"))
    assert rows(ranking) == rows(L.member_ranking(t.purchases, t.menu, t.members))


def test_games_report_loads_then_analyses(spark, scratch_dir):
    summary = dict(reports.games_report(spark, scale_dir("odd"), scratch_dir).collect())
    assert len(summary) == 13
    loaded = spark.read.parquet(os.path.join(scratch_dir, "loaded", "athlete_events"))
    assert {r.status for r in loaded.select("status").distinct().collect()} <= {"valid",
                                                                                "invalid"}
