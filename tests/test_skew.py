"""Results stay the same when a hot key forces sort-merge joins with skew splitting."""

import datetime as dt
from contextlib import contextmanager
from decimal import Decimal

import pytest

from support import normalized
from tablewise.plans.loyalty import analyses as L
from tablewise.sources.schemas import MEMBERS, MENU, PURCHASES


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SKEWED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def hot_tables(spark):
    # Made-up purchases: customer HOT holds a third of all rows.
    menu = spark.createDataFrame([(i, f"item{i % 7}", Decimal(f"{i % 9 + 1}.50"))
                                  for i in range(20)], MENU)
    members = spark.createDataFrame(
        [("HOT", dt.date(2021, 3, 1))] + [(f"C{i}", dt.date(2021, 1 + i % 12, 1))
                                          for i in range(0, 200, 3)], MEMBERS)
    start = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(6000):
        customer = "HOT" if i % 3 == 0 else f"C{i % 200}"
        day = (start + dt.timedelta(days=i % 300)).date()
        rows.append((customer, day, i % 23, start + dt.timedelta(days=i % 300, minutes=i)))
    return spark.createDataFrame(rows, PURCHASES), menu, members


@pytest.mark.parametrize("analysis", [L.member_ranking, L.member_ranking_fan_out,
                                      L.first_after_join, L.member_spend_change,
                                      L.member_flag])
def test_member_analyses_survive_skew_splitting(spark, hot_tables, analysis):
    expected = normalized(tuple(r) for r in analysis(*hot_tables).collect())
    with settings(spark, SKEWED):
        got = normalized(tuple(r) for r in analysis(*hot_tables).collect())
    assert got == expected


@pytest.mark.parametrize("analysis", [L.first_items, L.favourite_items, L.points,
                                      L.items_bought_together, L.item_reorder_rate])
def test_item_analyses_survive_skew_splitting(spark, hot_tables, analysis):
    purchases, menu, _ = hot_tables
    expected = normalized(tuple(r) for r in analysis(purchases, menu).collect())
    with settings(spark, SKEWED):
        got = normalized(tuple(r) for r in analysis(purchases, menu).collect())
    assert got == expected
