"""Approximate and learned queries, checked against exact or brute-force versions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import scale_dir
from tablewise.functions.columns import whole_number
from tablewise.plans import models
from tablewise.plans.games import analyses as G
from tablewise.plans.loyalty import analyses as L
from tablewise.plans.sales import analyses as S
from tablewise.sources.schemas import DIM_PRODUCT, FACT_SALES_MONTHLY
from tablewise.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, scale_dir("sf0.01"))


def within(approx, exact, tolerance=0.05):
    return abs(approx - exact) <= tolerance * exact


def test_monthly_reach_is_within_five_percent(tables):
    facts = tables.fact_sales_monthly
    approx = {r.date: (r.customers, r.products) for r in S.approx_monthly_reach(facts).collect()}
    exact = {r.date: (r.c, r.p) for r in facts.groupBy("date").agg(
        F.count_distinct("customer_code").alias("c"),
        F.count_distinct("product_code").alias("p")).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(a[0], e[0]) and within(a[1], e[1])
               for a, e in ((approx[k], exact[k]) for k in exact))


def test_daily_customers_are_within_five_percent(tables):
    purchases = tables.purchases
    approx = dict(L.approx_daily_customers(purchases).collect())
    exact = dict(purchases.groupBy("order_date").agg(F.count_distinct("customer_id")).collect())
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)


def test_age_quartiles_are_near_the_exact_rank(tables):
    entries = tables.athlete_events
    got = {r.sport: (r.q1, r.median, r.q3) for r in G.approx_age_quantiles(entries).collect()}
    ages = (entries.select("sport", whole_number("age").alias("a")).where("a IS NOT NULL")
            .groupBy("sport").agg(F.sort_array(F.collect_list("a")).alias("ages")).collect())
    assert got.keys() == {r.sport for r in ages}
    for r in ages:
        values = np.array(r.ages)
        n = len(values)
        slack = max(1, int(0.01 * n))
        for q, value in zip((0.25, 0.5, 0.75), got[r.sport]):
            target = int(np.ceil(q * n)) - 1
            lo, hi = max(0, target - slack), min(n - 1, target + slack)
            assert values[lo] <= value <= values[hi]


def test_medal_classifier_reports_held_out_quality(tables):
    rows = {r.split: r for r in models.medal_classifier(tables.athlete_events).collect()}
    assert set(rows) == {"train", "test"}
    total = tables.athlete_events.count()
    assert rows["train"].rows + rows["test"].rows == total
    for r in rows.values():
        assert 0.0 <= r.area_under_roc <= 1.0
        # Never worse than always answering "no medal" by more than noise.
        assert r.accuracy >= r.baseline_accuracy - 0.02


def test_demand_forecast_matches_least_squares(spark):
    # Made-up monthly history: product A grows by 10 a month, with one silent month;
    # product B sells once.
    D = dt.date
    facts = spark.createDataFrame(
        [(D(2021, m, 1), "A", 1, 100 + 10 * m, 2021) for m in (1, 2, 4, 5)]
        + [(D(2021, 3, 1), "B", 1, 7, 2021)], FACT_SALES_MONTHLY)
    products = spark.createDataFrame([("A", "d", "s", "c", "alpha", None)], DIM_PRODUCT)
    got = {(r.product_code, r.month): r.forecast_units
           for r in models.demand_forecast(facts, products, horizon=2).collect()}
    t = np.arange(5)
    y = np.array([110, 120, 0, 140, 150], dtype=float)
    slope, intercept = np.polyfit(t, y, 1)
    assert got[("A", D(2021, 6, 1))] == pytest.approx(intercept + slope * 5)
    assert got[("A", D(2021, 7, 1))] == pytest.approx(intercept + slope * 6)
    tb = np.arange(3)
    yb = np.array([7, 0, 0], dtype=float)
    sb, ib = np.polyfit(tb, yb, 1)
    assert got[("B", D(2021, 6, 1))] == pytest.approx(max(0.0, ib + sb * 3))


def test_demand_forecast_holds_products_last_sold_years_ago(spark):
    # Made-up history: product B was last sold four years before the data ends.
    facts = spark.createDataFrame([(dt.date(2018, 1, 1), "B", 1, 9, 2018), (dt.date(2022, 1, 1), "A", 1, 5, 2022)],
                                  FACT_SALES_MONTHLY)
    products = spark.createDataFrame([("A", "d", "s", "c", "alpha", None)], DIM_PRODUCT)
    got = models.demand_forecast(facts, products, horizon=1)
    assert {r.product_code for r in got.collect()} == {"A", "B"}


def test_customer_segments_assign_every_customer_to_its_nearest_centre(tables):
    seg = models.customer_segments(tables.fact_sales_monthly, tables.fact_gross_price,
                                   tables.fact_pre_invoice_deductions).collect()
    feats = models.customer_features(tables.fact_sales_monthly, tables.fact_gross_price,
                                     tables.fact_pre_invoice_deductions).collect()
    assert sorted(r.customer_code for r in seg) == sorted(r.customer_code for r in feats)
    x = np.array([[r.yearly_gross_sales, r.discount_pct] for r in seg])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r.segment for r in seg])
    centres = np.array([z[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == np.searchsorted(sorted(set(labels)), labels)).mean() > 0.99
    means = [x[labels == k, 0].mean() for k in sorted(set(labels))]
    assert means == sorted(means)
