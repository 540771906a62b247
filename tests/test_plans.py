"""Physical plans: built-in expressions only, filters in the scan, ranks limited early."""

import contextlib
import importlib
import io
import re

import pytest

from fixtures import loyalty_tables
from support import scale_dir
from tablewise.operators import sets
from tablewise.plans.loyalty import analyses as L
from tablewise.plans.loyalty.cleaning import till_records

DOMAINS = {"tablewise.plans.sales": "sales_", "tablewise.plans.games": "games_",
           "tablewise.plans.loyalty": "loyalty_"}
ANALYSES = [(pkg, name) for pkg, prefix in DOMAINS.items()
            for name in dir(importlib.import_module(pkg)) if name.startswith(prefix)]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def analysis(spark, package, name):
    return getattr(importlib.import_module(package), name)(spark, scale_dir("sf0.01"))


@pytest.mark.parametrize("package,name", ANALYSES, ids=[n for _, n in ANALYSES])
def test_no_python_evaluation_or_cartesian_product(spark, package, name):
    plan = plan_text(analysis(spark, package, name))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                 "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node


@pytest.mark.parametrize("name", ["sales_top_products", "sales_top_customers_by_region"])
def test_grouped_rank_filter_runs_before_the_shuffle(spark, name):
    plan = plan_text(analysis(spark, "tablewise.plans.sales", name))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["games_top_gold_athletes", "games_top_regions"])
def test_global_top_ranks_avoid_a_global_window_over_all_groups(spark, name):
    plan = plan_text(analysis(spark, "tablewise.plans.games", name))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["sales_top_products", "sales_quarter_quantity",
                                  "sales_channel_share", "sales_market_share"])
def test_fiscal_year_filter_reaches_the_scan(spark, name):
    plan = plan_text(analysis(spark, "tablewise.plans.sales", name))
    assert "PushedFilters: [IsNotNull(fiscal_year), EqualTo(fiscal_year," in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(analysis(spark, "tablewise.plans.games", "games_sport_counts"))
    assert "ReadSchema: struct<games:string,sport:string>" in plan


def test_small_lookups_are_broadcast_from_their_measured_size(spark):
    plan = plan_text(analysis(spark, "tablewise.plans.games", "games_medal_table"))
    assert "BroadcastHashJoin" in plan
    plan = plan_text(analysis(spark, "tablewise.plans.loyalty", "loyalty_total_spend"))
    assert "BroadcastHashJoin" in plan


def test_more_purchases_divide_baskets_among_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sets, "TASK_ROWS", 5)
    purchases, menu, members = loyalty_tables(spark)
    for table, tasks in ((purchases, 4), (purchases.union(purchases), 7)):
        plan = plan_text(L.basket_size_trend(table, menu, members))
        assert re.search(rf"hashpartitioning\(customer_id#\d+, order_date#\d+, {tasks}\), REPARTITION_BY_NUM", plan)


def test_more_purchases_are_cleaned_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sets, "TASK_ROWS", 5)
    purchases, menu, _ = loyalty_tables(spark)
    record = ", ".join(rf"{name}#\d+L?" for name in purchases.columns)
    for table, tasks in ((purchases, 4), (purchases.union(purchases), 7)):
        plan = plan_text(till_records(table, menu))
        assert re.search(rf"hashpartitioning\({record}, {tasks}\), REPARTITION_BY_NUM", plan)
        assert plan.count("hashpartitioning(customer_id") == 1      # records move once
