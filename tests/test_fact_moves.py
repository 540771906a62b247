"""How often sales facts are shuffled when no table is small enough to broadcast.  All rows are made up."""

import pytest

from test_marts_and_cleaning import MAY, N, star
from test_skew import settings
from tablewise.plans.sales import marts, statements


def moves(df):
    """For every time that the plan reads the quantities, the shuffles from there to the result."""
    def found(node, above):
        above += node.nodeName() == "Exchange"
        below = [n for i in range(node.children().size()) for n in found(node.children().apply(i), above)]
        return below or [above] * ("sold_quantity" in node.output().toString())

    return found(df._jdf.queryExecution().executedPlan(), 0)


def nodes(df, name):
    """Every node called ``name`` in the physical plan."""
    def found(node):
        below = [n for i in range(node.children().size()) for n in found(node.children().apply(i))]
        return [node] * (node.nodeName() == name) + below

    return found(df._jdf.queryExecution().executedPlan())


@pytest.fixture()
def tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        yield star(spark, [(MAY, "P", 1, 3, 2021)], [("P", 2021, N("2"))])


def test_valued_facts_move_once_for_products_and_once_for_customers(tables):
    assert moves(marts.valued_facts(*tables)) == [2]


def test_growth_bridge_sums_the_facts_once(tables):
    assert len(moves(statements.growth_bridge(*tables[:3]))) == 1


def test_growth_bridge_doubles_no_sums_of_single_products(tables):
    doubled = [node.output().toString() for node in nodes(statements.growth_bridge(*tables[:3]), "Generate")]
    assert len(doubled) == 1 and "customer_code" in doubled[0] and "product_code" not in doubled[0]


def test_dashboard_totals_are_reduced_before_they_move(tables):
    assert max(moves(statements.dashboard_totals(*tables[:4]))) <= 6


def test_dashboard_totals_take_one_way(tables):
    assert len(moves(statements.dashboard_totals(*tables[:4]))) == 1


def test_dashboard_totals_move_sums_twice_and_without_names(tables):
    moved = [node.output().toString() for node in nodes(statements.dashboard_totals(*tables[:4]), "Exchange")]
    moved = [columns for columns in moved if "sales#" in columns and "product_code#" in columns]
    assert len(moved) == 2 and not any(name in columns for columns in moved for name in ("market#", "category#"))
