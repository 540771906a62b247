"""Item recommendations on made-up customers who form groups."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tablewise.plans.loyalty import recommendations as R
from tablewise.sources.schemas import MENU, PURCHASES

DAY, STAMP = dt.date(2021, 5, 1), dt.datetime(2021, 5, 1, 12)


def tables(spark, bought, names):
    menu = spark.createDataFrame([(i, name, Decimal("5")) for i, name in enumerate(names)], MENU)
    return spark.createDataFrame([(c, DAY, i, STAMP) for c, i in bought], PURCHASES), menu


@pytest.fixture(scope="module")
def groups(spark):
    """Three groups of customers; each buys 5 of its group's 12 items, and one in ten purchases elsewhere."""
    rng = random.Random(3)
    names = [f"item {i:02}" for i in range(36)] + ["item 00", "never sold"]
    bought = []
    for c in range(300):
        own = range(c % 3 * 12, c % 3 * 12 + 12)
        bought += [(f"C{c}", rng.randrange(36) if rng.random() < 0.1 else i) for i in rng.sample(own, 5)]
    bought += [("lone", 36), ("lone", 99), ("nobody", 99)] + [("all", i) for i in range(38)]
    purchases, menu = tables(spark, bought, names)
    got = defaultdict(list)
    for row in R.item_recommendations(purchases, menu).collect():
        got[row.customer_id].append((row["rank"], row.product_name, row.score))
    return names, bought, {c: sorted(rows) for c, rows in got.items()}


def test_most_recommendations_come_from_the_own_group(groups):
    _, _, got = groups
    own = [int(name[5:]) // 12 == int(c[1:]) % 3 for c, rows in got.items() if c[0] == "C"
           for _, name, _ in rows if name != "never sold"]
    assert np.mean(own) > 0.9


def test_recommendations_are_new_ranked_and_complete(groups):
    names, bought, got = groups
    had = defaultdict(set)
    for c, i in bought:
        if i < len(names):
            had[c].add(names[i])
    assert set(got) == set(had) - {"all"}
    for c, rows in got.items():
        assert [rank for rank, _, _ in rows] == [1, 2, 3, 4, 5]
        assert len({name for _, name, _ in rows} - had[c]) == 5
        scores = [score for _, _, score in rows]
        assert scores == sorted(scores, reverse=True)


def test_fewer_unbought_items_than_asked_for(spark):
    purchases, menu = tables(spark, [("A", 0), ("A", 0), ("B", 1)], ["x", "y", "z"])
    got = R.item_recommendations(purchases, menu).collect()
    assert {(row.customer_id, row["rank"]) for row in got} == {("A", 1), ("A", 2), ("B", 1), ("B", 2)}
    assert R.item_recommendations(purchases.limit(0), menu).count() == 0
    assert R.item_recommendations(purchases, menu.limit(0)).count() == 0


def test_weights_solve_the_regression_without_the_item_itself():
    bought = (np.random.default_rng(1).random((200, 6)) < 0.4).astype(float)
    common = bought.T @ bought
    weights = R.item_weights(common, ridge=0.1)
    penalty = 0.1 * np.diag(common).mean()
    for item in range(6):
        others = [i for i in range(6) if i != item]
        x = bought[:, others]
        solved = np.linalg.solve(x.T @ x + penalty * np.eye(5), x.T @ bought[:, item])
        assert weights[others, item] == pytest.approx(solved)
