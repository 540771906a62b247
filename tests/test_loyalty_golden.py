"""Loyalty analyses on a small table set whose results are known by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import loyalty_tables
from tablewise.plans.loyalty import analyses as A


@pytest.fixture(scope="module")
def tables(spark):
    return loyalty_tables(spark)


def pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_total_spend(tables):
    assert pairs(A.total_spend(*tables[:2])) == [
        ("A", Decimal("76.00")), ("B", Decimal("74.00")), ("C", Decimal("36.00"))]


def test_visit_days(tables):
    assert pairs(A.visit_days(tables[0])) == [("A", 4), ("B", 6), ("C", 2)]


def test_first_items_are_distinct(tables):
    assert pairs(A.first_items(*tables[:2])) == [
        ("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")]


def test_top_item(tables):
    assert pairs(A.top_item(*tables[:2])) == [("ramen", 8)]


def test_favourite_items_keep_ties(tables):
    assert pairs(A.favourite_items(*tables[:2])) == [
        ("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2),
        ("C", "ramen", 3)]


def test_first_after_join_counts_the_join_day(tables):
    assert pairs(A.first_after_join(*tables)) == [("A", "curry"), ("B", "sushi")]


def test_last_before_join_keeps_every_purchase_of_the_day(tables):
    assert pairs(A.last_before_join(*tables)) == [("A", "curry"), ("A", "sushi"), ("B", "sushi")]


def test_spend_before_join(tables):
    assert pairs(A.spend_before_join(*tables)) == [
        ("A", 2, Decimal("25.00")), ("B", 2, Decimal("40.00"))]


def test_points(tables):
    assert pairs(A.points(*tables[:2])) == [
        ("A", Decimal("860.00")), ("B", Decimal("940.00")), ("C", Decimal("360.00"))]


def test_promo_points_window_is_eight_days(tables):
    assert pairs(A.promo_points(*tables)) == [("A", Decimal("1020.00")), ("B", Decimal("440.00"))]
    week = A.promo_points(*tables, last_day_offset=6)
    assert pairs(week) == [("A", Decimal("1020.00")), ("B", Decimal("320.00"))]


def test_member_flag(tables):
    rows = A.member_flag(*tables).collect()
    assert len(rows) == 15
    assert sum(r.member == "Y" for r in rows) == 7


def test_member_ranking(tables):
    rows = A.member_ranking(*tables).collect()
    assert len(rows) == 15
    ranks = {c: sorted(r.ranking for r in rows if r.customer_id == c and r.ranking is not None)
             for c in "ABC"}
    assert ranks == {"A": [1, 2, 3, 3], "B": [1, 2, 3], "C": []}
    assert sum(r.ranking is None for r in rows) == 8


def test_member_ranking_fan_out_squares_same_day_purchases(tables):
    rows = A.member_ranking_fan_out(*tables).collect()
    assert len(rows) == 17
    same_day = [r for r in rows if r.customer_id == "A" and r.order_date == dt.date(2021, 1, 15)]
    assert len(same_day) == 4 and {r.ranking for r in same_day} == {3}


def test_member_spend_change(tables):
    assert pairs(A.member_spend_change(*tables)) == [
        ("A", Decimal("25.00"), Decimal("51.00"), 1, 3),
        ("B", Decimal("40.00"), Decimal("34.00"), 3, 3)]


def test_revisit_gap(tables):
    got = {r.customer_id: (r.visit_days, r.mean_gap_days, r.max_gap_days)
           for r in A.revisit_gap(tables[0]).collect()}
    assert got["A"] == (4, 4.0, 7)
    assert got["C"] == (2, 5.0, 5)


def test_items_bought_together(tables):
    assert pairs(A.items_bought_together(*tables[:2])) == [("curry", "sushi", 1)]
