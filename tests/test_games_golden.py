"""Games analyses on a small table set whose results are known by hand."""

import pytest

from fixtures import games_tables
from tablewise.plans.games import analyses as A


@pytest.fixture(scope="module")
def tables(spark):
    return games_tables(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ever_present_regions_count_after_the_lookup_join(tables):
    assert rows(A.ever_present_regions(*tables)) == [("North", 3)]


def test_ever_present_sports(tables):
    assert rows(A.ever_present_sports(tables[0])) == [("Hockey", 2)]


def test_sex_ratio(tables):
    assert rows(A.sex_ratio(tables[0])) == [(1.67,)]


def test_sex_ratio_without_female_entries_is_null(spark, tables):
    males = tables[0].where("sex = 'M'")
    assert rows(A.sex_ratio(males)) == [(None,)]


def test_oldest_gold_orders_ages_as_numbers(tables):
    names = sorted(r.name for r in A.oldest_gold_limit(tables[0], 2).collect())
    assert names == ["p1", "p2"]
    ties = A.oldest_gold_ties(tables[0]).collect()
    assert sorted(r.name for r in ties) == ["p1", "p2"] and {r.d_rnk for r in ties} == {1}


def test_top_gold_athletes_share_dense_ranks(tables):
    assert rows(A.top_gold_athletes(tables[0], 5)) == [("p1", 2, 1), ("p2", 1, 2), ("p3", 1, 2)]


def test_top_regions(tables):
    assert rows(A.top_regions(*tables, 5)) == [("North", 4, 1), ("South", 2, 2)]


def test_medal_table(tables):
    assert rows(A.medal_table(*tables)) == [("North", 4, 0, 0), ("South", 0, 1, 1)]


def test_sport_counts(tables):
    got = dict(A.sport_counts(tables[0]).collect())
    assert got == {"2000 Summer": 2, "2004 Summer": 1, "2002 Winter": 1, "2006 Winter": 1}


def test_medal_table_by_games_sums_to_medal_table(tables):
    by_games = rows(A.medal_table_by_games(*tables))
    assert by_games == [("2000 Summer", "North", 2, 0, 0), ("2000 Summer", "South", 0, 1, 0),
                        ("2002 Winter", "North", 1, 0, 0), ("2004 Summer", "North", 1, 0, 0),
                        ("2004 Summer", "South", 0, 0, 1)]


def test_regions_without_gold(tables):
    assert rows(A.regions_without_gold(*tables)) == [("South",)]


def test_best_sport_and_history(tables):
    assert rows(A.best_sport(*tables, region="North")) == [("Hockey", 3)]
    assert rows(A.sport_history(*tables, region="North", sport="Hockey")) == [
        ("2000 Summer", 2), ("2004 Summer", 1)]


def test_unmatched_codes(tables):
    assert rows(A.unmatched_codes(*tables)) == [("X1", "no_region", 1), ("Z9", "missing", 1)]
