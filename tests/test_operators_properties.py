"""Operators against brute-force Python on random small tables with nulls and repeats."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewise.operators.measures import above_average, pivot_counts, share_of_total
from tablewise.operators.ranking import (extremes, group_modes, nearest_to_anchor, rank_where,
                                         top_ranks)
from tablewise.operators.sets import compare_periods, item_pairs, present_in_all

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
groups = st.sampled_from(["a", "b", "c", None])
small = st.integers(min_value=0, max_value=6)
rows_gv = st.lists(st.tuples(groups, st.one_of(st.none(), small)), min_size=0, max_size=25)


def dense_ranks(values, descending=True):
    distinct = sorted({v for v in values if v is not None}, reverse=descending)
    ranks = {v: i + 1 for i, v in enumerate(distinct)}
    if any(v is None for v in values):
        ranks[None] = len(distinct) + 1
    return ranks


@SETTINGS
@given(rows=rows_gv, n=st.integers(min_value=1, max_value=3))
def test_top_ranks_matches_dense_rank_definition(spark, rows, n):
    df = spark.createDataFrame(rows, "g string, v int")
    got = Counter(tuple(r) for r in top_ranks(df, "v", n).collect())
    ranks = dense_ranks([v for _, v in rows])
    want = Counter((g, v, ranks[v]) for g, v in rows if ranks[v] <= n)
    assert got == want
    got_by = Counter(tuple(r) for r in top_ranks(df, "v", n, by=["g"]).collect())
    want_by = Counter()
    for key in {g for g, _ in rows}:
        part = [v for g, v in rows if g == key]
        rk = dense_ranks(part)
        want_by.update((key, v, rk[v]) for v in part if rk[v] <= n)
    assert got_by == want_by


@SETTINGS
@given(rows=st.lists(st.tuples(groups, st.sampled_from(["x", "y", "z"])), max_size=25))
def test_group_modes_keep_every_tie(spark, rows):
    df = spark.createDataFrame(rows, "g string, item string")
    got = Counter(tuple(r) for r in group_modes(df, ["g"], "item").collect())
    counts = Counter(rows)
    best = defaultdict(int)
    for (g, _), c in counts.items():
        best[g] = max(best[g], c)
    want = Counter((g, i, c) for (g, i), c in counts.items() if c == best[g])
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(groups, st.one_of(st.none(), small)), max_size=25))
def test_present_in_all_is_relational_division(spark, rows):
    df = spark.createDataFrame(rows, "e string, p int")
    got = {tuple(r) for r in present_in_all(df, "e", "p").collect()}
    periods = {p for _, p in rows if p is not None}
    seen = defaultdict(set)
    for e, p in rows:
        if p is not None:
            seen[e].add(p)
    want = {(e, len(ps)) for e, ps in seen.items() if ps == periods}
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(groups, st.sampled_from([2020, 2021, 2022]),
                               st.one_of(st.none(), small)), max_size=25))
def test_compare_periods_counts_distinct_items(spark, rows):
    df = spark.createDataFrame(rows, "g string, y int, item int")
    got = {tuple(r) for r in compare_periods(df, "y", 2020, 2021, "item", by=["g"]).collect()}
    want = {}
    for g in {g for g, y, i in rows if y in (2020, 2021) and i is not None}:
        b = {i for gg, y, i in rows if gg == g and y == 2020 and i is not None}
        c = {i for gg, y, i in rows if gg == g and y == 2021 and i is not None}
        want[g] = (len(b), len(c))
    assert got == {(g, b, c) for g, (b, c) in want.items()}
    overall = compare_periods(df, "y", 2020, 2021, "item").collect()
    assert len(overall) == 1


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 3),
                               st.sampled_from(["p", "q", "r", "s"])), max_size=25))
def test_item_pairs_count_baskets_holding_both(spark, rows):
    df = spark.createDataFrame(rows, "c string, d int, item string")
    got = Counter({(r.item_a, r.item_b): r.baskets
                   for r in item_pairs(df, ["c", "d"], "item").collect()})
    baskets = defaultdict(set)
    for c, d, item in rows:
        baskets[(c, d)].add(item)
    want = Counter()
    for items in baskets.values():
        want.update(combinations(sorted(items), 2))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 9),
                               st.sampled_from([3, 5])), max_size=25))
def test_rank_where_and_anchor_lookups(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, anchor int")
    ranked = Counter(tuple(r) for r in rank_where(
        df, F.col("t") >= F.col("anchor"), ["k"], "t", "rnk").collect())
    want = Counter()
    for k, t, a in rows:
        days = sorted({tt for kk, tt, aa in rows if kk == k and tt >= aa})
        want[(k, t, a, days.index(t) + 1 if t >= a and t in days else None)] += 1
    assert ranked == want
    forward = Counter(tuple(r) for r in nearest_to_anchor(df, ["k"], "t", "anchor").collect())
    want_f = Counter()
    for k in {k for k, _, _ in rows}:
        ok = [(kk, t, a) for kk, t, a in rows if kk == k and t >= a]
        if ok:
            first = min(t for _, t, _ in ok)
            want_f.update(r for r in ok if r[1] == first)
    assert forward == want_f


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]),
                               st.one_of(st.none(), st.integers(0, 5))), max_size=20))
def test_extremes_pick_one_highest_and_one_lowest(spark, rows):
    df = spark.createDataFrame(rows, "code string, cost int")
    got = sorted(tuple(r) for r in extremes(df, "cost", ["code"]).collect())
    valued = [r for r in rows if r[1] is not None]
    if not valued:
        assert got == []
        return
    high = sorted(valued, key=lambda r: (-r[1], r[0]))[0]
    low = sorted(valued, key=lambda r: (r[1], r[0]))[0]
    assert got == sorted({high, low})


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=20),
       population=st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=20))
def test_above_average_is_strict_and_exact(spark, values, population):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    pop = spark.createDataFrame([(v,) for v in population], "x int")
    got = Counter(r.x for r in above_average(df, "x", pop).collect())
    known = [v for v in population if v is not None]
    want = Counter(v for v in values
                   if known and v is not None and v * len(known) > sum(known))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(groups, st.sampled_from(["Gold", "Silver", "Bronze", "NA", None])),
                     max_size=25))
def test_pivot_counts_and_shares(spark, rows):
    df = spark.createDataFrame(rows, "g string, medal string")
    got = {r.g: (r.gold, r.silver) for r in
           pivot_counts(df, ["g"], "medal", ["Gold", "Silver"]).collect()}
    want = {g: (sum(1 for gg, m in rows if gg == g and m == "Gold"),
                sum(1 for gg, m in rows if gg == g and m == "Silver"))
            for g in {g for g, _ in rows}}
    assert got == want
    counts = df.groupBy("g").count()
    shares = {r.g: r.share_pct for r in share_of_total(counts, "count").collect()}
    total = len(rows)
    for g in want:
        n = sum(1 for gg, _ in rows if gg == g)
        exact = Fraction(n * 100, total)
        assert shares[g] == float(int(exact * 100 + Fraction(1, 2)) / Fraction(100))
