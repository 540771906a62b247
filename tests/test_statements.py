"""Statements, completed entries and programme figures, worked out by hand.  All rows are made up."""

import datetime as dt
import random
from decimal import Decimal as N

from support import normalized
from tablewise.plans.games.completion import write_completed_entries
from tablewise.plans.loyalty.returning import return_predictions
from tablewise.plans.loyalty.uplift import programme_uplift
from tablewise.plans.sales import statements
from tablewise.sources import schemas as S

MAY = dt.date(2021, 5, 1)


def customers(spark):
    return spark.createDataFrame([(code, "Tarn", None, "Direct", market, None, "Europe")
                                  for code, market in ((1, "Noria"), (2, "Noria"), (3, "Sel"))], S.DIM_CUSTOMER)


def test_profit_and_loss_separates_incomplete_facts_and_rounds_once(spark):
    facts = spark.createDataFrame(
        [(MAY, "P", 1, 1, 2021), (MAY, "P", 1, 1, 2021), (MAY, "P", 1, None, 2021), (MAY, "D", 1, 2, 2021),
         (MAY, "Q", 1, 4, 2021), (MAY, "P", 2, 5, 2021), (MAY, "P", 3, -1, 2021), (MAY, "Z", 1, 9, 2021)],
        S.FACT_SALES_MONTHLY)
    # D was listed at two prices; Q has no unit cost, customer 2 no discount, Z no price.
    prices = spark.createDataFrame([("P", 2021, N("0.0001")), ("D", 2021, N("3")), ("D", 2021, N("5")),
                                    ("Q", 2021, N("2"))], S.FACT_GROSS_PRICE)
    deductions = spark.createDataFrame([(1, 2021, N("0.25")), (1, 2021, N("0.25")), (2, 2021, None),
                                        (3, 2021, N("0.5"))], S.FACT_PRE_INVOICE_DEDUCTIONS)
    costs = spark.createDataFrame([("P", 2021, N("0.5")), ("D", 2021, N("1"))], S.FACT_MANUFACTURING_COST)
    got = statements.profit_and_loss(facts, prices, customers(spark), deductions, costs)
    # Noria: 0.0002 + 16 gross, 4.00005 off; Sel: -0.0001 gross, -0.00005 off.
    assert normalized(got.collect()) == normalized([
        (2021, "Noria", N("16.0002"), N("4.0001"), N("12.0001"), N("3"), N("9.0001"), N("8.0005")),
        (2021, "Sel", N("-0.0001"), N("-0.0001"), N("0"), N("-0.5"), N("0.5"), N("0"))])


def test_growth_bridge_names_the_cause_of_every_change(spark):
    rows = [("P", 1, 10, 2019), ("Q", 1, 5, 2019), ("P", 1, 12, 2020), ("R", 1, 7, 2020),
            ("P", 2, 3, 2019), ("P", 3, 4, 2020), ("P", 3, None, 2022)]
    facts = spark.createDataFrame([(MAY, *row) for row in rows], S.FACT_SALES_MONTHLY)
    prices = spark.createDataFrame([(p, year, N("1")) for p in "PQR" for year in range(2019, 2023)],
                                   S.FACT_GROSS_PRICE)
    got = statements.growth_bridge(facts, prices, customers(spark))
    assert normalized(got.collect()) == normalized([
        (2020, "Noria", N(18), N(0), N(-3), N(7), N(-5), N(2), N(19)),
        (2020, "Sel", N(0), N(4), N(0), N(0), N(0), N(0), N(4)),
        (2021, "Noria", N(19), N(0), N(-19), N(0), N(0), N(0), N(0)),
        (2021, "Sel", N(4), N(0), N(-4), N(0), N(0), N(0), N(0)),
        (2022, "Sel", N(0), N(0), N(0), N(0), N(0), N(0), N(0))])


def test_growth_bridge_with_gaps_returns_and_repeated_codes(spark):
    rows = [("P", 1, 10, 2019), ("P", 1, 4, 2021), ("P", 1, -6, 2022), ("Q", 1, None, 2021), ("Q", 1, 3, 2022),
            ("R", 1, 2, 2021), ("P", 4, 5, 2019), ("P", 4, 8, 2020), ("P", 9, 7, 2020), ("Z", 1, 7, 2020),
            (None, 1, 7, 2020), ("P", None, 7, 2020), ("P", 1, 7, None)]
    facts = spark.createDataFrame([(MAY, *row) for row in rows], S.FACT_SALES_MONTHLY)
    prices = spark.createDataFrame([(p, year, N("1")) for p in "PQR" for year in range(2019, 2023)],
                                   S.FACT_GROSS_PRICE)
    # Code 4 is listed twice and counts in each row's market; its second market is unknown.
    twice = spark.createDataFrame([(4, "Tarn", None, "Direct", market, None, "Europe") for market in ("Sel", None)],
                                  S.DIM_CUSTOMER)
    got = statements.growth_bridge(facts, prices, customers(spark).union(twice))
    assert normalized(got.collect()) == normalized([
        (2020, "Noria", N(10), N(0), N(-10), N(0), N(0), N(0), N(0)),
        *[(2020, market, N(5), N(0), N(0), N(0), N(0), N(3), N(8)) for market in ("Sel", None)],
        (2021, "Noria", N(0), N(6), N(0), N(0), N(0), N(0), N(6)),
        *[(2021, market, N(8), N(0), N(-8), N(0), N(0), N(0), N(0)) for market in ("Sel", None)],
        (2022, "Noria", N(6), N(0), N(0), N(0), N(-2), N(-7), N(-3))])


def test_dashboard_counts_codes_once_per_place_and_range(spark):
    rows = [("P", 1, 2, 2020), ("P", 1, 3, 2020), ("Q", 1, -1, 2020), ("R", 1, None, 2020), ("P", 2, 4, 2020),
            ("P", 4, 1, 2020), ("D", 3, 5, 2021), ("Z", 1, 7, 2020), ("P", 9, 7, 2020), (None, 1, 7, 2020),
            ("P", None, 7, 2020), ("P", 1, 7, None)]
    facts = spark.createDataFrame([(MAY, *row) for row in rows], S.FACT_SALES_MONTHLY)
    prices = spark.createDataFrame([(p, year, N("1")) for p in "PQRD" for year in (2020, 2021)], S.FACT_GROSS_PRICE)
    # Code 4 is listed twice in one market and once in an unknown one; D is listed twice in one
    # category and once in another.  Each listing sells, but a code counts once per place and range.
    listed = spark.createDataFrame([(4, "Tarn", None, "Direct", market, None, "Europe") for market in ("Sel", "Sel", None)],
                                   S.DIM_CUSTOMER)
    products = spark.createDataFrame([(code, "Home", segment, category, "Lamp", None) for code, segment, category in (
        ("P", "Light", "Lamps"), ("Q", "Light", None), ("R", None, None), ("D", "Light", "Lamps"), ("D", "Light", "Lamps"),
        ("D", "Light", "Bulbs"))], S.DIM_PRODUCT)
    got = statements.dashboard_totals(facts, prices, customers(spark).union(listed), products).collect()
    totals = {}
    for row in got:
        totals.setdefault((row.fiscal_year, row.region, row.market, row.division, row.segment, row.category), []).append(
            (int(row.gross_sales), row.customers, row.products))
    assert len(got) == 44
    everything = (None,) * 5
    assert totals[2020, *everything] == [(11, 4, 3)]
    assert totals[2021, *everything] == [(15, 1, 2)]
    assert totals[2020, "Europe", "Noria", None, None, None] == [(8, 2, 3)]
    assert totals[2020, "Europe", "Sel", None, None, None] == [(2, 1, 1)]
    # All of Europe, and its customers of unknown market.
    assert sorted(totals[2020, "Europe", None, None, None, None]) == [(1, 1, 1), (11, 4, 3)]
    assert totals[2020, None, None, "Home", "Light", "Lamps"] == [(12, 4, 1)]
    assert totals[2021, None, None, "Home", "Light", "Lamps"] == [(10, 1, 1)]


def test_completed_entries_use_the_nearest_year_and_then_the_group(spark, scratch_dir):
    # id, sex, age, height, weight, year; 'x' and '1000' are no measures.
    rows = [(1, "M", "20", "180", "80.5", 2000), (1, "M", "NA", "x", "NA", 2004), (1, "M", "28", "184", "NA", 2008),
            (1, "M", "27", "NA", "NA", 2008), (1, "M", "NA", "NA", "NA", 2060), (2, "M", "1000", "NA", "70", 2000),
            (3, "F", "NA", "NA", "NA", 2000)]
    entries = spark.createDataFrame([(i, "n", sex, age, height, weight, "T", "N", f"{year} Games", year, "Summer",
                                      "C", "Golf", "e", "NA") for i, sex, age, height, weight, year in rows],
                                    S.ATHLETE_EVENTS)
    got = write_completed_entries(entries, scratch_dir)
    want = [(1, "2000 Games", "e", 20, "stored", 180, "stored", N("80.5"), "stored"),
            (1, "2004 Games", "e", 24, "athlete", 180, "athlete", N("80.5"), "athlete"),
            (1, "2008 Games", "e", 28, "stored", 184, "stored", N("80.5"), "athlete"),
            (1, "2008 Games", "e", 27, "stored", 184, "athlete", N("80.5"), "athlete"),
            # 27 + 52 years is older than anyone known.
            (1, "2060 Games", "e", 27, "group", 184, "athlete", N("80.5"), "athlete"),
            (2, "2000 Games", "e", 27, "group", 180, "group", N("70"), "stored"),
            (3, "2000 Games", "e", None, "none", None, "none", None, "none")]
    assert normalized(got.collect()) == normalized(want)


def test_uplift_compares_members_with_others_over_the_same_days(spark):
    day = lambda n: dt.date(2022, 1, 1) + dt.timedelta(n)
    bought = [("A", 8, 1), ("A", 10, 1), ("A", 11, 1), ("X", 8, 1), ("X", 12, 1), ("X", 12, 1), ("Y", 0, 1),
              ("Y", 20, 1), ("B", 1, 1), ("X", 9, 7)]
    purchases = spark.createDataFrame([(who, day(n), item, None) for who, n, item in bought], S.PURCHASES)
    menu = spark.createDataFrame([(1, "soup", N("4"))], S.MENU)
    # B joined too early for a whole window before, C bought nothing, D gave no date.
    members = spark.createDataFrame([("A", day(10)), ("B", day(1)), ("C", day(10)), ("D", None)], S.MEMBERS)
    got = programme_uplift(purchases, menu, members, days=5)
    assert normalized(got.collect()) == normalized([(dt.date(2022, 1, 1), 1, 4.0, 8.0, 2.0, 4.0, 1.0)])


def test_predictions_favour_frequent_buyers_and_ignore_what_came_later(spark, scratch_dir):
    start, end = dt.date(2023, 10, 1), dt.date(2024, 1, 1)
    draw = random.Random(5)
    rows = [(f"c{i}", day, 1, dt.datetime.combine(day, dt.time(12)))
            for i in range(400) for n in range(700)
            for day in [dt.date(2022, 2, 1) + dt.timedelta(n)]
            if draw.random() < (0.1 if i % 2 else 0.004)]
    late = ("c1", start - dt.timedelta(1), 1, dt.datetime(2023, 10, 1, 0, 0))
    purchases = spark.createDataFrame([*rows, late], S.PURCHASES)
    got = return_predictions(purchases, f"{scratch_dir}/all", start, end).collect()
    assert len(got) == len({row[0] for row in rows if row[1] < start})
    share = sum(row.returned for row in got) / len(got)
    error = sum((row.probability - row.returned) ** 2 for row in got) / len(got)
    assert error < 0.7 * share * (1 - share)
    before = spark.createDataFrame([row for row in rows if row[1] < start], S.PURCHASES)
    again = return_predictions(before, f"{scratch_dir}/before", start, end).collect()
    assert {r.customer_id: round(r.probability, 6) for r in again} == {
        r.customer_id: round(r.probability, 6) for r in got}
    assert not any(row.returned for row in again)
    nobody = return_predictions(purchases.limit(0), f"{scratch_dir}/none", start, end)
    assert nobody.count() == 0
