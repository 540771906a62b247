"""Tables written for other reports, with results worked out by hand.  All rows are made up."""

import datetime as dt
from decimal import Decimal as N

from fixtures import loyalty_tables
from support import normalized
from tablewise.plans.loyalty import analyses as L
from tablewise.plans.loyalty.cleaning import clean_purchases
from tablewise.plans.sales import analyses as A
from tablewise.plans.sales import marts
from tablewise.sources import schemas as S

MAY = dt.date(2021, 5, 1)


def star(spark, facts, prices):
    make = spark.createDataFrame
    return [make(facts, S.FACT_SALES_MONTHLY), make(prices, S.FACT_GROSS_PRICE),
            make([(1, "Tarn", None, "Direct", "Noria", None, "Europe"),
                  (2, "Tarn", None, "Retailer", "Noria", None, "Europe")], S.DIM_CUSTOMER),
            make([("P", "D", "Alpha", "c", "Lamp", None)], S.DIM_PRODUCT),
            # The discount of customer 1 was sent twice.
            make([(1, 2021, N("0.3333")), (1, 2021, N("0.3333")), (2, 2021, None)], S.FACT_PRE_INVOICE_DEDUCTIONS),
            make([("P", 2021, N("3")), ("Q", 2020, N("4"))], S.FACT_MANUFACTURING_COST)]


def test_valued_facts_keep_what_only_other_tables_lack(spark, scratch_dir):
    facts = [(MAY, "P", 1, 3, 2021), (MAY, "P", 1, 3, 2021), (MAY, "P", 1, -3, 2021), (MAY, "P", 2, 1, 2021),
             (MAY, "P", 9, None, 2021), (MAY, "Q", 1, 5, 2021), (MAY, "Z", 1, 7, 2021), (MAY, "P", 1, 8, 2020)]
    prices = [("P", 2021, N("0.0005")), ("Q", 2021, N("2")), ("Q", 2021, N("4"))]
    got = marts.write_valued_facts(*star(spark, facts, prices), scratch_dir)
    place, item = ("Tarn", "Direct", "Noria", "Europe"), ("D", "Alpha")
    # 0.0015 * 0.6667 = 0.00100005; and 10 * 0.6667 and 20 * 0.6667.
    three = (MAY, 2021, "P", 1, *place, *item, 3, N("0.0005"), N("0.0015"), N("0.3333"), N("0.0010"), N("3"))
    want = [three, three, (*three[:10], -3, N("0.0005"), N("-0.0015"), N("0.3333"), N("-0.0010"), N("3")),
            (MAY, 2021, "P", 2, "Tarn", "Retailer", "Noria", "Europe", *item, 1, N("0.0005"), N("0.0005"), None, None,
             N("3")),
            (MAY, 2021, "P", 9, None, None, None, None, *item, None, N("0.0005"), None, None, None, N("3")),
            (MAY, 2021, "Q", 1, *place, None, None, 5, N("2"), N("10"), N("0.3333"), N("6.6670"), None),
            (MAY, 2021, "Q", 1, *place, None, None, 5, N("4"), N("20"), N("0.3333"), N("13.3340"), None)]
    assert normalized(got.collect()) == normalized(want)
    unpriced = spark.read.parquet(f"{scratch_dir}/unpriced_facts")
    assert {(row.product_code, row.fiscal_year) for row in unpriced.collect()} == {("Z", 2021), ("P", 2020)}

    # A new run replaces both tables, also in years that it no longer has.
    again = marts.write_valued_facts(*star(spark, facts[-1:], [("P", 2020, N("1"))]), scratch_dir)
    assert [(row.fiscal_year, row.gross_sales) for row in again.collect()] == [(2020, 8)]
    assert spark.read.schema(unpriced.schema).parquet(f"{scratch_dir}/unpriced_facts").count() == 0


def test_net_invoice_sales_are_rounded_once_and_away_from_zero(spark):
    # 0.0001 * 0.5 = 0.00005, and 0.4999 * 0.0001 stays below it.
    tables = star(spark, [(MAY, "P", 1, 1, 2021), (MAY, "P", 1, -1, 2021), (MAY, "P", 2, 1, 2021)],
                  [("P", 2021, N("0.0001"))])
    tables[4] = spark.createDataFrame([(1, 2021, N("0.5")), (2, 2021, N("0.5001"))], S.FACT_PRE_INVOICE_DEDUCTIONS)
    got = sorted(row.net_invoice_sales for row in marts.valued_facts(*tables).collect())
    assert got == [N("-0.0001"), 0, N("0.0001")]


def test_channel_without_known_quantity_sold_nothing(spark):
    facts, prices, customers, *_ = star(spark, [(MAY, "P", 1, None, 2021), (MAY, "P", 2, 5, 2021)],
                                        [("P", 2021, N("2"))])
    got = A.channel_mix_by_market(facts, customers, prices)
    assert {tuple(row) for row in got.collect()} == {("Noria", "Direct", 0, 0.0), ("Noria", "Retailer", 10, 100.0)}


def test_chains_agree_on_one_spelling(spark, scratch_dir):
    names = ["Tarn", "TARN ", " tarn", "Tarn", "ORBIX", "Orbix", "Straße", "STRASSE", "Or bix", "é", "É"]
    customers = spark.createDataFrame([(i, name, None, "Direct", "Noria", None, "Europe")
                                       for i, name in enumerate(names)], S.DIM_CUSTOMER)
    got = marts.write_chain_names(customers, scratch_dir + "/names")
    want = ["Tarn"] * 4 + ["Orbix"] * 2 + ["Straße"] * 2 + ["Or bix"] + ["é"] * 2
    sizes = [4] * 4 + [2] * 4 + [1] + [2] * 2
    assert sorted(map(tuple, got.collect())) == list(zip(range(11), names, want, sizes))
    renamed = customers.drop("customer").join(got.select("customer_code", "chain"), "customer_code")
    again = marts.chain_names(renamed.withColumnRenamed("chain", "customer"))
    assert again.where("chain <> customer").isEmpty()


def test_cleaning_repairs_drops_and_sets_aside(spark, scratch_dir):
    def at(minute):
        return dt.datetime(2021, 5, 1, 12, minute)

    rows = [("A", MAY, 1, at(0)), (" A ", MAY, 1, at(0)), ("A", MAY, 1, at(0)), ("A", MAY, 1, at(1)), ("a", MAY, 1, at(0)),
            ("B ", MAY, 9, at(0)), ("B", MAY, 9, at(0)), ("C\t", MAY, 1, at(0)), ("", MAY, 1, at(0)), ("  ", MAY, 1, at(0))]
    purchases = spark.createDataFrame(rows, S.PURCHASES)
    menu = spark.createDataFrame([(1, "sushi", N("10"))], S.MENU)
    got = clean_purchases(purchases, menu, scratch_dir)
    want = [("A", MAY, 1, at(0)), ("A", MAY, 1, at(1)), ("a", MAY, 1, at(0)), ("C\t", MAY, 1, at(0)), ("", MAY, 1, at(0))]
    assert normalized(got.collect()) == normalized(want)
    aside = spark.read.parquet(f"{scratch_dir}/records/status=unknown_item").collect()
    assert [(row.customer_id, row.submissions) for row in aside] == [("B", 2)]
    assert [tuple(row) for row in spark.read.parquet(f"{scratch_dir}/report").collect()] == [(3, 4, 1)]
    again = clean_purchases(got, menu, scratch_dir + "/again")
    assert normalized(again.collect()) == normalized(want)


def test_statement_ends_at_the_promotion_total(spark):
    purchases, menu, members = loyalty_tables(spark)
    statement = L.member_statement(purchases, menu, members)
    got = sorted((row.customer_id, row.order_date.isoformat(), *map(int, row[2:])) for row in statement.collect())
    assert got == [("A", "2021-01-10", 15, 300, 300), ("A", "2021-01-13", 12, 240, 540),
                   ("A", "2021-01-15", 24, 480, 1020), ("B", "2021-01-14", 10, 200, 200),
                   ("B", "2021-01-19", 12, 240, 440), ("B", "2021-02-03", 12, 120, 560)]
    total = dict(L.promo_points(purchases, menu, members).collect())
    assert total == {"A": 1020, "B": 440}
