"""Sales analyses over a small star schema, with results worked out by hand.

All rows are made up.  They hold a product priced twice, a return, a null quantity,
an unknown product and customer, a fiscal year that contradicts its date, and ties.
"""

import datetime as dt
from decimal import Decimal

import pytest

import tablewise.plans.sales.analyses as A
from tablewise.sources import schemas as S

SEP, DEC, MAR, JUN = dt.date(2020, 9, 1), dt.date(2020, 12, 1), dt.date(2021, 3, 1), dt.date(2021, 6, 1)
OCT_19, MAR_20 = dt.date(2019, 10, 1), dt.date(2020, 3, 1)

FACTS = [(SEP, "P1", 1, 100, 2021), (DEC, "P1", 2, 50, 2021), (DEC, "P2", 1, 10, 2021),
         (MAR, "P3", 3, 200, 2021), (SEP, "P9", 1, 5, 2021), (MAR, "P1", 9, 7, 2021),
         (JUN, "P1", 1, -20, 2021), (JUN, "P2", 2, None, 2021), (OCT_19, "P1", 1, 30, 2020),
         (MAR_20, "P1", 2, 40, 2020), (MAR_20, "P3", 3, 0, 2021)]
PRODUCTS = [("P1", "D1", "Alpha", "c", "Lamp", None), ("P2", "D1", "Alpha", "c", "Desk", None),
            ("P3", "D2", "Beta", "c", "Chair", None)]
CUSTOMERS = [(1, "Ixarel Mart", None, "Retailer", "Galiqania", None, "AsiaPac"),
             (2, "Orbix Exclusive", None, "Direct", "Noria", None, "Europe"),
             (3, "Ixarel Mart", None, "Distributor", "Sundia", None, "AsiaPac"),
             (4, "Tarn", None, "Direct", "Galiqania", None, "AsiaPac")]
PRICES = [("P1", 2021, "10"), ("P2", 2021, "5"), ("P2", 2021, "7"), ("P3", 2021, "2"), ("P1", 2020, "8")]
COSTS = [("P1", 2021, "3"), ("P2", 2021, "9"), ("P3", 2021, "9"), ("P1", 2020, None), ("P3", 2020, "1.5")]
DISCOUNTS = [(1, 2021, "0.3"), (4, 2021, "0.2"), (2, 2021, "0.1"), (2, 2020, "0.2")]


def money(rows):
    return [(*row[:-1], None if row[-1] is None else Decimal(row[-1])) for row in rows]


@pytest.fixture(scope="module")
def star(spark):
    make = spark.createDataFrame
    return {"facts": make(FACTS, S.FACT_SALES_MONTHLY), "products": make(PRODUCTS, S.DIM_PRODUCT),
            "customers": make(CUSTOMERS, S.DIM_CUSTOMER), "prices": make(money(PRICES), S.FACT_GROSS_PRICE),
            "costs": make(money(COSTS), S.FACT_MANUFACTURING_COST),
            "deductions": make(money(DISCOUNTS), S.FACT_PRE_INVOICE_DEDUCTIONS)}


def plain(df):
    """Rows as tuples in a fixed order, with decimals as floats."""
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in row)
                   for row in df.collect()), key=str)


RESULTS = {
    "customer_markets": ("customers", {}, [("Galiqania",), ("Sundia",)]),
    "product_growth": ("facts products", {}, [(1, 3, 200.0)]),
    "segment_products": ("products", {}, [("Alpha", 2), ("Beta", 1)]),
    "segment_growth": ("facts products", {}, [("Alpha", 1, 2, 1)]),
    "cost_extremes": ("costs products", {}, [("P2", "Desk", 9.0), ("P3", "Chair", 1.5)]),
    "top_discounts": ("deductions customers", {}, [(1, "Ixarel Mart", 0.3)]),
    "monthly_gross": ("facts customers prices", {},
                      [(12, 2021, 500.0), (3, 2020, 320.0), (6, 2021, None)]),
    "quarter_quantity": ("facts", {}, [("Q1", 30), ("Q3", 40)]),
    "top_products": ("facts products", {}, [("D1", "P1", "Lamp", 137, 1), ("D1", "P2", "Desk", 10, 2),
                                            ("D2", "P3", "Chair", 200, 1)]),
    "net_invoice_by_customer": ("facts prices deductions", {}, [
        (1, 2020, 240.0, None, None), (1, 2021, 920.0, 0.3, 644.0), (2, 2020, 320.0, 0.2, 256.0),
        (2, 2021, 500.0, 0.1, 450.0), (3, 2021, 400.0, None, None), (9, 2021, 70.0, None, None)]),
    "product_margin": ("facts prices costs", {}, [
        ("P1", 2020, 70, 560.0, None, None, None), ("P1", 2021, 137, 1370.0, 3.0, 411.0, 959.0),
        ("P2", 2021, 10, 120.0, 9.0, 90.0, 30.0), ("P3", 2021, 200, 400.0, 9.0, 1800.0, -1400.0)]),
    "customer_growth": ("facts customers prices", {}, [("Ixarel Mart", 240.0, 1320.0, 450.0),
                                                       ("Orbix Exclusive", 320.0, 500.0, 56.25)]),
    "products_every_month": ("facts", {}, [("P1", 4)]),
    "market_share": ("facts customers prices", {}, [
        ("AsiaPac", "Galiqania", 920.0, 69.7), ("AsiaPac", "Sundia", 400.0, 30.3),
        ("Europe", "Noria", 500.0, 100.0)]),
    "channel_mix_by_market": ("facts customers prices", {}, [
        ("Galiqania", "Retailer", 920.0, 100.0), ("Noria", "Direct", 500.0, 100.0),
        ("Sundia", "Distributor", 400.0, 100.0)]),
    "top_customers_by_region": ("facts customers prices", {"n": 1}, [
        ("AsiaPac", 1, "Ixarel Mart", 920.0, 1), ("Europe", 2, "Orbix Exclusive", 500.0, 1)]),
    "channel_quarter_units": ("facts customers", {}, [("Direct", 0, 0, 40, 0), ("Retailer", 30, 0, 0, 0)]),
    "unvalued_facts": ("facts products customers prices", {}, [
        (2021, "fiscal_year_mismatch", 1), (2021, "no_price", 1), (2021, "null_quantity", 1),
        (2021, "unknown_customer", 1), (2021, "unknown_product", 1)]),
    "monthly_units_by_segment": ("facts products", {}, [
        (OCT_19, "Alpha", 30, 1), (MAR_20, "Alpha", 40, 1), (MAR_20, "Beta", 0, 1), (SEP, "Alpha", 100, 1),
        (DEC, "Alpha", 60, 2), (MAR, "Alpha", 7, 1), (MAR, "Beta", 200, 1), (JUN, "Alpha", -20, 2)]),
    "customer_concentration": ("facts prices", {}, [
        (2020, "largest", 240.0), (2020, "others", 320.0), (2021, "largest", 920.0), (2021, "others", 970.0)]),
    "approx_monthly_reach": ("facts", {}, [(OCT_19, 1, 1), (MAR_20, 2, 2), (SEP, 1, 2), (DEC, 2, 2),
                                           (MAR, 2, 2), (JUN, 2, 2)]),
    "segment_price_history": ("products prices", {}, [
        ("Alpha", 2020, 1, 1, 8.0, 8.0), ("Alpha", 2021, 2, 3, 5.0, 10.0), ("Beta", 2021, 1, 1, 2.0, 2.0)]),
    "returns_by_product": ("facts prices", {}, [("P1", 2021, 20, 1, 200.0)]),
    "price_change_impact": ("facts prices", {}, [("P1", 2021, 137, 1370.0, 1096.0, 274.0)]),
}


@pytest.mark.parametrize("name", RESULTS)
def test_hand_worked_result(star, name):
    tables, options, expected = RESULTS[name]
    found = getattr(A, name)(*[star[table] for table in tables.split()], **options)
    assert plain(found) == sorted(expected, key=str)


@pytest.mark.parametrize("units, expected", [
    ((25_753_000, 121_908_000, 18_803_000),
     [("Direct", 1219.08, 73.23), ("Distributor", 188.03, 11.3), ("Retailer", 257.53, 15.47)]),
    # Shares are taken of the rounded millions, 0.01 and 0.03.
    ((1_400, 2_600), [("Direct", 0.03, 75.0), ("Retailer", 0.01, 25.0)]),
])
def test_channel_share(spark, star, units, expected):
    facts = spark.createDataFrame([(SEP, "P1", i + 1, n, 2021) for i, n in enumerate(units)],
                                  S.FACT_SALES_MONTHLY)
    assert plain(A.channel_share(facts, star["customers"], star["prices"])) == expected


def test_growth_of_the_assortment(spark):
    sold = {"a": (69, 103), "b": (92, 108), "c": (59, 75), "d": (7, 22), "e": (12, 17), "f": (6, 9)}
    products = spark.createDataFrame([(f"{s}{i}", "D", s, "c", "p", None)
                                      for s, (_, most) in sold.items() for i in range(most)], S.DIM_PRODUCT)
    facts = spark.createDataFrame(
        [(day, f"{s}{i}", 1, 1, year) for s, counts in sold.items()
         for day, year, n in zip((MAR_20, MAR), (2020, 2021), counts) for i in range(n)], S.FACT_SALES_MONTHLY)
    assert plain(A.product_growth(facts, products)) == [(245, 334, 36.33)]
    assert [row["difference"] for row in A.segment_growth(facts, products).collect()] == [34, 16, 16, 15, 5, 3]
