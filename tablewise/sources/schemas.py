"""Declared schemas of the eleven raw tables.

Tables are always read with these schemas, never inferred, so that a file
with a drifting type fails loudly instead of silently changing a result.
Money and rates stay exact decimals; the games export keeps ``age``,
``height``, ``weight`` and ``medal`` as text because ``'NA'`` marks unknowns.
"""

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(15, 4)
RATE = DecimalType(5, 4)
MENU_PRICE = DecimalType(12, 2)

DIM_CUSTOMER = _schema(
    ("customer_code", LongType()), ("customer", StringType()),
    ("platform", StringType()), ("channel", StringType()),
    ("market", StringType()), ("sub_zone", StringType()),
    ("region", StringType()))

DIM_PRODUCT = _schema(
    ("product_code", StringType()), ("division", StringType()),
    ("segment", StringType()), ("category", StringType()),
    ("product", StringType()), ("variant", StringType()))

FACT_SALES_MONTHLY = _schema(
    ("date", DateType()), ("product_code", StringType()),
    ("customer_code", LongType()), ("sold_quantity", LongType()),
    ("fiscal_year", IntegerType()))

FACT_GROSS_PRICE = _schema(
    ("product_code", StringType()), ("fiscal_year", IntegerType()),
    ("gross_price", MONEY))

FACT_MANUFACTURING_COST = _schema(
    ("product_code", StringType()), ("cost_year", IntegerType()),
    ("manufacturing_cost", MONEY))

FACT_PRE_INVOICE_DEDUCTIONS = _schema(
    ("customer_code", LongType()), ("fiscal_year", IntegerType()),
    ("pre_invoice_discount_pct", RATE))

ATHLETE_EVENTS = _schema(
    ("id", LongType()), ("name", StringType()), ("sex", StringType()),
    ("age", StringType()), ("height", StringType()), ("weight", StringType()),
    ("team", StringType()), ("noc", StringType()), ("games", StringType()),
    ("year", IntegerType()), ("season", StringType()), ("city", StringType()),
    ("sport", StringType()), ("event", StringType()), ("medal", StringType()))

NOC_REGIONS = _schema(
    ("noc", StringType()), ("region", StringType()), ("notes", StringType()))

MENU = _schema(
    ("product_id", LongType()), ("product_name", StringType()),
    ("price", MENU_PRICE))

PURCHASES = _schema(
    ("customer_id", StringType()), ("order_date", DateType()),
    ("product_id", LongType()), ("recorded_at", TimestampType()))

MEMBERS = _schema(
    ("customer_id", StringType()), ("join_date", DateType()))

SCHEMAS: dict[str, StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales_monthly": FACT_SALES_MONTHLY,
    "fact_gross_price": FACT_GROSS_PRICE,
    "fact_manufacturing_cost": FACT_MANUFACTURING_COST,
    "fact_pre_invoice_deductions": FACT_PRE_INVOICE_DEDUCTIONS,
    "athlete_events": ATHLETE_EVENTS,
    "noc_regions": NOC_REGIONS,
    "menu": MENU,
    "purchases": PURCHASES,
    "members": MEMBERS,
}

SALES_TABLES = ("dim_customer", "dim_product", "fact_sales_monthly",
                "fact_gross_price", "fact_manufacturing_cost",
                "fact_pre_invoice_deductions")
GAMES_TABLES = ("athlete_events", "noc_regions")
LOYALTY_TABLES = ("purchases", "menu", "members")
