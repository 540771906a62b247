"""Sales analyses, runnable against a folder of raw tables.

Each ``sales_*`` function takes a session and the folder holding the raw
tables (``<folder>/<table>.parquet``), reads them with declared schemas and
returns the lazy result of one analysis from ``analyses``.  Parameters
default to the standard report settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.plans.sales import analyses as A
from tablewise.plans.sales import marts, statements
from tablewise.session import run_folder
from tablewise.sources.tables import Tables


def sales_customer_markets(spark: SparkSession, folder: str, customer: str = "Ixarel Mart",
                           region: str = "AsiaPac") -> DataFrame:
    t = Tables(spark, folder)
    return A.customer_markets(t.dim_customer, customer, region)


def sales_product_growth(spark: SparkSession, folder: str, base: int = 2020,
                         current: int = 2021) -> DataFrame:
    t = Tables(spark, folder)
    return A.product_growth(t.fact_sales_monthly, t.dim_product, base, current)


def sales_segment_products(spark: SparkSession, folder: str) -> DataFrame:
    return A.segment_products(Tables(spark, folder).dim_product)


def sales_segment_growth(spark: SparkSession, folder: str, base: int = 2020,
                         current: int = 2021) -> DataFrame:
    t = Tables(spark, folder)
    return A.segment_growth(t.fact_sales_monthly, t.dim_product, base, current)


def sales_cost_extremes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.cost_extremes(t.fact_manufacturing_cost, t.dim_product)


def sales_top_discounts(spark: SparkSession, folder: str, fiscal_year: int = 2021,
                        market: str = "Galiqania", k: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    return A.top_discounts(t.fact_pre_invoice_deductions, t.dim_customer, fiscal_year,
                           market, k)


def sales_monthly_gross(spark: SparkSession, folder: str,
                        pattern: str = "%Orbix Exclusive%") -> DataFrame:
    t = Tables(spark, folder)
    return A.monthly_gross(t.fact_sales_monthly, t.dim_customer, t.fact_gross_price, pattern)


def sales_quarter_quantity(spark: SparkSession, folder: str, fiscal_year: int = 2020) -> DataFrame:
    return A.quarter_quantity(Tables(spark, folder).fact_sales_monthly, fiscal_year)


def sales_channel_share(spark: SparkSession, folder: str, fiscal_year: int = 2021) -> DataFrame:
    t = Tables(spark, folder)
    return A.channel_share(t.fact_sales_monthly, t.dim_customer, t.fact_gross_price,
                           fiscal_year)


def sales_top_products(spark: SparkSession, folder: str, fiscal_year: int = 2021,
                       n: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return A.top_products(t.fact_sales_monthly, t.dim_product, fiscal_year, n)


def sales_net_invoice_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.net_invoice_by_customer(t.fact_sales_monthly, t.fact_gross_price,
                                     t.fact_pre_invoice_deductions)


def sales_product_margin(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.product_margin(t.fact_sales_monthly, t.fact_gross_price,
                            t.fact_manufacturing_cost)


def sales_customer_growth(spark: SparkSession, folder: str, base: int = 2020,
                          current: int = 2021) -> DataFrame:
    t = Tables(spark, folder)
    return A.customer_growth(t.fact_sales_monthly, t.dim_customer, t.fact_gross_price,
                             base, current)


def sales_products_every_month(spark: SparkSession, folder: str,
                               fiscal_year: int = 2021) -> DataFrame:
    return A.products_every_month(Tables(spark, folder).fact_sales_monthly, fiscal_year)


def sales_market_share(spark: SparkSession, folder: str, fiscal_year: int = 2021) -> DataFrame:
    t = Tables(spark, folder)
    return A.market_share(t.fact_sales_monthly, t.dim_customer, t.fact_gross_price,
                          fiscal_year)


def sales_channel_mix_by_market(spark: SparkSession, folder: str,
                                fiscal_year: int = 2021) -> DataFrame:
    t = Tables(spark, folder)
    return A.channel_mix_by_market(t.fact_sales_monthly, t.dim_customer, t.fact_gross_price,
                                   fiscal_year)


def sales_top_customers_by_region(spark: SparkSession, folder: str, fiscal_year: int = 2021,
                                  n: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    return A.top_customers_by_region(t.fact_sales_monthly, t.dim_customer,
                                     t.fact_gross_price, fiscal_year, n)


def sales_channel_quarter_units(spark: SparkSession, folder: str,
                                fiscal_year: int = 2020) -> DataFrame:
    t = Tables(spark, folder)
    return A.channel_quarter_units(t.fact_sales_monthly, t.dim_customer, fiscal_year)


def sales_unvalued_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.unvalued_facts(t.fact_sales_monthly, t.dim_product, t.dim_customer,
                            t.fact_gross_price)


def sales_monthly_units_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.monthly_units_by_segment(t.fact_sales_monthly, t.dim_product)


def sales_customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.customer_concentration(t.fact_sales_monthly, t.fact_gross_price)


def sales_approx_monthly_reach(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_monthly_reach(Tables(spark, folder).fact_sales_monthly)


def sales_segment_price_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.segment_price_history(t.dim_product, t.fact_gross_price)


def sales_returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.returns_by_product(t.fact_sales_monthly, t.fact_gross_price)


def sales_price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.price_change_impact(t.fact_sales_monthly, t.fact_gross_price)


def sales_valued_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valued and the unpriced facts; returns the valued ones as written."""
    t = Tables(spark, folder)
    return marts.write_valued_facts(
        t.fact_sales_monthly, t.fact_gross_price, t.dim_customer, t.dim_product,
        t.fact_pre_invoice_deductions, t.fact_manufacturing_cost, run_folder(spark, "valued-facts"))


def sales_chain_names(spark: SparkSession, folder: str) -> DataFrame:
    """Write the agreed chain name of every customer code; returns the mapping as written."""
    return marts.write_chain_names(Tables(spark, folder).dim_customer, run_folder(spark, "chain-names"))


def sales_profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return statements.profit_and_loss(t.fact_sales_monthly, t.fact_gross_price, t.dim_customer,
                                      t.fact_pre_invoice_deductions, t.fact_manufacturing_cost)


def sales_growth_bridge(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return statements.growth_bridge(t.fact_sales_monthly, t.fact_gross_price, t.dim_customer)


def sales_dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the totals at every level of place and product range; returns them as written."""
    t = Tables(spark, folder)
    return statements.write_dashboard_totals(t.fact_sales_monthly, t.fact_gross_price, t.dim_customer,
                                             t.dim_product, run_folder(spark, "dashboard-totals"))
