"""Sales analyses over the star schema.

Each analysis takes DataFrames and parameters and returns a lazy DataFrame.
Fact rows are filtered on the stored ``fiscal_year`` (pushed into the scan)
before any join; dimensions and price lists are joined on their keys and
Spark decides from their measured size whether to broadcast them.
Aggregations pre-combine on every map task, so the customer code holding a
tenth of all rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import (fiscal_quarter, fiscal_year_bounds,
                                         fiscal_year_of, percent_change)
from tablewise.operators.measures import above_average, exact_sum, priced, share_of_total
from tablewise.operators.ranking import extremes, top_ranks
from tablewise.operators.sets import compare_periods

PRICE_KEYS = ("product_code", "fiscal_year")


def customer_markets(customers: DataFrame, customer: str = "Ixarel Mart",
                     region: str = "AsiaPac") -> DataFrame:
    """Distinct markets where a customer chain (exact name) trades in a region."""
    return (customers.where((F.col("customer") == customer) & (F.col("region") == region))
            .select("market").distinct())


def product_growth(facts: DataFrame, products: DataFrame, base: int = 2020,
                   current: int = 2021) -> DataFrame:
    """Distinct catalogued products sold in two fiscal years, and the percent change.

    Always one row.  Codes missing from the catalogue do not count.
    """
    sold = (facts.where(F.col("fiscal_year").isin(base, current))
            .join(products.select("product_code"), "product_code", "left_semi"))
    b, c = f"unique_products_{base}", f"unique_products_{current}"
    counts = compare_periods(sold, "fiscal_year", base, current, "product_code",
                             base_col=b, current_col=c)
    return counts.select(F.col(b).cast("bigint").alias(b), F.col(c).cast("bigint").alias(c),
                         percent_change(F.col(c), F.col(b)).alias("percentage_chg"))


def segment_products(products: DataFrame) -> DataFrame:
    """Distinct catalogue products per segment, sold or not, largest first."""
    return (products.groupBy("segment")
            .agg(F.count_distinct("product_code").alias("product_count"))
            .orderBy(F.col("product_count").desc(), "segment"))


def segment_growth(facts: DataFrame, products: DataFrame, base: int = 2020,
                   current: int = 2021) -> DataFrame:
    """Per segment, distinct products sold in two years and the difference.

    Segments sold in only one of the two years are absent.
    """
    sold = (facts.where(F.col("fiscal_year").isin(base, current))
            .join(products.select("product_code", "segment"), "product_code", "inner"))
    b, c = f"product_count_{base}", f"product_count_{current}"
    counts = compare_periods(sold, "fiscal_year", base, current, "product_code",
                             by=["segment"], base_col=b, current_col=c)
    return (counts.where((F.col(b) > 0) & (F.col(c) > 0))
            .select("segment", F.col(b).cast("bigint").alias(b),
                    F.col(c).cast("bigint").alias(c),
                    (F.col(c) - F.col(b)).cast("bigint").alias("difference"))
            .orderBy(F.col("difference").desc(), "segment"))


def cost_extremes(costs: DataFrame, products: DataFrame) -> DataFrame:
    """The single costliest and single cheapest product-cost row, all years.

    Ties break on product code, then product name.  Null costs are ignored.
    """
    rows = (costs.join(products.select("product_code", "product"), "product_code", "inner")
            .select("product_code", "product", "manufacturing_cost"))
    return extremes(rows, "manufacturing_cost", ["product_code", "product"])


def top_discounts(deductions: DataFrame, customers: DataFrame, fiscal_year: int = 2021,
                  market: str = "Galiqania", k: int = 5) -> DataFrame:
    """The k largest discounts of one market and year above the all-time mean.

    The threshold is the mean of every stored discount (all years and
    markets).  The reported figure is the stored fraction of the row.
    """
    year = deductions.where(F.col("fiscal_year") == fiscal_year)
    candidates = (above_average(year, "pre_invoice_discount_pct", deductions)
                  .join(customers.where(F.col("market") == market)
                        .select("customer_code", "customer"), "customer_code", "inner"))
    return (candidates
            .orderBy(F.col("pre_invoice_discount_pct").desc(), F.col("customer_code").asc(),
                     F.col("customer").asc())
            .limit(k)
            .select("customer_code", "customer",
                    F.col("pre_invoice_discount_pct").alias("average_discount_percentage")))


def monthly_gross(facts: DataFrame, customers: DataFrame, prices: DataFrame,
                  pattern: str = "%Orbix Exclusive%") -> DataFrame:
    """Gross sales per calendar month and stored fiscal year for matching chains.

    ``pattern`` is a case-sensitive LIKE on the chain name.  Unpriced facts
    drop; amounts are exact and unrounded.
    """
    chosen = customers.where(F.col("customer").like(pattern)).select("customer_code")
    valued = priced(facts.join(chosen, "customer_code", "left_semi"), prices, PRICE_KEYS)
    return (valued.groupBy(F.month("date").alias("month"), "fiscal_year")
            .agg(exact_sum("value").alias("gross_sales_amount"))
            .orderBy(F.col("gross_sales_amount").desc(), "fiscal_year", "month"))


def quarter_quantity(facts: DataFrame, fiscal_year: int = 2020) -> DataFrame:
    """Units sold per fiscal quarter of one stored fiscal year, largest first."""
    return (facts.where(F.col("fiscal_year") == fiscal_year)
            .groupBy(fiscal_quarter("date").alias("quarter"))
            .agg(F.sum("sold_quantity").cast("bigint").alias("total_sold_quantity"))
            .orderBy(F.col("total_sold_quantity").desc_nulls_last(), "quarter"))


def channel_share(facts: DataFrame, customers: DataFrame, prices: DataFrame,
                  fiscal_year: int = 2021) -> DataFrame:
    """Gross sales in millions and percent share per channel for one year.

    Millions are rounded to two places first and shares are taken of the
    rounded figures.  ``round(sum, -4)`` rounds at the ten-thousands digit
    exactly, so dividing by a million afterwards loses nothing.
    """
    year = facts.where(F.col("fiscal_year") == fiscal_year)
    valued = priced(year.join(customers.select("customer_code", "channel"),
                              "customer_code", "inner"), prices, PRICE_KEYS)
    per_channel = valued.groupBy("channel").agg(exact_sum("value").alias("_gross"))
    mln = (F.round(F.col("_gross"), -4) / F.lit(1000000)).cast("decimal(38,2)")
    millions = per_channel.select("channel", mln.alias("_mln"))
    shared = share_of_total(millions, "_mln", share_col="percentage")
    return (shared.select("channel", F.col("_mln").cast("double").alias("gross_sales_mln"),
                          "percentage")
            .orderBy(F.col("gross_sales_mln").desc_nulls_last(), "channel"))


def top_products(facts: DataFrame, products: DataFrame, fiscal_year: int = 2021,
                 n: int = 3) -> DataFrame:
    """Products in the top ``n`` dense ranks of units sold within each division."""
    year = facts.where(F.col("fiscal_year") == fiscal_year)
    totals = (year.join(products.select("product_code", "division", "product"),
                        "product_code", "inner")
              .groupBy("division", "product_code", "product")
              .agg(F.sum("sold_quantity").cast("bigint").alias("total_qty_sold")))
    ranked = top_ranks(totals, "total_qty_sold", n, by=["division"], rank_col="rank_order")
    return (ranked.select("division", "product_code", "product", "total_qty_sold",
                          "rank_order")
            .orderBy("division", "rank_order", "product_code"))


def net_invoice_by_customer(facts: DataFrame, prices: DataFrame,
                            deductions: DataFrame) -> DataFrame:
    """Gross sales, pre-invoice discount and net invoice sales per customer and year.

    Deduction rows of one pair are copies, so one value per pair is taken
    before joining; the net amount is rounded half up to four places.
    """
    gross = (priced(facts, prices, PRICE_KEYS)
             .groupBy("customer_code", "fiscal_year")
             .agg(exact_sum("value").alias("gross_sales")))
    discount = (deductions.groupBy("customer_code", "fiscal_year")
                .agg(F.max("pre_invoice_discount_pct").alias("discount_pct")))
    joined = gross.join(discount, ["customer_code", "fiscal_year"], "left")
    one_minus = (F.lit(1).cast("decimal(1,0)") - F.col("discount_pct")).cast("decimal(6,4)")
    net = F.round(F.col("gross_sales").cast("decimal(30,4)") * one_minus, 4)
    return joined.select("customer_code", "fiscal_year", "gross_sales",
                         F.col("discount_pct").cast("decimal(5,4)").alias("discount_pct"),
                         net.cast("decimal(38,4)").alias("net_invoice_sales"))


def product_margin(facts: DataFrame, prices: DataFrame, costs: DataFrame) -> DataFrame:
    """Units, gross sales, unit cost, cost and margin per product and fiscal year.

    ``units`` sums each priced fact row once; ``gross_sales`` values a fact
    once per matching price row.  Because every fact of a (product, year)
    pair meets the same price rows, ``gross_sales`` equals the pair's units
    times the sum of its prices, so facts are aggregated to one row per pair
    before they meet the price list (no join of the raw facts).
    """
    units = (facts.groupBy("product_code", "fiscal_year")
             .agg(F.sum("sold_quantity").cast("bigint").alias("units")))
    price_sum = (prices.groupBy(*PRICE_KEYS)
                 .agg(F.sum("gross_price").cast("decimal(25,4)").alias("_price_sum")))
    sales = units.join(price_sum, list(PRICE_KEYS), "inner")
    gross = (F.col("units").cast("decimal(20,0)") * F.col("_price_sum")).cast("decimal(38,4)")
    unit_cost = (costs.groupBy("product_code", F.col("cost_year").alias("fiscal_year"))
                 .agg(F.max("manufacturing_cost").alias("unit_cost")))
    joined = sales.withColumn("gross_sales", gross).join(
        unit_cost, ["product_code", "fiscal_year"], "left")
    cost = (F.col("units").cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(38,4)")
    return joined.select(
        "product_code", "fiscal_year", "units", "gross_sales",
        F.col("unit_cost").cast("decimal(15,4)").alias("unit_cost"),
        cost.alias("cost"),
        (F.col("gross_sales") - cost).cast("decimal(38,4)").alias("margin"))


def customer_growth(facts: DataFrame, customers: DataFrame, prices: DataFrame,
                    base: int = 2020, current: int = 2021) -> DataFrame:
    """Gross sales per chain name in two fiscal years and the percent change."""
    years = facts.where(F.col("fiscal_year").isin(base, current))
    valued = priced(years.join(customers.select("customer_code", "customer"),
                               "customer_code", "inner"), prices, PRICE_KEYS)
    def in_year(y: int):
        return F.coalesce(exact_sum(F.when(F.col("fiscal_year") == y, F.col("value"))),
                          F.lit(0).cast("decimal(38,4)"))

    sums = valued.groupBy("customer").agg(in_year(base).alias("gross_base"),
                                          in_year(current).alias("gross_current"))
    return sums.select("customer", "gross_base", "gross_current",
                       percent_change("gross_current", "gross_base").alias("pct_change"))


def products_every_month(facts: DataFrame, fiscal_year: int = 2021) -> DataFrame:
    """Products with rows in every month present in a fiscal year's date range.

    The year is taken from ``date`` (September to August), whatever
    ``fiscal_year`` is stored; the filter on ``date`` reaches the scan.
    """
    first, nxt = fiscal_year_bounds(fiscal_year)
    year = facts.where((F.col("date") >= F.lit(first).cast("date"))
                       & (F.col("date") < F.lit(nxt).cast("date")))
    months = year.agg(F.count_distinct("date")).scalar()
    return (year.groupBy("product_code").agg(F.count_distinct("date").alias("months_sold"))
            .where(F.col("months_sold") == months))


def valued_by_customer(facts: DataFrame, customers: DataFrame, prices: DataFrame,
                       fiscal_year: int) -> DataFrame:
    """Gross sales (``value``) of one year per customer code, with the customer's attributes.

    Facts are summed per code before they meet the customers, so a code that holds
    much of the sales is reduced on every map task and joins as a single row.
    """
    year = facts.where(F.col("fiscal_year") == fiscal_year)
    per_code = (priced(year, prices, PRICE_KEYS).groupBy("customer_code")
                .agg(exact_sum("value").alias("value")))
    return per_code.join(customers.select("customer_code", "customer", "region", "market", "channel"),
                         "customer_code", "inner")


def market_share(facts: DataFrame, customers: DataFrame, prices: DataFrame,
                 fiscal_year: int = 2021) -> DataFrame:
    """Each market's percent share of its region's gross sales in one year."""
    per_market = (valued_by_customer(facts, customers, prices, fiscal_year)
                  .groupBy("region", "market").agg(exact_sum("value").alias("gross_sales")))
    return share_of_total(per_market, "gross_sales", within=["region"])


def channel_mix_by_market(facts: DataFrame, customers: DataFrame, prices: DataFrame,
                          fiscal_year: int = 2021) -> DataFrame:
    """Gross sales per market and channel in one year, with each channel's percent of its market.

    A channel whose quantities are all unknown sold nothing, so its gross sales are 0.
    """
    per_channel = (valued_by_customer(facts, customers, prices, fiscal_year)
                   .groupBy("market", "channel")
                   .agg(F.coalesce(exact_sum("value"), F.lit(0).cast("decimal(38,4)")).alias("gross_sales")))
    return share_of_total(per_channel, "gross_sales", within=["market"])


def top_customers_by_region(facts: DataFrame, customers: DataFrame, prices: DataFrame,
                            fiscal_year: int = 2021, n: int = 5) -> DataFrame:
    """Customer codes in the top ``n`` dense ranks of gross sales per region."""
    per_code = (valued_by_customer(facts, customers, prices, fiscal_year)
                .groupBy("region", "customer_code", "customer")
                .agg(exact_sum("value").alias("gross_sales")))
    return top_ranks(per_code, "gross_sales", n, by=["region"], rank_col="rank_order")


def channel_quarter_units(facts: DataFrame, customers: DataFrame,
                          fiscal_year: int = 2020) -> DataFrame:
    """Units per channel with one column per fiscal quarter (zero when none)."""
    year = (facts.where(F.col("fiscal_year") == fiscal_year)
            .join(customers.select("customer_code", "channel"), "customer_code", "inner")
            .withColumn("_q", fiscal_quarter("date")))
    def quarter(q: str):
        return F.coalesce(F.sum(F.when(F.col("_q") == q, F.col("sold_quantity"))),
                          F.lit(0)).cast("bigint")

    return year.groupBy("channel").agg(*[quarter(f"Q{i}").alias(f"q{i}") for i in range(1, 5)])


def unvalued_facts(facts: DataFrame, products: DataFrame, customers: DataFrame,
                   prices: DataFrame) -> DataFrame:
    """Count of fact rows per fiscal year and reason they cannot be valued.

    The reasons are counted independently, so facts are summed per (year, product)
    and per (year, customer) before they meet the lookups.  The three key sets are
    distinct, so the left joins never duplicate a count.
    """
    rows = F.count(F.lit(1)).alias("_rows")
    per_product = facts.groupBy(*PRICE_KEYS).agg(
        rows, F.count_if(F.col("sold_quantity").isNull()).alias("null_quantity"),
        F.count_if(F.col("fiscal_year") != fiscal_year_of("date")).alias("fiscal_year_mismatch"))
    per_customer = facts.groupBy("fiscal_year", "customer_code").agg(rows)
    known_p = products.select("product_code").distinct().withColumn("_kp", F.lit(True))
    known_c = customers.select("customer_code").distinct().withColumn("_kc", F.lit(True))
    priced_keys = prices.select(*PRICE_KEYS).distinct().withColumn("_pr", F.lit(True))

    def missing(flag: str, reason: str):
        return F.sum(F.when(F.col(flag).isNull(), F.col("_rows"))).alias(reason)

    def listed(per_year: DataFrame) -> DataFrame:
        reasons = [c for c in per_year.columns if c != "fiscal_year"]
        return (per_year.unpivot("fiscal_year", reasons, "reason", "fact_rows")
                .where(F.col("fact_rows") > 0))

    by_product = (per_product.join(known_p, "product_code", "left")
                  .join(priced_keys, list(PRICE_KEYS), "left").groupBy("fiscal_year")
                  .agg(missing("_kp", "unknown_product"), missing("_pr", "no_price"),
                       F.sum("null_quantity").alias("null_quantity"),
                       F.sum("fiscal_year_mismatch").alias("fiscal_year_mismatch")))
    by_customer = (per_customer.join(known_c, "customer_code", "left").groupBy("fiscal_year")
                   .agg(missing("_kc", "unknown_customer")))
    return listed(by_product).unionByName(listed(by_customer))


def monthly_units_by_segment(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Units and distinct customers per month and segment over the whole history."""
    joined = facts.join(products.select("product_code", "segment"), "product_code", "inner")
    return (joined.groupBy("date", "segment")
            .agg(F.sum("sold_quantity").cast("bigint").alias("units"),
                 F.count_distinct("customer_code").alias("customers")))


def customer_concentration(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Gross sales per fiscal year split into the largest customer code and the rest.

    The largest code has the most fact rows (ties to the smallest code); it
    is found with one pre-combined count per code and a ``max_by`` scalar.
    """
    rows_per_code = facts.groupBy("customer_code").agg(F.count(F.lit(1)).alias("_rows"))
    largest = rows_per_code.agg(
        F.max_by("customer_code", F.struct(F.col("_rows"), -F.col("customer_code")))).scalar()
    part = F.when(F.col("customer_code") == largest, F.lit("largest")).otherwise(F.lit("others"))
    return (priced(facts, prices, PRICE_KEYS)
            .groupBy("fiscal_year", part.alias("part"))
            .agg(exact_sum("value").alias("gross_sales")))


def approx_monthly_reach(facts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers and products per month.

    Uses DataSketches HLL sketches (``2**lg_k`` buckets, about 0.8% standard
    error at ``lg_k=14``); small months are counted without collisions, so
    their estimates are exact.  Each sketch is bounded in size whatever the
    month's volume and merges partially on every map task.
    """
    return facts.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_code", lg_k)).alias("customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_code", lg_k)).alias("products"))


def segment_price_history(products: DataFrame, prices: DataFrame) -> DataFrame:
    """List-price range per segment and fiscal year.

    Price rows join the catalogue on product code (unmatched drop).  For
    each (segment, fiscal year): the number of distinct priced products,
    the number of price rows (re-sent rows included) and the lowest and
    highest list price.
    """
    joined = prices.join(products.select("product_code", "segment"), "product_code", "inner")
    return joined.groupBy("segment", "fiscal_year").agg(
        F.count_distinct("product_code").alias("products"),
        F.count(F.lit(1)).alias("price_rows"),
        F.min("gross_price").alias("min_price"),
        F.max("gross_price").alias("max_price"))


def returns_by_product(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Returned units (negative quantities) and their gross value per product and year.

    Only fact rows with a negative ``sold_quantity`` count.  ``returned_units``
    is reported as a positive number; ``returned_gross`` values the returned
    units at the list price of the stored fiscal year (once per matching
    price row) and is null when the product has no price that year.
    """
    returns = (facts.where(F.col("sold_quantity") < 0)
               .groupBy("product_code", "fiscal_year")
               .agg((-F.sum("sold_quantity")).cast("bigint").alias("returned_units"),
                    F.count(F.lit(1)).alias("return_rows")))
    price_sum = (prices.groupBy(*PRICE_KEYS)
                 .agg(F.sum("gross_price").cast("decimal(25,4)").alias("_price_sum")))
    joined = returns.join(price_sum, list(PRICE_KEYS), "left")
    value = (F.col("returned_units").cast("decimal(20,0)") * F.col("_price_sum"))
    return joined.select("product_code", "fiscal_year", "returned_units", "return_rows",
                         value.cast("decimal(38,4)").alias("returned_gross"))


def price_change_impact(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Gross sales at this year's and at last year's list price per product and year.

    For each (product, fiscal year) whose product has a price in that year
    and in the year before: units sold, gross sales at the year's price,
    gross sales of the same units at the previous year's price, and the
    difference (the price effect).  Re-sent price rows count once per row,
    as in the other valuations.  Facts are aggregated per (product, year)
    before meeting the price lists.
    """
    units = (facts.groupBy("product_code", "fiscal_year")
             .agg(F.sum("sold_quantity").cast("bigint").alias("units")))
    price_sum = (prices.groupBy(*PRICE_KEYS)
                 .agg(F.sum("gross_price").cast("decimal(25,4)").alias("_now")))
    previous = price_sum.select("product_code", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                                F.col("_now").alias("_before"))
    joined = (units.join(price_sum, list(PRICE_KEYS), "inner")
              .join(previous, list(PRICE_KEYS), "inner"))
    qty = F.col("units").cast("decimal(20,0)")
    now = (qty * F.col("_now")).cast("decimal(38,4)")
    before = (qty * F.col("_before")).cast("decimal(38,4)")
    return joined.select("product_code", "fiscal_year", "units",
                         now.alias("gross_sales"), before.alias("gross_at_previous_price"),
                         (now - before).cast("decimal(38,4)").alias("price_effect"))
