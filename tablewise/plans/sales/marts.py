"""Tables that other sales reports build on: valued facts and agreed chain names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import exact_decimal
from tablewise.sources.tables import replace_table

PRICE_KEYS = ("product_code", "fiscal_year")
VALUED_COLUMNS = ("date", "fiscal_year", "product_code", "customer_code", "customer", "channel", "market",
                  "region", "division", "segment", "sold_quantity", "gross_price", "gross_sales",
                  "discount_pct", "net_invoice_sales", "unit_cost")


def valued_facts(facts: DataFrame, prices: DataFrame, customers: DataFrame, products: DataFrame,
                 deductions: DataFrame, costs: DataFrame) -> DataFrame:
    """Every priced fact with its attributes, gross and net invoice sales and unit cost.

    Only the price list decides which facts appear, once per matching price row; what
    any other table lacks stays null, and so does every value computed from it.
    Deduction and cost rows that repeat a key are copies and count once.  The small tables
    are joined first, to one lookup for products and one for customers, so the facts move
    twice at most, and values are computed after that.  Both joins have keys that Spark can split.
    """
    unit_costs = (costs.select("product_code", F.col("cost_year").alias("fiscal_year"),
                               F.col("manufacturing_cost").alias("unit_cost"))
                  .dropDuplicates(list(PRICE_KEYS)))
    of_product = (prices.select(*PRICE_KEYS, "gross_price")
                  .join(products.select("product_code", "division", "segment"), "product_code", "left")
                  .join(unit_costs, list(PRICE_KEYS), "left"))
    discounts = (deductions.where("fiscal_year is not null").dropDuplicates(["customer_code", "fiscal_year"])
                 .groupBy("customer_code").agg(F.map_from_entries(F.collect_list(
                     F.struct("fiscal_year", "pre_invoice_discount_pct"))).alias("discounts")))
    of_customer = (customers.select("customer_code", "customer", "channel", "market", "region")
                   .join(discounts, "customer_code", "full"))
    value = F.col("gross_price") * F.col("sold_quantity")
    # 28 digits for the sales leave room for all eight decimals of the product.
    kept = F.lit(1).cast("decimal(5,4)") - F.col("discount_pct")
    net = F.round(exact_decimal(value, 28, 4) * kept.cast("decimal(5,4)"), 4)
    return (facts.join(of_product, list(PRICE_KEYS)).join(of_customer, "customer_code", "left")
            .withColumn("discount_pct", F.try_element_at("discounts", F.col("fiscal_year")))
            .withColumn("gross_sales", exact_decimal(value, 38, 4))
            .withColumn("net_invoice_sales", exact_decimal(net, 38, 4))
            .select(*VALUED_COLUMNS))


def unpriced_facts(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Facts whose product has no price in their stored fiscal year.

    The products and years without a price are found first.  They are few as a rule, and
    then the facts need not move.
    """
    missing = (facts.select(*PRICE_KEYS).distinct()
               .join(prices.select(*PRICE_KEYS), list(PRICE_KEYS), "left_anti").toDF("_product", "_year"))
    return facts.join(missing, F.col("product_code").eqNullSafe(F.col("_product"))
                      & F.col("fiscal_year").eqNullSafe(F.col("_year")), "left_semi").select(facts.columns)


def write_valued_facts(facts: DataFrame, prices: DataFrame, customers: DataFrame, products: DataFrame,
                       deductions: DataFrame, costs: DataFrame, target: str) -> DataFrame:
    """Replace ``target/valued_facts`` and ``target/unpriced_facts``; return the valued ones.

    Both are partitioned by fiscal year, so a report on one year reads only that year.
    """
    valued = valued_facts(facts, prices, customers, products, deductions, costs)
    replace_table(valued, f"{target}/valued_facts", "fiscal_year")
    replace_table(unpriced_facts(facts, prices), f"{target}/unpriced_facts", "fiscal_year")
    return facts.sparkSession.read.schema(valued.schema).parquet(f"{target}/valued_facts").select(*VALUED_COLUMNS)


def chain_names(customers: DataFrame) -> DataFrame:
    """Every customer code with its stored name, the agreed name of its chain and the chain's codes.

    Names that agree after trimming spaces and upper-casing are one chain.  It goes by
    the spelling that most codes use, and by the last one in code-point order among equals,
    which prefers mixed case to capitals.  Codes are counted per spelling first, so a
    chain with very many codes is reduced before it is shuffled.
    """
    spelling = F.trim("customer")
    per_spelling = (customers.groupBy(spelling.alias("spelling")).agg(F.count(F.lit(1)).alias("codes"))
                    .withColumn("key", F.upper("spelling")))
    agreed = per_spelling.groupBy("key").agg(
        F.max_by("spelling", F.struct("codes", "spelling")).alias("chain"),
        F.sum("codes").alias("chain_codes"))
    return (customers.select("customer_code", "customer", F.upper(spelling).alias("key"))
            .join(agreed, "key").select("customer_code", "customer", "chain", "chain_codes"))


def write_chain_names(customers: DataFrame, target: str) -> DataFrame:
    """Replace the mapping table at ``target``; return it as written."""
    names = chain_names(customers)
    replace_table(names, target)
    return customers.sparkSession.read.schema(names.schema).parquet(target)
