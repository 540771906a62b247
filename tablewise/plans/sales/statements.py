"""Financial statements of the sales: profit and loss, growth by cause, and dashboard totals.

All three start from the facts summed per year, customer code and product.  Prices,
costs and attributes do not differ within such a sum, so everything after it handles
far fewer rows, and a code or product with very many facts is reduced before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import exact_decimal
from tablewise.operators.measures import exact_sum
from tablewise.sources.tables import replace_table

PLACES = ("region", "market")
RANGE = ("division", "segment", "category")
PARTS = ("won_customers", "lost_customers", "added_products", "dropped_products", "continued_products")


def _or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0).cast("decimal(38,4)"))


def sales_per_product(facts: DataFrame, prices: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """``units`` and ``sales`` per year, customer code and product with a price.

    A fact that matches two price rows is sold once at each price, so its units are
    valued at the sum of both.  Unknown quantities add nothing.  With ``products`` only
    theirs are kept, and all its columns come along with the price.
    """
    keys = ["fiscal_year", "product_code"]
    units = (facts.groupBy("fiscal_year", "customer_code", "product_code")
             .agg(F.coalesce(F.sum("sold_quantity"), F.lit(0)).alias("units")))
    price = prices.groupBy(*keys).agg(F.sum("gross_price").cast("decimal(18,4)").alias("price"))
    if products is not None:
        price = price.join(products, "product_code")
    return (units.join(price, keys)
            .withColumn("sales", _or_zero(exact_decimal(F.col("price") * F.col("units"), 38, 4))).drop("price"))


def profit_and_loss(facts: DataFrame, prices: DataFrame, customers: DataFrame,
                    deductions: DataFrame, costs: DataFrame) -> DataFrame:
    """From gross sales to the margin, per fiscal year and market.

    Only sales with a known discount and unit cost count; the gross sales of all others
    are stated beside them as ``incomplete_gross_sales``.  Deductions are rounded once,
    after summing.  Deduction and cost rows that repeat a key are copies and count once.
    """
    discount = (deductions.groupBy("fiscal_year", "customer_code")
                .agg(F.max("pre_invoice_discount_pct").alias("discount")))
    unit_cost = (costs.groupBy(F.col("cost_year").alias("fiscal_year"), "product_code")
                 .agg(F.max("manufacturing_cost").alias("unit_cost")))
    costed = F.col("unit_cost").isNotNull()
    per_code = (sales_per_product(facts, prices).join(unit_cost, ["fiscal_year", "product_code"], "left")
                .groupBy("fiscal_year", "customer_code")
                .agg(exact_sum("sales").alias("sales"),
                     _or_zero(exact_sum(F.when(costed, F.col("sales")))).alias("costed"),
                     _or_zero(exact_sum(F.col("unit_cost") * F.col("units"))).alias("cost")))
    complete = F.col("discount").isNotNull()
    gross = F.when(complete, F.col("costed"))
    # 28 digits for the sales leave room for all eight decimals of the product.
    deducted = exact_decimal("costed", 28, 4) * F.col("discount")
    return (per_code.join(customers.select("customer_code", "market"), "customer_code")
            .join(discount, ["fiscal_year", "customer_code"], "left")
            .groupBy("fiscal_year", "market")
            .agg(_or_zero(exact_sum(gross)).alias("gross_sales"),
                 _or_zero(exact_decimal(F.round(F.sum(deducted), 4), 38, 4)).alias("deductions"),
                 _or_zero(exact_sum(F.when(complete, F.col("cost")))).alias("manufacturing_cost"),
                 exact_sum(F.col("sales") - F.coalesce(gross, F.lit(0))).alias("incomplete_gross_sales"))
            .withColumn("net_invoice_sales", exact_decimal(F.col("gross_sales") - F.col("deductions"), 38, 4))
            .withColumn("margin", exact_decimal(F.col("net_invoice_sales") - F.col("manufacturing_cost"), 38, 4))
            .select("fiscal_year", "market", "gross_sales", "deductions", "net_invoice_sales",
                    "manufacturing_cost", "margin", "incomplete_gross_sales"))


def growth_bridge(facts: DataFrame, prices: DataFrame, customers: DataFrame) -> DataFrame:
    """Each market's change in gross sales from year to year, split by its cause.

    A look at the neighbouring years of the same code and product tells what is new, gone
    or continued.  Only the sums of a code's year then take part twice: as current sales
    of that year and as previous sales of the next.  A task sorts the sums of its codes
    by product and year and passes them on one by one.
    """
    sold = sales_per_product(facts, prices).drop("units").repartition("customer_code")
    history = Window.partitionBy("customer_code", "product_code").orderBy("fiscal_year")
    year, sales = F.col("fiscal_year"), F.col("sales")
    per_year = (sold.withColumns({"follows": (F.lag(year).over(history) + 1).eqNullSafe(year),
                                  "goes_on": (F.lead(year).over(history) - 1).eqNullSafe(year)})
                .groupBy("customer_code", "fiscal_year")
                .agg(exact_sum("sales").alias("sales"),
                     _or_zero(exact_sum(F.when(~F.col("follows"), sales))).alias("new"),
                     _or_zero(exact_sum(F.when(~F.col("goes_on"), sales))).alias("ended")))
    amounts = ("now", "before", "added", "dropped", "continued")

    def side(year: Column, is_now: bool, **known: Column) -> Column:
        return F.struct(year.alias("year"), F.lit(is_now).alias("is_now"), *[
            known.get(name, F.lit(0)).cast("decimal(38,4)").alias(name) for name in amounts])

    sides = F.array(
        side(year, True, now=sales, added=F.col("new"), continued=sales - F.col("new")),
        side(year + 1, False, before=sales, dropped=-F.col("ended"), continued=F.col("ended") - sales))
    per_code = (per_year.select("customer_code", F.inline(sides)).groupBy("customer_code", "year")
                .agg(*[exact_sum(name).alias(name) for name in amounts],
                     F.bool_or("is_now").alias("is_now"), F.bool_or(~F.col("is_now")).alias("was_before"))
                .join(customers.select("customer_code", "market"), "customer_code"))
    is_now, was_before = F.col("is_now"), F.col("was_before")
    stayed = is_now & was_before
    causes = {"won_customers": F.when(~was_before, F.col("now")),
              "lost_customers": F.when(~is_now, -F.col("before")),
              "added_products": F.when(stayed, F.col("added")),
              "dropped_products": F.when(stayed, F.col("dropped")),
              "continued_products": F.when(stayed, F.col("continued"))}
    bridge = per_code.groupBy(F.col("year").alias("fiscal_year"), "market").agg(
        F.bool_or("is_now").alias("sold"),
        exact_sum("before").alias("previous_sales"), exact_sum("now").alias("current_sales"),
        *[_or_zero(exact_sum(amount)).alias(name) for name, amount in causes.items()])
    # One row per market and year is left, few enough for a window over all of them.
    year = F.when(F.col("sold"), F.col("fiscal_year"))
    return (bridge.select("*", F.min(year).over(Window.partitionBy()).alias("first"),
                          F.max(year).over(Window.partitionBy()).alias("last"))
            .where("fiscal_year > first and fiscal_year <= last")
            .select("fiscal_year", "market", "previous_sales", *PARTS, "current_sales"))


def _levels(names: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [names[:depth] for depth in range(len(names) + 1)]


def _numbered(rows: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The distinct values of ``names``, with a number per level for those that agree down to it."""
    values = rows.select(*names).distinct()
    # One row per market or product category: few enough for a window over all of them and for every task.
    return F.broadcast(values.select("*", *[
        F.dense_rank().over(Window.orderBy(*names[:depth + 1])).alias(f"{name}_no")
        for depth, name in enumerate(names)]))


def _with_numbers(rows: DataFrame, key: str, names: tuple[str, ...], numbers: DataFrame) -> DataFrame:
    """``key`` and the numbers of its values; unknown values have numbers too."""
    same = " and ".join(f"row.{name} <=> number.{name}" for name in names)
    return rows.alias("row").join(numbers.alias("number"), F.expr(same)).select(
        f"row.{key}", *[f"number.{name}_no" for name in names])


def _new_from(keys: list[str], names: tuple[str, ...]) -> Column:
    """The first level at which a row is the first one of its ``keys``; below all levels if it never is.

    So the rows with a value up to some level are as many as there are different ``keys`` at it.
    """
    levels = [f"{name}_no" for name in names]
    order = Window.partitionBy(*keys).orderBy(*levels)
    level = F.when(F.lag(levels[0]).over(order).isNull(), 0)
    for depth, name in enumerate(levels, 1):
        level = level.when(F.lag(name).over(order) != F.col(name), depth)
    return level.otherwise(len(levels) + 1)


def dashboard_totals(facts: DataFrame, prices: DataFrame, customers: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Gross sales, customers and products at every level of place and product range.

    A customer has one place and a product one range.  So it is enough to mark, at each
    level of the range, one sum of every customer, and at each level of place one of every
    product: added up, the marks are distinct counts, and no task has to hold any set of
    codes.  The sums are brought together once by customer and once by product, with
    numbers in place of names, and only the totals per market and category get their names back.
    """
    places, ranges = _numbered(customers, PLACES), _numbered(products, RANGE)
    item = _with_numbers(products, "product_code", RANGE, ranges)
    # A code that is listed twice at one place sells twice there, but is one customer.
    home = (_with_numbers(customers, "customer_code", PLACES, places)
            .groupBy("customer_code", "region_no", "market_no").agg(F.count(F.lit(1)).alias("copies")))
    by_customer = (sales_per_product(facts, prices, item).drop("units").repartition("customer_code")
                   .withColumn("new_customer", _new_from(["customer_code", "fiscal_year"], RANGE))
                   .join(home, "customer_code")
                   .select("fiscal_year", "product_code", "category_no", "region_no", "market_no", "new_customer",
                           (F.col("sales") * F.col("copies")).cast("decimal(38,4)").alias("sales")))
    by_product = (by_customer.repartition("fiscal_year", "product_code")
                  .withColumn("new_product", _new_from(["fiscal_year", "product_code", "category_no"], PLACES)))

    marks = {f"new_{of}_{depth}": F.col(f"new_{of}") <= depth
             for of, names in (("customer", RANGE), ("product", PLACES)) for depth in range(len(names) + 1)}
    finest = (by_product.groupBy("fiscal_year", "market_no", "category_no")
              .agg(exact_sum("sales").alias("sales"), *[F.count_if(mark).alias(name) for name, mark in marks.items()])
              .join(places, "market_no").join(ranges, "category_no"))

    def counted(of: str, names: tuple[str, ...]) -> Column:
        depth = F.lit(len(names)) - sum((F.grouping(name).cast("int") for name in names), F.lit(0))
        return F.get(F.array(*[F.sum(f"new_{of}_{level}") for level in range(len(names) + 1)]), depth)

    sets = [[F.col(name) for name in ("fiscal_year", *place, *part)]
            for place in _levels(PLACES) for part in _levels(RANGE)]
    return (finest.groupingSets(sets, "fiscal_year", *PLACES, *RANGE)
            .agg(exact_sum("sales").alias("gross_sales"), counted("customer", RANGE).alias("customers"),
                 counted("product", PLACES).alias("products")))


def write_dashboard_totals(facts: DataFrame, prices: DataFrame, customers: DataFrame,
                           products: DataFrame, target: str) -> DataFrame:
    """Replace the table of totals at ``target``; return it as written."""
    totals = dashboard_totals(facts, prices, customers, products)
    replace_table(totals, target)
    return facts.sparkSession.read.schema(totals.schema).parquet(target)
