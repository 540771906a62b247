"""Ingestion jobs: typed loads with validation, quarantine and reports.

Each job reads a raw table with its declared schema (never inferring
types), writes the typed result below a target folder and returns a small
report read back from what was written.  Invalid rows are never dropped
silently: they are written with the reasons they failed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewise.functions.columns import fiscal_year_of
from tablewise.sources.schemas import ATHLETE_EVENTS, LOYALTY_TABLES, NOC_REGIONS
from tablewise.sources.tables import read_table, replace_table, table_path

# Medal texts accepted in the games export; 'NA' marks an entry without medal.
MEDAL_TEXTS = ("Gold", "Silver", "Bronze", "NA")
SALES_DIMENSIONS = ("dim_customer", "dim_product", "fact_gross_price",
                    "fact_manufacturing_cost", "fact_pre_invoice_deductions")


def read_export(spark: SparkSession, path: str, schema: StructType,
                fmt: str = "parquet") -> DataFrame:
    """Read a raw export with a declared schema.

    CSV is read with a header and ``"`` as both quote and escape character,
    so a field holding a comma and doubled quotes survives; no null marker
    is set, so the text ``NA`` stays text.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (reader.option("header", True).option("quote", '"').option("escape", '"')
                .option("mode", "PERMISSIVE").csv(path))
    return reader.format(fmt).load(path)


def _failures(checks: dict[str, Column]) -> Column:
    """Names of the failed checks, as an array (empty when the row is valid)."""
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks.items()]))


def athlete_event_checks() -> dict[str, Column]:
    """Validity rules of one games entry, by name."""
    c = F.col

    def na_or(col: str, pattern: str) -> Column:
        return (c(col) == "NA") | c(col).rlike(pattern)

    return {
        "missing_key": reduce(lambda a, b: a & b, [c(k).isNotNull() for k in
                                                   ("id", "name", "noc", "games", "season",
                                                    "sport")]),
        "bad_sex": c("sex").isin("M", "F"),
        "bad_medal": c("medal").isin(*MEDAL_TEXTS),
        "bad_age": na_or("age", r"^[0-9]+\z"),
        "bad_height": na_or("height", r"^[0-9]+\z"),
        "bad_weight": na_or("weight", r"^[0-9]+([.][0-9])?\z"),
        "games_mismatch": c("games") == F.concat_ws(" ", c("year").cast("string"), c("season")),
    }


def _split_write(checked: DataFrame, schema: StructType, target: str) -> DataFrame:
    """Write valid and invalid rows in one pass, partitioned by status; return (status, rows).

    The counts are also kept in ``target/_quality``, which readers of the table skip.
    """
    status = F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("invalid"))
    split = checked.select(*schema.fieldNames(),
                           F.when(F.size("reasons") > 0, F.concat_ws(",", "reasons")).alias("reason"),
                           status.alias("status"))
    replace_table(split, target, "status")
    counts = _loaded(checked.sparkSession, target, schema).groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"))
    replace_table(counts.coalesce(1), f"{target}/_quality")
    return checked.sparkSession.read.schema(counts.schema).parquet(f"{target}/_quality")


def _loaded(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """A table written by ``_split_write``, also when it has no rows."""
    full = StructType([*schema.fields]).add("reason", "string").add("status", "string")
    return spark.read.schema(full).parquet(target)


def load_athlete_events(spark: SparkSession, source: str, target: str,
                        fmt: str = "parquet") -> DataFrame:
    """Load the games export into ``target``; return (status, rows).

    ``target`` receives one table partitioned by ``status``: the
    ``status=valid`` part holds the typed entries table (``'NA'`` kept as
    text, repeats kept), ``status=invalid`` the quarantined rows with a
    comma-separated ``reason``.  One scan, one write.
    """
    raw = read_export(spark, source, ATHLETE_EVENTS, fmt)
    checked = raw.withColumn("reasons", _failures(athlete_event_checks()))
    return _split_write(checked, ATHLETE_EVENTS, target)


def valid_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The valid part of a table written by a load job, in declared column order."""
    return _loaded(spark, target, schema).where(F.col("status") == "valid").select(
        *schema.fieldNames())


def load_noc_regions(spark: SparkSession, source: str, target: str,
                     fmt: str = "parquet") -> DataFrame:
    """Load the committee-code lookup; malformed or repeated codes are quarantined.

    A code is valid when it is three upper-case ASCII letters and occurs
    once; every copy of a repeated code is set aside.  Returns (status, rows).
    """
    raw = read_export(spark, source, NOC_REGIONS, fmt)
    copies = F.count(F.lit(1)).over(Window.partitionBy("noc"))
    checks = {"bad_code": F.col("noc").rlike(r"^[A-Z]{3}\z"), "repeated_code": copies == 1}
    checked = raw.withColumn("reasons", _failures(checks))
    return _split_write(checked, NOC_REGIONS, target)


def flag_sales_facts(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts with ``fiscal_year_ok`` and ``known_codes`` flags, one row per stored row.

    The dimension key sets are distinct before the left joins, so no fact
    is duplicated; Spark broadcasts them when their measured size allows.
    """
    kp = products.select("product_code").distinct().withColumn("_kp", F.lit(True))
    kc = customers.select("customer_code").distinct().withColumn("_kc", F.lit(True))
    joined = facts.join(kp, "product_code", "left").join(kc, "customer_code", "left")
    return joined.select(
        "date", "product_code", "customer_code", "sold_quantity", "fiscal_year",
        (F.col("fiscal_year") == fiscal_year_of("date")).alias("fiscal_year_ok"),
        (F.col("_kp").isNotNull() & F.col("_kc").isNotNull()).alias("known_codes"))


def load_sales_facts(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the monthly facts partitioned by stored fiscal year, with two quality reports.

    Writes the fact table under its own name in ``target`` (partitioned by
    ``fiscal_year``, flags kept), so that ``target`` can serve as the input
    folder of the analyses, whose fiscal-year filters then prune partitions;
    and two reports, ``target/quality/fiscal_year_mismatch`` (rows per stored
    year whose year disagrees with the date) and
    ``target/quality/missing_codes`` (codes absent from a dimension, with
    their row counts).  Returns the fact table.
    """
    flagged = flag_sales_facts(read_table(spark, folder, "fact_sales_monthly"),
                               read_table(spark, folder, "dim_product"),
                               read_table(spark, folder, "dim_customer"))
    facts_path = table_path(target, "fact_sales_monthly")
    replace_table(flagged, facts_path, "fiscal_year")
    facts = spark.read.schema(flagged.schema).parquet(facts_path)
    (facts.where(~F.col("fiscal_year_ok")).groupBy("fiscal_year")
     .agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(f"{target}/quality/fiscal_year_mismatch"))
    products = read_table(spark, folder, "dim_product").select("product_code")
    customers = read_table(spark, folder, "dim_customer").select("customer_code")
    unknown = facts.where(~F.col("known_codes"))
    missing_p = (unknown.join(products, "product_code", "left_anti")
                 .groupBy(F.lit("product_code").alias("kind"),
                          F.col("product_code").alias("code"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    missing_c = (unknown.join(customers, "customer_code", "left_anti")
                 .groupBy(F.lit("customer_code").alias("kind"),
                          F.col("customer_code").cast("string").alias("code"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    (missing_p.unionByName(missing_c)
     .write.mode("overwrite").parquet(f"{target}/quality/missing_codes"))
    return facts.select("date", "product_code", "customer_code", "sold_quantity",
                        "fiscal_year", "fiscal_year_ok", "known_codes")


def load_tables(spark: SparkSession, folder: str, target: str, names,
                partitions: dict[str, str] | None = None) -> DataFrame:
    """Copy raw tables into ``target`` with declared schemas; return (table_name, row_count).

    Nothing is de-duplicated or dropped.  ``partitions`` maps a table name
    to the column its written copy is partitioned by.  Counts are taken
    from the written copies.
    """
    parts = partitions or {}
    counts = []
    for name in names:
        rows = read_table(spark, folder, name)
        replace_table(rows, table_path(target, name), *([parts[name]] if name in parts else []))
        counts.append(spark.read.schema(rows.schema).parquet(table_path(target, name))
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def load_sales_dimensions(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the five sales lookup tables; the price list is partitioned by fiscal year."""
    return load_tables(spark, folder, target, SALES_DIMENSIONS,
                       {"fact_gross_price": "fiscal_year"})


def load_loyalty_tables(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the menu and members tables."""
    return load_tables(spark, folder, target, [n for n in LOYALTY_TABLES if n != "purchases"])
