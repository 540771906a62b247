"""Ingestion and merge jobs, runnable against a folder of raw tables.

Each ``ingest_*`` or ``upsert_*`` function runs one job over the raw
tables in ``folder``, writes below a fresh run folder inside the shared
folder named by ``spark.checkpoint.dir`` and returns the job's result read
back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.session import run_folder
from tablewise.sources import ingest
from tablewise.sources.merge import KeyedTable
from tablewise.sources.schemas import (ATHLETE_EVENTS, FACT_GROSS_PRICE,
                                       FACT_PRE_INVOICE_DEDUCTIONS, NOC_REGIONS)
from tablewise.sources.tables import read_table, table_path


def ingest_athlete_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the games entries; returns the valid entries as written."""
    target = run_folder(spark, "athlete_events")
    ingest.load_athlete_events(spark, table_path(folder, "athlete_events"), target)
    return ingest.valid_rows(spark, target, ATHLETE_EVENTS)


def ingest_noc_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the committee-code lookup; returns the valid rows as written."""
    target = run_folder(spark, "noc_regions")
    ingest.load_noc_regions(spark, table_path(folder, "noc_regions"), target)
    return ingest.valid_rows(spark, target, NOC_REGIONS)


def ingest_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Load the monthly facts with quality flags; returns the written fact table."""
    return ingest.load_sales_facts(spark, folder, run_folder(spark, "fact_sales_monthly"))


def ingest_sales_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales lookup tables; returns their written row counts."""
    return ingest.load_sales_dimensions(spark, folder, run_folder(spark, "sales_dimensions"))


def ingest_loyalty_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load menu and members; returns their written row counts."""
    return ingest.load_loyalty_tables(spark, folder, run_folder(spark, "loyalty_tables"))


def upsert_gross_price(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the price rows into a new keyed price table; returns its latest version."""
    table = KeyedTable(spark, run_folder(spark, "gross_price"), FACT_GROSS_PRICE,
                       ["product_code", "fiscal_year"])
    table.merge(read_table(spark, folder, "fact_gross_price"))
    return table.read()


def upsert_pre_invoice_deductions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deduction rows into a new keyed table; returns its latest version."""
    table = KeyedTable(spark, run_folder(spark, "pre_invoice_deductions"),
                       FACT_PRE_INVOICE_DEDUCTIONS, ["customer_code", "fiscal_year"])
    table.merge(read_table(spark, folder, "fact_pre_invoice_deductions"))
    return table.read()
