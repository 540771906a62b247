"""Ingestion, CSV round trips and keyed merges."""

import contextlib
import io
import os
from decimal import Decimal

from support import duck_rows, normalized, scale_dir
from tablewise.plans.sales import sales_top_products
from tablewise.sources import ingest
from tablewise.sources.merge import KeyedTable
from tablewise.sources.schemas import ATHLETE_EVENTS, FACT_GROSS_PRICE, NOC_REGIONS
from tablewise.sources.tables import read_table, table_path


def test_csv_export_keeps_na_text_commas_and_quotes(spark, scratch_dir):
    # Made-up entries: a name holding a comma and doubled quotes, an 'NA' age,
    # and one invalid row (sex 'X').
    path = os.path.join(scratch_dir, "entries.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,"
                  "event,medal\n")
        out.write('1,"Smith, ""Ace"" (Jr.)",M,NA,180,75.5,T,ABC,1996 Summer,1996,Summer,'
                  'C,Hockey,E,Gold\n')
        out.write("2,Jones,X,30,NA,NA,T,ABC,1996 Summer,1996,Summer,C,Hockey,E,NA\n")
    target = os.path.join(scratch_dir, "loaded")
    report = dict(ingest.load_athlete_events(spark, path, target, fmt="csv").collect())
    assert report == {"valid": 1, "invalid": 1}
    valid = ingest.valid_rows(spark, target, ATHLETE_EVENTS).collect()
    assert valid[0].name == 'Smith, "Ace" (Jr.)' and valid[0].age == "NA"
    bad = spark.read.parquet(target).where("status = 'invalid'").collect()
    assert bad[0].reason == "bad_sex"


def test_parquet_round_trip_through_csv(spark, scratch_dir):
    entries = read_table(spark, scale_dir("odd"), "athlete_events")
    path = os.path.join(scratch_dir, "export")
    (entries.write.mode("overwrite").option("header", True).option("escape", '"')
     .csv(path))
    back = ingest.read_export(spark, path, ATHLETE_EVENTS, fmt="csv")
    assert normalized(tuple(r) for r in back.collect()) == normalized(
        tuple(r) for r in entries.collect())


def test_noc_lookup_quarantines_repeated_and_malformed_codes(spark, scratch_dir):
    # Made-up lookup rows: one repeated code, one lower-case code.
    rows = [("ABC", "A", None), ("ABC", "B", None), ("abc", "C", None), ("XYZ", None, None)]
    source = os.path.join(scratch_dir, "lookup")
    spark.createDataFrame(rows, "noc string, region string, notes string").write.parquet(source)
    target = os.path.join(scratch_dir, "loaded")
    ingest.load_noc_regions(spark, source, target)
    valid = [tuple(r) for r in spark.read.parquet(target).where("status = 'valid'")
             .select("noc", "region").collect()]
    assert valid == [("XYZ", None)]


def test_sales_facts_flags_match_reference(spark, scratch_dir):
    folder = scale_dir("odd")
    got = ingest.load_sales_facts(spark, folder, scratch_dir)
    sql = open(os.path.join(os.path.dirname(ingest.__file__), "sales_facts_flagged.sql")).read()
    _, expected = duck_rows(folder, sql)
    assert normalized(tuple(r) for r in got.collect()) == normalized(expected)
    assert os.path.isdir(os.path.join(table_path(scratch_dir, "fact_sales_monthly"),
                                      "fiscal_year=2021"))


def test_merge_inserts_updates_and_is_idempotent(spark, scratch_dir):
    table = KeyedTable(spark, os.path.join(scratch_dir, "prices"), FACT_GROSS_PRICE,
                       ["product_code", "fiscal_year"])
    first = spark.createDataFrame(
        [("P1", 2020, Decimal("1.0000")), ("P1", 2020, Decimal("1.0000")),
         ("P2", 2020, Decimal("2.0000"))], FACT_GROSS_PRICE)
    assert table.merge(first) == 0
    update = spark.createDataFrame(
        [("P2", 2020, Decimal("2.5000")), ("P3", 2021, Decimal("3.0000"))], FACT_GROSS_PRICE)
    table.merge(update)
    after = sorted(tuple(r) for r in table.read().collect())
    assert after == [("P1", 2020, Decimal("1.0000")), ("P2", 2020, Decimal("2.5000")),
                     ("P3", 2021, Decimal("3.0000"))]
    table.merge(update)
    assert sorted(tuple(r) for r in table.read().collect()) == after
    # A version folder without a log row (a merge that died) is not visible.
    latest = table.latest_version()
    first.write.parquet(os.path.join(scratch_dir, "prices", f"version={latest + 1}"))
    assert table.latest_version() == latest
    assert sorted(tuple(r) for r in table.read().collect()) == after
    assert table.merge(update) == latest + 1
    assert sorted(tuple(r) for r in table.read().collect()) == after


def test_loaded_price_table_is_partitioned_and_complete(spark, scratch_dir):
    folder = scale_dir("odd")
    counts = dict(ingest.load_sales_dimensions(spark, folder, scratch_dir).collect())
    assert counts["fact_gross_price"] == read_table(spark, folder, "fact_gross_price").count()
    partitions = os.listdir(table_path(scratch_dir, "fact_gross_price"))
    assert any(p.startswith("fiscal_year=") for p in partitions)
    assert set(counts) == set(ingest.SALES_DIMENSIONS)


def test_loaded_folder_feeds_the_analyses_with_partition_pruning(spark, scratch_dir):
    folder = scale_dir("odd")
    ingest.load_sales_facts(spark, folder, scratch_dir)
    ingest.load_sales_dimensions(spark, folder, scratch_dir)
    from_loaded = sales_top_products(spark, scratch_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        from_loaded.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(fiscal_year" in out.getvalue()
    assert normalized(tuple(r) for r in from_loaded.collect()) == normalized(
        tuple(r) for r in sales_top_products(spark, folder).collect())


def test_reload_replaces_the_table(spark, scratch_dir):
    # Made-up lookup exports: the first holds a bad row, the corrected one none, the last no row.
    # A code that ends in a line break is not three letters.
    target = os.path.join(scratch_dir, "loaded")
    for number, (rows, report) in enumerate((
            ([("ABC", "A", None), ("XYZ\n", "B", None)], {"valid": 1, "invalid": 1}),
            ([("ABC", "A", None), ("XYZ", "B", None)], {"valid": 2}), ([], {}))):
        source = os.path.join(scratch_dir, f"export-{number}")
        spark.createDataFrame(rows, "noc string, region string, notes string").write.parquet(source)
        assert dict(ingest.load_noc_regions(spark, source, target).collect()) == report
        assert ingest.valid_rows(spark, target, NOC_REGIONS).count() == report.get("valid", 0)


def test_facts_of_a_year_that_left_the_source_are_gone(spark, scratch_dir):
    source, target = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "loaded")
    for name in ("dim_product", "dim_customer"):
        read_table(spark, scale_dir("odd"), name).write.parquet(table_path(source, name))
    facts = read_table(spark, scale_dir("odd"), "fact_sales_monthly")
    for kept in (facts, facts.where("fiscal_year <> 2021")):
        kept.write.mode("overwrite").parquet(table_path(source, "fact_sales_monthly"))
        assert ingest.load_sales_facts(spark, source, target).count() == kept.count()
