"""The command line lists every runnable analysis and runs one by name."""

from tablewise.__main__ import runnable


def test_every_analysis_is_runnable_by_name():
    names = runnable()
    assert "sales_top_products" in names and "stream_medal_table" in names
    assert "sales_report" not in names
    assert all(n.startswith(("sales_", "games_", "loyalty_", "ingest_", "upsert_", "stream_",
                             "dedupe_", "restaurant_")) for n in names)
