"""Long and awkward texts: each finishes in seconds, with the right result.  All content is made up."""

import time

import pytest
from pyspark.sql import functions as F

from tablewise.llm import html_extract, packing, secret_scan, toxicity


@pytest.fixture(autouse=True)
def within_seconds(spark):
    spark.range(1).count()
    start = time.monotonic()
    yield
    assert time.monotonic() - start < 30


def page_text(html):
    return html_extract.text_at(html_extract.text_parts(html), None)


def test_word_of_a_million_letters():
    reader = toxicity.FeatureReader(["idiot"], ["you"])
    row = dict(zip(toxicity.FEATURES, reader.read("a" * 1_000_000 + " you id!ot! i d i o t")))
    assert row["disguised"] == 2 and row["hits"] == 0


def test_labels_column_in_the_documents(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "you idiot" if i % 2 else "fine day", "x") for i in range(40)],
                                 "doc_id long, text string, label string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert toxicity.score(docs, labels, scratch_dir + "/t").count() == 40


def test_text_with_very_many_secrets(spark, scratch_dir):
    text = "é " + " ".join(f"{i:024x}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secret_scan.scan(docs, scratch_dir + "/ledger").select("secrets").first()[0]
    assert [(s.start, s.end) for s in spans] == [(2 + 25 * i, 26 + 25 * i) for i in range(100_000)]


@pytest.mark.parametrize("html,text", [
    ('<p class="a"">One</p><p>two "three" four</p>', 'One two "three" four'),
    ('<a href="x>One</a> two <b class="y">three</b>', "One two three"),
    ('<p title="a > b">One</p><p title=\'<b>\'>two</p>', "One two"),
    ('<p class="a"">One</p> two <p class="b"">three</p>', "One two three"),
    ("<p x='>One</p>", "One"),
    ("a < b and <i", "a < b and <i"),
])
def test_stray_quotes_lose_no_text(html, text):
    assert page_text(html) == text


def test_cells_without_end_tags():
    cells = "".join(f"<tr><td>{i}<td class=x>b" for i in range(10_000))
    assert page_text(f"<table>{cells}</table><p>end") == " ".join(f"{i} b" for i in range(10_000)) + " end"
    nested = "<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>"
    assert page_text(nested) == "a b c d e"
    assert page_text("<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul>") == "a b c d e"


def test_packing_keeps_a_column_named_like_its_own(spark, scratch_dir):
    items = spark.createDataFrame([(1, 500, "a"), (2, 600, "b")], "doc_id long, length long, full string")
    packed = packing.pack(items, scratch_dir + "/p")
    assert {(row.doc_id, row.full) for row in packed.collect()} == {(1, "a"), (2, "b")}
