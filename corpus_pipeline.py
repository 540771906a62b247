"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``, where
``docs`` is what its predecessor kept and ``folder`` holds the labels, and returns
a table with the columns of ``documents``, the last one the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import minhash_dedup, packing, quality_rules, secret_scan, toxicity
from tablewise.llm.queries import tokenizer_file, trusted_documents
from tablewise.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = (toxicity.score(docs, labels, run_folder(spark, "toxicity"))
             .where("predicted = 1").select("doc_id"))
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.judge(docs.select("doc_id", "text"), trusted_documents(spark, folder))
    # Written first, so that Spark knows how few they are and leaves the texts in place.
    target = run_folder(spark, "low-quality")
    judged.where("not quality.kept").select("doc_id").write.parquet(target)
    return docs.join(spark.read.parquet(target), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    classes = minhash_dedup.near_duplicates(docs, run_folder(spark, "minhash-dedup"))
    return docs.join(classes.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = secret_scan.scan(docs, run_folder(spark, "secret-ledger"))
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(pieces, run_folder(spark, "packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one reads it."""
    target = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
