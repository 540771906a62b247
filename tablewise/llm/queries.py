"""The corpus operators applied to whole tables, each with its result as a table.

Every function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables ``documents``, ``labels``, ``embeddings`` and ``pages``.  Tokenizer files
are read on the driver from ``tokenizers``, by default the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import (byte_bpe, collocations, embedding_dedup, html_extract, minhash_dedup,
                           packing, quality_rules, secret_scan, token_shards, toxicity, url_filter, warc)
from tablewise.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks).select("doc_id", "ids"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of at least 0.93."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"),
                                           run_folder(spark, "embedding-dedup"), threshold=0.93)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"),
                                 trusted_documents(spark, folder))
    return judged.select("doc_id", "quality.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated toxicity of every document, learned without a fixed fifth of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scores = toxicity.score(_table(spark, folder, "documents"),
                            _table(spark, folder, "labels").where(~held_out),
                            run_folder(spark, "toxicity"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"),
                             run_folder(spark, "secret-ledger"))
    kinds = [rule.kind for rule in secret_scan.RULES]

    def count(kind: str):
        number = kinds.index(kind)
        return F.size(F.filter("secrets", lambda s: s["rule"] == number)).cast("long")

    base = F.filter("secrets", lambda s: s["rule"] < 3)
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    return packing.pack(pieces, run_folder(spark, "packing"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    found = html_extract.extract(_table(spark, folder, "pages").select("page_id", "url", "html"),
                                 run_folder(spark, "html-extract"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, policy rule and verdict of every page's URL."""
    return (url_filter.judge(_table(spark, folder, "pages").select("page_id", "url"))
            .select("page_id", "host", "path", "rule", "verdict"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"),
                                         run_folder(spark, "minhash-dedup"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from the deduplicated archives written for it."""
    archive = run_folder(spark, "warc")
    pages = _table(spark, folder, "pages")
    warc.write_archives(pages, archive)
    kind = dict(pages.dtypes)["page_id"]
    return (warc.resolved(warc.read_archives(spark, archive))
            .select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                    "record_type", F.col("refers_to").cast(kind).alias("refers_to")))


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files written for them."""
    target = run_folder(spark, "token-shards")
    token_shards.write_shards(_table(spark, folder, "documents"),
                              tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), target)
    return token_shards.read_documents(spark, target).select(
        F.col("document").alias("doc_id"), "start", F.col("length").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of every language in all documents."""
    return collocations.mine(_table(spark, folder, "documents"), run_folder(spark, "collocations"))
