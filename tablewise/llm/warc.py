"""Deduplicated web archives: equal payloads are stored once, the others revisit them.

The headers of all records are grouped by payload digest; of each group one
record keeps its payload as a response, and the others become revisit records
that refer to it.  Archives are written as gzipped WARC 1.1 by Spark's own
writer, so they reach any file system that Spark does.  Reading them back gives
every revisit the payload digest and size of the response that it refers to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import run_folder

LINE = "\r\n"
BLANK = LINE * 2
HTTP_HEAD = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{BLANK}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("key string, record_type string, uri string, refers_to string, payload binary")


def originals(pages: DataFrame, key: str, payload: str, smallest: int) -> DataFrame:
    """Each row with ``digest``, ``size`` and ``original``, the key that holds its payload.

    The original of a payload of at least ``smallest`` bytes is the largest key
    among its copies; shorter payloads are each their own.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    marked = pages.select(F.col(key).alias("key"), "uri", body.alias("body"),
                          F.sha1(body).alias("digest"),
                          F.octet_length(body).cast("long").alias("size"))
    copied = (marked.where(F.col("size") >= smallest).groupBy("digest")
              .agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Written first, so that Spark can split the copies of a payload that very many pages share.
    spark = pages.sparkSession
    target = run_folder(spark, "copied-payloads")
    copied.write.parquet(target)
    # Digests of short payloads can't be among these: equal digests have equal sizes.
    return (marked.join(spark.read.schema(copied.schema).parquet(target), "digest", "left")
            .withColumn("original", F.coalesce("original", "key")))


def _record_id(key: Column) -> Column:
    digest = F.md5(key.cast("string"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url",
                   payload: str = "html", smallest: int = 1000,
                   records_per_file: int = 5_000) -> None:
    """Write one record per page to gzipped WARC files in the new folder ``folder``.

    Headers are made anew: record ids follow from the keys and the date is that
    of the run, in UTC.  A null payload is an empty one, and a null address an empty
    field; control characters and spaces in addresses become ``%20``.
    ``records_per_file`` keeps archives small enough to be read by one task each.
    """
    source = pages.select(key, payload, F.regexp_replace(
        F.coalesce(F.col(uri), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("uri"))
    rows = originals(source, key, payload, smallest)
    revisit = F.col("key") != F.col("original")
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("body")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("key")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                   "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("original"))),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http;msgtype=response"),
        # Fields beyond the standard carry the keys, which readers may ignore.
        "X-Key": F.col("key").cast("string"),
        "X-Refers-To-Key": F.when(revisit, F.col("original").cast("string")),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    record = F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(BLANK), block)
    (rows.select(record.alias("value")).write.option("lineSep", BLANK)
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder))


def _inflated(content: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked bytes of one or more gzip members."""
    while content:
        member = zlib.decompressobj(31)
        while not member.eof:
            data = member.decompress(content, step)
            content = member.unconsumed_tail
            if not data and not content and not member.eof:
                raise ValueError("the archive ends within a record")
            yield data
        content = member.unused_data


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of a gzipped archive."""
    waiting = bytearray()
    parts = _inflated(content)

    def fill(enough) -> bool:
        while not enough():
            part = next(parts, None)
            if part is None:
                return False
            waiting.extend(part)
        return True

    blank = BLANK.encode()
    while fill(lambda: blank in waiting):
        head, _, _ = bytes(waiting).partition(blank) if len(waiting) < 4096 else \
            (bytes(waiting[:waiting.index(blank)]), None, None)
        fields = dict(line.split(": ", 1) for line in head.decode().split(LINE)[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        start = len(head) + len(blank)
        end = start + int(fields["content-length"])
        if not fill(lambda: len(waiting) >= end + len(blank)):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(waiting[start:end])
        del waiting[:end + len(blank)]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``key``, ``record_type``, ``uri``, ``refers_to``, ``payload``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "record_type", "uri", "refers_to", "payload"]
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in records(content.as_py()):
                    payload = block.partition(BLANK.encode())[2]
                    rows.append((fields.get("x-key"), fields["warc-type"],
                                 fields.get("warc-target-uri"), fields.get("x-refers-to-key"),
                                 payload))
                    held += len(payload)
                    if held > 1 << 24:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    files = spark.read.format("binaryFile").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_FIELDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind)
                                       for column, kind in zip(zip(*rows), kinds)], names)


def resolved(archive: DataFrame) -> DataFrame:
    """Each record's ``payload_bytes`` and ``payload_digest``, revisits with those referred to."""
    own = archive.select("key", "record_type", "uri", "refers_to",
                         F.octet_length("payload").cast("long").alias("payload_bytes"),
                         F.sha1("payload").alias("payload_digest"))
    responses = own.where("record_type = 'response'")
    full = (responses.groupBy(F.col("key").alias("refers_to"))
            .agg(F.max("payload_bytes").alias("payload_bytes"),
                 F.max("payload_digest").alias("payload_digest")))
    revisits = own.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    return responses.unionByName(revisits.join(full, "refers_to", "left"))
