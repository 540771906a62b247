"""Keyed tables with merge (upsert) semantics on plain Parquet.

A keyed table is a folder of immutable versions, ``<path>/version=<n>``,
plus a small commit log, ``<path>/_log``, with one row per committed
version (Spark's file listing skips folders starting with ``_``, so the log
never mixes with the rows).  A merge reads the latest committed version,
applies the incoming rows (a new key inserts, a known key is replaced),
writes the whole result as the next version and only then appends that
version to the log.  A merge that dies before its log row leaves an
uncommitted folder that the retry overwrites; merging the same rows again
produces an identical version.  Readers only see committed versions, and
finding the latest one reads the log, not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewise.sources.tables import read_if_exists


def one_row_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse incoming rows to one per key.

    Rows of one key that agree collapse to that row; when re-sent rows
    disagree the largest value (compared column by column) is kept, so the
    choice is deterministic whatever the arrival order.
    """
    values = [c for c in rows.columns if c not in keys]
    if not values:
        return rows.select(*keys).distinct()
    best = F.max(F.struct(*values)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c)
                                                         for c in values])


def merge_rows(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``current`` with ``incoming`` applied: incoming rows win on their keys."""
    updates = one_row_per_key(incoming.select(*current.columns), keys)
    kept = current.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates)


class KeyedTable:
    """A versioned Parquet table keyed by ``keys`` with declared ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def latest_version(self) -> int | None:
        """Number of the newest committed version, None for a new table."""
        log = read_if_exists(self.spark, f"{self.path}/_log")
        return None if log is None else log.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (default: the latest); empty for a new table."""
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={v}")

    def merge(self, incoming: DataFrame) -> int:
        """Apply ``incoming`` as the next version and return its number."""
        v = self.latest_version()
        merged = merge_rows(self.read(v), incoming, self.keys)
        target = 0 if v is None else v + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/version={target}")
        (self.spark.range(1).select(F.lit(target).alias("version"))
         .write.mode("append").parquet(f"{self.path}/_log"))
        return target
