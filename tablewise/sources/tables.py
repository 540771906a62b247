"""Typed readers for the raw tables.

A table lives at ``<folder>/<name>.parquet`` (one file or a folder of part
files, possibly partitioned).  Reads are lazy: the scan, its column pruning
and its pushed filters are decided by Catalyst when an action runs.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewise.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` below ``folder`` with its declared schema."""
    declared = schema or SCHEMAS[name]
    return spark.read.schema(declared).parquet(table_path(folder, name))


def replace_table(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows`` as the whole new content of the table at ``path``.

    The overwrite is static whatever the session says: a partition that the new
    load lacks must not survive from an earlier one.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partitions).parquet(path))


def feed_pattern(path: str) -> str:
    """A path that a file stream source accepts for ``path``.

    A file stream source lists a folder or a glob.  A folder is used as is;
    a single file is turned into a glob that matches exactly that file (its
    last character becomes a one-character class).
    """
    stripped = path.rstrip("/")
    if os.path.isdir(stripped) or any(ch in stripped for ch in "*?["):
        return stripped
    return f"{stripped[:-1]}[{stripped[-1]}]"


class Tables:
    """Lazy access to the raw tables of one folder.

    ``Tables(spark, folder).purchases`` returns the typed purchases
    DataFrame; attributes are resolved by table name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing at that path.

    Any other failure to read is an error, so a table that is unreadable for
    the moment is never taken for a new one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
