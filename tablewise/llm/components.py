"""Connected components of a link table, as rounds of joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) of every id that has a smaller one in its component.

    ``links`` holds pairs (a, b) in any order; nulls and a = b are ignored.  The
    component is its smallest id, which itself gets no row.  Every round points
    each id at the smallest id among its neighbours, once over the larger and
    once over the smaller ones, so the number of rounds grows with the logarithm
    of the size.  Each round's table is written below ``folder``, which all
    executors reach, so a lost executor repeats one round at most.  Links take little
    room in files but much in memory, so their joins shuffle and never broadcast them.
    """
    spark = links.sparkSession
    high = F.greatest("a", "b").alias("id")
    edges = links.where("a <> b").select(high, F.least("a", "b").alias("to")).distinct()
    for number in range(1_000):
        path = f"{folder}/round-{number}"
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        if _settled(edges):
            break
        edges = _toward_smaller(_toward_smallest(edges))
    return edges.withColumnRenamed("to", "component")


def _settled(edges: DataFrame) -> bool:
    """Whether every id points at one other, which itself points nowhere."""
    ends = (edges.select("id", F.lit(1).alias("out"))
            .unionByName(edges.select(F.col("to").alias("id"), F.lit(0).alias("out"))))
    return (ends.groupBy("id").agg(F.sum("out").alias("outs"), F.count("*").alias("ends"))
            .where("outs > 1 or (outs = 1 and ends > 1)").isEmpty())


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id with the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
    least = both.groupBy("id").agg(F.least(F.min("to"), "id").alias("least"))
    return (both.where("to > id").join(least.hint("merge"), "id")
            .select(F.col("to").alias("id"), F.col("least").alias("to")).distinct())


def _toward_smaller(edges: DataFrame) -> DataFrame:
    """Link an id and all its smaller neighbours with the smallest of them."""
    least = edges.groupBy("id").agg(F.min("to").alias("least"))
    moved = (edges.join(least.hint("merge"), "id").where("to <> least")
             .select(F.col("to").alias("id"), F.col("least").alias("to")))
    return least.select("id", F.col("least").alias("to")).unionByName(moved).distinct()
