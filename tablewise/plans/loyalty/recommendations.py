"""Item recommendations by collaborative filtering.

The model is linear: how much a customer is taken to like an item is a weighted sum over
the items that they bought.  The weights solve a ridge regression of each item on all
others, so an item's own popularity and indirect ties do not count twice.  They follow
from how many customers bought each pair of items, a table of the menu's size, however many
customers there are.  Counting pairs and scoring customers run as matrix
products inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.plans.loyalty.analyses import with_items
from tablewise.session import shared_dir

CELLS_AT_ONCE = 1 << 22     # of the customer-by-item matrix in one task


def _baskets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with a matrix that marks what each customer bought."""
    step = max(1, CELLS_AT_ONCE // size)
    for whole in batches:
        for start in range(0, len(whole), step):
            batch = whole.slice(start, step)
            items = batch.column("items")
            bought = np.zeros((len(batch), size))
            rows = np.repeat(np.arange(len(batch)), items.value_lengths().to_numpy())
            bought[rows, items.flatten().to_numpy()] = 1
            yield batch, bought


def buyers_in_common(customers: DataFrame, size: int) -> DataFrame:
    """How many customers bought both ``a`` and ``b``, for the pairs of items that any did."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, bought in _baskets(batches, size):
            total += bought.T @ bought
        yield _cells(total, "n")

    return (customers.select("items").mapInArrow(count, "a bigint, b bigint, n double")
            .groupBy("a", "b").agg(F.sum("n").alias("n")))


def _cells(matrix: np.ndarray, name: str) -> pa.RecordBatch:
    """The cells of a matrix that are not zero, as rows."""
    a, b = np.nonzero(matrix)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(matrix[a, b])], ["a", "b", name])


def _matrix(batches: list[pa.RecordBatch], size: int) -> np.ndarray:
    out = np.zeros((size, size))
    for batch in batches:
        out[batch.column(0).to_numpy(), batch.column(1).to_numpy()] = batch.column(2).to_numpy()
    return out


def item_weights(common: np.ndarray, ridge: float) -> np.ndarray:
    """Weight of each bought item (row) for liking another (column); none for itself."""
    penalty = ridge * max(float(np.diag(common).mean()), 1.0)
    inverse = np.linalg.inv(common + penalty * np.eye(len(common)))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return weights


def item_recommendations(purchases: DataFrame, menu: DataFrame, k: int = 5, ridge: float = 0.1) -> DataFrame:
    """Up to ``k`` menu names for each customer that they never bought, best first.

    Items are names, so ids that share one are one item.  Returns ``customer_id``,
    ``rank``, ``product_name`` and ``score``; equal scores are ranked by name.  Customers
    who bought the whole menu get no row.  The menu is a small table: its names and the weights
    between them are held in memory.
    """
    names = sorted(row[0] for row in menu.select("product_name").distinct().collect())
    if not names:
        return purchases.sparkSession.createDataFrame(
            [], "customer_id string, rank int, product_name string, score double")
    shared_dir(purchases.sparkSession)
    numbers = F.create_map(*[F.lit(x) for pair in zip(names, range(len(names))) for x in pair])
    numbered = menu.withColumn("product_name", numbers[F.col("product_name")])
    # Read twice; at most one row per customer, with each item once.
    customers = (with_items(purchases, numbered).groupBy("customer_id")
                 .agg(F.collect_set("product_name").alias("items")).checkpoint())

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _cells(item_weights(_matrix(list(batches), len(names)), ridge), "weight")

    # One task solves the whole regression, as its table has the size of the menu.
    solved = (buyers_in_common(customers, len(names)).coalesce(1)
              .mapInArrow(solve, "a bigint, b bigint, weight double").toArrow())
    weights = _matrix(solved.to_batches(), len(names))
    listed = pa.array(names)

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bought in _baskets(batches, len(names)):
            # Rounded, so that scores do not hang on the order of a sum.
            scores = np.where(bought > 0, -np.inf, np.round(bought @ weights, 6))
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(scores, best, axis=1)
            row, rank = np.nonzero(found > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch.column("customer_id").take(pa.array(row)), pa.array(rank + 1, pa.int32()),
                 listed.take(pa.array(best[row, rank])), pa.array(found[row, rank] + 0.0)],
                ["customer_id", "rank", "product_name", "score"])

    return customers.mapInArrow(recommend, "customer_id string, rank int, product_name string, score double")
