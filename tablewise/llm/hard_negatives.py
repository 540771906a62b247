"""Hard negatives for contrastive training, found with pruned inner-product search.

A hard negative has another label than its anchor, yet scores nearly as high as one of
the anchor's positives.  All vectors lie in buckets of similar length.  A bucket keeps,
for every coordinate, the order of its directions by that coordinate.  A score that
has to be reached bounds the angle between anchor and vector, and so the values that
the vector's coordinates can take.  Where the anchor is largest, these ranges are
looked up in the sorted lists; only vectors inside all of them are computed exactly.
Scores found on the way raise the bound, and buckets too short for it are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOCUS = 4                   # coordinates of an anchor that are looked up
VECTORS_PER_BUCKET = 4096
BUCKETS_PER_TASK = 16
ANCHORS_PER_BLOCK = 128
MOST_TASKS = 20_000
LIMIT = 1 << 56             # larger scores count as this, so a hundred times a score fits 64 bits


def whole_vectors(lists: pa.Array, size: int, scale: float) -> np.ndarray:
    """Rows of ``floor(scale * x)``, filled up with zeros to ``size`` components."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), size))
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


def scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; doubles hold them exactly up to 2**53."""
    return np.clip(rows @ anchor, -LIMIT, LIMIT).astype(np.int64)


class Bucket:
    """Vectors of similar length, with the order of their directions by every coordinate."""

    def __init__(self, vectors: np.ndarray, order: np.ndarray | None = None):
        self.vectors = vectors
        length = np.linalg.norm(vectors, axis=1)
        self.shortest, self.longest = length.min(), length.max()
        self.directions = vectors / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0).T.astype(np.int32) if order is None else order

    def reaching(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Rows that may score ``least`` or more, with none left out that does."""
        # A negative score is reached most easily by short vectors.
        reach = length * (self.longest if least >= 0 else self.shortest)
        if least > reach * (1 + 1e-9):
            return slice(0, 0)
        if least <= -reach:
            return slice(None)
        angle = np.arccos(min(least / reach, 1.0))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        lows = np.cos(np.minimum(own + angle, np.pi)) - 1e-7
        highs = np.cos(np.maximum(own - angle, 0)) + 1e-7
        hits = np.zeros(len(self.vectors), np.int8)
        for f, low, high in zip(focus, lows, highs):
            order = self.order[f]
            first, end = np.searchsorted(self.directions[:, f], [low, high], sorter=order)
            hits[order[first:end]] += 1
        return np.flatnonzero(hits == len(focus))


class Best:
    """The first ``k`` rows of each window of scores: higher scores first, then smaller ids."""

    def __init__(self, windows: list[tuple[int, int]], k: int):
        self.windows, self.k = windows, k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]

    def least(self) -> int:
        """The lowest score that could still enter a window."""
        return min((max(low, int(found[-1])) if len(found) == self.k else low
                    for (low, _), (found, _) in zip(self.windows, self.found)), default=LIMIT + 1)

    def add(self, new: np.ndarray, ids: np.ndarray) -> None:
        for at, ((low, high), (old, known)) in enumerate(zip(self.windows, self.found)):
            fits = (new >= low) & (new <= high)
            if fits.any():
                all_scores, all_ids = np.append(old, new[fits]), np.append(known, ids[fits])
                first = np.lexsort((all_ids, -all_scores))[:self.k]
                self.found[at] = all_scores[first], all_ids[first]


def _buckets(vectors: DataFrame, folder: str, size: int, scale: float) -> DataFrame:
    """Write all vectors in buckets, longest first within each task."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), VECTORS_PER_BUCKET):
                batch = whole.slice(start, VECTORS_PER_BUCKET)
                bucket = Bucket(whole_vectors(batch.column(2), size, scale))
                ends = pa.array([0, len(batch)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, batch.column(0)), pa.ListArray.from_arrays(ends, batch.column(1)),
                     pa.array([bucket.vectors.tobytes()]), pa.array([bucket.order.tobytes()])],
                    ["ids", "labels", "vectors", "orders"])

    length = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.floor(x * scale).cast("double"), 2))
    tasks = vectors.count() // (VECTORS_PER_BUCKET * BUCKETS_PER_TASK) + 1
    kinds = dict(vectors.dtypes)
    (vectors.withColumn("length", length).repartitionByRange(tasks, F.desc("length"), "id")
     .sortWithinPartitions(F.desc("length"), "id").select("id", "label", "vector")
     .mapInArrow(build, f"ids array<bigint>, labels array<{kinds['label']}>, vectors binary, orders binary")
     .write.parquet(folder))
    return vectors.sparkSession.read.parquet(folder)


def _search(anchors: DataFrame, buckets: DataFrame, size: int, scale: float, same_label: bool,
            k: int) -> DataFrame:
    """For each anchor and each of its windows the best ``k`` rows with its label, or with others.

    The anchors meet all vectors in blocks: a task holds one block and one bucket, and
    goes through its buckets from long to short vectors.
    """
    count = anchors.count() // ANCHORS_PER_BLOCK + 1
    blocks = (anchors.groupBy(F.pmod(F.xxhash64("number"), F.lit(count)).alias("block"))
              .agg(F.collect_list(F.struct("number", "id", "label", "vector", "windows")).alias("anchors"))
              .repartition(min(count, MOST_TASKS)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best, numbers = None, [], []

        def results() -> pa.RecordBatch:
            rows = [(number, low, high, int(score), int(id_)) for number, own in zip(numbers, best)
                    for (low, high), found in zip(own.windows, own.found) for score, id_ in zip(*found)]
            columns = zip(*rows) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                              ["number", "low", "high", "score", "found"])

        for batch in batches:
            for row in range(len(batch)):
                block = batch.column(0)[row].as_py()
                if block != current:
                    if current is not None:
                        yield results()
                    current = block
                    group = batch.column(1)[row].values
                    numbers = group.field("number").to_pylist()
                    own_ids = group.field("id").to_numpy()
                    own_labels = group.field("label").to_pylist()
                    own = whole_vectors(group.field("vector"), size, scale)
                    lengths = np.linalg.norm(own, axis=1)
                    best = [Best([(w["low"], w["high"]) for w in windows], k)
                            for windows in group.field("windows").to_pylist()]
                ids = batch.column(2)[row].values.to_numpy()
                labels = batch.column(3)[row].values.to_numpy(zero_copy_only=False)
                vectors = np.frombuffer(batch.column(4)[row].as_buffer()).reshape(-1, size)
                bucket = Bucket(vectors, np.frombuffer(batch.column(5)[row].as_buffer(), np.int32).reshape(size, -1))
                for i, known in enumerate(best):
                    rows = bucket.reaching(own[i], lengths[i], known.least())
                    fits = ((labels[rows] == own_labels[i]) == same_label) & (ids[rows] != own_ids[i])
                    known.add(scores(vectors[rows][fits], own[i]), ids[rows][fits])
        if current is not None:
            yield results()

    # Blocks against buckets, not rows against rows; the hint keeps Spark from sending
    # either side to every task.
    pairs = blocks.crossJoin(buckets.hint("shuffle_replicate_nl"))
    found = pairs.mapInArrow(find, "number bigint, low bigint, high bigint, score bigint, found bigint")
    order = Window.partitionBy("number", "low", "high").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, folder: str, positives: int = 5, negatives: int = 3,
         least_percent: int = 50, most_percent: int = 95, scale: float = 256.0, id_col: str = "vec_id",
         vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Scores are inner products of the components ``floor(scale * x)``.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each of them
    come the ``negatives`` best rows of other labels that score from ``least_percent``
    to ``most_percent`` percent of it.  Ties go to the smaller id, a whole number.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; pairs without such a row are absent.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part.  Shorter vectors count as filled up with zeros.  Rows that repeat an
    anchor's id are not among its others, and each anchor row has results of its own.
    All tables go below ``folder``.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("asks"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    buckets = _buckets(rows.select("id", "label", "vector"), f"{folder}/buckets", size, scale)
    (rows.where("asks").select("id", "label", "vector", F.monotonically_increasing_id().alias("number"))
     .write.parquet(f"{folder}/anchors"))
    anchors = spark.read.parquet(f"{folder}/anchors")

    every = F.array(F.struct(F.lit(-LIMIT).alias("low"), F.lit(LIMIT).alias("high")))
    (_search(anchors.withColumn("windows", every), buckets, size, scale, True, positives)
     .select("number", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
     .write.parquet(f"{folder}/positives"))
    # No score lies between half of a negative score and 95 percent of it.
    wanted = (spark.read.parquet(f"{folder}/positives").where("positive_score >= 0")
              .withColumn("low", F.expr(f"({least_percent} * positive_score + 99) div 100"))
              .withColumn("high", F.expr(f"{most_percent} * positive_score div 100")))
    windows = wanted.groupBy("number").agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    found = _search(anchors.join(windows, "number"), buckets, size, scale, False, negatives)
    return (wanted.join(found, ["number", "low", "high"]).join(anchors.select("number", "id"), "number")
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
