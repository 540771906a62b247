"""Near-duplicate embeddings by randomised binary codes.

Every vector is turned by one random rotation and reduced to the signs of its
coordinates, one bit each, with a stored correction factor: the inner product of
the sign vector with the vector itself.  Together with the other vector's
rotated coordinates, rounded to four bits, that gives an unbiased estimate of
their cosine from a few population counts.  Pairs whose confidence bound stays
below the threshold are settled by the estimate; all others are computed anew
from the full vectors.

Pairs meet through sign bands of further rotations: two vectors are compared if
they agree in all bits of at least one band.  The number of bands follows from
the threshold and the accepted chance of missing a pair that lies right on it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.components import connected

PLANES = 4          # bits that a rotated coordinate is rounded to
DEVIATIONS = 6.0    # width of the confidence bound
LEADING = 8         # bands compared singly before all others


def band_count(threshold: float, bits: int, miss: float) -> int:
    """Bands needed so that a pair at the threshold shares none with chance ``miss``."""
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(miss) / math.log1p(-agree))


def rotations(size: int, count: int, seed: int) -> np.ndarray:
    """``count`` random orthogonal matrices, one below the other."""
    random = np.random.default_rng(seed)
    return np.concatenate([np.linalg.qr(random.standard_normal((size, size)))[0]
                           for _ in range(count)])


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<i8")


def encode_vectors(vectors: np.ndarray, turned: np.ndarray, bands: int, bits: int) -> dict:
    """Codes, correction factors, rounded coordinates and band keys of unit vectors."""
    size = vectors.shape[1]
    spun = vectors @ turned.T
    own, extra = spun[:, :size], spun[:, size:size + bands * bits]
    low = own.min(axis=1)
    step = np.maximum((own.max(axis=1) - low) / (2 ** PLANES - 1), 1e-12)
    level = np.rint((own - low[:, None]) / step[:, None]).astype(np.int64)
    keys = (extra > 0).reshape(len(vectors), bands, bits) @ (1 << np.arange(bits))
    return {
        "code": _packed(own > 0),
        "factor": np.abs(own).sum(axis=1) / math.sqrt(size),
        "planes": np.concatenate([_packed(level >> p & 1) for p in range(PLANES)], axis=1),
        "low": low, "step": step,
        "total": low * size + step * level.sum(axis=1),
        "bands": keys.astype(np.int32),
    }


def _estimate(size: int, words: int) -> Column:
    """Estimated cosine of row a's rounded coordinates with row b's code."""
    def ones(word: Column) -> Column:
        return F.bit_count(word).cast("double")

    code = [F.col("b.code")[w] for w in range(words)]
    inside = sum((ones(F.col("a.planes")[p * words + w].bitwiseAND(code[w])) * float(2 ** p)
                  for p in range(PLANES) for w in range(words)), F.lit(0.0))
    set_bits = sum((ones(word) for word in code), F.lit(0.0))
    signed = 2 * (F.col("a.low") * set_bits + F.col("a.step") * inside) - F.col("a.total")
    return signed / math.sqrt(size) / F.col("b.factor")


def _margin(size: int, threshold: float) -> Column:
    """How far an estimate may fall below the cosine of a pair at the threshold."""
    factor = F.col("b.factor")
    code = F.sqrt((1 - threshold ** 2) * F.greatest(1 - factor * factor, F.lit(0.0))
                  / max(size - 1, 1))
    return DEVIATIONS * (code + F.col("a.step") / math.sqrt(12)) / factor


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda p, q: p.cast("double") * q.cast("double")),
                       F.lit(0.0), lambda total, value: total + F.coalesce(value, F.lit(0.0)))


def _first_shared(bands: int) -> Column:
    """Whether the band in which rows a and b meet is the first that they share.

    Near copies share many bands, mostly one of the first few, which are compared
    singly because that takes much less time than comparing whole arrays.
    """
    new = F.lit(True)
    for band in range(min(bands, LEADING)):
        new = new & ((F.col("a.band") <= band) | (F.col("a.bands")[band] != F.col("b.bands")[band]))
    return new & F.expr("array_position(zip_with(a.bands, b.bands, (x, y) -> x = y), true) = a.band + 1")


def candidates(coded: DataFrame, size: int, bands: int, threshold: float) -> DataFrame:
    """Pairs (a, b) that share a band and whose estimated cosine may reach ``threshold``.

    Every vector has a row for each band, far more than the size of the table's files
    suggests, so the codes are always shuffled and never sent through the driver.
    """
    a, b = coded.alias("a"), coded.alias("b")
    same = ((F.col("a.grp") == F.col("b.grp")) & (F.col("a.band") == F.col("b.band"))
            & (F.col("a.key") == F.col("b.key")))
    near = _estimate(size, -(-size // 64)) >= threshold - _margin(size, threshold)
    return (a.join(b.hint("merge"), same & (F.col("a.rep") < F.col("b.rep")) & _first_shared(bands) & near)
            .select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")))


def near_duplicates(vectors: DataFrame, folder: str, threshold: float = 0.93,
                    id_col: str = "vec_id", vector_col: str = "embedding",
                    group_col: str = "label", band_bits: int = 12, miss: float = 1e-5,
                    seed: int = 7) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when they have the same non-null group and a cosine of at least
    ``threshold``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable by links and ``kept`` marks the
    vector that bears it.  Null or zero vectors and such with null or non-finite
    components link with nothing; shorter vectors count as filled up with zeros.
    Equal vectors of a group are compared once and counted in full, however many
    there are.  Rows that repeat an id give one output row each, and link as
    separate vectors would.  Intermediate tables go below ``folder``.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"),
                            F.col(vector_col).alias("vec"))
    sound = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("grp").isNotNull() & sound & F.exists("vec", lambda x: x != 0),
                        F.lit(False))
    marked = source.select("id", "grp", F.when(usable, F.col("vec")).alias("vec"))
    print_of = [F.xxhash64("vec").alias("h1"), F.xxhash64(F.lit(1), "vec").alias("h2")]
    usable_rows = marked.where("vec is not null").select("*", *print_of)
    (usable_rows.groupBy("grp", "h1", "h2")
     .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.any_value("vec").alias("vec"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    size = distinct.agg(F.max(F.size("vec"))).first()[0] or 1
    bands = band_count(threshold, band_bits, miss)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = rotations(size, 1 + -(-bands * band_bits // size), seed)
        rows = max(1, 2 ** 22 // (size + bands * band_bits))
        for whole in batches:
            for start in range(0, len(whole), rows):
                batch = whole.slice(start, rows)
                lists = batch.column("vec")
                lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
                values = np.zeros((len(batch), size))
                values[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
                values /= np.abs(values).max(axis=1, keepdims=True)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                out = encode_vectors(values, turned, bands, band_bits)
                columns = [batch.column("grp"), batch.column("rep")]
                for name in ("factor", "low", "step", "total"):
                    columns.append(pa.array(out[name]))
                for name in ("code", "planes", "bands"):
                    table = out[name]
                    ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(table.ravel())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["grp", "rep", "factor", "low", "step", "total", "code", "planes", "bands"]
    types = dict(distinct.dtypes)
    schema = (f"grp {types['grp']}, rep {types['rep']}, factor double, low double, step double, "
              "total double, code array<bigint>, planes array<bigint>, bands array<int>")
    coded = (distinct.select("grp", "rep", "vec").mapInArrow(codes, schema)
             .select("*", F.posexplode("bands").alias("band", "key")))
    pairs = candidates(coded, size, bands, threshold)
    side = distinct.select("rep", "copies", "vec", F.sqrt(_dot("vec", "vec")).alias("norm"))
    (pairs.join(side.toDF("a", "copies_a", "vec_a", "norm_a"), "a")
     .join(side.toDF("b", "copies_b", "vec_b", "norm_b"), "b")
     .where(_dot("vec_a", "vec_b") / F.col("norm_a") / F.col("norm_b") >= threshold)
     .select("a", "b", "copies_a", "copies_b").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    reach = (links.select(F.col("a").alias("rep"), F.col("copies_b").alias("n"))
             .unionByName(links.select(F.col("b").alias("rep"), F.col("copies_a").alias("n")))
             .groupBy("rep").agg(F.sum("n").alias("n")))
    parts = connected(links.select("a", "b"), f"{folder}/components")
    rep = (distinct.select("grp", "h1", "h2", "rep", "copies").join(reach, "rep", "left")
           .join(parts.withColumnRenamed("id", "rep"), "rep", "left")
           .select("grp", "h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                   F.coalesce("component", "rep").alias("component")))
    every = marked.select("id", "grp", *[F.when(F.col("vec").isNotNull(), h).alias(name)
                                         for h, name in zip(print_of, ("h1", "h2"))])
    return (every.join(rep, ["grp", "h1", "h2"], "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
