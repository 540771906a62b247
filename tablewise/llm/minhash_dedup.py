"""Near-duplicate texts by DartMinHash.

A text is a weighted set of five-word shingles, each weighing as often as it
occurs.  Hashed darts hit the region of every shingle, as wide as its weight, at
a random height; each dart belongs to one coordinate of the signature, which
keeps the earliest.  Two texts then agree in a coordinate with a chance equal to
their weighted Jaccard similarity, for about k log k darts per text instead of k
hashes per shingle.  Texts that agree in all coordinates of a band become
candidates, and their similarity is then computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.llm.chunks import Numbering
from tablewise.llm.components import connected

SHINGLE = 5
_ODD = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """64-bit hashes of 64-bit numbers (the splitmix finaliser)."""
    h = values + np.uint64(_ODD * (2 * salt + 1) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_units(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all texts and the number of each text's.

    The n-th occurrence of a shingle in a text is a unit of its own, so plain sets
    of units have the weighted similarity of the texts.  A text of fewer than five
    words is one shingle; one without words has none.
    """
    number = Numbering()
    rows = [number.of(text.split()) for text in texts]
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(word) for word in number), np.uint64, len(number))
    units = []
    for row in rows:
        words = hashed[row]
        count = max(len(words) - SHINGLE + 1, min(len(words), 1))
        grams = np.zeros(count, np.uint64)
        for i in range(min(SHINGLE, len(words))):
            grams = mixed(grams ^ words[i:i + count], i)
        grams.sort()
        place = np.arange(count)
        fresh = np.append(True, grams[1:] != grams[:-1])[:count]
        nth = place - np.maximum.accumulate(np.where(fresh, place, 0)) if count else place
        units.append(mixed(grams ^ nth.astype(np.uint64), SHINGLE))
    return (np.concatenate([*units, np.empty(0, np.uint64)]),
            np.array([len(row) for row in units], np.int64))


def dart_signatures(units: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """One row of ``k`` darts per text; all texts must have units."""
    signatures = np.zeros((len(sizes), k), np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Up to this height a text is hit by so many darts that hardly a coordinate stays open.
    height = k * (math.log(k) + 3) / np.maximum(sizes, 1)
    open_ = np.arange(len(sizes))
    while len(open_):
        use = np.isin(owner, open_) if len(open_) < len(sizes) else slice(None)
        unit, text = units[use], owner[use]
        rank = np.zeros(len(unit))
        found = []
        for dart in range(1 << 30):
            # Heights of the darts that hit a unit are a Poisson process of rate one.
            h = mixed(unit, 16 + dart)
            rank = rank - np.log(((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            low = rank <= height[text]
            unit, text, rank, h = unit[low], text[low], rank[low], h[low]
            if not len(unit):
                break
            found.append((text * k + (mixed(h, 7) % np.uint64(k)).astype(np.int64), rank, h))
        if found:
            slot, rank, h = (np.concatenate(part) for part in zip(*found))
            latest_first = np.argsort(-rank, kind="stable")
            flat = signatures.reshape(-1)
            flat[slot[latest_first]] = h[latest_first]
            hit = np.zeros(signatures.size, bool)
            hit[slot] = True
            done = hit.reshape(signatures.shape).all(axis=1)
        else:
            done = np.zeros(len(sizes), bool)
        open_ = open_[~done[open_]]
        height[open_] *= 2
    return signatures


def _sketches(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``id``, ``copy_of`` (hash of the text's words), ``bands`` and ``units`` of every text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            start = 0
            while start < len(texts):       # about two million characters at a time
                end, held = start, 0
                while end < len(texts) and (end == start or held + len(texts[end]) < 2_000_000):
                    held += len(texts[end])
                    end += 1
                yield part(batch.column(0).slice(start, end - start), texts[start:end])
                start = end

    def part(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        units, sizes = shingle_units(texts)
        full = np.flatnonzero(sizes)
        keys = np.zeros((len(texts), bands), np.uint64)
        if len(full):
            darts = dart_signatures(units, sizes[full], bands * rows).reshape(len(full), bands, rows)
            key = np.zeros((len(full), bands), np.uint64)
            for i in range(rows):
                key = mixed(key ^ darts[:, :, i], i)
            keys[full] = key
        count = np.where(sizes > 0, bands, 0)
        words = [xxhash.xxh3_128_digest(" ".join(text.split())) for text in texts]
        # Half of each hash is enough to compare two texts, and halves the table.
        short = (units >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(words, pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.cumsum([0, *count]), pa.int32()),
                                      pa.array(keys[full].ravel().view(np.int64))),
             pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(short))],
            ["id", "copy_of", "bands", "units"])

    kind = dict(docs.dtypes)["id"]
    return docs.mapInArrow(sketch, f"id {kind}, copy_of binary, bands array<bigint>, units array<int>")


def _written(table: DataFrame, path: str) -> DataFrame:
    """``table`` as read back from ``path``.

    Besides saving repeated work, this lets Spark split a hot key of a join: it
    can't where one side comes straight from a grouping by the same key.
    """
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _similar(pairs: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shared units make up ``threshold`` of their union."""
    shared = F.size(F.array_intersect("units_a", "units_b"))
    total = F.size("units_a") + F.size("units_b")
    return (pairs.join(units.toDF("a", "units_a"), "a").join(units.toDF("b", "units_b"), "b")
            .where(shared >= threshold * (total - shared)).select("a", "b"))


def _rare_units(texts: DataFrame, threshold: float, folder: str) -> DataFrame:
    """The rarest units of every text, enough of them that two similar texts share one.

    ``texts`` has ``units`` and any other columns, of which ``id`` is the key.  Each
    row of the result is a ``unit`` with its ``place`` from 0 among the ``size`` units
    of its text, ordered by the number of texts that hold them.  Those numbers are
    written below ``folder``.
    """
    units = texts.withColumn("size", F.size("units")).withColumn("unit", F.explode("units")).drop("units")
    often = _written(units.groupBy("unit").agg(F.count("*").alias("often")), f"{folder}/often")
    order = Window.partitionBy("id").orderBy("often", "unit")
    return (units.join(often, "unit").withColumn("place", F.dense_rank().over(order) - 1)
            .where(F.col("place") <= (1 - threshold) * F.col("size") + 1e-6).drop("often"))


def _rare_pairs(rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different parts that share a rare unit and may be similar.

    All units that two texts share come from their first shared one onwards, which
    bounds their number.  A pair needs one text that is ``few``.
    """
    left = rare.where("few").select("unit", *[F.col(name).alias(f"{name}_a")
                                              for name in ("id", "part", "size", "place")])
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size") - F.col("place"))
    needed = threshold / (1 + threshold) * (F.col("size_a") + F.col("size"))
    return (left.join(rare, "unit")
            .where((most >= needed - 1e-6) & F.expr("part_a <> part and (not few or id_a < id)"))
            .select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, folder: str, threshold: float = 0.8, bands: int = 25,
                    rows: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every document, its ``class_id`` and whether it is ``kept``.

    A class holds the documents that links connect: pairs with a weighted Jaccard
    similarity of at least ``threshold`` over five-word shingles.  Its id is the
    smallest of its members', and that document is the one to keep.  Texts with the
    same words are copies, also such without any word, as which nulls count.

    A pair at 0.8 shares none of the 25 bands with a chance of 5 in 100,000.  Every
    text is first compared with one hub, the text of its bands that shares most bands
    with others, so a group of copies costs as many comparisons as it has members.
    Texts that are still apart within a band are compared if they also share one of
    their rarest shingles, as all similar texts do.  A large group of texts that
    resemble each other a little less than ``threshold`` thus makes few pairs.
    Tables go below ``folder``.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = _written(_sketches(source, bands, rows), f"{folder}/sketches")
    firsts = _written(sketches.groupBy("copy_of").agg(F.min("id").alias("rep")), f"{folder}/firsts")
    member = _written(sketches.select("id", "copy_of").join(firsts, "copy_of").select("id", "rep"),
                      f"{folder}/copies")
    own = firsts.select(F.col("rep").alias("id"))
    banded = _written(sketches.select("id", F.posexplode("bands").alias("band", "key"))
                      .join(own, "id", "left_semi"), f"{folder}/bands")
    units = sketches.select("id", "units")

    groups = _written(banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1"),
                      f"{folder}/groups")
    shared = _written(banded.join(groups, ["band", "key"]), f"{folder}/shared")
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = _written(shared.join(met, "id").groupBy("band", "key")
                    .agg(F.max(F.struct("met", "id")).alias("hub")), f"{folder}/hubs")
    nearest = (shared.join(hubs, ["band", "key"]).groupBy("id").agg(F.max("hub")["id"].alias("a"))
               .where("a <> id").select("a", F.col("id").alias("b")))
    near = _written(_similar(nearest, units, threshold), f"{folder}/links-1")
    parts = connected(near, f"{folder}/components-1")

    placed = (shared.join(parts, "id", "left")
              .select("band", "key", "id", F.coalesce("component", "id").alias("part")))
    # The commonest part of a band's group needs no comparison within itself.
    sizes = placed.groupBy("band", "key", "part").agg(F.count("*").alias("n"))
    split = _written(sizes.groupBy("band", "key")
                     .agg(F.count("*").alias("parts"), F.max_by("part", F.struct("n", "part")).alias("main"))
                     .where("parts > 1").drop("parts"), f"{folder}/split")
    apart = _written(placed.join(split, ["band", "key"]).groupBy("id", "part")
                     .agg(F.max(F.col("part") != F.col("main")).alias("few")), f"{folder}/apart")
    rare = _written(_rare_units(apart.join(units, "id"), threshold, folder), f"{folder}/rare-units")
    far = _written(_similar(_rare_pairs(rare, threshold), units, threshold), f"{folder}/links-2")
    parts = connected(far.unionByName(near), f"{folder}/components-2").withColumnRenamed("id", "rep")
    return (member.join(parts, "rep", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "rep").alias("class_id"))
            .withColumn("kept", F.col(id_col) == F.col("class_id")))
