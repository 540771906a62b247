"""Phrases whose words stand together far more often than apart.

The search is set-oriented.  A relation lists the occurrences of all frequent phrases
of one length, sorted by place; behind every piece of text the places skip one, so two
occurrences at neighbouring places lie in the same piece.  A merge-join of the relation
with itself at neighbouring places gives the phrases that are one word longer.  They are
grouped and counted, and the occurrences of the frequent ones are kept by a semi-join as
the next relation.

Relations are stored in blocks, each with the occurrences of some megabytes of text.
A block numbers its phrases, so only its distinct phrases are shuffled to be counted.
As long as the frequent phrases of one length are few enough, they are sent to every
task for the semi-join; beyond that number they are shuffled to the blocks that hold them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BYTES_PER_BLOCK = 8 << 20
MOST_SENT = 1_000_000       # frequent phrases that are sent to every task
RELATION = "block bigint, steps binary, codes binary, ids array<bigint>"
PIECE_ENDS, WORD_ENDS = b".,;:!?\n\v\f\r", b" \t"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ENDS = np.zeros(256, np.uint8)
_ENDS[list(WORD_ENDS)] = 1
_ENDS[list(PIECE_ENDS)] = 2


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All words in lower case, and their places: one apart within a piece, else more."""
    raw = np.frombuffer("\n".join(texts).encode(), np.uint8)
    ends = _ENDS[raw]
    inside = np.concatenate(([False], ends == 0, [False]))
    starts, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets),
                                             pa.py_buffer(_LOWER[raw[inside[1:-1]]]))
    return words, np.arange(len(starts)) + np.searchsorted(np.flatnonzero(ends == 2), starts)


def pairs(places: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The merge-join of a sorted relation with itself at neighbouring places.

    Returns the places, the number of each one's pair, and the codes of each pair.
    """
    at = np.flatnonzero(np.diff(places) == 1)
    width = int(codes.max(initial=0)) + 1
    found, number = np.unique(codes[at].astype(np.int64) * width + codes[at + 1], return_inverse=True)
    return places[at], number, found // width, found % width


def _stored(places: np.ndarray, codes: np.ndarray) -> list[bytes]:
    """Places as steps from one to the next, which compress well, and codes."""
    return [np.diff(places, prepend=0).astype(np.int32).tobytes(), codes.astype(np.int32).tobytes()]


def _loaded(steps: pa.Scalar, codes: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    return (np.cumsum(np.frombuffer(steps.as_buffer(), np.int32), dtype=np.int64),
            np.frombuffer(codes.as_buffer(), np.int32))


def _word_relation(docs: DataFrame) -> DataFrame:
    """Blocks with the occurrences of all words, and the distinct words behind their codes."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, number = TaskContext.get().partitionId() << 32, 0
        waiting: dict[str, list[str]] = defaultdict(list)
        held = 0

        def blocks() -> Iterator[pa.RecordBatch]:
            nonlocal number
            while waiting:
                lang, texts = waiting.popitem()
                words, places = split_words(texts)
                coded = words.dictionary_encode()
                names = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()),
                                                 coded.dictionary.cast(pa.string()))
                steps, codes = _stored(places, coded.indices.to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([base + number]), pa.array([steps]), pa.array([codes]), pa.array([lang]),
                     names, pa.array([len(words)])],
                    ["block", "steps", "codes", "lang", "words", "n"])
                number += 1

        for batch in batches:
            for lang, text in zip(*batch.columns):
                waiting[lang.as_py()].append(text.as_py())
                held += len(text.as_buffer())
                if held > BYTES_PER_BLOCK:
                    yield from blocks()
                    held = 0
        yield from blocks()

    return docs.mapInArrow(build, "block bigint, steps binary, codes binary, lang string, "
                                  "words array<string>, n bigint")


def _word_groups(relation: DataFrame) -> DataFrame:
    """Each block's distinct words with their codes and counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words = batch.column(3)[row].values
                n = np.bincount(np.frombuffer(batch.column(1)[row].as_buffer(), np.int32), minlength=len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column(0)[row], len(words)), pa.array(np.arange(len(words), dtype=np.int32)),
                     pa.repeat(batch.column(2)[row], len(words)), words, pa.array(n, pa.int64())],
                    ["block", "code", "lang", "word", "n"])

    return (relation.select("block", "codes", "lang", "words")
            .mapInArrow(count, "block bigint, code int, lang string, word string, n bigint"))


def _pair_groups(relation: DataFrame) -> DataFrame:
    """Each block's distinct pairs of overlapping phrases with their codes and counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, steps, codes, ids in zip(*batch.columns):
                _, number, left, right = pairs(*_loaded(steps, codes))
                names = ids.values.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(block, len(left)), pa.array(np.arange(len(left), dtype=np.int32)),
                     pa.array(names[left]), pa.array(names[right]),
                     pa.array(np.bincount(number, minlength=len(left)), pa.int64())],
                    ["block", "code", "left", "right", "n"])

    return relation.mapInArrow(count, "block bigint, code int, left bigint, right bigint, n bigint")


def _kept(steps: pa.Scalar, codes: pa.Scalar, extend: bool, of_code: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Occurrences whose code has an id in ``of_code`` (else -1), coded anew, and the codes' ids."""
    places, numbers = _loaded(steps, codes)
    if extend:
        places, numbers, _, _ = pairs(places, numbers)
    frequent = of_code >= 0
    anew = np.where(frequent, np.cumsum(frequent) - 1, -1)[numbers]
    return _stored(places[anew >= 0], anew[anew >= 0]), of_code[frequent]


def _joined_by_shuffle(relation: DataFrame, matches: DataFrame, extend: bool) -> DataFrame:
    """The relation of the frequent phrases: (block, code, id) in ``matches``.

    With ``extend`` the codes are those of the relation's pairs, else its own.
    """
    def keep(old: pa.Table, frequent: pa.Table) -> pa.Table:
        rows = []
        if len(frequent):
            steps, codes = old["steps"][0], old["codes"][0]
            size = len(pairs(*_loaded(steps, codes))[2]) if extend else int(_loaded(steps, codes)[1].max()) + 1
            of_code = np.full(size, -1, np.int64)
            of_code[frequent["code"].to_numpy()] = frequent["id"].to_numpy()
            stored, ids = _kept(steps, codes, extend, of_code)
            rows.append([old["block"][0].as_py(), *stored, ids])
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
            (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())))], ["block", "steps", "codes", "ids"])

    return (relation.select("block", "steps", "codes").groupBy("block")
            .cogroup(matches.select("block", "code", "id").groupBy("block")).applyInArrow(keep, RELATION))


class PairIds:
    """Ids of frequent phrases by the ids of the two phrases that they overlap from."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ids: np.ndarray):
        self._parts = np.unique(np.append(left, right))
        keys = self._keys(left, right)
        order = np.argsort(keys)
        self._sorted, self._ids = keys[order], ids[order]

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._parts, left) * (len(self._parts) + 1) + np.searchsorted(self._parts, right)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids, -1 for pairs that are not frequent."""
        if not len(self._ids):
            return np.full(len(left), -1)
        keys = self._keys(left, right)
        at = np.minimum(np.searchsorted(self._sorted, keys), len(self._ids) - 1)
        known = (self._sorted[at] == keys) & np.isin(left, self._parts) & np.isin(right, self._parts)
        return np.where(known, self._ids[at], -1)


def _joined_in_tasks(relation: DataFrame, frequent: DataFrame, extend: bool) -> DataFrame:
    """The same relation, with all frequent phrases sent to every task."""
    table = frequent.select(*(["left", "right"] if extend else ["lang", "word"]), "id").toArrow().combine_chunks()
    sent = relation.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = sent.value["id"].to_numpy()
        if extend:
            known = PairIds(sent.value["left"].to_numpy(), sent.value["right"].to_numpy(), ids)
        for batch in batches:
            for block, steps, codes, *names in zip(*batch.columns):
                if extend:
                    old = names[0].values.to_numpy()
                    _, _, left, right = pairs(*_loaded(steps, codes))
                    of_code = known.of(old[left], old[right])
                else:
                    own = pc.equal(sent.value["lang"], names[0])
                    at = pc.index_in(names[1].values, sent.value["word"].filter(own))
                    of_code = pc.fill_null(pa.array(ids).filter(own.combine_chunks()).take(at), -1).to_numpy()
                stored, found = _kept(steps, codes, extend, of_code)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()]), *(pa.array([part]) for part in stored),
                     pa.array([found], pa.list_(pa.int64()))], ["block", "steps", "codes", "ids"])

    names = ["ids"] if extend else ["lang", "words"]
    return relation.select("block", "steps", "codes", *names).mapInArrow(keep, RELATION)


def _semi_join(relation: DataFrame, groups: DataFrame, frequent: DataFrame, extend: bool) -> DataFrame:
    """The occurrences of frequent phrases, by the way that their number allows."""
    if frequent.count() <= MOST_SENT:
        return _joined_in_tasks(relation, frequent, extend)
    keys = ["left", "right"] if extend else ["lang", "word"]
    return _joined_by_shuffle(relation, groups.join(frequent.select(*keys, "id"), keys), extend)


def _exact(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def _cut() -> Column:
    """The lowest-scoring cut of a phrase in two, the earliest among equals."""
    def at(k: Column) -> Column:
        left, right = F.get("heads", k - 1), F.get("tails", k)
        score = F.call_function("div", _exact(F.col("a")) * F.lit(2_000_000).cast("decimal(7,0)"),
                                _exact(left) + _exact(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads") - 1), at))


def mine(docs: DataFrame, folder: str, least: int = 30, longest: int = 4, covered_percent: int = 80,
         most: int = 2000, lang_col: str = "lang", text_col: str = "text", no_lang: str = "und") -> DataFrame:
    """The first ``most`` phrases of every language, by how firmly their words cling together.

    Texts are split into pieces at ``.,;:!?`` and line ends and these into words at spaces
    and tabs, in lower case as far as A to Z go.  A phrase has 2 to ``longest`` words of
    one piece and occurs ``a`` times, at least ``least``.  Cut in two, its parts occur
    ``l`` and ``r`` times; ``score`` is two million times ``a / (l + r)``, rounded down,
    at its lowest-scoring cut.  Phrases that stand inside one longer phrase in
    ``covered_percent`` percent of their occurrences or more are left out.  ``rank`` follows
    score, ``a`` and then the phrase; ``n`` counts all words of the language.

    Null texts are empty and null languages are ``no_lang``.  Every row counts, repeated
    ones too.  All relations go below ``folder``.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(no_lang)).alias("lang"),
                        F.col(text_col).alias("text")).where("text is not null")
    relation = written(_word_relation(texts), "words")
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    groups = _word_groups(relation)
    levels = [written(groups.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
                      .select(F.monotonically_increasing_id().alias("id"), "lang", "word", F.col("word").alias("phrase"),
                              "a", F.array("a").alias("heads"), F.array("a").alias("tails")), "frequent-1")]
    for size in range(2, longest + 1):
        relation = written(_semi_join(relation, groups, levels[-1], extend=size > 2), f"relation-{size - 1}")
        groups = _pair_groups(relation)
        counted = groups.groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
        first = levels[-1].select(F.col("id").alias("left"), "lang", "phrase", "heads")
        last = levels[-1].select(F.col("id").alias("right"), "word", "tails")
        levels.append(written(
            counted.join(first, "left").join(last, "right")
            .select(F.monotonically_increasing_id().alias("id"), "left", "right", "lang", "word",
                    F.concat_ws(" ", "phrase", "word").alias("phrase"), "a",
                    F.array_append("heads", F.col("a")).alias("heads"),
                    F.array_prepend("tails", F.col("a")).alias("tails")), f"frequent-{size}"))

    found = []
    for level, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            # Phrases that are longer still occur no more often than these.
            around = (longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("inside"))
                      .groupBy("id").agg(F.max("inside").alias("inside")))
            level = level.join(around, "id", "left").where(
                F.col("inside").isNull() | (_exact(F.col("inside")) * 100 < _exact(F.col("a")) * covered_percent))
        found.append(level.select("lang", "phrase", "a", _cut().alias("cut")))
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", F.col("cut.l").alias("l"),
                                         F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")))
