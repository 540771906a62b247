"""Token ids on disk as wavelet matrices, one per shard.

A wavelet matrix keeps a sequence of ids as bit-planes, from the highest bit to the
lowest.  Behind every plane the ids are dealt anew, those with a 0 first, so each
plane continues the order of the one before.  With counts of ones per word of 64
bits it answers what id stands at a place, how often an id occurs before a place,
and where its occurrences are, without unpacking the shard.

Shards are rows of compressed Parquet files that Spark writes, so they reach any file
system that Spark does, and a task that is repeated leaves no second copy.
Documents stand in ascending order of their ids and are never divided.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.byte_bpe import SPLIT_PATTERN

IDS_PER_SHARD = 1 << 22
BYTES_PER_TASK = 64 << 20
MOST_TASKS = 20_000
MATRIX_FIELDS = ["size", "zeros", "planes"]


class WaveletMatrix:
    """A sequence of ids in bit-planes; all answers take and give whole arrays."""

    def __init__(self, size: int, zeros: np.ndarray, planes: list[np.ndarray]):
        self.size, self.zeros, self.planes = size, zeros, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = int(ids.max(initial=0)).bit_length()
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes = [], []
        for level in reversed(range(bits)):
            one = (rest & rest.dtype.type(1 << level)) != 0
            planes.append(np.packbits(one, bitorder="little"))
            low = np.compress(~one, rest)
            zeros.append(len(low))
            rest = np.concatenate((low, np.compress(one, rest)))
        return cls(len(ids), np.array(zeros, np.int64), planes)

    @cached_property
    def _words(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Every plane as 64-bit words, and the ones before each word."""
        out = []
        for plane in self.planes:
            words = np.zeros(self.size // 64 + 1, "<u8")
            words.view(np.uint8)[:len(plane)] = plane
            out.append((words, np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))))
        return out

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        words, before = self._words[level]
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        rest = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), self.zeros[::-1].tolist())):
            one = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            dealt = np.empty_like(rest)
            np.place(dealt, ~one, rest[:zeros])
            np.place(dealt, one, rest[zeros:] | rest.dtype.type(1 << level))
            rest = dealt
        return rest

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at ``places``."""
        places = np.asarray(places, np.int64)
        found = np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros.tolist()):
            ones = self._ones(level, places)
            one = self._ones(level, places + 1) > ones
            found = found * 2 + one
            places = np.where(one, zeros + ones, places - ones)
        return found

    def _down(self, token: int, places: np.ndarray) -> np.ndarray:
        """Where the part before each place ends behind the last plane, among ids equal to ``token``."""
        for level, zeros in enumerate(self.zeros.tolist()):
            ones = self._ones(level, places)
            places = zeros + ones if token >> (len(self.planes) - 1 - level) & 1 else places - ones
        return places

    def count(self, token: int, ends: np.ndarray) -> np.ndarray:
        """How often ``token`` occurs before each of ``ends``."""
        ends = np.asarray(ends, np.int64)
        if token < 0 or token >> len(self.planes):
            return np.zeros(len(ends), np.int64)
        return self._down(token, ends) - self._down(token, np.zeros(1, np.int64))

    def find(self, token: int) -> np.ndarray:
        """All places of ``token``, in ascending order."""
        if token < 0 or token >> len(self.planes):
            return np.empty(0, np.int64)
        first, end = self._down(token, np.array([0, self.size]))
        places = np.arange(first, end)
        for level in reversed(range(len(self.planes))):
            words, before = self._words[level]
            if token >> (len(self.planes) - 1 - level) & 1:
                rank = places - self.zeros[level]
            else:       # the same search among the zeros
                rank, words = places, ~words
                before = np.arange(len(before)) * 64 - before
            word = np.searchsorted(before, rank, side="right") - 1
            bits = np.unpackbits(words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            inside = np.cumsum(bits, axis=1, dtype=np.int64) > (rank - before[word])[:, None]
            places = word * 64 + inside.argmax(axis=1)
        return places


@lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in lines})


def write_shards(docs: DataFrame, rank_path: str, folder: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 2, ids_per_shard: int = IDS_PER_SHARD) -> None:
    """Encode every whole text and write the ids, each text's closed by ``end_id``.

    The new folder ``folder`` then holds the shards, in ascending order of
    ``id_col``, and the number of ids before each.  Nulls count as empty texts and
    null ids come first; rows that repeat an id stand next to each other, and each
    counts.  An empty table gives no shards.  A shard ends with the document
    that fills it, so a task holds one shard and one batch of texts at a time.
    """
    spark = docs.sparkSession
    with open(rank_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    tasks = min(size // BYTES_PER_TASK + 1, MOST_TASKS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value)
        part, number = TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        texts: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(texts))
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "documents": pa.concat_arrays(names).to_pylist(),
                "lengths": [len(ids) for ids in texts], "size": matrix.size,
                "zeros": matrix.zeros.tolist(), "planes": [plane.tobytes() for plane in matrix.planes],
            }], schema)

        schema = None
        for batch in batches:
            schema = schema or _schema(batch.schema.field(0).type)
            start = 0
            for row, text in enumerate(batch.column(1)):
                texts.append(np.array([*tokenizer.encode_ordinary(text.as_py() or ""), end_id], np.uint32))
                held += len(texts[-1])
                if held >= ids_per_shard:
                    names.append(batch.column(0).slice(start, row + 1 - start))
                    yield shard()
                    names, texts, held, start, number = [], [], 0, row + 1, number + 1
            names.append(batch.column(0).slice(start))
        if texts:
            yield shard()

    kind = dict(docs.dtypes)[id_col]
    # The row number lets rows that repeat one id spread over several tasks.
    (docs.select(id_col, text_col, F.monotonically_increasing_id().alias("_row"))
     .repartitionByRange(tasks, id_col, "_row").sortWithinPartitions(id_col).select(id_col, text_col)
     .mapInArrow(build, f"part int, number int, documents array<{kind}>, lengths array<int>, "
                        "size bigint, zeros array<bigint>, planes array<binary>")
     .write.option("compression", "zstd").parquet(f"{folder}/shards"))
    sizes = spark.read.parquet(f"{folder}/shards").select("part", "number", "size")
    # One row a task, so the global sum runs over a bounded table.
    parts = (sizes.groupBy("part").agg(F.sum("size").alias("all"))
             .select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before")))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("number")) - F.col("size")
    (sizes.withColumn("inside", inside).join(parts, "part")
     .select("part", "number", (F.col("before") + F.col("inside")).alias("start"))
     .write.parquet(f"{folder}/starts"))


def _schema(kind: pa.DataType) -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("number", pa.int32()), ("documents", pa.list_(kind)),
                      ("lengths", pa.list_(pa.int32())), ("size", pa.int64()),
                      ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])


def _each_shard(spark: SparkSession, folder: str, fields: str,
                answer: Callable[[WaveletMatrix, np.ndarray], tuple[np.ndarray | None, list]]) -> DataFrame:
    """The rows that ``answer`` gives for each shard, behind their documents.

    It takes the matrix and the places where its documents begin and end, and returns
    the numbers of the rows' documents (None: each once) and the values of ``fields``.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    kind = dict(shards.dtypes)["documents"][len("array<"):-1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                whole = {name: batch.column(name)[row] for name in batch.schema.names}
                planes = [np.frombuffer(plane.as_buffer(), np.uint8) for plane in whole["planes"]]
                matrix = WaveletMatrix(whole["size"].as_py(), np.array(whole["zeros"].as_py(), np.int64), planes)
                bounds = np.append(0, np.cumsum(whole["lengths"].values.to_numpy(), dtype=np.int64))
                which, columns = answer(matrix, bounds)
                names, begins = whole["documents"].values, whole["start"].as_py() + bounds[:-1]
                if which is not None:
                    names, begins = names.take(pa.array(which)), begins[which]
                yield pa.RecordBatch.from_arrays([names, pa.array(begins), *map(pa.array, columns)], out)

    out = ["document", "start", *(field.split()[0] for field in fields.split(", "))]
    return (shards.join(spark.read.parquet(f"{folder}/starts"), ["part", "number"])
            .select("documents", "lengths", "start", *MATRIX_FIELDS)
            .mapInArrow(read, f"document {kind}, start bigint, {fields}"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each ``document`` with ``start`` (ids before it), ``length`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, as ``numpy.frombuffer`` reads them.
    """
    def answer(matrix: WaveletMatrix, bounds: np.ndarray):
        ids = matrix.ids().astype("<u4")
        return None, [np.diff(bounds), [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]]

    return _each_shard(spark, folder, "length bigint, ids binary", answer)


def occurrences(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """One row per occurrence of ``token``: its document and ``place`` in it, from 0."""
    def answer(matrix: WaveletMatrix, bounds: np.ndarray):
        places = matrix.find(token)
        which = np.searchsorted(bounds, places, side="right") - 1
        return which, [places - bounds[which]]

    return _each_shard(spark, folder, "place bigint", answer)


def counts(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """How often each document holds ``token``, as ``n``."""
    return _each_shard(spark, folder, "n bigint",
                       lambda matrix, bounds: (None, [np.diff(matrix.count(token, bounds))]))
