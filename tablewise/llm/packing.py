"""Packing token pieces into sequences of a fixed capacity.

Hierarchical residual packing: every task packs its share by best fit, largest
piece first, and releases the nearly full sequences.  What is left underfull
becomes an item of the next round, in which fewer tasks pack the leftovers of
many, until one task holds them all or a round no longer gains anything.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.byte_bpe import SPLIT_PATTERN


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, each going to the fullest bin that still takes it.

    Items are taken by falling size.  A bitmap of the free spaces in use finds
    the tightest one in constant time.
    """
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    with_space: dict[int, list[int]] = {}
    spaces = 0
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            stack = with_space[space]
            number = stack.pop()
            if not stack:
                spaces ^= 1 << space
        else:
            space, number, count = capacity, count, count + 1
        bins[item], offsets[item] = number, capacity - space
        left = space - size
        if left:
            with_space.setdefault(left, []).append(number)
            spaces |= 1 << left
    return bins, offsets


def pack(items: DataFrame, folder: str, capacity: int = 1024, slack: int = 8,
         bins_per_task: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items that have a ``length``.

    Lengths are whole numbers from 1 to ``capacity``.  Sequences with at most
    ``slack`` free places are released at once, all others meet again in the
    next round.  A task packs about ``bins_per_task`` items, so its memory does
    not depend on the input.  All other columns stay; of the same name as an
    added one they are replaced.  Every round is written below ``folder``.
    """
    spark = items.sparkSession
    (items.withColumn("offset", F.lit(0).cast("long"))
     .withColumn("sequence_id", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/items"))
    start = spark.read.parquet(f"{folder}/items")
    done = [start.where(F.col("length") >= capacity - slack)]
    waiting = start.where(F.col("length") < capacity - slack)
    names = start.columns
    flag = "full"
    while flag in names:
        flag += "_"
    bins = waiting.count()

    def packed(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = list(batches)
            if not own:
                return
            table = pa.Table.from_batches(own)
            old, at = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
            sizes = np.bincount(at, weights=table["length"].to_numpy(), minlength=len(old))
            new, shift = best_fit(sizes.astype(np.int64), capacity)
            base = number << 57 | TaskContext.get().partitionId() << 32
            for name, values in (("sequence_id", base + new[at]),
                                 ("offset", table["offset"].to_numpy() + shift[at])):
                table = table.set_column(table.column_names.index(name), name, pa.array(values))
            filled = np.bincount(new, weights=sizes)
            table = table.append_column(flag, pa.array(filled[new[at]] >= capacity - slack))
            yield from table.to_batches()
        return run

    for number in range(1, 60):
        if not bins:
            break
        tasks = -(-bins // bins_per_task)
        path = f"{folder}/round-{number}"
        (waiting.repartition(tasks, F.xxhash64(F.lit(number), "sequence_id"))
         .mapInArrow(packed(number), _with_flag(waiting, flag)).write.parquet(path))
        result = spark.read.parquet(path)
        done.append(result.where(F.col(flag)).select(names))
        waiting = result.where(~F.col(flag)).select(names)
        before, bins = bins, waiting.agg(F.count_distinct("sequence_id")).first()[0]
        if tasks == 1 or bins > 0.95 * before:
            break
    out = waiting
    for part in done:
        out = out.unionByName(part)
    return out


def _with_flag(df: DataFrame, flag: str) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes) + f", {flag} boolean"


@lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in lines})


def token_pieces(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Cut each text's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Only a document longer than that is cut; its first piece takes the remainder
    and all others are full.  Returns the id, ``piece``, ``start`` (ids before
    it), ``length`` and ``ids_crc32``, the checksum of its ids as little-endian
    32-bit numbers.  Null texts count as empty.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value)
        for batch in batches:
            rows, sums, source = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*tokenizer.encode_ordinary(text.as_py() or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    source.append(row)
                    rows.append((piece, start, end - start))
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
            piece, start, length = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                [id_col, "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")
