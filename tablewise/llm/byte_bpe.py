"""Byte-level BPE encoding and decoding.

Encoding merges the adjacent pair of lowest rank until no pair has a rank.
All distinct pre-tokens of a batch lie in one linked list, and the pairs that
can merge wait in a rank queue: one bucket of list positions per merge rank,
and a two-level bitmap of the filled buckets, in which the lowest set bit names
the next rank.  A bucket is merged as a whole with array operations; positions
that an earlier merge made stale are skipped.  A pre-token of a million
characters is therefore no special case.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.chunks import Lists, Numbering, split_chunks

# The split pattern that the rank files were made with.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
WORD_BITS = 64
# Texts are encoded in groups of about this size, which bounds a worker's memory.
CHARACTERS_AT_ONCE = 12_000_000


class RankQueue:
    """List positions waiting under merge ranks; hands out the lowest rank's bucket."""

    def __init__(self) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._words: dict[int, int] = {}   # WORD_BITS ranks each
        self._summary = 0                  # one bit for each word that is not zero

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket of its rank."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            bucket = self._buckets.get(rank)
            if bucket is None:
                self._buckets[rank] = [positions[start:end]]
                word, bit = divmod(rank, WORD_BITS)
                self._words[word] = self._words.get(word, 0) | 1 << bit
                self._summary |= 1 << word
            else:
                bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its positions in order, or None when nothing waits."""
        summary = self._summary
        if not summary:
            return None
        word = (summary & -summary).bit_length() - 1
        bits = self._words[word]
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        self._words[word] = bits & (bits - 1)
        if not self._words[word]:
            self._summary = summary & (summary - 1)
        bucket = self._buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.sort(np.concatenate(bucket))


class ByteBpe:
    """A rank file's vocabulary: encodes texts and decodes ids."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        self._none = max(self.tokens) + 1      # the id beyond either end of a pre-token
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self._none + right] = rank
        self._pair_keys = np.array(sorted(pairs))
        self._pair_ranks = np.array([pairs[key] for key in self._pair_keys.tolist()])
        self._split = regex.compile(SPLIT_PATTERN).findall

    def _merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that the pairs would merge into, -1 where there is none."""
        key = left * self._none + right
        at = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
        known = (self._pair_keys[at] == key) & (left != self._none) & (right != self._none)
        return np.where(known, self._pair_ranks[at], -1)

    def _merge(self, pieces: list[bytes], singly: bool = False) -> Lists:
        """Ids of each pre-token.

        Merging a whole bucket equals merging leftmost first as long as no merge
        opens a pair of lower rank.  Pre-tokens where one does are done again
        ``singly``, one merge at a time.
        """
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        ends = np.cumsum(sizes)
        n = int(sizes.sum())
        data = np.frombuffer(b"".join(pieces), np.uint8)
        token = np.append(self._bytes[data], self._none)     # position n ends every list
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        after[ends - 1] = n
        before[ends - sizes] = n
        byte_pairs = self._merge_rank(np.repeat(self._bytes, 256), np.tile(self._bytes, 256))
        pair = np.full(n + 1, -1)
        pair[:n - 1] = byte_pairs[data[:-1].astype(np.int64) * 256 + data[1:]]
        pair[ends - 1] = -1
        gone = np.zeros(n + 1, bool)
        lead = np.zeros(n + 1, bool)
        redo: list[np.ndarray] = []
        queue = RankQueue()
        waiting = np.flatnonzero(pair >= 0)
        if len(waiting):
            queue.push(pair[waiting], waiting)
        while (entry := queue.pop()) is not None:
            rank, at = entry
            at = at[pair[at] == rank]
            if not len(at):
                continue
            if singly and len(at) > 1:
                queue.push(np.full(len(at) - 1, rank), at[1:])
                at = at[:1]
            elif len(at) > 1:
                # Of overlapping pairs, as in "aaa", every second one merges.
                fresh = np.append(True, after[at[:-1]] != at[1:])
                if not fresh.all():
                    count = np.arange(len(at))
                    at = at[(count - np.maximum.accumulate(np.where(fresh, count, 0))) % 2 == 0]
            eaten = after[at]
            end = after[eaten]
            token[at] = rank
            after[at] = end
            before[end] = at
            gone[eaten] = True
            pair[eaten] = -1
            lead[at] = True
            left = before[at]
            left = left[(left != n) & ~lead[left]]
            lead[at] = False
            changed = np.concatenate((at, left))
            ranks = self._merge_rank(token[changed], token[after[changed]])
            pair[changed] = ranks
            open_ = ranks >= 0
            if open_.any():
                ranks, changed = ranks[open_], changed[open_]
                if not singly and ranks.min() < rank:
                    redo.append(changed[ranks < rank])
                queue.push(ranks, changed)
        stays = ~gone[:n]
        counts = np.add.reduceat(stays, ends - sizes, dtype=np.int64) if n else sizes
        ids = Lists(token[:n][stays], counts)
        if redo:
            again = set(np.searchsorted(ends, np.concatenate(redo), side="right").tolist())
            parts = [self._merge([piece], singly=True).values if i in again
                     else ids.joined(np.array([i])) for i, piece in enumerate(pieces)]
            ids = Lists(np.concatenate(parts), np.array([len(part) for part in parts]))
        return ids

    def _encode_pieces(self, pieces: list[str]) -> Lists:
        """Ids of each pre-token; one that is a token itself needs no merging."""
        data = [piece.encode() for piece in pieces]
        whole = np.array([self.ranks.get(piece, -1) for piece in data], np.int64)
        rest = np.flatnonzero(whole < 0)
        if not len(rest):
            return Lists(whole, np.ones(len(whole), np.int64))
        merged = self._merge([data[i] for i in rest.tolist()])
        order = np.arange(len(data))
        order[whole >= 0] = len(rest) + np.arange(len(data) - len(rest))
        order[rest] = np.arange(len(rest))
        both = Lists(np.concatenate((merged.values, whole[whole >= 0])),
                     np.concatenate((merged.lengths, np.ones(len(data) - len(rest), np.int64))))
        return Lists(both.joined(order), both.lengths[order])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        chunk_number, piece_number = Numbering(), Numbering()
        heads, chunks = [], []
        for text in texts:
            head, rest = split_chunks(text)
            heads.append(head)
            chunks.append(chunk_number.of(rest))
        found, counts = [], []
        for chunk in [*(" " + chunk for chunk in chunk_number), *heads]:
            pieces = self._split(chunk)
            counts.append(len(pieces))
            found.extend(map(piece_number.__getitem__, pieces))
        counts = np.array(counts, np.int64)
        ids = self._encode_pieces(list(piece_number))
        of_chunk = np.zeros(len(counts), np.int64)
        found = np.array(found, np.int64)
        np.add.at(of_chunk, np.repeat(np.arange(len(counts)), counts), ids.lengths[found])
        in_chunks = Lists(ids.joined(found), of_chunk)
        return [in_chunks.joined(np.append(len(chunk_number) + i, numbers))
                for i, numbers in enumerate(chunks)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


# A worker process keeps the vocabulary between tasks.
@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids`` (array<int>): the token ids of each whole text.

    ``rank_path`` is a rank file on the driver; it is broadcast, as its size is
    that of one vocabulary.  Null and empty texts get an empty array.  A column
    already named ``ids`` is replaced; all others stay.
    """
    ranks = df.sparkSession.sparkContext.broadcast(_read(rank_path))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks.value)
        parts, held, size = [], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size > CHARACTERS_AT_ONCE:
                parts.extend(ids.astype(np.int32) for ids in vocabulary.encode(held))
                held, size = [], 0
        parts.extend(ids.astype(np.int32) for ids in vocabulary.encode(held))
        ends = np.cumsum([0, *map(len, parts)])
        flat = np.concatenate([*parts, np.empty(0, np.int32)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    return df.withColumn(ids, encoded(F.col(text)))


def decode(df: DataFrame, rank_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add column ``out`` (binary): the bytes that each array of ids stands for.

    A null array gives null.  An id outside the vocabulary is an error.
    """
    ranks = df.sparkSession.sparkContext.broadcast(_read(rank_path))

    @F.arrow_udf("binary")
    def decoded(arrays: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks.value)
        return pa.array([None if not value.is_valid
                         else vocabulary.decode(value.values.to_numpy(zero_copy_only=False).tolist())
                         for value in arrays], pa.binary())

    return df.withColumn(out, decoded(F.col(ids)))
