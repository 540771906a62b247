"""Cutting texts into chunks that a byte-level BPE encodes independently.

The tokenizer's split pattern starts a new pre-token at every space that a
non-space follows, whatever stands around it.  The stretches between such
spaces repeat a lot in natural text, so encoding the distinct ones of a batch
is enough.
"""

from __future__ import annotations

import re

import numpy as np

# A space that another white-space character or the end of the text follows.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_CHUNK_START = re.compile(r"(?= \S)")


def split_chunks(text: str) -> tuple[str, list[str]]:
    """The text up to the first chunk, and every later chunk without its leading space."""
    if _LOOSE_SPACE.search(text):
        head, *rest = _CHUNK_START.split(text)
        return head, [chunk[1:] for chunk in rest]
    head, *rest = text.split(" ")
    return head, rest


class Numbering(dict):
    """Numbers distinct keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


class Lists:
    """Integer lists of different lengths, held in one array."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths

    def joined(self, which: np.ndarray) -> np.ndarray:
        """The lists numbered ``which``, one after another."""
        lengths = self.lengths[which]
        shift = self.starts[which] - (np.cumsum(lengths) - lengths)
        return self.values[np.repeat(shift, lengths) + np.arange(lengths.sum())]
