"""Words of a text and their hashes, shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Odd multiplier that chains word hashes into hashes of word sequences.
CHAIN = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8, on request with A-Z in lower case; none for null."""
    data = text.encode("utf-8", "surrogatepass") if text else b""
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= CHAIN
        out ^= out >> np.uint64(29)
        out += hashes[i:n + i]
    return out


def positions_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Positions of each distinct key, in their order."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []


class Memo(dict):
    """Remembers ``make(word)`` for words seen before; forgets all beyond ``limit`` words to bound memory."""

    def __init__(self, make, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.make(word)
        return value
