"""Words of many texts at once: boundaries and 64-bit hashes computed on the raw UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
Everything here works on NumPy arrays over a few megabytes of text, so Python
never loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size, base, np.uint64))])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a slice of texts, in order; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])

    def strings(self, i: int) -> list[bytes]:
        """The words of one text as bytes."""
        own = self.of(i)
        return [self.data[a:b] for a, b in zip(self.starts[own].tolist(), self.ends[own].tolist(), strict=True)]


def hash_words(texts: Sequence[bytes | None], lower: bool = False) -> Words:
    """Find and hash the words of ``texts`` (null counts as empty); ``lower`` folds A-Z first."""
    texts = [t or b"" for t in texts]
    data = b"\n".join([b"", *texts, b""])
    if lower:
        data = data.lower()
    raw = np.frombuffer(data, np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    size = 1 << max(20, len(raw).bit_length())
    total = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(raw)])
    hashes = (total[ends - 1] - total[starts - 1]) * _powers(_BASE_INVERSE, size)[starts]
    borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, mix(hashes ^ (ends - starts).astype(np.uint64)), np.searchsorted(starts, borders))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive word hashes; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0 or not size:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for j in range(size):
        out *= np.uint64(_BASE)
        out += hashes[j : j + n]
    return mix(out)


def slices(texts: Sequence[bytes | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes of text each, at least one row."""
    low = used = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > low and used + n > limit:
            yield low, i
            low, used = i, 0
        used += n
    if low < len(texts):
        yield low, len(texts)


def with_columns(df: DataFrame, more: str) -> T.StructType:
    """The schema of ``df`` followed by the columns that ``more`` defines."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(more).fields])
