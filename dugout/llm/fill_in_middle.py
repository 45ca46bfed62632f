"""Fill-in-middle training texts: a text is cut in three and its middle moves to the end.

Cuts fall between units: a word with the white space before it, or white space
at the end of a text. A Fenwick tree over fixed blocks of a text holds how many
units end and how many characters start in each block. To cut after a number of
units, binary lifting descends to the block that holds the cut, and only that
block is searched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.llm.text import slices

BLOCK_BYTES = 4096
#: Blocks whose bytes are looked at together while a tree is built.
_BLOCKS_AT_ONCE = 256

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class UnitTree:
    """The units and characters of a UTF-8 text, summed over its blocks."""

    def __init__(self, text: bytes):
        self.text = text
        sums = [np.zeros((1, 2), np.int64)]
        for low in range(0, len(text), BLOCK_BYTES * _BLOCKS_AT_ONCE):
            marks = self._marks(low, low + BLOCK_BYTES * _BLOCKS_AT_ONCE)
            sums.append(np.add.reduceat(marks, np.arange(0, len(marks), BLOCK_BYTES), dtype=np.int64))
        total = np.cumsum(np.concatenate(sums), axis=0)
        place = np.arange(len(total))
        # Node i sums the last (i & -i) blocks up to block i.
        self.nodes = (total - total[place - (place & -place)]).tolist()
        self.units, self.chars = total[-1].tolist()

    def _marks(self, low: int, high: int) -> np.ndarray:
        """Two flags for each byte from ``low`` to ``high``: it ends a unit, it starts a character."""
        raw = np.frombuffer(self.text[low : high + 1], np.uint8)
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        ends = ~space & np.append(space[1:], True)
        if high >= len(self.text):
            ends[-1] = True
        return np.stack([ends, (raw & 0xC0) != 0x80], axis=1)[: high - low]

    def cut(self, units: int) -> tuple[int, int]:
        """The bytes and characters before the end of the first ``units`` units."""
        if not units:
            return 0, 0
        block = chars = 0
        for step in (1 << i for i in range(len(self.nodes).bit_length() - 1, -1, -1)):
            if block + step < len(self.nodes) and self.nodes[block + step][0] < units:
                block += step
                units -= self.nodes[block][0]
                chars += self.nodes[block][1]
        marks = self._marks(block * BLOCK_BYTES, (block + 1) * BLOCK_BYTES)
        size = int(np.flatnonzero(marks[:, 0])[units - 1]) + 1
        return block * BLOCK_BYTES + size, chars + int(marks[:size, 1].sum())


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers that depend on nothing but the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def rearrange(text: bytes, numbers: Sequence[int], rate: int, suffix_first: int, markers: Sequence[bytes]) -> tuple[bytes, int, str, int | None, int | None]:
    """The text in its new order, its units, its form, and the characters of prefix and middle."""
    tree = UnitTree(text)
    if not text or numbers[2] % 100 >= rate or any(m in text for m in markers):
        return text, tree.units, "plain", None, None
    (a, before), (b, until) = map(tree.cut, sorted(x % (tree.units + 1) for x in numbers[:2]))
    p, s, m = markers
    if numbers[3] % 100 < suffix_first:
        return b"".join([s, text[b:], p, text[:a], m, text[a:b]]), tree.units, "spm", before, until - before
    return b"".join([p, text[:a], s, text[b:], m, text[a:b]]), tree.units, "psm", before, until - before


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, markers: Sequence[str] = MARKERS) -> DataFrame:
    """``docs`` (columns ``doc_id``, ``text``) with texts rearranged, and ``n_units, form, prefix_chars, middle_chars``.

    Of 100 texts about ``rate`` are rearranged; of these, ``suffix_first`` per
    cent have the form ``spm`` (suffix, prefix, middle), the others ``psm``.
    The rest are ``plain``: unchanged, with null sizes. So are empty texts, to
    which null ones turn, and texts that hold a marker. The cuts are drawn from
    ``seed`` and ``doc_id``: repeated rows get the same ones, a null id draws
    like an empty one. Columns that have the names of the new ones are replaced.
    """
    if any(a.endswith(b[:k]) for a in markers for b in markers for k in range(1, len(b) + (a != b))) or len(set(markers)) < 3:
        raise ValueError("a marker must not begin with the end of another or of itself")
    new = "n_units long, form string, prefix_chars long, middle_chars long"
    docs = docs.drop(*T.StructType.fromDDL(new).names)
    place, raw = docs.columns.index("text"), [m.encode() for m in markers]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("doc_id").to_pylist()
            for low, high in slices(texts):
                rows = [rearrange(t or b"", draws(seed, i), rate, suffix_first, raw) for t, i in zip(texts[low:high], ids[low:high], strict=True)]
                text, units, form, prefix, middle = zip(*rows, strict=True)
                out = batch.slice(low, high - low).set_column(place, "text", pa.array(text, pa.binary()).cast(pa.string()))
                for name, values, kind in (("n_units", units, pa.int64()), ("form", form, pa.string()), ("prefix_chars", prefix, pa.int64()), ("middle_chars", middle, pa.int64())):
                    out = out.append_column(name, pa.array(values, kind))
                yield out

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *T.StructType.fromDDL(new).fields]))


def restore(docs: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """The rows of ``fill_in_middle`` with each ``text`` in its old order, told from ``text`` and ``form`` alone."""
    part = F.split("text", "|".join(map(re.escape, markers)))
    order = F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2])).when(F.col("form") == "spm", F.concat(part[2], part[3], part[1]))
    return docs.withColumn("text", order.otherwise(F.col("text")))
