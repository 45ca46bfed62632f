"""Token ids in compressed binary files: static range asymmetric numeral systems (rANS).

A file row is a segment of consecutive documents. Its frequency table is
shared by blocks that decode independently of each other. Within a block many
interleaved coders advance in step, so NumPy codes a thousand ids at a time.
Every block is a checkpoint from which decoding can start and carries a
checksum of its ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.byte_bpe import shared_encoder

SEGMENT_IDS = 1 << 22
BLOCK_IDS = 1 << 18
LANES = 1024

# Frequencies of a table add up to 2**SCALE. States stay from 2**31 up to 2**63 and move 32 bits at a time.
SCALE = 20
_SCALE, _WORD, _LIMIT = np.uint64(SCALE), np.uint64(32), np.uint64(63 - SCALE)
_LOWEST, _MASK = np.uint64(1 << 31), np.uint64((1 << SCALE) - 1)

FILE_SCHEMA = (
    "part int, segment int, doc_ids array<long>, lengths array<int>, table binary, "
    "blocks array<struct<n: int, states: binary, words: binary, crc32: long>>"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and frequencies of at least 1 that add up to the scale."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE
    frequencies = 1 + counts * (total - len(symbols)) // len(ids)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return symbols, frequencies.astype(np.uint64)


def encode_block(places: np.ndarray, frequencies: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final states and 32-bit words for ids given by their places in the table."""
    lanes = min(LANES, len(places))
    states, words = np.full(lanes, _LOWEST), []
    for at in range((len(places) - 1) // lanes * lanes, -1, -lanes):
        now = places[at : at + lanes]
        x, f = states[: len(now)], frequencies[now]
        full = x >= f << _LIMIT
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        states[: len(now)] = (whole << _SCALE) + (x - whole * f) + starts[now]
    return states, np.concatenate(words[::-1])


def decode_block(n: int, states: np.ndarray, words: np.ndarray, slots: np.ndarray, frequencies: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places in the table of the ``n`` ids of a block; ``slots`` maps each value of the scale to its place."""
    states, out, used = states.copy(), np.empty(n, np.int64), 0
    for at in range(0, n, len(states)):
        x = states[: n - at]
        slot = x & _MASK
        now = out[at : at + len(states)] = slots[slot]
        x = frequencies[now] * (x >> _SCALE) + slot - starts[now]
        low = np.flatnonzero(x < _LOWEST)
        x[low] = (x[low] << _WORD) | words[used : used + len(low)]
        used += len(low)
        states[: n - at] = x
    return out


def _segment(part: int, segment: int, doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(ids)
    symbols, frequencies = frequency_table(flat)
    starts = np.cumsum(frequencies) - frequencies
    places, blocks = np.searchsorted(symbols, flat), []
    for at in range(0, len(flat), BLOCK_IDS):
        own = places[at : at + BLOCK_IDS]
        states, words = encode_block(own, frequencies, starts)
        blocks.append({"n": len(own), "states": states.astype("<u8").tobytes(), "words": words.astype("<u4").tobytes(), "crc32": zlib.crc32(flat[at : at + BLOCK_IDS].astype("<u4").tobytes())})
    table = zlib.compress(np.concatenate([np.diff(symbols, prepend=0), frequencies.astype(np.int64)]).astype("<u4").tobytes(), 1)
    row = {"part": part, "segment": segment, "doc_ids": doc_ids, "lengths": [len(x) for x in ids], "table": table, "blocks": blocks}
    block = pa.struct([("n", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
    kinds = {"part": pa.int32(), "segment": pa.int32(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()), "table": pa.binary(), "blocks": pa.list_(block)}
    return pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in kinds.items()], names=list(kinds))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of ``docs`` (columns ``doc_id``, ``text``) to a new folder ``path``, in ascending ``doc_id`` order.

    ``tokenizer_path`` is a byte-level definition of the tokenizers library; no
    special tokens are added, but ``end_id`` closes every document, so null and
    empty texts hold that id alone. Rows without ``doc_id`` come first.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(definition), TaskContext.get().partitionId()
        doc_ids, ids, used, segment = [], [], 0, 0
        for batch in batches:
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encoder(batch.column("text").to_pylist()), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.append(own, np.int32(end_id)))
                used += len(ids[-1])
                if used >= SEGMENT_IDS:
                    yield _segment(part, segment, doc_ids, ids)
                    doc_ids, ids, used, segment = [], [], 0, segment + 1
        if ids:
            yield _segment(part, segment, doc_ids, ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, FILE_SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, unless switched off, ``ids`` of every document in the files.

    ``start`` counts the ids of all documents before. A block whose ids don't
    have the stored checksum raises an error.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # One small row a part: the sum over parts needs no distribution.
    before = sizes.groupBy("part").agg(F.sum("n").alias("all")).select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("segment")) - F.col("n")
    starts = sizes.withColumn("within", within).join(before, "part").select("part", "segment", (F.col("within") + F.col("before")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                symbols, frequencies = np.frombuffer(zlib.decompress(row["table"]), "<u4").reshape(2, -1)
                symbols, frequencies = np.cumsum(symbols, dtype=np.int64), frequencies.astype(np.uint64)
                starts_, slots = np.cumsum(frequencies) - frequencies, np.repeat(np.arange(len(symbols)), frequencies.astype(np.int64))
                parts = []
                for b in row["blocks"]:
                    ids = symbols[decode_block(b["n"], np.frombuffer(b["states"], "<u8"), np.frombuffer(b["words"], "<u4"), slots, frequencies, starts_)].astype("<u4")
                    if zlib.crc32(ids.tobytes()) != b["crc32"]:
                        raise ValueError(f"damaged block in part {row['part']}, segment {row['segment']}")
                    parts.append(ids)
                flat, borders = np.concatenate(parts), np.cumsum([0, *row["lengths"]])
                crc = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(borders, borders[1:], strict=False)]
                n = len(crc)
                columns = [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(borders[:-1]), pa.array(row["lengths"], pa.int64()), pa.array(crc, pa.int64())]
                names = ["part", "segment", "doc_id", "offset", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(flat.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "part int, segment int, doc_id long, offset long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    out = files.mapInArrow(run, schema).join(starts, ["part", "segment"]).withColumn("start", F.col("first") + F.col("offset"))
    return out.select("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids)
