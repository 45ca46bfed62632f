"""Removal of word passages that occurred before, on a compacted De Bruijn graph.

Every window of consecutive words is an edge of the graph whose nodes are the
overlaps of neighbouring windows. Windows are dealt out by their least inner
k-mer (their anchor), which equal windows share. Neighbouring windows mostly
share it too, so a run of them travels as one row with the run's coordinates.
Sorted by coordinates, the first row that shows a window is its source, and
every later one points back to it. Repeated windows whose neighbours continue
in the same source form nonbranching paths; these are joined across rows into
long spans, each with the coordinates of its source.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.text import hash_words, slices, window_hashes, with_columns

WINDOW_WORDS = 20
ANCHOR_WORDS = 8


def _runs(window: int, anchor: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of neighbouring windows with one anchor: ``place, doc_id, text_key, edges`` (64 bits of hash a window).

        ``place`` holds the upper half of the anchor's hash, then the run's start.
        Windows are told apart by their own hashes, so anchors may share a half.
        """
        width = window - anchor + 1
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            ids, text_keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            for low, high in slices(texts):
                words = hash_words(texts[low:high])
                edges = window_hashes(words.hashes, window)
                if not len(edges):
                    continue
                kmers = window_hashes(words.hashes, anchor)
                least = np.lib.stride_tricks.sliding_window_view(kmers, width).argmin(axis=1) + np.arange(len(edges))
                doc = np.repeat(np.arange(len(words)), np.diff(words.first))[: len(edges)]
                inside = np.arange(len(edges)) + window <= words.first[doc + 1]
                edges, least, doc, at = edges[inside], least[inside], doc[inside], np.flatnonzero(inside)
                if not len(edges):
                    continue
                first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])]))
                borders = np.append(first, len(edges)).astype(np.int32) * 8
                start = at[first] - words.first[doc[first]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((kmers[least[first]] >> np.uint64(32) << np.uint64(32) | start.astype(np.uint64)).view(np.int64)),
                        pa.array(ids[low + doc[first]].astype(np.int64)),
                        pa.array(text_keys[low + doc[first]]),
                        pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(borders), pa.py_buffer(edges.tobytes())]),
                    ],
                    names=["place", "doc_id", "text_key", "edges"],
                )

    return runs


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of windows that were seen before, from rows sorted by anchor and coordinates.

    Only the distinct windows of the anchor that a batch ends in are carried
    on, so memory doesn't grow with the number of times a passage occurs.
    """
    carried = tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int32))
    for batch in batches:
        if not batch.num_rows:
            continue
        places = batch.column("place").to_numpy()
        anchors, starts = places >> 32, places & 0xFFFFFFFF
        column = batch.column("edges")
        borders = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        sizes = np.diff(borders) // 8
        keys = np.frombuffer(column.buffers()[2], np.uint8)[borders[0] : borders[-1]].view(np.uint64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        docs, texts = batch.column("doc_id").to_numpy()[row], batch.column("text_key").to_numpy()[row]
        at = (starts[row] + step).astype(np.int32)
        n = len(carried[0])
        keys, docs, texts, at = (np.concatenate(pair) for pair in zip(carried, (keys, docs, texts, at), strict=True))
        _, source, same = np.unique(keys, return_index=True, return_inverse=True)
        source = source[same]
        same_place = (docs[source] == docs) & (texts[source] == texts) & (at[source] == at)
        again = np.flatnonzero(~same_place[n:]) + n
        last = np.concatenate([np.zeros(n, bool), anchors[row] == anchors[-1]])
        if anchors[0] == anchors[-1]:
            last[:n] = True
        keep = last & (source == np.arange(len(keys)))
        if len(again):
            own = [docs[again], texts[again], at[again]]
            there = [x[source[again]] for x in (docs, texts, at)]
            new = np.any([np.diff(x) != by for x, by in zip(own + there, (0, 0, 1) * 2, strict=True)], axis=0)
            first = np.flatnonzero(np.concatenate([[True], new]))
            windows = np.diff(np.append(first, len(again))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[first]) for x in own), pa.array(windows), *(pa.array(x[first]) for x in there)],
                names=["doc_id", "text_key", "start", "windows", "source_id", "source_key", "source_start"],
            )
        carried = (keys[keep], docs[keep], texts[keep], at[keep])


def _text_key(docs: DataFrame) -> Column:
    """A hash of the text if different texts share a ``doc_id``, else 0, which takes no room in a shuffle."""
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key")).groupBy("doc_id")
    shared = texts.agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low < high")
    return F.lit(0).cast("long") if shared.isEmpty() else F.xxhash64("text")


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, text_key: Column | None = None) -> DataFrame:
    """``doc_id, text_key, start, words, source_id, source_key, source_start``: passages of ``window`` words or more that stand earlier too.

    Earlier means in a document with a smaller ``doc_id``, or further up in
    the same one. Different texts that share a ``doc_id`` are documents of
    their own, ordered by ``text_key`` (by default see ``_text_key``); rows
    that repeat both are one document. Positions count words from 0. Rows without
    ``doc_id`` have no place in that order and are left out; null texts have
    no words. Spans of one document may overlap where their sources differ.
    """
    keyed = docs.where("doc_id is not null").select("doc_id", (_text_key(docs) if text_key is None else text_key).alias("text_key"), "text")
    runs = keyed.mapInArrow(_runs(window, min(ANCHOR_WORDS, window)), "place long, doc_id long, text_key long, edges binary")
    anchor = F.shiftright("place", 32)
    paths = (
        runs.repartition(anchor)
        .sortWithinPartitions(anchor, "doc_id", "text_key", "place")
        .mapInArrow(_later_windows, "doc_id long, text_key long, start int, windows int, source_id long, source_key long, source_start int")
        .repartition("doc_id")
    )
    # Paths that continue each other, here and in the source, are one span. Repeated rows bring the same paths again.
    same = ["doc_id", "text_key", "source_id", "source_key", (F.col("source_start") - F.col("start")).alias("shift")]
    order = Window.partitionBy("doc_id", "text_key", "source_id", "source_key", F.col("source_start") - F.col("start")).orderBy("start")
    end = F.col("start") + F.col("windows")
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = paths.withColumn("breaks", F.coalesce(reached < F.col("start"), F.lit(True)).cast("int"))
    spans = spans.withColumn("path", F.sum("breaks").over(order)).groupBy(*same, "path")
    spans = spans.agg(F.min("start").alias("start"), (F.max(end) - F.min("start") + window - 1).cast("int").alias("words"))
    return spans.select("doc_id", "text_key", "start", "words", "source_id", "source_key", (F.col("shift") + F.col("start")).alias("source_start"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, own in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = (text or b"").split()
            edges = np.zeros(len(words) + 1, np.int32)
            for s in own or ():
                edges[s["start"]] += 1
                edges[s["start"] + s["words"]] -= 1
            stays = np.cumsum(edges)[:-1] == 0
            total.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(compress(words, stays.tolist())))
        out = batch.drop_columns(["spans"])
        for name, values in (("n_words", pa.array(total, pa.int64())), ("n_removed", pa.array(removed, pa.int64())), ("kept_text", pa.array(kept, pa.binary()).cast(pa.string()))):
            out = out.append_column(name, values)
        yield out


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (columns ``doc_id``, ``text`` and any others) with ``n_words``, ``n_removed`` and ``kept_text``.

    Words covered by a repeated window (see ``repeated_spans``) are gone from
    ``kept_text``, which joins the rest by one space. Null texts and texts
    without words give an empty one. Rows without ``doc_id`` stay whole; rows
    that repeat a ``doc_id`` and its text lose the same words. Columns that
    have the names of the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", "spans")
    text_key = _text_key(docs)
    spans = repeated_spans(docs, window, text_key).groupBy(F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_text")).agg(F.collect_set(F.struct("start", "words")).alias("spans"))
    own = (docs["doc_id"] == spans["span_doc"]) & (text_key == spans["span_text"])
    joined = docs.join(spans, own, "left").select(*(docs[c] for c in docs.columns), spans["spans"])
    return joined.mapInArrow(_cut, with_columns(docs, "n_words long, n_removed long, kept_text string"))
