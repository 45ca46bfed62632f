"""Toxicity scores from a logistic regression trained by FTRL-proximal.

Features are hashed: words, their first letters, pairs of neighbours and pairs
that skip a word. Each coordinate has a learning rate of its own, and the L1
penalty leaves few weights, so the model is small whatever it was trained on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.text import hash_words, mix, slices, with_columns

BITS = 22
#: Labelled documents that a model is trained on at most.
TRAINING_DOCS = 20_000
STEM_BYTES = 5


def features(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct feature numbers of each text, A-Z folded; none for texts without words."""
    shift = np.uint64(64 - BITS)
    for low, high in slices(texts):
        words = hash_words(texts[low:high], lower=True)
        h = words.hashes
        raw = np.frombuffer(words.data, np.uint8)
        stems = np.zeros(len(h), np.uint64)
        for k in range(STEM_BYTES):
            at = words.starts + k
            stems = stems * np.uint64(257) + np.where(at < words.ends, raw[np.minimum(at, len(raw) - 1)], 0).astype(np.uint64)
        views = [h, mix(stems + np.uint64(1))]
        views += [mix(h[:-gap] * np.uint64(3) + h[gap:] + np.uint64(gap)) if len(h) > gap else h[:0] for gap in (1, 2)]
        for i in range(len(words)):
            a, b = words.first[i], words.first[i + 1]
            own = [views[0][a:b], views[1][a:b], views[2][a : max(a, b - 1)], views[3][a : max(a, b - 2)]]
            yield np.unique((np.concatenate(own) >> shift).astype(np.int32))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.tobytes() for x in features(batch.column("text").cast(pa.binary()).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.binary())], names=["doc_id", "toxic", "features"])


def ftrl(examples: list[tuple[np.ndarray, int]], passes: int = 3, alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1, toxic_weight: float = 1.0) -> np.ndarray:
    """Weights of the features, and the bias last, after ``passes`` over the examples in their order."""
    z, n = np.zeros((1 << BITS) + 1, np.float64), np.zeros((1 << BITS) + 1, np.float64)
    for _ in range(passes):
        for own, label in examples:
            i = np.append(own, 1 << BITS)
            zi, ni = z[i], n[i]
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2), 0)
            g = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (toxic_weight if label else 1)
            z[i] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[i] = ni + g * g
    return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0).astype(np.float32)


def _train(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("turn")
    weights = ftrl([(np.frombuffer(f, np.int32), int(y)) for f, y in zip(group["features"], group["toxic"], strict=True)])
    used = np.flatnonzero(weights)
    return pd.DataFrame({"feature": used.astype(np.int32), "weight": weights[used]})


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and weights learnt from ``labels`` (``doc_id``, ``toxic``) on the texts of ``docs``.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    ids, so the model fits one task. Rows with a null id or label are left
    out. Without labels there are no weights.
    """
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(_packed, "doc_id long, toxic int, features binary")
    model = rows.withColumns({"turn": F.xxhash64("doc_id", "toxic"), "all": F.lit(0)}).groupBy("all").applyInPandas(_train, "feature int, weight float").toPandas()
    return model["feature"].to_numpy(np.int32), model["weight"].to_numpy(np.float32)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``score``: the chance from 0 to 1 that a text (column ``text``) is toxic.

    Texts without words, null ones too, score 0. So do texts that the model
    has learnt nothing about: it has no bias, and no weight for any of their
    features. A model without weights thus finds every text clean. A column
    named ``score`` is replaced.
    """
    docs = docs.drop("score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << BITS) + 1, np.float32)
        used, values = sent.value
        weights[used] = values
        for batch in batches:
            found = list(features(batch.column("text").cast(pa.binary()).to_pylist()))
            sums = np.array([weights[f].sum() + weights[-1] for f in found], np.float64)
            chance = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            known = [len(f) > 0 and bool(weights[-1] or weights[f].any()) for f in found]
            yield batch.append_column("score", pa.array(np.where(known, chance, 0.0)))

    return docs.mapInArrow(run, with_columns(docs, "score double"))
