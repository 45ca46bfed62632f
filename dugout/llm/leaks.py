"""Benchmark passages in training documents, also reworded ones, by latent semantic retrieval.

Benchmark texts and documents are cut into passages of words, weighted by
TF-IDF over all documents. A randomised singular value decomposition of the
benchmark's passages gives the space in which document passages are compared
with them. Stretches of a document that lack too many words of every benchmark
text can't match and are left out first. Close pairs are checked word by word: the longest common
subsequence must cover most of the benchmark text, or a good part of it
together with its closing words, which hold the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.text import Words, hash_words, slices

BITS = 15
RANK = 96
PASSAGE_WORDS, STRIDE = 32, 16
COSINE = 0.5
COPIED, REWORDED = 0.65, 0.6
ANSWER_WORDS = 3
#: Passages in a row that are left out together where they lack too many words of every benchmark text.
REGION = 32
#: Benchmark texts that are searched for at a time.
BLOCK = 4096


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each hashed word, and under -1 how many documents there are."""
    counts, total = np.zeros(1 << BITS, np.int64), 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for low, high in slices(texts):
            words = hash_words(texts[low:high], lower=True)
            doc = np.repeat(np.arange(len(words)), np.diff(words.first))
            seen = np.sort((doc << BITS) | _buckets(words))
            seen = seen[np.diff(seen, prepend=-1) > 0]
            counts += np.bincount(seen & ((1 << BITS) - 1), minlength=1 << BITS)
        total += len(texts)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], total))], names=["bucket", "n"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies of the hashed words over all of ``docs``."""
    rows = docs.select("text").mapInArrow(_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << BITS) + 1)
    counts[rows["bucket"]] = rows["n"]
    return np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + np.float32(0.1)


def _starts(n: int) -> range:
    """Where the passages of a text of ``n`` words start; the last ones may be shorter."""
    return range(0, max(1, n - PASSAGE_WORDS + STRIDE), STRIDE)


def _sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray, basis: np.ndarray | None) -> np.ndarray:
    """For the passages' TF-IDF matrix A of a task: A'A times ``basis``, one row for each hashed word."""
    out = np.zeros_like(basis)
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        words = hash_words(texts, lower=True)
        buckets = _buckets(words)
        for i in range(len(words)):
            own = buckets[words.of(i)]
            for at in _starts(len(own)) if len(own) else ():
                used, counts = np.unique(own[at : at + PASSAGE_WORDS], return_counts=True)
                row = counts * weights[used]
                row /= np.linalg.norm(row)
                out[used] += row[:, None] * (row @ basis[used])
    return out


def latent_space(texts: DataFrame, weights: np.ndarray, rank: int = RANK, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors of the passages of ``texts``, one row for each hashed word.

    Every round multiplies a random basis by the matrix and its transpose. The
    tasks add up their parts of the product in slices of words, so what comes
    back has a fixed size whatever the number of passages.
    """
    basis = np.random.default_rng(7).standard_normal((1 << BITS, rank)).astype(np.float32)
    step = 1 << (BITS - 6)
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            out = _sums(batches, weights, basis)
            parts = [(i, out[i : i + step].tobytes()) for i in range(0, len(out), step) if out[i : i + step].any()]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())], names=["part", "values"])

        def add(group):
            total = np.sum([np.frombuffer(v, np.float32) for v in group["values"]], axis=0)
            return group.head(1).assign(values=[total.astype(np.float32).tobytes()])

        product = np.zeros_like(basis)
        for row in texts.select("text").mapInArrow(run, "part int, values binary").groupBy("part").applyInPandas(add, "part int, values binary").collect():
            product[row["part"] : row["part"] + step] = np.frombuffer(row["values"], np.float32).reshape(step, rank)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def _vectors(own: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Unit vectors of a text's passages in the latent space; ``space`` holds the weighted words."""
    halves = np.add.reduceat(space[own], np.arange(0, len(own), STRIDE), axis=0)
    if len(halves) > 1:
        halves = halves[:-1] + halves[1:]
    return halves / np.maximum(np.linalg.norm(halves, axis=1, keepdims=True), 1e-9)


def common_words(a: list, b: list) -> int:
    """The length of the longest common subsequence, with one bit for each element of ``a``."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every = row = (1 << len(a)) - 1
    for x in b:
        fits = row & places.get(x, 0)
        row = ((row + fits) | (row - fits)) & every
    return len(a) - row.bit_count()


def _check(item: list[int], doc: np.ndarray, at: int) -> int:
    """The common subsequence of a benchmark text and what stands around a passage, or 0 if it covers too little.

    A reworded text must also have its closing words there.
    """
    near = doc[max(0, at - len(item)) : at + PASSAGE_WORDS + len(item)].tolist()
    common, end = common_words(item, near), item[-ANSWER_WORDS:]
    if common >= COPIED * len(item):
        return common
    answered = common >= REWORDED * len(item) and any(near[i : i + len(end)] == end for i in range(len(near)))
    return common if answered else 0


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``doc_id, item_id, start, common, coverage`` for each text of ``benchmark`` that a document holds.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.
    ``start`` is the word around which the match lies, ``common`` the length
    of the common subsequence and ``coverage`` its share of the benchmark text.
    Documents and benchmark texts without words match nothing. Rows that
    repeat an id are judged one by one.
    """
    weights = word_weights(docs)
    space = latent_space(benchmark, weights) * weights[:, None]
    sent = docs.sparkSession.sparkContext.broadcast(space)
    blocks = max(1, -(-benchmark.count() // BLOCK))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", F.col("text").cast("binary").alias("text")).collect()
        words = hash_words([bytes(r["text"] or b"") for r in rows], lower=True)
        items = [(r["item_id"], words.hashes[words.of(i)]) for i, r in enumerate(rows) if words.first[i + 1] > words.first[i]]
        if items:
            part = docs.select("doc_id", "text").mapInArrow(_search(items, sent, cosine), "doc_id long, item_id long, start long, common int, coverage double")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start long, common int, coverage double")
    return found


def _search(items: list[tuple[int, np.ndarray]], sent, cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, owner, wanted = sent.value, [], []
        for k, (_, own) in enumerate(items):
            vectors = _vectors((own >> np.uint64(64 - BITS)).astype(np.int64), space)
            owner += [k] * len(vectors)
            wanted.append(vectors)
        wanted, owner, lists = np.concatenate(wanted).T.copy(), np.array(owner), [own.tolist() for _, own in items]
        sizes = np.array([len(own) for own in lists])
        item_words = (np.concatenate([own for _, own in items]) >> np.uint64(64 - BITS)).astype(np.int64)
        item_starts, longest = np.cumsum(sizes) - sizes, int(sizes.max())

        def enough(part: np.ndarray) -> np.ndarray:
            """Which benchmark texts can have enough of their words among ``part``; equal buckets only add some."""
            seen = np.zeros(1 << BITS, np.int32)
            seen[part] = 1
            return np.add.reduceat(seen[item_words], item_starts) >= REWORDED * sizes

        for batch in batches:
            texts, ids, out = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("doc_id").to_pylist(), []
            for low, high in slices(texts, 1 << 19):
                words = hash_words(texts[low:high], lower=True)
                buckets = _buckets(words)
                for i in range(len(words)):
                    own, doc = buckets[words.of(i)], words.hashes[words.of(i)]
                    if not len(own):
                        continue
                    best: dict[int, tuple[int, int]] = {}
                    for at in range(0, max(1, len(own) - STRIDE), REGION * STRIDE):
                        end = at + (REGION + 1) * STRIDE
                        possible = enough(own[max(0, at - longest) : end + longest])
                        if not possible.any():
                            continue
                        near = _vectors(own[at:end], space) @ wanted >= cosine
                        rows, hits = np.nonzero(near & possible[owner])
                        for p, k in sorted(set(zip(rows.tolist(), owner[hits].tolist(), strict=True))):
                            start = at + p * STRIDE
                            if common := _check(lists[k], doc, start):
                                best[k] = max(best.get(k, (0, 0)), (common, -start))
                    out += [(ids[low + i], items[k][0], -start, common, common / len(lists[k])) for k, (common, start) in best.items()]
            if out:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=["doc_id", "item_id", "start", "common", "coverage"])

    return run
