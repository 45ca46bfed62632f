"""Near-duplicate documents: an inverted join on the coordinates of MinHash signatures.

Every document is a set of word shingles. Documents with equal sets form one
class, and one member stands for it. Each class posts itself under the
(coordinate, value) pairs of its signature. Two similar sets agree in many
coordinates, so with coordinates ordered from rare to frequent they must meet
within a prefix of each list; classes with too few shared coordinates are
skipped. Where classes meet, agreeing coordinates are counted, pairs above the
match threshold stay, and these are confirmed on the full sets.

All classes that meet under the postings of one smallest member are compared
together, in blocks of bounded size. A block returns a spanning forest of its
links, never its pairs, so a family of thousands of near copies stays small.
Where there are several blocks, every class is first compared with the smallest
member alone. Two classes that are both linked to it are in one component
whatever they share, so only pairs with a class that isn't are compared further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.graph import components
from dugout.llm.text import hash_words, mix, slices, window_hashes
from dugout.sources.sinks import cut_lineage

SHINGLE_WORDS = 5
COORDINATES = 32
#: Two sets with a similarity of 0.75 agree in fewer coordinates than this twice in a million cases.
MATCHES = 12
#: Classes compared with each other in one task at a time.
BLOCK = 512

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_FACTORS, _TERMS = _SEEDS[:COORDINATES] | np.uint64(1), _SEEDS[COORDINATES:]


def shingle_sets(texts: list[bytes | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z folded; a shorter text is one shingle, an empty one none."""
    for low, high in slices(texts):
        words = hash_words(texts[low:high], lower=True)
        windows = window_hashes(words.hashes, size)
        for i in range(len(words)):
            a, b = words.first[i], words.first[i + 1]
            yield np.unique(windows[a : b - size + 1] if b - a >= size else window_hashes(words.hashes[a:b], b - a))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over the set, in pieces of bounded memory."""
    parts = [(shingles[i : i + 4096, None] * _FACTORS + _TERMS).min(axis=0) for i in range(0, len(shingles), 4096)]
    return np.min(parts, axis=0)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for s in shingle_sets(batch.column("text").cast(pa.binary()).to_pylist()):
            sizes.append(len(s))
            keys.append(np.array([mix(s).sum(), mix(s + np.uint64(1)).sum()], np.uint64).tobytes() if len(s) else None)
            signatures.append(signature(s).view(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_key", "signature"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text").cast(pa.binary()).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["member", "shingles"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set, by products of 0/1 matrices over shared shingles."""
    la, ra = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(la, ra)
    out = np.zeros((len(left), len(right)), np.float32)
    lrow, rrow = np.repeat(np.arange(len(left)), [len(s) for s in left]), np.repeat(np.arange(len(right)), [len(s) for s in right])
    lcol, rcol = np.searchsorted(shared, la), np.searchsorted(shared, ra)
    if len(shared):
        lfit, rfit = shared[np.minimum(lcol, len(shared) - 1)] == la, shared[np.minimum(rcol, len(shared) - 1)] == ra
        lrow, lcol, rrow, rcol = lrow[lfit], lcol[lfit], rrow[rfit], rcol[rfit]
    for at in range(0, len(shared), 8192):
        width = min(8192, len(shared) - at)
        grids = []
        for n, row, col in ((len(left), lrow, lcol), (len(right), rrow, rcol)):
            here = (col >= at) & (col < at + width)
            grid = np.zeros((n, width), np.float32)
            grid[row[here], col[here] - at] = 1
            grids.append(grid)
        out += grids[0] @ grids[1].T
    return out


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Links that join what the pairs (a, b) of n nodes join, at most n - 1."""
    root, out = list(range(n)), []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = x, y
        while root[p] != p:
            root[p] = p = root[root[p]]
        while root[q] != q:
            root[q] = q = root[root[q]]
        if p != q:
            root[max(p, q)] = min(p, q)
            out.append((x, y))
    return out


def exact_links(group: pd.DataFrame, sets: list[np.ndarray], similarity: int, likely: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pd.DataFrame:
    """Links within a block, or between the two blocks, of classes that meet.

    ``likely`` tells for two lists of rows of ``group`` which pairs are worth
    comparing; these are confirmed on their full ``sets``.
    """
    ids = group["member"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    own = group["own"].to_numpy()
    low, high = own.min(), own.max()
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    near = likely(left, right)
    if low == high:
        near = np.triu(near, 1)
    if not near.any():
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    rows, cols = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    common = _overlaps([sets[left[i]] for i in rows], [sets[right[j]] for j in cols])
    union = sizes[left[rows]][:, None] + sizes[right[cols]][None, :] - common
    i, j = np.nonzero(near[np.ix_(rows, cols)] & (100 * common.astype(np.float64) >= similarity * union.astype(np.float64)))
    found = _forest(left[rows[i]], right[cols[j]], len(ids))
    return pd.DataFrame({"a": [ids[x] for x, _ in found], "b": [ids[y] for _, y in found]}, dtype="int64")


def _confirm(similarity: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("member")
        signs = np.stack(group["signature"].to_numpy())

        def agree(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            matches = np.zeros((len(left), len(right)), np.uint8)
            for k in range(signs.shape[1]):
                matches += signs[left, k][:, None] == signs[right, k][None, :]
            return matches >= MATCHES

        return exact_links(group, [np.frombuffer(s, np.uint64) for s in group["shingles"]], similarity, agree)

    return links


def in_blocks(met: DataFrame) -> DataFrame:
    """``met`` (``hub``, ``member``) dealt out as ``hub, member, own, low, high``: every two blocks of a hub's members share a group."""
    blocks = met.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), "blocks").cast("int")
    cells = met.join(blocks, "hub").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cells.select("hub", "member", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _sized(met: DataFrame) -> DataFrame:
    """``met`` with the number of blocks that the members of each hub fill."""
    return met.join(met.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "hub")


def _with_first(sized: DataFrame) -> DataFrame:
    """Groups that compare the first member of every hub of several blocks with each other member; columns as ``in_blocks``."""
    wide = sized.where("blocks > 1")
    first = wide.where("member = hub").select("hub", "member", F.lit(-1).alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("high"))
    others = wide.where("member <> hub").withColumn("own", F.pmod(F.xxhash64("member"), "blocks").cast("int")).select("hub", "member", "own", F.col("own").alias("high"))
    return first.unionByName(others).select("hub", "member", "own", F.lit(-1).alias("low"), "high")


def _remaining(sized: DataFrame, linked: DataFrame) -> DataFrame:
    """Groups for all pairs that ``_with_first`` leaves open, given its links (``a`` the first member, ``b``); columns as ``in_blocks``.

    The members without a link to the first get the lowest blocks, and every
    group takes one of these. Hubs of one block are one group.
    """
    small = sized.where("blocks = 1").select("hub", "member", *[F.lit(0).alias(c) for c in ("own", "low", "high")])
    known = linked.select(F.col("a").alias("hub"), F.col("b").alias("member"), F.lit(True).alias("known"))
    wide = sized.where("blocks > 1 and member <> hub").join(known, ["hub", "member"], "left").select("hub", "member", F.col("known").isNotNull().alias("known"))
    blocks = lambda rows: F.ceil(F.count_if(rows) / BLOCK).cast("int")
    dealt = wide.join(wide.groupBy("hub").agg(blocks(~F.col("known")).alias("open"), blocks(F.col("known")).alias("done")).where("open > 0"), "hub")
    turn = F.xxhash64("member")
    own = F.when(F.col("known"), F.col("open") + F.pmod(turn, F.greatest("done", F.lit(1)))).otherwise(F.pmod(turn, F.greatest("open", F.lit(1)))).cast("int")
    partners = F.when(F.col("known"), F.col("open")).otherwise(F.col("open") + F.col("done"))
    cells = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
    return small.unionByName(cells.select("hub", "member", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def near_copies(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    Two documents are linked when ``similarity`` per cent of the shingles that
    either has are in both; a component holds everything reachable by links,
    and its smallest ``doc_id`` names it and is kept. Texts without words are
    linked with nothing. A row without ``doc_id`` is a component of its own
    (``component_id`` null) and kept. Rows that repeat a ``doc_id`` share its
    component.
    """
    rows = cut_lineage(docs.select("doc_id", "text").mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, signature array<long>"))
    classes = rows.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("member"), F.min("signature").alias("signature"))

    # Coordinates that only one class has can't bring two together.
    posted = classes.select("member", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    lists = posted.join(shared, ["coordinate", "value"]).groupBy("member").agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "value"))).alias("posts"))
    # Unshared coordinates come first in the order from rare to frequent, so they use up the prefix.
    prefix = F.size("posts") - F.lit(MATCHES - 1)
    posts = lists.where(prefix > 0).select("member", F.explode(F.slice("posts", 1, prefix)).alias("post")).select("member", "post.coordinate", "post.value")
    posts = cut_lineage(posts)
    hubs = posts.groupBy("coordinate", "value").agg(F.min("member").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = cut_lineage(posts.join(hubs, ["coordinate", "value"]).select("hub", "member").distinct())

    members = met.select(F.col("member").alias("doc_id")).distinct()
    sets = docs.select("doc_id", "text").join(members, "doc_id", "left_semi").mapInArrow(_full_sets, "member long, shingles binary").dropDuplicates(["member"])
    # Both comparisons read the sets, so the texts are shuffled and cut into shingles once.
    sets = cut_lineage(sets.join(classes.select("member", "signature"), "member"))

    def compared(cells: DataFrame) -> DataFrame:
        return cells.join(sets, "member").groupBy("hub", "low", "high").applyInPandas(_confirm(similarity), "a long, b long")

    sized = _sized(met)
    with_first = cut_lineage(compared(_with_first(sized)))
    links = with_first.unionByName(compared(_remaining(sized, with_first)))

    found = components(links)
    named = classes.join(found, classes["member"] == found["node"], "left").select("set_key", F.coalesce("component", "member").alias("component_id"))
    out = rows.join(named, "set_key", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
