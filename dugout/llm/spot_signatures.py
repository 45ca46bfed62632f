"""Document fingerprints from spot signatures.

Very common words stand all over natural text, but seldom in menus or lists.
Each such anchor is followed by a chain of content words, and the chains of a
text make a set that survives small edits. The fingerprint keeps the smallest
hashes of that set, which estimate the Jaccard likeness of two texts.

To find similar documents in a whole corpus, the sets are partitioned by length:
sets of very different lengths can't be similar, so only neighbouring bands
meet. Within a band, documents meet under the rarest of their signatures and
are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.graph import components
from dugout.llm.near_copies import exact_links, in_blocks
from dugout.llm.text import hash_words, mix, slices
from dugout.sources.sinks import cut_lineage

#: Common words of English, French, German and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
au aux avec dans de des du elle en est et il la le les ou par pas pour que qui sur un une
auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
como con de del el en es la las lo los más no para por que se su un una y
"""
CHAIN_WORDS = 2
#: Hashes kept in a fingerprint; smaller sets are kept whole.
KEPT = 128


def _anchor_hashes() -> np.ndarray:
    return np.unique(hash_words([ANCHORS.encode()]).hashes)


def signature_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted 32-bit hashes of each text's anchored chains, A-Z folded.

    A text without a complete chain is taken as the set of its words, so only
    texts without words have an empty set.
    """
    anchors = _anchor_hashes()
    for low, high in slices(texts):
        words = hash_words(texts[low:high], lower=True)
        common = np.isin(words.hashes, anchors)
        for i in range(len(words)):
            own, anchored = words.hashes[words.of(i)], common[words.of(i)]
            content = np.flatnonzero(~anchored)
            spots = np.flatnonzero(anchored)
            follows = np.searchsorted(content, spots)
            fits = follows + CHAIN_WORDS <= len(content)
            chain = own[spots[fits]]
            for k in range(CHAIN_WORDS):
                chain = mix(chain + own[content[follows[fits] + k]])
            yield np.unique((chain if len(chain) else own) >> np.uint64(32)).astype(np.uint32)


def fingerprint(signatures: np.ndarray) -> str:
    """The set's size and its smallest hashes, in hexadecimal."""
    return f"{len(signatures):08x}" + signatures[:KEPT].astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The Jaccard likeness of two fingerprints' sets: exact for small sets, else estimated; 1 for two empty ones."""
    x, y = (np.frombuffer(bytes.fromhex(f[8:]), ">u4") for f in (a, b))
    kept = max(len(x), len(y)) if max(int(a[:8], 16), int(b[:8], 16)) > KEPT else len(x) + len(y)
    union = np.union1d(x, y)[:kept]
    return float(np.isin(union, np.intersect1d(x, y)).mean()) if len(union) else 1.0


def _places(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` in descending ``doc_id`` order, cut into ranges; each range also holds a copy of the document after it.

    The borders are ids that occur, so the first document of a range is known
    and can be copied to the end of the range before, without a global sort.
    """
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    found = rows.agg(F.percentile_approx("place", shares, 10_000).alias("borders"), F.min("place").alias("low"), F.max("place").alias("high")).first()
    if found["low"] is None:
        return rows.withColumns({"range": F.lit(0), "copy": F.lit(False)})
    borders = np.unique(np.array([*found["borders"], found["high"]], np.int64))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, place.to_numpy()).astype(np.int32))

    @F.pandas_udf("int")
    def range_before(place: pd.Series) -> pd.Series:
        at = np.searchsorted(borders, place.to_numpy())
        return pd.Series(np.where(borders[at] == place, (at + 1) % len(borders), -1).astype(np.int32))

    own = F.struct(range_of("place").alias("range"), F.lit(False).alias("copy"))
    before = F.struct(range_before("place").alias("range"), F.lit(True).alias("copy"))
    return rows.withColumn("at", F.explode(F.array(own, before))).where("at.range >= 0").select("doc_id", "text", "place", "at.range", "at.copy")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    waiting = None
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        prints = [fingerprint(s) for s in signature_sets([t.encode() for t in texts])]
        rows = list(zip(batch.column("doc_id").to_pylist(), texts, prints, batch.column("range").to_pylist(), batch.column("copy").to_pylist(), strict=True))
        pairs = []
        for row in rows:
            if waiting and not waiting[4] and waiting[3] == row[3]:
                pairs.append((waiting, row))
            waiting = row
        edited = [(a[1][: len(a[1]) - len(a[1]) // 2] + b[1][: len(a[1]) // 2]).encode() for a, b in pairs]
        out = []
        for (a, b), text, signatures in zip(pairs, edited, signature_sets(edited), strict=True):
            changed = fingerprint(signatures)
            out.append((a[0], len(a[1]), hashlib.sha256(text).hexdigest(), a[2], changed, likeness(a[2], changed), likeness(a[2], b[2])))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)


def fingerprints_of_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (columns ``doc_id``, ``text``), of an edit of each text, and how like they are.

    The edit puts the start of the next document, in descending ``doc_id``
    order, in place of the text's second half; the last document is followed
    by the first. Null texts count as empty. Rows without ``doc_id`` come last;
    rows that share one are ordered by text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = _places(docs, parts).repartition("range").sortWithinPartitions("range", "copy", F.desc("place"), "text")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return placed.mapInArrow(_compare, schema)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        sets = [s.view(np.int32) for s in signature_sets(batch.column("text").cast(pa.binary()).to_pylist())]
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(sets, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_signatures", "set_key", "signatures"])


def _links(similarity: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("member")
        sets = group["signatures"].to_list()
        sizes = np.array([len(s) for s in sets], np.int64)

        def long_enough(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            a, b = sizes[left][:, None], sizes[right][None, :]
            return 100 * np.minimum(a, b) >= similarity * np.maximum(a, b)

        return exact_links(group, sets, similarity, long_enough)

    return links


def similar_documents(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """``doc_id, n_signatures, component_id`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    Two documents are linked when ``similarity`` per cent (1 to 99) of the
    signatures that either has are in both; ``component_id`` is the smallest
    ``doc_id`` reachable by links. Texts without words, null ones too, are
    linked with nothing. A row without ``doc_id`` has no component. Rows that
    repeat a ``doc_id`` share its component.
    """
    rows = cut_lineage(docs.select("doc_id", "text").mapInArrow(_signed, "doc_id long, n_signatures long, set_key binary, signatures array<int>"))
    classes = rows.where("doc_id is not null and n_signatures > 0").groupBy("set_key").agg(F.min("doc_id").alias("member"), F.min("signatures").alias("signatures"))

    # Ordered from rare to frequent, two similar sets must meet before either has too few signatures left to share.
    posted = classes.select("member", "set_key", F.size("signatures").alias("size"), F.explode("signatures").alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    lists = posted.join(shared, "value").groupBy("member", "set_key", "size").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("posts"))
    prefix = F.size("posts") - F.ceil(F.col("size") * similarity / 100).cast("int") + 1
    # Bands are a little wider than the ratio of lengths that similar sets can have, so rounding never parts them by two.
    band = F.floor(F.log("size") / float(-1.01 * np.log(similarity / 100))).cast("int")
    posts = lists.where(prefix > 0).select("member", band.alias("own_band"), F.explode(F.slice("posts", 1, prefix)["value"]).alias("value"))
    posts = cut_lineage(posts.withColumn("band", F.explode(F.array("own_band", F.col("own_band") + 1))))

    meetings = posts.groupBy("band", "value").agg(F.min("member").alias("first"), F.count("*").alias("n"), F.count_if(F.col("band") == F.col("own_band")).alias("own"))
    hubs = meetings.where("n > 1 and own > 0").select("band", "value", F.xxhash64("band", "first").alias("hub"))
    met = cut_lineage(posts.join(hubs, ["band", "value"]).select("hub", "member").distinct())
    found = components(in_blocks(met).join(classes.select("member", "signatures"), "member").groupBy("hub", "low", "high").applyInPandas(_links(similarity), "a long, b long"))

    named = classes.join(found, classes["member"] == found["node"], "left").select("set_key", F.coalesce("component", "member").alias("component_id"))
    return rows.join(named, "set_key", "left").select("doc_id", "n_signatures", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
