"""Word phrases that occur together more often than chance, per language, from full-text indexes.

The corpus is cut into shards, and each gets an FM-index over word ids: the
Burrows-Wheeler transform of its pieces (runs of words without punctuation
between them). Every phrase is an interval of rows in the index. All intervals
of one length are extended by the word to their left at once; the rows of an
extended interval also lie within that of the phrase without its last word, so
both shorter phrases are known, and a phrase is dropped as soon as one of them
is rare.

Shards see only a part of each count. So all of them first report their words
and pairs of words, then the phrases of three made of pairs that are frequent
everywhere together, and so on. What is frequent goes back to them as a bit map
of fixed size. It may let a rare phrase through to the next count, but no
frequent one is lost, so the map's size never changes a result. At the end, one
shard spells each frequent phrase.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.text import SLICE_BYTES, hash_words, mix, slices
from dugout.sources.sinks import cut_lineage

#: Words and ends of pieces in one index.
SHARD_WORDS = 1 << 22
#: Bits of a map of frequent phrases: 16 MB, enough for ten million phrases with few errors.
MAP_BITS = 1 << 27
UNKNOWN_LANG = "und"

# Punctuation ends a piece, as the control characters 10 to 13 do; A-Z are folded.
_PIECES = bytes(10 if chr(b) in ".,;:!?" else b for b in range(256)).lower()
_PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHARD = "id int, size int, rows binary, symbols binary, words binary, langs array<string>, lang_of binary, totals array<long>"


def transform(ids: np.ndarray) -> np.ndarray:
    """The Burrows-Wheeler transform of word ids from 1 in which 0 ends each piece.

    Ends of pieces differ from each other and come before all words, so suffixes
    are compared within their piece only. Prefix doubling sorts just what is still tied.
    """
    n, ends = len(ids), ids == 0
    rank = np.where(ends, np.cumsum(ends, dtype=np.int32) - 1, ids + np.int32(n))
    order, slots, key, step = np.arange(n, dtype=np.int32), np.arange(n, dtype=np.int32), rank, 0
    while len(slots):
        sort = np.argsort(key)
        tied, key = order[slots][sort], key[sort]
        order[slots] = tied
        first = np.append(True, key[1:] != key[:-1])
        rank[tied] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots), dtype=np.int32), 0))]
        slots = slots[~(first & np.append(first[1:], True))]
        step = max(1, 2 * step)
        tied = order[slots]
        key = rank[tied].astype(np.int64) * n + rank[tied + step]
    return ids[order - 1]


class PhraseIndex:
    """Intervals of phrases in a transform: ``first`` holds each row's word, ``rest`` the row that continues after it."""

    def __init__(self, rows: np.ndarray):
        self.rest = np.argsort(rows, kind="stable").astype(np.int32)
        self.first = rows[self.rest]

    def words(self) -> np.ndarray:
        """For every row the start of its word's interval; -1 for ends of pieces."""
        return self._intervals(self.first, self.first > 0)

    def extend(self, phrases: np.ndarray) -> np.ndarray:
        """For every row the start of the interval of the phrase one word longer; -1 if either shorter one has none."""
        rest = phrases[self.rest]
        return self._intervals(rest, (self.first > 0) & (phrases >= 0) & (rest >= 0))

    def _intervals(self, key: np.ndarray, valid: np.ndarray) -> np.ndarray:
        new = np.append(True, (key[1:] != key[:-1]) | (self.first[1:] != self.first[:-1]))
        start = np.maximum.accumulate(np.where(new, np.arange(len(key), dtype=np.int32), 0))
        return np.where(valid, start, np.int32(-1))


def counts(intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of all intervals."""
    start = np.flatnonzero(np.append(True, intervals[1:] != intervals[:-1]))
    n, valid = np.diff(start, append=len(intervals)), intervals[start] >= 0
    return start[valid], n[valid]


class _Shard:
    """Collects the words of texts until an index is made of them; a word of two languages is two words."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.ids: dict[int, int] = {0: 0}
        self.words: list[bytes] = [b""]
        self.langs: list[str] = []
        self.lang_of: list[int] = [0]
        self.size = 0

    def add(self, lang: str, texts: list[bytes]) -> None:
        words = hash_words([t.translate(_PIECES) for t in texts])
        if not len(words.hashes):
            return
        if lang not in self.langs:
            self.langs.append(lang)
        raw = np.frombuffer(words.data, np.uint8)
        breaks = np.cumsum((raw >= 10) & (raw <= 13))[words.starts]
        piece = np.cumsum(np.append(False, breaks[1:] != breaks[:-1]))
        own = hash_words([lang.encode().hex().encode() or b"-"]).hashes
        symbols, at, place = np.unique(np.maximum(mix(words.hashes + own), 1), return_index=True, return_inverse=True)
        for symbol, i in zip(symbols.tolist(), at.tolist(), strict=True):
            if symbol not in self.ids:
                self.ids[symbol] = len(self.words)
                self.words.append(words.data[words.starts[i] : words.ends[i]])
                self.lang_of.append(self.langs.index(lang))
        part = np.zeros(len(place) + piece[-1] + 1, np.int32)
        part[np.arange(len(place)) + piece] = np.array([self.ids[x] for x in symbols.tolist()], np.int32)[place]
        self.parts.append(part)
        self.size += len(part)

    def index(self, number: int) -> pa.RecordBatch:
        ids, self.parts = np.concatenate(self.parts), []
        words, lang_of = b"\n".join(self.words), np.array(self.lang_of, np.int32)
        totals = np.bincount(lang_of[ids[ids > 0]], minlength=len(self.langs))
        row = {
            "id": int(mix(np.uint64([number]))[0]) % MAP_BITS,
            "size": self.size,
            "rows": _pack(transform(ids).tobytes()),
            "symbols": np.fromiter(self.ids, np.uint64).tobytes(),
            "words": _pack(words),
            "langs": self.langs,
            "lang_of": _pack(lang_of.tobytes()),
            "totals": totals,
        }
        kinds = dict.fromkeys(row, pa.binary()) | {"id": pa.int32(), "size": pa.int32(), "langs": pa.list_(pa.string()), "totals": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([pa.array([v], kinds[name]) for name, v in row.items()], names=list(row))


def _pack(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> bytes:
    return pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _cut(text: bytes) -> Iterator[bytes]:
    """A very long text in parts that end where a piece does."""
    low = 0
    while len(text) - low > SLICE_BYTES and (end := _PIECE_END.search(text, low + SLICE_BYTES)):
        yield text[low : end.start()]
        low = end.end()
    yield text[low:]


def _build(shard_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = _Shard(), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang in batch.column("lang").unique().to_pylist():
                own = [part for text in texts.filter(pc.equal(batch.column("lang"), lang)).to_pylist() for part in _cut(text)]
                for low, high in slices(own):
                    shard.add(lang, own[low:high])
                    if shard.size >= shard_words:
                        yield shard.index(number)
                        shard, number = _Shard(), number + 1
        if shard.size:
            yield shard.index(number)

    return run


def _each_shard(work: Callable[[dict, PhraseIndex, np.ndarray], Iterator[pa.RecordBatch]]):
    """Opens the shards of a task one by one, with their index and the hashes of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                index = PhraseIndex(np.frombuffer(_unpack(row.pop("rows")), np.int32))
                yield from work(row, index, np.frombuffer(row["symbols"], np.uint64))

    return run


def _keys(index: PhraseIndex, start: np.ndarray, symbols: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the phrases of ``size`` words whose intervals begin at ``start``."""
    keys = np.zeros(len(start), np.uint64)
    for _ in range(size):
        keys = mix(keys * _FACTOR + symbols[index.first[start]])
        start = index.rest[start]
    return keys


def _in_map(bits: Broadcast, keys: np.ndarray, shard: int = 0) -> np.ndarray:
    slot = keys & np.uint64(MAP_BITS - 1) ^ np.uint64(shard)
    return (bits.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _levels(index: PhraseIndex, symbols: np.ndarray, known: Broadcast | None, new: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``size, start, keys, n`` for phrases of up to ``longest`` words whose parts of less than ``new`` words are all ``known``."""
    phrases = index.words()
    for size in range(1, longest + 1):
        start, n = counts(phrases)
        keys = _keys(index, start, symbols, size)
        yield size, start, keys, n
        if size < new:
            frequent = np.zeros(len(phrases) + 1, bool)
            frequent[start] = _in_map(known, keys)
            phrases = np.where(frequent[phrases], phrases, np.int32(-1))
        if size < longest:
            phrases = index.extend(phrases)


def _count(known: Broadcast | None, new: int, longest: int):
    def work(row: dict, index: PhraseIndex, symbols: np.ndarray) -> Iterator[pa.RecordBatch]:
        for size, _, keys, n in _levels(index, symbols, known, new, longest):
            if size >= new:
                columns = [pa.array(keys.view(np.int64)), pa.array(n, pa.int64()), pa.array(np.full(len(n), row["id"], np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "shard"])

    return work


def _spell(spelled: Broadcast, known: Broadcast, longest: int):
    def work(row: dict, index: PhraseIndex, symbols: np.ndarray) -> Iterator[pa.RecordBatch]:
        words, langs = pa.array(_unpack(row["words"]).split(b"\n"), pa.binary()), pa.array(row["langs"], pa.string())
        lang_of = np.frombuffer(_unpack(row["lang_of"]), np.int32)
        for size, start, keys, _ in _levels(index, symbols, known, longest, longest):
            own = _in_map(spelled, keys, row["id"])
            line, parts = start[own], []
            lang = langs.take(pa.array(lang_of[index.first[line]]))
            for _ in range(size):
                parts.append(words.take(pa.array(index.first[line])))
                line = index.rest[line]
            columns = [pa.array(keys[own].view(np.int64)), lang, pc.binary_join_element_wise(*parts, b" ").cast(pa.string()), pa.array(np.full(len(lang), size, np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "lang", "phrase", "size"])

    return work


def _bit_map(keys: DataFrame) -> Broadcast:
    """A bit for every ``key``, at the place that its last bits name."""
    slot = F.col("key").bitwiseAND(MAP_BITS - 1)
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS >> 6, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bits)


def phrase_counts(docs: DataFrame, max_words: int = 5, min_count: int = 100, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``lang, phrase, size, n`` for every phrase of up to ``max_words`` words that occurs ``min_count`` times in the texts of its language.

    ``docs`` has the columns ``text`` (null counts as empty) and ``lang`` (null
    counts as ``und``). A-Z are folded. Words are runs of characters other than
    space and tab; punctuation and line breaks end a phrase. Overlapping
    occurrences count, and so does every repeated row. The empty phrase, of size
    0, holds the number of all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = cut_lineage(texts.mapInArrow(_build(shard_words), _SHARD))
    short = shards.select("id", "size", "rows", "symbols")
    known, frequent, new = None, [], 1
    for longest in sorted({min(size, max_words) for size in (2, 3, max_words)}):
        # A shard counts every phrase once, so there is nothing to add up before the shuffle.
        counted = short.mapInArrow(_each_shard(_count(known, new, longest)), "key long, n long, shard int").repartition("key").groupBy("key")
        frequent.append(cut_lineage(counted.agg(F.sum("n").alias("n"), F.min("shard").alias("shard")).where(F.col("n") >= min_count)))
        known, new = _bit_map(reduce(DataFrame.union, frequent)), longest + 1
    found = reduce(DataFrame.union, frequent)
    spelled = _bit_map(found.select(F.col("key").bitwiseXOR(F.col("shard")).alias("key")))
    texts = shards.mapInArrow(_each_shard(_spell(spelled, known, max_words)), "key long, lang string, phrase string, size int").dropDuplicates(["key"])
    totals = shards.select(F.explode(F.arrays_zip("langs", "totals")).alias("x")).groupBy(F.col("x.langs").alias("lang")).agg(F.sum("x.totals").alias("n"))
    return texts.join(found, "key").select("lang", "phrase", "size", "n").union(totals.select("lang", F.lit(""), F.lit(0), "n"))


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000, absorbed: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language whose parts stand together more often than chance.

    A phrase of two words or more occurs ``a`` times. Cut in two parts that
    occur ``l`` and ``r`` times among the language's ``n`` words, it scores
    ``floor(1000 * a * n / (l * r))``; its weakest cut counts, on ties the one
    with the shortest first part. Phrases are left out if a longer one that
    holds them occurs at least ``absorbed`` per cent as often. Ranks go by score,
    then ``a``, then the phrase. See ``phrase_counts`` for what counts as a phrase.
    """
    counted = cut_lineage(phrase_counts(docs, max_words, min_count))
    known, totals = counted.where("size > 0").select("lang", "phrase", "n"), counted.where("size = 0").select("lang", F.col("n").alias("all"))
    phrases = counted.where("size > 1")
    # A longer phrase that occurs as often means one by a single word that does too.
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    longer = phrases.where("size > 2").select("lang", shorter.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed} * n")
    cuts = kept.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "all", "l", "r")}
    score = F.call_function("div", (whole["a"] * whole["all"]).cast("decimal(35,0)") * 1000, whole["l"] * whole["r"])
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "all").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that no task sorts all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ahead = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score")
