"""A training corpus from raw documents: filter, de-duplicate, decontaminate, tokenise.

Every stage takes ``(spark, docs, tables_dir)`` and returns documents for the
next one. ``run`` writes what each stage returns to a new folder under
``spark.checkpoint.dir`` and reads it again, so a lost executor never costs
more than the stage at hand.

Documents have the columns ``doc_id`` and ``text``; any others are handed on,
whatever their names. Each row counts as a document of its own, also where rows
lack an id or share one, so a decision on one text never removes another. Null
texts are empty ones, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import byte_bpe, toxicity
from dugout.llm.leaks import find_leaks
from dugout.llm.near_copies import near_copies
from dugout.llm.queries import read, tokenizer_file
from dugout.llm.repeats import remove_repeats
from dugout.sources.sinks import cut_lineage, fresh_dir, write_table


def _fold(docs: DataFrame) -> DataFrame:
    """``doc_id, text, given``; ``given`` holds all other columns, so their names can't clash with those of an operator."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.col("doc_id"), *others).alias("given"))


def _given(docs: DataFrame, without: str = "") -> list[Column]:
    """The columns of ``docs`` out of its folded form, in their order."""
    return [F.col("text") if c == "text" else F.col("given").getField(c).alias(c) for c in docs.columns if c != without]


def _own_ids(folded: DataFrame) -> DataFrame:
    """Folded documents with a ``doc_id`` for each row: the given one, or its place in their order where ids are missing or shared."""
    if folded.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return folded
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    placed = folded.repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(placed.withColumn("doc_id", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.5; without labels to learn from, all of them."""
    model = toxicity.train(docs.select("doc_id", "text"), read(spark, tables_dir, "labels"))
    return toxicity.score(_fold(docs), model).where("score < 0.5").select(*_given(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Of repeated rows one stays; texts without words all do."""
    rows = _own_ids(_fold(docs))
    return rows.join(near_copies(rows).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*_given(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier too; those with nothing left go, untouched ones keep their layout."""
    cut = remove_repeats(_own_ids(_fold(docs))).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    out = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        size = F.when(F.col("n_removed") == 0, F.col("given.n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("given", F.col("given").withField("n_chars", size))
    return out.select(*_given(docs))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    rows = _own_ids(_fold(docs))
    return rows.join(find_leaks(rows, read(spark, tables_dir, "benchmark")).select("doc_id"), "doc_id", "left_anti").select(*_given(docs))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with ``ids`` and ``n_tokens`` in place of their text, and ``exact``: whether the ids decode to the very text.

    Given columns with these names get the prefix ``doc_``.
    """
    tokens = byte_bpe.round_trip(_fold(docs), tokenizer_file("byte_bpe_50k.tiktoken"))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    new = {"ids": F.col("ids"), "n_tokens": F.size("ids"), "exact": exact}
    kept = [c.alias(f"doc_{name}") if name in new else c for c, name in zip(_given(docs, "text"), [n for n in docs.columns if n != "text"], strict=True)]
    return tokens.select(*kept, *[c.alias(name) for name, c in new.items()])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("byte-level tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``; returns the tokenised corpus."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, f"corpus/{name.replace(' ', '-')}")
        docs = spark.read.parquet(write_table(stage(spark, docs, tables_dir), folder))
    return docs
