"""The corpus operators applied to the tables ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import byte_bpe, toxicity
from dugout.llm.fill_in_middle import fill_in_middle, restore
from dugout.llm.leaks import find_leaks
from dugout.llm.licenses import NOTICES, Template, scan_licenses
from dugout.llm.near_copies import near_copies
from dugout.llm.page_text import extract_text
from dugout.llm.phrases import collocations
from dugout.llm.repeats import remove_repeats
from dugout.llm.spot_signatures import fingerprints_of_edits
from dugout.llm.token_counts import count_tokens
from dugout.llm.token_files import read_token_files, write_token_files
from dugout.llm.url_rules import judge_urls
from dugout.sources.sinks import fresh_dir

#: Hosts and paths whose verdict is given; a rule covers subdomains too, and the longest wins.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

#: Licences named in passing.
LICENSE_NAMES = [
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_copies(read(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of words, of repeated words, and a digest of what is left."""
    cut = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of its ids and bytes."""
    tokens = byte_bpe.round_trip(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, how like it is to that of an edited text and of the next document."""
    return fingerprints_of_edits(read(spark, tables_dir, "documents"))


def compressed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum as read back from compressed token files."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path, with_ids=False)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds 4,096 tokens."""
    return count_tokens(read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score from a model that never saw the held-out fifth of the labels."""
    docs, labels = read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out))).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the given rule that covers them, and the verdict."""
    return judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark text, word for word or reworded, with that text's id."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return extract_text(read(spark, tables_dir, "pages"))


def documents_rearranged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's sizes and form as a fill-in-middle text, with digests of that text and of the text restored from it."""
    texts = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = restore(texts.withColumn("output_sha256", F.sha2("text", 256)))
    return restored.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's mentions of three licences by name (base), and the labels of all licence notices it holds."""
    found = scan_licenses(read(spark, tables_dir, "documents").select("doc_id", "text"), [*LICENSE_NAMES, *NOTICES])
    named = found.withColumn("named", F.filter("licenses", lambda x: x["phrase"]))
    return named.select(
        "doc_id",
        "n_words",
        F.aggregate("named.places", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.last_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("licenses.label")), ",").alias("labels"),
        F.coalesce(F.array_max("licenses.share"), F.lit(0.0)).alias("score"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most often by more than chance."""
    return collocations(read(spark, tables_dir, "documents"))
