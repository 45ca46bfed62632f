"""URL filtering by given rules and by association rules mined from what those rules decide.

A URL is a set of tokens: the labels of its host, the parts of its path, the
names of its parameters. FP-growth finds token sets that come with one verdict
among the URLs that the given rules judge. Those with enough support and
confidence judge the rest. Each mined rule is indexed under its rarest token.
Tokens that come together in (nearly) the same URLs count as one, since every
subset of them would be a token set of its own.
Everything runs as DataFrame and Spark ML operations inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.sources.sinks import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")
#: Tokens are merged when the least of this many hashes over their URLs are all equal: always for equal sets
#: of URLs, half of the time for sets that share nine tenths, once in 700 times for sets that share a third.
MERGE_HASHES = 6


def _fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``(verdict, host/path)`` whose host covers the URL's and whose path starts its path."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _tokens() -> Column:
    """Distinct tokens of host, path and parameter names; digits are written as 0, so numbers don't tell URLs apart."""
    named = lambda kind, values: F.transform(F.filter(values, lambda x: x != ""), lambda x: F.concat(F.lit(kind), F.regexp_replace(x, "[0-9]+", "0")))
    host = named("host:", F.split("host", r"\."))
    path = named("path:", F.split("path", "/"))
    names = named("name:", F.regexp_extract_all(F.coalesce("url", F.lit("")), F.lit("[?&]([^=&#]*)"), F.lit(1)))
    return F.array_sort(F.array_distinct(F.concat(host, path, names)))


def _merged(kinds: DataFrame, known: DataFrame) -> DataFrame:
    """``kinds`` (distinct ``tokens``) with ``items``: the tokens, each written as the first of those it always comes with in ``known``."""
    hashes = [f"h{k}" for k in range(MERGE_HASHES)]
    least = [F.min(F.xxhash64("tokens", F.lit(k))).alias(h) for k, h in enumerate(hashes)]
    found = known.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).groupBy("token").agg(*least)
    renamed = found.join(found.groupBy(*hashes).agg(F.min("token").alias("item")), hashes).where("token <> item").select("token", "item")
    named = kinds.select("tokens", F.explode_outer("tokens").alias("token")).join(renamed, "token", "left")
    return named.groupBy("tokens").agg(F.array_sort(F.collect_set(F.coalesce("item", "token"))).alias("items"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], min_support: float = 0.01, min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (columns ``page_id``, ``url``).

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a host with a
    path, like ``("block", "example.org/ads/")``. A rule also covers subdomains,
    and the longest that fits wins. Where none fits, ``rule`` is null and the
    most confident mined rule decides, or ``default`` if there is none. A URL
    that is null or has no ``://`` has an empty host and path. Of mined rules
    that are equally confident, the one with most tokens decides, then the
    better supported one, then ``block``. Repeated rows all stay.
    """
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract("after", "^[^/?#]*", 0)
    parsed = pages.select("page_id", "url").withColumn("after", after).withColumn("host", F.translate(host, UPPER, LOWER))
    parsed = parsed.withColumn("path", F.regexp_extract("after", "^[^/?#]*([^?#]*)", 1))
    judged = parsed.withColumns({"given": _fitting_rule(rules), "tokens": _tokens()}).select("page_id", "host", "path", "given.*", "tokens")

    decided = judged.where("verdict is not null")
    kinds = cut_lineage(_merged(judged.select("tokens").distinct(), decided))
    known = decided.join(kinds, "tokens").select(F.concat("items", F.array("verdict")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(known)
    mined = model.associationRules.where(F.col("consequent")[0].isin(*VERDICTS) & ~F.arrays_overlap("antecedent", F.array(*map(F.lit, VERDICTS))))
    mined = cut_lineage(mined.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("mined"), "confidence", "support"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    indexed = mined.withColumn("token", F.explode("antecedent")).join(single, "token")
    indexed = indexed.groupBy("antecedent", "mined", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("token"))

    # URLs with the same tokens get the same verdict, so each token set is matched once.
    open_kinds = kinds.join(judged.where("verdict is null"), "tokens", "left_semi")
    matched = open_kinds.select("tokens", "items", F.explode("items").alias("token")).join(indexed, "token").where(F.size(F.array_except("antecedent", "items")) == 0)
    strength = F.struct("confidence", F.size("antecedent"), "support", "mined", "antecedent")
    out = judged.join(matched.groupBy("tokens").agg(F.max_by("mined", strength).alias("mined")), "tokens", "left")
    return out.select("page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(default)).alias("verdict"))
