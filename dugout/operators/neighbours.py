"""Forecasts from the most similar games, found exactly and without comparing every two.

Similar games share tokens, and the rare ones tell most. Each asked game is
first compared with the games that share its rarest tokens. The k-th best
similarity found there bounds how many tokens a better game must share, so as
many of the most frequent tokens, less one, can be left out of the real search:
a game that shares none of the others can't be among the k best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.features import fit_vocabulary
from dugout.sources.sinks import cut_lineage

NEIGHBOURS = 25
#: Games that the first search of a game looks at, about.
FIRST_LOOK = 400


def _numbered(games: DataFrame, vocab: DataFrame) -> DataFrame:
    """``game_key, label, own``: the distinct tokens of every game, rarest first, as ``(idx, n)`` with the token's count."""
    tokens = games.select("game_key", "label", F.explode(F.array_distinct("tokens")).alias("token")).join(vocab, "token")
    rare = F.sort_array(F.collect_list(F.struct("idx", F.col("term_count").alias("n"))), asc=False)
    return tokens.groupBy("game_key").agg(F.first("label").alias("label"), rare.alias("own"))


def _best(test: DataFrame, places: DataFrame, probes: Column, k: int) -> DataFrame:
    """``game_key, near, likeness, near_label, place``: the k most similar games among those that share one of the first ``probes`` tokens."""
    asked = test.select("game_key", "ids", F.explode(F.slice("ids", 1, probes)).alias("token"))
    shared = F.array_intersect("ids", "near_ids")
    # Games that share several tokens meet at each of them; the rarest one counts.
    pairs = asked.join(places, "token").withColumn("shared", shared).where(F.col("shared")[0] == F.col("token"))
    size = F.size("shared")
    pairs = pairs.select("game_key", "near", "near_label", (size / (F.size("ids") + F.size("near_ids") - size)).alias("likeness"))
    order = Window.partitionBy("game_key").orderBy(F.desc("likeness"), "near")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def similar_games(train: DataFrame, test: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``game_key, label, neighbours, home_win_share, prediction`` for every game of ``test``.

    Games have ``game_key``, ``label`` and ``tokens``. Neighbours are the ``k``
    games of ``train`` that share the largest part of the distinct tokens of
    both, equal ones by key; games without a common token come last.
    """
    games = train.select("game_key", "label", "tokens", F.lit(True).alias("known")).unionByName(test.select("game_key", "label", "tokens", F.lit(False).alias("known")))
    vocab = cut_lineage(fit_vocabulary(games, max_size=2**31 - 1).select("token", "idx", "term_count"))
    asked = cut_lineage(_numbered(test, vocab).withColumn("ids", F.col("own.idx")))
    known = _numbered(train, vocab).select(F.col("game_key").alias("near"), F.col("label").alias("near_label"), F.col("own.idx").alias("near_ids"))
    places = cut_lineage(known.withColumn("token", F.explode("near_ids")))

    # How many of the rarest tokens have FIRST_LOOK games together, the one that reaches it included.
    reach = F.aggregate(
        "own",
        F.struct(F.lit(0).alias("tokens"), F.lit(0).cast("long").alias("games")),
        lambda a, t: F.when(a["games"] >= FIRST_LOOK, a).otherwise(F.struct((a["tokens"] + 1).alias("tokens"), (a["games"] + t["n"]).alias("games"))),
    )["tokens"]
    bound = _best(asked, places, reach, k).where(F.col("place") == k).select("game_key", F.col("likeness").alias("bound"))
    asked = asked.join(bound, "game_key", "left")
    # Likeness of at least ``bound`` needs that share of the asked game's tokens; the margin covers rounding.
    needed = F.greatest(F.ceil(F.coalesce("bound", F.lit(0.0)) * F.size("ids") - 1e-9), F.lit(1)).cast("int")
    best = cut_lineage(_best(asked, places, F.size("ids") - needed + 1, k))

    # Where fewer than k games share a token, those with the smallest keys fill up.
    found = best.groupBy("game_key").agg(F.collect_list("near").alias("near"))
    short = test.select("game_key").join(found, "game_key", "left").where(F.coalesce(F.size("near"), F.lit(0)) < k)
    first = F.broadcast(train.select(F.col("game_key").alias("near"), F.col("label").alias("near_label")).orderBy("near").limit(2 * k))
    more = short.withColumnRenamed("near", "have").join(first, ~F.coalesce(F.array_contains("have", F.col("near")), F.lit(False)))
    more = more.select("game_key", "near", "near_label", F.lit(0.0).alias("likeness"))
    listed = best.select("game_key", "near", "near_label", "likeness").unionByName(more)
    order = F.struct((-F.col("likeness")).alias("far"), "near", "near_label")
    lists = listed.groupBy("game_key").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("n"))
    wins = F.size(F.filter("n", lambda x: x["near_label"] == 1))
    out = test.select("game_key", F.col("label").cast("int").alias("label")).join(lists, "game_key", "left")
    share = F.when(F.size("n") > 0, wins / F.size("n"))
    return out.select(
        "game_key", "label", F.coalesce("n.near", F.array().cast("array<string>")).alias("neighbours"), share.alias("home_win_share"),
        F.when(share > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )
