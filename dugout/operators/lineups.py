"""Pairs of players who started together, against games with only one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def teammate_pairs(games: DataFrame) -> DataFrame:
    """``player_a, player_b`` and the line-ups, wins and win rates with both (together) and with exactly one (apart).

    ``games`` has ``vis_lineup``, ``home_lineup`` and both scores. A tie is no
    win; null ids are skipped and repeated ones count once. Line-ups with one of
    the two are not looked up: they are both players' totals less twice those together.
    """
    won = [F.coalesce(F.col(a) > F.col(b), F.lit(False)).cast("long") for a, b in (("vis_score", "home_score"), ("home_score", "vis_score"))]
    sides = F.array(*[F.struct(F.array_sort(F.array_distinct(F.array_compact(ids))).alias("ids"), w.alias("won")) for ids, w in zip(("vis_lineup", "home_lineup"), won, strict=True)])
    lineups = games.select(F.inline(sides))
    singles = lineups.select(F.explode("ids").alias("id"), "won").groupBy("id").agg(F.count("*").alias("n"), F.sum("won").alias("w"))
    pairs = F.flatten(F.transform("ids", lambda a, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("player_a"), b.alias("player_b")))))
    both = lineups.select(F.inline(pairs), "won").groupBy("player_a", "player_b").agg(F.count("*").alias("n_together"), F.sum("won").alias("wins_together"))
    for side in ("a", "b"):
        own = singles.select(F.col("id").alias(f"player_{side}"), F.col("n").alias(f"n_{side}"), F.col("w").alias(f"w_{side}"))
        both = both.join(own, f"player_{side}")
    out = both.withColumns({"n_apart": F.expr("n_a + n_b - 2 * n_together"), "wins_apart": F.expr("w_a + w_b - 2 * wins_together")})
    rates = [F.try_divide(f"wins_{x}", f"n_{x}").alias(f"win_rate_{x}") for x in ("together", "apart")]
    return out.select("player_a", "player_b", "n_together", "wins_together", "n_apart", "wins_apart", *rates)
