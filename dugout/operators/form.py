"""What was known about both teams before a game: record, recent form and rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_DAYS = 30
FORM = ("games", "wins", "recent_games", "recent_wins", "rest_days")


def team_form(games: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """``season, team, game_date`` and a team's ``FORM`` from all earlier days of that season.

    Results are first added up per team and day, so a window holds at most one
    row a day and games of the same day can't see each other.
    """
    home, vis = F.upper("home_team"), F.upper("vis_team")
    won = F.when(home == vis, F.col("home_score") != F.col("vis_score"))
    sides = F.array(
        F.struct(home.alias("team"), F.coalesce(won, F.col("home_score") > F.col("vis_score")).alias("won")),
        F.struct(vis.alias("team"), F.coalesce(won, F.col("vis_score") > F.col("home_score")).alias("won")),
    )
    days = games.select("season", "game_date", F.inline(F.array_distinct(sides))).groupBy("season", "team", "game_date")
    days = days.agg(F.count("*").alias("n"), F.count_if("won").alias("w")).withColumn("day", F.unix_date("game_date"))
    team = Window.partitionBy("season", "team").orderBy("day")
    past, recent = team.rangeBetween(Window.unboundedPreceding, -1), team.rangeBetween(-recent_days, -1)
    sums = {"games": F.sum("n").over(past), "wins": F.sum("w").over(past), "recent_games": F.sum("n").over(recent), "recent_wins": F.sum("w").over(recent)}
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in sums.items()]
    return days.select("season", "team", "game_date", *counts, (F.col("day") - F.max("day").over(past)).cast("int").alias("rest_days"))


def pregame_features(games: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """One row per game with its label and the form of both teams before that day: ``home_games``, ``vis_games`` and so on.

    A game that names one team on both sides counts once for it, and as a win
    unless tied.
    """
    form = team_form(games, recent_days)
    label = F.when(F.col("home_score") > F.col("vis_score"), 1).otherwise(0).alias("label")
    out = games.select("game_key", "season", "game_date", label, F.upper("home_team").alias("home"), F.upper("vis_team").alias("vis"))
    for side in ("home", "vis"):
        own = form.select("season", "game_date", F.col("team").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in FORM])
        out = out.join(own, ["season", "game_date", side])
    return out.select("game_key", "season", "game_date", "label", *[f"{side}_{c}" for side in ("home", "vis") for c in FORM])
