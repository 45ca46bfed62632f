"""Outside pre-game forecasts: the standing forecast per game and source, and its outcome pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.fields import trim_space
from dugout.operators import metrics


def pick_prediction(pick: str = "pick") -> F.Column:
    """1 for a home pick, 0 for a visitor pick, null when the pick is unusable."""
    p = F.upper(trim_space(F.col(pick)))
    return F.when(p == "H", F.lit(1)).when(p == "V", F.lit(0))


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Each source's standing forecast per game: its latest with a usable pick.

    Latest means greatest ``issued_at``, ties to the greatest ``forecast_id``.
    ``n_forecasts`` counts the game and source's distinct forecasts, usable
    or not. One ``groupBy`` with ``max_by``: exact repeats and superseded
    forecasts collapse map-side before the shuffle.
    """
    pred = pick_prediction()
    usable = pred.isNotNull()
    payload = F.struct(
        F.col("forecast_id"), F.col("issued_at"), F.col("home_win_prob"), pred.alias("prediction")
    )
    order = F.when(usable, F.struct("issued_at", "forecast_id"))
    return (
        forecasts.groupBy("game_key", "source")
        .agg(
            F.max_by(F.when(usable, payload), order).alias("f"),
            F.count_distinct("forecast_id").alias("n_forecasts"),
        )
        .where(F.col("f").isNotNull())
        .select(
            "game_key",
            "source",
            "f.forecast_id",
            "f.issued_at",
            "f.home_win_prob",
            F.col("f.prediction").cast("int").alias("prediction"),
            F.col("n_forecasts").cast("bigint"),
        )
    )


def forecast_pairs(standing: DataFrame, games: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Standing forecasts joined to labelled games: ``game_key, source, season, label, prediction``.

    Forecasts of games without a label are dropped. Both sides are keyed by
    game, so this is one shuffle join on ``game_key``.
    """
    g = games.select("game_key", "season", "label", *extra)
    return standing.join(g, "game_key").select(
        "game_key",
        "source",
        F.col("season").cast("int"),
        F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
        *extra,
    )


def calibration(standing: DataFrame, games: DataFrame, buckets: int = 10) -> DataFrame:
    """Per source and stated-probability bucket: how often the home side actually won.

    Standing forecasts with a stated probability are joined to labelled
    games; ``prob_bucket`` is the lower edge of the probability's bucket
    (width ``1 / buckets``, the last bucket closed at 1).
    """
    joined = standing.join(games.select("game_key", "label"), "game_key")
    return metrics.calibration(joined, "home_win_prob", ["source"], buckets).withColumnRenamed("n", "n_forecasts")


def model_agreement(standing: DataFrame, scored: DataFrame) -> DataFrame:
    """Per source and season: how often the model's prediction matches the standing pick.

    ``scored`` holds labelled games with the model's ``prediction``. Beside
    the agreement rate it reports, where the two disagree, how often each
    side was right.
    """
    picks = standing.select("game_key", "source", F.col("prediction").cast("double").alias("pick"))
    model = scored.select(
        "game_key", "season", F.col("label").cast("double").alias("y"), F.col("prediction").cast("double").alias("p")
    )
    pairs = picks.join(model, "game_key").select(
        "source",
        F.col("season").cast("int").alias("season"),
        (F.col("p") == F.col("y")).alias("model_right"),
        (F.col("pick") == F.col("y")).alias("source_right"),
        (F.col("p") == F.col("pick")).alias("agree"),
    )
    return pairs.groupBy("source", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_games"),
        F.avg(F.col("agree").cast("double")).alias("agreement"),
        F.count_if(~F.col("agree") & F.col("model_right")).cast("bigint").alias("n_model_right_alone"),
        F.count_if(~F.col("agree") & F.col("source_right")).cast("bigint").alias("n_source_right_alone"),
    )


def consensus(forecasts: DataFrame) -> DataFrame:
    """``game_key, consensus, chances``: the plain mean of the sources' standing chances of a home win, and these by source.

    A source's standing chance is its latest usable one, whatever it picks;
    null, NaN and values outside 0 to 1 are not usable.
    """
    p = F.col("home_win_prob")
    usable = forecasts.where(p.between(0.0, 1.0) & ~F.isnan(p))
    standing = usable.groupBy("game_key", "source").agg(F.max_by(p, F.struct("issued_at", "forecast_id")).alias("chance"))
    games = standing.groupBy("game_key").agg(F.array_sort(F.collect_list(F.struct("source", "chance"))).alias("chances"))
    total = F.aggregate("chances.chance", F.lit(0.0), lambda a, x: a + x)
    return games.select("game_key", (total / F.size("chances")).alias("consensus"), "chances")


def consensus_errors(blended: DataFrame, games: DataFrame, sources: int = 2) -> DataFrame:
    """``season, source, n_games, source_brier, consensus_brier`` over labelled games that at least ``sources`` sources forecast."""
    scored = games.select("game_key", "season", "label").join(blended.where(F.size("chances") >= sources), "game_key")
    scored = scored.select("season", "label", "consensus", F.inline("chances"))
    return scored.groupBy(F.col("season").cast("int").alias("season"), "source").agg(
        F.count("*").alias("n_games"), metrics.brier("chance").alias("source_brier"), metrics.brier("consensus").alias("consensus_brier")
    )
