"""Feature encoding: token counts, vocabularies, class priors and weights.

Token bags are encoded as sparse counts in long form ``(key, idx, n)``
rather than as dense vectors, so the work grows with the 33 tokens of a game
and never with the width of the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest vocabulary, as the count vectorizer of Spark ML caps it by default.
MAX_VOCABULARY = 262144


def counted_tokens(tokens: str = "tokens") -> F.Column:
    """The distinct tokens of a bag, each with its number of occurrences."""
    t = F.col(tokens)
    return F.transform(
        F.array_distinct(t),
        lambda x: F.struct(
            x.alias("token"), F.size(F.filter(t, lambda y: y == x)).cast("int").alias("cnt")
        ),
    )


def token_counts(games: DataFrame, keep: tuple[str, ...] = ("game_key",)) -> DataFrame:
    """One row per game and distinct token: ``*keep, token, cnt``."""
    return games.select(*keep, F.explode(counted_tokens()).alias("tc")).select(
        *keep, "tc.token", "tc.cnt"
    )


def fit_vocabulary(
    games: DataFrame,
    max_size: int = MAX_VOCABULARY,
    min_games: int = 1,
    with_games: bool = False,
) -> DataFrame:
    """Tokens ranked by total occurrences (desc), then token (binary order, asc).

    ``idx`` is the rank from 0; ranks from ``max_size`` on are dropped; with
    ``min_games`` only tokens in at least that many games take part. A
    histogram of the counts gives the count below which no token can rank, so
    only tokens from there on are sorted.
    """
    if min_games > 1 or with_games:
        counts = token_counts(games, ()).groupBy("token")
        per_token = counts.agg(F.sum("cnt").cast("bigint").alias("term_count"), F.count(F.lit(1)).alias("n_games"))
        per_token = per_token.where(F.col("n_games") >= min_games)
    else:
        per_token = games.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("term_count"))
    ranked = Window.orderBy(F.desc("term_count"))
    histogram = per_token.groupBy("term_count").agg(F.count(F.lit(1)).alias("n"))
    above = histogram.withColumn("above", F.sum("n").over(ranked) - F.col("n")).where(F.col("above") < max_size)
    lowest = above.agg(F.min("term_count").alias("lowest"))
    top = per_token.join(F.broadcast(lowest), F.col("term_count") >= F.col("lowest"))
    top = top.orderBy(F.desc("term_count"), F.asc("token")).limit(max_size)
    rank = Window.orderBy(F.desc("term_count"), F.asc("token"))
    cols = ["token", "idx", "term_count"] + (["n_games"] if with_games else [])
    return top.withColumn("idx", (F.row_number().over(rank) - 1).cast("int")).select(*cols)


def count_vectorize(games: DataFrame, vocab: DataFrame, key: str = "game_key") -> DataFrame:
    """Sparse token counts over a vocabulary in long form: ``key, idx, n``.

    Tokens outside the vocabulary give no row, so a game with no known token
    has none.
    """
    counts = token_counts(games, (key,))
    return counts.join(vocab.select("token", "idx"), "token").select(key, "idx", F.col("cnt").alias("n"))


def class_priors(train: DataFrame, label: str = "label") -> DataFrame:
    """Each class's row count ``n`` and share of the rows: ``label, n, share``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        F.col(label), F.col("n"), (F.col("n") / total).cast("double").alias("share")
    )


WEIGHT_SCHEMES = ("prior", "balanced", "none")


def class_weight_table(priors: DataFrame, scheme: str = "prior") -> DataFrame:
    """``label, weight`` per class under a scheme.

    ``prior`` weighs each class by its own share, so the majority class gets
    the larger weight. ``balanced`` weighs by the other classes' share, so
    every class carries the same total; with one class present it is 1.
    ``none`` weighs every row 1.
    """
    if scheme == "prior":
        w = F.col("share")
    elif scheme == "balanced":
        n_classes = F.count(F.lit(1)).over(Window.partitionBy())
        w = F.when(n_classes < 2, F.lit(1.0)).otherwise(1.0 - F.col("share"))
    elif scheme == "none":
        w = F.lit(1.0)
    else:
        raise ValueError(f"unknown weight scheme {scheme!r}; use one of {WEIGHT_SCHEMES}")
    return priors.select("label", w.cast("double").alias("weight"))


def attach_class_weights(train: DataFrame, scheme: str = "prior") -> DataFrame:
    """Training rows with a ``weight`` column from their class.

    The class table has one row per label, so broadcasting it is always safe.
    """
    weights = class_weight_table(class_priors(train), scheme)
    return train.join(F.broadcast(weights), "label")


def typed_examples(games: DataFrame) -> DataFrame:
    """Examples with exactly the columns ``label int`` and ``features array<string>``.

    The casts are strict: a value that doesn't fit its type stops the job.
    """
    strict = "if({0} is null or try_cast({0} as {1}) is not null, cast({0} as {1}), raise_error('{0} does not fit {1}'))"
    return games.select(
        F.expr(strict.format("label", "int")).alias("label"), F.expr(strict.format("tokens", "array<string>")).alias("features")
    )
