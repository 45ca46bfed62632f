"""Evaluations of the outcome model: holdout, backtests, pooled and rolling training.

Each evaluation fits (or loads) a vocabulary and tree, scores games with a
projection, and reports confusion counts and metrics from one aggregation.
Frames that are read several times should be written or checkpointed first.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dugout import layout
from dugout.operators import features, metrics
from dugout.operators.model import OutcomeModel, fit_outcome_model, tree_rules
from dugout.operators.tables import hash_bucket, split_frames, train_test_split
from dugout.plans.games import games_of
from dugout.sources.sinks import cut_lineage

#: Models fitted at the same time by the rolling backtest.
SIDE_BY_SIDE = 5
#: The count in rows that only widen a token's spread.
HUGE_COUNT = 1e9
METRIC_COLUMNS = ["tn", "fp", "fn", "tp", "precision", "recall", "f1", "accuracy"]


@dataclass
class Holdout:
    """A fitted holdout: its model, its test rows and their scores."""

    season: int
    model: OutcomeModel
    train: DataFrame
    test: DataFrame
    scored: DataFrame

    @property
    def n_train(self) -> int:
        return self.model.n_train

    def report(self) -> DataFrame:
        """One row: season, sizes, vocabulary size, confusion counts and metrics."""
        m = metrics.evaluate(metrics.prediction_pairs(self.scored))
        return m.select(
            F.lit(self.season).cast("int").alias("season"),
            F.lit(self.n_train).cast("bigint").alias("n_train"),
            (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_test"),
            (F.col("fn") + F.col("tp")).alias("n_test_home_wins"),
            F.lit(self.model.vocabulary_size).cast("int").alias("vocabulary_size"),
            *METRIC_COLUMNS,
        )

    def rules(self) -> DataFrame:
        return tree_rules(self.model, self.scored)


def season_holdout(
    games: DataFrame,
    season: int = 2021,
    scheme: str = "prior",
    split_method: str = "hash",
    seed: int = 420,
    vocabulary_from: str = "season",
    max_depth: int = 5,
    min_leaf: int = 10,
) -> Holdout:
    """Train on 70% of one season's games and score the other 30%.

    The vocabulary is fitted on every game of the season (``"season"``) or
    on the training rows only (``"train"``).
    """
    season_games = games_of(games, season)
    if split_method == "random":
        # A random draw can differ when it is repeated, so it is made once and written.
        flagged = cut_lineage(train_test_split(season_games, seed=seed, method="random"))
        train, test = (flagged.where(side).drop("is_train") for side in ("is_train", "not is_train"))
    else:
        train, test = split_frames(season_games, key="game_key", seed=seed, method=split_method)
    vocab_source = season_games if vocabulary_from == "season" else train
    vocab = features.fit_vocabulary(vocab_source)
    model = fit_outcome_model(train, vocab, scheme, max_depth=max_depth, min_leaf=min_leaf)
    scored = model.predict(test)
    return Holdout(season, model, train, test, scored)


def feature_group_ablation(games: DataFrame, season: int = 2021) -> DataFrame:
    """The season holdout without each group of token slots in turn, and once with all of them (``none``).

    Every model has the same training and test rows. ``accuracy_change`` is
    the difference to the model that has all tokens: the more a group's
    absence costs, the more the forecasts depend on it.
    """
    groups = {"none": (), **layout.FEATURE_GROUPS}
    season_games = games_of(games, season)

    @inheritable_thread_target(games.sparkSession)
    def without(slots: tuple[int, ...]) -> Row:
        kept = F.filter("tokens", lambda _, place: ~(place + 1).isin(*slots)) if slots else F.col("tokens")
        return season_holdout(season_games.withColumn("tokens", kept), season).report().first()

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        found = dict(zip(groups, pool.map(without, groups.values()), strict=True))
    columns = ["n_train", "n_test", "vocabulary_size", "tn", "fp", "fn", "tp", "accuracy"]
    whole = found["none"]["accuracy"]
    rows = [(name, *[r[c] for c in columns], None if whole is None else r["accuracy"] - whole) for name, r in found.items()]
    schema = "left_out string, n_train long, n_test long, vocabulary_size int, tn long, fp long, fn long, tp long, accuracy double, accuracy_change double"
    return games.sparkSession.createDataFrame(rows, schema)


def fit_logistic(train: DataFrame, vocab: DataFrame, scheme: str = "prior", penalty: float = 0.005) -> PipelineModel:
    """A logistic regression over token counts, its rows weighted by class as those of the tree are.

    It minimises the weighted mean log loss plus ``penalty`` times the sum of squared weights.

    Spark ML solves it in columns scaled to equal spread. There the penalty of a
    rare token is thousands of times that of a common one, which takes hundreds
    of steps. So every token also gets two rows, one of each label, with a huge
    count and next to no weight: they widen its spread by what evens out the
    columns' curvature, and change the loss by less than rounding does.
    """
    tokens = [r["token"] for r in vocab.select("token", "idx").orderBy("idx").collect()] or [""]
    encoder = CountVectorizerModel.from_vocabulary(tokens, inputCol="tokens", outputCol="token_counts")
    weighted = features.attach_class_weights(train, scheme)
    rows = encoder.transform(weighted).select(F.col("label").cast("double").alias("label"), "weight", "token_counts")
    totals = {float(r["label"]): r["total"] for r in weighted.groupBy("label").agg(F.sum("weight").alias("total")).collect()}
    # A column's curvature is a quarter of its variance, plus twice the penalty.
    weight = 8 * penalty * sum(totals.values()) / (max(1, len(totals)) * HUGE_COUNT**2)
    single = encoder.transform(vocab.select(F.array("token").alias("tokens"))).withColumnRenamed("token_counts", "one")
    huge = ElementwiseProduct(scalingVec=Vectors.dense([HUGE_COUNT] * len(tokens)), inputCol="one", outputCol="token_counts").transform(single)
    spread = huge.select(F.explode(F.array(*map(F.lit, totals)).cast("array<double>")).alias("label"), F.lit(float(weight)).alias("weight"), "token_counts")
    solver = LogisticRegression(
        featuresCol="token_counts", weightCol="weight", probabilityCol="home_win", family="binomial", regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=1000
    )
    return PipelineModel([encoder, solver.fit(rows.unionByName(spread))])


def compare_classifiers(holdout: Holdout, vocab: DataFrame, scheme: str = "prior") -> DataFrame:
    """One row per model (``constant``, ``tree``, ``logistic``) with its counts, accuracy, Brier score and AUC on the same test rows."""
    share = holdout.train.agg(F.avg(F.col("label").cast("double"))).first()[0]
    logistic = fit_logistic(holdout.train, vocab, scheme).transform(holdout.test)
    chances = {
        "constant": holdout.test.select("label", F.lit(share).cast("double").alias("chance")),
        "tree": holdout.scored.select("label", F.col("probability").alias("chance")),
        "logistic": logistic.select("label", vector_to_array("home_win").getItem(1).alias("chance")),
    }
    scored = cut_lineage(reduce(DataFrame.unionByName, [df.withColumn("model", F.lit(name)) for name, df in chances.items()]))
    pairs = scored.select("model", F.col("label").cast("double").alias("label"), (F.col("chance") > 0.5).cast("double").alias("prediction"))
    out = metrics.evaluate(pairs, ["model"]).join(scored.groupBy("model").agg(metrics.brier("chance").alias("brier")), "model")
    out = out.join(metrics.area_under_roc(scored, "chance", ["model"]), "model")
    return out.select("model", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_test"), "tn", "fp", "fn", "tp", "accuracy", "brier", "auc")


TREE_SETTINGS = [(depth, rows) for depth in (2, 5, 8) for rows in (10, 100)]


def tune_tree(train: DataFrame, test: DataFrame, settings: Sequence[tuple[int, int]] = TREE_SETTINGS, folds: int = 3) -> tuple[OutcomeModel, DataFrame]:
    """The tree with the setting that predicts unseen training games best, and one row per setting.

    Each setting (``max_depth, min_rows``) is fitted, vocabulary included, on all
    folds but one and predicts that one. On equal results the smaller depth
    wins, then the larger ``min_rows``. Only the chosen setting meets the test
    rows, after a last fit on all training rows.
    """
    fold = hash_bucket("game_key", "fold", folds)
    parts = [(train.where(fold != k), train.where(fold == k)) for k in range(folds)]
    vocabularies = [features.fit_vocabulary(own) for own, _ in parts]

    @inheritable_thread_target(train.sparkSession)
    def right(job: tuple[tuple[int, int], int]) -> tuple[int, int]:
        (depth, rows), k = job
        model = fit_outcome_model(parts[k][0], vocabularies[k], max_depth=depth, min_leaf=rows)
        r = model.predict(parts[k][1]).agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("right")).first()
        return r["n"], r["right"]

    jobs = [(setting, k) for setting in settings for k in range(folds)]
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        found = list(zip(jobs, pool.map(right, jobs), strict=True))
    totals = {s: tuple(sum(r[i] for (own, _), r in found if own == s) for i in (0, 1)) for s in settings}
    chosen = min(settings, key=lambda s: (-totals[s][1], s[0], -s[1]))
    model = fit_outcome_model(train, features.fit_vocabulary(train), max_depth=chosen[0], min_leaf=chosen[1])
    share = model.predict(test).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    rows = [(*s, n, ok, ok / n if n else None, s == chosen, share if s == chosen else None) for s, (n, ok) in totals.items()]
    schema = "max_depth int, min_rows int, n_scored long, n_correct long, cv_accuracy double, chosen boolean, test_accuracy double"
    return model, train.sparkSession.createDataFrame(rows, schema)


def backtest(model: OutcomeModel, games: DataFrame, seasons: Sequence[int], train_season: int) -> DataFrame:
    """Score whole seasons with a frozen model; one metrics row per test season."""
    scored = model.predict(games_of(games, *seasons))
    pairs = scored.select(
        F.col("season").alias("test_season"),
        F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    counts = metrics.evaluate(pairs, ["test_season"])
    return counts.select(
        F.lit(train_season).cast("int").alias("train_season"),
        F.col("test_season").cast("int"),
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_test"),
        (F.col("fn") + F.col("tp")).alias("n_test_home_wins"),
        *METRIC_COLUMNS,
    )


def train_and_test(
    games: DataFrame,
    train_seasons: Sequence[int],
    test_season: int,
    scheme: str = "prior",
) -> tuple[OutcomeModel, DataFrame]:
    """Fit vocabulary and tree on whole seasons and score a later one."""
    train = games_of(games, *train_seasons)
    vocab = features.fit_vocabulary(train)
    model = fit_outcome_model(train, vocab, scheme)
    return model, model.predict(games_of(games, test_season))


def pooled_evaluation(
    games: DataFrame,
    train_seasons: Sequence[int] = (2019, 2020),
    test_season: int = 2021,
    scheme: str = "prior",
) -> DataFrame:
    """Pool seasons, refit vocabulary and tree, evaluate on every game of a later season."""
    model, scored = train_and_test(games, train_seasons, test_season, scheme)
    m = metrics.evaluate(metrics.prediction_pairs(scored))
    return m.select(
        F.lit(model.n_train).cast("bigint").alias("n_train"),
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_test"),
        (F.col("fn") + F.col("tp")).alias("n_test_home_wins"),
        F.lit(model.vocabulary_size).cast("int").alias("vocabulary_size"),
        *METRIC_COLUMNS,
    )


def rolling_backtest(
    games: DataFrame, first_test: int = 2015, last_test: int = 2024, scheme: str = "prior"
) -> DataFrame:
    """For each season T, train on all of T-1 and score all of T.

    The seasons' models are fitted side by side; scoring is one plan and the
    metrics one aggregation grouped by test season. Seasons with no training
    or no test games are skipped.
    """
    present = {
        r["season"]
        for r in games.where(F.col("season").between(first_test - 1, last_test)).select("season").distinct().collect()
    }
    tests = [t for t in range(first_test, last_test + 1) if t in present and (t - 1) in present]
    if not tests:
        raise ValueError("no pair of consecutive seasons to train and test on")

    @inheritable_thread_target(games.sparkSession)
    def fit(test: int) -> OutcomeModel:
        train = games_of(games, test - 1)
        return fit_outcome_model(train, features.fit_vocabulary(train), scheme)

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        models = dict(zip(tests, pool.map(fit, tests), strict=True))
    sizes = games.sparkSession.createDataFrame(
        [(t - 1, t, m.n_train, m.vocabulary_size) for t, m in models.items()],
        "train_season int, test_season int, n_train bigint, vocabulary_size int",
    )
    scored = reduce(DataFrame.unionByName, [m.predict(games_of(games, t)) for t, m in models.items()])
    pairs = scored.select(
        F.col("season").cast("int").alias("test_season"),
        F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    return metrics.evaluate(pairs, ["test_season"]).join(sizes, "test_season").select(
        "train_season",
        "test_season",
        "n_train",
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_test"),
        "vocabulary_size",
        *METRIC_COLUMNS,
    )
