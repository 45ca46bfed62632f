"""The comparison of classifiers, on made-up games and scores."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dugout.operators import metrics
from dugout.operators.features import fit_vocabulary
from dugout.plans import evaluation, jobs


def test_area_under_roc_counts_all_pairs(spark):
    rng = random.Random(5)
    rows = [(m, rng.randrange(2), rng.choice([0.0, 0.1, 0.5, 0.50001, 1.0, rng.random()])) for m in "ab" for _ in range(300)]
    rows += [("one class", 1, 0.5)] * 3
    got = {r["model"]: r["auc"] for r in metrics.area_under_roc(spark.createDataFrame(rows, "model string, label int, p double"), "p", ["model"]).collect()}
    for m in "ab":
        ones, zeros = ([p for n, y, p in rows if n == m and y == k] for k in (1, 0))
        assert got[m] == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]), abs=1e-12)
    assert got["one class"] is None


def test_logistic_regression_reaches_the_least_loss(spark):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        tokens = rng.choices("abcde", k=6)
        rows.append((f"g{i}", int(rng.random() < 0.3 + 0.1 * tokens.count("a")), tokens))
    games = spark.createDataFrame(rows, "game_key string, label int, tokens array<string>")
    vocab = fit_vocabulary(games)
    solver = evaluation.fit_logistic(games, vocab).stages[1]
    names = [r["token"] for r in vocab.orderBy("idx").collect()]
    x = np.array([[*(t.count(n) for n in names), 1] for _, _, t in rows], float)
    y = np.array([r[1] for r in rows], float)
    weight = np.where(y == 1, y.mean(), 1 - y.mean())
    weight /= weight.sum()
    penalty, w = np.diag([0.01] * len(names) + [0]), np.zeros(len(names) + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty, x.T @ (weight * (y - p)) - penalty @ w)
    assert np.allclose([*solver.coefficients.toArray(), solver.intercept], w, atol=1e-4)


def test_rare_tokens_do_not_slow_the_regression_down(spark):
    rng = random.Random(3)
    rows = [(f"g{i}", int(rng.random() < 0.6), [rng.choice("ab"), f"once{i}", f"thrice{i // 3}"]) for i in range(1500)]
    games = spark.createDataFrame(rows, "game_key string, label int, tokens array<string>")
    vocab = fit_vocabulary(games)
    solver = evaluation.fit_logistic(games, vocab).stages[1]
    assert solver.summary.totalIterations < 20
    place = {r["token"]: r["idx"] for r in vocab.collect()}
    w, slope = solver.coefficients.toArray(), np.zeros(len(place))
    y = np.array([r[1] for r in rows], float)
    weight = np.where(y == 1, y.mean(), 1 - y.mean())
    for (_, label, tokens), share in zip(rows, weight / weight.sum(), strict=True):
        at = [place[t] for t in tokens]
        slope[at] += share * (1 / (1 + np.exp(-w[at].sum() - solver.intercept)) - label)
    # At the least loss, the penalty's slope is all that is left.
    assert np.allclose(slope, -0.01 * w, atol=1e-7)


def test_regression_on_one_label_is_certain(spark):
    games = spark.createDataFrame([(f"g{i}", 1, ["a", f"t{i}"]) for i in range(5)], "game_key string, label int, tokens array<string>")
    chances = evaluation.fit_logistic(games, fit_vocabulary(games)).transform(games).select("home_win").collect()
    assert {r["home_win"][1] for r in chances} == {1.0}


def test_models_are_compared_on_the_holdout(spark, tables_dir):
    rows = {r["model"]: r for r in jobs.compare_classifiers(spark, tables_dir).collect()}
    tree = jobs.season_holdout_evaluation(spark, tables_dir).first()
    assert rows.keys() == {"constant", "tree", "logistic"} and rows["constant"]["auc"] == 0.5
    assert all(rows["tree"][c] == tree[c] for c in ("n_test", "tn", "fp", "fn", "tp", "accuracy"))
    assert all(r["n_test"] == tree["n_test"] and 0 < r["brier"] < 0.5 for r in rows.values())
