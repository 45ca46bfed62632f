"""Laws the evaluation jobs must satisfy, on the sf0.01 tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dugout.operators.features import fit_vocabulary
from dugout.operators.model import fit_outcome_model
from dugout.operators.tables import split_frames
from dugout.plans import evaluation, jobs
from dugout.plans.games import games_of, labelled_games
from dugout.sources import game_lines


@pytest.fixture(scope="module")
def holdout_row(spark, tables_dir):
    return jobs.season_holdout_evaluation(spark, tables_dir).first()


def test_holdout_cells_add_up(spark, tables_dir, holdout_row):
    r = holdout_row
    assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"]
    assert r["fn"] + r["tp"] == r["n_test_home_wins"]
    n_games = games_of(labelled_games(game_lines(spark, tables_dir)), 2021).count()
    assert r["n_train"] + r["n_test"] == n_games


def test_models_without_a_feature_group_meet_the_same_games(spark, tables_dir, holdout_row):
    rows = {r["left_out"]: r for r in jobs.feature_group_ablation(spark, tables_dir).collect()}
    assert set(rows) == {"none", "schedule", "teams", "park", "umpires", "managers", "pitchers", "batters"}
    for c in ("n_train", "n_test", "vocabulary_size", "tn", "fp", "fn", "tp"):
        assert rows["none"][c] == holdout_row[c]
    games = games_of(labelled_games(game_lines(spark, tables_dir)), 2021)
    kept = games.select(F.explode(F.slice("tokens", 1, 15)).alias("token")).distinct().count()
    assert rows["batters"]["vocabulary_size"] == kept < holdout_row["vocabulary_size"]
    for r in rows.values():
        assert (r["n_train"], r["n_test"], r["fn"] + r["tp"]) == (holdout_row["n_train"], holdout_row["n_test"], holdout_row["n_test_home_wins"])
        assert r["accuracy_change"] == r["accuracy"] - rows["none"]["accuracy"]


def test_training_rows_are_bounded(spark, tables_dir):
    games = games_of(labelled_games(game_lines(spark, tables_dir)), 2021).cache()
    n, vocab = games.count(), fit_vocabulary(games)
    assert fit_outcome_model(games, vocab).n_train == n
    assert 0.8 * n / 2 < fit_outcome_model(games, vocab, max_rows=n // 2).n_train < 1.2 * n / 2


def test_predict_agrees_with_holdout_cells(spark, tables_dir, holdout_row):
    rows = jobs.predict(spark, tables_dir).collect()
    cells = Counter((r["label"], r["prediction"]) for r in rows)
    r = holdout_row
    assert (cells[(0, 0.0)], cells[(0, 1.0)], cells[(1, 0.0)], cells[(1, 1.0)]) == (r["tn"], r["fp"], r["fn"], r["tp"])
    assert all((p["prediction"] == 1.0) == (p["probability"] > 0.5) for p in rows)


def test_rules_cover_every_test_row_once(spark, tables_dir, holdout_row):
    rules = jobs.tree_rules_report(spark, tables_dir).collect()
    assert sum(r["n_test"] for r in rules) == holdout_row["n_test"]
    assert len(rules) <= 32 and all(len(r["conditions"]) <= 5 for r in rules)


def test_backtest_cells_add_up(spark, tables_dir):
    for r in jobs.cross_season_backtest(spark, tables_dir).collect():
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"]
        assert r["fn"] + r["tp"] == r["n_test_home_wins"]
        assert r["train_season"] == 2021 and r["test_season"] in (2019, 2020)


def test_frozen_scores_cover_the_season(spark, tables_dir):
    scored = jobs.score_season_with_frozen_model(spark, tables_dir, 2024)
    games = games_of(labelled_games(game_lines(spark, tables_dir)), 2024)
    assert scored.count() == games.count() == scored.select("game_key").distinct().count()
    assert scored.where((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count() == 0


def test_text_label_holdout_laws(spark, tables_dir):
    r = jobs.text_label_holdout(spark, tables_dir).first()
    assert r["n_train"] + r["n_test"] == r["n_rows"]
    assert r["m_00"] + r["m_01"] + r["m_10"] + r["m_11"] == r["n_test"]


def test_random_split_share_is_within_bounds(spark, tables_dir):
    rows = jobs.random_train_test_split(spark, tables_dir).collect()
    n = len(rows)
    assert n == len({r["game_key"] for r in rows})
    share = sum(r["is_train"] for r in rows) / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n)


def test_disagreements_have_exactly_one_right_side(spark, tables_dir):
    for r in jobs.forecast_vs_model_agreement(spark, tables_dir).collect():
        disagree = round(r["n_games"] * (1 - r["agreement"]))
        assert r["n_model_right_alone"] + r["n_source_right_alone"] == disagree


def test_model_calibration_covers_every_game_not_trained_on(spark, tables_dir):
    rows = jobs.model_calibration(spark, tables_dir).collect()
    n_games = labelled_games(game_lines(spark, tables_dir)).count()
    holdout = jobs.season_holdout_evaluation(spark, tables_dir).first()
    assert sum(r["n_games"] for r in rows) == n_games - holdout["n_train"]
    assert [r["n_games"] for r in rows if r["season"] == 2021] and sum(r["n_games"] for r in rows if r["season"] == 2021) == holdout["n_test"]
    assert all(0.0 <= r["prob_bucket"] <= 0.9 and 0.0 <= r["observed_rate"] <= 1.0 for r in rows)


def test_pooled_training_uses_whole_seasons(spark, tables_dir):
    r = jobs.pooled_seasons_evaluation(spark, tables_dir).first()
    games = labelled_games(game_lines(spark, tables_dir))
    counts = {(x["season"], x["label"]): x["count"] for x in games.groupBy("season", "label").count().collect()}
    train = games_of(games, 2019, 2020)
    assert r["n_train"] == sum(n for (season, _), n in counts.items() if season in (2019, 2020))
    assert (r["tn"] + r["fp"], r["fn"] + r["tp"]) == (counts[2021, 0], counts[2021, 1])
    assert r["vocabulary_size"] == train.select(F.explode("tokens")).distinct().count()
    model = fit_outcome_model(train, fit_vocabulary(train))
    assert model.predict(games_of(games, 2021)).where("label = prediction").count() == r["tn"] + r["tp"]


def test_rolling_backtest_trains_on_the_season_before(spark, tables_dir):
    rows = jobs.rolling_season_backtest(spark, tables_dir).collect()
    assert [(r["train_season"], r["test_season"]) for r in sorted(rows)] == [(t - 1, t) for t in range(2015, 2025)]
    games = labelled_games(game_lines(spark, tables_dir))
    for test in (2016, 2021):
        r, alone = next(r for r in rows if r["test_season"] == test), evaluation.pooled_evaluation(games, (test - 1,), test).first()
        assert all(r[c] == alone[c] for c in ("n_train", "n_test", "vocabulary_size", *evaluation.METRIC_COLUMNS))


def test_importances_are_shares_of_the_trees_splits(spark, tables_dir):
    rows = jobs.holdout_feature_importance(spark, tables_dir).collect()
    splits = [r["token"] for r in jobs.fit_tree(spark, tables_dir).collect() if not r["is_leaf"]]
    assert {r["token"]: r["n_splits"] for r in rows} == Counter(splits)
    assert math.isclose(sum(r["importance"] for r in rows), 1) and all(r["importance"] > 0 for r in rows)


def test_tuning_picks_the_setting_that_predicts_unseen_games(spark):
    # Made-up games: the first token decides, and a second one matters only with it.
    rng = random.Random(2)
    rows = []
    for i in range(900):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((f"g{i}", int((a and b) != (rng.random() < 0.05)), ["a" if a else "x", "b" if b else "y", f"n{rng.randrange(9)}"]))
    games = spark.createDataFrame(rows, "game_key string, label int, tokens array<string>")
    train, test = split_frames(games)
    model, settings = evaluation.tune_tree(train, test, [(1, 10), (2, 10), (2, 50), (3, 400)])
    found = {(r["max_depth"], r["min_rows"]): r for r in settings.collect()}
    assert [s for s, r in found.items() if r["chosen"]] == [(2, 50)]
    assert all(r["n_scored"] == train.count() and r["cv_accuracy"] == r["n_correct"] / r["n_scored"] for r in found.values())
    assert found[2, 50]["n_correct"] > found[1, 10]["n_correct"] and found[1, 10]["test_accuracy"] is None
    assert found[2, 50]["test_accuracy"] == model.predict(test).where("label = prediction").count() / test.count() > 0.9
