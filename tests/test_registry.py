"""Saved models: interrupted saves, changed games, promotion and the way back."""

from __future__ import annotations

import uuid

import pytest

from dugout.operators.features import fit_vocabulary
from dugout.operators.model import OutcomeModel, fit_outcome_model
from dugout.plans import jobs
from dugout.plans.games import games_of
from dugout.plans.registry import Register, fingerprint, saved_model


def made_up_games(spark, marker: str):
    rows = [(2021, f"g{i}", i % 2, ["strong" if i % 2 else "weak", marker]) for i in range(60)]
    return spark.createDataFrame(rows, "season int, game_key string, label int, tokens array<string>")


def fit(games):
    return fit_outcome_model(games, fit_vocabulary(games))


def test_an_interrupted_save_is_made_up_for(spark, monkeypatch):
    name, games = uuid.uuid4().hex, made_up_games(spark, "x")
    save = OutcomeModel.save

    def broken(model, path):
        save(model, path)
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(OutcomeModel, "save", broken)
        saved_model(name, games, fit)
    path = saved_model(name, games, fit)
    assert OutcomeModel.load(spark, path).predict(games).where("label != prediction").count() == 0
    assert saved_model(name, games.repartition(3), lambda _: pytest.fail("fitted again")) == path


def test_changed_games_get_a_new_model(spark):
    name, games = uuid.uuid4().hex, made_up_games(spark, "x")
    assert fingerprint(games) != fingerprint(made_up_games(spark, "y")) != fingerprint(games.union(games.limit(1)))
    assert saved_model(name, games, fit) != saved_model(name, made_up_games(spark, "y"), fit)


def test_the_last_note_counts_and_can_be_taken_back(spark):
    register = Register(spark, uuid.uuid4().hex)
    assert register.current() is None and register.history() == []
    register.publish("models/a")
    with pytest.raises(ValueError):
        register.undo()
    register.publish("models/b")
    assert register.current() == "models/b"
    assert register.undo() == register.current() == "models/a"
    assert register.history() == ["models/a", "models/b", "models/a"]


def test_promotion_puts_the_better_model_in_force(spark, tables_dir):
    rows = {r["model"]: r for r in jobs.promote_retrained_model(spark, tables_dir).collect()}
    frozen = jobs.score_season_with_frozen_model(spark, tables_dir, 2024)
    right = frozen.where("label = prediction").count()
    champion, challenger = rows["champion"], rows["challenger"]
    assert champion["tn"] + champion["tp"] == right and champion["n_test"] == challenger["n_test"] == frozen.count()
    assert challenger["is_current"] == (challenger["tn"] + challenger["tp"] > right) != champion["is_current"]
    games = games_of(jobs.labelled_games(jobs.src.game_lines(spark, tables_dir)), 2021)
    history = jobs.model_in_force(games).history()
    assert len(history) == 1 + challenger["is_current"]
    jobs.promote_retrained_model(spark, tables_dir)
    assert jobs.model_in_force(games).history() == history
