"""The outcome model: what its tree must satisfy, ties, and saving."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from dugout.operators import features, tables, tree
from dugout.operators.model import OutcomeModel, fit_outcome_model
from dugout.plans.games import labelled_games
from dugout.sources import game_lines


@pytest.fixture(scope="module")
def split(spark, tables_dir):
    games = labelled_games(game_lines(spark, tables_dir), 2021).checkpoint()
    return features.fit_vocabulary(games), *tables.split_frames(games)


def test_tree_laws(split):
    vocab, train, test = split
    model = fit_outcome_model(train, vocab, "balanced")
    nodes = {r["node_id"]: r for r in model.node_table(train).collect()}
    assert nodes[1]["n_rows"] == train.count() == model.n_train
    for k, n in nodes.items():
        assert n["depth"] <= 5
        if k > 1:
            assert n["n_rows"] >= 10
        if not n["is_leaf"]:
            assert nodes[2 * k]["n_rows"] + nodes[2 * k + 1]["n_rows"] == n["n_rows"]


def test_rare_tokens_never_change_the_tree(split):
    vocab, train, test = split
    model = fit_outcome_model(train, vocab)
    common = features.token_counts(train, ()).groupBy("token").count().where("count >= 10")
    other = fit_outcome_model(train, vocab.join(common.select("token"), "token"))
    assert model.nodes() == other.nodes()
    assert model.vocabulary_size > other.vocabulary_size


def test_tree_holds_only_tokens_it_tests_and_equals_one_over_all(spark):
    # Made-up bags: some tokens repeat, two of them in every bag, and the label depends on a few.
    rng = random.Random(4)
    bags = [["all", "all"] + [f"t{int(rng.random() ** 2 * 60)}" for _ in range(8)] for _ in range(1500)]
    rows = [(int(rng.random() < 0.3 + 0.2 * bag.count("t0") + 0.3 * ("t7" in bag)), bag) for bag in bags]
    df = spark.createDataFrame(rows, "label int, tokens array<string>")
    vocab = features.fit_vocabulary(df)
    model = fit_outcome_model(df, vocab, "none", max_depth=4)
    tokens = [r["token"] for r in vocab.orderBy("idx").collect()]
    vectors = CountVectorizerModel.from_vocabulary(tokens, inputCol="tokens", outputCol="features").transform(df)
    whole = DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=10).fit(vectors.withColumn("label", F.col("label").cast("double")))
    tested = model.pipeline.stages[0].vocabulary
    assert len(tested) <= 15 and {n.token for n in model.nodes() if n.token} <= set(tested)
    plain = sorted((r["tokens"], r["prediction"], r["probability"][1]) for r in whole.transform(vectors).collect())
    assert plain == sorted((r["tokens"], r["prediction"], r["probability"]) for r in model.predict(df).collect())


def test_tied_weights_predict_zero(spark):
    for n0, n1 in ((3, 7), (49, 51), (61, 32), (90, 77)):
        rows = [(0, ["same"])] * n0 + [(1, ["same"])] * n1
        train = spark.createDataFrame(rows, "label int, tokens array<string>")
        model = fit_outcome_model(train, features.fit_vocabulary(train), "balanced")
        row = model.predict(train).first()
        assert (row["prediction"], row["probability"]) == (0.0, 0.5)


def test_repeated_tokens_split_between_counts(spark):
    # Made-up bags: the label follows whether token "x" appears twice.
    rows = [(int(i % 3 == 2), ["x"] * (i % 3) + [f"t{i % 7}"]) for i in range(300)]
    df = spark.createDataFrame(rows, "label int, tokens array<string>")
    root = fit_outcome_model(df, features.fit_vocabulary(df), "balanced").nodes()[0]
    assert (root.token, root.threshold) == ("x", 1.5)


def test_saved_model_scores_the_same(spark, split):
    vocab, train, test = split
    model = fit_outcome_model(train, vocab)
    loaded = OutcomeModel.load(spark, model.save(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"))
    key = lambda m: sorted((r["game_key"], r["leaf"], r["prediction"], r["probability"]) for r in m.predict(test).collect())
    assert key(model) == key(loaded)


def test_only_tested_tokens_pass_through_the_driver(spark, split, monkeypatch):
    vocab, train, _ = split
    encoded = []
    build = CountVectorizerModel.from_vocabulary
    monkeypatch.setattr(CountVectorizerModel, "from_vocabulary", lambda own, *a, **k: encoded.append(len(own)) or build(own, *a, **k))
    model = fit_outcome_model(train, vocab)
    assert model.vocabulary_size > 100 and max(encoded) <= 31


def test_levels_of_a_tree_send_no_tables_to_the_workers(spark, monkeypatch):
    # Made-up bags: the label follows two tokens.
    rows = [(int(i % 5 > 2 or i % 7 == 0), [f"a{i % 5}", f"b{i % 7}"]) for i in range(300)]
    train = spark.createDataFrame(rows, "label int, tokens array<string>")
    vocab = features.fit_vocabulary(train).checkpoint()
    made = []
    build = type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: made.append(a) or build(*a, **k))
    assert len(tree.split_tokens(train, vocab, {0: 1.0, 1: 1.0})) > 1
    assert not made
