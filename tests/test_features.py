"""Vocabulary, count vectors, class weights and unions on small hand-made frames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dugout.operators import features, tables
from dugout.operators.model import fit_outcome_model


def test_vocabulary_ranks_by_count_then_token(spark):
    games = spark.createDataFrame(
        [("g1", ["b", "a", "a"]), ("g2", ["c", "b", "B"])], "game_key string, tokens array<string>"
    )
    v = [(r["token"], r["idx"], r["term_count"]) for r in features.fit_vocabulary(games).orderBy("idx").collect()]
    assert v == [("a", 0, 2), ("b", 1, 2), ("B", 2, 1), ("c", 3, 1)]
    capped = features.fit_vocabulary(games, max_size=2).collect()
    assert sorted(r["token"] for r in capped) == ["a", "b"]


def test_count_vectors_skip_unknown_tokens(spark):
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "token string, idx int")
    games = spark.createDataFrame(
        [("g1", ["a", "a", "q"]), ("g2", [])], "game_key string, tokens array<string>"
    )
    rows = [(r["game_key"], r["idx"], r["n"]) for r in features.count_vectorize(games, vocab).collect()]
    assert rows == [("g1", 0, 2)]


@pytest.mark.parametrize("scheme, expected", [("prior", 36 / 52), ("balanced", 0.5), ("none", 0.6)])
def test_class_weights_shift_the_leaf_probability(spark, scheme, expected):
    rows = [(f"g{i}", 1 if i < 60 else 0, ["const"]) for i in range(100)]
    train = spark.createDataFrame(rows, "game_key string, label int, tokens array<string>")
    vocab = features.fit_vocabulary(train)
    fitted = fit_outcome_model(train, vocab, scheme)
    scored = fitted.predict(train).first()
    assert scored["probability"] == pytest.approx(expected)


def test_attach_weights(spark):
    rows = [(f"g{i}", 1 if i < 6 else 0) for i in range(10)]
    train = spark.createDataFrame(rows, "game_key string, label int")
    prior = {r["label"]: r["weight"] for r in features.attach_class_weights(train, "prior").collect()}
    balanced = {r["label"]: r["weight"] for r in features.attach_class_weights(train, "balanced").collect()}
    assert prior == {1: pytest.approx(0.6), 0: pytest.approx(0.4)}
    assert balanced == {1: pytest.approx(0.4), 0: pytest.approx(0.6)}


def test_union_by_name_aligns_to_first_and_drops_extra_columns(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3, 4, 5)], "y int, x int, z int")
    out = tables.union_by_name([a, b])
    assert out.columns == ["x", "y"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2), (4, 3)]


def test_hash_split_does_not_depend_on_partitioning(spark):
    keys = spark.createDataFrame([(f"K{i}",) for i in range(500)], "game_key string")
    one = {r["game_key"]: r["is_train"] for r in tables.train_test_split(keys.coalesce(1)).collect()}
    many = {r["game_key"]: r["is_train"] for r in tables.train_test_split(keys.repartition(7)).collect()}
    assert one == many
    share = sum(one.values()) / len(one)
    assert 0.6 < share < 0.8


def test_vocabulary_does_not_depend_on_partitioning(spark):
    rows = [(f"g{i}", [f"t{i % 7}", f"u{i % 3}", "same"]) for i in range(200)]
    games = spark.createDataFrame(rows, "game_key string, tokens array<string>")
    one = features.fit_vocabulary(games.coalesce(1)).orderBy("idx").collect()
    many = features.fit_vocabulary(games.repartition(7)).orderBy("idx").collect()
    assert one == many


def test_vocabulary_has_the_tokens_spark_ml_keeps(spark, tables_dir):
    from pyspark.ml.feature import CountVectorizer

    from dugout.plans.games import games_of, labelled_games
    from dugout.sources import game_lines

    games = games_of(labelled_games(game_lines(spark, tables_dir)), 2021)
    ours = {r["token"] for r in features.fit_vocabulary(games, max_size=300).collect()}
    theirs = set(CountVectorizer(inputCol="tokens", outputCol="v", vocabSize=300).fit(games).vocabulary)
    counts = {r["token"]: r["term_count"] for r in features.fit_vocabulary(games).collect()}
    # Spark ML breaks ties at the cap arbitrarily; away from the cap's count both agree.
    cap = min(counts[t] for t in ours)
    assert {t for t in ours if counts[t] > cap} == {t for t in theirs if counts[t] > cap}


def test_examples_that_do_not_fit_the_schema_stop_the_job(spark):
    games = spark.createDataFrame([("g1", "1", ["a", "a"]), ("g2", None, None)], "game_key string, label string, tokens array<string>")
    typed = features.typed_examples(games)
    assert [(f.name, f.dataType.simpleString()) for f in typed.schema] == [("label", "int"), ("features", "array<string>")]
    assert [tuple(r) for r in typed.collect()] == [(1, ["a", "a"]), (None, None)]
    with pytest.raises(Exception, match="label does not fit int"):
        features.typed_examples(games.withColumn("label", F.lit("home"))).collect()
