"""The outcome model: a count vectorizer and a decision tree of Spark ML, kept together.

The model owns its vocabulary, so games are always scored in the index
space the tree was trained in; callers pass token bags, never vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dugout.operators.features import WEIGHT_SCHEMES
from dugout.operators.tree import split_tokens
from dugout.sources.sinks import cut_lineage, write_table

# Declares both classes, so training rows of one class alone still give a two-class model.
_LABEL = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}


@dataclass
class TreeNode:
    """One node; the root is 1 and the children of ``k`` are ``2k`` (at most ``threshold``) and ``2k + 1``."""

    node_id: int
    prediction: float
    token: str | None = None
    threshold: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.token is None


@dataclass
class OutcomeModel:
    vocabulary: DataFrame
    pipeline: PipelineModel
    vocabulary_size: int
    n_train: int

    def predict(self, games: DataFrame) -> DataFrame:
        """``games`` plus ``leaf``, ``prediction`` (0.0/1.0) and ``probability`` of label 1."""
        scored = self.pipeline.transform(games.drop("leaf", "prediction", "probability"))
        leaf = F.lit(None)
        for i, node in enumerate(n for n in self.nodes() if n.is_leaf):
            leaf = F.when(F.col("leaf_place") == i, F.lit(node.node_id)).otherwise(leaf)
        return scored.select(*games.columns, leaf.cast("int").alias("leaf"), "prediction", vector_to_array("home_win").getItem(1).alias("probability"))

    def nodes(self) -> list[TreeNode]:
        """The nodes from left to right, parents before children."""
        encoder, tree = self.pipeline.stages
        tokens, out = encoder.vocabulary, []

        def visit(node, node_id: int) -> None:
            if node.subtreeDepth() == 0:
                out.append(TreeNode(node_id, node.prediction()))
                return
            split = node.split()
            out.append(TreeNode(node_id, node.prediction(), tokens[split.featureIndex()], split.threshold()))
            visit(node.leftChild(), 2 * node_id)
            visit(node.rightChild(), 2 * node_id + 1)

        visit(tree._call_java("rootNode"), 1)
        return out

    def node_table(self, train: DataFrame) -> DataFrame:
        """One row per node, with the rows of ``train`` that reach it."""
        reached = {r["leaf"]: r["count"] for r in self.predict(train).groupBy("leaf").count().collect()}
        rows = []
        for n in self.nodes():
            depth = n.node_id.bit_length() - 1
            below = sum(c for leaf, c in reached.items() if leaf >> max(0, leaf.bit_length() - 1 - depth) == n.node_id)
            rows.append((n.node_id, depth, n.is_leaf, n.token, n.threshold, below, n.prediction))
        schema = "node_id int, depth int, is_leaf boolean, token string, threshold double, n_rows bigint, prediction double"
        return train.sparkSession.createDataFrame(rows, schema)

    def conditions(self, node_id: int) -> list[str]:
        """The tests on the way from the root to a node."""
        nodes = {n.node_id: n for n in self.nodes()}
        path = [node_id >> i for i in range(node_id.bit_length() - 1, 0, -1)]
        below = [node_id >> i for i in range(node_id.bit_length() - 2, -1, -1)]
        return [f"{nodes[a].token} {'<=' if b == 2 * a else '>'} {nodes[a].threshold:g}" for a, b in zip(path, below, strict=True)]

    def feature_importance(self) -> DataFrame:
        """Per split token: its share of the tree's weighted Gini decrease and its number of splits."""
        encoder, tree = self.pipeline.stages
        splits = [n.token for n in self.nodes() if not n.is_leaf]
        shares = tree.featureImportances
        rows = [(t, float(shares[encoder.vocabulary.index(t)]), splits.count(t)) for t in sorted(set(splits))]
        return self.vocabulary.sparkSession.createDataFrame(rows, "token string, importance double, n_splits int")

    def save(self, path: str) -> str:
        """Write the vocabulary and the fitted stages under ``path``, which must not exist yet."""
        write_table(self.vocabulary.select("token", "idx", "term_count").coalesce(1), f"{path}/vocabulary")
        self.pipeline.save(f"{path}/pipeline")
        sizes = self.vocabulary.sparkSession.createDataFrame([(self.vocabulary_size, self.n_train)], "vocabulary_size int, n_train bigint")
        write_table(sizes.coalesce(1), f"{path}/sizes")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutcomeModel:
        """Read a saved model; nothing is refitted."""
        sizes = spark.read.parquet(f"{path}/sizes").first()
        return cls(spark.read.parquet(f"{path}/vocabulary"), PipelineModel.load(f"{path}/pipeline"), sizes["vocabulary_size"], sizes["n_train"])


def whole_weights(n0: int, n1: int, scheme: str) -> dict[int, float]:
    """Class weights in whole numbers, in the proportions of ``class_weight_table``, so equal totals tie exactly."""
    if scheme not in WEIGHT_SCHEMES:
        raise ValueError(f"unknown weight scheme {scheme!r}; use one of {WEIGHT_SCHEMES}")
    if scheme == "none" or not n0 or not n1:
        return {0: 1.0, 1: 1.0}
    return {0: float(n0), 1: float(n1)} if scheme == "prior" else {0: float(n1), 1: float(n0)}


def fit_outcome_model(
    train: DataFrame,
    vocab: DataFrame,
    scheme: str = "prior",
    max_depth: int = 5,
    min_leaf: int = 10,
    max_rows: int | None = None,
) -> OutcomeModel:
    """Grow the tree over ``vocab`` with rows weighted by class under ``scheme``.

    Spark ML holds a value for every row and token, so it gets only the tokens
    that the tree's splits test; ``split_tokens`` finds them among all. With
    ``max_rows``, about that many rows are used, chosen by a hash of their tokens.
    """
    train = train.select(F.col("label").cast("int").alias("label"), "tokens")
    by_label = lambda rows: {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    counts = by_label(train)
    if max_rows is not None and sum(counts.values()) > max_rows:
        train = train.where(F.pmod(F.xxhash64("tokens"), F.lit(1 << 30)) < (max_rows << 30) // sum(counts.values()))
        counts = by_label(train)
    n_train = sum(counts.values())
    weights = whole_weights(counts.get(0, 0), counts.get(1, 0), scheme)
    vocab = cut_lineage(vocab)
    tested = split_tokens(train, vocab, weights, max_depth, min_leaf)
    encoder = CountVectorizerModel.from_vocabulary(tested or [""], inputCol="tokens", outputCol="token_counts")
    rows = encoder.transform(train).select(
        F.col("label").cast("double").alias("label", metadata=_LABEL),
        F.when(F.col("label") == 1, weights[1]).otherwise(weights[0]).alias("weight"),
        "token_counts",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # Spark ML looks for thresholds in about the square of ``maxBins`` rows; here, in all of them.
    bins = max(32, math.isqrt(n_train) + 1)
    grower = DecisionTreeClassifier(
        featuresCol="token_counts", labelCol="label", weightCol="weight", probabilityCol="home_win", leafCol="leaf_place", maxDepth=max_depth, minInstancesPerNode=min_leaf, maxBins=bins, seed=420
    )
    grown = grower.fit(rows)
    rows.unpersist()
    return OutcomeModel(vocab, PipelineModel([encoder, grown]), vocab.count(), n_train)


def tree_rules(model: OutcomeModel, scored: DataFrame) -> DataFrame:
    """One row per leaf: ``leaf, conditions, prediction, n_test, n_test_home_wins``.

    ``scored`` holds the rows that reach the leaves (with ``leaf`` and
    ``label``); leaves no row reaches are listed with zero counts.
    """
    leaves = scored.sparkSession.createDataFrame(
        [(n.node_id, model.conditions(n.node_id), n.prediction) for n in model.nodes() if n.is_leaf],
        "leaf int, conditions array<string>, prediction double",
    )
    counts = scored.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("label") == 1).alias("n_test_home_wins")
    )
    return leaves.join(counts, "leaf", "left").select(
        F.col("leaf").cast("int"),
        "conditions",
        "prediction",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_test_home_wins", F.lit(0)).cast("bigint").alias("n_test_home_wins"),
    )
