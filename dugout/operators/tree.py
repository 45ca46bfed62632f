"""Which tokens split training rows best: at the root for inspection, and at every node for growing a tree.

Counts are made per node and token that occur together, so the work grows with
the tokens of the rows and never with the width of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def _gini(w0: Column, w1: Column) -> Column:
    total = w0 + w1
    p0 = w0 / total
    p1 = w1 / total
    return F.when(total > 0, F.lit(1.0) - p0 * p0 - p1 * p1).otherwise(F.lit(0.0))


def _gain(n0: Column, n1: Column, p0: Column, p1: Column, w0: float, w1: float) -> Column:
    """The weighted Gini gain of parting ``n0`` and ``n1`` rows of label 0 and 1 from ``p0`` and ``p1`` among them."""
    pw0, pw1 = p0 * F.lit(w0), p1 * F.lit(w1)
    aw0, aw1 = (n0 - p0) * F.lit(w0), (n1 - p1) * F.lit(w1)
    tw0, tw1 = n0 * F.lit(w0), n1 * F.lit(w1)
    total = tw0 + tw1
    return _gini(tw0, tw1) - ((aw0 + aw1) / total) * _gini(aw0, aw1) - ((pw0 + pw1) / total) * _gini(pw0, pw1)


def presence_split_gains(
    train: DataFrame,
    vocab: DataFrame,
    class_weights: Mapping[int, float],
    min_leaf: int = 10,
    tokens: str = "tokens",
    label: str = "label",
) -> DataFrame:
    """Weighted Gini gain of splitting all training rows on each token's presence.

    One row per vocabulary token with at least ``min_leaf`` rows on each
    side: ``token, n_present, n_absent, gain``. This is the choice the tree
    makes at its root when no token repeats within a bag.
    """
    w0, w1 = float(class_weights.get(0, 1.0)), float(class_weights.get(1, 1.0))
    rows = train.select(F.col(label).cast("int").alias("label"), F.col(tokens).alias("tokens"))
    totals = rows.agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")
    ).first()
    n0, n1 = int(totals["n0"]), int(totals["n1"])
    known = vocab.select("token")
    present = (
        rows.select("label", F.explode(F.array_distinct("tokens")).alias("token"))
        .join(known, "token")
        .groupBy("token")
        .agg(F.count_if(F.col("label") == 0).alias("p0"), F.count_if(F.col("label") == 1).alias("p1"))
    )
    gain = _gain(F.lit(n0), F.lit(n1), F.col("p0"), F.col("p1"), w0, w1)
    n_present = F.col("p0") + F.col("p1")
    n_absent = F.lit(n0 + n1) - n_present
    return present.select(
        "token",
        n_present.cast("bigint").alias("n_present"),
        n_absent.cast("bigint").alias("n_absent"),
        gain.cast("double").alias("gain"),
    ).where((F.col("n_present") >= min_leaf) & (F.col("n_absent") >= min_leaf))


def _token_counts(placed: DataFrame) -> DataFrame:
    """Per ``node``, token and number of times: the rows of label 0 and 1 (``p0, p1``) with that token at least so often."""
    tokens = placed.select("node", "label", "bag", F.posexplode("bag").alias("place", "token"))
    times = (F.col("place") + 2 - F.array_position("bag", F.col("token"))).cast("int").alias("times")
    counts = tokens.select("node", "label", "token", times).groupBy("node", "token", "times")
    return counts.agg(F.count_if(F.col("label") == 0).alias("p0"), F.count_if(F.col("label") == 1).alias("p1"))


def split_tokens(train: DataFrame, vocab: DataFrame, class_weights: Mapping[int, float], max_depth: int = 5, min_leaf: int = 10) -> list[str]:
    """The tokens of ``vocab`` that the best splits of ``train`` down to ``max_depth`` test, by their index.

    A split asks whether a row (``label, tokens``) holds a token at least so
    many times. All rows are counted once, for the root. Of the two children of
    a node only the smaller one's rows are counted again; the other's counts
    are what remains of their parent's. One row per node reaches the driver. Of
    equal gains the lowest index wins, then the lowest count.
    """
    w0, w1 = float(class_weights[0]), float(class_weights[1])
    session, kept = train.sparkSession, []
    splits: dict[int, tuple[int, int, str]] = {}

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def divisible(nodes: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        # Rows of one label, or too few for two children, stay together.
        return {k: (n0, n1) for k, (n0, n1) in nodes.items() if n0 and n1 and n0 + n1 >= 2 * min_leaf}

    def of_node(values: Mapping[int, object]) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("node")]

    def reached(depth: int) -> Column:
        # The node that a row reaches after so many splits.
        tests = F.create_map(*[x for k, (_, times, token) in splits.items() for x in (F.lit(k), F.struct(F.lit(token).alias("token"), F.lit(times).alias("times")))])

        def step(k: Column, _: Column) -> Column:
            token, times = tests[k]["token"], tests[k]["times"]
            # Equal tokens stand side by side, so the last of so many is that far from the first.
            holds = F.get("bag", (F.array_position("bag", token) + times - 2).cast("int")) == token
            return F.when(token.isNull(), k).when(holds, 2 * k + 1).otherwise(2 * k)

        return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(1), step)

    n_present, n = F.col("p0") + F.col("p1"), F.col("n0") + F.col("n1")
    tasks = session.sparkContext.defaultParallelism
    rows = keep(train.select("label", F.array_sort("tokens").alias("bag")))
    by_label = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    level = divisible({1: (by_label.get(0, 0), by_label.get(1, 0))})
    counts = _token_counts(rows.select(F.lit(1).alias("node"), "label", "bag")).where(n_present >= min_leaf)
    counts = keep(counts.join(vocab.select("token", "idx"), "token").select("node", "token", "times", "idx", "p0", "p1").coalesce(tasks))
    for depth in range(max_depth):
        if not level:
            break
        sizes = [of_node({k: v[i] for k, v in level.items()}).cast("bigint").alias(f"n{i}") for i in (0, 1)]
        gain = _gain(F.col("n0"), F.col("n1"), F.col("p0"), F.col("p1"), w0, w1).alias("gain")
        tried = counts.select("*", *sizes).where(n - n_present >= min_leaf).select("*", gain).where("gain > 0")
        best = tried.groupBy("node").agg(F.max(F.struct("gain", -F.col("idx"), -F.col("times"), "token", "n0", "n1", "p0", "p1")).alias("b")).collect()
        children, smaller = {}, {}
        for k, (_, idx, times, token, n0, n1, p0, p1) in best:
            splits[k] = (-idx, -times, token)
            children |= {2 * k: (n0 - p0, n1 - p1), 2 * k + 1: (p0, p1)}
            smaller[k] = min(2 * k, 2 * k + 1, key=lambda c: sum(children[c]))
        level = divisible(children)
        if not level or depth + 1 == max_depth:
            break
        placed = rows.select(reached(depth + 1).alias("node"), "label", "bag").where(F.col("node").isin([*smaller.values()]))
        own = _token_counts(placed).select(F.col("node").alias("child"), "token", "times", F.col("p0").alias("c0"), F.col("p1").alias("c1"))
        parents = counts.select("*", of_node(smaller).alias("child")).where(F.col("child").isNotNull())
        c0, c1 = F.coalesce("c0", F.lit(0)), F.coalesce("c1", F.lit(0))
        both = F.array(
            F.struct(F.col("child").alias("node"), c0.alias("p0"), c1.alias("p1")),
            F.struct((4 * F.col("node") + 1 - F.col("child")).alias("node"), (F.col("p0") - c0).alias("p0"), (F.col("p1") - c1).alias("p1")),
        )
        parted = parents.join(own, ["child", "token", "times"], "left").select("token", "times", "idx", F.explode(both).alias("c"))
        parted = parted.select("c.node", "token", "times", "idx", "c.p0", "c.p1").where(F.col("node").isin([*level]) & (n_present >= min_leaf))
        counts = keep(parted.coalesce(tasks))
    for df in kept:
        df.unpersist()
    return [token for _, token in sorted({(idx, token) for idx, _, token in splits.values()})]
