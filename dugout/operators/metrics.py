"""Binary evaluation metrics as one aggregation over (label, prediction) pairs.

The positive class is 1 (a home win). Every metric reads the four confusion
counts of one ``groupBy`` with conditional counts, so all of them cost one
pass and one small shuffle, whatever the grouping. A zero denominator gives
0.0, and a group that predicts only one class still has all four cells.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = ("tn", "fp", "fn", "tp")


def prediction_pairs(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Label and prediction as doubles, the input every metric reads."""
    return scored.select(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    )


def confusion_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, tn, fp, fn, tp`` as bigints, one row per group."""
    y, p = F.col("label") == 1.0, F.col("prediction") == 1.0
    return pairs.groupBy(*by).agg(
        F.count_if(~y & ~p).cast("bigint").alias("tn"),
        F.count_if(~y & p).cast("bigint").alias("fp"),
        F.count_if(y & ~p).cast("bigint").alias("fn"),
        F.count_if(y & p).cast("bigint").alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def precision_of(tp: Column, fp: Column) -> Column:
    return _ratio(tp, tp + fp)


def recall_of(tp: Column, fn: Column) -> Column:
    return _ratio(tp, tp + fn)


def f1_of(tp: Column, fp: Column, fn: Column) -> Column:
    return _ratio(2 * tp, 2 * tp + fp + fn)


def accuracy_of(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    return _ratio(tp + tn, tp + tn + fp + fn)


def with_metrics(counts: DataFrame) -> DataFrame:
    """Confusion counts plus precision, recall, f1 and accuracy."""
    tn, fp, fn, tp = (F.col(c) for c in CELLS)
    return counts.select(
        "*",
        precision_of(tp, fp).alias("precision"),
        recall_of(tp, fn).alias("recall"),
        f1_of(tp, fp, fn).alias("f1"),
        accuracy_of(tn, fp, fn, tp).alias("accuracy"),
    )


def evaluate(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, tn, fp, fn, tp, precision, recall, f1, accuracy``."""
    return with_metrics(confusion_counts(pairs, by))


def confusion_matrix(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Long form ``*by, label, prediction, n``: four rows per group, zeros included."""
    counts = confusion_counts(pairs, by)
    cells = F.array(
        *[
            F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(c).alias("n"))
            for c, lab, pred in (("tn", 0.0, 0.0), ("fp", 0.0, 1.0), ("fn", 1.0, 0.0), ("tp", 1.0, 1.0))
        ]
    )
    return counts.select(*by, F.explode(cells).alias("c")).select(*by, "c.label", "c.prediction", "c.n")


def precision(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return evaluate(pairs, by).select(*by, "precision")


def recall(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return evaluate(pairs, by).select(*by, "recall")


def f1_score(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return evaluate(pairs, by).select(*by, "f1")


def accuracy(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    counts = confusion_counts(pairs, by)
    tn, fp, fn, tp = (F.col(c) for c in CELLS)
    return counts.select(
        *by, (tn + fp + fn + tp).cast("bigint").alias("n_pairs"), accuracy_of(tn, fp, fn, tp).alias("accuracy")
    )


def swapped_report(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The report a caller gets by passing (label, prediction) where (prediction, label) is due.

    Its precision is the true recall and its recall the true precision; its
    matrix is transposed, ``m_ij`` counting pairs with prediction i and label j.
    F1 and accuracy do not change.
    """
    counts = confusion_counts(pairs, by)
    tn, fp, fn, tp = (F.col(c) for c in CELLS)
    return counts.select(
        *by,
        recall_of(tp, fn).alias("printed_precision"),
        precision_of(tp, fp).alias("printed_recall"),
        f1_of(tp, fp, fn).alias("f1"),
        accuracy_of(tn, fp, fn, tp).alias("accuracy"),
        tn.alias("m_00"),
        fn.alias("m_01"),
        fp.alias("m_10"),
        tp.alias("m_11"),
    )


def calibration(
    scored: DataFrame, probability: str, by: Sequence[str] = (), buckets: int = 10, label: str = "label"
) -> DataFrame:
    """Per group and probability bucket: rows, mean stated probability, observed rate of label 1.

    ``prob_bucket`` is the lower edge of the bucket (width ``1 / buckets``,
    the last bucket closed at 1); rows without a probability are skipped.
    """
    p = F.col(probability)
    bucket = F.least(F.floor(p * buckets), F.lit(buckets - 1)) / F.lit(float(buckets))
    return (
        scored.where(p.isNotNull())
        .groupBy(*by, bucket.alias("prob_bucket"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg(p).alias("mean_stated"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
    )


def brier(probability: str, label: str = "label") -> Column:
    """The mean squared difference of a stated probability and the label."""
    return F.avg((F.col(probability) - F.col(label)) * (F.col(probability) - F.col(label)))


def area_under_roc(scored: DataFrame, probability: str, by: Sequence[str] = (), slices: int = 1000, label: str = "label") -> DataFrame:
    """``*by, auc``: the share of pairs of a row with label 1 and one with label 0 in which the former has the greater probability.

    Equal probabilities count half; without pairs the result is null. Rows are
    counted per probability, then ordered within ``slices`` of the range from 0
    to 1, so no task orders all of them.
    """
    part = F.least(F.floor(F.col(probability) * slices), F.lit(slices - 1)).alias("slice")
    y = F.col(label) == 1
    steps = scored.groupBy(*by, part, F.col(probability).alias("p")).agg(F.count_if(y).alias("ones"), F.count_if(~y).alias("zeros"))
    order = Window.partitionBy(*by).orderBy("slice")
    parts = steps.groupBy(*by, "slice").agg(F.sum("zeros").alias("all"))
    parts = parts.select(*by, "slice", (F.sum("all").over(order) - F.col("all")).alias("lower"))
    within = F.sum("zeros").over(Window.partitionBy(*by, "slice").orderBy("p")) - F.col("zeros")
    won = (F.col("ones") * (2 * (F.col("lower") + F.col("within")) + F.col("zeros"))).cast("decimal(38,0)")
    sums = steps.withColumn("within", within).join(parts, [*by, "slice"]).groupBy(*by)
    sums = sums.agg(F.sum(won).cast("double").alias("won"), (F.sum("ones").cast("double") * F.sum("zeros")).alias("pairs"))
    return sums.select(*by, F.try_divide(F.col("won"), 2 * F.col("pairs")).alias("auc"))


#: Resamples behind an interval. The share of them beyond a bound is then off by 0.0004 as a rule, 0.0015 at most.
RESAMPLES = 200_000


def resampled_interval(counts: Sequence[int], middle: float = 0.95, resamples: int = RESAMPLES, seed: int = 420) -> dict[str, tuple[float, float]]:
    """For each metric, the bounds of its middle values over resamples of the scored games (``counts``: tn, fp, fn, tp).

    Drawing games with replacement changes nothing but the four counts, and
    those follow a multinomial distribution. So counts are drawn, not games,
    and the work is the same for any number of games.
    """
    n = sum(counts)
    tn, fp, fn, tp = np.random.default_rng(seed).multinomial(n, np.array(counts, float) / n, resamples).T

    def bounds(part: np.ndarray, whole: np.ndarray) -> tuple[float, float]:
        values = np.divide(part, whole, out=np.zeros(resamples), where=whole > 0)
        low, high = np.quantile(values, [(1 - middle) / 2, (1 + middle) / 2], method="inverted_cdf")
        return float(low), float(high)

    return {"precision": bounds(tp, tp + fp), "recall": bounds(tp, tp + fn), "f1": bounds(2 * tp, 2 * tp + fp + fn), "accuracy": bounds(tp + tn, np.full(resamples, n))}


def with_intervals(evaluated: DataFrame, name: str) -> DataFrame:
    """``name, metric, n_test, value, low, high`` from one row of counts and metrics per ``name``; rows without scored games are left out.

    The driver reads one row per evaluation.
    """
    rows = []
    for r in evaluated.select(name, *CELLS, "precision", "recall", "f1", "accuracy").collect():
        counts = [r[c] for c in CELLS]
        if sum(counts):
            rows += [(r[name], metric, sum(counts), r[metric], *own) for metric, own in resampled_interval(counts).items()]
    return evaluated.sparkSession.createDataFrame(rows, f"{name} string, metric string, n_test long, value double, low double, high double")
