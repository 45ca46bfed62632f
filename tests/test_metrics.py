"""Metric definitions on small hand-made (label, prediction) pairs."""

from __future__ import annotations

import pytest

from dugout.operators import metrics


def _pairs(spark, tn, fp, fn, tp):
    rows = [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
    return spark.createDataFrame(rows, "label double, prediction double")


@pytest.mark.parametrize(
    "cells, expected",
    [
        ((2, 3, 1, 4), (0.571429, 0.8, 0.666667, 0.6)),
        ((0, 2, 0, 3), (0.6, 1.0, 0.75, 0.6)),
        ((2, 0, 3, 0), (0.0, 0.0, 0.0, 0.4)),
    ],
)
def test_metrics(spark, cells, expected):
    r = metrics.evaluate(_pairs(spark, *cells)).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == cells
    got = (r["precision"], r["recall"], r["f1"], r["accuracy"])
    assert got == pytest.approx(expected, abs=1e-6)


def test_confusion_matrix_always_has_four_cells(spark):
    rows = metrics.confusion_matrix(_pairs(spark, 0, 2, 0, 3)).collect()
    cells = {(r["label"], r["prediction"]): r["n"] for r in rows}
    assert cells == {(0.0, 0.0): 0, (0.0, 1.0): 2, (1.0, 0.0): 0, (1.0, 1.0): 3}


def test_swapped_report_exchanges_precision_and_recall(spark):
    r = metrics.swapped_report(_pairs(spark, 2, 3, 1, 4)).first()
    assert r["printed_precision"] == pytest.approx(0.8)
    assert r["printed_recall"] == pytest.approx(4 / 7)
    assert (r["m_00"], r["m_01"], r["m_10"], r["m_11"]) == (2, 1, 3, 4)


def test_metrics_agree_with_spark_ml_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    pairs = _pairs(spark, 5, 3, 2, 7)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    r = metrics.evaluate(pairs).first()
    assert r["precision"] == pytest.approx(ev.evaluate(pairs, {ev.metricName: "precisionByLabel", ev.metricLabel: 1.0}))
    assert r["recall"] == pytest.approx(ev.evaluate(pairs, {ev.metricName: "recallByLabel", ev.metricLabel: 1.0}))
    assert r["accuracy"] == pytest.approx(ev.evaluate(pairs, {ev.metricName: "accuracy"}))
