"""Title odds and metric intervals against all possible outcomes of small made-up seasons."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest

from dugout.operators.metrics import CELLS, resampled_interval, with_intervals, with_metrics

SCHEMA = "season int, game_date date, home_team string, vis_team string, home_score int, vis_score int"
CUT_OFF = dt.date(2021, 8, 1)


def game(home: str, vis: str, runs: int = 0, against: int = 0, after: bool = False) -> tuple:
    return 2021, CUT_OFF + dt.timedelta(days=0 if after else -1), home, vis, runs, against


@pytest.mark.parametrize("counts", [(3, 2, 1, 4), (0, 0, 5, 0), (20, 9, 0, 11), (0, 1, 0, 0), (7, 0, 0, 9)])
def test_intervals_leave_out_the_right_share_of_all_resamples(counts):
    n = sum(counts)
    chances: dict[str, dict[float, float]] = {m: {} for m in ("precision", "recall", "f1", "accuracy")}
    for tn, fp, fn in itertools.product(range(n + 1), repeat=3):
        if (tp := n - tn - fp - fn) < 0 or any(k and not c for k, c in zip((tn, fp, fn, tp), counts, strict=True)):
            continue
        p = math.factorial(n) * math.prod((c / n) ** k / math.factorial(k) for k, c in zip((tn, fp, fn, tp), counts, strict=True))
        parts = {"precision": (tp, tp + fp), "recall": (tp, tp + fn), "f1": (2 * tp, 2 * tp + fp + fn), "accuracy": (tp + tn, n)}
        for metric, (part, whole) in parts.items():
            value = part / whole if whole else 0.0
            chances[metric][value] = chances[metric].get(value, 0) + p
    for metric, (low, high) in resampled_interval(counts).items():
        own = chances[metric].items()
        assert low <= high
        assert sum(p for v, p in own if v < low) <= 0.03 and sum(p for v, p in own if v <= low) >= 0.02
        assert sum(p for v, p in own if v > high) <= 0.03 and sum(p for v, p in own if v >= high) >= 0.02


def test_intervals_stand_beside_their_metrics(spark):
    counts = spark.createDataFrame([("right", 4, 0, 0, 6), ("none", 0, 0, 0, 0)], f"evaluation string, {', '.join(f'{c} long' for c in CELLS)}")
    rows = {r["metric"]: tuple(r)[2:] for r in with_intervals(with_metrics(counts), "evaluation").collect()}
    assert len(rows) == 4 and rows["accuracy"] == (10, 1.0, 1.0, 1.0)
