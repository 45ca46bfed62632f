"""Approximate summaries stay within their error bounds against exact brute-force counts."""

from __future__ import annotations

from collections import Counter

from dugout.operators import sketches
from dugout.plans.games import chosen_lines, labelled_games
from dugout.sources import game_lines


def test_distinct_token_estimate_within_five_percent(spark, tables_dir):
    games = labelled_games(game_lines(spark, tables_dir))
    est = {r["season"]: r["distinct_tokens_estimate"] for r in sketches.approx_distinct_tokens(games).collect()}
    exact: dict[int, set] = {}
    for g in games.collect():
        exact.setdefault(g["season"], set()).update(g["tokens"])
    assert est.keys() == exact.keys()
    for season, tokens in exact.items():
        assert abs(est[season] - len(tokens)) <= 0.05 * len(tokens)


def test_top_tokens_meet_their_bounds(spark, tables_dir):
    games = labelled_games(game_lines(spark, tables_dir))
    top = sketches.top_tokens(games).collect()
    counts: dict[int, Counter] = {}
    for g in games.collect():
        counts.setdefault(g["season"], Counter()).update(g["tokens"])
    listed: dict[int, dict] = {}
    for r in top:
        assert r["token"] not in listed.setdefault(r["season"], {})
        listed[r["season"]][r["token"]] = r["count_estimate"]
    for season, c in counts.items():
        n = sum(c.values())
        rows = listed[season]
        assert len(rows) <= 100
        for token, est in rows.items():
            assert abs(est - c[token]) <= 0.001 * n
        hundredth = sorted(c.values(), reverse=True)[min(99, len(c) - 1)]
        for token, true in c.items():
            if true > hundredth + 0.002 * n:
                assert token in rows


def test_run_quantiles_meet_their_rank_bounds(spark, tables_dir):
    chosen = chosen_lines(game_lines(spark, tables_dir))
    est = sketches.total_runs_quantiles(chosen).collect()
    runs: dict[int, list] = {}
    for g in chosen.collect():
        runs.setdefault(g["season"], []).append(g["vis_score"] + g["home_score"])
    for r in est:
        values = runs[r["season"]]
        n, q, x = len(values), r["quantile"], r["runs_estimate"]
        assert sum(v <= x for v in values) >= (q - 0.01) * n
        assert sum(v < x for v in values) <= (q + 0.01) * n
