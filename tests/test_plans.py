"""The physical plans stay in the JVM and split each line once."""

from __future__ import annotations

from dugout.plans import jobs
from dugout.plans.games import labelled_games
from dugout.sources import game_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_data_path(spark, tables_dir):
    for name in ("home_win_rate_by_park", "token_frequency_by_season", "metrics_by_group", "season_cleaning_audit"):
        plan = _physical(getattr(jobs, name)(spark, tables_dir))
        assert not any(p in plan for p in PYTHON_NODES), name


def test_line_is_split_a_bounded_number_of_times(spark, tables_dir):
    plan = labelled_games(game_lines(spark, tables_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 2


def test_filters_reach_the_scan(spark, tables_dir):
    df = jobs.scan_seasons(spark, tables_dir)
    plan = _physical(df)
    assert "PushedFilters: [In(season" in plan or "PushedFilters: [IsNotNull(season), In(season" in plan


def test_games_of_a_season_are_found_in_one_pass(spark, tables_dir):
    plan = labelled_games(game_lines(spark, tables_dir), 2021)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and "Join" not in plan


def test_split_fields_sorts_texts_only_after_the_shuffle(spark, tables_dir):
    for name in ("split_fields", "split_fields_quoted"):
        plan = _physical(getattr(jobs, name)(spark, tables_dir))
        assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange hashpartitioning"), name


def test_seasons_are_kept_apart_for_later_reads(spark, tables_dir):
    games = jobs._games(spark, tables_dir, 2019, 2020)
    assert {r["season"] for r in games.select("season").distinct().collect()} == {2019, 2020}
    assert "PartitionFilters: [isnotnull(season" in _physical(games.where("season = 2020"))
