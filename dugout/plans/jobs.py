"""Ready-to-run jobs, one per report or evaluation, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the delivered tables as ``<name>.parquet``. Jobs that
must persist something (models, scored games, cleaned tables) write into a
fresh folder under the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout import layout
from dugout.functions import fields as fx
from dugout.operators import features, forecasts, form, history, ingest, lineups, metrics, neighbours, profiles, ratings, records, season_files, sketches, tables, title_race, tree
from dugout.operators.model import OutcomeModel, fit_outcome_model
from dugout.plans import evaluation
from dugout.plans import games as delivered
from dugout.plans.games import LABELLED_COLUMNS, chosen_lines, field_of, games_of, labelled_games
from dugout.plans.games import rejected_lines as _rejected
from dugout.plans.games import season_cleaning_audit as _audit
from dugout.plans.kept import KeptTable
from dugout.plans.registry import Register, fingerprint, saved_model
from dugout.sources import tables as src
from dugout.sources.sinks import cut_lineage, fresh_dir, write_table

HOLDOUT_SEASON = 2021
BACKTEST_SEASONS = (2020, 2019)
POOLED_TRAIN = (2019, 2020)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.game_lines(spark, tables_dir)


def _games(spark: SparkSession, tables_dir: str, *seasons: int) -> DataFrame:
    """Labelled games of the given seasons (all when none are given), written for repeated reads.

    Several seasons are written apart, so that what asks for one reads no other.
    """
    games = labelled_games(_lines(spark, tables_dir), *seasons)
    if len(seasons) == 1:
        return cut_lineage(games)
    out = write_table(games, fresh_dir(spark, "games_by_season"), partition_by=("season",))
    return spark.read.schema(games.schema).parquet(out).select(*LABELLED_COLUMNS)


def _chosen(spark: SparkSession, tables_dir: str, **extras) -> DataFrame:
    return chosen_lines(_lines(spark, tables_dir), **extras)


# -- ingestion -----------------------------------------------------------------


def scan_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.scan_seasons(_lines(spark, tables_dir))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.split_fields(_lines(spark, tables_dir))


def split_fields_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.split_fields_quoted(_lines(spark, tables_dir))


def project_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.project_positions(_lines(spark, tables_dir))


def tag_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.tag_by_side(_lines(spark, tables_dir))


def filter_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.filter_complete(_lines(spark, tables_dir))


def filter_complete_allow_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.filter_complete(_lines(spark, tables_dir), allow_empty=True)


def derive_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.derive_label(_lines(spark, tables_dir))


def derive_label_text_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.derive_label_text_compare(_lines(spark, tables_dir))


def pack_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.pack_tokens(_lines(spark, tables_dir))


def prepare_labelled_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled games, written as a table partitioned by season, with the rejects counted.

    The cleaning audit (rejects per season and rule) and the rejected lines
    with the rule each fails are written beside it. The lines are parsed once.
    """
    parsed = cut_lineage(delivered.parsed_lines(_lines(spark, tables_dir)))
    games = delivered.current_games(parsed.where(F.col("check") == fx.VALID), "season", "label", "tokens")
    out = fresh_dir(spark, "labelled_games")
    write_table(delivered.audit(parsed).coalesce(1), f"{out}/cleaning_audit")
    write_table(delivered.rejects(parsed), f"{out}/rejected_lines", partition_by=("season",))
    write_table(games, f"{out}/games", partition_by=("season",))
    return spark.read.parquet(f"{out}/games").select(*LABELLED_COLUMNS)


def season_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit(_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rejected(_lines(spark, tables_dir))


def ingest_game_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed game records, written partitioned by season; failing lines go to quarantine."""
    checked = cut_lineage(records.checked_records(_lines(spark, tables_dir)))
    accepted = records.accepted(checked)
    out = fresh_dir(spark, "game_records")
    write_table(accepted, f"{out}/records", partition_by=("season",))
    write_table(records.failing(checked), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/records").select(*accepted.columns)


def merge_game_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game table after the season files and then the corrections were merged into it.

    Each delivery is one upsert by game key. The table and the versions it
    holds are written to a new folder every time, so a failed merge leaves the
    table before it intact.
    """
    found = cut_lineage(records.game_records(_lines(spark, tables_dir)))
    out = fresh_dir(spark, "game_table")
    current = records.latest_versions(found.limit(0))
    versions = found.limit(0)
    corrects = F.col("file_name").contains("_REV")
    for turn, delivery in enumerate([found.where(~corrects), found.where(corrects)]):
        current, versions = records.upsert_versions(current, versions, delivery)
        current = spark.read.parquet(write_table(current, f"{out}/merge={turn}/games"))
        versions = spark.read.parquet(write_table(versions, f"{out}/merge={turn}/versions"))
    return current


_HISTORY = """game_key string, season int, file_name string, line_no int, loaded_at timestamp, values array<string>,
    version int, valid_from timestamp, valid_to timestamp, changed_fields array<int>, year string"""


def game_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of every game, from a kept table that each call extends by the deliveries it lacks.

    The table is cut by the year in the game keys; only years with new records
    are rewritten. If it holds records that were not delivered to
    ``tables_dir``, the folder has other tables now, and a new history begins.
    """
    found = cut_lineage(history.deliveries(_lines(spark, tables_dir)).withColumn("year", F.expr("substr(game_key, -9, 4)")))
    source, turn = hashlib.sha256(tables_dir.encode()).hexdigest()[:16], 0
    same = [*records.VERSION_KEY, "loaded_at", "season", F.xxhash64("values").alias("content")]
    while True:
        table = KeptTable(spark, f"game-history-{source}-{turn}", _HISTORY, "year")
        if table.read().select(*same).exceptAll(found.select(*same)).isEmpty():
            break
        turn += 1
    fresh = cut_lineage(history.not_stored(table.read(), found))
    years = [r["year"] for r in fresh.select("year").distinct().collect()]
    if years:
        stored = table.read(*years)
        table.replace(history.extend_history(stored.drop("year"), fresh).withColumn("year", F.expr("substr(game_key, -9, 4)")))
    return table.read().select(*history.HISTORY_COLUMNS)


def write_season_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current games of every season, written as one clean text file each."""
    numbered = cut_lineage(season_files.season_lines(_lines(spark, tables_dir)))
    season_files.write_season_files(numbered, fresh_dir(spark, "season_files"))
    return numbered


def _current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.current_records(records.game_records(_lines(spark, tables_dir)))


def pregame_form_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training table of what was known before each game's day, written partitioned by season."""
    found = form.pregame_features(cut_lineage(_current_records(spark, tables_dir)))
    out = write_table(found, fresh_dir(spark, "pregame_form"), partition_by=("season",))
    return spark.read.parquet(out).select(*found.columns)


def team_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's strength and the home advantage, season by season."""
    return ratings.team_strengths(cut_lineage(_current_records(spark, tables_dir)))


def season_title_odds(spark: SparkSession, tables_dir: str, season: int = HOLDOUT_SEASON, cut_off: dt.date = dt.date(2021, 8, 1)) -> DataFrame:
    """Expected wins and title chances of every team, from the results before ``cut_off`` and the games that were still to come."""
    games = cut_lineage(_current_records(spark, tables_dir).where(F.col("season") == season))
    return title_race.title_odds(games, src.teams(spark, tables_dir), cut_off)


def teammate_pair_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two players who started together: wins with both and with only one of them."""
    return lineups.teammate_pairs(cut_lineage(_current_records(spark, tables_dir).select("vis_lineup", "home_lineup", "vis_score", "home_score")))


def check_scores_against_innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose final score disagrees with their runs per inning."""
    return records.score_disagreements(_lines(spark, tables_dir))


def label_changing_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.label_changing_corrections(records.game_records(_lines(spark, tables_dir)))


def duplicate_game_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.duplicate_game_lines(_lines(spark, tables_dir))


def unknown_team_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.unknown_team_references(_lines(spark, tables_dir), src.teams(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.late_arrival_profile(_lines(spark, tables_dir))


def label_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = ingest.derive_label_text_compare(_lines(spark, tables_dir), with_season=True)
    return labels.where(F.col("label_numeric").isNotNull()).groupBy("season").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(F.col("label_numeric") == 1).cast("bigint").alias("n_home_wins_numeric"),
        F.count_if(F.col("label_text") == 1).cast("bigint").alias("n_home_wins_text"),
        F.count_if(F.col("label_numeric") != F.col("label_text")).cast("bigint").alias("n_disagree"),
    ).select(F.col("season").cast("int"), "n_lines", "n_home_wins_numeric", "n_home_wins_text", "n_disagree")


# -- reports over labelled games -------------------------------------------------


def home_win_rate_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.home_win_rate_by_season(_chosen(spark, tables_dir))


def home_win_rate_by_park(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = _chosen(spark, tables_dir, park_id=field_of(layout.PARK_POS))
    return profiles.home_win_rate_by_park(chosen, src.parks(spark, tables_dir))


def home_win_rate_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = _chosen(
        spark,
        tables_dir,
        home_league=field_of(layout.HOME_LEAGUE_POS),
        vis_league=field_of(layout.VIS_LEAGUE_POS),
    )
    return profiles.home_win_rate_by_league(chosen)


def home_win_rate_by_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = _chosen(spark, tables_dir, park_id=field_of(layout.PARK_POS))
    return profiles.home_win_rate_by_surface(chosen, src.parks(spark, tables_dir))


def games_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.games_per_season(_chosen(spark, tables_dir, home_league=field_of(layout.HOME_LEAGUE_POS)))


def team_season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = _chosen(
        spark,
        tables_dir,
        vis_team=field_of(layout.VIS_TEAM_POS),
        home_team=field_of(layout.HOME_TEAM_POS),
    )
    return profiles.team_season_records(chosen)


def team_home_advantage_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = _chosen(
        spark,
        tables_dir,
        vis_team=field_of(layout.VIS_TEAM_POS),
        home_team=field_of(layout.HOME_TEAM_POS),
    )
    return profiles.home_advantage_by_team(chosen)


def appearances_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = _chosen(spark, tables_dir, people=profiles.person_slots())
    return profiles.appearances_by_person(chosen, src.people(spark, tables_dir))


def token_frequency_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.token_frequency_by_season(labelled_games(_lines(spark, tables_dir)))


def new_tokens_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.new_tokens_by_season(labelled_games(_lines(spark, tables_dir)))


def token_home_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.token_home_win_rates(labelled_games(_lines(spark, tables_dir)))


def repeated_lineup_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeated_lineup_tokens(labelled_games(_lines(spark, tables_dir)))


def unseen_token_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _games(spark, tables_dir, HOLDOUT_SEASON, *BACKTEST_SEASONS)
    vocab = features.fit_vocabulary(games_of(games, HOLDOUT_SEASON))
    return profiles.unseen_token_share(games_of(games, *BACKTEST_SEASONS), vocab)


def approx_distinct_tokens_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_tokens(labelled_games(_lines(spark, tables_dir)))


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.top_tokens(labelled_games(_lines(spark, tables_dir)))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.total_runs_quantiles(_chosen(spark, tables_dir))


def preview_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = games_of(labelled_games(_lines(spark, tables_dir)), HOLDOUT_SEASON)
    return tables.preview(games, ["game_key"], 10)


def filter_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = games_of(labelled_games(_lines(spark, tables_dir)), HOLDOUT_SEASON)
    return tables.filter_by_label(games, 1).select("game_key", "season", "label")


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _games(spark, tables_dir, 2019, 2020)
    first = games_of(games, 2019).select(*LABELLED_COLUMNS)
    second = games_of(games, 2020).select("tokens", "label", "game_key", "season", F.lit(1).alias("extra"))
    return tables.union_by_name([first, second])


# -- splits, weights and vocabularies -----------------------------------------------


def _holdout_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _games(spark, tables_dir, HOLDOUT_SEASON)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.train_test_split(_holdout_games(spark, tables_dir)).select("game_key", "is_train")


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _holdout_games(spark, tables_dir)
    return tables.train_test_split(games, method="random").select("game_key", "is_train")


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = tables.split_frames(_holdout_games(spark, tables_dir))
    return train


def typed_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.typed_examples(labelled_games(_lines(spark, tables_dir)))


def class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = features.class_priors(_training_rows(spark, tables_dir))
    return p.select(F.col("label").cast("int"), F.col("n").cast("bigint"), "share")


def attach_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = features.attach_class_weights(_training_rows(spark, tables_dir), "prior")
    return w.select("game_key", F.col("label").cast("int"), "weight")


def attach_balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = features.attach_class_weights(_training_rows(spark, tables_dir), "balanced")
    return w.select("game_key", F.col("label").cast("int"), "weight")


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fit_vocabulary(_holdout_games(spark, tables_dir))


def fit_capped_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fit_vocabulary(_holdout_games(spark, tables_dir), max_size=200)


def fit_vocabulary_min_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fit_vocabulary(_holdout_games(spark, tables_dir), min_games=10, with_games=True)


def count_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _holdout_games(spark, tables_dir)
    return features.count_vectorize(games, features.fit_vocabulary(games))


def vectorize_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _games(spark, tables_dir, HOLDOUT_SEASON, 2020)
    vocab = features.fit_vocabulary(games_of(games, HOLDOUT_SEASON))
    return features.count_vectorize(games_of(games, 2020), vocab)


def root_split_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _holdout_games(spark, tables_dir)
    train, _ = tables.split_frames(games)
    weights = {
        int(r["label"]): float(r["weight"])
        for r in features.class_weight_table(features.class_priors(train), "prior").collect()
    }
    return tree.presence_split_gains(train, features.fit_vocabulary(games), weights)


# -- model fits and evaluations ---------------------------------------------------


def _holdout(spark: SparkSession, tables_dir: str, scheme: str = "prior") -> evaluation.Holdout:
    return evaluation.season_holdout(_games(spark, tables_dir, HOLDOUT_SEASON), HOLDOUT_SEASON, scheme=scheme)


def season_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2021 holdout; the model and its rule table are saved beside the report."""
    h = _holdout(spark, tables_dir)
    out = fresh_dir(spark, "season_holdout")
    h.model.save(f"{out}/model")
    write_table(h.rules().coalesce(1), f"{out}/tree_rules")
    write_table(h.report().coalesce(1), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def feature_group_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which facts about a game the 2021 holdout's predictions depend on."""
    return evaluation.feature_group_ablation(_games(spark, tables_dir, HOLDOUT_SEASON), HOLDOUT_SEASON)


def fit_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _holdout(spark, tables_dir)
    h.model.save(fresh_dir(spark, "models/holdout_prior"))
    return h.model.node_table(h.train)


def fit_tree_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _holdout(spark, tables_dir, scheme="balanced")
    h.model.save(fresh_dir(spark, "models/holdout_balanced"))
    return h.model.node_table(h.train)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _holdout(spark, tables_dir)
    return h.scored.select("game_key", F.col("label").cast("int"), "prediction", "probability")


def holdout_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holdout(spark, tables_dir).model.feature_importance()


def tree_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holdout(spark, tables_dir).rules()


def cross_season_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _games(spark, tables_dir, HOLDOUT_SEASON, *BACKTEST_SEASONS)
    h = evaluation.season_holdout(games, HOLDOUT_SEASON)
    return evaluation.backtest(h.model, games, BACKTEST_SEASONS, HOLDOUT_SEASON)


def pooled_seasons_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _games(spark, tables_dir, *POOLED_TRAIN, HOLDOUT_SEASON)
    return evaluation.pooled_evaluation(games, POOLED_TRAIN, HOLDOUT_SEASON)


def metric_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far chance may have moved the metrics of the holdout, both backtests and the pooled evaluation."""
    games = _games(spark, tables_dir, HOLDOUT_SEASON, *BACKTEST_SEASONS)
    h = evaluation.season_holdout(games, HOLDOUT_SEASON)
    past = evaluation.backtest(h.model, games, BACKTEST_SEASONS, HOLDOUT_SEASON)
    found = {
        "holdout": h.report(),
        **{f"backtest_{season}": past.where(F.col("test_season") == season) for season in BACKTEST_SEASONS},
        "pooled": evaluation.pooled_evaluation(games, POOLED_TRAIN, HOLDOUT_SEASON),
    }
    rows = [df.select(F.lit(name).alias("evaluation"), *evaluation.METRIC_COLUMNS) for name, df in found.items()]
    return metrics.with_intervals(reduce(DataFrame.unionByName, rows), "evaluation")


def rolling_season_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.rolling_backtest(_games(spark, tables_dir, *range(2014, 2025)), 2015, 2024)


def score_with_saved_model(spark: SparkSession, model_path: str, games: DataFrame, season: int) -> DataFrame:
    """Score every game of a season with a saved model, never refitting; the scores are written."""
    model = OutcomeModel.load(spark, model_path)
    scored = model.predict(games_of(games, season)).select(
        "game_key", F.col("season").cast("int"), F.col("label").cast("int"), "prediction", "probability"
    )
    out = fresh_dir(spark, f"scored/season={season}")
    write_table(scored, out)
    return spark.read.parquet(out)


def train_holdout_model(spark: SparkSession, tables_dir: str) -> str:
    """Fit the 2021 holdout model and save it; returns the model folder."""
    h = _holdout(spark, tables_dir)
    return h.model.save(fresh_dir(spark, "models/holdout_prior"))


def frozen_holdout_model(games: DataFrame) -> str:
    """The folder of the saved 2021 holdout model of these games; it is trained only where none is saved yet."""
    return saved_model("holdout", games_of(games, HOLDOUT_SEASON), lambda own: evaluation.season_holdout(own, HOLDOUT_SEASON).model)


def score_season_with_frozen_model(spark: SparkSession, tables_dir: str, season: int = 2024) -> DataFrame:
    """Every game of a season scored by the saved 2021 holdout model; the scores are written."""
    games = _games(spark, tables_dir, HOLDOUT_SEASON, season)
    return score_with_saved_model(spark, frozen_holdout_model(games), games, season)


def promote_retrained_model(
    spark: SparkSession, tables_dir: str, train_seasons: tuple[int, ...] = (2022, 2023), test_season: int = 2024
) -> DataFrame:
    """The saved 2021 model against one trained on newer seasons, on the same unseen games; the better one is put in force.

    A tie keeps the saved model. Both stay saved, and ``model_in_force(games).undo()``
    takes a switch back. Running again on the same games changes nothing.
    """
    games = _games(spark, tables_dir, HOLDOUT_SEASON, *train_seasons, test_season)
    paths = {
        "champion": frozen_holdout_model(games),
        "challenger": saved_model("retrained", games_of(games, *train_seasons), lambda own: fit_outcome_model(own, features.fit_vocabulary(own))),
    }
    test = games_of(games, test_season)
    scored = [OutcomeModel.load(spark, path).predict(test).select(F.lit(name).alias("model"), "label", "prediction") for name, path in paths.items()]
    counts = metrics.evaluate(scored[0].unionByName(scored[1]), ["model"])
    names = spark.createDataFrame([(name,) for name in paths], "model string")
    counts = cut_lineage(names.join(counts, "model", "left").na.fill(0))
    right = {r["model"]: r["tn"] + r["tp"] for r in counts.collect()}
    winner = "challenger" if right["challenger"] > right["champion"] else "champion"
    register = model_in_force(games)
    if not register.current():
        register.publish(paths["champion"])
    if register.current() != paths[winner]:
        register.publish(paths[winner])
    sizes = [(F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_test"), (F.col("fn") + F.col("tp")).alias("n_test_home_wins")]
    return counts.select("model", *sizes, "tn", "fp", "fn", "tp", "accuracy", (F.col("model") == winner).alias("is_current"))


def model_in_force(games: DataFrame) -> Register:
    """The register of the model that scores new games, for tables with these 2021 games."""
    return Register(games.sparkSession, f"in-force/{fingerprint(games_of(games, HOLDOUT_SEASON))}")


def similar_game_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test game of the 2021 holdout forecast from the training games most like it, which are named."""
    return neighbours.similar_games(*tables.split_frames(_holdout_games(spark, tables_dir)))


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2021 holdout's tree, a logistic regression and a constant guess on the same test games."""
    games = _games(spark, tables_dir, HOLDOUT_SEASON)
    return evaluation.compare_classifiers(evaluation.season_holdout(games, HOLDOUT_SEASON), features.fit_vocabulary(games))


def tune_tree_by_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The depth and smallest leaf that suit the 2021 training games best; the chosen model is saved."""
    train, test = tables.split_frames(_holdout_games(spark, tables_dir))
    model, settings = evaluation.tune_tree(train, test)
    model.save(fresh_dir(spark, "models/tuned"))
    return settings


def text_label_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2021 holdout over raw lines with text-compared labels and a role-swapped report.

    Every long enough line is a row (repeats and all versions kept, empty
    fields allowed), labels compare score texts, the split is a seeded
    random draw, weights are the class shares, and the report passes label
    and prediction in swapped roles; useful to compare with the cleaned,
    numerically labelled holdout.
    """
    lines = _lines(spark, tables_dir).where(F.col("season") == HOLDOUT_SEASON)
    f = F.col("fields")
    # The draw can differ when it is repeated, so it is made once and written.
    rows = cut_lineage(
        ingest.long_enough(ingest.with_fields(lines))
        .select(
            F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("game_key"),
            (fx.field(f, layout.HOME_SCORE_POS) > fx.field(f, layout.VIS_SCORE_POS)).cast("int").alias("label"),
            fx.token_bag(f).alias("tokens"),
        )
        .withColumn("is_train", F.rand(420) < F.lit(0.7))
    )
    n_rows = rows.count()
    train = rows.where("is_train")
    test = rows.where("not is_train")
    model = fit_outcome_model(train, features.fit_vocabulary(rows), "prior")
    report = metrics.swapped_report(metrics.prediction_pairs(model.predict(test)))
    return report.select(
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(model.n_train).cast("bigint").alias("n_train"),
        (F.col("m_00") + F.col("m_01") + F.col("m_10") + F.col("m_11")).alias("n_test"),
        "printed_precision",
        "printed_recall",
        "f1",
        "accuracy",
        "m_00",
        "m_01",
        "m_10",
        "m_11",
    )


# -- forecasts -------------------------------------------------------------------------


def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.latest_forecasts(src.forecasts(spark, tables_dir))


def _forecast_pairs(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    standing = forecasts.latest_forecasts(src.forecasts(spark, tables_dir))
    if extra:
        games = _chosen(spark, tables_dir, day_night=field_of(layout.DAY_NIGHT_POS))
    else:
        games = labelled_games(_lines(spark, tables_dir))
    return forecasts.forecast_pairs(standing, games, extra)


def prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forecast_pairs(spark, tables_dir)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_forecast_pairs(spark, tables_dir), ["source"])


def precision_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.precision(_forecast_pairs(spark, tables_dir), ["source"])


def recall_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.recall(_forecast_pairs(spark, tables_dir), ["source"])


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.f1_score(_forecast_pairs(spark, tables_dir), ["source"])


def accuracy_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(_forecast_pairs(spark, tables_dir), ["source"])


def swapped_role_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.swapped_report(_forecast_pairs(spark, tables_dir), ["source"])


def consensus_forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error of each source's forecasts and of their mean on the same games; every game's mean is written to a table."""
    out = write_table(forecasts.consensus(src.forecasts(spark, tables_dir)), fresh_dir(spark, "consensus"))
    return forecasts.consensus_errors(spark.read.parquet(out), labelled_games(_lines(spark, tables_dir)))


def forecast_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    standing = forecasts.latest_forecasts(src.forecasts(spark, tables_dir))
    return forecasts.calibration(standing, labelled_games(_lines(spark, tables_dir)))


def _scored_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game that the 2021 holdout model was not trained on, scored by it."""
    h = _holdout(spark, tables_dir)
    games = labelled_games(_lines(spark, tables_dir))
    return h.model.predict(games.join(h.train.select("game_key"), "game_key", "left_anti").select(*games.columns))


def forecast_vs_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2021 holdout model against each forecast source, season by season, on games it was not trained on."""
    scored = _scored_unseen(spark, tables_dir)
    standing = forecasts.latest_forecasts(src.forecasts(spark, tables_dir))
    return forecasts.model_agreement(standing, scored)


def model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration of the 2021 holdout model's home-win probability, season by season, on games it was not trained on."""
    scored = _scored_unseen(spark, tables_dir)
    return metrics.calibration(scored, "probability", ["season"]).withColumnRenamed("n", "n_games")


def metrics_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _forecast_pairs(spark, tables_dir, "day_night")
    return metrics.evaluate(pairs, ["source", "season", "day_night"])
