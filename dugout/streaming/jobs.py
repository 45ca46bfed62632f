"""Streaming jobs: keep game tables, audits, scores and forecast metrics current.

Delivered lines (and forecasts) are read as file streams from a landing
folder. Jobs keep the current row of every key in Structured Streaming's
state store (a ``groupBy`` in update mode, checkpointed, so a restart resumes
where it stopped) and write each micro-batch's changed rows to an
idempotent change log. Readers resolve the current table from the log:
the newest row per key. Every job also has a batch twin in ``dugout.plans``
whose result the stream reproduces once everything has been read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dugout import layout
from dugout.functions import fields as fx
from dugout.operators import forecasts as fc
from dugout.operators import metrics, records
from dugout.operators.ingest import checked_lines, labelled_lines
from dugout.operators.model import OutcomeModel
from dugout.plans.games import DELIVERY_ORDER, field_of
from dugout.sources.tables import FORECASTS, GAME_LINES
from dugout.streaming.changelog import BatchLog

LABELLED = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("game_key", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
    ]
)


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered game lines arriving as Parquet files in ``landing``."""
    reader = spark.readStream.schema(GAME_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def forecast_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Forecasts arriving as Parquet files in ``landing``."""
    reader = spark.readStream.schema(FORECASTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(updates: DataFrame, sink, checkpoint: str, mode: str = "update", once: bool = True) -> StreamingQuery:
    writer = updates.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- labelled games -------------------------------------------------------------------


def latest_game_updates(lines: DataFrame, **extras) -> DataFrame:
    """For a stream of lines: the current version of every game whose version changed.

    The state store keeps one row per game key: the payload of its valid line
    with the latest ``(loaded_at, file_name, line_no)``.
    """
    v = labelled_lines(lines).where(F.col("check") == fx.VALID)
    payload = F.struct(
        "season", "label", fx.token_bag("fields").alias("tokens"), *[c.alias(n) for n, c in extras.items()]
    )
    return (
        v.groupBy("game_key")
        .agg(F.max_by(payload, F.struct(*DELIVERY_ORDER)).alias("g"))
        .select("game_key", "g.*")
    )


def start_labelled_games(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True
) -> StreamingQuery:
    """Keep the labelled-games table current; its log is partitioned by season."""
    log = BatchLog(spark, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(*LABELLED.fieldNames()), batch_id, partition_by=("season",))

    return _start(latest_game_updates(line_stream(spark, landing, files_per_batch)), sink, checkpoint, once=once)


def current_labelled_games(spark: SparkSession, table: str) -> DataFrame:
    return BatchLog(spark, table).current(LABELLED, ["game_key"]).select(*LABELLED.fieldNames())


# -- cleaning audit ---------------------------------------------------------------------

AUDIT_MEASURES = ["n_rows", "n_lines", "n_short", "n_empty_field", "n_bad_score", "n_valid", "n_games"]
LINE_MEASURES = ["n_lines", "n_short", "n_empty_field", "n_bad_score", "n_valid"]


def _deltas(measures: list[str]) -> T.StructType:
    return T.StructType([T.StructField("season", T.IntegerType())] + [T.StructField(m, T.LongType()) for m in measures])


def start_cleaning_audit(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True
) -> tuple[StreamingQuery, StreamingQuery, StreamingQuery]:
    """Maintain per-season counts of delivered and rejected lines.

    Three queries over the same landing folder, each writing per-season
    count deltas per micro-batch: every row (for ``n_rows``); lines first
    seen, by the rule they fail (de-duplicated on ``(file_name, line_no)`` by
    the state store); and game keys first seen among valid lines
    (de-duplicated on ``(season, game_key)``). No batch reads the history of
    earlier batches, and a replayed batch rewrites nothing, so repeats and
    restarts are never counted twice.
    """
    rows_log = BatchLog(spark, f"{table}/rows")
    lines_log = BatchLog(spark, f"{table}/lines")
    games_log = BatchLog(spark, f"{table}/games")

    def rows_sink(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("season").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        rows_log.write(delta.coalesce(1), batch_id)

    def lines_sink(batch: DataFrame, batch_id: int) -> None:
        c = F.col("check")
        delta = batch.groupBy("season").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_lines"),
            F.count_if(c == fx.SHORT).cast("bigint").alias("n_short"),
            F.count_if(c == fx.EMPTY_FIELD).cast("bigint").alias("n_empty_field"),
            F.count_if(c == fx.BAD_SCORE).cast("bigint").alias("n_bad_score"),
            F.count_if(c == fx.VALID).cast("bigint").alias("n_valid"),
        )
        lines_log.write(delta.coalesce(1), batch_id)

    def games_sink(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("season").agg(F.count(F.lit(1)).cast("bigint").alias("n_games"))
        games_log.write(delta.coalesce(1), batch_id)

    def lines() -> DataFrame:
        return line_stream(spark, landing, files_per_batch)

    checked = checked_lines(lines()).select(
        "season",
        "file_name",
        "line_no",
        "check",
        F.when(F.col("check") == fx.VALID, fx.game_key("fields")).alias("game_key"),
    )
    new_lines = checked.dropDuplicates(["file_name", "line_no"])
    new_games = (
        checked_lines(lines())
        .where(F.col("check") == fx.VALID)
        .select("season", fx.game_key("fields").alias("game_key"))
        .dropDuplicates(["season", "game_key"])
    )
    return (
        _start(lines().select("season"), rows_sink, f"{checkpoint}/rows", mode="append", once=once),
        _start(new_lines, lines_sink, f"{checkpoint}/lines", mode="append", once=once),
        _start(new_games, games_sink, f"{checkpoint}/games", mode="append", once=once),
    )


def current_cleaning_audit(spark: SparkSession, table: str) -> DataFrame:
    rows = BatchLog(spark, f"{table}/rows").summed(_deltas(["n_rows"]), ["season"], ["n_rows"])
    lines = BatchLog(spark, f"{table}/lines").summed(_deltas(LINE_MEASURES), ["season"], LINE_MEASURES)
    games = BatchLog(spark, f"{table}/games").summed(_deltas(["n_games"]), ["season"], ["n_games"])
    joined = rows.join(lines, "season", "full").join(games, "season", "full")
    return joined.select(
        F.col("season").cast("int"), *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in AUDIT_MEASURES]
    )


# -- latest game versions -------------------------------------------------------------

CURRENT_GAME = T.StructType(
    [
        T.StructField("game_key", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("vis_score", T.IntegerType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("park_id", T.StringType()),
        T.StructField("n_versions", T.LongType()),
    ]
)


def start_latest_game_versions(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Merge arriving typed records into the current-game table; failing lines go to quarantine.

    Two queries over the same landing folder: one keeps each game's latest
    record and its number of distinct versions in state (copies of a line
    are dropped by a stateful de-duplication first); the other appends
    failing lines, once each, to the quarantine table through the
    exactly-once file sink.
    """
    log = BatchLog(spark, table)
    lines = line_stream(spark, landing, files_per_batch)
    updates = records.latest_versions(records.game_records(lines))

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(*CURRENT_GAME.fieldNames()), batch_id)

    merged = _start(updates, sink, f"{checkpoint}/games", once=once)
    failing = records.quarantine(line_stream(spark, landing, files_per_batch))
    writer = (
        failing.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return merged, writer.start()


def current_game_versions(spark: SparkSession, table: str) -> DataFrame:
    return BatchLog(spark, table).current(CURRENT_GAME, ["game_key"]).select(*CURRENT_GAME.fieldNames())


# -- scoring arriving games -------------------------------------------------------------

SCORED = T.StructType(
    [
        T.StructField("game_key", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
    ]
)


def start_scoring(
    spark: SparkSession,
    landing: str,
    model_path: str,
    table: str,
    checkpoint: str,
    after_season: int = 2021,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Score every game of a season after ``after_season`` as it arrives, re-scoring corrections.

    The saved model is loaded once, when the job starts, and never refitted;
    scoring is a projection over each batch of changed games.
    """
    model = OutcomeModel.load(spark, model_path)
    log = BatchLog(spark, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        games = batch.where(F.col("season") > after_season)
        scored = model.predict(games).select(*SCORED.fieldNames())
        log.write(scored, batch_id)

    return _start(latest_game_updates(line_stream(spark, landing, files_per_batch)), sink, checkpoint, once=once)


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    return BatchLog(spark, table).current(SCORED, ["game_key"]).select(*SCORED.fieldNames())


# -- forecast metrics -------------------------------------------------------------------

STANDING = T.StructType(
    [
        T.StructField("game_key", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("forecast_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)
GAME_OUTCOMES = T.StructType(
    [
        T.StructField("game_key", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("day_night", T.StringType()),
    ]
)


def start_forecast_metrics(
    spark: SparkSession,
    forecast_landing: str,
    line_landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep the standing forecasts and the game outcomes current, from two streams.

    Forecasts: per (game, source), the latest forecast with a usable pick,
    in state. Games: the current label and day/night of every game. Metrics
    per source, season and day or night are read from the two current tables
    (``current_forecast_metrics``), so a newer forecast or a corrected game
    revises exactly the groups it touches.
    """
    forecasts = forecast_stream(spark, forecast_landing, files_per_batch)
    pred = fc.pick_prediction()
    usable = pred.isNotNull()
    standing = (
        forecasts.groupBy("game_key", "source")
        .agg(
            F.max_by(
                F.when(usable, F.struct("forecast_id", "issued_at", pred.alias("prediction"))),
                F.when(usable, F.struct("issued_at", "forecast_id")),
            ).alias("f")
        )
        .where(F.col("f").isNotNull())
        .select("game_key", "source", "f.*")
    )
    f_log = BatchLog(spark, f"{table}/forecasts")
    g_log = BatchLog(spark, f"{table}/games")

    def forecast_sink(batch: DataFrame, batch_id: int) -> None:
        f_log.write(batch.select(*STANDING.fieldNames()), batch_id)

    def game_sink(batch: DataFrame, batch_id: int) -> None:
        g_log.write(batch.select(*GAME_OUTCOMES.fieldNames()), batch_id)

    games = latest_game_updates(
        line_stream(spark, line_landing, files_per_batch), day_night=field_of(layout.DAY_NIGHT_POS)
    )
    return (
        _start(standing, forecast_sink, f"{checkpoint}/forecasts", once=once),
        _start(games, game_sink, f"{checkpoint}/games", once=once),
    )


def current_forecast_metrics(spark: SparkSession, table: str) -> DataFrame:
    standing = BatchLog(spark, f"{table}/forecasts").current(STANDING, ["game_key", "source"])
    games = BatchLog(spark, f"{table}/games").current(GAME_OUTCOMES, ["game_key"])
    pairs = standing.join(games, "game_key").select(
        "source",
        "season",
        "day_night",
        F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    return metrics.evaluate(pairs, ["source", "season", "day_night"])


# -- compaction --------------------------------------------------------------------------
# Run between micro-batches (or on a schedule): each writes the current
# content of a job's change log as a snapshot, so readers skip old batches.


def compact_labelled_games(spark: SparkSession, table: str) -> None:
    BatchLog(spark, table).compact_current(LABELLED, ["game_key"], partition_by=("season",))


def compact_cleaning_audit(spark: SparkSession, table: str) -> None:
    BatchLog(spark, f"{table}/rows").compact_summed(_deltas(["n_rows"]), ["season"], ["n_rows"])
    BatchLog(spark, f"{table}/lines").compact_summed(_deltas(LINE_MEASURES), ["season"], LINE_MEASURES)
    BatchLog(spark, f"{table}/games").compact_summed(_deltas(["n_games"]), ["season"], ["n_games"])


def compact_game_versions(spark: SparkSession, table: str) -> None:
    BatchLog(spark, table).compact_current(CURRENT_GAME, ["game_key"])


def compact_scores(spark: SparkSession, table: str) -> None:
    BatchLog(spark, table).compact_current(SCORED, ["game_key"])


def compact_forecast_metrics(spark: SparkSession, table: str) -> None:
    BatchLog(spark, f"{table}/forecasts").compact_current(STANDING, ["game_key", "source"])
    BatchLog(spark, f"{table}/games").compact_current(GAME_OUTCOMES, ["game_key"])
