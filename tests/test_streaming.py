"""Streaming jobs reproduce their batch twins across batches and restarts."""

from __future__ import annotations

import os
import tempfile

from dugout.plans.games import labelled_games, season_cleaning_audit
from dugout.streaming import jobs as stream
from dugout.streaming.changelog import BatchLog
from tests.compare import spark_rows
from tests.lines import lines_frame, make_line


def _work() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_labelled_games_stream_applies_late_corrections_across_restarts(spark):
    work = _work()
    first = lines_frame(spark, [make_line(i, "3", "5") for i in range(6)] + ["date,number"])
    # A correction of game 2 and a repeat of game 4, delivered later.
    second = lines_frame(spark, [make_line(2, "9", "5"), make_line(4, "3", "5")], file_name="GL2021_TST_REV1.TXT")
    first.write.parquet(os.path.join(work, "landing", "d1"))
    q = stream.start_labelled_games(spark, f"{work}/landing/*", f"{work}/table", f"{work}/ck", 1)
    q.awaitTermination()
    second.write.parquet(os.path.join(work, "landing", "d2"))
    q = stream.start_labelled_games(spark, f"{work}/landing/*", f"{work}/table", f"{work}/ck", 1)
    q.awaitTermination()
    got = spark_rows(stream.current_labelled_games(spark, f"{work}/table"))
    expected = spark_rows(labelled_games(first.unionByName(second)))
    assert got == expected
    labels = {r[1]: r[2] for r in got}
    assert len(labels) == 6


def test_cleaning_audit_stream_counts_repeats_once(spark):
    work = _work()
    d1 = lines_frame(spark, [make_line(1), make_line(2, home="x")])
    d2 = d1.unionByName(lines_frame(spark, [make_line(3)]).selectExpr("season", "file_name", "line_no + 10 as line_no", "value", "loaded_at"))
    d1.write.parquet(f"{work}/landing/d1")
    d2.write.parquet(f"{work}/landing/d2")
    for q in stream.start_cleaning_audit(spark, f"{work}/landing/*", f"{work}/table", f"{work}/ck", 1):
        q.awaitTermination()
    got = spark_rows(stream.current_cleaning_audit(spark, f"{work}/table"))
    assert got == spark_rows(season_cleaning_audit(d1.unionByName(d2)))


def test_batch_log_skips_a_committed_batch(spark):
    log = BatchLog(spark, os.path.join(_work(), "log"))
    df = spark.createDataFrame([("k", 1)], "key string, v int")
    assert log.write(df, 0)
    assert not log.write(df, 0)
    assert log.read(df.schema).count() == 1


def test_text_deliveries_label_like_the_table(spark):
    from dugout.sources import lines_from_text

    work = _work()
    # Made-up season files: one delivery, then a later correction of game 2.
    first = [make_line(i, "3", "5") for i in range(4)]
    with open(os.path.join(work, "GL2021_TST.TXT"), "w") as fh:
        fh.write("\n".join(first) + "\n")
    os.makedirs(os.path.join(work, "rev"))
    with open(os.path.join(work, "rev", "GL2021_TST_REV1.TXT"), "w") as fh:
        fh.write(make_line(2, "9", "5") + "\r\n")
    os.utime(os.path.join(work, "GL2021_TST.TXT"), (1_600_000_000, 1_600_000_000))
    lines = lines_from_text(spark, {2021: os.path.join(work, "*.TXT")}).unionByName(
        lines_from_text(spark, {2021: os.path.join(work, "rev", "*.TXT")})
    )
    games = {r["game_key"]: r["label"] for r in labelled_games(lines).collect()}
    assert len(games) == 4
    assert sorted(games.values()) == [0, 1, 1, 1]


def test_compaction_keeps_reads_equal(spark):
    log = BatchLog(spark, os.path.join(_work(), "log"))
    schema = spark.createDataFrame([], "key string, v int").schema
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write(spark.createDataFrame([("a", 2)], schema), 1)
    assert log.compact_current(schema, ["key"]) == 1
    assert log.compact_current(schema, ["key"]) is None
    log.write(spark.createDataFrame([("b", 3)], schema), 2)
    got = sorted(tuple(r) for r in log.current(schema, ["key"]).collect())
    assert got == [("a", 2), ("b", 3)]


def test_a_batch_written_twice_counts_once(spark):
    # The first attempt's files landed, but the job ended before it was marked complete.
    log = BatchLog(spark, os.path.join(_work(), "log"))
    df = spark.createDataFrame([(2021, 5)], "season int, n bigint")
    df.write.parquet(f"{log.batch_dir(0)}/attempt=0")
    os.rename(f"{log.batch_dir(0)}/attempt=0/_SUCCESS", f"{log.batch_dir(0)}/attempt=0/_lost")
    assert log.write(df, 0)
    assert [r["n"] for r in log.summed(df.schema, ["season"], ["n"]).collect()] == [5]


def test_a_batch_committed_during_compaction_survives(spark):
    log = BatchLog(spark, os.path.join(_work(), "log"))
    schema = spark.createDataFrame([], "season int, key string, v int").schema
    log.write(spark.createDataFrame([(2021, "a", 1)], schema), 0)
    resolve = log.current

    def late(*args):
        log.write(spark.createDataFrame([(2022, "b", 2)], schema), 1)
        return resolve(*args)

    log.current = late
    assert log.compact_current(schema, ["key"], partition_by=("season",)) == 0
    assert sorted(r["key"] for r in resolve(schema, ["key"]).collect()) == ["a", "b"]
    attempt = os.listdir(log.snapshot_dir(0))[0]
    assert "season=2021" in os.listdir(os.path.join(log.snapshot_dir(0), attempt))


def test_files_of_one_name_in_two_deliveries_keep_their_lines(spark):
    from dugout.sources import lines_from_text

    work = _work()
    for i, folder in enumerate(("d1", "d2")):
        os.makedirs(os.path.join(work, folder))
        with open(os.path.join(work, folder, "GL2021_TST.TXT"), "w") as fh:
            fh.write(make_line(i, "3", "5") + "\n")
    read = lambda folder: lines_from_text(spark, {2021: os.path.join(work, folder)})
    assert labelled_games(read("d1").unionByName(read("d2"))).count() == 2
    assert read("d1").collect() == read("d1").collect()


def test_compaction_of_summed_counts(spark):
    log = BatchLog(spark, os.path.join(_work(), "sums"))
    schema = spark.createDataFrame([], "season int, n bigint").schema
    log.write(spark.createDataFrame([(2021, 2), (2022, 1)], schema), 0)
    log.compact_summed(schema, ["season"], ["n"])
    log.write(spark.createDataFrame([(2021, 5)], schema), 1)
    got = sorted(tuple(r) for r in log.summed(schema, ["season"], ["n"]).collect())
    assert got == [(2021, 7), (2022, 1)]
