"""Edge cases of line cleaning, labelling and splitting on small made-up lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from dugout.functions import fields as fx
from dugout.operators import ingest
from dugout.plans.games import labelled_games, season_cleaning_audit
from tests.lines import lines_frame, make_fields, make_line


def _labels(spark, values):
    df = ingest.derive_label(lines_frame(spark, values))
    return {r["line_no"]: r["label"] for r in df.collect()}


def test_scores_compare_as_numbers(spark):
    got = _labels(spark, [make_line(1, "9", "10"), make_line(2, "10", "2"), make_line(3, "4", "4")])
    assert got == {1: 1, 2: 0, 3: 0}


def test_text_comparison_label(spark):
    df = ingest.derive_label_text_compare(lines_frame(spark, [make_line(1, "9", "10"), make_line(2, "10", "2")]))
    got = {r["line_no"]: (r["label_text"], r["label_numeric"]) for r in df.collect()}
    assert got == {1: (0, 1), 2: (1, 0)}


def test_cleaning_rules_and_their_order(spark):
    short = ",".join(make_fields(4)[:156])
    values = [
        make_line(1),
        make_line(2, home="x"),
        "date,number,day,visitor",  # a header line
        short,
        "   ",
        make_line(5, f78=""),
        make_line(6, f106='""'),
        ",".join(make_fields(7)[:157]),  # exactly 157 fields
        make_line(8, home=" 7 "),
    ]
    audit = season_cleaning_audit(lines_frame(spark, values)).first()
    assert (audit["n_short"], audit["n_empty_field"], audit["n_bad_score"], audit["n_valid"]) == (3, 2, 1, 3)
    assert audit["n_lines"] == audit["n_short"] + audit["n_empty_field"] + audit["n_bad_score"] + audit["n_valid"]


def test_fields_of_quotes_and_white_space_are_empty(spark):
    # Made-up field texts: those in the first list hold nothing, those in the second hold something.
    empty = ["", '""', "  ", '" "', ' "\t" ', "\n", '"\n"\n']
    filled = ['"', '"""', '"" ""', '"a"', " a ", "\u2028", '""\u2028', "\u00a0"]
    rows = ingest.checked_lines(lines_frame(spark, [make_line(1, f78=x) for x in empty + filled])).select("line_no", "check").collect()
    assert [r["check"] for r in sorted(rows)] == [2] * len(empty) + [0] * len(filled)


def test_fields_are_split_after_copies_are_dropped(spark):
    df = lines_frame(spark, [make_line(1), make_line(2)])
    for split in (ingest.split_fields, ingest.split_fields_quoted):
        out = split(df.unionByName(df))
        assert out.count() == 2
        shuffled = out._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")
        assert "split(" not in shuffled[-1] and "regexp_extract_all" not in shuffled[-1]


def test_repeated_rows_count_once_per_line(spark):
    df = lines_frame(spark, [make_line(1)])
    twice = df.unionByName(df)
    audit = season_cleaning_audit(twice).first()
    assert (audit["n_rows"], audit["n_lines"], audit["n_valid"], audit["n_games"]) == (2, 1, 1, 1)


def test_latest_delivery_of_a_game_wins(spark):
    first = make_line(1, "3", "5")
    corrected = make_line(1, "6", "5")
    games = labelled_games(lines_frame(spark, [first, corrected])).collect()
    assert len(games) == 1 and games[0]["label"] == 0


def test_same_id_in_two_slots_counts_twice(spark):
    line = make_line(1, f102='"dup01"', f130='"dup01"')
    tokens = labelled_games(lines_frame(spark, [line])).first()["tokens"]
    assert tokens.count('"dup01"V') == 2
    assert len(tokens) == 33


def test_plain_split_shifts_on_quoted_comma_and_quoted_split_does_not(spark):
    line = make_line(1, f14='"called, rain"')
    df = lines_frame(spark, [line])
    plain = ingest.split_fields(df).first()
    quoted = ingest.split_fields_quoted(df).first()
    assert plain["n_fields"] == 162
    assert quoted["n_fields"] == 161
    assert quoted["fields"][13] == "called, rain"
    assert ",".join(plain["fields"]) == line


def test_trailing_carriage_return_is_dropped(spark):
    df = lines_frame(spark, [make_line(1) + "\r"])
    fields = ingest.split_fields(df).first()["fields"]
    assert fields[-1] == ""


def test_tag_by_side_gives_33_tokens_per_line(spark):
    df = ingest.tag_by_side(lines_frame(spark, [make_line(1), make_line(2, f78="")]))
    per_line = {r["line_no"]: r["n"] for r in df.groupBy("line_no").agg(F.count("*").alias("n")).collect()}
    assert per_line == {1: 33, 2: 33}
    empty = df.where((F.col("line_no") == 2) & (F.col("slot") == 8)).first()["token"]
    assert empty == ""


def test_plainly_valid_lines_pass_every_rule(spark):
    quoted, blank, tab = make_line(2, vis='"3"'), make_line(3, f78='" "'), make_line(4, f78='\t""')
    values = [make_line(1), make_line(1) + "\r", quoted, blank, tab, make_line(5, home="x"), ",".join(make_line(6).split(",")[:156]), make_line(7, f157='"'), "", make_line(8, f14="")]
    df = lines_frame(spark, values).select("line_no", fx.plainly_valid("value").alias("plain"), fx.line_check(fx.split_line("value")).alias("check"))
    got = {r["line_no"]: (r["plain"], r["check"]) for r in df.collect()}
    assert [n for n, (plain, _) in got.items() if plain] == [1, 2, 10]
    assert all(check == fx.VALID for plain, check in got.values() if plain)
    checked = {r["line_no"]: r["check"] for r in ingest.checked_lines(lines_frame(spark, values)).collect()}
    assert checked == {n: check for n, (_, check) in got.items()}


def test_a_game_corrected_in_another_seasons_file_leaves_its_season(spark):
    first = lines_frame(spark, [make_line(1), make_line(2)])
    late = lines_frame(spark, ["", "", make_line(1, "6", "5")], season=2022, file_name="GL2022_TST.TXT")
    lines = first.unionByName(late)
    whole = labelled_games(lines)
    for season in (2021, 2022):
        assert labelled_games(lines, season).collect() == whole.where(f"season = {season}").collect()
        assert labelled_games(lines, season).count() == 1
