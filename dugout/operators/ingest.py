"""Line-level operators: from delivered lines to fields, labels and token bags.

Input everywhere is a game-lines frame (``season, file_name, line_no, value,
loaded_at``). Rows equal in ``(file_name, line_no)`` are copies of one line
(a retried load). Operators that return one row per line drop copies where a
row is smallest, so the de-duplicating shuffle carries little: most compute
their few output columns first, while those that return all fields split last.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout import layout
from dugout.functions import fields as fx
from dugout.functions.csv import split_quoted

LINE_KEY = ["file_name", "line_no"]


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines with ``fields``: the line split at every comma, one trailing CR dropped."""
    return lines.select(
        "season", "file_name", "line_no", "loaded_at", fx.split_line("value").alias("fields")
    )


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``(file_name, line_no)``; copies of a line are identical."""
    return df.dropDuplicates(LINE_KEY)


def scan_seasons(lines: DataFrame, seasons: Iterable[int] = (2019, 2020, 2021)) -> DataFrame:
    """Delivered lines of the chosen seasons, repeats kept, one trailing CR removed."""
    wanted = sorted(set(int(s) for s in seasons))
    return lines.where(F.col("season").isin(wanted)).select(
        "season", "file_name", "line_no", fx.strip_cr("value").alias("value")
    )


def _kept(df: DataFrame, condition: F.Column, *cols: str) -> DataFrame:
    """One row per line where ``condition`` holds, keeping ``cols``; other lines never reach the shuffle."""
    return once_per_line(df.where(condition).select(*cols))


def _split_once(lines: DataFrame, fields: F.Column) -> DataFrame:
    """Every line's ``fields``. A split line takes several times the room of its text, so copies are dropped before.

    Lines are dealt out by key first. Otherwise every task would sort the texts
    it reads before the shuffle as well, only to find few copies.
    """
    dealt = lines.select("file_name", "line_no", "value").repartition(*LINE_KEY)
    split = once_per_line(dealt).select("file_name", "line_no", fields.alias("fields"))
    return split.select("file_name", "line_no", F.size("fields").alias("n_fields"), "fields")


def split_fields(lines: DataFrame) -> DataFrame:
    """Each line's fields, split at every comma; quotes and empty fields kept."""
    return _split_once(lines, fx.split_line("value"))


def split_fields_quoted(lines: DataFrame) -> DataFrame:
    """Each line's fields under double-quote rules, so quoted commas stay inside."""
    return _split_once(lines, split_quoted("value"))


def long_enough(df: DataFrame, fields: str = "fields") -> DataFrame:
    return df.where(F.size(fields) >= layout.MIN_FIELDS)


def project_positions(lines: DataFrame) -> DataFrame:
    """The 35 model fields of every long enough line, named and verbatim."""
    f = F.col("fields")
    named = [fx.field(f, s.pos).alias(s.name) for s in layout.TOKEN_SLOTS + layout.SCORE_SLOTS]
    out = with_fields(lines).select("file_name", "line_no", F.size(f).alias("n"), *named)
    names = [s.name for s in layout.TOKEN_SLOTS + layout.SCORE_SLOTS]
    return _kept(out, F.col("n") >= layout.MIN_FIELDS, "file_name", "line_no", *names)


def tag_by_side(lines: DataFrame) -> DataFrame:
    """One row per long enough line and token slot: the field text plus its side suffix."""
    bags = with_fields(lines).select(
        "file_name", "line_no", F.size("fields").alias("n"), fx.token_bag("fields").alias("tokens")
    )
    return _kept(bags, F.col("n") >= layout.MIN_FIELDS, "file_name", "line_no", "tokens").select(
        "file_name", "line_no", F.posexplode("tokens").alias("slot", "token")
    ).select("file_name", "line_no", (F.col("slot") + 1).cast("int").alias("slot"), "token")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields and the code of the first cleaning rule they fail."""
    split = lines.select("season", "file_name", "line_no", "loaded_at", "value", fx.split_line("value").alias("fields"))
    check = F.when(fx.plainly_valid("value"), fx.VALID).otherwise(fx.line_check("fields"))
    return split.withColumn("check", check).drop("value")


def filter_complete(lines: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Lines holding every needed field; with ``allow_empty`` empty values pass too.

    Scores are not checked for being numbers here.
    """
    checked = checked_lines(lines).select("file_name", "line_no", "check")
    if allow_empty:
        keep = F.col("check") != fx.SHORT
    else:
        keep = ~F.col("check").isin(fx.SHORT, fx.EMPTY_FIELD)
    return _kept(checked, keep, "file_name", "line_no")


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Every line with its check code, numeric scores, home-win label and game key.

    Columns: ``season, file_name, line_no, loaded_at, fields, check,
    vis_score, home_score, label, game_key``; the scores and label are only
    meaningful when ``check`` is 0 (valid).
    """
    vis = fx.as_score(fx.field("fields", layout.VIS_SCORE_POS))
    home = fx.as_score(fx.field("fields", layout.HOME_SCORE_POS))
    return checked_lines(lines).select(
        "season",
        "file_name",
        "line_no",
        "loaded_at",
        "fields",
        "check",
        vis.alias("vis_score"),
        home.alias("home_score"),
        fx.game_key("fields").alias("game_key"),
    ).withColumn("label", (F.col("home_score") > F.col("vis_score")).cast("int"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines passing every cleaning rule, with numeric scores and the home-win label.

    Every version and copy of a game is kept; columns as ``labelled_lines``.
    """
    return labelled_lines(lines).where(F.col("check") == fx.VALID)


def derive_label(lines: DataFrame) -> DataFrame:
    """Complete lines with digit scores, labelled 1 when the home score is greater."""
    out = labelled_lines(lines).select("file_name", "line_no", "check", "vis_score", "home_score", "label")
    return _kept(out, F.col("check") == fx.VALID, "file_name", "line_no", "vis_score", "home_score", "label")


def derive_label_text_compare(lines: DataFrame, with_season: bool = False) -> DataFrame:
    """The label from comparing score texts (so 9 beats 10) beside the numeric label."""
    f = F.col("fields")
    vis_txt = fx.field(f, layout.VIS_SCORE_POS)
    home_txt = fx.field(f, layout.HOME_SCORE_POS)
    numeric = F.when(
        fx.is_digits(vis_txt) & fx.is_digits(home_txt),
        (fx.as_score(home_txt) > fx.as_score(vis_txt)).cast("int"),
    )
    out = with_fields(lines).select(
        "season",
        "file_name",
        "line_no",
        F.size(f).alias("n"),
        (home_txt > vis_txt).cast("int").alias("label_text"),
        numeric.alias("label_numeric"),
    )
    cols = (["season"] if with_season else []) + ["file_name", "line_no", "label_text", "label_numeric"]
    return _kept(out, F.col("n") >= layout.MIN_FIELDS, *cols)


def pack_tokens(lines: DataFrame) -> DataFrame:
    """The token bag of every valid line; every version of a game is kept."""
    out = labelled_lines(lines).select(
        "file_name", "line_no", "check", "game_key", fx.token_bag("fields").alias("tokens")
    )
    return _kept(out, F.col("check") == fx.VALID, "file_name", "line_no", "game_key", "tokens")
