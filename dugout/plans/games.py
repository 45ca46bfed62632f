"""From delivered lines to one labelled game per natural key.

A game may be delivered several times: copies from a retried load, and
corrections in a later file. The current version of a game is its valid
line with the latest ``loaded_at`` (ties: greatest ``file_name``, then
``line_no``). Choosing it is one ``groupBy(game_key)`` with ``max_by``, a
declarative aggregate with a map-side partial step, so copies and old
versions collapse before the shuffle. Its payload (label, scores, tokens) is
variable width, so Spark runs it as a sort aggregate over that narrow
payload, never over whole lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions import fields as fx
from dugout.operators.ingest import checked_lines, labelled_lines

LABELLED_COLUMNS = ["season", "game_key", "label", "tokens"]
DELIVERY_ORDER = ["loaded_at", "file_name", "line_no"]


def chosen_lines(lines: DataFrame, seasons: Sequence[int] = (), **extras: Column) -> DataFrame:
    """The current version of every game, with its label, scores and tokens.

    Columns: ``game_key, season, label, vis_score, home_score, tokens`` plus
    one column per keyword in ``extras``, each an expression over the split
    line ``fields`` evaluated before the shuffle. With ``seasons`` only games
    whose current version stands in those seasons' files are returned. Lines
    of other files still compete, but only with their place in the order of
    delivery, so their tokens are neither made nor shuffled.
    """
    valid = labelled_lines(lines).where(F.col("check") == fx.VALID)
    tokens = fx.token_bag("fields").alias("tokens")
    columns = ["season", "label", "vis_score", "home_score", tokens, *[c.alias(name) for name, c in extras.items()]]
    if not seasons:
        return current_games(valid, *columns)
    own = F.when(F.col("season").isin(*seasons), F.struct(*columns)).alias("own")
    return current_games(valid, own).where(F.col("own").isNotNull()).select("game_key", "own.*")


def current_games(valid: DataFrame, *columns: Column | str) -> DataFrame:
    """``game_key`` and the given columns of the latest delivered version of every game."""
    latest = F.max_by("p", F.struct(*DELIVERY_ORDER)).alias("g")
    return valid.select("game_key", F.struct(*columns).alias("p"), *DELIVERY_ORDER).groupBy("game_key").agg(latest).select("game_key", "g.*")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every delivered row parsed: its check code, game key, label and tokens.

    Write it once to derive the games (``current_games``), the audit
    (``audit``) and the rejects (``rejects``) from it without parsing again.
    """
    return labelled_lines(lines).select("season", *DELIVERY_ORDER, "check", "game_key", "label", fx.token_bag("fields").alias("tokens"))


def labelled_games(lines: DataFrame, *seasons: int) -> DataFrame:
    """One labelled game per game key, of all or the given seasons: ``season, game_key, label, tokens``."""
    return chosen_lines(lines, seasons).select(*LABELLED_COLUMNS)


def games_of(games: DataFrame, *seasons: int) -> DataFrame:
    """Labelled games of the given seasons."""
    return games.where(F.col("season").isin(list(seasons)))


def season_cleaning_audit(lines: DataFrame) -> DataFrame:
    """Per season: rows read, distinct lines, rejects per rule, valid lines and games.

    Each distinct line is charged to the first rule it fails: too short,
    an empty needed field, a score that is not a digit string.
    """
    return audit(labelled_lines(lines))


def audit(parsed: DataFrame) -> DataFrame:
    """The cleaning audit of parsed lines (``season, file_name, line_no, check, game_key``)."""
    per_row = parsed.select(
        "season",
        "file_name",
        "line_no",
        "check",
        F.when(F.col("check") == fx.VALID, F.col("game_key")).alias("game_key"),
    )
    per_line = per_row.groupBy("season", "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("check").alias("check"),
        F.first("game_key").alias("game_key"),
    )
    c = F.col("check")
    return (
        per_line.groupBy("season")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(c == fx.SHORT).alias("n_short"),
            F.count_if(c == fx.EMPTY_FIELD).alias("n_empty_field"),
            F.count_if(c == fx.BAD_SCORE).alias("n_bad_score"),
            F.count_if(c == fx.VALID).alias("n_valid"),
            F.count_distinct("game_key").alias("n_games"),
        )
        .select(
            F.col("season").cast("int"),
            *[
                F.col(n).cast("bigint")
                for n in (
                    "n_rows",
                    "n_lines",
                    "n_short",
                    "n_empty_field",
                    "n_bad_score",
                    "n_valid",
                    "n_games",
                )
            ],
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line that fails a cleaning rule, with the rule's name."""
    return rejects(checked_lines(lines))


def rejects(parsed: DataFrame) -> DataFrame:
    """The failing ones of parsed lines (``season, file_name, line_no, check``)."""
    return (
        parsed.where(F.col("check") != fx.VALID)
        .select("season", "file_name", "line_no", fx.reason_name("check").alias("reason"))
        .dropDuplicates(["file_name", "line_no"])
    )


def field_of(pos: int) -> Column:
    """Field ``pos`` of the split line, quotes and white space removed, case kept."""
    return fx.squeeze(fx.field("fields", pos))


__all__ = [
    "LABELLED_COLUMNS",
    "audit",
    "chosen_lines",
    "current_games",
    "field_of",
    "games_of",
    "labelled_games",
    "parsed_lines",
    "rejected_lines",
    "rejects",
    "season_cleaning_audit",
]
