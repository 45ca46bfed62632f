"""Reports over delivered lines and labelled games.

Every report is a grouped aggregation with a map-side partial step, so hot
keys (the neutral park that hosts a tenth of all games, busy umpires and
regular batters) are combined within each task before any shuffle.
Directory tables (parks, teams, people) are joined after aggregation, when
each side has one row per key; they are broadcast only after their size is
measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout import layout
from dugout.functions import fields as fx
from dugout.operators.features import token_counts
from dugout.operators.ingest import once_per_line, with_fields


def _rate(num: str, den: str) -> F.Column:
    return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")), F.lit(0.0))


def home_win_rate_by_season(chosen: DataFrame) -> DataFrame:
    """Per season: games, home wins, ties and the home-win rate."""
    return (
        chosen.groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.count_if(F.col("label") == 1).alias("n_home_wins"),
            F.count_if(F.col("vis_score") == F.col("home_score")).alias("n_ties"),
        )
        .select(
            F.col("season").cast("int"),
            F.col("n_games").cast("bigint"),
            F.col("n_home_wins").cast("bigint"),
            F.col("n_ties").cast("bigint"),
            _rate("n_home_wins", "n_games").alias("home_win_rate"),
        )
    )


def home_win_rate_by_park(chosen: DataFrame, parks: DataFrame) -> DataFrame:
    """Per park id: games, home wins and rate, named from the park directory."""
    per_park = chosen.groupBy("park_id").agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("label") == 1).alias("n_home_wins")
    )
    names = parks.select("park_id", F.col("name").alias("park_name"))
    return per_park.join(names, "park_id", "left").select(
        "park_id",
        "park_name",
        F.col("n_games").cast("bigint"),
        F.col("n_home_wins").cast("bigint"),
        _rate("n_home_wins", "n_games").alias("home_win_rate"),
    )


def home_win_rate_by_league(chosen: DataFrame) -> DataFrame:
    """Per season and (home league, visiting league): games, home wins and rate."""
    return (
        chosen.groupBy("season", "home_league", "vis_league")
        .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("label") == 1).alias("n_home_wins"))
        .select(
            F.col("season").cast("int"),
            "home_league",
            "vis_league",
            F.col("n_games").cast("bigint"),
            F.col("n_home_wins").cast("bigint"),
            _rate("n_home_wins", "n_games").alias("home_win_rate"),
        )
    )


def games_per_season(chosen: DataFrame) -> DataFrame:
    """Labelled games per season and home league."""
    return chosen.groupBy("season", "home_league").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_games")
    ).select(F.col("season").cast("int"), "home_league", "n_games")


def token_frequency_by_season(games: DataFrame) -> DataFrame:
    """Per season and token: occurrences (with multiplicity) and games containing it."""
    return (
        token_counts(games, ("season",))
        .groupBy("season", "token")
        .agg(F.sum("cnt").cast("bigint").alias("n_occurrences"), F.count(F.lit(1)).cast("bigint").alias("n_games"))
        .select(F.col("season").cast("int"), "token", "n_occurrences", "n_games")
    )


def new_tokens_by_season(games: DataFrame) -> DataFrame:
    """Per season: distinct tokens, and those absent from every earlier season."""
    season_tokens = games.select("season", F.explode(F.array_distinct("tokens")).alias("token")).distinct()
    first_seen = season_tokens.groupBy("token").agg(F.min("season").alias("season"))
    n_new = first_seen.groupBy("season").agg(F.count(F.lit(1)).alias("n_new"))
    n_tokens = season_tokens.groupBy("season").agg(F.count(F.lit(1)).alias("n_tokens"))
    return n_tokens.join(n_new, "season", "left").select(
        F.col("season").cast("int"),
        F.col("n_tokens").cast("bigint"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
    )


def unseen_token_share(games: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per test season: token occurrences the vocabulary cannot see, and games with no known token.

    Tokens are counted per game first, so the vocabulary join sees one row
    per game and distinct token rather than per occurrence.
    """
    v = vocab.select("token", F.lit(True).alias("known"))
    tc = token_counts(games, ("season", "game_key")).join(v, "token", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    per_game = tc.groupBy("season", "game_key").agg(
        F.sum("cnt").alias("occ"),
        F.sum(F.when(known, F.lit(0)).otherwise(F.col("cnt"))).alias("unseen"),
        F.max(known.cast("int")).alias("any_known"),
    )
    return (
        per_game.groupBy("season")
        .agg(
            F.sum("occ").cast("bigint").alias("n_occurrences"),
            F.sum("unseen").cast("bigint").alias("n_unseen"),
            F.count_if(F.col("any_known") == 0).cast("bigint").alias("n_games_no_known"),
        )
        .select(
            F.col("season").cast("int").alias("test_season"),
            "n_occurrences",
            "n_unseen",
            _rate("n_unseen", "n_occurrences").alias("unseen_share"),
            "n_games_no_known",
        )
    )


def repeated_lineup_tokens(games: DataFrame) -> DataFrame:
    """Games whose bag holds a token more than once, with its number of occurrences."""
    return (
        token_counts(games, ("game_key",))
        .where(F.col("cnt") > 1)
        .select("game_key", "token", F.col("cnt").cast("int").alias("n"))
    )


def token_home_win_rates(games: DataFrame) -> DataFrame:
    """Per token over all games: games containing it, their home wins and the rate."""
    return (
        games.select("label", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("label") == 1).alias("n_home_wins"))
        .select(
            "token",
            F.col("n_games").cast("bigint"),
            F.col("n_home_wins").cast("bigint"),
            _rate("n_home_wins", "n_games").alias("win_rate"),
        )
    )


def team_season_records(chosen: DataFrame) -> DataFrame:
    """Per season and team: games, wins, losses, ties, and home games and home wins."""
    sides = F.array(
        F.struct(
            F.col("vis_team").alias("team"),
            F.lit(False).alias("home"),
            F.col("vis_score").alias("own"),
            F.col("home_score").alias("other"),
        ),
        F.struct(
            F.col("home_team").alias("team"),
            F.lit(True).alias("home"),
            F.col("home_score").alias("own"),
            F.col("vis_score").alias("other"),
        ),
    )
    s = chosen.select("season", F.explode(sides).alias("s")).select("season", "s.*")
    won, lost, tied = F.col("own") > F.col("other"), F.col("own") < F.col("other"), F.col("own") == F.col("other")
    return s.groupBy("season", "team").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(won).cast("bigint").alias("wins"),
        F.count_if(lost).cast("bigint").alias("losses"),
        F.count_if(tied).cast("bigint").alias("ties"),
        F.count_if(F.col("home")).cast("bigint").alias("home_games"),
        F.count_if(F.col("home") & won).cast("bigint").alias("home_wins"),
    ).withColumn("season", F.col("season").cast("int"))


def appearances_by_person(chosen_people: DataFrame, people: DataFrame) -> DataFrame:
    """Games each person appears in per slot role, named from the people directory.

    ``chosen_people`` has ``game_key`` and ``people``: an array of
    ``(person_id, slot_role)`` from the game's current line. A person in two
    slots of one role counts once for that game.
    """
    appearances = (
        chosen_people.select("game_key", F.explode("people").alias("p"))
        .select("game_key", "p.person_id", "p.slot_role")
        .distinct()
        .groupBy("person_id", "slot_role")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_games"))
    )
    directory = people.select("person_id", "role", "last_name", "first_name")
    return appearances.join(directory, "person_id", "left").select(
        "person_id", "slot_role", "n_games", "role", "last_name", "first_name"
    )


def person_slots() -> F.Column:
    """``(person_id, slot_role)`` of every person field of a split line, quotes and spaces removed."""
    return F.array(
        *[
            F.struct(fx.squeeze(fx.field("fields", pos)).alias("person_id"), F.lit(role).alias("slot_role"))
            for role, positions in layout.PERSON_ROLES
            for pos in positions
        ]
    )


def duplicate_game_lines(lines: DataFrame) -> DataFrame:
    """Games named by more than one delivered row, with their delivery span.

    One pass over the lines; a SHA-256 digest stands for each line's text in
    the shuffle.
    """
    keyed = (
        lines.select(fx.split_line("value").alias("fields"), "value", "file_name", "loaded_at")
        .where(fx.names_game("fields"))
        .select(fx.game_key("fields").alias("game_key"), F.unhex(F.sha2("value", 256)).alias("digest"), "file_name", "loaded_at")
    )
    return (
        keyed.groupBy("game_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("digest").cast("bigint").alias("n_distinct_values"),
            F.count_distinct("file_name").cast("bigint").alias("n_files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def unknown_team_references(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Every distinct line and side whose team code matches no team id exactly."""
    f = F.col("fields")
    refs = with_fields(lines).where(fx.names_game("fields")).select(
        "file_name",
        "line_no",
        F.explode(
            F.array(
                F.struct(F.lit("V").alias("side"), fx.squeeze(fx.field(f, layout.VIS_TEAM_POS)).alias("team_code")),
                F.struct(F.lit("H").alias("side"), fx.squeeze(fx.field(f, layout.HOME_TEAM_POS)).alias("team_code")),
            )
        ).alias("r"),
    ).select("file_name", "line_no", "r.side", "r.team_code")
    known = teams.select(F.col("team_id").alias("team_code"))
    unknown = refs.join(known, "team_code", "left_anti")
    return unknown.dropDuplicates(["file_name", "line_no", "side"]).select("file_name", "line_no", "side", "team_code")


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Per season: lines with a valid game date and how many days after it they landed."""
    d = fx.squeeze(fx.field("fields", layout.DATE_POS))
    game_date = F.when(d.rlike(r"^[0-9]{8}$"), F.to_date(F.try_to_timestamp(d, F.lit("yyyyMMdd"))))
    micros_per_day = 86_400_000_000
    delay = F.floor(
        (F.unix_micros("loaded_at") - F.unix_date(game_date).cast("bigint") * F.lit(micros_per_day))
        / F.lit(micros_per_day)
    )
    per_line = once_per_line(
        with_fields(lines)
        .select("season", "file_name", "line_no", delay.alias("delay_days"))
        .where(F.col("delay_days").isNotNull())
    )
    return per_line.groupBy("season").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(F.col("delay_days") > 7).cast("bigint").alias("n_over_7_days"),
        F.count_if(F.col("delay_days") > 30).cast("bigint").alias("n_over_30_days"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    ).select(F.col("season").cast("int"), "n_lines", "n_over_7_days", "n_over_30_days", "max_delay_days")


def home_win_rate_by_surface(chosen: DataFrame, parks: DataFrame) -> DataFrame:
    """Home-win counts and rate per playing surface of the game's park.

    Surfaces are normalised (trimmed, lower case); games at parks missing
    from the directory count under a null surface. Games are counted per
    park first, so the directory join sees one row per park.
    """
    per_park = chosen.groupBy("park_id").agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("label") == 1).alias("n_home_wins")
    )
    surface = (
        parks.select("park_id", F.lower(fx.trim_space(F.col("surface"))).alias("surface"))
    )
    return (
        per_park.join(surface, "park_id", "left")
        .groupBy("surface")
        .agg(F.sum("n_games").cast("bigint").alias("n_games"), F.sum("n_home_wins").cast("bigint").alias("n_home_wins"))
        .select("surface", "n_games", "n_home_wins", _rate("n_home_wins", "n_games").alias("home_win_rate"))
    )


def home_advantage_by_team(chosen: DataFrame) -> DataFrame:
    """Per season and team: win rate at home, win rate on the road, and their difference.

    A tie is not a win. Rates of a side with no games are null, and so is
    the difference.
    """
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.lit(True).alias("home"), (F.col("home_score") > F.col("vis_score")).alias("won")),
        F.struct(F.col("vis_team").alias("team"), F.lit(False).alias("home"), (F.col("vis_score") > F.col("home_score")).alias("won")),
    )
    s = chosen.select("season", F.explode(sides).alias("s")).select("season", "s.*")
    per = s.groupBy("season", "team").agg(
        F.count_if(F.col("home")).alias("home_games"),
        F.count_if(F.col("home") & F.col("won")).alias("home_wins"),
        F.count_if(~F.col("home")).alias("road_games"),
        F.count_if(~F.col("home") & F.col("won")).alias("road_wins"),
    )
    home_rate = F.try_divide(F.col("home_wins").cast("double"), F.col("home_games").cast("double"))
    road_rate = F.try_divide(F.col("road_wins").cast("double"), F.col("road_games").cast("double"))
    return per.select(
        F.col("season").cast("int"),
        "team",
        F.col("home_games").cast("bigint"),
        F.col("road_games").cast("bigint"),
        home_rate.alias("home_win_rate"),
        road_rate.alias("road_win_rate"),
        (home_rate - road_rate).alias("home_advantage"),
    )
